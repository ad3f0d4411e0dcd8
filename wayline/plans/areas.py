"""Tables about areas themselves: outlines merged from smaller ones, and how two layers overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.outlines import merged_outlines
from wayline.operators.overlap import shared_areas


def sa4_outlines(sa1_boundaries: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The boundary table of SA4s that zones of legs are looked up in, merged from SA1 polygons.

    One row for each SA4, capital-city area and state of the hierarchy that
    has land, with its outline as WKT, area, perimeter and bounding box.
    """
    areas = hierarchy.select(F.col("geo_hierarchy_base_id").alias("_unit"), F.col("sa4").alias("origin_sa4"),
                             F.col("gcc").alias("origin_gcc"), F.col("state").alias("origin_state")).distinct()
    zones = sa1_boundaries.select("SA1_MAIN16", "geometry").join(areas, F.col("SA1_MAIN16") == F.col("_unit"))
    return merged_outlines(zones, "geometry", ["origin_sa4", "origin_gcc", "origin_state"])


def sa1_suburb_overlap(sa1_boundaries: DataFrame, suburb_boundaries: DataFrame) -> DataFrame:
    """For each SA1 and suburb with common land: its area, and its share of either, to carry figures from one to the other."""
    s = shared_areas(sa1_boundaries, suburb_boundaries, "geometry", "geometry", "SA1_MAIN16", "SSC_CODE16")
    return s.select(F.col("SA1_MAIN16").alias("sa1"), F.col("SSC_CODE16").alias("suburb_code"), "shared_area",
                    (F.col("shared_area") / F.col("a_area")).alias("sa1_share"), (F.col("shared_area") / F.col("b_area")).alias("suburb_share"))
