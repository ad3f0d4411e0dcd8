"""The area that two polygons share, for every pair of two layers that overlap.

A polygon is the sum of the strips below its sides, taken as land or as water
by the way a side runs. So the shared area of two polygons is a sum over pairs
of their sides: the area below both, over the stretch of x that both cover.
That needs no clipping, and holds for concave shapes, holes and several parts
alike. Pairs of polygons are found on nested grids first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions import geometry as G
from wayline.operators import spatial as S


def _sides(zones: DataFrame, wkt_col: str, key: str) -> DataFrame:
    """Each zone with its bounding box, its ``area``, and its ``edges`` from left to right with the ``sign`` of the strip below."""
    rings = zones.select(key, F.explode(G.wkt_rings(F.col(wkt_col))).alias("_r")).where(F.size("_r.points") > 2)
    rings = rings.select(key, F.col("_r.hole").alias("_hole"), G.ring_edges(F.col("_r.points")).alias("_e"))
    signed = F.aggregate("_e", F.lit(0.0), lambda acc, e: acc + (e["x1"] - e["x2"]) * (e["y1"] + e["y2"]) / 2)
    rings = rings.withColumn("_turn", F.when((signed > 0) != F.col("_hole"), 1.0).otherwise(-1.0))
    edges = rings.select(key, "_turn", F.explode("_e").alias("_e")).where("_e.x1 <> _e.x2")
    right = F.col("_e.x1") < F.col("_e.x2")
    ends = [F.when(right, F.col(f"_e.{a}1")).otherwise(F.col(f"_e.{a}2")).alias(f"{a}1") for a in "xy"]
    ends += [F.when(right, F.col(f"_e.{a}2")).otherwise(F.col(f"_e.{a}1")).alias(f"{a}2") for a in "xy"]
    sign = F.when(right, -F.col("_turn")).otherwise(F.col("_turn")).alias("sign")
    sides = edges.select(key, F.struct(*ends, sign).alias("_s")).groupBy(key).agg(
        F.collect_list("_s").alias("edges"), F.min("_s.x1").alias("min_x"), F.max("_s.x2").alias("max_x"),
        F.min(F.least("_s.y1", "_s.y2")).alias("min_y"), F.max(F.greatest("_s.y1", "_s.y2")).alias("max_y"))
    return sides.withColumn("area", F.aggregate("edges", F.lit(0.0), lambda acc, e: acc + e["sign"] * (e["x2"] - e["x1"]) * (
        (e["y1"] + e["y2"]) / 2 - F.col("min_y"))))


def _cells(sides: DataFrame, key: str, cell_size: float) -> DataFrame:
    """The grid cells of each zone's bounding box, at the zone's own level."""
    z = sides.select(key, "min_x", "max_x", "min_y", "max_y", S.zone_level(cell_size, 8).alias("lv"))
    width = S.cell_width(F.col("lv"), cell_size)
    z = z.select(key, "lv", *[F.floor(F.col(f"{m}_{a}") / width).alias(f"{m}_{a}") for a in "xy" for m in ("min", "max")])
    return (z.select(key, "lv", "min_y", "max_y", F.explode(F.sequence("min_x", "max_x")).alias("cx"))
            .select(key, "lv", "cx", F.explode(F.sequence("min_y", "max_y")).alias("cy")))


def _pairs(a: DataFrame, b: DataFrame, a_key: str, b_key: str, cell_size: float) -> DataFrame:
    """Pairs of zones with a common grid cell. The finer zone of a pair is looked up at the level of the coarser one."""
    ca, cb = _cells(a, a_key, cell_size), _cells(b, b_key, cell_size)
    top = max(r[0] or 0 for r in ca.agg(F.max("lv")).union(cb.agg(F.max("lv"))).collect())

    def above(cells: DataFrame, first: int) -> DataFrame:
        up = cells.withColumn("up", F.explode(F.expr(f"if(lv + {first} <= {top}, sequence(lv + {first}, {top}), array())")))
        return up.select(up.columns[0], F.col("up").alias("lv"), F.expr("shiftright(cx, up - lv)").alias("cx"),
                         F.expr("shiftright(cy, up - lv)").alias("cy")).distinct()
    cell = ["lv", "cx", "cy"]
    return (above(ca, 0).join(cb, cell).select(a_key, b_key).union(above(cb, 1).join(ca, cell).select(a_key, b_key))).distinct()


def _below_both(e: Column, f: Column, base: Column) -> Column:
    """The area between ``base`` and the lower of two sides, over the stretch that both cover."""
    left, right = F.greatest(e["x1"], f["x1"]), F.least(e["x2"], f["x2"])

    def height(side: Column, x: Column) -> Column:
        return side["y1"] - base + (x - side["x1"]) * (side["y2"] - side["y1"]) / (side["x2"] - side["x1"])
    e1, e2, f1, f2 = height(e, left), height(e, right), height(f, left), height(f, right)
    before, after = e1 - f1, e2 - f2
    cross = before / (before - after)  # where the sides cross, as a share of the stretch
    middle = e1 + cross * (e2 - e1)
    ends = F.least(e1, f1), F.least(e2, f2)
    crossing = cross * (ends[0] + middle) + (1 - cross) * (middle + ends[1])
    return (right - left) / 2 * F.when(F.signum(before) * F.signum(after) < 0, crossing).otherwise(ends[0] + ends[1])


def shared_areas(a: DataFrame, b: DataFrame, a_wkt: str, b_wkt: str, a_key: str, b_key: str, least: float = 1e-9,
                 cell_size: float = S.DEFAULT_CELL_SIZE) -> DataFrame:
    """The planar area that each zone of ``a`` shares with each of ``b``, where it is at least ``least``.

    Zones are polygons as WKT with a key of their own; repeated rows count
    once. Returns ``a_key``, ``b_key``, ``shared_area``, and the whole areas
    ``a_area`` and ``b_area``. Touching borders share nothing.
    """
    tasks = a.sparkSession.sparkContext.defaultParallelism
    sa, sb = (_sides(z.select(k, w).distinct().repartition(tasks), w, k).persist() for z, w, k in ((a, a_wkt, a_key), (b, b_wkt, b_key)))
    pairs = _pairs(sa, sb, a_key, b_key, cell_size).repartition(tasks * 4, a_key, b_key)
    met = (pairs.join(sa.select(a_key, F.col("area").alias("a_area"), F.col("edges").alias("_ea"), F.col("min_y").alias("_base"),
                                F.col("min_x").alias("_low"), F.col("max_x").alias("_high")), a_key)
           .join(sb.select(b_key, F.col("area").alias("b_area"), F.col("edges").alias("_eb")), b_key)
           .withColumn("_eb", F.expr("filter(_eb, f -> f.x1 < _high and f.x2 > _low)")))
    sides = (met.select(a_key, b_key, "a_area", "b_area", "_base", "_eb", F.explode("_ea").alias("_e"))
             .select(a_key, b_key, "a_area", "b_area", "_base", "_e", F.explode(F.expr("filter(_eb, f -> f.x1 < _e.x2 and f.x2 > _e.x1)")).alias("_f")))
    area = F.col("_e.sign") * F.col("_f.sign") * _below_both(F.col("_e"), F.col("_f"), F.col("_base"))
    return (sides.groupBy(a_key, b_key).agg(F.sum(area).alias("shared_area"), F.first("a_area").alias("a_area"), F.first("b_area").alias("b_area"))
            .where(F.col("shared_area") >= least))
