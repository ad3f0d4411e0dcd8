"""Leg steps: one row per leg, route segments, leg totals and the merging of equal legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions import routes as R
from wayline.functions.numbers import parse_decimal

LEG_FIELDS = ["mode", "routeTaken", "startLon", "startLat", "endLon", "endLat"]


def explode_legs(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``linksInfo`` with its 0-based position ``leg_pos``.

    A NULL or empty ``linksInfo`` gives no row.  ``keep`` lists the trip
    columns to carry (all by default); the leg's ``mode`` becomes ``leg_mode``.
    """
    keep = [c for c in trips.columns if c != "linksInfo"] if keep is None else keep
    exploded = trips.select(*keep, F.posexplode("linksInfo").alias("leg_pos", "_leg"))
    return exploded.select(
        *keep, F.col("leg_pos").cast("int").alias("leg_pos"),
        F.col("_leg.mode").alias("leg_mode"), F.col("_leg.routeTaken").alias("routeTaken"),
        F.col("_leg.startLon").alias("startLon"), F.col("_leg.startLat").alias("startLat"),
        F.col("_leg.endLon").alias("endLon"), F.col("_leg.endLat").alias("endLat"),
    )


def explode_leg_fields(trips: DataFrame, keep: list[str], fields: list[str]) -> DataFrame:
    """One row per leg carrying only some of its fields, so the scan skips the rest.

    Reading ``linksInfo.<field>`` as arrays lets Parquet column pruning
    leave out the others (such as the long route text); the arrays are
    zipped back per leg in position order.  Rows match :func:`explode_legs`.
    """
    zipped = F.arrays_zip(*[F.col(f"linksInfo.{f}").alias(f) for f in fields])
    out = trips.select(*keep, F.posexplode(zipped).alias("leg_pos", "_leg"))
    return out.select(*keep, F.col("leg_pos").cast("int").alias("leg_pos"),
                      *[F.col(f"_leg.{f}").alias(f) for f in fields])


def explode_segments(legs: DataFrame, keep: list[str], times: bool = False) -> DataFrame:
    """One row per ``->`` piece of each non-NULL route, with its fields as written.

    An empty route is one empty piece.  ``seg_distance`` is field 4 as a
    double: NULL when missing or not a number, NaN for the text NaN.  With
    ``times``, ``enter`` and ``exit`` are the two times, leniently parsed.

    The fields are read before the explode, so that conditions on them later
    compare values and don't read the text anew. A route has one piece at
    least; the outer explode spares Spark's own check for that, which would
    read it twice.
    """
    def fields(f: Column) -> Column:
        read = {"direction": F.get(f, 0), "link": F.get(f, 1), "enter_text": F.get(f, 2), "exit_text": F.get(f, 3),
                "seg_distance": parse_decimal(F.get(f, 4))}
        if times:
            read |= {"enter": R.lenient_datetime(F.get(f, 2)), "exit": R.lenient_datetime(F.get(f, 3))}
        return F.struct(*[c.alias(name) for name, c in read.items()])

    pieces = legs.where(F.col("routeTaken").isNotNull()).select(
        *keep, F.posexplode_outer(F.transform(R.segment_fields(F.col("routeTaken")), fields)).alias("seg_pos", "_piece"))
    return pieces.select(*keep, F.col("seg_pos").cast("int").alias("seg_pos"), "_piece.*")


def with_leg_totals(legs: DataFrame, copies: str | None = None) -> DataFrame:
    """Adds ``leg_distance`` and ``leg_links`` computed from the route in place.

    Array functions walk the segments inside the row, so no explode and no
    regrouping (and no shuffle) is needed.  With ``copies``, the totals are
    those of that many equal legs taken together: distances summed over
    every copy, links listed once per copy.
    """
    dists = R.segment_distances(F.col("routeTaken"))
    links = R.segment_links(F.col("routeTaken"))
    if copies is not None:
        k = F.col(copies).cast("int")
        dists = F.flatten(F.array_repeat(dists, k))
        links = F.flatten(F.array_repeat(links, k))
    return legs.withColumns({"leg_distance": R.sum_present(dists), "leg_links": links})


def with_route_times(legs: DataFrame) -> DataFrame:
    """Leg start and end from the route text: as written, leniently parsed, and duration."""
    start = R.leg_start_text(F.col("routeTaken"))
    end = R.leg_end_text(F.col("routeTaken"))
    return legs.withColumns({
        "leg_start_time": start,
        "leg_end_time": end,
        "leg_start_ts": R.lenient_datetime(start),
        "leg_end_ts": R.lenient_datetime(end),
        "leg_duration": R.duration_seconds(start, end).cast("long"),
    })


def merge_equal_legs(legs: DataFrame, merge_on: list[str]) -> DataFrame:
    """Legs equal on ``merge_on`` (which must include ``routeTaken``) become one row.

    The merged row stands for every copy: its weight is the largest, and
    ``_copies`` counts the copies for :func:`with_leg_totals`.  Grouping
    needs only the key, so no per-group list is ever collected.
    """
    if "routeTaken" not in merge_on:
        raise ValueError("merge_on must include routeTaken")
    return legs.groupBy(*merge_on).agg(F.count(F.lit(1)).alias("_copies"),
                                        F.max("weight").alias("weight"))


def loc_text(lon: str, lat: str):
    """``"lon,lat"`` with each number in Spark's shortest round-trip form; NULL if either is NULL."""
    return F.concat(F.col(lon).cast("string"), F.lit(","), F.col(lat).cast("string"))


def leg_totals(legs: DataFrame, merge_on: list[str] | None = None) -> DataFrame:
    """Leg distance and links from the route; with ``merge_on``, equal legs first become one row.

    Without ``merge_on`` every leg keeps its own row and nothing is
    shuffled.  With it, the merged row's distance and links cover every
    copy and its weight is the largest.
    """
    if merge_on is None:
        return with_leg_totals(legs)
    return with_leg_totals(merge_equal_legs(legs, merge_on), "_copies").drop("_copies")


def with_leg_times(legs: DataFrame) -> DataFrame:
    """Leg start and end text, their lenient readings and the strict duration."""
    return with_route_times(legs)
