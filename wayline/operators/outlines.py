"""Merging neighbouring polygons into the outline of the area that they cover.

Every border is walked with the land on its left. A border between two
polygons of one area is then walked once in each direction and cancels out, in
one grouping over all borders. What remains is the outline. Its pieces are
stitched into rings area by area: a ring is one value, so its points have to
meet, but all borders within the area are gone by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions import geometry as G

OUTLINE_COLUMNS = "geom string, area double, perimeter double, min_lon double, max_lon double, min_lat double, max_lat double"


def outline_edges(zones: DataFrame, wkt_col: str, keys: list[str]) -> DataFrame:
    """The borders of each area that no two of its polygons share: ``keys`` and ``x1``, ``y1``, ``x2``, ``y2``, land on the left."""
    rings = zones.select(*keys, F.explode(G.wkt_rings(F.col(wkt_col))).alias("_ring"))
    points = F.col("_ring.points")
    left = (G.ring_signed_area(points) > 0) != F.col("_ring.hole")
    edges = (rings.where(F.size(points) > 2).select(*keys, left.alias("_left"), F.explode(G.ring_edges(points)).alias("_e"))
             .select(*keys, "_left", F.struct(F.col("_e.x1").alias("x"), F.col("_e.y1").alias("y")).alias("_a"),
                     F.struct(F.col("_e.x2").alias("x"), F.col("_e.y2").alias("y")).alias("_b")).where("_a <> _b"))
    ways = edges.groupBy(*keys, F.least("_a", "_b").alias("_low"), F.greatest("_a", "_b").alias("_high")).agg(
        F.sum(F.when((F.col("_a") < F.col("_b")) == F.col("_left"), 1).otherwise(-1)).alias("_ways"))
    start, end = (F.when(F.col("_ways") > 0, F.col(a)).otherwise(F.col(b)) for a, b in (("_low", "_high"), ("_high", "_low")))
    return (ways.where("_ways <> 0").select(*keys, start.alias("_a"), end.alias("_b"))
            .select(*keys, F.col("_a.x").alias("x1"), F.col("_a.y").alias("y1"), F.col("_b.x").alias("x2"), F.col("_b.y").alias("y2")))


def _stitcher(keys: list[str]):
    """The function that makes one row of an area's edges. All that it uses is within it, so that Spark can send it to workers."""
    def stitch(edges):
        import math

        import pandas as pd

        onward: dict[tuple, list[tuple]] = {}
        for x1, y1, x2, y2 in edges[["x1", "y1", "x2", "y2"]].sort_values(["x1", "y1", "x2", "y2"]).itertuples(index=False):
            onward.setdefault((x1, y1), []).append((x2, y2))

        def turn(came: tuple, at: tuple, to: tuple) -> float:
            """How far the land reaches from the way we came, clockwise, if its next border leads ``to``."""
            back, on = (math.atan2(p[1] - at[1], p[0] - at[0]) for p in (came, to))
            return (back - on) % (2 * math.pi) or 2 * math.pi

        rings: list[list[tuple]] = []
        for start in list(onward):
            while onward[start]:
                path, place, came, at = [start], {start: 0}, None, start
                while onward[at]:
                    to = min(onward[at], key=lambda p: turn(came, at, p)) if came and len(onward[at]) > 1 else onward[at][0]
                    onward[at].remove(to)
                    came, at = at, to
                    if at in place:  # a loop is closed; where rings touch in a point, each is one of its own
                        rings.append([*path[place[at]:], at])
                        for p in path[place[at] + 1:]:
                            del place[p]
                        del path[place[at] + 1:]
                        if at == start:
                            break
                    else:
                        place[at] = len(path)
                        path.append(at)

        def area(ring: list[tuple]) -> float:
            (x0, y0), n = ring[0], len(ring)
            return math.fsum((ring[i][0] - x0) * (ring[i + 1][1] - y0) - (ring[i + 1][0] - x0) * (ring[i][1] - y0) for i in range(n - 1)) / 2

        def holds(ring: list[tuple], x: float, y: float) -> bool:
            inside = False
            for (x1, y1), (x2, y2) in zip(ring, ring[1:], strict=False):
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    inside = not inside
            return inside

        sized = sorted(((area(r), r) for r in rings), key=lambda s: abs(s[0]))
        parts = [(a, [r]) for a, r in sized if a > 0]
        for a, hole in sized:
            if a < 0:  # the smallest part around the middle of one of its sides
                x, y = (hole[0][0] + hole[1][0]) / 2, (hole[0][1] + hole[1][1]) / 2
                next(p for size, p in parts if size > -a and holds(p[0], x, y)).append(hole)
        text = [f"({', '.join('(' + ', '.join(f'{x!r} {y!r}' for x, y in ring) + ')' for ring in part)})" for _, part in parts]
        points = [p for r in rings for p in r]
        xs, ys = [float(p[0]) for p in points], [float(p[1]) for p in points]
        return pd.DataFrame([[*edges[keys].iloc[0], f"POLYGON {text[0]}" if len(text) == 1 else f"MULTIPOLYGON ({', '.join(text)})",
                              math.fsum(a for a, _ in sized), math.fsum(math.dist(p, q) for r in rings for p, q in zip(r, r[1:], strict=False)),
                              min(xs), max(xs), min(ys), max(ys)]])
    return stitch


def merged_outlines(zones: DataFrame, wkt_col: str, keys: list[str]) -> DataFrame:
    """One polygon or multipolygon for each combination of ``keys``, covering the land of its ``zones``.

    ``zones`` are polygons as WKT that don't overlap and whose neighbours share
    the points of their borders. Holes that others fill close; what no zone of
    the area covers stays outside. Returns ``keys``, ``geom`` (WKT), its planar
    ``area`` and ``perimeter`` (holes included) and its bounding box. Repeated
    zones count once; a zone without a readable polygon adds nothing.
    """
    spread = zones.select(*keys, wkt_col).distinct().repartition(zones.sparkSession.sparkContext.defaultParallelism)
    edges = outline_edges(spread, wkt_col, keys)
    types = {f.name: f.dataType.simpleString() for f in zones.schema}
    return edges.groupBy(*keys).applyInPandas(_stitcher(keys), f"{', '.join(f'{k} {types[k]}' for k in keys)}, {OUTLINE_COLUMNS}")
