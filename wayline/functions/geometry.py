"""Planar geometry as Spark expressions: WKT polygons, edges and point tests.

Polygons are read from WKT ``POLYGON`` or ``MULTIPOLYGON`` text into arrays
of parts, rings and points with regular expressions and higher-order array
functions, so that parsing runs inside the JVM.  A zone is then held as the
flat array of its edges ``struct<x1,y1,x2,y2>`` over all rings.  The even-odd
rule over every ring is the same as "inside the outer ring of a part and in
none of its holes" for valid polygons and multipolygons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_wkt(wkt: Column) -> Column:
    """Upper-case WKT with white space around parentheses and commas removed."""
    t = F.upper(F.trim(wkt))
    t = F.regexp_replace(t, r"\s+", " ")
    return F.regexp_replace(t, r"\s*([(),])\s*", "$1")


def wkt_parts(wkt: Column) -> Column:
    """array<array<string>>: per polygon part, its rings as ``"x y,x y,..."`` text.

    The first ring of a part is its outer ring, the others are holes.
    """
    t = normalized_wkt(wkt)
    poly_body = F.regexp_extract(t, r"^POLYGON ?\((.*)\)$", 1)
    multi_body = F.regexp_extract(t, r"^MULTIPOLYGON ?\((.*)\)$", 1)
    parts_text = (
        F.when(t.startswith("MULTIPOLYGON"), F.split(multi_body, r"\)\),\(\("))
        .when(t.startswith("POLYGON"), F.array(poly_body))
    )
    return F.transform(
        parts_text,
        lambda p: F.filter(F.regexp_extract_all(p, F.lit(r"([^()]+)"), 1),
                           lambda r: r != ","),
    )


def ring_points(ring_text: Column) -> Column:
    """array<struct<x,y>> of a ring written ``"x y,x y,..."``."""
    return F.transform(
        F.split(ring_text, ","),
        lambda p: F.struct(
            F.get(F.split(F.trim(p), " "), 0).try_cast("double").alias("x"),
            F.get(F.split(F.trim(p), " "), 1).try_cast("double").alias("y"),
        ),
    )


def wkt_rings(wkt: Column) -> Column:
    """array<struct<part:int, hole:boolean, points:array<struct<x,y>>>> of all rings."""
    parts = wkt_parts(wkt)
    per_part = F.transform(
        parts,
        lambda rings, i: F.transform(
            rings,
            lambda r, j: F.struct(i.alias("part"), (j > 0).alias("hole"),
                                  ring_points(r).alias("points")),
        ),
    )
    return F.flatten(per_part)


def closed(points: Column) -> Column:
    """The ring's points with the first point appended when it is not closed."""
    n = F.size(points)
    return F.when((n > 0) & (F.get(points, 0) != F.get(points, n - 1)),
                  F.concat(points, F.array(F.get(points, 0)))).otherwise(points)


def ring_edges(points: Column) -> Column:
    """array<struct<x1,y1,x2,y2>> of consecutive points of a closed ring."""
    pts = closed(points)
    n = F.greatest(F.size(pts) - 1, F.lit(0))
    return F.zip_with(  # reads the points once, where looking them up by position would read them anew for each edge
        F.slice(pts, F.lit(1), n), F.slice(pts, F.lit(2), n),
        lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")))


def zone_edges(rings: Column) -> Column:
    """All edges of all rings of a zone, for the even-odd test."""
    return F.flatten(F.transform(
        F.filter(rings, lambda r: F.size(r["points"]) >= 2),
        lambda r: ring_edges(r["points"])))


def ring_signed_area(points: Column) -> Column:
    """Shoelace area of a ring; positive when counter-clockwise."""
    edges = ring_edges(points)
    return F.aggregate(edges, F.lit(0.0),
                       lambda acc, e: acc + (e["x1"] * e["y2"] - e["x2"] * e["y1"])) / 2.0


def crosses_ray(e: Column, x: Column, y: Column) -> Column:
    """True when edge ``e`` crosses the ray from (x, y) towards +x.

    Half-open in y, so a ray through a vertex counts it once; the side test
    uses the sign of a cross product and needs no division.
    """
    straddles = (e["y1"] > y) != (e["y2"] > y)
    cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])
    return straddles & ((cross > 0) == (e["y2"] > e["y1"]))


def on_edge(e: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies on the closed segment ``e``."""
    cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])
    return ((cross == 0)
            & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
            & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"])))


def odd_crossings(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd rule: an odd number of edges crosses the ray from (x, y)."""
    return F.size(F.filter(edges, lambda e: crosses_ray(e, x, y))) % 2 == 1


def touches_boundary(edges: Column, x: Column, y: Column) -> Column:
    return F.exists(edges, lambda e: on_edge(e, x, y))


def valid_coordinate(v: Column) -> Column:
    """Non-NULL, non-NaN and finite."""
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


def point(x: Column, y: Column) -> Column:
    """struct<x,y> point; NULL when either coordinate is NULL or NaN."""
    ok = x.isNotNull() & ~F.isnan(x) & y.isNotNull() & ~F.isnan(y)
    return F.when(ok, F.struct(x.alias("x"), y.alias("y")))
