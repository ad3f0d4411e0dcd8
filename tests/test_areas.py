"""Merged outlines, shared areas and nearest sites on shapes made up for the tests, against counting and all pairs."""

import math
import random

import pytest

from wayline.operators.nearest import nearest_site, with_nearest_site
from wayline.operators.outlines import merged_outlines
from wayline.operators.overlap import shared_areas
from wayline.plans import runners


def _square(x, y, size=1, turned=False):
    ring = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return "(" + ", ".join(f"{a} {b}" for a, b in (ring[::-1] if turned else ring)) + ")"


def _rings(wkt):
    """Parts of a polygon, each a list of rings."""
    body = wkt.split("(", 1)[1][:-1] if wkt.startswith("MULTI") else wkt[len("POLYGON "):]
    parts = body.strip("()").split(")), ((")
    return [[[tuple(map(float, p.split())) for p in ring.split(", ")] for ring in part.split("), (")] for part in parts]


def _inside(rings, x, y):
    return sum((y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) for r in rings for (x1, y1), (x2, y2) in zip(r, r[1:])) % 2 == 1


@pytest.mark.parametrize("seed", range(4))
def test_outlines_cover_exactly_the_merged_squares(spark, seed):
    """Random squares of a grid: they touch along sides and in single corners, leave holes and form several parts."""
    r = random.Random(seed)
    taken = {(x, y): r.choice("ab ") for x in range(7) for y in range(7)}
    rows = [(k, f"POLYGON ({_square(x, y, turned=r.random() < 0.5)})") for (x, y), k in taken.items() if k != " "]
    found = merged_outlines(spark.createDataFrame(rows + rows[:3] + [("c", None), ("c", "POINT (1 1)")], "k string, g string"), "g", ["k"]).collect()
    assert {f.k for f in found} == {"a", "b"}
    for f in found:
        own = [at for at, k in taken.items() if k == f.k]
        sides = sum((x + dx, y + dy) not in own for x, y in own for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0)))
        parts = _rings(f.geom)
        assert f.area == pytest.approx(len(own)) and f.perimeter == pytest.approx(sides)
        assert (f.min_lon, f.max_lat) == (min(x for x, _ in own), max(y for _, y in own) + 1)
        for x in range(7):
            for y in range(7):
                assert [_inside(p, x + 0.5, y + 0.4) for p in parts].count(True) == ((x, y) in own)
        for ring in (ring for p in parts for ring in p):
            assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1  # no ring touches itself


def test_a_filled_hole_closes_and_an_island_stays(spark):
    ring = f"POLYGON ({_square(0, 0, 5)}, {_square(1, 1, 3)})"
    df = spark.createDataFrame([("whole", ring), ("whole", f"POLYGON ({_square(1, 1, 3)})"), ("open", ring), ("open", f"MULTIPOLYGON (({_square(2, 2)}), ({_square(9, 9)}))")],
                               "k string, g string")
    found = {f.k: f for f in merged_outlines(df, "g", ["k"]).collect()}
    assert (found["whole"].area, found["whole"].perimeter, len(_rings(found["whole"].geom))) == (25, 20, 1)
    assert found["open"].area == 18 and sorted(len(p) for p in _rings(found["open"].geom)) == [1, 1, 2]


def test_the_boundary_table_replaces_an_earlier_one(spark, data_dir, scratch):
    from wayline.operators.spatial import boundary_summary

    root = f"{data_dir}/sf0.001"
    for _ in range(2):
        got = runners.run_sa4_outlines(spark, f"{root}/sa1_boundaries.parquet", f"{root}/geo_hierarchy.parquet", f"{scratch}/out")
    units = {r.geo_hierarchy_base_id: (r.sa4, r.gcc, r.state) for r in spark.read.parquet(f"{root}/geo_hierarchy.parquet").collect()}
    land = {}
    for r in boundary_summary(spark.read.parquet(f"{root}/sa1_boundaries.parquet"), "geometry", ["SA1_MAIN16"]).collect():
        if r.SA1_MAIN16 in units:
            land[units[r.SA1_MAIN16]] = land.get(units[r.SA1_MAIN16], 0) + r.area
    assert {(r.origin_sa4, r.origin_gcc, r.origin_state): r.area for r in got.collect()} == pytest.approx(land, rel=1e-7)


def test_shared_areas_equal_counted_squares(spark):
    """Shapes made of unit squares, concave and with holes, next to coarse and fine ones far away."""
    r = random.Random(3)
    cells = {k: {(x, y) for x in range(6) for y in range(6) if r.random() < 0.6} for k in "abcd"}
    shapes = merged_outlines(spark.createDataFrame([(k, f"POLYGON ({_square(*at)})") for k, c in cells.items() for at in c], "k string, g string"), "g", ["k"])
    a = shapes.where("k in ('a', 'b')").selectExpr("k as i", "geom as g1").union(spark.createDataFrame([("far", f"POLYGON ({_square(500, 500, 0.001)})")], "i string, g1 string"))
    b = shapes.where("k in ('c', 'd')").selectExpr("k as j", "geom as g2").union(spark.createDataFrame([("all", f"POLYGON ({_square(-900, -900, 2000)})")], "j string, g2 string"))
    got = {(x.i, x.j): x.shared_area for x in shared_areas(a, b, "g1", "g2", "i", "j").collect()}
    expected = {(i, j): len(cells[i] & cells[j]) for i in "ab" for j in "cd"} | {(i, "all"): len(cells[i]) for i in "ab"} | {("far", "all"): 1e-6}
    assert got == pytest.approx(expected, rel=1e-6)


def test_shared_area_of_crossing_and_touching_triangles(spark):
    a = spark.createDataFrame([("t", "POLYGON ((0 0, 4 0, 0 4, 0 0))")] * 2, "i string, g1 string")
    b = spark.createDataFrame([("up", "POLYGON ((0 0, 4 4, 0 4, 0 0))"), ("beside", "POLYGON ((4 0, 4 4, 0 4, 4 0))"), ("none", None)], "j string, g2 string")
    assert [(r.j, r.shared_area, r.a_area) for r in shared_areas(a, b, "g1", "g2", "i", "j").collect()] == [("up", 4.0, 8.0)]


def test_nearest_sites_equal_all_pairs(spark):
    r = random.Random(9)
    sites = [(r.choice("xy"), r.gauss(0, 0.05), r.gauss(0, 0.05), f"s{i}") for i in range(150)]
    sites += [("x", 30.0, -20.0, "far"), ("x", 30.0, -20.0, "also far"), ("z", 1.0, 1.0, "alone"), ("x", 0.5, 0.5, "two"), ("x", -0.5, 0.5, "two")]
    places = [(r.choice("xy"), r.gauss(0, s), r.gauss(0, s)) for s in (0.02, 0.3, 20) for _ in range(150)] + [("z", -50.0, 80.0), ("none", 0.0, 0.0), ("x", 0.0, 0.5)]
    got = {(x.k, x.x, x.y): (x.distance, x.site) for x in nearest_site(spark.createDataFrame(places, "k string, x double, y double"),
           spark.createDataFrame(sites, "k string, x double, y double, site string"), ["k"], "x", "y", "site").collect()}
    expected = {(k, x, y): min((math.sqrt((x - a) * (x - a) + (y - b) * (y - b)), s) for j, a, b, s in sites if j == k) for k, x, y in places if k != "none"}
    assert got == expected


def test_places_around_a_dense_town_find_its_nearest_site(spark):
    """Places in the empty land around a town, far from its many sites, keep their rows and get the same site as by all pairs."""
    r = random.Random(4)
    sites = [("k", r.gauss(0, 0.01), r.gauss(0, 0.01), f"s{i:04}") for i in range(1500)] + [("k", 1.0, 1.0, "lone")]
    places = [("k", r.uniform(-1, 1), r.uniform(-1, 1), i) for i in range(300)]
    got = with_nearest_site(spark.createDataFrame(places * 2, "k string, x double, y double, i int"),
                            spark.createDataFrame(sites, "k string, x double, y double, site string"), ["k"], "x", "y", "site").collect()
    nearest = {i: min((math.sqrt((x - a) * (x - a) + (y - b) * (y - b)), s) for _, a, b, s in sites) for _, x, y, i in places}
    assert len(got) == 600 and {(g.i, g.distance, g.site) for g in got} == {(i, *best) for i, best in nearest.items()}
