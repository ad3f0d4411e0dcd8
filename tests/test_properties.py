"""Properties checked on generated rows against brute-force versions."""

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayline.operators import spatial as S
from wayline.operators import weighted as W

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-2, 6)),
              st.one_of(st.none(), st.integers(0, 20).map(float))),
    min_size=0, max_size=40)


def _brute(rows, p):
    groups = defaultdict(list)
    for k, w, x in rows:
        if w is not None and w >= 1:
            groups[k].extend([x] * w)
    out = {}
    for k, xs in groups.items():
        vals = sorted(x for x in xs if x is not None)
        total = sum(vals) if vals else None
        mean = total / len(vals) if vals else None
        q = vals[math.ceil(p * len(vals)) - 1] if vals else None
        out[k] = (len(xs), total, mean, q)
    return out


@SETTINGS
@given(rows_strategy, st.sampled_from([0.1, 0.25, 0.5, 0.75, 0.9]))
def test_weighted_stats_equal_repeated_rows(spark, rows, p):
    df = spark.createDataFrame(rows, "k string, w int, x double")
    got = {r.k: (r.n, r.total, r.mean, r.q) for r in
           W.weighted_stats(df, ["k"], "x", "w", {"q": p}, "n", "total", "mean").collect()}
    exp = _brute(rows, p)
    assert set(got) == set(exp)
    for k in exp:
        n, total, mean, q = got[k]
        en, etotal, emean, eq = exp[k]
        assert n == en and q == eq
        assert (total is None) == (etotal is None) and (total is None or math.isclose(total, etotal))
        assert (mean is None) == (emean is None) and (mean is None or math.isclose(mean, emean))


def _inside(rings, x, y, boundary):
    inside = False
    for pts in rings:
        for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
            cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return boundary
            if ((y1 > y) != (y2 > y)) and ((cross > 0) == (y2 > y1)):
                inside = not inside
    return inside


def _star(cx, cy, r1, r2, n):
    pts = []
    for i in range(2 * n):
        a = math.pi * i / n
        r = r1 if i % 2 == 0 else r2
        pts.append((round(cx + r * math.cos(a), 3), round(cy + r * math.sin(a), 3)))
    return pts + [pts[0]]


@SETTINGS
@given(st.floats(0.05, 3.0), st.lists(st.tuples(st.integers(-40, 40), st.integers(-40, 40)), min_size=1, max_size=60),
       st.booleans())
def test_spatial_join_equals_brute_force(spark, cell_size, coords, boundary):
    shapes = {"s": [_star(0, 0, 3, 1.2, 5)], "h": [_star(1, 1, 2.5, 2.0, 4), _star(1, 1, 0.8, 0.6, 3)[::-1]]}
    wkt = {k: "POLYGON (" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in v) + ")"
           for k, v in shapes.items()}
    zones = spark.createDataFrame(list(wkt.items()), "zone string, geom string")
    cover = S.zone_layer(zones, "geom", {"zone": "zone"}, cell_size)
    pts = [(i, x / 10, y / 10) for i, (x, y) in enumerate(coords)]
    # add exact vertices so border handling is exercised
    pts += [(1000 + j, x, y) for j, (x, y) in enumerate(shapes["s"][0][:3])]
    df = spark.createDataFrame(pts, "i int, x double, y double")
    got = {(r.i, r.zone) for r in S.point_in_zone_join(df, cover, F.col("x"), F.col("y"), "inner",
                                                       boundary, cell_size).collect()}
    exp = {(i, z) for i, x, y in pts for z, rings in shapes.items() if _inside(rings, x, y, boundary)}
    assert got == exp


def test_distinct_agent_sketch_is_exact_when_small_and_close_when_large(spark):
    from wayline.plans import reports as RP

    # made-up trips: group g holds g*g*7 + 1 distinct agent ids, each seen three times
    ids = spark.range(0, 60).selectExpr("id AS g").selectExpr("g", "explode(sequence(0, CAST(g * g * 7 AS INT))) AS k")
    trips = (ids.selectExpr("md5(concat(g, '-', k)) AS agentId", "concat('u', g) AS startGeoUnitId",
                            "'20200301' AS file_date")
             .selectExpr("*", "explode(array(1, 2, 3)) AS r").drop("r"))
    hierarchy = spark.range(0, 60).selectExpr("concat('u', id) AS geo_hierarchy_base_id", "concat('s', id) AS sa2")
    got = {r.origin_sa2: r.agents for r in RP.distinct_agents_approx(trips, hierarchy).collect()}
    for g in range(60):
        exact = g * g * 7 + 1
        est = got[f"s{g}"]
        assert est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 60), st.integers(0, 300).map(float)), min_size=1, max_size=80))
def test_sketch_median_is_within_its_rank_bound(spark, rows):
    df = spark.createDataFrame([("g", f"a{i}", w, x) for i, (w, x) in enumerate(rows)],
                               "k string, agent_id string, w int, x double")
    v = W.sketch_median_of_replicas(df, ["k"], "x", "w", "agent_id").first()["_median"]
    total = sum(w for w, _ in rows)
    e = math.ceil(total / 10000)
    below = sum(w for w, x in rows if x < v)
    rank = sum(w for w, x in rows if x <= v)
    assert v in {x for _, x in rows}
    assert below <= total / 2 + e and rank >= total / 2 - e
