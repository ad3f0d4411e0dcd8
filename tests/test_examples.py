"""Worked examples with small rows built here, including malformed and repeated ones."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from wayline.functions.timezones import local_time
from wayline.operators import legs as L
from wayline.operators import spatial as S
from wayline.operators import stays as ST
from wayline.operators import trips as TR
from wayline.operators import weighted as W
from wayline.plans import jobs as J
from wayline.plans import reports as RP

D = "2020-01-15"
# Route texts made up for the test, including malformed ones.
ROUTES = [
    (f"F/L1/{D} 08:00:00/{D} 08:02:00/100.5/0->B/L2/{D} 08:02:00/{D} 08:05:00/200/0",
     f"{D} 08:00:00", f"{D} 08:05:00", 300, ["L1", "L2"], 300.5),
    (f"F/L1/{D} 08:00:00/x/10->F/L2/{D} 08:04:00/x/20", f"{D} 08:00:00", f"{D} 08:04:00", 240, ["L1", "L2"], 30.0),
    (f"F/L1/{D} 08:00:00/{D} 08:01:00/bad/0", f"{D} 08:00:00", f"{D} 08:01:00", 60, ["L1"], None),
    ("F/L1", None, None, None, ["L1"], None),
    ("", None, None, None, [], None),
]


def test_route_rules(spark):
    df = spark.createDataFrame([(r[0],) for r in ROUTES], "routeTaken string")
    out = L.with_leg_totals(L.with_route_times(df)).collect()
    by_route = {r.routeTaken: r for r in out}
    for route, start, end, secs, links, dist in ROUTES:
        r = by_route[route]
        assert r.leg_start_time == start and r.leg_end_time == end
        assert r.leg_duration == secs
        assert r.leg_links == links
        assert r.leg_distance == dist


def test_segment_distance_forms(spark):
    # a made-up route whose distance fields are deliberately malformed
    route = "F/a/t/t/NaN/0->F/b/t/t/-/0->F/c/t/t/12,5/0->F/d/t/t//0->F/e/t/t/ 7.5 /0"
    df = spark.createDataFrame([(route,)], "routeTaken string")
    segs = L.explode_segments(df, keep=[]).orderBy("seg_pos").collect()
    vals = [s.seg_distance for s in segs]
    assert vals[0] != vals[0]  # NaN
    assert vals[1:4] == [None, None, None] and vals[4] == 7.5


def test_iso_time_parsed_leniently_but_no_strict_duration(spark):
    route = "F/L1/2020-01-15T08:00:00/2020-01-15T08:05:00.000/5/0"
    df = spark.createDataFrame([(route,)], "routeTaken string")
    r = L.with_route_times(df).first()
    assert r.leg_start_ts == datetime.datetime(2020, 1, 15, 8, 0)
    assert r.leg_duration is None


@pytest.mark.parametrize("state,jan,jul", [
    ("1", "2020-01-16 00:30:00", "2020-07-15 23:30:00"),
    ("2", "2020-01-16 00:30:00", "2020-07-15 23:30:00"),
    ("3", "2020-01-15 23:30:00", "2020-07-15 23:30:00"),
    ("4", "2020-01-16 00:00:00", "2020-07-15 23:00:00"),
    ("5", "2020-01-15 21:30:00", "2020-07-15 21:30:00"),
    ("6", "2020-01-16 00:30:00", "2020-07-15 23:30:00"),
    ("7", "2020-01-15 23:00:00", "2020-07-15 23:00:00"),
    ("8", "2020-01-16 00:30:00", "2020-07-15 23:30:00"),
    ("9", "2020-01-16 00:30:00", "2020-07-15 23:30:00"),
    (None, "2020-01-16 00:30:00", "2020-07-15 23:30:00"),
])
def test_local_time_by_state(spark, state, jan, jul):
    rows = [(datetime.datetime(2020, 1, 15, 13, 30), state), (datetime.datetime(2020, 7, 15, 13, 30), state)]
    df = spark.createDataFrame(rows, "ts timestamp, s string")
    got = [str(r[0]) for r in df.select(local_time(F.col("ts"), F.col("s"), ts_type=T.TimestampType())).collect()]
    assert got == [jan, jul]


def test_daylight_saving_end_shares_wall_clock(spark):
    rows = [(datetime.datetime(2020, 4, 4, 15, 30),), (datetime.datetime(2020, 4, 4, 16, 30),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = {str(r[0]) for r in df.select(local_time(F.col("ts"), F.lit("1"), ts_type=T.TimestampType())).collect()}
    assert got == {"2020-04-05 02:30:00"}


def test_weights_cleaning(spark):
    # made-up weight texts, junk included
    rows = [("a", t, "20200101") for t in ["2.7", "0.9", "0", "-1", "abc", "1e2", " 42.50 ", "NaN", "", None, "n/a"]]
    df = spark.createDataFrame(rows, "agentId string, weight string, file_date string")
    got = sorted(r.weight for r in TR.clean_weights(df).collect())
    assert got == [-1, 2, 42, 100]


def test_weighted_statistics_example(spark):
    rows = [("g", 2, 10.0), ("g", 1, 30.0), ("g", 1, 40.0), ("g", 3, None), ("g", 0, 99.0), ("g", -2, 1.0), ("g", None, 5.0)]
    df = spark.createDataFrame(rows, "k string, w int, x double")
    r = W.weighted_stats(df, ["k"], "x", "w", {"median": 0.5}, "n", "total", "mean").first()
    assert (r.n, r.total, r.mean, r.median) == (7, 90.0, 22.5, 10.0)


ZONES = [
    ("A", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"),
    ("B", "POLYGON ((10 0, 20 0, 10 10, 10 0))"),
    ("C", "MULTIPOLYGON (((8 8, 12 8, 12 12, 8 12, 8 8)), ((-4 -4, -2 -4, -2 -2, -4 -2, -4 -4)))"),
]
POINTS = [
    ((1.0, 1.0), {"A"}, {"A"}),
    ((2.0, 4.0), {"A"}, {"A"}),
    ((5.0, 5.0), set(), set()),
    ((4.0, 5.0), set(), {"A"}),
    ((0.0, 0.0), set(), {"A"}),
    ((10.0, 5.0), set(), {"A", "B"}),
    ((12.0, 2.0), {"B"}, {"B"}),
    ((18.0, 8.0), set(), set()),
    ((9.0, 9.0), {"A", "C"}, {"A", "C"}),
    ((-3.0, -3.0), {"C"}, {"C"}),
    ((None, 1.0), set(), set()),
    ((float("nan"), 1.0), set(), set()),
]


@pytest.mark.parametrize("cell_size", [0.7, 3.0, 50.0])
@pytest.mark.parametrize("boundary", [False, True])
def test_point_in_zone_cases(spark, cell_size, boundary):
    zones = spark.createDataFrame(ZONES, "zone string, geom string")
    cover = S.zone_layer(zones, "geom", {"zone": "zone"}, cell_size)
    pts = spark.createDataFrame([(i, p[0][0], p[0][1]) for i, p in enumerate(POINTS)], "i int, x double, y double")
    out = S.point_in_zone_join(pts, cover, F.col("x"), F.col("y"), "left", boundary, cell_size).collect()
    got = {}
    for r in out:
        got.setdefault(r.i, set())
        if r.zone is not None:
            got[r.i].add(r.zone)
    for i, (_, strict, inclusive) in enumerate(POINTS):
        assert got[i] == (inclusive if boundary else strict), (POINTS[i], got[i])


def test_leg_fans_out_over_overlapping_zones(spark):
    zones = spark.createDataFrame(ZONES, "origin_sa4 string, geom string").withColumns(
        {"origin_gcc": F.lit("g"), "origin_state": F.lit("1")})
    legs = spark.createDataFrame([("m", 9.0, 9.0, 9.0, 9.0), ("m", 1.0, 1.0, 1.0, 1.0), ("m", 1.0, 1.0, 1.0, 1.0)],
                                 "month string, sx double, sy double, ex double, ey double")
    from wayline.functions.geometry import point
    pts = legs.select("month", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("agentId", "string"), ("leg_mode", "string"), ("leg_start_date", "string"), ("leg_start_time", "string"),
        ("leg_end_time", "string"), ("leg_duration", "bigint"), ("leg_distance", "double"),
        ("listOflinks", "string"), ("weight", "int")]],
        point(F.col("sx"), F.col("sy")).alias("s_geom"), point(F.col("ex"), F.col("ey")).alias("e_geom"))
    out = J.leg_zones_sa4(pts, zones, cell_size=2.0)
    assert out.count() == 4 + 2


def test_mode_count_branches(spark):
    df = spark.createDataFrame([(None,), ([],), (["walk"],), (["walk", "walk"],)], "listOfModes array<string>")
    single = [r.listOfModes for r in TR.single_mode(df).collect()]
    multi = [r.listOfModes for r in TR.multi_mode(df).collect()]
    assert len(single) == 3 and multi == [["walk", "walk"]]


LEG = T.StructType([T.StructField(n, t) for n, t in [
    ("mode", T.StringType()), ("routeTaken", T.StringType()), ("startLon", T.DoubleType()),
    ("startLat", T.DoubleType()), ("endLon", T.DoubleType()), ("endLat", T.DoubleType())]])


def _wtrip(spark, rows):
    schema = T.StructType([
        T.StructField("agentId", T.StringType()), T.StructField("startTimeConverted", T.TimestampNTZType()),
        T.StructField("dominantMode", T.StringType()),
        *[T.StructField(f"{e}_{lv}", T.StringType()) for e in ("origin", "destination") for lv in ("state", "gcc", "sa4", "sa3")],
        T.StructField("listOfModes", T.ArrayType(T.StringType())), T.StructField("listOfLinks", T.ArrayType(T.StringType())),
        T.StructField("distance", T.DoubleType()), T.StructField("linksInfo", T.ArrayType(LEG)),
        T.StructField("weight", T.IntegerType()), T.StructField("file_date", T.StringType())])
    return spark.createDataFrame(rows, schema)


def test_duplicated_trip_doubles_leg(spark):
    route = ROUTES[0][0]
    leg = ("walk", route, 1.0, 2.0, 3.0, 4.0)
    row = ("a", datetime.datetime(2020, 1, 15, 19, 0), "walk", *["1"] * 8, ["walk", "bus"], ["L1", "L2"], 5.0,
           [leg], 3, "20200115")
    wt = _wtrip(spark, [row, row])
    legs = J.trip_legs(wt).collect()
    assert len(legs) == 1
    assert legs[0].leg_distance == 601.0 and legs[0].leg_links == ["L1", "L2", "L1", "L2"]
    ml = J.multimodal_legs(wt).collect()
    assert len(ml) == 1 and ml[0].leg_duration == 300 and ml[0].start_loc == "1.0,2.0"


def test_null_route_and_empty_legs_give_no_rows(spark):
    rows = [("a", datetime.datetime(2020, 1, 15), "walk", *["1"] * 8, ["walk", "bus"], None, 1.0,
             [("walk", None, 1.0, 1.0, 1.0, 1.0)], 1, "20200115"),
            ("b", datetime.datetime(2020, 1, 15), "walk", *["1"] * 8, ["walk", "bus"], None, 1.0, [], 1, "20200115"),
            ("c", datetime.datetime(2020, 1, 15), "walk", *["1"] * 8, ["walk", "bus"], None, 1.0, None, 1, "20200115")]
    wt = _wtrip(spark, rows)
    assert J.trip_legs(wt).count() == 0 and J.multimodal_legs(wt).count() == 0


def test_expand_by_weight_law(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", None), ("d", -2), ("e", 1)], "agent_id string, w int")
    out = W.expand_by_weight(df).collect()
    assert len(out) == 4
    assert sorted(r.new_id for r in out) == ["a_1", "a_2", "a_3", "e_1"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_zones_of_very_different_sizes_use_several_levels(spark, how):
    zones = spark.createDataFrame([
        ("big", "POLYGON ((0 0, 64 0, 64 64, 0 64, 0 0), (1 1, 1.5 1, 1.5 1.5, 1 1.5, 1 1))"),
        ("tiny", "POLYGON ((1 1, 1.5 1, 1.5 1.5, 1 1.5, 1 1))"),
        ("mid", "POLYGON ((30 30, 38 30, 38 38, 30 38, 30 30))"),
    ], "zone string, geom string")
    cover = S.zone_layer(zones, "geom", {"zone": "zone"}, 0.05)
    assert len(S.cover_levels(cover)) == 3
    pts = spark.createDataFrame([(0, 1.2, 1.2), (1, 10.0, 10.0), (2, 33.0, 33.0), (3, 70.0, 1.0), (4, 1.0, 1.2),
                                 (5, None, 2.0)], "i int, x double, y double")
    out = S.point_in_zone_join(pts, cover, F.col("x"), F.col("y"), how, False, 0.05).collect()
    got = sorted((r.i, r.zone) for r in out)
    exp = [(0, "tiny"), (1, "big"), (2, "big"), (2, "mid")]
    if how == "left":
        exp = sorted(exp + [(3, None), (4, None), (5, None)], key=lambda t: (t[0], t[1] or ""))
        got = sorted(got, key=lambda t: (t[0], t[1] or ""))
    assert got == exp


def test_split_by_mode_count_partitions(spark):
    df = spark.createDataFrame([(None,), ([],), (["a"],), (["a", "a"],), (["a", "b", "c"],)], "listOfModes array<string>")
    single, multi = TR.split_by_mode_count(df)
    assert single.count() + multi.count() == df.count() == 5
    assert single.join(multi, single.listOfModes.eqNullSafe(multi.listOfModes)).count() == 0


def test_leg_totals_with_and_without_merging(spark):
    route = ROUTES[0][0]
    df = spark.createDataFrame([("a", route, 2), ("a", route, 5), ("b", route, 1)], "k string, routeTaken string, weight int")
    unmerged = L.leg_totals(df).collect()
    assert len(unmerged) == 3 and all(r.leg_distance == 300.5 for r in unmerged)
    merged = {r.k: r for r in L.leg_totals(df, ["k", "routeTaken"]).collect()}
    assert merged["a"].leg_distance == 601.0 and merged["a"].weight == 5
    assert merged["a"].leg_links == ["L1", "L2", "L1", "L2"] and merged["b"].leg_links == ["L1", "L2"]


def test_weighted_quantile_lower_median(spark):
    df = spark.createDataFrame([("g", 1, 10.0), ("g", 1, 10.0), ("g", 1, 30.0), ("g", 1, 40.0)], "k string, w int, x double")
    assert W.weighted_quantile(df, ["k"], "x", "w", 0.5).first()["quantile"] == 10.0
    s = W.weighted_summary(df, ["k"], "x", "w").first()
    assert (s["count"], s["total"], s["mean"]) == (4, 90.0, 22.5)


def test_quantiles_of_a_large_group_of_distinct_values(spark):
    """One made-up group holds nearly all rows, all values distinct, with NaN and infinity at the end."""
    df = spark.range(20_001).selectExpr("CAST(NULL AS string) AS k", "CAST(1 + id % 3 AS int) AS w", "(id * 7919 % 20001) / 8D AS x").union(
        spark.createDataFrame([(None, 1, float("nan")), (None, 1, float("inf")), ("b", 2, 5.0), ("c", 1, None)], "k string, w int, x double"))
    levels = {"low": 0.0001, "mid": 0.5, "high": 0.99995, "last": 1.0}
    got = {r.k: r for r in W.weighted_stats(df, ["k"], "x", "w", levels).collect()}
    repeated = sorted(i * 7919 % 20001 / 8 for i in range(20_001) for _ in range(1 + i % 3)) + [float("inf"), float("nan")]
    for name, p in list(levels.items())[:3]:
        assert got[None][name] == repeated[-(-len(repeated) * round(p * 100_000) // 100_000) - 1]
    assert got[None]["last"] != got[None]["last"] and got["b"]["low"] == got["b"]["last"] == 5.0 and got["c"]["mid"] is None


def test_trip_duplicates_report(spark):
    """Made-up trips: one told twice, one told again with another end."""
    rows = [("d1", "a", 1, [0.0]), ("d1", "a", 1, [-0.0]), ("d1", "a", 2, [0.0]), ("d1", "b", 1, None), ("d1", "b", 1, []), ("d2", "a", 1, [0.0])]
    df = spark.createDataFrame(rows, "file_date string, agentId string, endTime int, linksInfo array<double>")
    assert {tuple(r) for r in RP.trip_duplicates_report(df).collect()} == {("d1", 5, 4, 1, 1), ("d2", 1, 1, 0, 0)}


def _stays(spark, rows):
    return spark.createDataFrame(rows, "agent_id string, home_sa2 string, work_sa2 string, stay_dur_mins double, "
                                       "w double, distance_from_home_1000 boolean, file_date string")


HIER = ("geo_hierarchy_base_id string, state string, gcc string, sa4 string, sa3 string, sa2 string, "
        "sa2_name string, sa3_name string, sa4_name string, gcc_name string")


def test_work_in_state_home_outside_is_absent(spark):
    stays = _stays(spark, [("a", "201011001", "101011001", 30.0, 2.0, True, "20200301"),
                           ("b", "101011001", None, 10.0, 3.7, True, "20200301"),
                           ("c", "101011001", None, 99.0, 0.6, True, "20200301"),
                           ("d", "101011001", None, 50.0, 1.0, None, "20200301")])
    h = spark.createDataFrame([("10101100101", "1", "1G", "101", "10101", "101011001", "Home ", "s3", "s4", "g"),
                               ("10101100102", "1", "1G", "101", "10101", "101011001", "Home", "s3", "s4", "g")], HIER)
    assert ST.near_home_stays(stays, "1").count() == 3
    out = J.home_stay_stats(stays, h).collect()
    # the agent with home outside the state is absent; a weight of 0.6 truncates to 0 and drops;
    # an SA2 spelt two ways gives two rows
    assert sorted((r.home_sa2, r.sa2_name, r.unique_agents, r.median_stay_duration) for r in out) == [
        ("101011001", "Home", 3, 10.0), ("101011001", "Home ", 3, 10.0)]


def test_dedupe_before_or_after_projection(spark):
    base = ("a", datetime.datetime(2020, 3, 1, 1), "walk", *["1"] * 8, ["walk"], ["L1"], 5.0, [], 2, "20200301")
    wt = _wtrip(spark, [base]).withColumns({"endGeoUnitId": F.lit("e"), "startGeoUnitId": F.lit("s"),
                                          "startTime": F.lit(None).cast("timestamp"),
                                          "endTime": F.lit(None).cast("timestamp")})
    # two rows that differ only in endTime: monthly_trips keeps both, single_mode_trips one
    wt2 = wt.limit(1).withColumn("endTime", F.lit(datetime.datetime(2020, 3, 1, 2)).cast("timestamp"))
    both = wt.limit(1).unionByName(wt2)
    assert J.monthly_trips(both).count() == 2
    assert J.single_mode_trips(both).count() == 1


def test_local_time_ignores_session_time_zone(spark):
    rows = [(datetime.datetime(2020, 1, 15, 13, 30), "5")]
    df = spark.createDataFrame(rows, "ts timestamp, s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(local_time(F.col("ts"), F.col("s"), ts_type=T.TimestampType()).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "2020-01-15 21:30:00"


def test_leg_duration_does_not_depend_on_the_session_time_zone(spark):
    from wayline.functions.routes import duration_seconds

    df = spark.createDataFrame([("2020-03-08 01:55:00", "2020-03-08 02:05:00"), ("2020-03-08 02:55:00", "2020-03-08 03:05:00"),
                                ("2020-03-08 23:59:00", "2020-03-09 00:01:00"), ("2020-03-08 10:00:01", "2020-03-08 10:00:00")], "a string, b string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", z)
            assert [r[0] for r in df.select(duration_seconds(df.a, df.b)).collect()] == [600, 600, 120, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_weights_may_stand_between_any_white_space(spark):
    from wayline.operators.trips import clean_weights

    rows = [("a", "\t42.5\n", "20200301"), ("b", " 3 ", "20200301"), ("c", "4 2", "20200301")]
    got = clean_weights(spark.createDataFrame(rows, "agentId string, weight string, file_date string")).collect()
    assert sorted((r.agentId, r.weight) for r in got) == [("a", 42), ("b", 3)]
