"""Planning tables and the trip master on small made-up rows, counted by hand."""

import datetime as dt
import itertools

from wayline.plans import mobility as M
from wayline.plans import trip_master as TM

AREAS = "geo_hierarchy_base_id string, sa2 string, sa3 string, sa4 string, state string"


def test_small_flows_are_merged_until_enough_agents_stand_behind_them(spark):
    """Ten agents from a to b; six from a to c and six from d to b, which only meet at SA3; two that never reach ten."""
    units = [("a", "11", "1x", "1", "1"), ("b", "12", "1y", "1", "1"), ("c", "13", "1y", "1", "1"), ("d", "14", "1x", "1", "1"), ("e", "21", "2x", "2", "2")]
    flows = [(f"p{i}", "a", "b") for i in range(10)] + [(f"q{i}", "a", "c") for i in range(6)] + [(f"r{i}", "d", "b") for i in range(6)] + [
        ("s1", "a", "e"), ("s2", "a", "e"), ("p1", "a", "nowhere"), ("p0", "a", "b")]
    rows = [(agent, a, b, 3, "20200301") for agent, a, b in flows] + [("weightless", "a", "c", 0, "20200301"), ("p0", "a", "b", 3, "20200302")]
    trips = spark.createDataFrame(rows, "agentId string, startGeoUnitId string, endGeoUnitId string, weight int, file_date string")
    got = {tuple(r) for r in M.od_release(trips, spark.createDataFrame(units, AREAS)).collect()}
    assert got == {("202003", "sa2", "11", "12", 10, 10, 30), ("202003", "sa3", "1x", "1y", 12, 12, 36)}


def test_a_day_is_divided_among_activities(spark):
    """An agent at home up to 8:00, on the way from 7:30 to 9:00, at work until 17:00, and elsewhere over midnight."""
    t = dt.datetime
    stays = [("p", "1", "7", 2.9, True, t(2020, 6, 1, 0), t(2020, 6, 1, 8), "9,9"), ("p", "1", "7", 1.0, False, t(2020, 6, 1, 8, 30), t(2020, 6, 1, 17), "0.5,0.5"),
             ("p", "1", "7", 1.0, False, t(2020, 6, 1, 23), t(2020, 6, 2, 1), "9,9"), ("p", "1", "7", 9.0, False, t(2020, 6, 1, 12), t(2020, 6, 1, 12), "9,9"),
             ("light", "1", "7", 0.9, True, t(2020, 6, 1, 0), t(2020, 6, 1, 8), None)]
    s = spark.createDataFrame(stays, "agent_id string, home_sa2 string, work_sa2 string, w double, distance_from_home_1000 boolean, "
                                     "in_time_local timestamp_ntz, out_time_local timestamp_ntz, coords string")
    trips = spark.createDataFrame([("p", "u")], "agentId string, startGeoUnitId string").selectExpr(
        "*", "timestamp_seconds(1590960600) as startTime", "timestamp_seconds(1590966000) as endTime")  # 7:30 and 9:00 in Sydney
    areas = spark.createDataFrame([("u", "1", "1", "1", "1")], AREAS)
    zones = spark.createDataFrame([("7", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))")], "SA2_MAIN16 string, geometry string")
    got = {(r.date.day, r.persons): tuple(r)[3:] for r in M.time_use(s, trips, areas, zones).collect()}
    assert got == {(1, 2): (90, 450, 480, 60, 360), (2, 1): (0, 0, 0, 60, 1380)}


def test_trip_master_is_the_same_in_any_order_of_days(spark, scratch):
    """One trip delivered on three days, corrected on the last, and twice on that day; and one trip that arrives late."""
    start = "timestamp_seconds(1583020800)"  # 1 March 2020, 11:00 in Sydney
    rows = [("p", 5.0, "20200301"), ("p", 5.0, "20200302"), ("p", 4.0, "20200303"), ("p", None, "20200303"), ("late", 1.0, "20200303")]
    trips = spark.createDataFrame(rows, "agentId string, distance double, file_date string").selectExpr(
        "*", f"{start} as startTime", f"{start} as endTime", "'u' as startGeoUnitId", "'u' as endGeoUnitId", "'car' as dominantMode",
        "array('car') as listOfModes", "array('x') as listOfLinks", "array(named_struct('mode', 'car')) as linksInfo")
    areas = spark.createDataFrame([("u", "1", "1", "1", "1")], AREAS)
    for i, days in enumerate(itertools.permutations(["20200301", "20200302", "20200303"], 3)):
        if i % 2:
            continue
        for day in (*days, days[0]):
            TM.add_trips(spark, trips.where(f"file_date = '{day}'"), f"{scratch}/{i}")
        got = {(r.agentId, r.distance, r.first_file_date, r.last_file_date, r.deliveries, str(r.local_date)) for r in TM.read_trip_master(spark, f"{scratch}/{i}", areas).collect()}
        assert got == {("p", 4.0, "20200301", "20200303", 4, "2020-03-01"), ("late", 1.0, "20200303", "20200303", 1, "2020-03-01")}
    assert TM.add_trips(spark, trips, f"{scratch}/0") == []
    TM.add_trips(spark, trips.limit(0), f"{scratch}/none")
    assert TM.read_trip_master(spark, f"{scratch}/none", areas).count() == 0
