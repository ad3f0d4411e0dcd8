"""Streaming jobs: late files merge into their day, and restarts neither lose nor repeat rows."""

import datetime

from pyspark.sql import functions as F

from compare import spark_rows
from wayline.plans import jobs as J
from wayline.streaming import jobs as SJ

LEG = "struct<mode:string,routeTaken:string,startLon:double,startLat:double,endLon:double,endLat:double>"
TRIP_SCHEMA = (f"agentId string, startGeoUnitId string, endGeoUnitId string, startTime timestamp, "
               f"endTime timestamp, distance double, dominantMode string, listOfModes array<string>, "
               f"listOfLinks array<string>, linksInfo array<{LEG}>, file_date string")


def _trip(agent, day, minute, route_links):
    """A made-up trip of two legs over the given links."""
    start = datetime.datetime(2020, 3, int(day[-2:]), 1, minute)
    route = "->".join(f"F/{l}/2020-03-{day[-2:]} 01:{minute:02d}:00/2020-03-{day[-2:]} 01:{minute + 1:02d}:00/10/0"
                      for l in route_links)
    legs = [("walk", route, 151.0, -33.8, 151.1, -33.9), ("bus", route, 151.1, -33.9, 151.2, -33.9)]
    return (agent, "u1", "u2", start, start, 100.0, "bus", ["walk", "bus"], list(route_links), legs, day)


def test_late_file_merges_into_its_day_and_restart_adds_nothing(spark, scratch):
    weights = spark.createDataFrame([("a", "2", "20200301"), ("a", "3", "20200302"), ("b", "1", "20200301")],
                                    "agentId string, weight string, file_date string")
    hierarchy = spark.createDataFrame([("u1", "1", "1G", "101", "10101", "101011001", "n", "n", "n", "n"),
                                       ("u2", "1", "1G", "102", "10201", "102011001", "n", "n", "n", "n")],
                                      "geo_hierarchy_base_id string, state string, gcc string, sa4 string, sa3 string, "
                                      "sa2 string, sa2_name string, sa3_name string, sa4_name string, gcc_name string")
    first = [_trip("a", "20200301", 5, ["L1", "L2"]), _trip("b", "20200301", 9, ["L3"]),
             _trip("a", "20200302", 7, ["L4"])]
    # a late copy of a trip of the first day: its legs must merge with the earlier ones
    late = [_trip("a", "20200301", 5, ["L1", "L2"])]
    src, out, ckpt, stage = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/stage"
    spark.createDataFrame(first, TRIP_SCHEMA).write.partitionBy("file_date").parquet(src)
    schema = spark.createDataFrame(first, TRIP_SCHEMA).schema
    run = lambda: SJ.multimodal_legs_stream(spark, src, schema, weights, hierarchy, out, ckpt, stage,
                                           files_per_batch=1).awaitTermination()
    run()
    spark.createDataFrame(late, TRIP_SCHEMA).write.mode("append").partitionBy("file_date").parquet(src)
    run()
    run()
    expected_schema = J.multimodal_legs(J.weighted_trips(spark.createDataFrame(first, TRIP_SCHEMA), weights,
                                                         hierarchy)).schema
    got = SJ.read_stream_output(spark, out, expected_schema)
    all_trips = spark.createDataFrame(first + late, TRIP_SCHEMA)
    exp = J.multimodal_legs(J.weighted_trips(all_trips, weights, hierarchy))
    assert spark_rows(got) == spark_rows(exp)
    doubled = got.where((F.col("agentId") == "a") & (F.col("file_date") == "20200301")).collect()
    assert {tuple(r.leg_links) for r in doubled} == {("L1", "L2", "L1", "L2")}


def test_weighted_trips_stream_counts_each_file_once(spark, scratch):
    weights = spark.createDataFrame([("a", "2", "20200301"), ("a", "3", "20200302")],
                                    "agentId string, weight string, file_date string")
    hierarchy = spark.createDataFrame([("u1", "1", "1G", "101", "10101")],
                                      "geo_hierarchy_base_id string, state string, gcc string, sa4 string, sa3 string")
    rows = [_trip("a", "20200301", 5, ["L1"]), _trip("a", "20200302", 6, ["L2"])]
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    df.write.partitionBy("file_date").parquet(src)
    for _ in range(3):
        SJ.weighted_trips_stream(spark, src, df.schema, weights, hierarchy, out, ckpt).awaitTermination()
    got = SJ.read_stream_output(spark, out, J.weighted_trips(df, weights, hierarchy).schema)
    assert sorted((r.file_date, r.weight) for r in got.collect()) == [("20200301", 2), ("20200302", 3)]


def test_weights_are_not_gathered_for_each_batch(spark, scratch, capsys):
    """Every micro-batch joins all weights: they are shuffled, as a broadcast would pass through the driver each time."""
    weights = spark.createDataFrame([("a", "2", "20200301")], "agentId string, weight string, file_date string")
    hierarchy = spark.createDataFrame([("u1", "1", "1G", "101", "10101")], "geo_hierarchy_base_id string, state string, gcc string, sa4 string, sa3 string")
    df = spark.createDataFrame([_trip("a", "20200301", 5, ["L1"])], TRIP_SCHEMA)
    df.write.partitionBy("file_date").parquet(f"{scratch}/in")
    for q in (SJ.weighted_trips_stream(spark, f"{scratch}/in", df.schema, weights, hierarchy, f"{scratch}/out", f"{scratch}/ckpt"),
              SJ.multimodal_legs_stream(spark, f"{scratch}/in", df.schema, weights, hierarchy, f"{scratch}/legs", f"{scratch}/ckpt2", f"{scratch}/stage")):
        q.awaitTermination()
        capsys.readouterr()
        q.explain()
        assert "SortMergeJoin [agentId" in capsys.readouterr().out


def test_stay_statistics_stream_updates_a_date_when_late_rows_arrive(spark, scratch):
    hierarchy = spark.createDataFrame(
        [("10101100101", "1", "1G", "101", "10101", "101011001", "Home", "s3", "s4", "g")],
        "geo_hierarchy_base_id string, state string, gcc string, sa4 string, sa3 string, sa2 string, "
        "sa2_name string, sa3_name string, sa4_name string, gcc_name string")
    schema = ("agent_id string, home_sa2 string, work_sa2 string, stay_dur_mins double, w double, "
              "distance_from_home_1000 boolean, file_date string")
    first = [("a", "101011001", None, 10.0, 2.0, True, "20200301"), ("b", "101011001", None, 30.0, 1.0, True, "20200301"),
             ("c", "101011001", None, 20.0, 1.0, True, "20200302")]
    late = [("d", "101011001", None, 40.0, 5.0, True, "20200301")]
    src, out, ckpt, stage = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/stage"
    df = spark.createDataFrame(first, schema)
    df.write.partitionBy("file_date").parquet(src)
    run = lambda: SJ.home_stay_stats_stream(spark, src, df.schema, hierarchy, out, ckpt, stage,
                                           files_per_batch=1).awaitTermination()
    run()
    spark.createDataFrame(late, schema).write.mode("append").partitionBy("file_date").parquet(src)
    run()
    run()
    got = SJ.read_stream_output(spark, out, J.home_stay_stats(df, hierarchy).schema)
    exp = J.home_stay_stats(spark.createDataFrame(first + late, schema), hierarchy)
    assert spark_rows(got) == spark_rows(exp)
    day1 = got.where(F.col("date") == "20200301").first()
    assert (day1.unique_agents, day1.median_stay_duration) == (8, 40.0)
