"""Round trips through the daily file layouts, both write modes, and the job runners."""

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from wayline.plans import jobs as J
from wayline.plans import runners as RN
from wayline.sources import files as IO
from wayline.sources.tables import table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _layout(df, root, fmt="parquet", sep=","):
    for day in sorted(r[0] for r in df.select("file_date").distinct().collect()):
        part = df.where(F.col("file_date") == day).drop("file_date")
        if fmt == "csv":
            part.write.option("header", "false").option("sep", sep).csv(f"{root}/{day}")
        else:
            part.write.parquet(f"{root}/{day}")


def test_file_date_from_path(spark, scratch):
    df = spark.createDataFrame([("a", "1")], "agentId string, weight string")
    df.write.csv(f"{scratch}/w/20200115")
    df.write.csv(f"{scratch}/w/nodate")
    got = sorted((r.file_date or "") for r in IO.read_weights(spark, f"{scratch}/w").collect())
    assert got == ["", "20200115"]


def test_write_modes(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    IO.write_period(df, scratch, "20200101", "error")
    with pytest.raises(Exception):
        IO.write_period(df, scratch, "20200101", "error")
    IO.write_period(spark.createDataFrame([(2,), (3,)], "x int"), scratch, "20200101", "overwrite")
    assert spark.read.parquet(f"{scratch}/20200101").count() == 2


def test_period_validation():
    for bad in ["2020011", "20201301x", "abc", 20200101]:
        with pytest.raises(ValueError):
            IO.validate_day(bad)
    with pytest.raises(ValueError):
        IO.validate_month("202013")
    with pytest.raises(ValueError):
        IO.validate_state("12")


def test_stored_chain_equals_in_memory_chain(spark, root, scratch):
    trips = table(spark, root, "trips")
    weights = table(spark, root, "agent_weights").select("agentId", "weight", "file_date")
    hierarchy = table(spark, root, "geo_hierarchy")
    _layout(trips, f"{scratch}/trips")
    _layout(weights, f"{scratch}/weights", "csv")
    hierarchy.write.parquet(f"{scratch}/hierarchy")
    table(spark, root, "sa4_zones").write.parquet(f"{scratch}/sa4")
    days = sorted(r[0] for r in trips.select("file_date").distinct().collect() if r[0].startswith("202003"))
    for day in days:
        RN.run_day_trips_to_legs(spark, f"{scratch}/trips", f"{scratch}/weights", f"{scratch}/hierarchy", day,
                                 f"{scratch}/base", f"{scratch}/legs", f"{scratch}/ml")
    # a rerun of a day replaces its outputs
    RN.run_day_trips_to_legs(spark, f"{scratch}/trips", f"{scratch}/weights", f"{scratch}/hierarchy", days[0],
                             f"{scratch}/base", f"{scratch}/legs", f"{scratch}/ml")
    RN.run_monthly_legs(spark, f"{scratch}/ml", "202003", f"{scratch}/mlegs")
    with pytest.raises(Exception):
        RN.run_monthly_legs(spark, f"{scratch}/ml", "202003", f"{scratch}/mlegs")
    RN.run_leg_points(spark, f"{scratch}/mlegs", "202003", f"{scratch}/points")
    RN.run_leg_zones(spark, f"{scratch}/points", f"{scratch}/sa4", "202003", f"{scratch}/zoned")
    stored = spark.read.parquet(f"{scratch}/zoned/202003")
    RN.run_month_legs_to_zones(spark, f"{scratch}/trips", f"{scratch}/weights", f"{scratch}/hierarchy",
                               f"{scratch}/sa4", "202003", f"{scratch}/onepass")
    one_plan = spark.read.parquet(f"{scratch}/onepass/202003")
    wt = J.weighted_trips(trips, table(spark, root, "agent_weights"), hierarchy)
    mem = J.public(J.leg_zones_sa4(J.leg_points(J.monthly_legs(J.multimodal_legs(wt), "202003")),
                                   table(spark, root, "sa4_zones")))
    assert spark_rows(stored) == spark_rows(mem) == spark_rows(one_plan)
    base = IO.read_period(spark, f"{scratch}/base", "202003")
    assert spark_rows(base) == spark_rows(J.weighted_trips(trips, table(spark, root, "agent_weights"),
                                                           hierarchy).where(F.col("file_date").startswith("202003")))


def test_cell_report_round_trip(spark, root, scratch):
    cells = table(spark, root, "cell_inventory")
    _layout(cells, f"{scratch}/cells", "csv", "|")
    for name in ("sa1_boundaries", "suburb_boundaries"):
        table(spark, root, name).coalesce(1).write.option("header", "true").option("sep", "|").csv(f"{scratch}/{name}")
    day = cells.agg(F.min("file_date")).first()[0]
    RN.run_cell_zones(spark, f"{scratch}/cells", f"{scratch}/sa1_boundaries", f"{scratch}/suburb_boundaries",
                      day, f"{scratch}/report")
    files = [f for f in os.listdir(f"{scratch}/report/{day}") if f.endswith(".csv")]
    assert len(files) == 1
    back = spark.read.option("header", "true").csv(f"{scratch}/report/{day}")
    mem = J.cell_zones(cells, table(spark, root, "sa1_boundaries"), table(spark, root, "suburb_boundaries"), day=day)
    assert back.count() == mem.count()


def test_stay_reports(spark, root, scratch):
    stays = table(spark, root, "stays")
    _layout(stays, f"{scratch}/stays")
    table(spark, root, "geo_hierarchy").write.parquet(f"{scratch}/hierarchy")
    RN.run_home_stay_stats(spark, f"{scratch}/stays", f"{scratch}/hierarchy", "202003", "1", f"{scratch}/report")
    assert len([f for f in os.listdir(f"{scratch}/report") if f.endswith(".csv")]) == 1
    back = spark.read.option("header", "true").csv(f"{scratch}/report")
    mem = J.home_stay_stats(stays, table(spark, root, "geo_hierarchy"), "202003", "1")
    assert back.count() == mem.count()
    RN.run_home_stay_median_approx(spark, f"{scratch}/stays", f"{scratch}/hierarchy", "202003", "1", f"{scratch}/approx")
    assert len([f for f in os.listdir(f"{scratch}/approx") if f.endswith(".csv")]) == 1
    assert spark.read.option("header", "true").csv(f"{scratch}/approx").exceptAll(back).count() == 0 < back.count()
    RN.run_home_stay_stats_national(spark, f"{scratch}/stays", f"{scratch}/hierarchy", "202003", f"{scratch}/nat")
    states = [d for d in os.listdir(f"{scratch}/nat") if d.startswith("state=")]
    for d in states:
        assert len([f for f in os.listdir(f"{scratch}/nat/{d}") if f.endswith(".csv")]) == 1


def test_backfill_restart(spark, root, scratch):
    trips = table(spark, root, "trips")
    weights = table(spark, root, "agent_weights").select("agentId", "weight", "file_date")
    _layout(trips.where(F.col("file_date") <= "20200305"), f"{scratch}/trips")
    _layout(weights, f"{scratch}/weights", "csv")
    table(spark, root, "geo_hierarchy").write.parquet(f"{scratch}/h")
    args = (spark, f"{scratch}/trips", f"{scratch}/weights", f"{scratch}/h")
    assert RN.run_trip_period_backfill(*args, "20200301", "20200302", f"{scratch}/out") == ["20200301", "20200302"]
    assert RN.run_trip_period_backfill(*args, "20200301", "20200306", f"{scratch}/out") == \
        ["20200303", "20200304", "20200305", "20200306"]
    RN.run_trip_period_backfill(*args, "20200302", "20200302", f"{scratch}/out", rerun=True)
    got = RN.read_backfill(spark, f"{scratch}/out")
    wt = J.weighted_trips(trips, table(spark, root, "agent_weights"), table(spark, root, "geo_hierarchy"))
    exp = wt.where(F.col("file_date") <= "20200305")
    assert spark_rows(got) == spark_rows(exp)


def test_backfill_picks_up_late_days_and_empties_rerun_days(spark, root, scratch):
    trips = table(spark, root, "trips").where("file_date <= '20200303'")
    weights = table(spark, root, "agent_weights").select("agentId", "weight", "file_date").where("file_date <= '20200303'")
    table(spark, root, "geo_hierarchy").write.parquet(f"{scratch}/h")
    args = (spark, f"{scratch}/trips", f"{scratch}/weights", f"{scratch}/h", "20200301", "20200303", f"{scratch}/out")

    def days():
        return sorted(r.file_date for r in RN.read_backfill(spark, f"{scratch}/out").select("file_date").distinct().collect())

    _layout(trips.where("file_date <> '20200302'"), f"{scratch}/trips")
    _layout(weights.where("file_date <> '20200303'"), f"{scratch}/weights", "csv")
    RN.run_trip_period_backfill(*args)
    assert days() == ["20200301"]
    trips.where("file_date = '20200302'").drop("file_date").write.parquet(f"{scratch}/trips/20200302")
    weights.where("file_date = '20200303'").drop("file_date").write.csv(f"{scratch}/weights/20200303")
    assert RN.run_trip_period_backfill(*args) == ["20200302", "20200303"]
    assert days() == ["20200301", "20200302", "20200303"]
    # another state's trips take the place of all earlier rows of the day, also if there are none
    RN.run_trip_period_backfill(spark, f"{scratch}/trips", f"{scratch}/weights", f"{scratch}/h", "20200302", "20200302",
                                f"{scratch}/out", state="6", rerun=True)
    only = J.weighted_trips(trips, table(spark, root, "agent_weights"), table(spark, root, "geo_hierarchy"), state="6")
    got = RN.read_backfill(spark, f"{scratch}/out").where("file_date = '20200302'")
    assert spark_rows(got) == spark_rows(only.where("file_date = '20200302'"))


def test_a_backfill_without_trips_is_an_empty_table(spark, root, scratch):
    trips = table(spark, root, "trips")
    _layout(trips.where("file_date = '20200301'").withColumns({"startGeoUnitId": F.lit("0"), "endGeoUnitId": F.lit("0")}), f"{scratch}/trips")
    _layout(table(spark, root, "agent_weights").select("agentId", "weight", "file_date").where("file_date = '20200301'"), f"{scratch}/weights", "csv")
    table(spark, root, "geo_hierarchy").write.parquet(f"{scratch}/h")
    RN.run_trip_period_backfill(spark, f"{scratch}/trips", f"{scratch}/weights", f"{scratch}/h", "20200301", "20200302", f"{scratch}/out")
    got = RN.read_backfill(spark, f"{scratch}/out")
    assert got.collect() == [] and got.columns[-1] == "file_date"


def test_both_folder_namings_are_read(spark, scratch):
    spark.createDataFrame([("a", "1", "20200301"), ("b", "2", "20200302")], "agentId string, weight string, file_date string") \
        .write.partitionBy("file_date").csv(f"{scratch}/w")
    spark.createDataFrame([("c", "3")], "agentId string, weight string").write.csv(f"{scratch}/w/20200303")
    got = sorted((r.agentId, r.file_date) for r in IO.read_weights(spark, f"{scratch}/w", "202003").collect())
    assert got == [("a", "20200301"), ("b", "20200302"), ("c", "20200303")]
    assert IO.read_weights(spark, f"{scratch}/w", "20200302").count() == 1
