"""Plan checks: the physical plans use equi-joins, stay in the JVM and push work to the scan."""

import os
import re

import pytest

from wayline.operators.legs import explode_segments
from wayline.plans import catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


QUERIES = [n for n in dir(catalog) if not n.startswith("_") and callable(getattr(catalog, n))
           and getattr(getattr(catalog, n), "__module__", "") == catalog.__name__]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_cartesian(spark, root, name):
    p = plan(getattr(catalog, name)(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{name}: {bad}"


def test_spatial_join_is_equi_join(spark, root):
    p = plan(catalog.leg_zones_sa1(spark, root))
    assert "SortMergeJoin" in p or "BroadcastHashJoin" in p or "ShuffledHashJoin" in p


def test_a_cover_above_the_threshold_is_not_broadcast(spark, root):
    """The boundary file is far smaller than its cover, whose size decides."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold, joined in (("100MB", "BroadcastHashJoin"), ("1MB", "SortMergeJoin")):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            assert joined in plan(catalog.point_in_zone_left(spark, root)).split("InMemoryTableScan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_stay_statistics_do_not_repeat_rows(spark, root):
    p = plan(catalog.home_stay_stats(spark, root))
    assert "Generate" not in p and "Expand" not in p


def test_unmerged_leg_totals_need_no_exchange(spark, root):
    assert "Exchange" not in plan(catalog.leg_totals_unmerged(spark, root))


def test_scan_prunes_columns(spark, root):
    df = catalog.near_home_stays(spark, root)
    p = plan(df)
    assert "coords" not in p.split("ReadSchema")[-1].split("\n")[0]
    assert "PushedFilters" in p


def test_point_queries_do_not_read_route_text(spark, root):
    p = plan(catalog.point_in_zone_strict(spark, root))
    trips_scan = [line for line in p.split("\n") if "trips.parquet" in line and "ReadSchema" in line]
    assert trips_scan and all("routeTaken" not in line for line in trips_scan)


def _parts(df, operator: str) -> list[str]:
    """The details that a formatted plan gives for each ``operator``."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return [p for p in df._jdf.queryExecution().explainString(mode).split("\n\n")
            if f") {operator}" in p.strip().split("\n")[0]]


def test_repeats_are_found_without_shuffling_route_text(spark, root):
    for query in (catalog.monthly_trips, catalog.trip_duplicates_report):
        df = query(spark, root)
        scanned = {c for p in _parts(df, "Scan") for c in re.findall(r"linksInfo#\d+", p)}
        moved = {c for p in _parts(df, "Exchange") for c in re.findall(r"linksInfo#\d+", p)}
        assert scanned and moved and not scanned & moved
    assert len(_parts(df, "Scan")) == 1


def test_quantiles_order_no_whole_group(spark, root):
    windows = _parts(catalog.trip_distance_by_mode(spark, root), "Window")
    over_values = [w for w in windows if re.search(r"windowspecdefinition\([^)]*distance#\d+ ASC", w)]
    assert over_values and all(re.search(r"windowspecdefinition\(_key#\d+, _range#\d+", w) for w in over_values)


@pytest.mark.parametrize("name,source", [("trip_distance_by_mode", "trips"), ("leg_duration_quantiles_approx", "trips"), ("home_stay_stats", "stays")])
def test_quantiles_read_their_input_once(spark, data_dir, name, source):
    df = getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    column = {"trips": "startGeoUnitId", "stays": "stay_dur_mins"}[source]
    assert sum("Scan parquet" in line and column in line for line in plan.splitlines()) == 1


def test_conditions_on_segments_do_not_read_the_route_again(spark):
    """Parsing is the main cost of segments: conditions on their fields must use what was parsed."""
    legs = spark.createDataFrame([("F/L1/2020-03-01 01:00:00/2020-03-01 01:01:00/10/0",)], "routeTaken string")
    seg = explode_segments(legs, [], times=True).where("link is not null and exit > enter and seg_distance > 0")
    conditions = [line for line in seg._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert seg.count() == 1 and conditions and not any("split(" in c or "RLIKE" in c for c in conditions)
