"""Runners: read one period from the file layout, run a job, store its output.

Inputs and outputs live one directory per period below a dataset root
(:mod:`wayline.sources.files`).  Each runner validates its period
arguments, reads only the directories of that period, and writes Parquet
(or one CSV report) for it, replacing an earlier run or failing if one is
present, as ``mode`` says.  Daily outputs are stored without their period
column, which is read back from the directory name.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.trips import WEIGHTED_TRIP_COLUMNS
from wayline.plans import jobs as J
from wayline.plans.areas import sa4_outlines
from wayline.sources import files as IO


#: The valid run of each finished day is that of the highest turn.
LEDGER_SCHEMA = "day string, run string, turn long"


def _days(first: str, last: str) -> list[str]:
    a = datetime.datetime.strptime(IO.validate_day(first), "%Y%m%d")
    b = datetime.datetime.strptime(IO.validate_day(last), "%Y%m%d")
    if b < a:
        raise ValueError(f"last day {last} is before first day {first}")
    return [(a + datetime.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]


def _has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds files. Any fault other than a missing path is raised."""
    try:
        return bool(spark.read.text(path).inputFiles())
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def weighted_trips_day(spark: SparkSession, trips_root: str, weights_root: str, hierarchy_path: str,
                       day: str, state: str = "1") -> DataFrame:
    """The day's weighted trips read from the daily trip and weight directories."""
    IO.validate_day(day)
    IO.validate_state(state)
    trips = IO.read_period(spark, trips_root, day)
    weights = IO.read_weights(spark, weights_root, day)
    return J.weighted_trips(trips, weights, spark.read.parquet(hierarchy_path), day=day, state=state)


def run_weighted_trips(spark: SparkSession, trips_root: str, weights_root: str, hierarchy_path: str,
                       day: str, out_root: str, state: str = "1", mode: str = "overwrite") -> str:
    wt = weighted_trips_day(spark, trips_root, weights_root, hierarchy_path, day, state)
    return IO.write_period(J.public(wt), out_root, day, mode)


def run_trip_legs(spark: SparkSession, base_root: str, day: str, out_root: str, mode: str = "overwrite") -> str:
    """Legs of all stored weighted trips of ``day``."""
    base = IO.read_period(spark, base_root, IO.validate_day(day))
    return IO.write_period(J.public(J.trip_legs(base)), out_root, day, mode)


def run_multimodal_legs(spark: SparkSession, base_root: str, day: str, out_root: str,
                        mode: str = "error") -> str:
    """Multi-mode legs of the stored weighted trips of ``day``."""
    base = IO.read_period(spark, base_root, IO.validate_day(day))
    return IO.write_period(J.public(J.multimodal_legs(base)), out_root, day, mode)


def run_day_trips_to_legs(spark: SparkSession, trips_root: str, weights_root: str, hierarchy_path: str,
                          day: str, base_root: str, legs_root: str, multimodal_root: str,
                          state: str = "1") -> DataFrame:
    """One day end to end: weighted trips, all-trip legs and multi-mode legs, each stored.

    A rerun replaces the day's three outputs.  The weighted trips are
    stored first and the legs read back from them, so the stored tables are
    exactly those the separate jobs would write.  Returns the multi-mode
    legs of the day, read from storage, with ``file_date``.
    """
    run_weighted_trips(spark, trips_root, weights_root, hierarchy_path, day, base_root, state)
    run_trip_legs(spark, base_root, day, legs_root, mode="overwrite")
    run_multimodal_legs(spark, base_root, day, multimodal_root, mode="overwrite")
    return IO.read_period(spark, multimodal_root, day)


def run_single_mode_trips(spark: SparkSession, base_root: str, month: str, out_root: str,
                          mode: str = "error") -> str:
    base = IO.read_month(spark, base_root, month)
    return IO.write_period(J.public(J.single_mode_trips(base, month)), out_root, month, mode)


def run_monthly_trips(spark: SparkSession, base_root: str, month: str, out_root: str,
                      mode: str = "error") -> str:
    base = IO.read_month(spark, base_root, month)
    return IO.write_period(J.public(J.monthly_trips(base, month)), out_root, month, mode)


def run_monthly_legs(spark: SparkSession, multimodal_root: str, month: str, out_root: str,
                     mode: str = "error") -> str:
    legs = IO.read_month(spark, multimodal_root, month)
    return IO.write_period(J.public(J.monthly_legs(legs, month)), out_root, month, mode)


def _read_month_table(spark: SparkSession, root: str, month: str) -> DataFrame:
    return spark.read.parquet(IO.period_path(root, IO.validate_month(month))).withColumn("month", F.lit(month))


def run_leg_points(spark: SparkSession, monthly_legs_root: str, month: str, out_root: str,
                   mode: str = "overwrite") -> str:
    legs = _read_month_table(spark, monthly_legs_root, month)
    return IO.write_period(J.public(J.leg_points(legs)), out_root, month, mode)


def run_leg_zones(spark: SparkSession, points_root: str, zones_path: str, month: str, out_root: str,
                  level: str = "sa4", mode: str = "overwrite") -> str:
    """Zoned legs of a month; ``zones_path`` is a Parquet boundary table with WKT ``geom``."""
    points = _read_month_table(spark, points_root, month)
    zones = spark.read.parquet(zones_path)
    levels = J.SA4_LEVELS if level == "sa4" else J.SA1_LEVELS
    return IO.write_period(J.public(J.leg_zones(points, zones, levels)), out_root, month, mode)


def run_month_legs_to_zones(spark: SparkSession, trips_root: str, weights_root: str, hierarchy_path: str,
                            zones_path: str, month: str, out_root: str, level: str = "sa4",
                            state: str = "1") -> str:
    """Raw daily files of a month to zoned multi-mode legs in one plan, replacing an earlier run."""
    IO.validate_month(month)
    trips = IO.read_month(spark, trips_root, month)
    weights = IO.read_weights(spark, weights_root, month)
    wt = J.weighted_trips(trips, weights, spark.read.parquet(hierarchy_path), state=state)
    points = J.leg_points(J.monthly_legs(J.multimodal_legs(wt), month))
    levels = J.SA4_LEVELS if level == "sa4" else J.SA1_LEVELS
    zoned = J.leg_zones(points, spark.read.parquet(zones_path), levels)
    return IO.write_period(J.public(zoned), out_root, month, "overwrite")


def run_cell_zones(spark: SparkSession, cells_root: str, sa1_path: str, suburb_path: str, day: str,
                   out_path: str) -> str:
    """One day's zoned cell inventory as one CSV report with a header, replacing the day's report."""
    IO.validate_day(day)
    cells = IO.read_cells(spark, cells_root, day)
    sa1 = IO.read_boundaries(spark, sa1_path)
    sub = IO.read_boundaries(spark, suburb_path)
    return IO.write_report(J.cell_zones(cells, sa1, sub, day=day), IO.period_path(out_path, day))


def run_home_stay_stats(spark: SparkSession, stays_root: str, hierarchy_path: str, month: str,
                        state: str, out_path: str) -> str:
    """A month's daily near-home stay statistics of ``state`` as one CSV report, replacing it."""
    IO.validate_month(month)
    IO.validate_state(state)
    stays = IO.read_month(spark, stays_root, month)
    stats = J.home_stay_stats(stays, spark.read.parquet(hierarchy_path), month, state)
    return IO.write_report(stats, out_path, order_by=["date", "home_sa2"])


def run_home_stay_median_approx(spark: SparkSession, stays_root: str, hierarchy_path: str, month: str,
                                state: str, out_path: str) -> str:
    """The report of :func:`run_home_stay_stats` for users who accept an approximate median."""
    IO.validate_month(month)
    IO.validate_state(state)
    stays = IO.read_month(spark, stays_root, month)
    stats = J.home_stay_median_approx(stays, spark.read.parquet(hierarchy_path), month, state)
    return IO.write_report(stats, out_path, order_by=["date", "home_sa2"])


def run_home_stay_stats_national(spark: SparkSession, stays_root: str, hierarchy_path: str, month: str,
                                 out_path: str) -> str:
    """Every state's statistics in one pass, one CSV report per state (``state=<S>`` folders)."""
    IO.validate_month(month)
    stays = IO.read_month(spark, stays_root, month)
    stats = J.home_stay_stats_national(stays, spark.read.parquet(hierarchy_path), month)
    return IO.write_report(stats, out_path, order_by=["date", "home_sa2"], partition_by=["state"])


def run_trip_period_backfill(spark: SparkSession, trips_root: str, weights_root: str, hierarchy_path: str,
                             first_day: str, last_day: str, out_root: str, state: str = "1",
                             rerun: bool = False, days_per_job: int = 7) -> list[str]:
    """The daily weighted-trip job for every day from ``first_day`` to ``last_day``.

    Days run in groups of ``days_per_job`` per Spark job; the job groups
    within each day, so the rows equal those of separate daily runs. Each
    group is stored in a folder of its own, ``<out_root>/run=<id>``. Then the
    ledger ``<out_root>/_finished`` names this run as the valid one of its
    days, so a run that stops part way leaves the earlier rows in force, and a
    rerun without rows empties its days.

    A restarted run skips the days in the ledger; ``rerun=True`` computes them
    anew. A day is finished only once both its trip and its weight files were
    there, so days that arrive late are picked up by a later run. Returns the
    days that were due.
    """
    IO.validate_state(state)
    ledger = f"{out_root.rstrip('/')}/_finished"
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).collect() if _has_files(spark, ledger) else []
    turn = 1 + max((r.turn for r in known), default=0)
    finished = set() if rerun else {r.day for r in known}
    todo = [d for d in _days(first_day, last_day) if d not in finished]
    there = [d for d in todo if all(_has_files(spark, IO.days_glob(root, [d])) for root in (trips_root, weights_root))]
    hierarchy = spark.read.parquet(hierarchy_path)
    for i in range(0, len(there), days_per_job):
        group, run = there[i:i + days_per_job], f"r{uuid.uuid4().hex}"
        trips, weights = IO.read_period(spark, trips_root, group), IO.read_weights(spark, weights_root, group)
        rows = J.weighted_trips(trips, weights, hierarchy, state=state)
        IO.write_days(rows, f"{out_root.rstrip('/')}/run={run}")
        rows.limit(0).write.mode("ignore").parquet(f"{out_root.rstrip('/')}/_columns")
        spark.createDataFrame([(d, run, turn) for d in group], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    return todo


def read_backfill(spark: SparkSession, out_root: str) -> DataFrame:
    """The stored backfill: each finished day's rows of its valid run, with ``file_date`` as text.

    Days without trips add nothing; where no day has any, the table is empty.
    """
    root = out_root.rstrip("/")
    if not _has_files(spark, f"{root}/run=*/file_date=*"):
        return spark.read.parquet(f"{root}/_columns").select(*WEIGHTED_TRIP_COLUMNS, "file_date")
    valid = (spark.read.schema(LEDGER_SCHEMA).parquet(f"{root}/_finished")
             .groupBy(F.col("day").alias("file_date")).agg(F.max_by("run", "turn").alias("run")))
    stored = spark.read.option("basePath", root).parquet(f"{root}/run=*/file_date=*")
    return (stored.withColumns({"file_date": F.col("file_date").cast("string"), "run": F.col("run").cast("string")})
            .join(valid, ["file_date", "run"]).select(*WEIGHTED_TRIP_COLUMNS, "file_date"))


def run_sa4_outlines(spark: SparkSession, sa1_boundaries_path: str, hierarchy_path: str, out_path: str) -> DataFrame:
    """The SA4 boundary table, stored as Parquet in place of an earlier one and read back."""
    sa4_outlines(spark.read.parquet(sa1_boundaries_path), spark.read.parquet(hierarchy_path)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
