"""A table with one row per real trip, kept current while daily files arrive.

An agent starts one trip at an instant, so rows that agree on both are
deliveries of the same trip: repeats, corrections or late copies. The table
lies in parts, one for each day on which trips start. Added days rewrite only
the parts that they touch, each time into a new folder; a ledger names the
folder in force for each part and the days added so far. An update that stops
part way therefore changes nothing. Only one update may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.timezones import local_time
from wayline.plans.runners import _has_files

#: The columns of a delivery, in the order in which deliveries of one day are compared.
DELIVERED = ["endTime", "distance", "startGeoUnitId", "endGeoUnitId", "dominantMode", "listOfModes", "listOfLinks", "linksInfo"]

#: A row names a day that was added, or the run that holds a part; the run of the highest turn is in force.
LEDGER_SCHEMA = "day string, part long, run string, turn long"


def merged_deliveries(rows: DataFrame) -> DataFrame:
    """One row per trip: its latest delivery, the greatest of a day if tied, with first and last day and number of deliveries."""
    best = F.max(F.struct("last_file_date", *DELIVERED))
    return rows.groupBy("part", "agentId", "startTime").agg(
        best.alias("_best"), F.min("first_file_date").alias("first_file_date"), F.sum("deliveries").alias("deliveries")).select(
        "part", "agentId", "startTime", "_best.*", "first_file_date", "deliveries")


def _ledger(spark: SparkSession, root: str) -> tuple[set[str], dict[int, str], int]:
    """The days added so far, the run in force for each part, and the next turn. One entry per calendar day each."""
    if not _has_files(spark, f"{root}/_ledger"):
        return set(), {}, 1
    known = sorted(spark.read.schema(LEDGER_SCHEMA).parquet(f"{root}/_ledger").collect(), key=lambda r: r.turn)
    return {r.day for r in known if r.day is not None}, {r.part: r.run for r in known if r.part is not None}, known[-1].turn + 1


def _read_parts(spark: SparkSession, root: str, runs: dict[int, str]) -> DataFrame:
    if not runs:
        return spark.read.parquet(f"{root}/_columns")
    rows = spark.read.option("basePath", root).parquet(*[f"{root}/run={run}/part={part}" for part, run in runs.items()])
    return rows.withColumn("part", F.col("part").cast("long")).drop("run")


def add_trips(spark: SparkSession, trips: DataFrame, master_root: str) -> list[str]:
    """Add the days of ``trips`` (by ``file_date``) to the stored table and return those that were new.

    Days may come in any order. A day that was added before is left out, so
    adding it again changes nothing.
    """
    root = master_root.rstrip("/")
    added, runs, turn = _ledger(spark, root)
    new = sorted({r.file_date for r in trips.select("file_date").distinct().collect()} - added)
    day = F.floor(F.unix_micros("startTime") / F.lit(86_400_000_000)).cast("long")
    rows = trips.where(F.col("file_date").isin(new)).select(
        day.alias("part"), "agentId", "startTime", F.col("file_date").alias("last_file_date"), *DELIVERED,
        F.col("file_date").alias("first_file_date"), F.lit(1).cast("long").alias("deliveries"))
    rows.limit(0).write.mode("ignore").parquet(f"{root}/_columns")
    if not new:
        return []
    touched = [r.part for r in rows.select("part").distinct().collect()]
    known = _read_parts(spark, root, {p: runs[p] for p in touched if p in runs})
    run = f"r{uuid.uuid4().hex}"
    merged_deliveries(rows.unionByName(known)).repartition("part", F.pmod(F.xxhash64("agentId"), F.lit(16))).write.partitionBy("part").parquet(f"{root}/run={run}")
    entries = [(d, None, run, turn) for d in new] + [(None, p, run, turn) for p in touched]
    spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_ledger")
    return new


def read_trip_master(spark: SparkSession, master_root: str, hierarchy: DataFrame) -> DataFrame:
    """The stored table, each trip with the local date on which it began."""
    root = master_root.rstrip("/")
    rows = _read_parts(spark, root, _ledger(spark, root)[1])
    units = hierarchy.groupBy(F.col("geo_hierarchy_base_id").alias("_unit")).agg(F.min("state").alias("_state"))
    start = local_time(F.col("startTime"), F.col("_state"), ts_type=rows.schema["startTime"].dataType)
    return rows.join(units, F.col("startGeoUnitId") == F.col("_unit"), "left").select(
        "agentId", "startTime", "startGeoUnitId", "endGeoUnitId", "endTime", "distance", "dominantMode", "listOfModes", "listOfLinks", "linksInfo",
        "first_file_date", "last_file_date", "deliveries", F.to_date(start).alias("local_date"))
