"""Daily and monthly file layouts.

Inputs and outputs are stored one directory per period below a dataset
root: ``<root>/<YYYYMMDD>/`` for a day (``<root>/file_date=<YYYYMMDD>/``
is read as well), and a month is every day directory whose name starts
with ``YYYYMM``.  The period of a row is taken from the path of the file it
was read from, below the dataset root.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wayline.schemas import CELL_FIELDS

DAY_PATTERN = re.compile(r"^[0-9]{8}$")
MONTH_PATTERN = re.compile(r"^[0-9]{6}$")


def validate_day(day: str) -> str:
    """A day is text YYYYMMDD naming a calendar date."""
    if not isinstance(day, str) or not DAY_PATTERN.match(day):
        raise ValueError(f"day must be text YYYYMMDD, got {day!r}")
    datetime.datetime.strptime(day, "%Y%m%d")
    return day


def validate_month(month: str) -> str:
    """A month is text YYYYMM naming a calendar month."""
    if not isinstance(month, str) or not MONTH_PATTERN.match(month) or not 1 <= int(month[4:]) <= 12:
        raise ValueError(f"month must be text YYYYMM, got {month!r}")
    return month


def validate_state(state: str) -> str:
    """A state is one digit, as the first character of area codes."""
    if not isinstance(state, str) or not re.match(r"^[0-9]$", state):
        raise ValueError(f"state must be one digit as text, got {state!r}")
    return state


def period_path(root: str, period: str) -> str:
    return root.rstrip("/") + "/" + period


def file_date_from_path(root: str) -> Column:
    """First eight consecutive digits of the directories between ``root`` and the file; NULL if none.

    The file name itself is not searched: generated part-file names can
    hold long digit runs.
    """
    root_tail = root.rstrip("/")
    if "://" in root_tail:
        root_tail = root_tail.split("://", 1)[1]
        root_tail = root_tail[root_tail.index("/"):] if "/" in root_tail else ""
    path = F.col("_metadata.file_path")
    # _metadata.file_path is a URI; locate the root's path inside it and keep what follows.
    below = F.substring(path, F.instr(path, root_tail) + len(root_tail), 1 << 20)
    folders = F.regexp_replace(below, r"/[^/]*$", "")
    found = F.regexp_extract(folders, r"([0-9]{8})", 1)
    return F.when(F.instr(path, root_tail) > 0, F.nullif(found, F.lit("")))


def with_file_date(df: DataFrame, root: str) -> DataFrame:
    """Adds ``file_date`` from the path of each row's file below ``root`` (at the scan)."""
    return df.withColumn("file_date", file_date_from_path(root))


def days_glob(root: str, days: list[str]) -> str:
    """Folders of several days at once, in either folder naming."""
    for d in days:
        validate_day(d)
    return period_path(root, "{,file_date=}{" + ",".join(days) + "}")


def period_glob(root: str, period: str | None) -> str:
    """Folders of one day, one month or every period, in either folder naming."""
    if period is None:
        return period_path(root, "*")
    return period_path(root, "{,file_date=}" + (period if len(period) == 8 else period + "*"))



def read_period(spark: SparkSession, root: str, period: str | list[str] | None = None) -> DataFrame:
    """Parquet rows of one day, one month (``YYYYMM``), a list of days or every period, with file_date."""
    if isinstance(period, list):
        path = days_glob(root, period)
    else:
        if period is not None:
            (validate_day if len(period) == 8 else validate_month)(period)
        path = period_glob(root, period)
    return spark.read.parquet(path).withColumn("file_date", file_date_from_path(root))


def read_month(spark: SparkSession, root: str, month: str) -> DataFrame:
    return read_period(spark, root, validate_month(month))


WEIGHT_SCHEMA = StructType([StructField("agentId", StringType()), StructField("weight", StringType())])


def read_weights(spark: SparkSession, root: str, period: str | list[str] | None = None) -> DataFrame:
    """Headerless comma CSV weight files: agent id and weight text, dated by path.

    Only the first two fields are used; further fields are ignored.
    """
    df = (spark.read.schema(WEIGHT_SCHEMA).option("header", "false").option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .csv(days_glob(root, period) if isinstance(period, list) else period_glob(root, period)))
    return df.withColumn("file_date", file_date_from_path(root))


CELL_SCHEMA = StructType([StructField(c, StringType()) for c in CELL_FIELDS])


def read_cells(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Headerless pipe-delimited cell inventory files of 28 named fields, dated by path."""
    df = (spark.read.schema(CELL_SCHEMA).option("header", "false").option("sep", "|")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .csv(period_glob(root, period)))
    return df.withColumn("file_date", file_date_from_path(root))


def read_boundaries(spark: SparkSession, path: str, rename: dict[str, str] | None = None) -> DataFrame:
    """Pipe-delimited boundary file with a header row and a WKT column; columns renamed."""
    df = (spark.read.option("header", "true").option("sep", "|")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    for old, new in (rename or {}).items():
        df = df.withColumnRenamed(old, new)
    return df


def write_period(df: DataFrame, root: str, period: str, mode: str = "overwrite") -> str:
    """Parquet for one period; ``mode`` is ``overwrite`` or ``error`` (fail if present)."""
    if mode not in ("overwrite", "error", "errorifexists"):
        raise ValueError(f"write mode must be overwrite or error, got {mode!r}")
    path = period_path(root, period)
    df.write.mode(mode).parquet(path)
    return path


def write_days(df: DataFrame, root: str, day_col: str = "file_date") -> None:
    """Parquet partitioned by day: each day present is replaced, others kept.

    Writes ``<root>/file_date=<D>/`` directories with dynamic partition
    overwrite, so rerunning a day replaces exactly that day's rows.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(day_col).parquet(root))


def write_report(df: DataFrame, path: str, order_by: list[str] | None = None,
                 partition_by: list[str] | None = None) -> str:
    """One comma CSV file with a header (per partition value), replacing the path.

    Reports are aggregates, small by construction, so gathering them into
    one task per output file is cheap.
    """
    if partition_by:
        out = df.repartition(*partition_by)
    else:
        out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    writer = out.write.mode("overwrite").option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path
