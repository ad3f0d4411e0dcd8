"""Streaming jobs: weighted trips, multi-mode legs, stay statistics and zoned cells.

Two patterns are used.  Jobs whose output rows depend only on the new
input rows (weighted trips, zoned cells) are stream-static joins written by
the file sink, which commits each micro-batch exactly once.  Jobs that
merge or aggregate within a day (legs, stay statistics) keep the input rows
of each micro-batch in a staging table keyed by batch id, then recompute
the days that the batch touched from all staged rows of those days and
replace exactly those day partitions of the output.  Replaying a batch
after a failure rewrites the same staging partition and the same day
partitions, so the result is the same as running it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wayline.plans import jobs as J


def _source(spark: SparkSession, root: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(root)


def _with_string_day(schema: StructType) -> StructType:
    fields = [f for f in schema.fields if f.name != "file_date"]
    return StructType(fields + [StructField("file_date", StringType())])


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _weighted(trips: DataFrame, weights: DataFrame, hierarchy: DataFrame, state: str) -> DataFrame:
    """Weighted trips of a stream, whose every micro-batch joins the weights anew.

    Weights grow with the trips. They are shuffled, as a broadcast would
    gather all of them on the driver again for each micro-batch.
    """
    return J.weighted_trips(trips, weights.hint("merge"), hierarchy, state=state)


def weighted_trips_stream(spark: SparkSession, trips_root: str, trip_schema: StructType,
                          weights: DataFrame, hierarchy: DataFrame, out_root: str, checkpoint: str,
                          state: str = "1", files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Weighted trips appended by day as trip files arrive.

    Each arriving trip row joins the static cleaned weights of its own day
    and the hierarchy, so a late file adds to its day only.  The file sink
    and the checkpoint make each input file count once across restarts.
    """
    trips = _source(spark, trips_root, _with_string_day(trip_schema), files_per_batch)
    wt = _weighted(trips, weights, hierarchy, state)
    writer = (wt.writeStream.format("parquet").option("path", out_root)
              .option("checkpointLocation", checkpoint).partitionBy("file_date").outputMode("append"))
    return _start(writer, available_now)


def read_stream_output(spark: SparkSession, out_root: str, schema: StructType) -> DataFrame:
    """A streamed output table in the column order of ``schema``, day partitions read as text."""
    return spark.read.schema(schema).parquet(out_root).select(*schema.fieldNames())


def _replace_days(df: DataFrame, out_root: str, day_col: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(day_col).parquet(out_root))


def _stage_batch(batch: DataFrame, stage_root: str, batch_id: int) -> None:
    """Stores a micro-batch under ``file_date=<D>/batch_id=<N>``; a replay rewrites the same folders."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").partitionBy("file_date", "batch_id").parquet(stage_root))


def _staged_days(spark: SparkSession, batch: DataFrame, stage_root: str, batch_id: int) -> DataFrame:
    """All staged rows, up to this batch, of the days this batch touched.

    The days are a partition column of the staging table. A batch has few of
    them, and named in the filter they limit the scan to their folders.
    """
    schema = StructType(batch.schema.fields + [StructField("batch_id", LongType())])
    staged = spark.read.schema(schema).parquet(stage_root).where(F.col("batch_id") <= batch_id)
    days = [r.file_date for r in batch.select("file_date").distinct().collect()]
    return staged.where(F.col("file_date").isin(days)).select(*batch.columns)


def multimodal_legs_stream(spark: SparkSession, trips_root: str, trip_schema: StructType,
                           weights: DataFrame, hierarchy: DataFrame, out_root: str, checkpoint: str,
                           stage_root: str, state: str = "1", files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Multi-mode legs per day, kept current as trip files arrive.

    Legs merge only within one day, whatever the arrival order: each
    micro-batch's weighted trips are staged, and every day the batch
    touched is recomputed from all staged trips of that day and replaced.
    """
    schema = _with_string_day(trip_schema)
    trips = _source(spark, trips_root, schema, files_per_batch)
    wt = _weighted(trips, weights, hierarchy, state)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _stage_batch(batch, stage_root, batch_id)
            day_trips = _staged_days(spark, batch, stage_root, batch_id)
            _replace_days(J.multimodal_legs(day_trips), out_root, "file_date")
        finally:
            batch.unpersist()

    writer = wt.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def home_stay_stats_stream(spark: SparkSession, stays_root: str, stay_schema: StructType,
                           hierarchy: DataFrame, out_root: str, checkpoint: str, stage_root: str,
                           state: str = "1", files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Daily near-home stay statistics per home SA2, kept current as stay files arrive.

    A late stay row for an earlier date re-derives that date's figures,
    the median included, from all staged stays of the date.
    """
    schema = _with_string_day(stay_schema)
    stays = _source(spark, stays_root, schema, files_per_batch)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _stage_batch(batch, stage_root, batch_id)
            day_stays = _staged_days(spark, batch, stage_root, batch_id)
            _replace_days(J.home_stay_stats(day_stays, hierarchy, state=state), out_root, "date")
        finally:
            batch.unpersist()

    writer = stays.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def cell_zones_stream(spark: SparkSession, cells_root: str, cell_schema: StructType,
                      sa1_boundaries: DataFrame, suburb_boundaries: DataFrame, out_root: str,
                      checkpoint: str, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Each arriving snapshot's cells joined to the static SA1 and suburb layers, appended."""
    cells = _source(spark, cells_root, _with_string_day(cell_schema), files_per_batch)
    zoned = J.cell_zones(cells, sa1_boundaries, suburb_boundaries)
    writer = (zoned.writeStream.format("parquet").option("path", out_root)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, available_now)
