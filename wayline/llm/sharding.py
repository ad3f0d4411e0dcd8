"""Sharding by weighted rendezvous hashing.

Every shard draws a number for a record from a hash of the record's key and
the shard's index, scaled by the shard's weight, and the lowest draw wins.
The draws of a shard do not depend on the others, so a new shard takes records
only into itself and a removed one gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOT_BUCKETS = 1024


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard of a key: one of ``len(weights)`` shards, which get records in proportion to their weights.

    Keys are compared as text, so 7 and "7" are one key. NULL is a key like
    any other. A shard of weight 0 gets nothing; ties go to the lower shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    text = (F.col(key) if isinstance(key, str) else key).cast("string")

    def draw(shard: int, weight: float) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.ln(even) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(i, w) for i, w in enumerate(weights) if w > 0]
    return F.array_min(F.array(*draws))["shard"]


def write_shards(df: DataFrame, path: str, key: str, weights: Sequence[float], shard_col: str = "shard") -> None:
    """Write ``df`` to the new folder ``path`` with one subfolder for each shard, all columns kept."""
    df.withColumn(shard_col, shard_of(key, weights)).write.partitionBy(shard_col).parquet(path)


def shard_slots(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text",
                new_weight: float = 1.0) -> DataFrame:
    """The shard of every document, its place in the shard, and its shard if one more is added.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``. Slots count from 0
    without gaps in each shard, and depend on the table alone.

    * NULL and empty texts have size 1 and the checksum of no bytes, 0.
    * Rows that repeat an id share a shard and get a slot each.
    * Other columns are not read. An empty table gives an empty result.
    """
    shard = shard_of("id", weights)
    bucket = F.pmod(F.xxhash64(F.lit("slot"), F.col("id")), F.lit(SLOT_BUCKETS))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), (F.length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("crc"))

    # Equal rows are counted as one, so that no bucket holds many copies.
    counted = rows.groupBy("id", "size", "crc").agg(F.count("*").alias("copies")).withColumns({"shard": shard, "bucket": bucket})
    in_bucket = Window.partitionBy("shard", "bucket").orderBy("id", "size", "crc").rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.withColumn("before", F.sum("copies").over(in_bucket) - F.col("copies"))
    in_shard = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    starts = (docs.select(F.col(id_col).alias("id")).groupBy(shard.alias("shard"), bucket.alias("bucket")).agg(F.count("*").alias("n"))
              .withColumn("start", F.sum("n").over(in_shard) - F.col("n")).drop("n"))
    return (placed.join(starts, ["shard", "bucket"])
            .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
            .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("start") + F.col("before") + F.col("copy")).alias("slot"),
                    shard_of("id", [*weights, new_weight]).alias("grown_shard")))
