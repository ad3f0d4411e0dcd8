"""Shared storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor reaches.

    This is the session's ``spark.checkpoint.dir``. Where none is set, a
    session on one machine gets a new temporary folder, named as its
    checkpoint folder; on a cluster the warehouse folder serves.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            local = context.master.split("[")[0] == "local"
            folder = tempfile.mkdtemp(prefix="wayline-checkpoint-") if local else f"{spark.conf.get('spark.sql.warehouse.dir')}/wayline-checkpoint"
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage: what follows reads files that survive the loss of
    an executor, and reads only the columns it needs.
    """
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
