"""Shared steps for text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.shipped import map_arrow

#: Scores the texts of a column.
Scorer = Callable[[pa.Array], np.ndarray]


def texts_of(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts of a bounded set of rows ``id`` and ``label``; of a repeated id, the least text."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return (rows.join(F.broadcast(chosen.select(F.col("id").cast("long").alias("id"), "label")), "id")
            .groupBy("id", "label").agg(F.min("text").alias("text")))


def first_by_hash(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, those whose ``id`` has the lowest hashes."""
    return rows.orderBy(F.xxhash64("id"), "id").limit(most)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def adam(start: np.ndarray, slope: Callable[[np.ndarray], np.ndarray], steps: int, rate: float) -> np.ndarray:
    """Minimise by Adam from the gradient ``slope``."""
    w, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = slope(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (1 - t / (steps + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def _score_rows(scorer: Scorer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch.column(0), "score": pa.array(scorer(batch.column(1)), pa.float64())})
    return run


def _keep_rows(scorer: Scorer, text_index: int, keep: Callable[[np.ndarray], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(scorer(batch.column(text_index)))))
    return run


def scores(docs: DataFrame, scorer: Scorer, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and ``score`` for each row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_arrow(rows, _score_rows(scorer), f"id {kind}, score double").withColumnRenamed("id", id_col)


def rows_with(docs: DataFrame, scorer: Scorer, text_col: str, keep: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose scores ``keep`` accepts, with all columns as they are."""
    return map_arrow(docs, _keep_rows(scorer, docs.columns.index(text_col), keep), docs.schema)
