"""Exact nearest vectors by inner product, term at a time.

Components are the terms of a vector. The candidates of a block form one
posting list per term, and a query adds each of its weighted posting lists
into a dense array of scores. The best of every block are picked by partial
selection and merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayline.llm.shipped import map_arrow
from wayline.llm.stored import stored
from wayline.llm.vectors import is_finite, matrix
from wayline.llm.words import grouped

CANDIDATE_ROWS, QUERY_ROWS, SCORE_ROWS = 8192, 4096, 64
_LONG = 2.0**63


def highest(score: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` highest scores, ties to the lower index, best first."""
    if len(score) > k:
        cut = np.partition(score, len(score) - k)[len(score) - k]
        above = np.flatnonzero(score > cut)
        chosen = np.concatenate((above, np.flatnonzero(score == cut)[:k - len(above)]))
    else:
        chosen = np.arange(len(score))
    return chosen[np.lexsort((chosen, -score[chosen]))]


def _search(dims: int, scale: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["i", "j"]):
            asks = np.asarray(group.column("asks"))
            ids = np.asarray(group.column("id"))
            scaled = np.floor(matrix(group.column("vector"), dims) * scale)
            largest = np.abs(scaled).max(initial=0)
            if largest >= _LONG:
                raise OverflowError("a scaled component does not fit a long")
            x = scaled.astype(np.int64)
            order = np.argsort(ids[~asks], kind="stable")
            ids_in, rows = ids[~asks][order], x[~asks][order]
            postings = [(np.flatnonzero(rows[:, t]), rows[:, t][rows[:, t] != 0]) for t in range(dims)]
            out = []
            for at in range(0, int(asks.sum()), SCORE_ROWS):
                who, weights = ids[asks][at:at + SCORE_ROWS], x[asks][at:at + SCORE_ROWS]
                scores = np.zeros((len(who), len(ids_in)), dtype=np.int64)
                for t, (where, weight) in enumerate(postings):
                    some = np.flatnonzero(weights[:, t])
                    if len(some) == len(who) and len(where) == len(ids_in):
                        scores += weights[:, t][:, None] * weight
                    elif len(some) and len(where):
                        scores[np.ix_(some, where)] += weights[some, t][:, None] * weight
                # Sums that pass the end of a long come back into it, so only the score itself must fit.
                if largest**2 * dims >= _LONG and (np.abs(scaled[asks][at:at + SCORE_ROWS] @ scaled[~asks].T) >= _LONG).any():
                    raise OverflowError("a score does not fit a long")
                for q, score in zip(who, scores, strict=True):
                    other = np.flatnonzero(ids_in != q) if (ids_in == q).any() else slice(None)
                    of, score = ids_in[other], score[other]
                    top = highest(score, k)
                    out.append((np.full(len(top), q), of[top], score[top]))
            if out:
                q, of, score = map(np.concatenate, zip(*out, strict=True))
                yield pa.record_batch({"query_id": q, "id": of, "score": score})
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product, over all of ``vectors``.

    Components enter as ``floor(scale * x)``, so scores are whole numbers and
    ties are exact; they go to the smaller id. Returns ``query_id``, ``rank``
    (from 1), ``id_col`` and ``score``.

    * A query never finds rows with its own id. With fewer than ``k`` other
      vectors it gets them all.
    * Rows without an id, NULL vectors and those with NULL or non-finite components take no part.
      Shorter vectors count as filled up with zeros. An error is
      raised where a scaled component or a score does not fit a long.
    * A repeated query id is one query, with the least of its vectors.
      Repeated candidate rows are candidates of their own.
    * Other columns are not read. An empty table gives an empty result.
    """
    def numeric(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(F.col("id").isNotNull() & is_finite("vector"))

    rows = stored(numeric(vectors))
    asked = stored(numeric(queries).groupBy("id").agg(F.min("vector").alias("vector")))
    n, dims = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    m, wide = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    dims = max(dims or 1, wide or 1, 1)
    blocks, groups = 1 + n // CANDIDATE_ROWS, 1 + m // QUERY_ROWS
    columns = ["i", "j", "asks", "id", "vector"]
    candidates = (rows.withColumns({"asks": F.lit(False), "i": F.expr(f"pmod(xxhash64(id, vector), {blocks})"),
                                    "j": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))}))
    asking = (asked.withColumns({"asks": F.lit(True), "j": F.expr(f"pmod(xxhash64(id), {groups})"),
                                 "i": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}))
    met = (candidates.select(columns).union(asking.select(columns).withColumns({"i": F.col("i").cast("long"), "j": F.col("j").cast("long")}))
           .repartition("i", "j").sortWithinPartitions("i", "j"))
    found = map_arrow(met, _search(dims, scale, k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
