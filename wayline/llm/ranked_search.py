"""Ranked lexical search with Block-Max MaxScore.

Each task indexes its documents as shards of at most 65,536. A shard lists,
for every term asked for, the documents that hold it, in packed blocks. The
head of a block tells its documents' range and bounds what any of them can
score there.

For each query and shard, lists are taken from the one with the highest bound
on, whole, until the others together could not lift a new document among the
best. Those other lists only complete the scores of documents already found,
and their blocks are unpacked only where a block's bound does not rule the
document out. The best of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayline.llm.exact_search import highest
from wayline.llm.shipped import map_arrow
from wayline.llm.stored import stored
from wayline.llm.word_memo import spread
from wayline.llm.words import span_hashes, text_slices, word_spans

BLOCK_POSTINGS = 128
SHARD_ROWS, SHARD_POSTINGS = 1 << 16, 1 << 22
#: Queries that are searched for at once.
QUERY_ROWS = 10_000
_MANY = 255  # an occurrence count too large for its byte, found in ``many``

_OUTSIDE = np.ones(256, dtype=bool)  # terms are made of ASCII letters, digits and all that is not ASCII
_OUTSIDE[48:58] = _OUTSIDE[65:91] = _OUTSIDE[97:123] = _OUTSIDE[128:] = False

_SHARD_SCHEMA = ("ids binary, lengths binary, documents long, terms long, holders array<long>, block_term binary, block_at binary, first binary, last binary, "
                 "most binary, shortest binary, rows binary, counts binary, many binary")


def _terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the hash of each term, its text, and the number of terms of each text."""
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_spans(data, offsets, _OUTSIDE)
        size = np.diff(first)
        yield span_hashes(data, starts, ends, lower=True), np.repeat(np.arange(len(size)), size), size


def _shard(ids: np.ndarray, length: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray, terms: int) -> dict:
    """An index of documents: postings by term and then by id, in blocks."""
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    ids, length, row = ids[order], length[order], place[row]
    order = np.lexsort((row, term))
    row, term, count = row[order], term[order], count[order]
    holders = np.bincount(term, minlength=terms)
    within = np.arange(len(term)) - (np.cumsum(holders) - holders)[term]
    at = np.flatnonzero(within % BLOCK_POSTINGS == 0)
    ends = np.append(at, len(row))[1:]
    many = np.flatnonzero(count >= _MANY)
    return {
        "ids": ids.tobytes(), "lengths": length.tobytes(), "documents": int((length > 0).sum()), "terms": int(length.sum()), "holders": holders.tolist(),
        "block_term": term[at].astype(np.int32).tobytes(), "block_at": np.append(at, len(row)).tobytes(),
        "first": row[at].tobytes(), "last": row[ends - 1].tobytes(),
        "most": np.maximum.reduceat(count, at).tobytes() if len(at) else b"",
        "shortest": np.minimum.reduceat(length[row], at).tobytes() if len(at) else b"",
        "rows": row.astype(np.uint16).tobytes(), "counts": np.minimum(count, _MANY).astype(np.uint8).tobytes(),
        "many": np.stack((many, count[many])).tobytes()}


def _index(wanted: np.ndarray):
    """Index texts by the terms with the ``wanted`` (sorted) hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def shard() -> pa.RecordBatch:
            ids, length, row, term, count = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.RecordBatch.from_pylist([_shard(ids, length, row, term, count, len(wanted))], schema=_SHARD_ARROW)

        rows = postings = 0
        for batch in batches:
            ids, at = np.asarray(batch.column(0)), 0
            for found, text, length in _terms(batch.column(1)):
                for some in range(0, len(length), SHARD_ROWS):
                    few = slice(some, min(some + SHARD_ROWS, len(length)))
                    if held and (rows + few.stop - some > SHARD_ROWS or postings > SHARD_POSTINGS):
                        yield shard()
                        held, rows, postings = [], 0, 0
                    part = slice(*np.searchsorted(text, (some, few.stop)))
                    place = np.minimum(np.searchsorted(wanted, found[part]), len(wanted) - 1)
                    hit = wanted[place] == found[part]
                    both, count = np.unique((text[part][hit] - some) * len(wanted) + place[hit], return_counts=True)
                    held.append((ids[at + some:at + few.stop], length[few], rows + both // len(wanted), both % len(wanted), count))
                    rows, postings = rows + few.stop - some, postings + len(both)
                at += len(length)
        if held:
            yield shard()
    return run


_SHARD_ARROW = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}[kind])
                          for name, kind in (x.split() for x in _SHARD_SCHEMA.split(", "))])


class _Shard:
    """A shard with the scores that ``weight`` gives its postings."""

    def __init__(self, row: dict, weight: np.ndarray, documents: int, terms: int):
        read = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
        self.ids, self.weight, self.at = read("ids"), weight, read("block_at")
        self.length = 50 + 50 * read("lengths") * documents // max(terms, 1)  # 100 for a text of mean length
        self.rows, self.counts, self.many = read("rows", np.uint16), read("counts", np.uint8), read("many").reshape(2, -1)
        self.first, self.last = read("first"), read("last")
        term = read("block_term", np.int32)
        self.blocks = np.searchsorted(term, np.arange(len(weight) + 1))
        self.bound = weight[term] * self._share(read("most"), 50 + 50 * read("shortest") * documents // max(terms, 1))
        self._whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _share(count: np.ndarray, length: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + 20 * length)

    def postings(self, term: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in some blocks of a term, and what each scores."""
        index = spread(self.at[blocks], self.at[blocks + 1] - self.at[blocks])
        row, count = self.rows[index].astype(np.int64), self.counts[index].astype(np.int64)
        large = np.flatnonzero(count == _MANY)
        count[large] = self.many[1][np.searchsorted(self.many[0], index[large])]
        return row, self.weight[term] * self._share(count, self.length[row])

    def whole(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self._whole:
            self._whole[term] = self.postings(term, np.arange(self.blocks[term], self.blocks[term + 1]))
        return self._whole[term]

    def search(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best documents for some terms."""
        terms = terms[self.blocks[terms + 1] > self.blocks[terms]]
        bound = np.array([self.bound[self.blocks[t]:self.blocks[t + 1]].max() for t in terms], np.int64)
        order = np.argsort(bound, kind="stable")
        terms, below = terms[order], np.append(0, np.cumsum(bound[order]))  # what all lists before each can add
        score, least, left = np.zeros(len(self.ids), np.int64), 1, len(terms)
        while left and below[left] >= least:
            row, more = self.whole(terms[left - 1])
            score[row] += more
            left -= 1
            least = max(least, _kth(score, k))
        found = np.flatnonzero(score)
        for i in range(left - 1, -1, -1):
            found = found[score[found] + below[i + 1] >= least]
            blocks = slice(self.blocks[terms[i]], self.blocks[terms[i] + 1])
            at = np.minimum(blocks.start + np.searchsorted(self.last[blocks], found), blocks.stop - 1)
            open_ = (self.first[at] <= found) & (found <= self.last[at]) & (score[found] + self.bound[at] + below[i] >= least)
            row, more = self.postings(terms[i], np.unique(at[open_]))
            some = np.isin(row, found[open_], assume_unique=True)
            score[row[some]] += more[some]
            least = max(least, _kth(score[found], k))
        found = found[score[found] >= least]
        best = found[highest(score[found], k)]
        return self.ids[best], score[best]


def _kth(score: np.ndarray, k: int) -> int:
    """The score of the ``k``-th best, or 0 if there are fewer."""
    return int(np.partition(score, len(score) - k)[len(score) - k]) if len(score) >= k else 0


def _search(queries: list[tuple[int, np.ndarray]], weight: np.ndarray, documents: int, terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = _Shard(row, weight, documents, terms)
                for item, asked in queries:
                    ids, score = shard.search(asked, k)
                    yield pa.record_batch({"item": np.full(len(ids), item), "id": ids, "score": score})
    return run


def _asked(queries: DataFrame, id_col: str, text_col: str) -> tuple[list[int], list[np.ndarray]]:
    """The ids of queries and the distinct hashed terms of each."""
    table = (queries.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).alias("text")).where("item is not null")
             .groupBy("item").agg(F.array_join(F.collect_list("text"), " ").alias("text")).orderBy("item").toArrow())
    terms = [np.unique(found[text == i]) for found, text, size in _terms(table.column("text")) for i in range(len(size))]
    return table.column("item").to_pylist(), terms


def best_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``query_id_col``, ``rank`` (from 1), ``id_col``, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. With N documents that have terms, L terms in all of them, and
    df documents that hold a term, its weight is
    ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms, tf of
    them this one, scores ``w * (1e9 tf div (1000 tf + 20 m))`` with
    ``m = 50 + 50 n N div L``, summed over the distinct terms of the query.

    * Equal scores go by the smaller id. Documents without a term of the query
      are never found, and with fewer than ``k`` others a query gets them all.
    * NULL and empty texts have no terms. Rows without an id take no part.
      Rows that repeat a document's id are documents of their own; texts that
      repeat a query's id are one query.
    * Other columns are not read. An empty table gives an empty result.

    Queries are read by the driver, ``QUERY_ROWS`` at a time, and sent to all
    tasks; each time takes a pass over the documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    groups = 1 + queries.count() // QUERY_ROWS
    part = F.pmod(F.xxhash64(F.col(query_id_col).cast("long")), F.lit(groups))
    found = None
    for g in range(groups):
        items, asked = _asked(queries.where(part == g), query_id_col, query_text_col)
        wanted = np.unique(np.concatenate([*asked, np.zeros(1, np.uint64)]))
        index = stored(map_arrow(texts, _index(wanted), _SHARD_SCHEMA))
        documents, lengths = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
        holders = np.zeros(len(wanted), np.int64)
        for r in index.select(F.posexplode("holders").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n")).collect():
            holders[r.term] = r.n
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        places = [(item, np.searchsorted(wanted, terms)) for item, terms in zip(items, asked, strict=True)]
        best = map_arrow(index, _search(places, weight, documents, lengths, k), "item long, id long, score long")
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
