"""Ranked search over documents made up for the tests, against a score for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from wayline.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(docs, queries, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs if i is not None]
    n, size = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in queries:
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n // max(size, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(_terms(text)) if c[t])
            if score:
                scored.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scored)[:k], 1):
            out[item, rank] = i, -score
    return out


@pytest.mark.parametrize("k,parts", [(5, 1), (50, 4)])
def test_best_documents_equal_a_full_ranking(spark, k, parts):
    r = random.Random(k)
    words = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(words[min(int(r.paretovariate(0.4)), 299)] for _ in range(r.randint(1, 60)))) for i in range(3000)]
    docs += [(5000, None), (5001, ""), (5002, "w1 " * 700 + "w9"), (None, "w9 w9"), (5003, "W7-w7_w7 é日 w8"), (5004, docs[3][1]), (5005, " .;")]
    queries = [(i, " ".join(r.sample(words, 12)) + " w1 w2") for i in range(20)] + [(30, "É é日!W7"), (31, None), (32, "unknown"), (33, "w1")]
    got = search.best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(parts),
                                spark.createDataFrame(queries, "item_id int, text string"), k=k).collect()
    assert {(x.item_id, x.rank): (x.doc_id, x.score) for x in got} == _expected(docs, queries, k)


def test_blocks_that_cannot_matter_stay_packed():
    """A rare term decides; of the common term's many blocks only those that hold its documents are unpacked."""
    n = 20_000
    row, term = np.append(np.arange(n), [5, 6, 19_000]), np.append(np.zeros(n, np.int64), [1, 1, 1])
    packed = search._shard(np.arange(n), np.full(n, 10), row, term, np.ones(n + 3, np.int64), 2)
    shard, unpacked = search._Shard(packed, np.array([1, 5000]), n, 10 * n), []
    plain = shard.postings
    shard.postings = lambda t, blocks: unpacked.append((t, len(blocks))) or plain(t, blocks)
    ids, _ = shard.search(np.array([0, 1]), 3)
    assert ids.tolist() == [5, 6, 19_000] and unpacked == [(1, 1), (0, 2)]


def test_no_documents_or_queries(spark):
    docs, queries = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.best_documents(docs.limit(0), queries).collect() == [] == search.best_documents(docs, queries.limit(0)).collect()
