"""Toxicity from many weak voters.

A voter is a word of a lexicon or a pattern (a word or the start of a word)
that is found far more often in texts marked toxic. A generative model finds
from the votes alone how likely each voter speaks up on toxic and on clean
texts, and how far voters repeat each other, and gives every text a posterior.
A linear classifier over the same patterns learns from these posteriors and
scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.learning import Scorer, adam, first_by_hash, rows_with, scores, sigmoid, texts_of
from wayline.llm.shipped import map_arrow
from wayline.llm.stored import stored
from wayline.llm.words import mix, span_hashes, text_slices, word_spans

#: Insults that vote from the start; all other voters are found in labelled texts.
LEXICON = ("clown", "disgusting", "dumb", "filthy", "idiot", "loser", "moron", "pathetic", "scum", "stupid",
           "trash", "vermin", "worthless")

#: A pattern needs this much evidence to count, so that none of the many patterns of a small sample passes by chance.
LEAST_EVIDENCE = 22.0

#: So many times as often must a pattern occur among toxic texts as among clean ones. Starts of words that both use
#: have much evidence in a large sample, but say little about a single text.
LEAST_RATIO = 20

#: Patterns are first looked up by so many bits of their hash.
_BUCKET_BITS = 22
_SHIFT = np.uint64(64 - _BUCKET_BITS)
_STARTS = (4, 5, 6)
#: So many pairs of voters are looked at in one step, to bound memory.
_PAIRS_AT_ONCE = 2_000_000
_NOT_LETTERS = np.ones(256, dtype=bool)
_NOT_LETTERS[65:91] = _NOT_LETTERS[97:123] = _NOT_LETTERS[128:] = False


def _patterns(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: their number, the hashes of all patterns (words and starts of words), and the text of each."""
    for _, data, offsets in text_slices(column):
        begin, end, first = word_spans(data, offsets, _NOT_LETTERS)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        found, of = [span_hashes(data, begin, end, lower=True)], [text]
        for k in _STARTS:
            long = end - begin > k
            found.append(span_hashes(data, begin[long], begin[long] + k, lower=True) ^ np.uint64(0x5DEECE66D << 20))
            of.append(text[long])
        yield len(offsets) - 1, np.concatenate(found), np.concatenate(of)


def _presence(column: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts hold which of the ``wanted`` (sorted) patterns: pairs of a text and the index of a pattern."""
    likely = np.zeros(1 << _BUCKET_BITS, dtype=bool)
    likely[wanted >> _SHIFT] = True
    pairs, at = [np.zeros(0, np.int64)], 0
    for n, found, text in _patterns(column):
        some = np.flatnonzero(likely[found >> _SHIFT])
        index = np.searchsorted(wanted, found[some])
        same = wanted[np.minimum(index, len(wanted) - 1)] == found[some]
        pairs.append(np.unique((at + text[some[same]]) * len(wanted) + index[same]))
        at += n
    return np.divmod(np.concatenate(pairs), len(wanted))


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each pattern occurs, for each run of texts."""
    for batch in batches:
        label, at = np.asarray(batch.column(1)), 0
        for n, found, text in _patterns(batch.column(2)):
            pattern, which = np.unique(found, return_inverse=True)
            of, which = np.divmod(np.unique(text * len(pattern) + which), max(len(pattern), 1))
            toxic = np.bincount(which[label[at + of] == 1], minlength=len(pattern))
            yield pa.record_batch({"pattern": pattern.view(np.int64), "clean": np.bincount(which, minlength=len(pattern)) - toxic, "toxic": toxic})
            at += n


def _vote_rows(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, index = _presence(batch.column(2), wanted)
            ends = np.searchsorted(text, np.arange(len(batch) + 1))
            yield pa.record_batch({"id": batch.column(0), "votes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(index, pa.int64()))})
    return run


def _alike(text: np.ndarray, voter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The votes with voters that speak up on the very same texts as one, and how many each stands for."""
    mark = np.zeros(voter.max() + 1, dtype=np.uint64)
    np.add.at(mark, voter, mix(text.astype(np.uint64) + np.uint64(1)))
    there = np.unique(voter)
    _, first, copies = np.unique(mark[there], return_index=True, return_counts=True)
    index = np.full(len(mark), -1)
    index[there[first]] = np.arange(len(first))
    kept = index[voter] >= 0
    return text[kept], index[voter[kept]], copies


def _voters_together(text: np.ndarray, voter: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """On how many texts two voters both speak up: the pairs that do, each voter with itself included.

    Pairs that never meet take no memory, so it doesn't grow with the square of the voters.
    """
    by_text = np.argsort(text, kind="stable")
    voters, n = voter[by_text], np.bincount(text)
    start = np.cumsum(n) - n
    order = np.argsort(voter, kind="stable")  # so that equal pairs are found close together
    partners = np.cumsum(n[text[order]])
    keys, counts, at = [], [], 0
    while at < len(order):
        end = max(at + 1, np.searchsorted(partners, partners[at] + _PAIRS_AT_ONCE))
        some = order[at:end]
        many = n[text[some]]
        which = np.arange(many.sum()) + np.repeat(start[text[some]] - np.cumsum(many) + many, many)
        key, count = np.unique(np.repeat(voter[some], many) * size + voters[which], return_counts=True)
        keys.append(key)
        counts.append(count)
        at = end
    key, same = np.unique(np.concatenate(keys), return_inverse=True)
    return *np.divmod(key, size), np.bincount(same, np.concatenate(counts))


def label_posteriors(text: np.ndarray, voter: np.ndarray, texts: int, steps: int = 30) -> np.ndarray:
    """The probability that each of ``texts`` texts is toxic, from votes alone (pairs of a text and who speaks up on it).

    Expectation-maximisation over how often each voter speaks up on toxic and
    on clean texts. Correlations of voters beyond what the label explains are
    estimated along the way, and a voter counts the less the more others
    repeat it; voters that avoid each other or never meet repeat nothing. A silent voter abstains, as it may know another language or
    topic; only the silence of all is held for a clean text.
    """
    text, voter, copies = _alike(text, voter)
    size = len(copies)
    i, j, both = _voters_together(text, voter, size)
    single = np.bincount(voter, minlength=size)
    quiet = np.bincount(text, minlength=texts) == 0
    belief = np.where(quiet, 0.05, 0.9)
    for _ in range(steps):
        doubt = 1 - belief
        toxic, clean = belief.sum(), doubt.sum()
        as_toxic, as_clean = (np.bincount(voter, b[text], size) for b in (belief, doubt))
        on_toxic = (as_toxic + 0.5) / (toxic + 1)
        on_clean = np.minimum((as_clean + 0.05) / (clean + 1), on_toxic)
        # The products of what the label leaves unexplained of every two voters are ``both + one @ other.T``.
        one = np.stack((on_toxic, on_clean, as_toxic, as_clean), axis=1)
        other = np.stack((belief @ belief * on_toxic + belief @ doubt * on_clean - as_toxic,
                          belief @ doubt * on_toxic + doubt @ doubt * on_clean - as_clean, -on_toxic, -on_clean), axis=1)
        variance = np.maximum(single + (one * other).sum(axis=1), 1e-9)
        repeated = np.zeros(size)
        for at in range(0, len(both), _PAIRS_AT_ONCE):
            some = slice(at, at + _PAIRS_AT_ONCE)
            shared = np.maximum(both[some] + np.einsum("pk,pk->p", one[i[some]], other[j[some]]), 0) ** 2
            repeated += np.bincount(i[some], shared * (copies / variance)[j[some]], size)
        repeated /= variance
        weight = copies / np.maximum(repeated, 1) * np.log(on_toxic / on_clean)
        silence = np.log((belief @ quiet + 0.5) / (toxic + 1)) - np.log((doubt @ quiet + 0.5) / (clean + 1))
        belief = sigmoid(np.log((toxic + 1) / (clean + 1)) + np.bincount(text, weight[voter], texts) + quiet * silence)
    return belief


def _evidence(toxic: int, clean: int) -> Column:
    """Twice the log-likelihood ratio of a pattern being more frequent in toxic texts; 0 if it is not."""
    share = F.col("toxic") + F.col("clean")
    as_toxic = F.col("toxic") * F.ln(F.col("toxic") * (toxic + clean) / (share * max(toxic, 1)))
    as_clean = F.when(F.col("clean") > 0, F.col("clean") * F.ln(F.col("clean") * (toxic + clean) / (share * max(clean, 1)))).otherwise(0.0)
    return F.when(F.col("toxic") * clean > F.col("clean") * toxic, 2 * (as_toxic + as_clean)).otherwise(0.0)


def toxicity_scorer(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
                    lexicon: Sequence[str] = LEXICON, sample_rows: int = 10_000) -> Scorer:
    """Fit a scorer of toxicity between 0 (clean) and 1 (toxic).

    ``labels`` (``label_col`` 0 or 1) serve to find voters; at most
    ``sample_rows`` different labelled texts of each kind, in hash order, are
    used, so copies of a text count once. Every pattern with enough evidence
    votes, with the words of ``lexicon``, and is an input of the classifier.
    Without toxic texts the lexicon votes alone.
    """
    marked = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").distinct()
    texts = (docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("h")).join(marked, "id")
             .groupBy("label", "h").agg(F.min("id").alias("id")).select("id", "label").distinct())
    chosen = first_by_hash(texts.where("label = 1"), sample_rows).union(first_by_hash(texts.where("label = 0"), sample_rows))
    sample = stored(texts_of(docs, chosen, id_col, text_col).groupBy("label", "text").agg(F.min("id").alias("id")).select("id", "label", "text"))
    counted = map_arrow(sample, _count_patterns, "pattern long, clean long, toxic long").groupBy("pattern").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    size = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    told = (counted.where(_evidence(size.get(1, 0), size.get(0, 0)) > LEAST_EVIDENCE)
            .where(F.col("toxic") * size.get(0, 0) >= F.col("clean") * size.get(1, 0) * LEAST_RATIO)
            .select("pattern").toPandas().pattern.to_numpy(np.int64).view(np.uint64))
    listed = np.array([next(_patterns(pa.array([word])))[1][0] for word in lexicon], dtype=np.uint64)
    wanted = np.union1d(told, listed)
    votes = map_arrow(sample, _vote_rows(wanted), "id long, votes array<long>").orderBy("id").toArrow().column("votes").combine_chunks()
    text, index = np.repeat(np.arange(len(votes)), np.diff(np.asarray(votes.offsets))), np.asarray(votes.flatten())
    if not len(index):  # nothing to learn from: any word of the lexicon counts
        weights = np.where(np.isin(wanted, listed), 8.0, 0.0)
        constant = -4.0
    else:
        weights, constant = _fit_linear(text, index, len(wanted), label_posteriors(text, index, len(votes)))

    def score(column: pa.Array) -> np.ndarray:
        text, index = _presence(column, wanted)
        return sigmoid(np.bincount(text, weights[index], len(column)) + constant)
    return score


def _fit_linear(text: np.ndarray, index: np.ndarray, size: int, target: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on posterior labels, both classes weighing the same."""
    weight = np.where(target > 0.5, 0.5 / max((target > 0.5).mean(), 1e-6), 0.5 / max((target <= 0.5).mean(), 1e-6)) / len(target)

    def slope(w: np.ndarray) -> np.ndarray:
        off = (sigmoid(np.bincount(text, w[index], len(target)) + w[-1]) - target) * weight
        return np.append(np.bincount(index, off[text], size) + 1e-4 * w[:-1], off.sum())
    w = adam(np.zeros(size + 1), slope, 300, 0.2)
    return w[:-1], float(w[-1])


def toxicity_scores(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` for each row. NULL is scored as an empty text; other columns are not read."""
    return scores(docs, scorer, id_col, text_col)


def clean_documents(docs: DataFrame, scorer: Scorer, below: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows with a score under ``below``, all columns kept."""
    return rows_with(docs, scorer, text_col, lambda score: score < below)
