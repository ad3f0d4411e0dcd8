"""Text quality from trusted examples and unlabelled text.

Only good texts are labelled; the rest is a mixture of which a share, the
class prior, is good as well. An additive model over shape measures of a text
is fitted by the non-negative unbiased risk: the loss of the good texts as
good, plus that of the unlabelled as bad less what the good ones among them
cause. Where that difference falls below 0, which only overfitting explains,
its gradient is reversed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.learning import Scorer, adam, first_by_hash, rows_with, scores, sigmoid, texts_of
from wayline.llm.shipped import map_arrow
from wayline.llm.words import span_hashes, text_slices, word_spans

_U = np.uint64
BINS = 16


def _classes() -> np.ndarray:
    """Which byte values count into which measure."""
    table = np.zeros((256, 8))
    table[65:91, 0] = 1  # A-Z
    table[97:123, 1] = 1  # a-z
    table[48:58, 2] = 1  # digits
    table[[ord(c) for c in ".,;:'\"()-?"], 3] = 1  # punctuation of prose
    table[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"], 4] = 1  # other symbols
    table[10, 5] = 1  # lines
    table[128:, 6] = 1  # beyond ASCII
    table[32, 7] = 1
    return table


_CLASSES = _classes()


def shape_measures(column: pa.Array) -> np.ndarray:
    """A row of measures for each text: size, word length, shares of kinds of characters, and repetition."""
    rows = []
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_spans(data, offsets)
        words = span_hashes(data, starts, ends, lower=True)
        heads = span_hashes(data, starts, np.minimum(ends, starts + 1), lower=True)
        again = np.append(False, words[1:] == words[:-1])
        closing = _CLASSES[data[ends - 1], 4] > 0
        pairs = words[1:] * _U(3) + words[:-1]
        for i in range(len(offsets) - 1):
            size, a, b = offsets[i + 1] - offsets[i], first[i], first[i + 1]
            n = max(b - a, 1)
            kinds = np.bincount(data[offsets[i]:offsets[i + 1]], minlength=256) @ _CLASSES
            distinct = len(np.unique(words[a:b])) / n
            rows.append((
                np.log1p(size), np.log1p(b - a), (size - kinds[7]) / n, *(kinds[:7] / max(size, 1)), kinds[0] / max(kinds[0] + kinds[1], 1),
                distinct, distinct * np.log1p(n), len(np.unique(pairs[a:max(b - 1, a)])) / max(n - 1, 1), again[a + 1:b].sum() / n,
                closing[a:b].sum() / n, len(np.unique(heads[a:b])) / n))
    return np.array(rows).reshape(len(column), 17)


def _measure_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = shape_measures(batch.column(2))
        yield pa.record_batch({"id": batch.column(0), "label": batch.column(1),
                               "x": pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))})


def _cells(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The weight index of each measure's bin."""
    return np.stack([np.searchsorted(e, x[:, j], side="right") + j * BINS for j, e in enumerate(edges)], axis=1)


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Bin edges and weights (the last is the constant) that minimise the non-negative risk under logistic loss."""
    edges = np.quantile(unlabelled, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    p, u = _cells(good, edges), _cells(unlabelled, edges)
    size = len(edges) * BINS

    def pull(cells: np.ndarray, slope: np.ndarray) -> np.ndarray:
        flat = np.bincount(cells.ravel(), np.repeat(slope, cells.shape[1]), size) / len(cells)
        return np.append(flat, slope.mean())

    def slope(w: np.ndarray) -> np.ndarray:
        fp, fu = w[p].sum(axis=1) + w[-1], w[u].sum(axis=1) + w[-1]
        negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        as_good = prior * pull(p, -sigmoid(-fp))
        as_bad = pull(u, sigmoid(fu)) - prior * pull(p, sigmoid(fp))
        return (as_good + as_bad if negative >= 0 else -as_bad) + 1e-4 * w

    return edges, adam(np.zeros(size + 1), slope, steps, 0.05)


def quality_scorer(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                   text_col: str = "text", prior: float | None = None, sample_rows: int = 20_000) -> Scorer:
    """Fit a scorer of text quality: 1 for a text like the trusted ones, 0 for one unlike them.

    Trusted are the texts with ``label_col`` 1 in ``labels``. At most
    ``sample_rows`` of them and as many unlabelled texts of ``docs``, both in
    hash order, are used. ``prior`` is the share of good texts in ``docs``;
    by default it is estimated by the share among the labelled ids.

    Without a trusted or an unlabelled text every score is the prior (0.5 if
    nothing is labelled).
    """
    marked = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label")).where("label is not null")
    if prior is None:
        prior = marked.agg(F.avg("label")).first()[0]
        prior = 0.5 if prior is None else min(max(float(prior), 0.01), 0.99)
    trusted = first_by_hash(marked.where("label = 1").select("id").distinct(), sample_rows).withColumn("label", F.lit(1))
    others = first_by_hash(docs.select(F.col(id_col).cast("long").alias("id")).distinct(), sample_rows).withColumn("label", F.lit(0))
    rows = map_arrow(texts_of(docs, trusted.union(others), id_col, text_col), _measure_rows, "id long, label int, x array<double>")
    table = rows.orderBy("label", "id").toArrow()
    label = np.asarray(table.column("label"))
    if not len(label) or label.all() or not label.any():
        return lambda column: np.full(len(column), prior)
    x = np.stack(table.column("x").to_numpy())
    edges, w = fit_positive_unlabelled(x[label == 1], x[label == 0], prior)

    def score(column: pa.Array) -> np.ndarray:
        return sigmoid(w[_cells(shape_measures(column), edges)].sum(axis=1) + w[-1])
    return score


def quality_scores(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` for each row. NULL is scored as an empty text; other columns are not read."""
    return scores(docs, scorer, id_col, text_col)


def good_documents(docs: DataFrame, scorer: Scorer, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows with a score of at least ``least``, all columns kept."""
    return rows_with(docs, scorer, text_col, lambda score: score >= least)
