"""The main text of web pages, found by a recurrent block labeller.

A page is a sequence of leaf blocks. A bidirectional LSTM reads, for each
block, a hashed vector of its tag path, one of its words, and a few measures,
and tells whether the block belongs to the article. So a block is judged by
all that comes before and after it on the page.

The labeller learns from pages that mark their article themselves by elements
such as ``article`` and ``nav``. As other pages don't, each page is also shown
in other dresses: with the names that sites give to such parts, without any
names, and with side bars, comments, notices and forms added.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.html_blocks import Block, leaf_blocks
from wayline.llm.learning import sigmoid
from wayline.llm.shipped import map_arrow
from wayline.llm.words import span_hashes, text_slices, word_spans

PATH_SIZE, WORD_SIZE, MEASURES, HIDDEN = 48, 24, 5, 16
#: How much an element counts beside the one that it holds.
INNER_WEIGHT = 0.6
TRAINING_BLOCKS, WINDOW = 60_000, 48
#: Blocks, filled up to the longest page, that are labelled at once.
LABELLED_AT_ONCE = 1 << 15

_ARTICLE = frozenset(("article", "main"))
_AROUND = frozenset(("nav", "aside", "footer", "header", "form", "menu", "dialog"))

# Names that sites give to the article and to what surrounds it.
_ARTICLE_DRESSES = (("article",), ("main",), ("div", "content"), ("div", "article", "body"), ("div", "post"), ("div", "entry", "content"),
                    ("section", "story"), ("div", "text"), ("div",), ("td",))
_AROUND_DRESSES = (("nav",), ("aside",), ("footer",), ("header",), ("form",), ("div", "menu"), ("div", "navigation"), ("div", "sidebar"),
                   ("div", "comments"), ("section", "comment"), ("div", "cookie", "notice"), ("div", "banner"), ("div", "ad"), ("div", "advert"),
                   ("div", "ads"), ("div", "footer"), ("div", "header"), ("div", "related"), ("div", "share"), ("div", "newsletter"), ("div", "promo"),
                   ("ul", "breadcrumb"), ("div", "popup"), ("div", "sponsored"), ("div", "login"), ("div", "subscribe"))


@lru_cache(1 << 14)
def _name_vector(name: str) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(crc32(name.encode()))).choice((-1.0, 1.0), PATH_SIZE).astype(np.float32) / 4


def _path_vector(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """The hashed vectors of all names on a path, added up; inner elements count more."""
    out = np.zeros(PATH_SIZE, np.float32)
    for element in path:
        out *= INNER_WEIGHT
        for name in element:
            out += _name_vector(name)
    return out


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """What the labeller reads of each block."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + MEASURES), np.float32)
    known: dict[tuple, np.ndarray] = {}
    for i, block in enumerate(blocks):
        if block.path not in known:
            known[block.path] = _path_vector(block.path)
        out[i, :PATH_SIZE] = known[block.path]
    done = 0
    for _, data, offsets in text_slices(pa.array([b.text for b in blocks], pa.large_string())):
        starts, ends, first = word_spans(data, offsets)
        hashed, count = span_hashes(data, starts, ends, lower=True), np.diff(first)
        n = len(count)
        cell = np.repeat(np.arange(n), count) * WORD_SIZE + (hashed % np.uint64(WORD_SIZE)).astype(np.int64)
        sign = np.where(hashed >> np.uint64(63), 1.0, -1.0)
        words = np.bincount(cell, sign, n * WORD_SIZE).reshape(n, WORD_SIZE) / np.sqrt(np.maximum(count, 1))[:, None]
        out[done:done + n, PATH_SIZE:PATH_SIZE + WORD_SIZE] = np.clip(words / 4, -1, 1)
        last = data[np.maximum(offsets[1:] - 1, 0)]
        out[done:done + n, -MEASURES:-1] = np.stack((np.log1p(count) / 3, np.log1p(np.diff(offsets)) / 6, np.isin(last, (33, 46, 63)), count > 12), axis=1)
        done += n
    out[:, -1] = [b.linked for b in blocks]
    return out


class BlockLabeller:
    """A bidirectional LSTM with one logistic output for each block."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + MEASURES
        self.weights = {}
        for side in ("after", "before"):
            self.weights[side] = (r.normal(size=(size + HIDDEN + 1, 4 * HIDDEN)) / np.sqrt(size + HIDDEN)).astype(np.float32)
            self.weights[side][-1, HIDDEN:2 * HIDDEN] = 1  # remember at first
        self.weights["out"] = np.zeros(2 * HIDDEN + 1, np.float32)

    @staticmethod
    def _read(w: np.ndarray, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """The hidden states after each step of ``x`` (steps, pages, size), and what is needed to go back."""
        steps, pages, size = x.shape
        h, c = np.zeros((2, pages, HIDDEN), np.float32)
        out, past = np.empty((steps, pages, HIDDEN), np.float32), []
        fed = x @ w[:size] + w[-1]
        for t in range(steps):
            z = fed[t] + h @ w[size:-1]
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            new = np.tanh(z[:, 3 * HIDDEN:])
            before, old = c, h
            c = gates[:, HIDDEN:2 * HIDDEN] * c + gates[:, :HIDDEN] * new
            bent = np.tanh(c)
            h = gates[:, 2 * HIDDEN:] * bent
            out[t] = h
            if keep:
                past.append((gates, new, before, bent, old))
        return out, past

    @staticmethod
    def _learn(w: np.ndarray, x: np.ndarray, past: list, pull: np.ndarray) -> np.ndarray:
        """The gradient of ``w`` for the gradient ``pull`` of the hidden states."""
        size, slopes = x.shape[2], np.empty((*pull.shape[:2], 4 * HIDDEN), np.float32)
        dh, dc = np.zeros((2, *pull.shape[1:]), np.float32)
        i, f, o = (slice(k * HIDDEN, (k + 1) * HIDDEN) for k in range(3))
        for t in range(len(x) - 1, -1, -1):
            gates, new, before, bent, _ = past[t]
            dh = dh + pull[t]
            dc = dc + dh * gates[:, o] * (1 - bent * bent)
            raw = np.concatenate((dc * new, dc * before, dh * bent), axis=1) * gates * (1 - gates)
            slopes[t] = np.concatenate((raw, dc * gates[:, i] * (1 - new * new)), axis=1)
            dh, dc = slopes[t] @ w[size:-1].T, dc * gates[:, f]
        old = np.stack([p[4] for p in past])
        return np.concatenate((np.tensordot(x, slopes, ((0, 1), (0, 1))), np.tensordot(old, slopes, ((0, 1), (0, 1))), slopes.sum((0, 1))[None]))

    def fit(self, x: np.ndarray, label: np.ndarray, steps: int = 600, rate: float = 0.01, seed: int = 0) -> None:
        """Minimise the logistic loss over windows of blocks: ``x`` (windows, steps, size) and ``label`` (windows, steps)."""
        r = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            some = r.integers(0, len(x), 48)
            seen, told = x[some].transpose(1, 0, 2), label[some].T
            after, past = self._read(self.weights["after"], seen, True)
            before, later = self._read(self.weights["before"], seen[::-1], True)
            both, w = np.concatenate((after, before[::-1]), axis=2), self.weights["out"]
            off = ((sigmoid(both @ w[:-1] + w[-1]) - told) / told.size).astype(np.float32)
            pull = off[..., None] * w[:-1]
            slopes = {"out": np.append(np.tensordot(off, both, ((0, 1), (0, 1))), off.sum()),
                      "after": self._learn(self.weights["after"], seen, past, pull[..., :HIDDEN]),
                      "before": self._learn(self.weights["before"], seen[::-1], later, pull[::-1, :, HIDDEN:])}
            for k, g in slopes.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, given by the vectors of its blocks, how likely each block belongs to the article."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: -len(pages[i]))
        while order:
            longest = len(pages[order[0]])
            some, order = order[:max(1, LABELLED_AT_ONCE // longest)], order[max(1, LABELLED_AT_ONCE // longest):]
            x = np.zeros((2, longest, len(some), pages[some[0]].shape[1]), np.float32)
            for j, i in enumerate(some):
                x[0, :len(pages[i]), j], x[1, :len(pages[i]), j] = pages[i], pages[i][::-1]
            after, before = (self._read(self.weights[k], v, False)[0] for k, v in zip(("after", "before"), x, strict=True))
            w = self.weights["out"]
            for j, i in enumerate(some):
                n = len(pages[i])
                out[i] = sigmoid(after[:n, j] @ w[:HIDDEN] + before[:n, j][::-1] @ w[HIDDEN:-1] + w[-1])
        return out


def _own_labels(blocks: list[Block]) -> list[bool] | None:
    """Whether each block lies in the article by the page's own elements; None if it names no article."""
    tags = [[element[0] for element in b.path] for b in blocks]
    if not any(_ARTICLE & set(t) for t in tags):
        return None
    label = []
    for t in tags:
        start = next((i for i, tag in enumerate(t) if tag in _ARTICLE), None)
        label.append(start is not None and not _AROUND & set(t[start:]))
    return label


def _dressed(blocks: list[Block], label: list[bool], r: np.random.Generator, others: list[Block],
             prose: list[Block]) -> tuple[list[Block], list[bool]]:
    """The page with other names on its parts, and with more parts around and within its article, made of ``others`` or ``prose``."""
    article = _ARTICLE_DRESSES[r.integers(2 if r.random() < 0.4 else len(_ARTICLE_DRESSES))]
    outer = (("html",), ("body",), *[("div",), ("div", "wrapper"), ("div", "page")][:r.integers(4)])
    out, told, around = [], [], None

    def more() -> None:
        dress = _AROUND_DRESSES[r.integers(len(_AROUND_DRESSES))]
        inside = (article,) if told and told[-1] and r.random() < 0.7 else ()
        texts = prose if r.random() < 0.6 else others  # comments and notices read like articles
        for _ in range(r.integers(1, 7)):
            b = texts[r.integers(len(texts))]
            out.append(Block(b.text, (*outer, *inside, dress, *((("p",), ("li",), ("div",))[i:i + 1] if (i := r.integers(4)) < 3 else ())), b.linked))
            told.append(False)

    for i, (b, inside) in enumerate(zip(blocks, label, strict=True)):
        if i and inside != label[i - 1] or r.random() < 0.04:
            around = None
            if r.random() < 0.5:
                more()
        around = around or _AROUND_DRESSES[r.integers(len(_AROUND_DRESSES))]
        out.append(Block(b.text, (*outer, article if inside else around, *b.path[-1:]), b.linked))
        told.append(inside)
    if r.random() < 0.5:
        more()
    return out, told


def train_labeller(pages: list[str], seed: int = 0) -> BlockLabeller:
    """A labeller trained on pages that mark their article, as they are and in other dresses.

    Where none does, the longer blocks that are no links stand for articles.
    """
    r, known = np.random.default_rng(seed), []
    for blocks in map(leaf_blocks, pages):
        if label := _own_labels(blocks):
            known.append((blocks, label))
    if not known:
        known = [(b, [len(x.text.split()) > 12 and x.linked < 0.5 for x in b]) for b in map(leaf_blocks, pages) if b]
    model, others = BlockLabeller(seed), [b for blocks, _ in known for b in blocks]
    prose = [b for blocks, label in known for b, inside in zip(blocks, label, strict=True) if inside] or others
    if not others:
        return model
    windows, told, size = [], [], 0
    while size < TRAINING_BLOCKS:
        for blocks, label in known:
            start = int(r.integers(max(1, len(blocks) - WINDOW)))
            part = blocks[start:start + WINDOW], label[start:start + WINDOW]
            shown, own = part if r.random() < 0.25 else _dressed(*part, r, others, prose)
            x = np.zeros((WINDOW, PATH_SIZE + WORD_SIZE + MEASURES), np.float32)
            x[:len(shown)] = block_vectors(shown)[:WINDOW]
            windows.append(x)
            told.append(np.append(own, np.zeros(WINDOW))[:WINDOW])
            size += WINDOW
            if size >= TRAINING_BLOCKS:
                break
    model.fit(np.stack(windows), np.stack(told).astype(np.float32), seed=seed)
    return model


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = [page for batch in batches for page in batch.column(1).to_pylist()]
    yield pa.record_batch({"model": pa.array([pickle.dumps(train_labeller(pages))], pa.binary())})


def _extract(model: BlockLabeller):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                pages = [leaf_blocks(p) for p in batch.column(2).to_pylist()]
                vectors = np.split(block_vectors([b for page in pages for b in page]), np.cumsum([len(p) for p in pages])[:-1])
                text = [" ".join(b.text for b, s in zip(page, score, strict=True) if s >= 0.5)
                        for page, score in zip(pages, model.scores(vectors), strict=True)]
                yield pa.record_batch({"id": batch.column(0), "url": batch.column(1), "text": pa.array(text, pa.string()),
                                       "n_chars": pa.array(map(len, text), pa.int64())})
    return run


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", sample_pages: int = 400) -> DataFrame:
    """The article of every page: ``id_col``, ``url_col``, ``text`` and ``n_chars`` (its code points).

    The labeller is trained on at most ``sample_pages`` different pages, those
    whose text has the lowest hashes, in one task, and then reads every page whole. Blocks
    of the article are joined in page order by one space.

    * A NULL or empty page, and one without an article, has an empty text.
    * Repeated rows each get a row. Other columns are not read, and an empty
      table gives an empty result.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    chosen = rows.where("html <> ''").select(F.xxhash64("html").alias("h")).distinct().orderBy("h").limit(sample_pages)
    sample = rows.withColumn("h", F.xxhash64("html")).join(F.broadcast(chosen), "h").groupBy("h").agg(F.min("html").alias("html"))
    trained = map_arrow(sample.coalesce(1).sortWithinPartitions("h"), _train, "model binary").collect()
    model = pickle.loads(trained[0].model) if trained else BlockLabeller()
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    out = map_arrow(rows, _extract(model), f"id {kinds['id']}, url {kinds['url']}, text string, n_chars long")
    return out.withColumnsRenamed({"id": id_col, "url": url_col})
