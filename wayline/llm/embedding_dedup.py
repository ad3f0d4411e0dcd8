"""Near-duplicate vectors by an inverted multi-index.

Vectors are scaled to length 1 and cut into two halves, each with a codebook
of its own. A pair of codewords is a cell, so two codebooks of ``K`` words
make a grid of ``K * K`` cells. A vector lies in the cell of its nearest
codewords and visits further cells in order of their distance, the squared
distances to the borders of the two codewords' regions added up, until the
neighbours still to be found are fewer than the target recall allows. It is
compared with all vectors of the cells it visits, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.components import connected_components
from wayline.llm.shipped import map_arrow
from wayline.llm.stored import stored
from wayline.llm.vectors import is_finite, matrix
from wayline.llm.words import grouped

BLOCK_ROWS = 4096


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _squares(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ words.T + (words * words).sum(axis=1)


def train_codebook(x: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """``size`` codewords for the rows of ``x`` by k-means from a fixed start."""
    words = np.unique(x, axis=0)
    words = words[np.random.default_rng(5).permutation(len(words))[:size]]
    for _ in range(steps):
        near = _squares(x, words).argmin(axis=1)
        count = np.bincount(near, minlength=len(words))
        total = np.zeros_like(words)
        np.add.at(total, near, x)
        words = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], words)
    return words


def _borders(x: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each row, and its squared distance to where each other codeword is nearer."""
    squares = _squares(x, words)
    own = squares.argmin(axis=1)
    apart = np.sqrt(np.maximum(_squares(words, words), 0))[own]
    gap = squares - squares[np.arange(len(x)), own][:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        return own, np.where(apart > 0, gap / (2 * apart), 0) ** 2


def _visits(dims: int, books: tuple[np.ndarray, np.ndarray], reach: float):
    """For each vector, a row for every cell that it visits, nearest first."""
    half, width = dims // 2, len(books[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unit(matrix(batch.column("vector"), dims))
            first, left = _borders(x[:, :half], books[0])
            second, right = _borders(x[:, half:], books[1])
            own = first * width + second
            visited = []
            for i in range(len(x)):
                a, b = np.flatnonzero(left[i] <= reach), np.flatnonzero(right[i] <= reach)
                far = left[i][a][:, None] + right[i][b]
                cells = (a[:, None] * width + b)[far <= reach]
                cells = cells[np.argsort(far[far <= reach], kind="stable")]
                visited.append(np.concatenate(([own[i]], cells[cells != own[i]])))
            ends = np.cumsum([0, *map(len, visited)])
            yield pa.record_batch({
                "rep": batch.column("rep"), "copies": batch.column("copies"), "vector": batch.column("vector"),
                "own": pa.array(own, pa.int64()),
                "visits": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(visited), pa.int64())),
            })
    return run


def _compare(dims: int, least: float):
    """Links of the visitors of a cell with the vectors that lie in it.

    Gives for each vector how many vectors it links with, and links enough to
    connect all that are linked. A visitor counts for both sides only if the
    other vector does not visit the visitor's cell, where the pair meets again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["cell", "i", "j"]):
            lies = np.asarray(group.column("lies"))
            rep, copies = np.asarray(group.column("rep")), np.asarray(group.column("copies"))
            own, cell = np.asarray(group.column("own")), group.column("cell")[0].as_py()
            x = _unit(matrix(group.column("vector"), dims))
            members, visitors = np.flatnonzero(lies), np.flatnonzero(~lies)
            if not len(members) or not len(visitors):
                continue
            visits = group.column("visits").combine_chunks().take(pa.array(members))
            visited, of = np.asarray(visits.flatten()), np.repeat(np.arange(len(members)), np.diff(np.asarray(visits.offsets)))
            blind: dict[int, np.ndarray] = {}  # for a cell, which members do not visit it
            root = np.arange(len(members))
            links = np.zeros(len(rep), dtype=np.int64)
            edges = []
            for at in range(0, len(visitors), 256):
                some = visitors[at:at + 256]
                near = x[some] @ x[members].T >= least
                for v, row in zip(some[near.any(axis=1)], near[near.any(axis=1)], strict=True):
                    hit = np.flatnonzero(row)
                    others = hit[rep[members[hit]] != rep[v]]
                    links[v] += copies[members[others]].sum()
                    if own[v] != cell:
                        if own[v] not in blind:
                            blind[own[v]] = np.ones(len(members), dtype=bool)
                            blind[own[v]][of[visited == own[v]]] = False
                        links[members[others[blind[own[v]][others]]]] += copies[v]
                    roots, one = np.unique(root[hit], return_index=True)
                    edges += [(rep[v], rep[members[hit[k]]]) for k in one]
                    if len(roots) > 1:
                        root[np.isin(root, roots)] = roots[0]
            some = np.flatnonzero(links)
            ends = np.array([e for e in edges if e[0] != e[1]], dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch({
                "a": np.concatenate((rep[some], ends[:, 0])),
                "b": pa.array(np.concatenate((rep[some], ends[:, 1])), mask=np.arange(len(some) + len(ends)) < len(some)),
                "n": np.concatenate((links[some], np.zeros(len(ends), np.int64))),
            })
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           cosine: float = 0.95, recall: float = 0.9999, sample_rows: int = 20_000,
                           cell_rows: int = 1024) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them.

    Returns for each row ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links) and
    ``kept`` (whether that is the row's own id).

    The codebooks are fitted on at most ``sample_rows`` vectors, in hash
    order; every vector is indexed. ``cell_rows`` is the wanted mean number of
    vectors in a cell: fewer and larger cells mean fewer visits, each of which
    sends a vector, for more comparisons. ``recall`` is the share of a vector's
    links that its visits should reach if differences between near vectors
    point anywhere alike; a pair is missed only if neither side reaches the
    other. No pair below ``cosine`` is ever linked.

    * Equal vectors are indexed once and counted by their number of copies.
    * NULL vectors, zero vectors and those with NULL or non-finite components
      link with nothing. Shorter vectors count as filled up with zeros.
    * Rows that repeat an id count as vectors of their own. Rows without an id
      link with nothing and are kept, with NULL as their component.
    * Other columns are not read. An empty table gives an empty result.
    """
    v = F.col("vector")
    kind = "array<float>" if vectors.select(vector_col).dtypes[0][1] == "array<float>" else "array<double>"
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"))
            .select("id", F.when(F.col("id").isNotNull() & is_finite("vector") & F.exists(v, lambda x: x != 0), v).alias("vector"))
            .withColumns({"h": F.xxhash64("vector"), "g": F.xxhash64(F.lit(1), "vector")}))
    classes = stored(rows.where("vector is not null").groupBy("h", "g")
                     .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    count, dims = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    dims = max(dims or 2, 2)
    sample = classes.orderBy("h", "g").limit(sample_rows).select("vector").toArrow()
    x = _unit(matrix(sample.column(0), dims)) if count else np.eye(2, dims)
    size = max(1, min(1024, round(math.sqrt(count / cell_rows))))
    books = train_codebook(x[:, :dims // 2], size), train_codebook(x[:, dims // 2:], size)
    reach = -2 * math.log(1 - recall) * (2 - 2 * cosine) / dims

    visits = stored(map_arrow(classes.select("rep", "copies", "vector"), _visits(dims, books, reach),
                              f"rep long, copies long, vector {kind}, own long, visits array<long>"))
    # A full cell is dealt into blocks of its vectors and of its visitors, and each two blocks meet.
    sizes = (visits.select("own", F.explode("visits").alias("cell")).groupBy("cell")
             .agg(F.expr(f"1 + count_if(own = cell) div {BLOCK_ROWS}").alias("blocks"),
                  F.expr(f"1 + count(*) div {BLOCK_ROWS}").alias("groups")))
    dealt = visits.select("*", F.explode("visits").alias("cell")).join(sizes, "cell")
    lying = (dealt.where("own = cell").withColumns({"lies": F.lit(True), "i": F.expr("pmod(xxhash64(rep), blocks)")})
             .withColumn("j", F.explode(F.expr("sequence(0, groups - 1)"))))
    visiting = (dealt.withColumns({"lies": F.lit(False), "j": F.expr("pmod(xxhash64(rep), groups)"), "visits": F.expr("array()").cast("array<long>")})
                .withColumn("i", F.explode(F.expr("sequence(0, blocks - 1)"))))
    columns = ["cell", "i", "j", "lies", "rep", "copies", "own", "visits", "vector"]
    met = (lying.select(columns).unionByName(visiting.select(columns))
           .repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j"))
    found = stored(map_arrow(met, _compare(dims, cosine), "a long, b long, n long"))

    groups = connected_components(found.where("b is not null").select("a", "b"))
    links = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    known = (classes.join(links, F.col("rep") == F.col("a"), "left").join(groups, F.col("rep") == F.col("node"), "left")
             .select("h", "g", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    linked = rows.where("vector is not null").select("id", "h", "g").join(known, ["h", "g"])
    alone = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (linked.select("id", "n_links", "component_id").union(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
