"""Similarity join of texts on word shingles by parity sketches.

Two sets of shingles with Jaccard similarity of at least ``t`` differ in at
most ``d = (1 - t) / (1 + t) * (|A| + |B|)`` elements. Every set is dealt into
``B > d`` blocks by hash and each block is reduced to the exclusive-or of its
element hashes. Of two similar sets, at least ``B - d`` blocks hold the same
elements and so the same word. Both sets rank their blocks in one shared
order, fullest first, and keep the first ``d + 1``: the fullest block they
share is then kept by both, so an equi-join on the kept words misses no pair
(the pigeonhole principle). Sets of very different size never meet, because
blocks are numbered within a size band.

Sets that share a word are compared where they meet: first by the Hamming
distance of one-bit-per-element parity sketches, which never exceeds the
number of differing elements, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayline.llm.components import connected_components
from wayline.llm.shipped import map_arrow
from wayline.llm.stored import stored
from wayline.llm.words import grouped, mix, shingle_sets

CHUNK_HASHES = 1 << 21

_U = np.uint64
_BLOCK_SALT = _U(0xD6E8FEB86659FD93)


def _most_different(sizes, num: int, den: int):
    """The most elements in which two similar sets may differ, given the sum of their sizes."""
    return sizes * (den - num) // (den + num)


def _block_words(hashes: np.ndarray, num: int, den: int) -> np.ndarray:
    """The join words of one set (sorted distinct hashes), for each size band in which it has partners."""
    n, out = len(hashes), []
    level = n.bit_length() - 1
    for band in (level, level - 1):
        if band < 0:
            continue
        high = (2 << band) - 1  # the size of the smaller set of a pair decides its band
        if band < level and n * num > high * den:
            continue
        top = high * den // num
        blocks = _most_different(high + top, num, den) + 2
        partner = n * den // num if band == level else high
        d = _most_different(n + partner, num, den)
        if not d:
            continue
        at = ((hashes >> _U(32)) * _U(blocks)) >> _U(32)
        cuts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        counts = np.diff(np.append(cuts, n))
        word = np.bitwise_xor.reduceat(mix(hashes ^ _BLOCK_SALT), cuts)
        index = at[cuts]
        if len(index) <= d:  # too few full blocks: empty ones take part as well
            empty = np.setdiff1d(np.arange(blocks, dtype=_U), index)[:d + 1 - len(index)]
            index = np.concatenate((index, empty))
            counts = np.concatenate((counts, np.zeros(len(empty), counts.dtype)))
            word = np.concatenate((word, np.zeros(len(empty), _U)))
        order = np.argsort(-(counts * (blocks + 1)) + index.astype(np.int64), kind="stable")[:d + 1]
        out.append(mix(word[order] + mix((index[order] << _U(8)) + _U(band)) + counts[order].astype(_U)))
    return np.concatenate(out) if out else np.zeros(0, _U)


def _mark(hashes: np.ndarray) -> int:
    """A 64-bit fingerprint of a set, by which equal sets are one."""
    if not len(hashes):
        return 0
    total = hashes.sum(dtype=_U, keepdims=True)
    return int(mix(np.bitwise_xor.reduce(hashes) + mix(total) + _U(len(hashes))).view(np.int64)[0])


def _sketches(k: int, num: int, den: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of a task send their words once
        for batch in batches:
            size, mark, words, ends = [], [], [], [0]
            for s in shingle_sets(batch.column(2), k):
                size.append(len(s))
                m = _mark(s)
                mark.append(m)
                if len(s) and m not in seen:
                    seen.add(m)
                    words.append(_block_words(s, num, den))
                    ends.append(ends[-1] + len(words[-1]))
                else:
                    ends.append(ends[-1])
            flat = np.concatenate(words) if words else np.zeros(0, _U)
            yield pa.record_batch({
                "id": batch.column(0),
                "key": batch.column(1),
                "n": pa.array(size, pa.int64()),
                "mark": pa.array(np.array(mark, np.int64), mask=np.array(size, np.int64) == 0),
                "words": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64))),
            })
    return run


def _set_rows(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # rows that repeat an id and a text send their set once
        for batch in batches:
            mark, found = [], []
            for m, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), k), strict=True):
                if m not in seen and _mark(s) == m:
                    seen.add(m)
                    mark.append(m)
                    found.append(s)
            yield pa.record_batch({"mark": pa.array(mark, pa.int64()), "n": pa.array([len(s) for s in found], pa.int64()),
                                   "set": pa.array([s.tobytes() for s in found], pa.binary()),
                                   "sketch": pa.array([_parity(s).tobytes() for s in found], pa.binary())})
    return run


def _parity(hashes: np.ndarray) -> np.ndarray:
    """A one-bit-per-element parity sketch of at least twice as many bits as the set has elements."""
    bits = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    return np.packbits((np.bincount((hashes & _U(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).view(_U)


def _fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """A sketch of fewer bits: its parts, laid over each other by exclusive-or."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _similar(a: np.ndarray, b: np.ndarray, num: int, den: int) -> bool:
    common = len(a) + len(b) - len(np.unique(np.concatenate((a, b))))
    return den * common >= num * (len(a) + len(b) - common)


def _values(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(b.as_buffer(), dtype=_U) for c in column.chunks for b in c]


def _partners(size: np.ndarray, side: np.ndarray, of: np.ndarray, sketches: list[np.ndarray], num: int, den: int):
    """For each set in turn, the later ones that may be similar: of fitting size, another component (``of``, which
    may change meanwhile) and the other chunk, with sketches no further apart than similar sets are."""
    words = min(map(len, sketches))
    sketch = np.stack([_fold(s, words) for s in sketches])
    for i in range(len(size) - 1):
        near = np.arange(i + 1, np.searchsorted(size, size[i] * den // num, side="right"))
        near = near[of[near] != of[i]]
        if side[i] != 2:
            near = near[side[near] != side[i]]
        if len(near):
            apart = np.bitwise_count(sketch[near] ^ sketch[i]).sum(axis=1, dtype=np.int64)
            close = apart <= _most_different(size[near] + size[i], num, den)
            if close.any():
                yield i, near[close], apart[close]


def _links_within(num: int, den: int):
    """Links that connect every pair of similar sets of a group, directly or through others of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["g", "i", "j"]):
            sets = _values(group.column("set"))
            order = np.argsort([len(s) for s in sets], kind="stable")
            sets, mark, side = [sets[i] for i in order], np.asarray(group.column("mark"))[order], np.asarray(group.column("side"))[order]
            of, found = np.arange(len(sets)), []
            for i, near, _ in _partners(np.array([len(s) for s in sets]), side, of, [_parity(s) for s in sets], num, den):
                for j in near:
                    if of[j] != of[i] and _similar(sets[i], sets[j], num, den):
                        of[of == of[j]] = of[i]
                        found.append((mark[i], mark[j]))
            if found:
                a, b = np.array(found, dtype=np.int64).T
                yield pa.record_batch({"a": a, "b": b})
    return run


def _close_pairs(num: int, den: int, closest_only: bool):
    """Pairs of a group in different components whose sketches do not rule out that they are similar;
    of every two components all such pairs, or only the closest one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["g", "i", "j"]):
            size = np.asarray(group.column("n"))
            order = np.argsort(size, kind="stable")
            mark, side, of = (np.asarray(group.column(c))[order] for c in ("mark", "side", "of"))
            sketches, size = _values(group.column("sketch")), size[order]
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for i, near, apart in _partners(size, side, of, [sketches[k] for k in order], num, den):
                if not closest_only:
                    yield pa.record_batch({"a": np.full(len(near), mark[i]), "b": mark[near], "largest": size[near]})
                    continue
                share = apart / (size[near] + size[i])
                nearest = np.argsort(share, kind="stable")
                for k in nearest[np.unique(of[near][nearest], return_index=True)[1]]:
                    both = (min(of[i], of[near[k]]), max(of[i], of[near[k]]))
                    if both not in best or share[k] < best[both][0]:
                        best[both] = share[k], i, near[k]
            if best:
                i, j = np.array([x[1:] for x in best.values()], dtype=np.int64).T
                yield pa.record_batch({"a": mark[i], "b": mark[j], "largest": size[j]})
    return run


def _row_key(id_: Column, text: Column) -> Column:
    """Tells rows apart that differ in their id or text."""
    return F.xxhash64(id_.cast("long"), text)


def _grouped_texts(docs: DataFrame, id_col: str, text_col: str, k: int, similarity: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` as ``id``, ``key``, ``n`` (shingles) and ``mark`` (of their set, NULL if empty), and for
    each mark the ``first`` row of its group: the one with the smallest id, as a struct with ``id`` and ``key``."""
    num, den = similarity
    rows = docs.select(F.col(id_col).cast("long").alias("id"), _row_key(F.col(id_col), F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    sketched = stored(map_arrow(rows, _sketches(k, num, den), "id long, key long, n long, mark long, words array<long>"))
    texts = stored(sketched.where("mark is not null").groupBy("mark")
                   .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")))

    # Sets that share a word, as groups: words shared by the same sets form one group.
    by_word = Window.partitionBy("word")
    members = stored(sketched.select("mark", "n", F.explode("words").alias("word"))
                     .withColumns({"least": F.min("mark").over(by_word), "most": F.max("mark").over(by_word)})
                     .where("least <> most").select("word", "mark", "n").distinct()
                     .withColumns({"g": F.bit_xor(F.xxhash64("mark")).over(by_word), "members": F.count("*").over(by_word),
                                   "largest": F.max("n").over(by_word)})
                     .select("g", "members", "largest", "mark").distinct())
    wanted = texts.join(members.select("mark").distinct(), "mark").select("first.key", "mark")
    sets = stored(map_arrow(rows.select("key", "text").join(wanted, "key").select("mark", "text"), _set_rows(k),
                            "mark long, n long, set binary, sketch binary"))

    # Each set is first compared in its largest group alone. After that only groups count that still hold sets
    # of more than one component. Their sketches, much smaller than the sets, tell which pairs are worth comparing:
    # first the closest of every two components, which joins most of those that belong together, then all.
    largest = Window.partitionBy("mark").orderBy(F.desc("members"), "g")
    first = members.withColumn("i", F.row_number().over(largest)).where("i = 1")
    links = stored(map_arrow(_met(first, sets, ["mark", "set"]), _links_within(num, den), "a long, b long"))
    for closest_only in (True, False):
        known = connected_components(links)
        placed = members.join(known, F.col("mark") == F.col("node"), "left").withColumn("of", F.coalesce("component", "mark"))
        open_groups = placed.groupBy("g").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low <> high").select("g")
        close = map_arrow(_met(placed.join(open_groups, "g"), sets, ["mark", "of", "n", "sketch"]),
                          _close_pairs(num, den, closest_only), "a long, b long, largest long").distinct()
        pairs = close.select(F.xxhash64("a", "b").alias("g"), F.lit(2).alias("members"), "largest", F.explode(F.array("a", "b")).alias("mark"))
        more = map_arrow(_met(pairs, sets, ["mark", "set"]), _links_within(num, den), "a long, b long")
        links = stored(links.union(more))
    found = connected_components(links)
    linked = texts.join(found, F.col("mark") == F.col("node")).select("mark", "component", "first")
    alone = texts.join(found, F.col("mark") == F.col("node"), "left_anti")
    firsts = linked.groupBy("component").agg(F.min("first").alias("first"))
    return (sketched.select("id", "key", "n", "mark"),
            linked.select("mark", "component").join(firsts, "component").select("mark", "first").union(alone.select("mark", "first")))


def similar_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5,
                        similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Group texts whose ``k``-word shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns, for each row of ``docs``, ``id_col``, ``n_shingles`` (distinct
    shingles) and ``component_id``, the smallest id reachable over links.
    ``similarity`` is an exact fraction (numerator, denominator). The id must
    be a whole number.

    * Words are split at ASCII white space and compared with A-Z lower-cased;
      a text with fewer than ``k`` words has its word sequence as its only shingle.
    * NULL, empty and blank texts have no shingles, link with nothing and
      keep their own id as component.
    * Equal texts link always and are joined as one set. Rows that repeat an
      id each get a row; their component is that of their own text.
    * A row without an id links like any other; where no text of its group has
      an id, its component is NULL.
    * Other columns are not read. An empty table gives an empty result.
    """
    rows, known = _grouped_texts(docs, id_col, text_col, k, similarity)
    return rows.join(known, "mark", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("first.id", "id").alias("component_id"))


def _met(members: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """The members of each group with ``columns`` of their sets, brought together so that every two meet.

    A group too large for one task is dealt into chunks, and every two chunks
    meet in a task. The members of one chunk are compared in the task where it
    meets itself.
    """
    own = F.expr("pmod(xxhash64(mark), chunks)")
    chunks = members.withColumn("chunks", F.expr(f"1 + members * largest div {CHUNK_HASHES}"))
    units = (chunks.withColumns({"own": own, "other": F.explode(F.expr("sequence(0, chunks - 1)"))})
             .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other"),
                           "side": F.expr("case when own = other then 2 when own < other then 0 else 1 end")}))
    return (units.join(sets, "mark").select("g", "i", "j", "side", *columns)
            .repartition("g", "i", "j").sortWithinPartitions("g", "i", "j"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5,
                           similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """``docs`` with only the text of the smallest id of each group of similar texts.

    Where that id has several texts in the group, one of them stays. Rows that
    repeat an id and a text count as one, and so do rows without an id that
    repeat a text; apart from that, rows without an id all stay. All columns
    stay as they are.
    """
    rows, known = _grouped_texts(docs, id_col, text_col, k, similarity)
    kept = known.select("first.key").distinct().union(rows.where("mark is null or id is null").select("key").distinct())
    stay = docs.join(kept, _row_key(docs[id_col], docs[text_col]) == kept["key"], "left_semi")
    return stay.dropDuplicates([id_col, text_col])
