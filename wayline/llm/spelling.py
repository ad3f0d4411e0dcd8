"""Grouping of spelling variants by pairs of trie nodes.

The distinct words form two tries: one read from the front, whose nodes stand
for beginnings, and one read from the back, whose nodes stand for endings. All
nodes are numbered. A word is then written as pairs of a beginning and an
ending: those that leave out one of its letters, and those that leave out none.

* Two words that both leave out one letter and have the same pair differ by a
  replaced letter.
* A word that leaves out a letter and one that leaves out none, with the same
  pair, differ by an inserted letter.

So near words meet in an equi-join on two integers. A word of ``L`` letters has
``2L + 1`` pairs of fixed size, and as many words at most share a pair as there
are letters in use.

A trie is numbered in one pass over the sorted words, in many tasks at once:
words with the same beginning are neighbours. Beginnings that reach over the
border of two tasks are numbered by that border.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.shipped import map_arrow
from wayline.llm.stored import stored

#: Letters of words: those of ASCII and of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_in(text: Column) -> Column:
    """The runs of Latin letters of a text in order, with A-Z lower-cased; NULL for a NULL text."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"({LETTERS})"), 1)


def _common(a: str, b: str) -> int:
    """How many letters two words share at their beginning."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def _border_names(ends: list[tuple[str, str]]) -> tuple[list[str], list[list[int]]]:
    """For each border of two neighbouring parts, the beginning that reaches over it, and the numbers of its nodes.

    ``ends`` holds the first and the last word of each part. A node is
    numbered by the first border that it reaches over.
    """
    shared = [last[:_common(last, first)] for (_, last), (first, _) in zip(ends[:-1], ends[1:], strict=True)]
    names: list[list[int]] = []
    for b, text in enumerate(shared):
        known = _common(shared[b - 1], text) + 1 if b else 0
        names.append([*(names[-1][:known] if b else []), *(-1 - (b << 32) - i for i in range(known, len(text) + 1))])
    return shared, names


def _number_nodes(place: dict[int, int], shared: list[str], names: list[list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, above, fresh = None, "", None, 0
        nodes: list[int] = []
        for batch in batches:
            flat, ends, repeats = [], [0], []
            for p, word in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if p != part:
                    part, at = p, place[p]
                    fresh, above = at << 40, shared[at] if at < len(shared) else None
                    last, nodes = (shared[at - 1], list(names[at - 1])) if at else ("", [])
                known = _common(last, word) + 1 if nodes else 0
                border = names[place[p]][known:_common(above, word) + 1] if above is not None else []
                own = len(word) + 1 - known - len(border)
                nodes[known:] = [*border, *range(fresh, fresh + own)]
                fresh, last = fresh + own, word
                flat += nodes
                ends.append(len(flat))
                repeats += [False, *map(eq, word, word[1:]), False][:len(word) + 1]
            where = pa.array(ends, pa.int32())
            yield pa.record_batch({"id": batch.column(1), "n": batch.column(2), "nodes": pa.ListArray.from_arrays(where, pa.array(flat, pa.int64())),
                                   "repeats": pa.ListArray.from_arrays(where, pa.array(repeats, pa.bool_()))})
    return run


def _in_order(rows: DataFrame) -> DataFrame:
    """``rows`` sorted by ``word`` over all tasks, with the number of the task as ``part``."""
    return rows.repartitionByRange("word").sortWithinPartitions("word").withColumn("part", F.spark_partition_id())


def _trie_nodes(words: DataFrame) -> DataFrame:
    """For each ``id`` the ``nodes`` of all beginnings of its ``word``, from the empty one on, and whether each of its
    letters ``repeats`` the one before. ``words`` comes from :func:`_in_order`."""
    ends = words.groupBy("part").agg(F.min("word"), F.max("word")).orderBy("part").collect()  # a row for each task
    borders = _border_names([(r[1], r[2]) for r in ends])
    rows = words.select("part", "id", "n", "word").repartition("part").sortWithinPartitions("part", "word")
    return map_arrow(rows, _number_nodes({r[0]: i for i, r in enumerate(ends)}, *borders),
                     "id long, n long, nodes array<long>, repeats array<boolean>")


_LEAVES_NONE, _LEAVES_REPEATED, _LEAVES_LETTER = range(3)


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of a beginning and an ending of each word, by whether they leave out no letter, one that repeats the
    letter before it, or another one."""
    for batch in batches:
        if not len(batch):
            continue
        row, n, nodes, repeats, endings = batch.columns
        ends = np.asarray(nodes.offsets).astype(np.int64) - nodes.offsets[0].as_py()
        size = np.diff(ends)
        node, ending = np.asarray(nodes.flatten()), np.asarray(endings.flatten())
        place = np.arange(len(node))
        rest = np.repeat(ends[:-1] + ends[1:] - 1, size) - place  # the ending that starts where the beginning ends
        letter = np.delete(place, ends[1:] - 1)
        kind = np.where(np.asarray(repeats.flatten())[letter], _LEAVES_REPEATED, _LEAVES_LETTER)
        yield pa.record_batch({
            "beginning": np.concatenate((node, node[letter])), "ending": np.concatenate((ending[rest], ending[rest[letter] - 1])),
            "id": np.concatenate((np.repeat(row, size), np.repeat(row, size - 1))),
            "n": np.concatenate((np.repeat(n, size), np.repeat(n, size - 1))),
            "kind": np.concatenate((np.full(len(node), _LEAVES_NONE, np.int8), kind.astype(np.int8)))})


def _best_others(first: np.ndarray, row: np.ndarray, n: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of the groups that start at ``first``, how many near words it meets there, and the best of them (or -1).

    The members of a group come with those that leave out a letter first, from the best one on; at most one leaves out none.
    """
    size = np.diff(np.append(first, len(row)))
    group = np.repeat(np.arange(len(first)), size)
    place, whole = np.arange(len(row)), kind == _LEAVES_NONE
    bare = np.add.reduceat(whole, first)[group] > 0
    skips = size[group] - bare
    count = np.where(whole, np.add.reduceat(kind == _LEAVES_LETTER, first)[group], skips - 1 + (bare & (kind == _LEAVES_LETTER)))
    top = first[group]
    best = np.where(skips < 2, -1, np.where(place == top, top + 1, top))
    last = top + size[group] - 1  # the member that leaves out none, if there is one
    better = (kind == _LEAVES_LETTER) & bare & ((best < 0) | (n[last] > n[best]) | ((n[last] == n[best]) & (row[last] < row[best])))
    best = np.where(better, last, best)
    letter = np.minimum.reduceat(np.where(kind == _LEAVES_LETTER, place, len(row)), first)[group]
    return count, np.where(whole, np.where(letter < len(row), letter, -1), best)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words of each word among those that share a pair, for rows sorted by pair."""
    held = [np.zeros(0, np.int64)] * 5
    for batch in chain(batches, [None]):
        columns = held if batch is None else [np.concatenate((h, np.asarray(c))) for h, c in zip(held, batch.columns, strict=True)]
        new = np.append(True, (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1]))[:len(columns[0])]
        first = np.flatnonzero(new)
        if batch is not None:  # the last group may go on
            done = first[-1] if len(first) else 0
            held, columns, first = [c[done:] for c in columns], [c[:done] for c in columns], first[:-1]
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(columns[0]))))
        met = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1)
        if not len(met):
            continue
        group, (_, _, row, n, kind) = group[met], [c[met] for c in columns]
        order = np.lexsort((row, -n, kind == _LEAVES_NONE, group))
        group, row, n, kind = group[order], row[order], n[order], kind[order]
        count, best = _best_others(np.flatnonzero(np.append(True, group[1:] != group[:-1])), row, n, kind)
        some = count > 0
        yield pa.record_batch({"id": row[some], "n": n[some], "others": count[some], "best_n": n[best[some]], "best_id": row[best[some]]})


def _near_words(words: DataFrame) -> DataFrame:
    """For each ``id`` with near words: how many, and the ``best`` of them as a struct of ``n`` and the negative id."""
    endings = _trie_nodes(stored(_in_order(words.select("id", "n", F.reverse("word").alias("word"))))).select("id", F.col("nodes").alias("endings"))
    pairs = map_arrow(_trie_nodes(words).join(endings, "id"), _pair_rows, "beginning long, ending long, id long, n long, kind byte")
    met = map_arrow(pairs.repartition("beginning", "ending").sortWithinPartitions("beginning", "ending"), _meet,
                    "id long, n long, others long, best_n long, best_id long")
    return met.groupBy("id").agg(F.sum("others").alias("n_near"), F.first("n").alias("n"),
                                 F.max(F.struct(F.col("best_n").alias("n"), (-F.col("best_id")).alias("last"))).alias("best"))


def spelling_variants(occurrences: DataFrame, word_col: str = "word", least_letters: int = 7, least_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """Lead the rare spellings of words back to frequent ones.

    ``occurrences`` has one row for each time that a word occurs. Words of at
    least ``least_letters`` code points that occur at least ``least_count``
    times are compared; two are near if one inserted, deleted or replaced code
    point tells them apart. Returns for each of them

    * ``word``, ``n`` (its occurrences) and ``n_near`` (its near words);
    * ``form``, the most frequent near word, and its count ``form_n``, if it is
      at least ``ratio`` (over 1) times as frequent as the word, else NULL;
      equally frequent ones go by code point;
    * ``root``, the last word reached by following forms; the word itself without one.

    NULL words are left out, letter case counts, other columns are not read,
    and an empty table gives an empty result.
    """
    counted = (occurrences.select(F.col(word_col).alias("word")).where(F.char_length("word") >= least_letters)
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    # Numbered in order, so that the smaller id is the smaller word.
    words = stored(_in_order(counted).withColumn("id", F.monotonically_increasing_id()))
    near = stored(_near_words(words))
    forms = near.where(F.col("best.n") >= ratio * F.col("n")).select("id", (-F.col("best.last")).alias("form"), F.col("best.n").alias("form_n"))
    roots = forms.select("id", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(1, int(math.log(most / least_count, ratio)) + 1) if most > least_count else 1
    for _ in range((steps - 1).bit_length()):  # each form is ratio times as frequent, which bounds the steps to the root
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")))
    names = words.select("id", "word")
    led = (forms.join(roots, "id").join(names.toDF("form", "form_word"), "form").join(names.toDF("root", "root_word"), "root")
           .select("id", "form_word", "root_word", "form_n"))
    return (words.join(near.select("id", "n_near"), "id", "left").join(led, "id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
