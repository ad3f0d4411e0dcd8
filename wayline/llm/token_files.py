"""Token ids in compact files: interleaved range asymmetric numeral systems.

One frequency table, counted over all documents, serves every block. A block
holds whole documents in ascending id order; its ids are dealt over many
lanes, each a coder state of its own, that share one stream of 32-bit words.
Blocks are independent of each other. Each has a checksum, and checkpoints of
all lane states from which decoding can start within it.

Blocks are rows of a Parquet dataset, so they are written and committed as
any other table on shared storage.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from wayline.llm.shipped import map_arrow
from wayline.llm.stored import stored
from wayline.llm.word_memo import PieceMemo
from wayline.llm.words import text_slices

TABLE_BITS = 20
LANES = 4096
BLOCK_TOKENS = 1 << 20
CHECKPOINT_STEPS = 128
BLOCK_SCHEMA = ("part int, doc_ids array<long>, sizes array<long>, tokens long, lanes int, states binary, "
                "words binary, checkpoint_steps array<long>, checkpoint_words array<long>, "
                "checkpoint_states binary, checksum long")

_U = np.uint64
_LOW = _U(1 << 31)
_BITS = _U(TABLE_BITS)

_memos: dict[str, tuple[PieceMemo, re.Pattern[bytes]]] = {}


def _byte_level_memo(vocabulary: str) -> tuple[PieceMemo, re.Pattern[bytes]]:
    """A memo for a byte-level BPE tokenizer given as the JSON text of its vocabulary file, and a pattern of its special tokens."""
    if vocabulary not in _memos:
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(pieces: list[str]) -> list[tuple[list[int], list[int]]]:
            found = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            return [(e.ids, [0] * len(e.ids)) for e in found]

        special = sorted((t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        _memos[vocabulary] = PieceMemo(encode), re.compile(b"|".join(map(re.escape, special)) or b"(?!)")
    return _memos[vocabulary]


#: Kinds of bytes by the split rule: 1 letter, 2 digit, 3 other sign, 4 white space, 0 not told by the byte alone.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[33:127] = 3
_KIND[48:58] = 2
_KIND[65:91] = _KIND[97:123] = 1
_KIND[[9, 10, 11, 12, 13, 32]] = 4


def _pieces(data: np.ndarray, offsets: np.ndarray, special: re.Pattern[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where the split rule of byte-level vocabularies always cuts; and the first piece of each text.

    That is between signs of different kinds, but neither after a space,
    which belongs to what follows, nor after an apostrophe, which may start
    an ending. ``special`` finds the special tokens, which stay whole.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        kind = _KIND[data]
        before, after = kind[:-1], kind[1:]
        lone = np.append(False, (kind[:-2] & 3) > 0)  # of several white spaces, the last splits off only before a sign
        cut[1:-1] = (before != after) & (before > 0) & (after > 0) & (data[:-1] != 32) & (data[:-1] != 39) & ((before != 4) | lone)
        # A lone space after other signs starts a piece, unless wider white space may follow.
        cut[1:-2] |= (data[1:-1] == 32) & (kind[:-2] != 4) & ((after[1:] & 3 > 0) | (data[2:] >= 0xC3) & ~np.isin(data[2:], (0xE1, 0xE2, 0xE3)))
    for found in special.finditer(data):
        cut[found.start() + 1:found.end()] = False
        cut[found.start()] = cut[found.end()] = True
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    return starts[:-1], starts[1:], np.searchsorted(starts, offsets)


def _encode_texts(vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, special = _byte_level_memo(vocabulary)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                starts, ends, at = _pieces(data, offsets, special)
                count, ids, _ = memo.tokens(data, starts, ends)
                token_at = np.concatenate(([0], np.cumsum(count)))[at]
                texts = len(offsets) - 1
                ids = np.insert(ids, token_at[1:], end_id).astype("<u4" if ids.size and ids.max() > 65535 else "<u2")
                token_at = token_at + np.arange(texts + 1)
                width = ids.itemsize
                yield pa.record_batch({
                    "id": batch.column(0).slice(first, texts), "wide": pa.array(np.full(texts, width == 4)),
                    "ids": pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer((token_at * width).astype(np.int32)), pa.py_buffer(ids)]),
                })
    return run


def _ids(column: pa.Array, wide: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b.as_buffer(), "<u4" if w else "<u2") for b, w in zip(column, np.asarray(wide), strict=True)]


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            count = np.bincount(np.concatenate(_ids(batch.column(0), batch.column(1))))
            if len(count) > len(total):
                total, count = count, total
            total[:len(count)] += count
    there = np.flatnonzero(total)
    yield pa.record_batch({"token": there, "n": total[there]})


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale counts to a total of ``2**TABLE_BITS``; an id that occurs gets at least 1."""
    there = counts > 0
    room = (1 << TABLE_BITS) - int(there.sum())
    out = np.where(there, 1 + (counts.astype(np.float64) * room / max(counts.sum(), 1)).astype(np.int64), 0)
    out[counts.argmax()] += (1 << TABLE_BITS) - out.sum()
    return out.astype(_U)


def encode_block(ids: np.ndarray, table: np.ndarray) -> dict:
    """Encode ids into one block: lane states, the shared words and the checkpoints."""
    below = np.cumsum(table) - table
    lanes = int(min(LANES, max(1, len(ids) // 64)))
    states, words, written, marks = np.full(lanes, _LOW), [], 0, []
    for step in range((len(ids) + lanes - 1) // lanes - 1, -1, -1):
        now = ids[step * lanes:(step + 1) * lanes]
        share, x = table[now], states[:len(now)]
        full = x >= share << (_U(63) - _BITS)
        words.append(x[full].astype(np.uint32))
        written += len(words[-1])
        x = np.where(full, x >> _U(32), x)
        whole, rest = np.divmod(x, share)
        states[:len(now)] = (whole << _BITS) + rest + below[now]
        if step and step % CHECKPOINT_STEPS == 0:
            marks.append((step, written, states.copy()))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    return {"tokens": len(ids), "lanes": lanes, "states": states.tobytes(), "words": stream.tobytes(),
            "checkpoint_steps": [m[0] for m in marks], "checkpoint_words": [written - m[1] for m in marks],
            "checkpoint_states": b"".join(m[2].tobytes() for m in marks), "checksum": zlib.crc32(ids.astype("<u4").tobytes())}


def symbol_slots(table: np.ndarray) -> np.ndarray:
    """The id of each of the table's slots."""
    return np.repeat(np.arange(len(table), dtype=np.uint32), table.astype(np.int64))


def decode_block(block: dict, table: np.ndarray, slots: np.ndarray | None = None, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids ``first`` to ``last`` of a block, from the nearest checkpoint; a whole block is checked by its checksum."""
    slots = symbol_slots(table) if slots is None else slots
    below, lanes, tokens = np.cumsum(table) - table, block["lanes"], block["tokens"]
    last = tokens if last is None else min(last, tokens)
    states, at, begin = np.frombuffer(block["states"], _U).copy(), 0, 0
    for i, step in enumerate(block["checkpoint_steps"]):
        if begin < step <= first // lanes:
            begin, at = step, block["checkpoint_words"][i]
            states = np.frombuffer(block["checkpoint_states"], _U, lanes, i * lanes * 8).copy()
    words, out = np.frombuffer(block["words"], np.uint32), []
    for step in range(begin, (last + lanes - 1) // lanes):
        x = states[:min(lanes, tokens - step * lanes)]
        slot = x & _U((1 << TABLE_BITS) - 1)
        now = slots[slot]
        out.append(now)
        x = table[now] * (x >> _BITS) + slot - below[now]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _U(32)) | words[at:at + len(low)]
        at += len(low)
        states[:len(x)] = x
    ids = np.concatenate(out) if out else np.zeros(0, np.uint32)
    if first == 0 and last == tokens and zlib.crc32(ids.astype("<u4").tobytes()) != block["checksum"]:
        raise ValueError("a token block does not match its checksum")
    return ids[first - begin * lanes:last - begin * lanes]


def _write_blocks(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, ids, held, part = [], [], 0, None

        def block() -> pa.RecordBatch:
            made = {"part": part, "doc_ids": docs, "sizes": [len(x) for x in ids]} | encode_block(np.concatenate(ids), table)
            return pa.RecordBatch.from_pylist([made], schema=_BLOCK_ARROW)

        for batch in batches:
            for p, doc, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _ids(batch.column(2), batch.column(3)), strict=True):
                if docs and (held >= BLOCK_TOKENS or p != part):
                    yield block()
                    docs, ids, held = [], [], 0
                part, held = p, held + len(own)
                docs.append(doc)
                ids.append(own)
        if docs:
            yield block()
    return run


_BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("tokens", pa.int64()),
    ("lanes", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("checkpoint_steps", pa.list_(pa.int64())),
    ("checkpoint_words", pa.list_(pa.int64())), ("checkpoint_states", pa.binary()), ("checksum", pa.int64())])


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> None:
    """Encode every text and write its ids, with ``end_id`` after each document, to the new folder ``path``.

    ``vocabulary_file`` is a byte-level BPE tokenizer in JSON, read on the
    driver and sent to the workers. Blocks lie in ascending id order within
    and across parts. ``path/blocks`` holds the blocks and ``path/table`` the
    frequency table.

    * NULL and empty texts have the end id alone. Rows that repeat an id are
      all written, next to each other, and rows without an id come first.
    * Other columns are not read. An empty table writes no blocks.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    parts = map_arrow(ordered, _encode_texts(vocabulary, end_id),
                      "id long, wide boolean, ids binary").withColumn("part", F.spark_partition_id())
    tokens = stored(parts)
    counts = map_arrow(tokens.select("ids", "wide"), _count_ids, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()  # at most one row for each id of the vocabulary
    total = np.zeros(int(counts.token.max()) + 1 if len(counts) else 1, np.int64)
    total[counts.token] = counts.n
    table = frequency_table(total)
    spark = docs.sparkSession
    spark.createDataFrame([(table.tobytes(),)], "frequencies binary").coalesce(1).write.parquet(f"{path}/table")
    blocks = map_arrow(tokens.select("part", "id", "ids", "wide"), _write_blocks(table), BLOCK_SCHEMA)
    blocks.withColumn("block", F.monotonically_increasing_id()).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def _read_blocks(frequencies: bytes, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(frequencies, _U)
        slots = symbol_slots(table)
        for batch in batches:
            for block in batch.to_pylist():
                ids = decode_block(block, table, slots).astype("<u4")
                ends = np.cumsum(block["sizes"])
                own = [ids[e - n:e].tobytes() for e, n in zip(ends, block["sizes"], strict=True)]
                yield pa.record_batch({
                    "block": pa.array([block["block"]] * len(own), pa.int64()), "id": pa.array(block["doc_ids"], pa.int64()), "before": pa.array(ends - block["sizes"]),
                    "n_tokens": pa.array(block["sizes"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64()),
                    "ids": pa.array(own if with_ids else [None] * len(own), pa.binary())})
    return run


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """The documents of token files: ``id_col``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (over little-endian 32-bit ids) and, if asked for, ``ids`` in that form.

    Every block is decoded and checked by its checksum.
    """
    blocks = spark.read.schema(f"{BLOCK_SCHEMA}, block long").parquet(f"{path}/blocks")
    frequencies = bytes(spark.read.parquet(f"{path}/table").first()[0])
    # Running sums of blocks within a part, and of the parts, of which there are as many as files.
    sizes = blocks.select("part", "block", F.col("doc_ids")[0].alias("first"), F.col("doc_ids")[F.size("doc_ids") - 1].alias("last"), "tokens")
    parts = (sizes.groupBy("part").agg(F.sum("tokens").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start")))
    within = Window.partitionBy("part").orderBy("first", "last", "block").rowsBetween(Window.unboundedPreceding, 0)
    starts = (sizes.withColumn("block_start", F.sum("tokens").over(within) - F.col("tokens"))
              .join(parts, "part").select("block", (F.col("part_start") + F.col("block_start")).alias("block_start")))
    docs = map_arrow(blocks, _read_blocks(frequencies, with_ids),
                     "block long, id long, before long, n_tokens long, ids_crc32 long, ids binary")
    columns = [F.col("id").alias(id_col), (F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"]
    return docs.join(starts, "block").select(*columns, *["ids"] * with_ids)
