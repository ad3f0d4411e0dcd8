"""Byte-pair encoding of long texts by tree concatenation.

A long text is halved until its parts are short. The parts are encoded side
by side and joined upwards. Near a join both encodings may be wrong, since a
token or a word may lie across the cut. So a window around each join is
encoded anew and grows until it agrees with the left part before the join and
with the right part after it, in two whole tokens each. Every pair of
neighbouring tokens then comes from one valid encoding, which makes the whole
the encoding of the text. A window that has grown over both parts needs no
agreement.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayline.llm.shipped import map_arrow
from wayline.llm.word_memo import PieceMemo
from wayline.llm.words import text_slices, word_spans

PART_BYTES = 8192
WINDOW_BYTES = 48
AGREE = 2


def _char_ends(text: str) -> np.ndarray:
    """For each number of characters, the bytes that they take."""
    raw = np.frombuffer(text.encode(), np.uint8)
    return np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))


class TreeEncoder:
    """Encodes texts as ``tokenizer`` does, parts side by side.

    Words are looked up in a memo, which needs a tokenizer that never lets a
    token or a rule reach over white space.
    """

    def __init__(self, tokenizer: Tokenizer, part_bytes: int = PART_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self.part_bytes = tokenizer, part_bytes
        self._memo = PieceMemo(self._whole)
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self._names = [b""] * (max(vocabulary.values()) + 1)
        for name, i in vocabulary.items():
            self._names[i] = name.encode()

    def _whole(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids and end bytes of texts that are encoded at once."""
        out = []
        for text, e in zip(texts, self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
            ends = [b for _, b in e.offsets]
            out.append((e.ids, ends if text.isascii() else _char_ends(text)[ends].tolist()))
        return out

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """All text borders, and cuts that halve long texts until no part exceeds ``part_bytes``."""
        cuts = [offsets]
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            if b - a > self.part_bytes:
                n = 1 << int(np.ceil(np.log2((b - a) / self.part_bytes)))
                inner = a + np.arange(1, n) * (b - a) // n
                while (inside := (data[inner] & 0xC0) == 0x80).any():  # never within a character
                    inner = inner - inside
                cuts.append(inner)
        return np.unique(np.concatenate(cuts))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text, for texts given as UTF-8 bytes and their offsets."""
        if not len(data):
            return [np.zeros(0, np.uint32)] * (len(offsets) - 1)
        cuts = self._cuts(data, offsets)
        starts, ends, first = word_spans(data, cuts)
        count, ids, token_ends = self._memo.tokens(data, starts, ends)
        at = np.concatenate(([0], np.cumsum(count)))[first]
        borders, out, trees = np.searchsorted(cuts, offsets), [], {}
        for i, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
            out.append(ids[at[a]:at[b]] if b > a else ids[:0])
            if b - a > 1:
                trees[i] = [(cuts[k], cuts[k + 1], ids[at[k]:at[k + 1]], token_ends[at[k]:at[k + 1]]) for k in range(a, b)]
        while trees:  # one level of all trees at a time
            pairs = [(i, k) for i, parts in trees.items() for k in range(0, len(parts) - 1, 2)]
            joined = self._join(data, [(trees[i][k], trees[i][k + 1]) for i, k in pairs])
            above: dict[int, list] = {i: [] for i in trees}
            for (i, _), part in zip(pairs, joined, strict=True):
                above[i].append(part)
            for i, parts in trees.items():
                above[i] += parts[-1:] if len(parts) % 2 else []
            trees = {i: parts for i, parts in above.items() if len(parts) > 1}
            for i, parts in above.items():
                if len(parts) == 1:
                    out[i] = parts[0][2]
        return out

    def _join(self, data: np.ndarray, pairs: list[tuple]) -> list[tuple]:
        done: list[tuple | None] = [None] * len(pairs)
        width = WINDOW_BYTES
        while open_ := [i for i, part in enumerate(done) if part is None]:
            spans = []
            for i in open_:
                (low, cut, *_), (_, high, *_) = pairs[i]
                a, b = max(low, cut - width), min(high, cut + width)
                while a > low and data[a] & 0xC0 == 0x80:
                    a -= 1
                while b < high and data[b] & 0xC0 == 0x80:
                    b += 1
                spans.append((a, b))
            texts = self._whole([data[a:b].tobytes().decode("utf-8", "replace") for a, b in spans])
            for i, (a, b), (ids, ends) in zip(open_, spans, texts, strict=True):
                done[i] = _stitch(*pairs[i], a, b, np.array(ids, np.uint32), np.array(ends, np.int64) + a)
            width *= 2
        return done

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids in UTF-8, special tokens included."""
        if self.tokenizer.decoder is None:
            return b" ".join([self._names[i] for i in ids.tolist()])
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode()


def _shared(ids: np.ndarray, ends: np.ndarray, other_ids: np.ndarray, other_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``AGREE`` tokens in a row, and the end of the one before, are the same in both; indices of the last."""
    ends_once = np.flatnonzero(np.append(ends[1:] != ends[:-1], True)) if len(ends) else np.zeros(0, np.int64)
    others = np.searchsorted(other_ends, ends[ends_once], side="right") - 1
    here = ends_once[(others >= AGREE) & (ends_once >= AGREE)]
    there = others[(others >= AGREE) & (ends_once >= AGREE)]
    same = np.ones(len(here), dtype=bool)
    for k in range(AGREE):
        same &= (ids[here - k] == other_ids[there - k]) & (ends[here - k] == other_ends[there - k])
    same &= ends[here - AGREE] == other_ends[there - AGREE]
    return here[same], there[same]


def _stitch(left: tuple, right: tuple, a: int, b: int, ids: np.ndarray, ends: np.ndarray) -> tuple | None:
    """Both parts joined through the tokens of the window from ``a`` to ``b``, or None if it agrees with neither."""
    low, cut, left_ids, left_ends = left
    _, high, right_ids, right_ends = right
    begin = end = None
    if a == low:
        keep, begin = 0, 0
    else:
        tail = max(0, np.searchsorted(left_ends, a) - 1)
        here, there = _shared(ids, ends, left_ids[tail:], left_ends[tail:])
        inner = np.flatnonzero(ends[here] < cut)
        if len(inner):
            k = inner[np.abs(ends[here[inner]] - (a + cut) // 2).argmin()]
            begin, keep = here[k] + 1, there[k] + 1 + tail
    if b == high:
        end, rest = len(ids), len(right_ids)
    else:
        head = np.searchsorted(right_ends, b, side="right") + 1
        here, there = _shared(ids, ends, right_ids[:head], right_ends[:head])
        inner = np.flatnonzero((ends[here - AGREE] > cut) & (ends[here] < b)) if len(here) else here
        if len(inner):
            k = inner[np.abs(ends[here[inner]] - (cut + b) // 2).argmin()]
            end, rest = here[k] + 1, there[k] + 1
    if begin is None or end is None or begin > end:
        return None
    return (low, high, np.concatenate((left_ids[:keep], ids[begin:end], right_ids[rest:])),
            np.concatenate((left_ends[:keep], ends[begin:end], right_ends[rest:])))


_encoders: dict[tuple[str, int], TreeEncoder] = {}


def _encode_rows(spec: str, part_bytes: int, with_ids: bool, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (spec, part_bytes) not in _encoders:
            _encoders[spec, part_bytes] = TreeEncoder(Tokenizer.from_str(spec), part_bytes)
        encoder = _encoders[spec, part_bytes]
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                count, ids, texts, id_digests, text_digests = [], [], [], [], []
                for own in encoder.encode(data, offsets):
                    raw, text = own.astype("<u4").tobytes(), encoder.decode(own)
                    count.append(len(own))
                    ids.append(own if with_ids else None)
                    texts.append(text if with_text else None)
                    id_digests.append(hashlib.sha256(raw).hexdigest())
                    text_digests.append(hashlib.sha256(text).hexdigest())
                yield pa.record_batch({
                    "id": batch.column(0).slice(first, len(count)), "n_tokens": pa.array(count, pa.int64()),
                    "ids": pa.array(ids, pa.list_(pa.int64())), "decoded": pa.array(texts, pa.binary()).cast(pa.string()),
                    "ids_sha256": id_digests, "decoded_sha256": text_digests})
    return run


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 part_bytes: int = PART_BYTES, with_ids: bool = True, with_text: bool = True) -> DataFrame:
    """Encode every text, and decode its ids again.

    Returns ``id_col``, ``n_tokens``, ``ids``, ``decoded`` and the SHA-256 of
    the ids (as little-endian 32-bit numbers) and of the decoded text; the two
    long columns are left out where not asked for. ``tokenizer_file`` is a
    JSON tokenizer that drops white space, read on the driver and sent to the
    workers. Its truncation and padding are not used. The strings of special
    tokens in a text become these tokens, as the tokenizer has it.

    * NULL and empty texts have no tokens and decode to an empty text.
    * Rows that repeat an id each get a row. Other columns are not read.
    * An empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = map_arrow(rows, _encode_rows(spec, part_bytes, with_ids, with_text),
                    f"id {kind}, n_tokens long, ids array<long>, decoded string, ids_sha256 string, decoded_sha256 string")
    left_out = ["ids"] * (not with_ids) + ["decoded"] * (not with_text)
    return out.withColumnRenamed("id", id_col).drop(*left_out)
