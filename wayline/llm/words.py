"""Vectorised word hashing over Arrow text columns.

The functions work on the raw UTF-8 bytes of a batch of texts, so that the
cost per word is a few array operations and no Python string is made.
White space is space and 0x09 to 0x0D, the ASCII set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Ranges longer than this are hashed one by one.
SHORT_BYTES = 64
HASHED_AT_ONCE = 1 << 17

_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=_U)
_PLACE = np.random.Generator(np.random.PCG64(71)).integers(0, 2**64, 64, dtype=_U) | _U(1)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit hashes."""
    h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``SLICE_BYTES``.

    Yields the index of the first text, the bytes and the offsets of the
    texts within them. NULL counts as empty. A text longer than the slice
    size comes alone and whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; with ``lower``, A-Z count as a-z.

    Eight bytes at a time enter a hash and are scrambled with it, so that no
    family of words collides by its pattern.
    """
    data = _LOWER[data] if lower else data
    eight = np.append(data, np.zeros(16 - len(data) % 8, np.uint8)).view("<u8")
    out = np.empty(len(starts), _U)
    for at in range(0, len(starts), HASHED_AT_ONCE):
        some = slice(at, at + HASHED_AT_ONCE)
        out[some] = _range_hashes(data, eight, starts[some], ends[some])
    return out


def _range_hashes(data: np.ndarray, eight: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = ends - starts
    h = mix(size.astype(_U) + _U(0x9E3779B97F4A7C13))
    left = np.flatnonzero((size > 0) & (size <= SHORT_BYTES))
    for done in range(0, SHORT_BYTES, 8):
        at = starts[left] + done
        word, shift = at >> 3, (at & 7).astype(_U) << _U(3)
        value = (eight[word] >> shift) | (eight[word + 1] << _U(1) << (_U(63) - shift))
        h[left] = mix(h[left] ^ (value & _FIRST_BYTES[np.minimum(size[left] - done, 8)]))
        left = left[size[left] > done + 8]
        if not len(left):
            break
    for i in np.flatnonzero(size > SHORT_BYTES):
        h[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return h


def word_spans(data: np.ndarray, offsets: np.ndarray,
               outside: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (plus the total).

    ``outside`` marks the byte values that separate words.
    """
    inside = ~outside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    closes[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """For each text in order, the sorted distinct hashes of its ``k``-word shingles.

    Words are compared with A-Z lower-cased. A text with fewer than ``k``
    words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    place = _PLACE[:k]
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_spans(data, offsets)
        words = span_hashes(data, starts, ends, lower=True)
        n = max(len(words) - k + 1, 0)
        joined = np.zeros(n, dtype=_U)
        for j in range(k):
            joined += words[j:j + n] * place[j]
        joined = mix(joined)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= k:
                yield np.unique(joined[a:b - k + 1])
            elif b > a:
                yield mix((words[a:b] * place[:b - a]).sum(dtype=_U, keepdims=True) + _U(b - a))
            else:
                yield np.zeros(0, dtype=_U)


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows with equal ``keys`` from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k)) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)
