"""Token ids of word-like pieces, each distinct piece encoded once per worker."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from wayline.llm.words import span_hashes

#: The memory that a memo may take, in bytes.
KEPT_BYTES = 64 << 20
#: An encoder takes much memory for each piece until its tokens are read off.
ENCODED_AT_ONCE = 2048
#: What a remembered piece takes beside its own bytes and tokens.
_ENTRY_BYTES = 28


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``starts[i], starts[i] + 1, ...`` (``counts[i]`` of them) of all i in turn."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def distinct_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ones of byte ranges in text order, as bytes and offsets, and which of them each range is."""
    gaps = len(starts) > 1 and (starts[1:] != ends[:-1]).any()
    # What lies between two ranges is a piece as well, left out before pieces are compared.
    borders = np.stack((starts, ends), axis=1).ravel() if gaps else np.append(starts[:1], ends)
    spans = pa.Array.from_buffers(pa.large_binary(), max(len(borders) - 1, 0),
                                  [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    found = (spans.take(pa.array(np.arange(0, len(spans), 2))) if gaps else spans).dictionary_encode()
    if not len(found):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(0, np.int32)
    _, offsets, raw = found.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(found.dictionary) + 1]
    return np.frombuffer(raw, np.uint8)[:offsets[-1]], offsets, np.asarray(found.indices)


class PieceMemo:
    """Looks up the tokens of byte ranges by their bytes and encodes unknown ones.

    ``encode`` takes a list of strings and returns for each its token ids and
    the byte at which each token ends. Pieces are found by their hash and then
    compared. The memo starts anew once it takes ``KEPT_BYTES`` of memory.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[tuple[Sequence[int], Sequence[int]]]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._hashes, self._entry = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # in the order of hashes
        self._ids, self._ends, self._first = array("I"), array("i"), array("q", [0])
        self._raw, self._begin = bytearray(), array("q", [0])

    def _bytes(self) -> int:
        return len(self._hashes) * _ENTRY_BYTES + len(self._raw) + 8 * len(self._ids)

    def _known(self, hashes: np.ndarray, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The entry of each piece, or -1."""
        entry = np.full(len(hashes), -1)
        at = np.searchsorted(self._hashes, hashes)
        hit = np.flatnonzero(at < len(self._hashes))
        hit = hit[self._hashes[at[hit]] == hashes[hit]]
        there, size = self._entry[at[hit]], np.diff(offsets)[hit]
        begin = np.frombuffer(self._begin, np.int64)
        same = begin[there + 1] - begin[there] == size
        hit, there, size = hit[same], there[same], size[same]
        if len(hit):
            differs = np.frombuffer(self._raw, np.uint8)[spread(begin[there], size)] != raw[spread(offsets[hit], size)]
            same = np.ones(len(hit), dtype=bool)
            same[np.repeat(np.arange(len(hit)), size)[differs]] = False
            entry[hit[same]] = there[same]
        return entry

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> np.ndarray:
        """Encode new pieces; returns their entries."""
        entry = np.arange(len(self._first) - 1, len(self._first) - 1 + len(pieces), dtype=np.int32)
        for at in range(0, len(pieces), ENCODED_AT_ONCE):
            some = pieces[at:at + ENCODED_AT_ONCE]
            for piece, (ids, ends) in zip(some, self._encode([p.decode("utf-8", "replace") for p in some]), strict=True):
                self._ids.extend(ids)
                self._ends.extend(ends)
                self._first.append(len(self._ids))
                self._raw += piece
                self._begin.append(len(self._raw))
        order = np.argsort(hashes)
        at = np.searchsorted(self._hashes, hashes[order])
        self._hashes, self._entry = np.insert(self._hashes, at, hashes[order]), np.insert(self._entry, at, entry[order])
        return entry

    def tokens(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For byte ranges in text order: the number of tokens of each, all ids, and the byte at which each token ends."""
        if self._bytes() > KEPT_BYTES:
            self._clear()
        raw, offsets, which = distinct_pieces(data, starts, ends)
        hashes = span_hashes(raw, offsets[:-1], offsets[1:])
        entry = self._known(hashes, raw, offsets)
        new = np.flatnonzero(entry < 0)
        if len(new):
            whole = raw.tobytes()
            entry[new] = self._learn(hashes[new], [whole[offsets[i]:offsets[i + 1]] for i in new])
        first = np.frombuffer(self._first, np.int64)
        at, count = (first[entry])[which], (first[entry + 1] - first[entry])[which]
        if not count.any():
            return count, np.zeros(0, np.uint32), np.zeros(0, np.int64)
        index = spread(at, count)
        return count, np.frombuffer(self._ids, np.uint32)[index], np.frombuffer(self._ends, np.int32)[index] + np.repeat(starts, count)
