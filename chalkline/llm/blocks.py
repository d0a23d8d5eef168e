"""Word hashing over Arrow text columns, shared by the text operators.

Texts are handled as UTF-8 bytes, many documents at a time: numpy finds the
word borders of a whole block and hashes all its words with one prefix sum, so
no Python object is made per word. Blocks are bounded in bytes, not in rows;
one very long document is still hashed block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that one pass of the hash covers.
BLOCK_BYTES = 1 << 18
#: Bytes of text that `slices` puts together (a longer document comes alone).
SLICE_BYTES = 1 << 21

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[str, np.ndarray] = {}


def byte_class(accepted) -> np.ndarray:
    """A 256-entry table that is true for the byte values in `accepted`."""
    table = np.zeros(256, bool)
    table[list(accepted)] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_class(set(range(256)) - {0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_class({*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)})


def _folded() -> np.ndarray:
    values = _BYTE_VALUES.copy()
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


#: Hash values of bytes as they are, and with A-Z read as a-z.
EXACT, FOLDED = _BYTE_VALUES, _folded()


class Texts(NamedTuple):
    """Some documents of a batch: their rows, their bytes and the borders between them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:  # number of documents
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i]: self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Words in text order: hash, byte borders and document number."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray

    def counts(self, n_docs: int) -> np.ndarray:
        return np.bincount(self.doc, minlength=n_docs)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in runs of at most `limit` bytes; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + n + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(at, data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at])
        at = to


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
        for name, base in (("up", _MULTIPLIER), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """Hashes of the byte ranges, which are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK_BYTES)))
        low, high = int(starts[at]), int(ends[to - 1])
        up, down = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.multiply(values[data[low:high]], up, out=sums[1:])
        np.cumsum(sums, out=sums)
        out[at:to] = mix((sums[ends[at:to] - low] - sums[starts[at:to] - low]) * down[starts[at:to] - low])
        at = to
    return out


def hash_words(texts: Texts, word_byte: np.ndarray = SPACED, values: np.ndarray = FOLDED) -> Words:
    """All words of the texts; words never run over the border between two documents."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = word_byte[texts.data]
    border = np.zeros(len(texts.data) + 1, bool)
    border[texts.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return Words(hash_spans(texts.data, starts, ends, values), starts, ends,
                 np.searchsorted(texts.offsets, starts, "right") - 1)


def per_document(marked: np.ndarray, texts: Texts) -> np.ndarray:
    """How many bytes of each document are marked."""
    sums = np.append(0, np.cumsum(marked, dtype=np.int64))
    return sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values (faster than np.unique on 64-bit hashes)."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def member(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each hash is in the sorted array `known`; a bit table settles most misses."""
    if not len(known) or not len(x):
        return np.zeros(len(x), bool)
    mask = np.uint64((1 << max(12, min(22, int(len(known)).bit_length() + 4))) - 1)
    bits = np.zeros(int(mask) + 1, bool)
    bits[known & mask] = True
    found = bits[x & mask]
    at = np.flatnonzero(found)
    found[at] = known[np.minimum(np.searchsorted(known, x[at]), len(known) - 1)] == x[at]
    return found


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` consecutive words of one document, and the number of each window's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hashes[:n].copy()
    for k in range(1, size):
        total *= _MULTIPLIER
        total += words.hashes[k: n + k]
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1:])
    return mix(total[at]), at


class Lookup:
    """Positions of hashes in a sorted array, through a table of their low bits."""

    def __init__(self, known: np.ndarray):
        self.known = known
        self._mask = np.uint64((1 << (len(known).bit_length() + 2)) - 1)
        slots = known & self._mask
        self._table = np.zeros(int(self._mask) + 1, np.int32)
        self._table[slots] = np.arange(len(known))
        self._shared = np.bincount(slots.astype(np.int64), minlength=int(self._mask) + 1) > 1

    def find(self, x: np.ndarray) -> np.ndarray:
        """The position of each value, or -1."""
        if not len(self.known):
            return np.full(len(x), -1)
        slots = x & self._mask
        at = self._table[slots].astype(np.int64)
        right = self.known[at] == x
        if len(rest := np.flatnonzero(~right & self._shared[slots])):
            at[rest] = np.minimum(np.searchsorted(self.known, x[rest]), len(self.known) - 1)
            right[rest] = self.known[at[rest]] == x[rest]
        at[~right] = -1
        return at
