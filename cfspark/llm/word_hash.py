"""Vectorised word splitting and hashing over Arrow string columns.

A word is a run of characters other than the space and the control characters
tab, line feed, vertical tab, form feed and carriage return.  Those are single
bytes in UTF-8 and never part of a longer character, so words are found on the
bytes of a whole column at once, without a Python object per word.

Word hashes are 64-bit polynomial hashes, mixed so that every bit depends on
every byte; equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed in one go; bounds the working memory beside the texts.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix64(values: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that each output bit depends on all input bits."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def seeded_odd(seed: int, n: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers that depend only on ``seed``."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(_SPACE_BYTES)] = True
_IS_ALPHANUMERIC = np.array([chr(b).isascii() and chr(b).isalnum() for b in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,!?;:"))
_BYTE_CODE = seeded_odd(7, 256)
_BYTE_CODE_FOLDED = _BYTE_CODE.copy()
_BYTE_CODE_FOLDED[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """Powers 0..n-1 of ``base`` modulo 2**64, kept between calls up to the chunk size."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table


@dataclass
class Texts:
    """The bytes of consecutive texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``chunk_bytes``; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + chunk_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(column))
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def span_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of each span of bytes ``starts[i]:ends[i]``; equal spans have equal hashes."""
    codes = (_BYTE_CODE_FOLDED if fold_case else _BYTE_CODE)[texts.data]
    codes *= _power_table(_BASE, len(codes) + 1)[: len(codes)]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes, out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(codes) + 1)[starts])


def split_words(
    texts: Texts, fold_case: bool = False, split_punctuation: bool = False, gaps: np.ndarray = IS_SPACE
) -> Words:
    """Find and hash all words; ``fold_case`` lets A-Z count as a-z.

    ``split_punctuation`` also ends a word between an ASCII letter or digit and
    one of ``.,!?;:``.  ``gaps`` marks the byte values that separate words.
    """
    data = texts.data
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts.bounds] = True
    if split_punctuation:
        edge[1:-1] |= _IS_ALPHANUMERIC[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    hashes = span_hashes(texts, starts, ends, fold_case)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.bounds))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their bounds per text.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    n_words = np.diff(words.bounds)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(n_shingles)))
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], n_shingles)
    padded = np.concatenate((words.hashes, np.zeros(size, dtype=np.uint64)))
    multipliers = seeded_odd(size, size + 1)
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total += padded[at + k] * multipliers[k]
    for i in np.flatnonzero((n_words > 0) & (n_words < size)):
        own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        total[bounds[i]] = np.dot(np.append(own, np.uint64(len(own))), np.append(multipliers[: len(own)], multipliers[size]))
    return mix64(total), bounds


class WordIndex:
    """Open-addressing table from 64-bit word hashes to positions, filled in bulk."""

    def __init__(self, capacity: int):
        bits = (2 * capacity).bit_length()
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.values = np.zeros(1 << bits, dtype=np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash, -1 where it is unknown."""
        slots = (hashes >> self.shift).astype(np.int64)
        keys = self.keys[slots]
        found = np.where(keys == hashes, self.values[slots], -1)
        open_ = np.flatnonzero((keys != hashes) & (keys != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            keys = self.keys[slots[open_]]
            hit = keys == hashes[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (keys != 0)]
        return found

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct, unknown hashes."""
        slots = (hashes >> self.shift).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self.keys[slots[left]] == 0]
            self.keys[slots[free]] = hashes[free]
            placed = self.keys[slots[left]] == hashes[left]
            self.values[slots[left[placed]]] = values[left[placed]]
            left = left[~placed]
            slots[left] = (slots[left] + 1) & self.mask


_SAME = np.arange(256, dtype=np.uint8)
_FOLDED = _SAME.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _SAME[ord("a") : ord("z") + 1]


def join_spans(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, first: np.ndarray | None = None, fold_case: bool = False
) -> pa.Array:
    """The spans of bytes ``starts[i]:ends[i]`` as strings.

    With ``first``, string ``k`` joins the spans ``first[k]`` to ``first[k + 1] - 1``.
    """
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    data = (_FOLDED if fold_case else _SAME)[texts.data[at]]
    if first is not None:
        offsets = offsets[first]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())
