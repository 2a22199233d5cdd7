"""Words of whole texts as 64-bit hashes, computed a block of documents at a time.

The operators that compare passages (near copies, repeated phrases, benchmark
overlap) need the words of every document but not their letters.  The
functions here turn the bytes of an Arrow text column into word positions and
word hashes with a handful of numpy passes, so that no Python object is made
for a word.

Two hashes are equal when the (case-folded) words are equal; different words
share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once.  One longer document forms a block of its own.
BLOCK_BYTES = 500_000

_ODD = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_ODD, -1, 1 << 64)


class WordClass(NamedTuple):
    """Which bytes belong to words, and the number that stands for each byte."""

    member: np.ndarray  # bool[256]
    code: np.ndarray  # uint64[256]


def _word_class(separators: list[tuple[int, int]], fold_case: bool) -> WordClass:
    member = np.ones(256, dtype=bool)
    for first, last in separators:
        member[first:last + 1] = False
    code = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        code[ord("A"):ord("Z") + 1] = code[ord("a"):ord("z") + 1]
        member[ord("A"):ord("Z") + 1] = member[ord("a"):ord("z") + 1]
    return WordClass(member, code)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# Words between white space, as written and with A-Z in lower case.
SPACED = _word_class([(0x09, 0x0D), (0x20, 0x20)], fold_case=False)
SPACED_FOLDED = _word_class([(0x09, 0x0D), (0x20, 0x20)], fold_case=True)
# Runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
ALPHANUMERIC_FOLDED = _word_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)], fold_case=True)


class Block(NamedTuple):
    """The words of consecutive rows of one batch.

    ``row`` is the first row; row ``row + i`` holds the words
    ``first[i]:first[i + 1]``.  ``start`` and ``end`` are the words' byte
    positions in ``data``.
    """

    row: int
    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.first) - 1


class _Powers:
    """Powers of an odd number and of its inverse; those for longer texts are not kept."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) >= n:
            return self.up, self.down
        powers = []
        for base in (_ODD, _INVERSE):
            steps = np.full(max(n, BLOCK_BYTES + 2), base, dtype=np.uint64)
            steps[0] = 1
            powers.append(np.cumprod(steps, dtype=np.uint64))
        if n <= BLOCK_BYTES + 2:
            self.up, self.down = powers
        return powers[0], powers[1]


_POWERS = _Powers()


def word_hashes(data: np.ndarray, offsets: np.ndarray, kind: WordClass) -> tuple[np.ndarray, ...]:
    """Hash, start and end of each word of the texts ``data[offsets[i]:offsets[i + 1]]``.

    Also returns the number of the first word of each text.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64)
    inside = kind.member[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]  # texts meet here without a separator
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _POWERS.upto(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(np.take(kind.code, data) * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return hashes, start, end, np.searchsorted(start, offsets)


def blocks(column: pa.Array, kind: WordClass, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The words of a text column, block by block; null counts as an empty text."""
    column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        part = data[offsets[row]:offsets[stop]]
        hashes, start, end, first = word_hashes(part, offsets[row:stop + 1] - offsets[row], kind)
        yield Block(row, first, hashes, start, end, part)
        row = stop


class Spans:
    """Hashes of any consecutive words, comparable between texts."""

    def __init__(self, hashes: np.ndarray) -> None:
        up, self.down = _POWERS.upto(len(hashes) + 1)
        self.sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * up[:len(hashes)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.down[start]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive words; windows may run over text ends."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, dtype=np.uint64)
    up, down = _POWERS.upto(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    return mix((sums[size:] - sums[:n + 1 - size]) * down[:n + 1 - size])
