"""Word and shingle hashes of whole Arrow string columns, in numpy.

A word is a maximal run of bytes other than the ASCII white space characters
(space and U+0009 to U+000D). Hashes take A-Z as a-z unless asked otherwise, so
they agree for texts that differ only in that case or in white space.

All functions work on one block of texts laid end to end. ``blocks`` cuts an
Arrow column into such blocks of bounded size, so the working memory of a task
depends on the block size and on the longest single text, not on the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = (1 << 20) - 64
_U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits (in place on a copy)."""
    x = x ^ (x >> _U64(30))
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def seeds(n: int, stream: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit integers; each ``stream`` has its own."""
    return mix(np.arange(1, n + 1, dtype=_U64) * _U64(0x9E3779B97F4A7C15) + _U64(stream * 0xD1342543DE82EF95 % 2**64))


_EXACT = seeds(256, 1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {b: np.ones(1, _U64) for b in (_BASE, _INVERSE)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, grown by doubling and kept."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * _U64(pow(base, len(table), 2**64))])
    if len(table) <= 1 << 20:
        _powers[base] = table
    return table[:n]


@dataclass
class Block:
    """Texts laid end to end: their bytes, and where each text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``block_bytes`` (one text at least); null reads as empty."""
    row = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        if not len(chunk):
            continue
        _, where, payload = chunk.buffers()
        offsets = np.frombuffer(where, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(payload, np.uint8) if payload else np.zeros(0, np.uint8)
        start = 0
        while start < len(chunk):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1)
            end = min(end, len(chunk))
            yield Block(row + start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
            start = end
        row += len(chunk)


@dataclass
class Words:
    """The words of a block: byte spans, hashes, and the range of words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # len rows + 1: words first[i]:first[i + 1] belong to text i


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hashes of byte spans that depend on nothing but the bytes inside."""
    total = np.zeros(len(data) + 1, _U64)
    codes = (_FOLDED if fold_case else _EXACT)[data]
    np.cumsum(codes * _power_table(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def words(block: Block, fold_case: bool = True, between: np.ndarray = SPACE) -> Words:
    """Find and hash the words of every text of the block; no word spans two texts.

    ``between`` says for each byte value whether it separates words.
    """
    n = len(block.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, _U64), np.zeros(block.rows + 1, np.int64))
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~between[block.data]
    begins, finishes = inside[:n].copy(), inside[:n].copy()
    begins[1:] &= ~inside[:n - 1]
    finishes &= ~inside[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = span_hashes(block.data, starts, ends, fold_case)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the range of them in each text.

    A text with fewer words (one at least) has its whole sequence as its only
    shingle; a text without words has none. Shingle ``first[i] + k`` of a text
    with enough words starts at its word ``k``.
    """
    n, counts = len(found.hashes), np.diff(found.first)
    factors = seeds(size, 2) | _U64(1)
    runs = np.zeros(n, _U64)
    for k in range(size):
        runs[:max(0, n - k)] += found.hashes[k:] * factors[k]
    inside = np.ones(n, bool)
    tail = found.first[1:][counts >= size, None] - np.arange(1, size)
    inside[tail.ravel()] = False
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = found.first[row], found.first[row + 1]
        runs[a] = (found.hashes[a:b] * factors[:b - a]).sum() + _U64(b - a)
        inside[a + 1:b] = False
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(runs[inside]), np.concatenate([[0], np.cumsum(per_text)])


def run_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``size`` words, from one running sum."""
    n = len(word_hashes)
    total = np.zeros(n + 1, _U64)
    np.cumsum(word_hashes * _power_table(_BASE, n), out=total[1:])
    return (total[size:] - total[:n - size + 1]) * _power_table(_INVERSE, n)[:n - size + 1]


def distinct_per_text(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and the range of them in each text."""
    kept, sizes = [], np.zeros(len(first) - 1, np.int64)
    for row in range(len(first) - 1):
        own = np.sort(values[first[row]:first[row + 1]])
        if len(own) > 1:
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        kept.append(own)
        sizes[row] = len(own)
    return np.concatenate(kept) if kept else values[:0], np.concatenate([[0], np.cumsum(sizes)])
