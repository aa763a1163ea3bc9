"""64-bit hashes of the words of Arrow text columns, computed with numpy a block at a time.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  Equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18  # temporary arrays take about a hundred times as much
SPACES = (9, 10, 11, 12, 13, 32)
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(SPACES)] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < count:
        steps = np.full(max(count, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base][:count]


@dataclass
class WordBlock:
    """The words of consecutive rows: word i of row r is at ``row_starts[r] + i``."""

    first_row: int
    data: np.ndarray         # the rows' UTF-8 bytes, one after another
    byte_starts: np.ndarray  # of each row in data, and the end of the last
    hashes: np.ndarray
    starts: np.ndarray       # byte at which each word begins
    row_starts: np.ndarray   # first word of each row, and the number of words

    @property
    def rows(self) -> int:
        return len(self.row_starts) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row_starts)

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a row, and where each row's begin.

        A row with fewer words, but at least one, has its whole word sequence as one run.
        """
        counts = self.counts
        n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        bounds = np.concatenate(([0], np.cumsum(n)))
        runs = np.empty(bounds[-1], dtype=np.uint64)
        if len(self.hashes) >= size:
            h = self.hashes
            last = len(h) - size + 1
            rolled = h[:last].copy()
            for j in range(1, size):
                rolled = rolled * _STEP + h[j:last + j]
            long = np.flatnonzero(counts >= size)
            inside = np.repeat(self.row_starts[long] - _before(n[long]), n[long]) + np.arange(n[long].sum())
            target = np.repeat(bounds[long] - _before(n[long]), n[long]) + np.arange(n[long].sum())
            runs[target] = rolled[inside]
        for r in np.flatnonzero((counts > 0) & (counts < size)):
            value = np.uint64(counts[r])
            with np.errstate(over="ignore"):
                for w in self.hashes[self.row_starts[r]:self.row_starts[r + 1]]:
                    value = value * _STEP + w
            runs[bounds[r]] = value
        return mixed(runs), bounds


def _before(n: np.ndarray) -> np.ndarray:
    return np.cumsum(n) - n


def byte_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, UTF-8 bytes and row starts (with the end) of successive runs of rows.

    A run holds about ``block_bytes`` of text, or one longer row, which bounds memory.
    Null rows have no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_blocks(texts: pa.Array, fold_case: bool = True, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Hash the words of every row; null rows have none.  With ``fold_case``, A-Z hash like a-z."""
    for first_row, data, byte_starts in byte_blocks(texts, block_bytes):
        yield _block(first_row, data, byte_starts, fold_case)


def _block(first_row: int, data: np.ndarray, byte_starts: np.ndarray, fold_case: bool) -> WordBlock:
    values = _VALUES[fold_case][data]
    solid = values != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = byte_starts[:-1][byte_starts[:-1] < len(data)]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    if len(starts):
        values *= _powers(_BASE, len(values))
        hashes = mixed(np.add.reduceat(values, starts) * _powers(pow(_BASE, -1, 1 << 64), len(values))[starts])
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    return WordBlock(first_row, data, byte_starts, hashes, starts, np.searchsorted(starts, byte_starts))
