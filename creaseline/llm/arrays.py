"""Text columns as flat numpy arrays inside Arrow tasks: bytes, words and rolling hashes.

A hash of a run of symbols is a polynomial modulo 2**64 over random symbol
values, so the hash of any run comes from two running totals. Different runs
of the sizes used here collide with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def chunks(batch: pa.RecordBatch, text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of about ``size`` bytes of text each (a longer text stands alone)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0))
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows after each other and the rows' offsets; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each row's first word."""
    n = len(data)
    edge = np.zeros(n + 2, bool)
    edge[offsets] = True
    edge[n] = True
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separator[data]
    here = inside[1:-1]
    starts = np.flatnonzero(here & (~inside[:-2] | edge[:n]))
    ends = np.flatnonzero(here & (~inside[2:] | edge[1:n + 1])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the hash."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        values = np.full(size, base, np.uint64)
        values[0] = 1
        return np.multiply.accumulate(values)

    return row(BASE), row(pow(BASE, -1, 1 << 64))


class Rolling:
    """Hashes of any runs of a symbol sequence."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, int(len(values) + 1).bit_length())
        power, self.inverse = _powers(size)
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self.total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """Of every run of this length, by its start."""
        n = max(0, len(self.total) - length)
        return mix((self.total[length:] - self.total[:n]) * self.inverse[:n]) if n else np.zeros(0, np.uint64)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by its start."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] values), then the same for the next."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def covered(size: int, spans: list[dict] | None, window: int) -> np.ndarray:
    """Marks positions inside the windows of the spans (n windows from start on)."""
    if not spans:
        return np.zeros(size, bool)
    start, n = (np.array([s[k] for s in spans], np.int64) for k in ("start", "n"))
    change = np.bincount(start, minlength=size + 1) - np.bincount(start + n + window - 1, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
