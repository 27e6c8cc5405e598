"""Arrow text columns as numpy arrays, and the hashing that the text operators share.

A column of texts arrives as one long byte buffer with row ends. The functions here work on that
buffer in blocks of bounded size, so that a batch of long texts needs no more memory than a block
or its longest text.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once.
BLOCK_BYTES = 1 << 18
#: The white space that parts words: tab to carriage return, and the blank.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII letters in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of some rows, and the row bounds in them (one more than rows); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(len(texts), max(first + 1, last))
        yield data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, rows: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between gap bytes, and how many words lie before each row bound.

    A word never crosses a row bound.
    """
    inside = np.concatenate(([False], ~gap[data], [False]))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[rows] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


_BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=16)
def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number, modulo 2**64."""
    found = np.full(count, base, dtype=np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found, out=found)


class RangeHash:
    """64-bit hashes of any ranges of a sequence, each in constant time, equal for equal content."""

    def __init__(self, values: np.ndarray):
        values = _BYTE_NAMES[values] if values.dtype == np.uint8 else mix(values)
        # Rounded up, so that blocks of about one size share their powers.
        count = 1 << len(values).bit_length()
        self._unshift = _powers(_INVERSE, count)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(_BASE, count)[:len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._unshift[starts] + (ends - starts).astype(np.uint64))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring bounds; zero where a row has none."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=np.result_type(values.dtype, np.int32) if values.dtype.kind != "f" else values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=out.dtype)
    return out


def release_memory() -> None:
    """Gives memory that is no longer used back to the system.

    Python workers serve one task after another. What they keep for themselves would be missing to the
    executor in the next stage.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)
