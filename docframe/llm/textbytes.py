"""NumPy helpers over the UTF-8 bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled together; one longer text is handled alone.
CHUNK_BYTES = 1 << 21
_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15)
_INVERSE = _U64(pow(int(_BASE), -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> _U64(31))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


_OF_BYTE = mixed(np.arange(1, 257, dtype=_U64) * _BASE)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of a binary column: first row, the texts' offsets, and their bytes.

    Null texts have no bytes.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, ends[first:last + 1] - ends[first], data[ends[first]:ends[last]]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; equal bytes give equal hashes."""
    sums = np.concatenate(([_U64(0)], np.cumsum(_OF_BYTE[data] * _powers(_BASE, len(data)))))
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def _powers(base: np.uint64, count: int, kept: dict = {}) -> np.ndarray:
    if base not in kept or len(kept[base]) < count:
        kept.clear() if len(kept) > 1 else None
        steps = np.full(max(count, CHUNK_BYTES + 1), base, _U64)
        steps[0] = 1
        kept[base] = np.cumprod(steps)
    return kept[base][:count]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values
