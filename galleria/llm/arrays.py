"""Executor-side helpers for ragged arrays (flat values plus offsets) and Arrow conversion."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# 2**64 divided by the golden ratio: an odd multiplier with good bit dispersion.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column that has no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and offsets, with one row per group."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``max_bytes``. An oversized row gets its own slice."""
    offsets, start = unpack_binary(texts)[1], 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        yield slice(start, start := max(end, start + 1))


def align_batches_to_groups(batches: Batches, column: str) -> Batches:
    """Re-split batches sorted by ``column`` so that rows with the same key share a batch."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        if pending.num_rows and (
            split_index := pending[column].index(pending[column][-1]).as_py()
        ):
            yield pending[:split_index]
            pending = pending[split_index:]
    if pending is not None and pending.num_rows:
        yield pending
