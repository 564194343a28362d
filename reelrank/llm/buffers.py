"""Vectorized byte buffer helpers for finding and hashing words without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.operators.matrices import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
)

SLICE_BYTES = 2**20
ROW_OVERHEAD_BYTES = 128
WHITESPACE_BYTES = b" \t\n\v\f\r"

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about ``size`` bytes of ``text`` to bound a task's memory usage.

    A slice exceeds ``size`` by at most its last row. Each row counts as its text length plus ``ROW_OVERHEAD_BYTES``.
    """
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(
            [*run_starts(lengths_to_offsets(row_sizes)[:-1] // size), len(batch)]
        ):
            yield batch.slice(start, end - start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``WHITESPACE_BYTES``."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def joined(texts: pa.Array, terminator: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the byte array and the text offsets."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if terminator:
        values = pc.binary_join_element_wise(
            values, pa.scalar(b"", values.type), pa.scalar(terminator, values.type)
        )
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the full contents of each span, in eight-byte blocks."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = splitmix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    block_indices = concat_ranges(1, extra_block_counts)
    block_starts = np.repeat(starts[long_spans], extra_block_counts) + 8 * block_indices
    blocks = (
        windows[block_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(
                np.repeat(ends[long_spans], extra_block_counts) - block_starts, 8
            )
        ]
    )
    block_hashes = splitmix64(
        splitmix64(blocks) + block_indices.astype(np.uint64) * HASH_MULTIPLIER
    )
    hashes[long_spans] += np.add.reduceat(
        block_hashes, lengths_to_offsets(extra_block_counts)[:-1]
    )
    return splitmix64(hashes)
