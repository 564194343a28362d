"""Helpers for converting between Arrow columns and NumPy matrices within tasks, and summing matrices across tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_SCHEMA = "start bigint, numbers binary"
_VALUES_PER_CHUNK = 65_536
# NumPy sums runs up to this length sequentially, from left to right.
SHORT_RUN_LENGTH = 8
# Number of values that stay in the CPU cache between the gather and the sum.
_GATHER_BATCH_SIZE = 65_536


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of vectors."""
    return to_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(
        column
    ).to_numpy().astype(np.int64)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to bytes, which Spark transfers much faster than numeric arrays."""
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1] * matrix.itemsize), len(matrix), buffers
    ).cast(pa.binary())


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float32
) -> np.ndarray:
    """Deserialize a column produced by ``pack_rows`` into a matrix."""
    rows = pa.chunked_array(
        column if isinstance(column, pa.ChunkedArray) else [column]
    ).combine_chunks()
    if not len(rows):
        return np.zeros((0, width), dtype)
    _, offsets, data = rows.buffers()
    start = np.frombuffer(offsets, np.int32)[rows.offset]
    return np.frombuffer(data, dtype, len(rows) * width, start).reshape(-1, width)


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all i."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def put_rows(matrix: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Assign ``matrix[indices] = values`` in a contiguous matrix, copying each row as a single block."""
    row_dtype = np.dtype((np.void, matrix.shape[1] * matrix.itemsize))
    matrix.view(row_dtype).put(
        indices, np.ascontiguousarray(values, matrix.dtype).view(row_dtype)
    )


def sum_runs(
    matrix: np.ndarray, indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each run of ``indices``. Runs must be non-empty.

    ``np.add.reduceat`` makes one call per run and column, so short runs are vectorized here instead, using the
    same summation order.
    """
    sums = matrix.take(indices.take(starts), axis=0)
    multi_row_runs = np.flatnonzero(lengths > 1)
    if not len(multi_row_runs):
        return sums
    capped_lengths = np.minimum(
        lengths.take(multi_row_runs), SHORT_RUN_LENGTH + 1
    ).astype(np.uint8)
    multi_row_runs = multi_row_runs.take(capped_lengths.argsort(kind="stable"))
    cum_counts = (
        np.bincount(capped_lengths, minlength=SHORT_RUN_LENGTH + 1).cumsum().tolist()
    )
    short_runs = multi_row_runs[: cum_counts[SHORT_RUN_LENGTH]]
    long_runs = multi_row_runs[cum_counts[SHORT_RUN_LENGTH] :]
    short_starts = starts.take(short_runs)
    tail_sums = matrix.take(indices.take(short_starts + 1), axis=0)
    for offset in range(2, SHORT_RUN_LENGTH):
        if cum_counts[offset] < len(short_runs):
            tail_sums[cum_counts[offset] :] += matrix.take(
                indices.take(short_starts[cum_counts[offset] :] + offset), axis=0
            )
    put_rows(sums, short_runs, sums.take(short_runs, axis=0) + tail_sums)
    if len(long_runs):
        addends = matrix.take(
            indices.take(concat_ranges(starts[long_runs], lengths[long_runs])), axis=0
        )
        sums[long_runs] = np.add.reduceat(
            addends, lengths_to_offsets(lengths[long_runs])[:-1]
        )
    return sums


def sum_by_row(
    row_indices: np.ndarray, terms: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group ``terms[term_indices]`` by ``row_indices`` and return the distinct row indices, sums and counts.

    Each group is summed in ascending order of term index.
    """
    # Packing the term index into the low bits allows the fastest (unstable) sort, which is faster still on int32.
    term_bits = len(terms).bit_length()
    dtype = (
        np.int32
        if int(row_indices.max(initial=0)).bit_length() + term_bits < 32
        else np.int64
    )
    packed_keys = row_indices.astype(dtype) << term_bits | term_indices.astype(dtype)
    packed_keys.sort()
    sorted_rows = packed_keys >> term_bits
    starts = run_starts(sorted_rows)
    lengths = np.concatenate([starts[1:], [len(row_indices)]]) - starts
    sums = sum_runs(
        terms, (packed_keys & 2**term_bits - 1).astype(np.intp), starts, lengths
    )
    return sorted_rows.take(starts).astype(np.intp), sums, lengths


def iter_weighted_sums(
    matrix: np.ndarray, indices: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield run indices and their ``weighted_sums`` in batches that fit in the CPU cache, skipping empty runs.

    Equal-length runs are vectorized together, each summed in its own order, so a sum doesn't depend on other runs.
    """
    sorted_runs = np.flatnonzero(lengths)
    width = matrix.shape[1]
    sorted_runs = sorted_runs[lengths[sorted_runs].argsort(kind="stable")]
    sorted_lengths = lengths[sorted_runs]
    positions = concat_ranges(lengths_to_offsets(lengths)[sorted_runs], sorted_lengths)
    indices = indices.take(positions)
    weights = weights.take(positions)
    offset = 0
    for group_start, group_end in pairwise(
        [*run_starts(sorted_lengths).tolist(), len(sorted_lengths)]
    ):
        length = int(sorted_lengths[group_start])
        runs_per_batch = max(1, _GATHER_BATCH_SIZE // (length * width))
        for start in range(group_start, group_end, runs_per_batch):
            runs = sorted_runs[start : min(start + runs_per_batch, group_end)]
            batch_slice = slice(offset, offset + len(runs) * length)
            offset = offset + len(runs) * length
            gathered = matrix.take(indices[batch_slice], axis=0).reshape(
                -1, length, width
            )
            yield runs, np.einsum(
                "rl,rlw->rw", weights[batch_slice].reshape(-1, length), gathered
            )


def weighted_sums(
    matrix: np.ndarray, indices: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the weighted sum of ``matrix`` rows for consecutive runs of ``indices`` with the given ``lengths``."""
    sums = np.zeros((len(lengths), matrix.shape[1]))
    for runs, batch_sums in iter_weighted_sums(matrix, indices, weights, lengths):
        put_rows(sums, runs, batch_sums)
    return sums


def key_numbers(keys: pa.Array) -> np.ndarray:
    """Encode keys of any type as integers, with one code per distinct key. Nulls are treated as equal."""
    if pa.types.is_struct(keys.type):
        codes = keys.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
        for field_codes in map(key_numbers, keys.flatten()):
            if field_codes.any():
                codes = key_numbers(pa.array(codes * len(keys) + field_codes))
        return codes
    if pa.types.is_nested(keys.type):
        keys = pa.array(map(repr, keys.to_pylist()), pa.string())
    return (
        pc.dictionary_encode(keys, "encode")
        .indices.fill_null(0)
        .to_numpy()
        .astype(np.int64)
    )


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def hash_to_uniform(keys: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Hash each 64-bit key to ``width`` uniform values in [0, 1), deterministically across tasks."""
    column_salts = np.random.default_rng(seed).integers(
        2**63, size=width, dtype=np.uint64
    )
    return (
        splitmix64(splitmix64(keys.astype(np.uint64))[:, None] + column_salts)
        >> np.uint64(11)
    ) / 2.0**53


def pieces(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a task's matrix into ``CHUNK_SCHEMA`` rows to be summed by ``sum_pieces``."""
    values = matrix.astype(np.float64).ravel()
    for start in range(0, len(values), _VALUES_PER_CHUNK):
        yield pa.record_batch(
            {
                "start": [start],
                "numbers": [values[start:][:_VALUES_PER_CHUNK].tobytes()],
            }
        )


def sum_pieces(partials: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum the per-task matrices chunk by chunk on the executors, collecting only the result to the driver."""

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(chunk.as_buffer())
            for batch in batches
            for chunk in batch["numbers"]
        )
        yield pa.record_batch({"start": [key[0].as_py()], "numbers": [total.tobytes()]})

    sums = (
        partials.groupBy("start")
        .applyInArrow(sum_chunks, CHUNK_SCHEMA)
        .toArrow()
        .sort_by("start")
    )
    return np.concatenate(
        [np.frombuffer(chunk.as_buffer()) for chunk in sums["numbers"]]
    ).reshape(shape)
