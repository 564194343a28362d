"""Low-rank factorization of a sparse matrix of non-negative weights.

The factors are the leading singular vectors of the matrix after normalizing its rows and columns by their
smoothed totals (Qin and Rohe, "Regularized Spectral Clustering", 2013), computed by subspace iteration
(Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011). Each iteration sets every row vector
to the weighted mean of its column vectors, sets every column vector to the weighted sum of its row vectors,
and re-orthonormalizes the column factors.

Both steps are plain sums, so they tolerate skew: a column with a third of all cells is partially aggregated in
each partition, whereas alternating least squares would collect its rows in one task. Keys need not fit in 32 bits.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import salted_join, apply_join_hint
from reelrank.operators.matrices import (
    CHUNK_SCHEMA,
    flatten_list_array,
    key_numbers,
    narrowed,
    pack_rows,
    pieces,
    put_rows,
    to_list_array,
    run_starts,
    sum_pieces,
    to_matrix,
    to_vectors,
    unpack_rows,
    iter_weighted_sums,
    weighted_sums,
)
from reelrank.operators.parcels import map_packed_shards
from reelrank.operators.sharding import (
    hash_bucket,
    from_bytes,
    in_shards,
    reduce_by_key,
    get_shard_count,
    serialize_table,
)
from reelrank.session import reduce_worker_gc_overhead, get_task_count
from reelrank.sources.scratch import ScratchSpace, materialize

logger = logging.getLogger(__name__)

# Broadcast the column vectors if they have at most this many elements in total (128 MB).
MAX_BROADCAST_ELEMENTS = 16_000_000
CELLS_PER_TASK = 1_000_000
# Approximate number of cells per stored block of rows. An iteration processes one block at a time.
CELLS_PER_BLOCK = 100_000
# Each task in an iteration streams its cells but returns a full matrix, so it is assigned more cells.
CELLS_PER_MATRIX = 40_000_000
# When there are too many columns to broadcast, size each shard to hold about this many vector elements (64 MB).
NUMBERS_PER_SHARD = 8_000_000
# A "long" row, one that would exceed this fraction of a shard, is split across several shards.
LONG_ROW_FRACTION = 0.25

TOLERANCE = 0.003
MAX_ITERATIONS = 50
# Extra dimensions beyond the requested rank, which leave a spectral gap below the smallest retained component.
OVERSAMPLING_DIMS = 6

# Regularization that shrinks vectors with few observations: a constant weight added to each row total, and a
# multiple of the mean column total added to each column total.
ROW_PRIOR = 3.0
COLUMN_PRIOR = 5.0

_PARTIAL_SUMS_SCHEMA = "shard int, key bigint, vector binary"


def _mean_vectors(
    basis: np.ndarray, indices: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each row's damped weighted mean of ``basis`` at ``indices``; ``lengths`` gives the cells per row."""
    totals = np.bincount(
        np.repeat(np.arange(len(lengths)), lengths), weights, len(lengths)
    )
    return weighted_sums(basis, indices, weights, lengths) / (
        totals[:, None] + ROW_PRIOR
    )


def _row_factors(basis: Broadcast, rows: pa.RecordBatch | pa.Table) -> pa.Array:
    indices, weights = (
        pc.fill_null(rows[name], pa.scalar([], rows[name].type))
        for name in ("places", "weights")
    )
    return to_vectors(
        _mean_vectors(
            basis.value[1], flatten_list_array(indices)[0], *flatten_list_array(weights)
        ).astype(np.float32)
    )


@dataclass(frozen=True)
class LazyRowFactors:
    """A materialized ``table`` of each row's column indices (``places``) and their ``weights``.

    Within a task, ``factors`` converts these rows to factor vectors, mapping nulls to zeros. A sparse row is much
    smaller than its dense vector, so the sparse form is stored and shuffled instead.
    """

    table: DataFrame
    factors: Callable[[pa.RecordBatch | pa.Table], pa.Array]


@dataclass(frozen=True)
class Factorization:
    """``rows`` (``row``, ``factors``) and ``columns`` (``column``, ``bias``, ``factors``) after ``passes`` iterations.

    A column's bias is its fraction of the total weight. Added to the dot product of two vectors, it scores how much
    of the row's weight would go to the column; a row with no weight has a zero vector. If the columns are few enough
    to broadcast, ``rows`` is recomputed from the sparse rows in ``recipes`` on every read.
    """

    rows: DataFrame
    columns: DataFrame
    passes: int
    recipes: LazyRowFactors | None = None


def factorize(
    cells: DataFrame,
    rank: int,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_ITERATIONS,
    seed: int = 0,
    max_broadcast: int = MAX_BROADCAST_ELEMENTS,
) -> Factorization:
    """Factorize ``cells``: one ``weight`` for each distinct (``row``, ``column``), with keys of any type.

    Iteration stops once the relative change in explained variance is at most ``tolerance``. The basis is initialized
    from key hashes, and the broadcast and sharded strategies use the same arithmetic, so ``max_broadcast``
    has no effect on the result. ``cells`` is read more than once, so it should be materialized.
    """
    if rank < 1 or max_passes < 1:
        raise ValueError("rank and max_passes must be at least 1")
    with ScratchSpace(cells.sparkSession) as workspace, ExitStack() as cleanup:
        totals = workspace.store(
            cells.groupBy("column").agg(
                F.sum("weight").alias("total"), F.count("*").alias("n")
            )
        )
        n_columns, n_cells, total_weight = totals.agg(
            F.count("*"), F.sum("n"), F.sum("total")
        ).first()
        if n_columns == 0:
            empty_df = cells.limit(0).withColumns(
                {"bias": F.expr("0F"), "factors": F.array().cast("array<float>")}
            )
            return Factorization(
                empty_df.select("row", "factors"),
                empty_df.select("column", "bias", "factors"),
                0,
            )
        total_weight, width = total_weight or 1.0, rank + OVERSAMPLING_DIMS
        dims = F.sequence(F.lit(1), F.lit(width))
        initial_basis = F.transform(
            dims, lambda dim: F.xxhash64("column", F.lit(seed), dim) / 2.0**63
        )
        columns = totals.select(
            "column",
            (F.col("total") / total_weight).cast("float").alias("bias"),
            F.pow(F.col("total") + COLUMN_PRIOR * total_weight / n_columns, -0.5).alias(
                "scale"
            ),
            initial_basis.alias("basis"),
        )
        if n_columns * (width + 2) <= max_broadcast:
            vectors = _BroadcastVectors(cells, columns, n_cells, workspace)
        else:
            vectors = _ShardedVectors(
                cells, columns, n_cells, width, workspace, cleanup
            )

        explained_variance = -1.0
        for iteration in range(1, max_passes + 1):
            gram = vectors.multiply()
            eigenvalues, axes = _principal_axes(gram, width)
            previous_variance, explained_variance = (
                explained_variance,
                eigenvalues[:rank].sum(),
            )
            if (
                abs(explained_variance - previous_variance)
                <= tolerance * explained_variance
            ):
                break
            if iteration < max_passes:
                vectors.advance(_step(gram, width, eigenvalues[-1]))
        else:
            logger.warning(
                "the factors were still changing after %d passes", max_passes
            )
        return vectors.finish(axes[:, :rank], iteration)


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the whitening transform for ``gram``, largest eigenvalue first, with degenerate directions zeroed."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    nonzero = eigenvalues > eigenvalues[-1] * 1e-12
    return (
        eigenvectors
        * np.divide(
            1, np.sqrt(np.abs(eigenvalues)), out=np.zeros(len(gram)), where=nonzero
        )
    )[:, ::-1]


def _principal_axes(gram: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and singular directions estimated within the basis (Rayleigh-Ritz), largest first.

    ``gram`` is the Gram matrix of three blocks of ``width`` columns: the basis, its image, and the previous basis.
    """
    whitening = _whitening_matrix(gram[:width, :width])
    eigenvalues, axes = np.linalg.eigh(
        whitening.T @ gram[:width, width : 2 * width] @ whitening
    )
    nonzero = eigenvalues > eigenvalues[-1] * 1e-10
    return (eigenvalues * nonzero)[::-1], (whitening @ axes * nonzero)[:, ::-1]


def _step(gram: np.ndarray, width: int, min_eigenvalue: float) -> np.ndarray:
    """Return the transform from (basis, image, previous basis) to the next orthonormal basis and its predecessor.

    The Chebyshev recurrence damps components below ``min_eigenvalue``, and converges much faster than power iteration.
    """
    recurrence = np.kron(
        [[-min_eigenvalue / 2], [1], [-((min_eigenvalue / 4) ** 2)]], np.eye(width)
    )
    whitening = _whitening_matrix(recurrence.T @ gram @ recurrence)
    return np.hstack([recurrence @ whitening, np.kron([[1], [0], [0]], whitening)])


def _row_sums(rows: pa.RecordBatch | pa.Table, keys: np.ndarray, factors: np.ndarray):
    """Return each packed row's weighted factor sums followed by its total weight, plus the cells in COO format."""
    row_idx = pc.list_parent_indices(rows["cells"]).to_numpy()
    cell_keys, weights = (
        field.to_numpy() for field in pc.list_flatten(rows["cells"]).flatten()
    )
    col_idx = np.searchsorted(keys, cell_keys)
    sums = (np.bincount(row_idx, weights * factor[col_idx]) for factor in factors)
    return np.stack([*sums, np.bincount(row_idx, weights)]), (row_idx, col_idx, weights)


def _damped_means(sums: np.ndarray) -> np.ndarray:
    return sums[:-1] / (sums[-1] + ROW_PRIOR)


def _row_means(rows: pa.RecordBatch | pa.Table, keys: np.ndarray, factors: np.ndarray):
    """Like ``_row_sums``, but return each factor's damped weighted means."""
    sums, cells = _row_sums(rows, keys, factors)
    return _damped_means(sums), cells


def _nonzero_cells(
    rows: pa.RecordBatch, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero cells of packed rows as indices into ``keys``, weights, and counts per row."""
    cell_keys, weights = pc.list_flatten(rows["cells"]).flatten()
    row_idx = pc.list_parent_indices(rows["cells"]).to_numpy()
    weights = weights.to_numpy()
    cell_keys = pc.dictionary_encode(cell_keys)
    col_idx = keys.searchsorted(cell_keys.dictionary.to_numpy()).take(
        cell_keys.indices.to_numpy()
    )
    nonzero = weights != 0
    return (
        col_idx[nonzero],
        weights[nonzero].astype(float),
        np.bincount(row_idx[nonzero], minlength=len(rows)),
    )


def _column_sums(
    batches: Iterable[pa.RecordBatch], keys: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return, for each column, the weighted sum of the mean vectors of the packed rows that contain it.

    This is memory-bound, so the row sums are written only once and damping is applied to the weights instead.
    """
    sums, row_sums = np.zeros(basis.shape), basis[:0]
    for batch in batches:
        col_idx, weights, lengths = _nonzero_cells(batch, keys)
        if len(row_sums) < len(lengths):
            row_sums = np.empty((len(lengths), basis.shape[1]))
        for rows, chunk in iter_weighted_sums(basis, col_idx, weights, lengths):
            put_rows(row_sums, rows, chunk)
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        order = narrowed(col_idx).argsort(kind="stable")
        damped = weights / (
            np.bincount(row_idx, weights, len(lengths)) + ROW_PRIOR
        ).take(row_idx)
        for columns, chunk in iter_weighted_sums(
            row_sums, row_idx.take(order), damped.take(order), np.bincount(col_idx)
        ):
            chunk += sums.take(columns, axis=0)
            put_rows(sums, columns, chunk)
    return sums


def _blocks(_: int, cells: pa.Table, __: None) -> pa.Table:
    """Group a task's cells by row into serialized blocks of row keys (``rows``) and per-row arrays (``cells``)."""
    row, key, weight = (
        cells[name].combine_chunks() for name in ("row", "key", "weight")
    )
    row_codes = key_numbers(row)
    order = row_codes.argsort(kind="stable")
    starts = run_starts(row_codes.take(order))
    row_keys = row.take(order.take(starts))
    lengths = np.diff(starts, append=len(order))
    by_row = to_list_array(
        pa.StructArray.from_arrays([key, weight], ["key", "weight"]).take(order),
        lengths,
    )
    bounds = list(pairwise([*run_starts(starts // CELLS_PER_BLOCK), len(starts)]))
    return pa.table(
        {
            "rows": pa.array(
                [
                    serialize_table(pa.table({"row": row_keys[start:end]}))
                    for start, end in bounds
                ],
                pa.binary(),
            ),
            "cells": pa.array(
                [
                    serialize_table(pa.table({"cells": by_row[start:end]}))
                    for start, end in bounds
                ],
                pa.binary(),
            ),
        }
    )


def _deserialize_block(block: pa.Scalar) -> pa.RecordBatch:
    return from_bytes(block).to_batches()[0]


class _BroadcastVectors:
    """Broadcast strategy for few columns: rows are packed into blocks once, and iterations never shuffle the cells.

    A packed row has at most one cell per column, so the broadcast size check also bounds its size. Spark moves only
    serialized batches of cells, which avoids sorting or converting individual cells in each iteration.
    """

    def __init__(
        self,
        cells: DataFrame,
        columns: DataFrame,
        n_cells: int,
        workspace: ScratchSpace,
    ):
        self._context = cells.sparkSession.sparkContext
        key = F.xxhash64("column").alias("key")
        n_shards = get_task_count(cells.sparkSession, n_cells, CELLS_PER_TASK)
        self._row_type = dict(cells.dtypes)["row"]
        sharded_df = cells.select(
            "row", key, "weight", hash_bucket("row", n_shards).alias("shard")
        )
        blocks = map_packed_shards(
            sharded_df, None, n_shards, _blocks, "rows binary, cells binary", alike=None
        )
        self._packed = workspace.store_packed(blocks)
        self._tasks = get_task_count(cells.sparkSession, n_cells, CELLS_PER_MATRIX)
        self._columns = columns.withColumn("key", key)
        table = self._columns.select("key", "scale", "basis").toArrow().sort_by("key")
        self._keys = table["key"].to_numpy()
        self._scale = table["scale"].to_numpy()[:, None]
        self._basis = to_matrix(table["basis"])
        self._former = self._blocks = np.zeros(self._basis.shape)

    def _share(self, basis: np.ndarray):
        return self._context.broadcast(
            (self._keys, np.ascontiguousarray(basis * self._scale))
        )

    def multiply(self) -> np.ndarray:
        """Run one pass over the cells and return the Gram matrix of the basis, its image and the previous basis."""
        basis_bc = self._share(self._basis)

        def compute_column_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reduce_worker_gc_overhead()
            blocks = (
                _deserialize_block(block)
                for batch in batches
                for block in batch["cells"]
            )
            return pieces(_column_sums(blocks, *basis_bc.value))

        rows = self._packed.select("cells").coalesce(self._tasks)
        image = sum_pieces(
            rows.mapInArrow(compute_column_sums, CHUNK_SCHEMA), self._basis.shape
        )
        basis_bc.destroy()
        self._blocks = np.hstack([self._basis, image * self._scale, self._former])
        return self._blocks.T @ self._blocks

    def advance(self, step: np.ndarray) -> None:
        """Update the basis by applying ``step`` to the result of the last iteration."""
        self._basis, self._former = np.hsplit(self._blocks @ step, 2)

    def finish(self, axes: np.ndarray, passes: int) -> Factorization:
        """Project the basis onto ``axes``, then materialize the sparse rows and the column factors."""
        basis_bc = self._share(self._basis @ axes)

        def build_sparse_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, cells in (
                block for batch in batches for block in zip(*batch.columns, strict=True)
            ):
                col_idx, weights, lengths = _nonzero_cells(
                    _deserialize_block(cells), basis_bc.value[0]
                )
                arrays = (
                    to_list_array(pa.array(values), lengths)
                    for values in (col_idx.astype(np.int32), weights)
                )
                yield pa.record_batch(
                    [_deserialize_block(rows)["row"], *arrays],
                    names=["row", "places", "weights"],
                )

        def compute_row_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(
                    {"row": rows["row"], "factors": _row_factors(basis_bc, rows)}
                )
                for rows in batches
            )

        @F.arrow_udf("array<float>")
        def get_column_factors(key: pa.Array, scale: pa.Array) -> pa.Array:
            keys, scaled_basis = basis_bc.value
            vectors = scaled_basis[np.searchsorted(keys, key.to_numpy())]
            return to_vectors(
                (vectors / scale.to_numpy()[:, None] ** 2).astype(np.float32)
            )

        row_field = f"row {self._row_type}"
        sparse_df = materialize(
            self._packed.mapInArrow(
                build_sparse_rows,
                f"{row_field}, places array<int>, weights array<double>",
            )
        )
        rows = apply_join_hint(sparse_df).mapInArrow(
            compute_row_factors, f"{row_field}, factors array<float>"
        )
        columns = materialize(
            self._columns.select(
                "column", "bias", get_column_factors("key", "scale").alias("factors")
            )
        )
        return Factorization(
            rows,
            columns,
            passes,
            LazyRowFactors(sparse_df, partial(_row_factors, basis_bc)),
        )


def _scale_vector(vector: Column | str, factor: Column) -> Column:
    return F.transform(vector, lambda x: x * factor)


def _multiply_by_matrix(vector: Column | str, matrix: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return to_vectors(to_matrix(vectors) @ matrix)

    return multiply(vector)


def _packed(vector: Column | str, scale: Column | str) -> Column:
    @F.arrow_udf("binary")
    def pack(vectors: pa.Array, scales: pa.Array) -> pa.Array:
        return pack_rows(to_matrix(vectors) * scales.to_numpy()[:, None])

    return pack(vector, scale)


def _unpack_vector(vector: Column | str, scale: Column | str, width: int) -> Column:
    @F.arrow_udf("array<double>")
    def unpack(vectors: pa.Array, scales: pa.Array) -> pa.Array:
        return to_vectors(
            unpack_rows(vectors, width, np.float64) * scales.to_numpy()[:, None]
        )

    return unpack(vector, scale)


def _decode_shard_vectors(
    vectors: pa.Table, width: int, of_rows: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and factor-major vectors of a shard's long rows (if ``of_rows``) or its columns."""
    selected = vectors.filter(pc.equal(vectors["of_row"], of_rows)).sort_by("key")
    return selected["key"].to_numpy(), np.ascontiguousarray(
        unpack_rows(selected["vector"], width, np.float64).T
    )


def _shard_means(rows: pa.Table, vectors: pa.Table, width: int):
    """Return a shard's ``_row_means`` and column keys. Long rows use the precomputed means in ``vectors``."""
    keys, factors = _decode_shard_vectors(vectors, width, of_rows=False)
    means, cells = _row_means(rows, keys, factors)
    long_keys, long_means = _decode_shard_vectors(vectors, width, of_rows=True)
    indices = long_keys.searchsorted(rows["long_key"].drop_null().to_numpy())
    means[:, rows["long_key"].is_valid().to_numpy()] = long_means[:, indices]
    return means, cells, keys


def _partial_sums_table(
    shard: int, keys: np.ndarray | pa.ChunkedArray, sums: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "shard": np.full(len(keys), shard, np.int32),
            "key": keys,
            "vector": pack_rows(sums.T),
        }
    )


class _ShardedVectors:
    """Sharded strategy for any number of columns: rows are packed into shards once, and no vector is shuffled per cell.

    Each iteration sends a column's vector once to every shard that contains the column, and gets one partial sum back.
    Row means are computed and used within a shard. Only long rows span shards, and their means are aggregated first.
    Each iteration's table is released once the next one is materialized.
    """

    def __init__(
        self,
        cells: DataFrame,
        columns: DataFrame,
        n_cells: int,
        width: int,
        workspace: ScratchSpace,
        cleanup: ExitStack,
    ):
        shard_size = max(NUMBERS_PER_SHARD // width, 1)
        self._width = width
        self._shards = get_shard_count(n_cells, shard_size)
        self._cleanup, self._last_pass = cleanup, None
        key = F.xxhash64("column")
        self._columns = columns.withColumns(
            {"key": key, "former": F.array_repeat(F.lit(0.0), width)}
        )

        split_counts = cells.groupBy("row").agg(
            F.ceil(F.count("*") / (LONG_ROW_FRACTION * shard_size)).alias("parts")
        )
        joined_df = salted_join(
            cells, workspace.store(split_counts.filter(F.col("parts") > 1)), ["row"]
        )
        shard = F.pmod(
            F.hash("row") + F.pmod(key, F.coalesce("parts", F.lit(1))),
            F.lit(self._shards),
        ).cast("int")
        long_key = F.when(F.col("parts") > 1, F.xxhash64("row"))
        by_row = joined_df.groupBy(
            shard.alias("shard"), "row", long_key.alias("long_key")
        )
        self._rows = workspace.store(
            by_row.agg(
                F.collect_list(F.struct(key.alias("key"), "weight")).alias("cells")
            )
        )

        is_long = F.col("long_key").isNotNull()
        shard_keys = self._rows.select(
            "shard", "long_key", F.explode("cells.key").alias("key")
        )
        self._routes = workspace.store(
            shard_keys.groupBy("shard", "key").agg(
                F.bool_or(is_long).alias("in_long_row")
            )
        )
        self._long_rows = (
            None if self._rows.filter(is_long).isEmpty() else self._rows.filter(is_long)
        )

    def _sent(self, columns: DataFrame, width: int) -> DataFrame:
        """Return each shard's input vectors: the scaled column basis and the long-row means, flagged by ``of_row``."""

        def sum_long_rows(shard: int, rows: pa.Table, vectors: pa.Table) -> pa.Table:
            return _partial_sums_table(
                shard,
                rows["long_key"],
                _row_sums(rows, *_decode_shard_vectors(vectors, width, of_rows=False))[
                    0
                ],
            )

        def route_vectors(
            routes: DataFrame, vectors: DataFrame, is_row_vector: bool
        ) -> DataFrame:
            return routes.join(vectors, "key").select(
                "shard", "key", "vector", F.lit(is_row_vector).alias("of_row")
            )

        scaled_basis = columns.select("key", _packed("basis", "scale").alias("vector"))
        column_vectors = route_vectors(self._routes, scaled_basis, False)
        if self._long_rows is None:
            return column_vectors
        long_row_inputs = route_vectors(
            self._routes.filter("in_long_row"), scaled_basis, False
        )
        means = reduce_by_key(
            in_shards(
                self._long_rows,
                long_row_inputs,
                self._shards,
                sum_long_rows,
                _PARTIAL_SUMS_SCHEMA,
            ),
            lambda batch: unpack_rows(batch["vector"], width + 1, np.float64),
            lambda sums: _damped_means(sums.T).T,
        )
        return column_vectors.union(
            route_vectors(
                self._long_rows.select("shard", F.col("long_key").alias("key")),
                means,
                True,
            )
        )

    def multiply(self) -> np.ndarray:
        width, shape = self._width, (3 * self._width,) * 2

        def compute_column_sums(
            shard: int, rows: pa.Table, vectors: pa.Table
        ) -> pa.Table:
            means, (row_idx, col_idx, weights), keys = _shard_means(
                rows, vectors, width
            )
            sums = [
                np.bincount(col_idx, weights * mean[row_idx], len(keys))
                for mean in means
            ]
            return _partial_sums_table(shard, keys, np.stack(sums))

        def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matrices = (to_matrix(batch["blocks"]) for batch in batches)
            return pieces(
                sum((matrix.T @ matrix for matrix in matrices), np.zeros(shape))
            )

        shard_vectors = self._sent(self._columns, width)
        partial_sums = in_shards(
            self._rows.drop("row"),
            shard_vectors,
            self._shards,
            compute_column_sums,
            _PARTIAL_SUMS_SCHEMA,
        )
        image = reduce_by_key(
            partial_sums,
            lambda batch: unpack_rows(batch["vector"], width, np.float64),
            lambda sums: sums,
        )
        blocks = F.concat(
            "basis", _unpack_vector("vector", "scale", width), "former"
        ).alias("blocks")
        iteration_scratch = self._cleanup.enter_context(
            ScratchSpace(image.sparkSession)
        )
        joined_df = self._columns.join(image, "key")
        self._columns = iteration_scratch.store(
            joined_df.select("column", "key", "bias", "scale", blocks)
        )
        if self._last_pass:
            self._last_pass.release()
        self._last_pass = iteration_scratch
        return sum_pieces(
            self._columns.select("blocks").mapInArrow(compute_gram, CHUNK_SCHEMA), shape
        )

    def advance(self, step: np.ndarray) -> None:
        basis, previous_basis = (
            _multiply_by_matrix("blocks", half) for half in np.hsplit(step, 2)
        )
        self._columns = self._columns.withColumns(
            {"basis": basis, "former": previous_basis}
        ).drop("blocks")

    def finish(self, axes: np.ndarray, passes: int) -> Factorization:
        rank = axes.shape[1]

        def compute_row_factors(
            shard: int, rows: pa.Table, vectors: pa.Table
        ) -> pa.Table:
            means = _shard_means(rows, vectors, rank)[0]
            return pa.table(
                {"row": rows["row"], "factors": to_vectors(means.T.astype(np.float32))}
            )

        columns = self._columns.withColumn(
            "basis", _multiply_by_matrix(F.slice("blocks", 1, self._width), axes)
        )
        schema = f"row {dict(self._rows.dtypes)['row']}, factors array<float>"
        rows = in_shards(
            self._rows,
            self._sent(columns, rank),
            self._shards,
            compute_row_factors,
            schema,
        )
        factors = (
            _scale_vector("basis", 1 / F.col("scale"))
            .cast("array<float>")
            .alias("factors")
        )
        tables = rows.dropDuplicates(["row"]), columns.select("column", "bias", factors)
        return Factorization(*map(materialize, tables), passes)
