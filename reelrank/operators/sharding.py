"""Data-parallel training of vectors that may be shared across shards.

A model is a table of ``key`` and packed ``vector`` that does not need to fit on one machine. A routing table maps each
``shard`` to the keys it needs. A task receives one shard's rows with only those vectors, and returns at most one row
per key. Each vector therefore adds at most one row per shard to the shuffle, however often it occurs in the data.

The shard count depends on the data and never on the cluster, so every cluster trains the same model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.operators.matrices import (
    hash_to_uniform,
    pack_rows,
    put_rows,
    run_starts,
    sum_by_row,
    to_matrix,
    to_vectors,
    unpack_rows,
)
from reelrank.session import reduce_worker_gc_overhead
from reelrank.sources.literal import create_local_table
from reelrank.sources.scratch import ScratchSpace, materialize

MIN_SHARDS = 8
# Broadcast the shared vectors if they contain at most this many values in total (16 MB).
MAX_SHARED_VALUES = 4_000_000
# When broadcasting, shards stay cached for this many rounds between checkpoints, which bounds their lineage.
MAX_CACHED_ROUNDS = 10

TrainFn = Callable[[int, int, pa.Table, pa.Table], pa.Table]

_SENT_SCHEMA = "shard int, key bigint, vector binary, own boolean"
_TRAINED_SCHEMA = f"{_SENT_SCHEMA}, uses double"
_SHARD_STATE_SCHEMA = "shard int, rows binary, routes binary, own binary, copies binary"
# Averaging weight of an unused replica. It only matters when no shard has updated the vector.
_UNUSED_WEIGHT = 1e-9


def get_shard_count(work: int, work_per_shard: int) -> int:
    """Return the number of shards needed to split ``work`` into at most about ``work_per_shard`` each."""
    return max(MIN_SHARDS, math.ceil(work / work_per_shard))


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Hash ``key`` to a bucket in ``[0, num_buckets)``."""
    return F.pmod(F.hash(key), F.lit(num_buckets))


def in_shards(
    rows: DataFrame,
    vectors: DataFrame | pa.Table,
    shards: int,
    work: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``work(shard, shard_rows, shard_vectors)`` to each ``shard`` in a separate task.

    If ``vectors`` is an Arrow table, every shard receives the whole table.
    """

    def process_shard(
        key: tuple[pa.Scalar, ...], shard_rows: pa.Table, shard_vectors: pa.Table
    ) -> pa.Table:
        reduce_worker_gc_overhead()
        return work(key[0].as_py(), shard_rows, shard_vectors)

    if isinstance(vectors, pa.Table):
        by_shard = rows.repartitionById(shards, "shard").groupBy("shard")
        return by_shard.applyInArrow(
            lambda key, shard_rows: process_shard(key, shard_rows, vectors), schema
        )
    # Routes may be derived from the rows, so re-alias the columns to avoid ambiguous references in the cogroup.
    aliased_df = vectors.select([F.col(name).alias(name) for name in vectors.columns])
    left, right = (
        df.repartitionById(shards, "shard").groupBy("shard")
        for df in (rows, aliased_df)
    )
    return left.cogroup(right).applyInArrow(process_shard, schema)


def reduce_by_key(
    rows: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    finalize_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Sum the output of ``map_fn`` per ``key`` and return ``finalize_fn`` of each sum as a packed ``vector``.

    Rows are streamed in shard order, so a hot key present in every shard uses no more memory than any other.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.int64), None
        for batch in batches:
            keys = np.concatenate([keys[-1:], batch["key"].to_numpy()])
            starts = run_starts(keys)
            addends = (
                map_fn(batch) if sums is None else np.vstack([sums[-1:], map_fn(batch)])
            )
            keys = keys[starts]
            sums = np.add.reduceat(addends, starts)
            yield pa.record_batch(
                {"key": keys[:-1], "vector": pack_rows(finalize_fn(sums[:-1]))}
            )
        if sums is not None:
            yield pa.record_batch(
                {"key": keys[-1:], "vector": pack_rows(finalize_fn(sums[-1:]))}
            )

    return (
        rows.repartition("key")
        .sortWithinPartitions("key", "shard")
        .mapInArrow(reduce_partition, "key bigint, vector binary")
    )


def unpack_vectors(
    vectors: DataFrame, width: int, packed_width: int | None = None
) -> DataFrame:
    """Return each ``key`` with the first ``width`` values of its packed ``vector`` as an array."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = unpack_rows(batch["vector"], packed_width or width)[:, :width]
            yield pa.record_batch({"key": batch["key"], "vector": to_vectors(values)})

    return vectors.select("key", "vector").mapInArrow(
        unpack_batches, "key bigint, vector array<float>"
    )


def _pack_for_warm_start(vectors: DataFrame) -> DataFrame:
    """Pack trained vectors for further training, resetting the AdaGrad accumulators."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch["vector"]).astype(np.float32)
            yield batch.set_column(
                2, "vector", pack_rows(np.hstack([values, np.ones_like(values)]))
            )

    return vectors.select(
        "shard", "key", "vector", F.col("shard").isNotNull().alias("own")
    ).mapInArrow(pack_batches, _SENT_SCHEMA)


class AdaGradParameters:
    """A task's parameter matrix ``values``, one row per key in sorted ``keys``, with its AdaGrad accumulators.

    A vector in ``required_keys`` but missing from ``sent`` is initialized from a hash of its key, identically in every
    task. A vector flagged as ``own`` stays local to its shard and is never averaged. ``padded`` is ``values`` plus a
    padding row that leaves any sum unchanged.
    """

    def __init__(
        self, required_keys: np.ndarray, sent: pa.Table, width: int, seed: int
    ):
        self.keys = np.union1d(required_keys, sent["key"].to_numpy())
        self.padded = np.full((len(self.keys) + 1, width), -0.0, np.float32)
        self.values = self.padded[:-1]
        self.squares = np.ones_like(self.values)
        self.uses, self.own = np.full(len(self.keys), _UNUSED_WEIGHT), np.zeros(
            len(self.keys), bool
        )
        sent_indices = self.rows(sent["key"].to_numpy())
        is_new = np.ones(len(self.keys), bool)
        self.values[sent_indices], self.squares[sent_indices] = np.hsplit(
            unpack_rows(sent["vector"], 2 * width), 2
        )
        self.own[sent_indices], is_new[sent_indices] = sent["own"].to_numpy(), False
        self.values[is_new] = (
            hash_to_uniform(self.keys[is_new], width, seed) - 0.5
        ) / width

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Return the row indices of the given keys."""
        return self.keys.searchsorted(keys)

    def step(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        learning_rate: float,
        l2_penalty: float = 0.0,
        uses: np.ndarray | None = None,
    ) -> None:
        """Apply an AdaGrad update using each vector's summed ``gradients``, with ``l2_penalty`` once per gradient.

        If ``uses`` is given, ``rows`` must be distinct and each gradient is already the sum of that many gradients.
        """
        if uses is None:
            rows, gradients, uses = sum_by_row(rows, gradients, np.arange(len(rows)))
        counts = uses.astype(np.float32)
        values = self.values.take(rows, axis=0)
        squares = self.squares.take(rows, axis=0)
        update = np.einsum("r,rd->rd", l2_penalty * counts, values)
        update += gradients
        buffer = update * update
        squares += buffer
        put_rows(self.squares, rows, squares)
        update *= learning_rate
        update /= np.sqrt(squares, out=buffer)
        values -= update
        put_rows(self.values, rows, values)
        self.uses[rows] += counts

    def to_table(self, shard: int) -> pa.Table:
        """Return the parameters and optimizer state as the task's output table."""
        return pa.table(
            {
                "shard": np.full(len(self.keys), shard, np.int32),
                "key": self.keys,
                "vector": pack_rows(np.hstack([self.values, self.squares])),
                "own": self.own,
                "uses": self.uses,
            }
        )


def _average_replicas(replicas: DataFrame, width: int) -> DataFrame:
    """Average each vector's replicas across shards, weighted by each shard's update count."""

    def apply_weights(batch: pa.RecordBatch) -> np.ndarray:
        values = np.column_stack(
            [np.ones(len(batch)), unpack_rows(batch["vector"], 2 * width)]
        )
        return values * batch["uses"].to_numpy()[:, None]

    return reduce_by_key(
        replicas,
        apply_weights,
        lambda sums: (sums[:, 1:] / sums[:, :1]).astype(np.float32),
    )


def serialize_table(table: pa.Table, compression: str | None = None) -> bytes:
    """Serialize a table to bytes in the Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(packed: pa.Scalar) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    return pa.ipc.open_stream(
        packed.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _pack_shard_state(shard: int, rows: pa.Table, sent: pa.Table) -> pa.Table:
    """Pack a shard into one row of serialized tables. ``sent`` holds its local vectors, routes and any labels."""
    local = sent.filter(sent["own"]).select(["shard", "key", "vector", "own"])
    routes = sent.filter(sent["own"].is_null()).drop_columns(["shard", "vector", "own"])
    tables = {
        "rows": rows,
        "routes": routes,
        "own": local,
        "copies": local.schema.empty_table(),
    }
    return pa.table(
        {"shard": pa.array([shard], pa.int32())}
        | {name: [serialize_table(t)] for name, t in tables.items()}
    )


def _run_shard_round(
    train: TrainFn,
    turn: int,
    stratum: int,
    shared: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    reduce_worker_gc_overhead()
    for state in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        shard = state["shard"][0].as_py()
        in_stratum = pc.field("stratum") == stratum
        rows, routes, local = (
            from_bytes(state[name][0]) for name in ("rows", "routes", "own")
        )
        routed = shared.value.filter(
            pc.is_in(shared.value["key"], routes.filter(in_stratum)["key"])
        )
        input_vectors = pa.concat_tables(
            [local.select(routed.column_names), routed], promote_options="default"
        )
        trained = train(turn, shard, rows.filter(in_stratum), input_vectors)
        local = trained.filter(trained["own"])
        replicas = trained.filter(pc.invert(trained["own"]))
        state = state.set_column(
            3, "own", pa.array([serialize_table(local.select(routed.column_names))])
        )
        yield state.set_column(
            4, "copies", pa.array([serialize_table(replicas.drop_columns("shard"))])
        )


def _unpack_state_table(states: DataFrame, column: str, schema: str) -> DataFrame:
    """Deserialize each shard's table in ``column`` into rows, prepending the ``shard`` column."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, table in zip(
                batch["shard"], map(from_bytes, batch[column]), strict=True
            ):
                yield from table.add_column(
                    0, "shard", pa.repeat(shard, len(table))
                ).to_batches()

    return states.select("shard", column).mapInArrow(unpack_batches, schema)


def _get_label_vectors(states: DataFrame, width: int, label_type: str) -> DataFrame:
    """Return each ``label`` with its key's shard-local ``vector``. Labels are stored as routes with a null stratum."""

    def lookup_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for local, routes in zip(
                map(from_bytes, batch["own"]),
                map(from_bytes, batch["routes"]),
                strict=True,
            ):
                labels = routes.filter(routes["stratum"].is_null())
                indices = pc.index_in(
                    labels["key"].combine_chunks(), local["key"].combine_chunks()
                )
                vectors = to_vectors(unpack_rows(local["vector"], 2 * width)[:, :width])
                yield from pa.table(
                    {"label": labels["label"], "vector": vectors.take(indices)}
                ).to_batches()

    return states.select("own", "routes").mapInArrow(
        lookup_vectors, f"label {label_type}, vector array<float>"
    )


def _run_cached_rounds(
    states: DataFrame,
    shared: DataFrame,
    train: TrainFn,
    turns: Iterable[int],
    strata: int,
    width: int,
    resources: ExitStack,
) -> tuple[DataFrame, DataFrame]:
    """Run the given rounds and return the cached shard states and shared vectors, valid while ``resources`` is open."""
    sc = states.sparkSession.sparkContext
    vectors = shared.withColumn("own", F.lit(False)).toArrow()
    for round_idx in turns:
        prev_states = states
        broadcast = sc.broadcast(vectors)
        resources.callback(broadcast.destroy)
        states = prev_states.mapInArrow(
            partial(_run_shard_round, train, round_idx, round_idx % strata, broadcast),
            _SHARD_STATE_SCHEMA,
        ).persist()
        resources.callback(states.unpersist)
        shared = _average_replicas(
            _unpack_state_table(states, "copies", _TRAINED_SCHEMA), width
        )
        vectors = shared.withColumn("own", F.lit(False)).toArrow()
        prev_states.unpersist()
    return states, shared


def run_sharded_sgd(
    rows: DataFrame,
    routes: DataFrame,
    train: TrainFn,
    *,
    width: int,
    shards: int,
    strata: int,
    turns: int,
    workspace: ScratchSpace,
    start: DataFrame | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Run ``turns`` rounds of gradient descent and store the resulting ``key`` and ``vector`` in ``workspace``.

    ``rows`` (with a ``shard``) and ``routes`` are materialized tables with a ``stratum`` column, and the rounds cycle
    through the strata. Each stratum's routes must cover every key that is not shard-local. In each round, every shard
    runs ``train(turn, shard, shard_rows, shard_vectors)``, which returns ``AdaGradParameters.to_table``. The replicas
    are then averaged (McDonald et al., "Distributed Training Strategies for the Structured Perceptron", 2010).

    ``start`` provides the initial ``vector`` for some keys, with the owning ``shard``, or null if the key is shared.

    ``labels`` provides a ``label`` for each ``key`` that a ``shard`` may own, which avoids joining the vectors back to
    their ids. Each label then gets a row flagged as ``own``, with a null key, and a null vector if none was trained.
    In this case the result outlives the workspace.

    If the shared vectors are small enough to broadcast, each shard stays cached with its rows and local vectors, and
    only the replicas are shuffled. Losing an executor then recomputes at most ``MAX_CACHED_ROUNDS`` rounds for its
    shards. Otherwise every round is checkpointed, so only part of one round is recomputed. In both cases, each
    intermediate result is released once the next is available.
    """

    def store_result(
        local: DataFrame, shared: DataFrame, states: DataFrame | None = None
    ) -> DataFrame:
        if labels is None:
            return workspace.store(
                unpack_vectors(
                    local.select("key", "vector").union(shared), width, 2 * width
                )
            )
        if states is None:
            labelled_df = labels.join(
                unpack_vectors(local, width, 2 * width).hint("merge"), "key", "left"
            ).select("label", "vector")
        else:
            labelled_df = _get_label_vectors(
                states, width, dict(labels.dtypes)["label"]
            )
        keyed_df = unpack_vectors(shared, width, 2 * width).withColumn(
            "own", F.lit(False)
        )
        return materialize(
            labelled_df.withColumn("own", F.lit(True)).unionByName(
                keyed_df, allowMissingColumns=True
            )
        )

    spark = rows.sparkSession
    initial_df = (
        create_local_table(spark, [], _SENT_SCHEMA)
        if start is None
        else workspace.store(_pack_for_warm_start(start))
    )
    local, shared = initial_df.where("own"), initial_df.where("NOT own").select(
        "key", "vector"
    )
    if routes.select("key").distinct().count() * 2 * width <= MAX_SHARED_VALUES:
        with ExitStack() as cleanup, ExitStack() as resources:
            for rounds in batched(range(turns), MAX_CACHED_ROUNDS):
                if rounds[0]:
                    scratch = cleanup.enter_context(ScratchSpace(spark))
                    local, shared = scratch.store(local), scratch.store(shared)
                    resources.close()
                    resources.callback(scratch.release)
                shard_inputs = local.unionByName(routes, allowMissingColumns=True)
                if labels is not None and rounds[-1] == turns - 1:
                    shard_inputs = shard_inputs.unionByName(
                        labels, allowMissingColumns=True
                    )
                states = in_shards(
                    rows, shard_inputs, shards, _pack_shard_state, _SHARD_STATE_SCHEMA
                )
                states, shared = _run_cached_rounds(
                    states, shared, train, rounds, strata, width, resources
                )
                local = _unpack_state_table(states, "own", _SENT_SCHEMA)
            return store_result(local, shared, states)
    with ExitStack() as cleanup:
        prev_scratch = None
        for round_idx in range(turns):
            in_stratum, scratch = F.col(
                "stratum"
            ) == round_idx % strata, cleanup.enter_context(ScratchSpace(spark))
            shard_inputs = local.union(
                routes.where(in_stratum)
                .join(shared, "key")
                .select("shard", "key", "vector", F.lit(False))
            )
            if round_idx == 0 and start is None:
                # Cogrouping with an empty DataFrame would reshuffle the rows and coalesce the shards into a few tasks.
                shard_inputs = to_arrow_schema(initial_df.schema).empty_table()
            trained = scratch.store(
                in_shards(
                    rows.where(in_stratum),
                    shard_inputs,
                    shards,
                    partial(train, round_idx),
                    _TRAINED_SCHEMA,
                )
            )
            local, shared = trained.where("own").drop("uses"), _average_replicas(
                trained.where("NOT own"), width
            )
            if prev_scratch:
                prev_scratch.release()
            prev_scratch = scratch
        return store_result(local, shared)
