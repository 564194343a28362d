"""Shuffle narrow rows to shards as compressed batches.

A watch event takes about 15 bytes when shuffled as its own row, and about a third of that when compressed with the same
user's other events. Spark also only has to sort the batches, so the receiving tasks don't spill.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.operators.joins import prefilter_for_join
from reelrank.operators.matrices import to_list_array, run_starts
from reelrank.operators.sharding import (
    hash_bucket,
    from_bytes,
    in_shards,
    serialize_table,
)
from reelrank.session import reduce_worker_gc_overhead, get_task_count

# The number of rows a task buffers before packing, and roughly the number each receiving task aggregates.
ROWS_AT_ONCE = 1_000_000


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= size:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer).combine_chunks()


def map_packed_shards(
    rows: DataFrame,
    side_df: DataFrame | None,
    shards: int,
    shard_fn: Callable[[int, pa.Table, pa.Table | None], pa.Table],
    schema: str,
    *,
    alike: str | None,
    fold: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Apply ``shard_fn`` per shard like ``in_shards``, shuffling many narrow ``rows`` as compressed batches.

    Row order is not guaranteed, and ``side_df`` is optional. If given, ``alike`` names a column to sort by within each
    batch, and ``fold`` is a map-side combiner that may be applied to any subset of rows before the shuffle.
    """
    empty_table = to_arrow_schema(rows.schema.toNullable()).empty_table()
    batch_size = ROWS_AT_ONCE

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reduce_worker_gc_overhead()
        for chunk in _rebatch(batches, batch_size):
            chunk = (fold(chunk) if fold else chunk).sort_by(
                [(name, "ascending") for name in ("shard", alike) if name]
            )
            shard_ids, data = chunk["shard"].to_numpy(), chunk.drop_columns("shard")
            starts = run_starts(shard_ids)
            payloads = [
                serialize_table(data[start:end], "zstd")
                for start, end in pairwise([*starts, len(chunk)])
            ]
            yield pa.record_batch(
                {"shard": pa.array(shard_ids[starts], pa.int32()), "parcel": payloads}
            )

    def unpack(
        shard_id: int, payloads: pa.Table, side_table: pa.Table | None
    ) -> pa.Table:
        if not len(payloads):
            return shard_fn(shard_id, empty_table, side_table)
        table = pa.concat_tables(map(from_bytes, payloads["parcel"])).combine_chunks()
        return shard_fn(
            shard_id,
            table.append_column("shard", pa.repeat(payloads["shard"][0], len(table))),
            side_table,
        )

    packed_df = rows.mapInArrow(pack, "shard int, parcel binary")
    if side_df is not None:
        return in_shards(packed_df, side_df, shards, unpack, schema)
    # Cogrouping with an empty DataFrame would make Spark shuffle the batches a second time.
    by_shard = packed_df.repartitionById(shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        lambda key, payloads: unpack(key[0].as_py(), payloads, None), schema
    )


def _sum_pair_weights(rows: pa.Table) -> pa.Table:
    sums = rows.group_by(["shard", "user_id", "item_id"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    return sums.rename_columns({"weight_sum": "weight"}).combine_chunks()


def aggregate_pair_weights(log: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Sum ``weight`` per (``user_id``, ``item_id``), optionally restricted to a materialized set of ``users``.

    ``log`` is counted first. If it exceeds ``ROWS_AT_ONCE`` rows, it is partitioned by user into tasks of that size,
    and duplicate pairs are pre-aggregated before the shuffle.
    """
    rows = log.select("user_id", "item_id", F.col("weight").cast("double"))
    row_count = log.count()
    if users is not None and (
        row_count <= ROWS_AT_ONCE
        or dict(users.dtypes)["user_id"] != dict(log.dtypes)["user_id"]
    ):
        rows = rows.join(users, "user_id", "semi")
        users = None
    if row_count <= ROWS_AT_ONCE:
        return rows.groupBy("user_id", "item_id").agg(F.sum("weight").alias("weight"))
    columns = rows.columns
    include_all_users = users is None

    def sum_shard(
        _: int, table: pa.Table, requested_users: pa.Table | None
    ) -> pa.Table:
        if not include_all_users:
            table = table.filter(
                pc.is_in(
                    table["user_id"],
                    requested_users["user_id"].combine_chunks(),
                    skip_nulls=True,
                )
            )
        return _sum_pair_weights(table).select(columns)

    shards = get_task_count(log.sparkSession, row_count, ROWS_AT_ONCE)
    schema = ", ".join(map(" ".join, rows.dtypes))
    shard_col = hash_bucket("user_id", shards).alias("shard")
    sharded_users = None
    if not include_all_users:
        rows = prefilter_for_join(rows, users, "user_id")
        sharded_users = users.select("user_id", shard_col)
    return map_packed_shards(
        rows.select("*", shard_col),
        sharded_users,
        shards,
        sum_shard,
        schema,
        alike="user_id",
        fold=_sum_pair_weights,
    )


def _deduplicate(rows: pa.Table) -> pa.Table:
    return (
        rows.group_by(rows.column_names, use_threads=False)
        .aggregate([])
        .combine_chunks()
    )


def collect_watched_sets(log: DataFrame) -> DataFrame:
    """Collect the distinct items of each ``user_id`` into a ``watched`` array.

    ``log`` is counted first, then partitioned by user into tasks of about ``ROWS_AT_ONCE`` rows. With ``collect_set``,
    Spark would sort every row on both sides of the shuffle.
    """
    rows = log.select("user_id", "item_id")
    dtypes = dict(log.dtypes)

    def collect_items(_: int, table: pa.Table, __: None) -> pa.Table:
        table = _deduplicate(table).sort_by("user_id")
        users, items = (table[name].combine_chunks() for name in ("user_id", "item_id"))
        encoded_users = users.dictionary_encode("encode")
        user_indices = encoded_users.indices.filter(items.is_valid()).to_numpy()
        lengths = np.bincount(user_indices, minlength=len(encoded_users.dictionary))
        return pa.table(
            {
                "user_id": encoded_users.dictionary,
                "watched": to_list_array(items.drop_null(), lengths),
            }
        )

    shards = get_task_count(log.sparkSession, log.count(), ROWS_AT_ONCE)
    sharded_df = rows.withColumn("shard", hash_bucket("user_id", shards))
    schema = f"user_id {dtypes['user_id']}, watched array<{dtypes['item_id']}>"
    return map_packed_shards(
        sharded_df,
        None,
        shards,
        collect_items,
        schema,
        alike="user_id",
        fold=_deduplicate,
    )
