"""Dense indexing of IDs and lookup of each user's unused indices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import repartition_for_compute
from reelrank.sources.scratch import materialize

INDEX_BUCKETS = 2**14
SLOTS_PER_BLOCK = 65_536


def build_dense_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Assign contiguous zero-based indices to the distinct values of ``key``, in the column ``index_col``.

    Values are numbered within hash buckets and offset by the sizes of the preceding buckets. This avoids a
    global sort, and the indices depend only on the set of values, so they are deterministic across task retries.
    """
    ids = (
        df.select(key)
        .distinct()
        .withColumn("bucket", F.hash(key).bitwiseAND(INDEX_BUCKETS - 1))
    )
    # The offsets have one row per bucket, which bounds the size of both the window and the broadcast.
    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    offsets = (
        ids.groupBy("bucket").count().select("bucket", bucket_offset.alias("offset"))
    )
    row_number = F.row_number().over(Window.partitionBy("bucket").orderBy(key))
    return ids.join(F.broadcast(offsets), "bucket").select(
        key, (F.col("offset") + row_number - 1).alias(index_col)
    )


def build_sparse_matrix(log: DataFrame, weight: Column | None = None) -> DataFrame:
    """Build a user-item matrix in coordinate (COO) format. Each entry sums its rows' weights, 1 by default."""
    total_weight = F.count("*") if weight is None else F.sum(weight)
    entries = log.groupBy("user_id", "item_id").agg(total_weight.alias("weight"))
    users = build_dense_index(log, "user_id", "user_index")
    items = materialize(build_dense_index(log, "item_id", "item_index"))
    indexed = entries.join(items, "item_id").join(users, "user_id")
    return indexed.select("user_id", "item_id", "user_index", "item_index", "weight")


def find_free_slots(
    users: DataFrame,
    used_slots: DataFrame,
    get_positions: Callable[[Column], Column],
    block_size: int = SLOTS_PER_BLOCK,
) -> DataFrame:
    """Find the slots at the given positions in each user's ascending sequence of unused slots, numbered from 0.

    With items indexed by slot, this finds a user's k-th unwatched item from the watched items alone, avoiding
    a cross join with the catalogue. ``used_slots`` has ``user_id`` and ``slot`` and may contain duplicates.
    ``get_positions`` maps a user's number of used slots to an array of zero-based positions to look up.
    Returns the columns of ``users`` plus ``position`` and ``slot``.

    Used slots are collected into blocks, so no array exceeds ``block_size``. Each block covers the
    positions from its own first free slot up to that of the user's next block.
    """
    blocks = used_slots.groupBy(
        "user_id", (F.col("slot") - F.col("slot") % block_size).alias("start")
    ).agg(F.sort_array(F.collect_set(F.col("slot").cast("bigint"))).alias("slots"))
    window = Window.partitionBy("user_id").orderBy("start")
    n_used = F.size("slots")
    running_total = F.sum(n_used).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(n_used).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    block_ranges = (
        repartition_for_compute(users, "user_id")
        .join(blocks, "user_id", "left")
        .withColumn("slots", F.coalesce("slots", F.array()))
        .withColumns(
            {
                "before": running_total - n_used,
                "end": F.lead("start").over(window) - running_total,
                "taken": total,
            }
        )
    )
    used_before, end = F.col("before"), F.col("end")

    def is_in_range(position: Column) -> Column:
        return ((used_before == 0) | (position >= F.col("start") - used_before)) & (
            end.isNull() | (position < end)
        )

    def skip_used_slot(candidate: Column, used_slot: Column) -> Column:
        return F.when(used_slot <= candidate, candidate + 1).otherwise(candidate)

    def resolve_slot(position: Column) -> Column:
        return F.struct(
            position.alias("position"),
            F.aggregate("slots", position + used_before, skip_used_slot).alias("slot"),
        )

    return block_ranges.select(
        *users.columns,
        F.inline(
            F.transform(
                F.filter(get_positions(F.col("taken")), is_in_range), resolve_slot
            )
        ),
    )
