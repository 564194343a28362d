"""Partition the corpus, in ID order, into fixed-size runs that are deterministic across clusters.

A document's run depends only on its byte offset (``place``), the exact number of bytes before it. Offsets come from a
two-level prefix sum over the document keys. The texts are then shuffled once, into shards of whole runs whose start
offsets are known.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.buffers import ROW_OVERHEAD_BYTES
from reelrank.llm.corpus import KEY_TYPE, document_key, text_or_empty
from reelrank.operators.joins import salted_join, repartition_for_compute
from reelrank.operators.running import add_preceding_sums
from reelrank.sources.scratch import ScratchSpace, materialize

# Caps the shard boundary keys that are collected and broadcast. Affects the runs per shard, but not run boundaries.
MAX_SHARDS = 2**20


def _weight() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES


def _byte_range_index(end: Column, size: int) -> Column:
    """Return the index of the ``size``-byte range that contains the last byte before ``end``."""
    return F.floor((end - 1) / size)


def _to_sort_keys(keys: pa.StructArray) -> np.ndarray:
    return np.rec.fromarrays(
        [field.cast(pa.int64()).fill_null(0).to_numpy() for field in keys.flatten()]
    )


def _assign_runs(
    rows: DataFrame, key_offsets: DataFrame, run_bytes: int, max_shards: int
) -> DataFrame:
    """Assign each row a shard, run and offset, given each key's size (``bytes``) and start offset (``before``)."""
    total_bytes = key_offsets.agg(F.sum("bytes")).first()[0] or 1
    offset = F.col("before")
    shard_bytes = run_bytes * math.ceil(total_bytes / run_bytes / max_shards)
    is_shard_start = _byte_range_index(
        offset + F.col("bytes"), shard_bytes
    ) > _byte_range_index(offset, shard_bytes)
    boundaries = (
        key_offsets.filter(is_shard_start)
        .select("key", "before")
        .toArrow()
        .sort_by("before")
    )
    broadcast_boundaries = rows.sparkSession.sparkContext.broadcast(
        (
            _to_sort_keys(boundaries["key"].combine_chunks()),
            boundaries["before"].to_numpy(),
        )
    )

    @F.arrow_udf("bigint")
    def lookup_shard_offset(key: pa.Array) -> pa.Array:
        keys, offsets = broadcast_boundaries.value
        return pa.array(offsets[keys.searchsorted(_to_sort_keys(key), "right") - 1])

    shard = F.col("shard")
    window = Window.partitionBy("shard").orderBy("key")
    # The default RANGE frame includes all rows with the same key, which keeps them in one run.
    run = _byte_range_index(shard + F.sum(_weight()).over(window), run_bytes)
    end = shard + F.sum(_weight()).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumn("shard", lookup_shard_offset("key")).withColumns(
        {"run": run, "place": end - _weight()}
    )


def _assign_duplicate_runs(
    rows: DataFrame, key_offsets: DataFrame, run_bytes: int
) -> DataFrame:
    """Deduplicate each key's ``n`` identical rows before the shuffle, then explode them into dedicated runs."""
    by_key = salted_join(rows, key_offsets, ["key"], "inner", ["key"]).groupBy(
        "key", "n", F.col("before").alias("shard")
    )
    deduplicated = by_key.agg(F.first("text").alias("text"))
    rows_per_run = F.greatest(F.floor(run_bytes / _weight()), F.lit(1))
    run_start = F.col("run")
    runs = deduplicated.withColumn(
        "run", F.explode(F.sequence(F.lit(0), F.col("n") - 1, rows_per_run))
    )
    copy_idx = F.explode(
        F.sequence(run_start, F.least(run_start + rows_per_run, F.col("n")) - 1)
    )
    copies = repartition_for_compute(runs, "shard", "run").withColumn("copy", copy_idx)
    return copies.select(
        "key",
        "text",
        "shard",
        "run",
        (F.col("shard") + F.col("copy") * _weight()).alias("place"),
    )


def partition_into_ordered_runs(
    docs: DataFrame, run_bytes: int, max_shards: int = MAX_SHARDS
) -> list[DataFrame]:
    """Return each row's ``key``, ``text``, ``shard``, ``run`` and ``place``, with each run in a single partition.

    The offset ``place`` increases with the key, each time by more than the byte length of the preceding text. A
    (shard, run) contains the consecutive keys that end within the same ``run_bytes`` range. Skewed keys, whose duplicate
    rows exceed one run, are placed after all others and returned in a second DataFrame if there are any.
    """
    rows = docs.select(document_key().cast(KEY_TYPE).alias("key"), "text")
    sort_cols = ["apart", "key"]
    with ScratchSpace(docs.sparkSession) as scratch:
        key_sizes = rows.groupBy("key").agg(
            F.sum(_weight()).alias("bytes"), F.count("*").alias("n")
        )
        key_sizes = scratch.store(
            key_sizes.withColumn(
                "apart", (F.col("n") > 1) & (F.col("bytes") > run_bytes)
            )
        )
        # Spark samples the range boundaries, but once the partitions are materialized the sums don't depend on them.
        partitioned = scratch.store(
            key_sizes.repartitionByRange(*sort_cols).withColumn(
                "range", F.spark_partition_id()
            )
        )
        key_offsets = scratch.store(
            add_preceding_sums(
                partitioned, [], "range", sort_cols, {"before": F.col("bytes")}
            )
        )
        if key_offsets.filter("apart").isEmpty():
            return [_assign_runs(rows, key_offsets, run_bytes, max_shards)]
        skewed_keys = materialize(
            key_offsets.filter("apart").select("key", "n", "before")
        )
        unskewed_rows = salted_join(rows, skewed_keys, ["key"], "anti", ["key"])
        return [
            _assign_runs(
                unskewed_rows, key_offsets.filter("NOT apart"), run_bytes, max_shards
            ),
            _assign_duplicate_runs(rows, skewed_keys, run_bytes),
        ]
