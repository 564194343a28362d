"""Aggregate events into time-ordered arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.running import add_preceding_sums


def collect_ordered_sequences(
    events: DataFrame, key_col: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's values into the array ``output_col``, ordered by time then value, keeping duplicates.

    The result holds a key's entire history in one row, but the sort is still distributed: each month of a
    key is sorted separately, and the final step only concatenates the sorted chunks.
    """
    sorted_values = F.sort_array(F.collect_list(F.struct(time_col, value_col)))[
        value_col
    ]
    by_month = events.groupBy(key_col, F.trunc(time_col, "month").alias("month"))
    chunks = F.sort_array(F.collect_list(F.struct("month", "piece")))["piece"]
    return (
        by_month.agg(sorted_values.alias("piece"))
        .groupBy(key_col)
        .agg(F.flatten(chunks).alias(output_col))
    )


def chunk_sequences(
    runs: DataFrame,
    key_col: str,
    time_col: str,
    tiebreak_col: str,
    token_col: str,
    chunk_size: int,
) -> DataFrame:
    """Split each key's sequence into chunks of up to ``chunk_size`` ``tokens``, numbered by ``piece``.

    ``runs`` is a materialized table of distinct events, each with its occurrence ``count``. Events are ordered by
    ``time_col``, then ``tiebreak_col``. Offsets are running totals bucketed by hour, so no full sequence is
    collected, and chunk boundaries depend only on the sequence itself.
    """
    hourly_df = runs.withColumn(
        "hour",
        F.struct(F.to_date(time_col).alias("day"), F.hour(time_col).alias("hour")),
    )
    offsets_df = add_preceding_sums(
        hourly_df,
        [key_col],
        "hour",
        [time_col, tiebreak_col],
        {"start": F.col("count")},
    )
    start = F.col("start")
    end = F.col("start") + F.col("count")
    chunk_start = F.col("piece") * chunk_size
    chunks_df = offsets_df.withColumn(
        "piece",
        F.explode(
            F.sequence(F.floor(start / chunk_size), F.floor((end - 1) / chunk_size))
        ),
    )
    repeats = (
        F.least(end, chunk_start + chunk_size) - F.greatest(start, chunk_start)
    ).cast("int")
    sorted_runs = F.sort_array(
        F.collect_list(
            F.struct("start", F.array_repeat(token_col, repeats).alias("run"))
        )
    )
    return chunks_df.groupBy(key_col, "piece").agg(
        F.flatten(sorted_runs["run"]).alias("tokens")
    )
