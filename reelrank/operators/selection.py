"""Exact order statistics without sorting the table.

The row at a given position is found by iterative histogram refinement: count the rows per bucket, keep the
bucket that contains the position, and split it again. Each pass is a map-side aggregation that returns at most
a few thousand counts, so heavily skewed values add no extra cost.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FAN_OUT = 8_192


@dataclass(frozen=True)
class SortedRun:
    """A range of consecutive rows in sort order, with the minimum and maximum of each sort column."""

    first: int
    size: int
    low: tuple
    high: tuple

    def holds(self, position: int) -> bool:
        """Return whether this run contains the row at ``position``."""
        return self.first <= position < self.first + self.size

    def literals(self, schema: StructType) -> list[Column]:
        """Return the values of a run of equal rows as literals with the sort columns' names and types."""
        return [
            F.lit(v).cast(f.dataType).alias(f.name)
            for v, f in zip(self.low, schema, strict=True)
        ]


def locate_positions(
    keys_df: DataFrame,
    positions_fn: Callable[[int], Iterable[int]],
    coarse: Column,
    fan_out: int = FAN_OUT,
) -> tuple[int, dict[int, SortedRun]]:
    """Return the row count of ``keys_df`` and the run of equal rows containing each target position.

    Rows are ordered by all columns, which must be non-null numbers, dates or strings. ``positions_fn`` maps the
    row count to the zero-based target positions. ``coarse`` is the bucket expression for the initial histogram:
    it must be non-decreasing in the first column and have low cardinality.
    """
    runs = _compute_histogram(keys_df, [(0, F.lit(True), coarse)])
    row_count = sum(run.size for run in runs)
    targets = set(positions_fn(row_count))
    while True:
        runs = [run for run in runs if any(map(run.holds, targets))]
        unresolved = [run for run in runs if run.low != run.high]
        if not unresolved:
            return row_count, {
                position: run
                for run in runs
                for position in targets
                if run.holds(position)
            }
        splits = [
            (run.first, *_build_split_exprs(keys_df.columns, run, fan_out))
            for run in unresolved
        ]
        by_value = all(run.size <= fan_out for run in unresolved)
        runs = [run for run in runs if run.low == run.high] + _compute_histogram(
            keys_df, splits, by_value
        )


def _build_split_exprs(
    columns: Sequence[str], run: SortedRun, fan_out: int
) -> tuple[Column, Column]:
    """Return a predicate matching the run's rows and a bucket expression on the first column where they differ."""
    predicate = F.lit(True)
    for name, low, high in zip(columns, run.low, run.high, strict=True):
        predicate &= F.col(name).between(low, high)
        if low != high:
            break
    if isinstance(low, dt.date):
        return predicate, F.unix_date(name)
    if isinstance(low, str):
        return predicate, F.left(
            name, F.lit(len(os.path.commonprefix([low, high])) + 2)
        )
    if isinstance(low, float):
        return predicate, F.width_bucket(name, F.lit(low), F.lit(high), F.lit(fan_out))
    return predicate, F.call_function(
        "div", F.col(name), F.lit((high - low) // fan_out + 1)
    )


def _compute_histogram(
    keys_df: DataFrame,
    splits: Sequence[tuple[int, Column, Column]],
    by_value: bool = False,
) -> list[SortedRun]:
    """Divide each (start position, predicate, bucket) split into runs in one pass, by bucket or by exact value."""
    start = F.coalesce(
        *(F.when(predicate, F.lit(offset)) for offset, predicate, _ in splits)
    )
    bucket = F.coalesce(*(F.when(predicate, bucket) for _, predicate, bucket in splits))
    in_any_split = F.lit(False)
    for _, predicate, _ in splits:
        in_any_split |= predicate
    histogram_df = (
        keys_df.filter(in_any_split)
        .groupBy(start.alias("start"), *(keys_df.columns if by_value else [bucket]))
        .agg(
            F.struct(*map(F.min, keys_df.columns)).alias("low"),
            F.struct(*map(F.max, keys_df.columns)).alias("high"),
            F.count("*").alias("size"),
        )
    )
    runs, next_positions = [], {}
    for offset, low, high, size in sorted(
        histogram_df.select("start", "low", "high", "size").collect()
    ):
        runs.append(
            SortedRun(next_positions.get(offset, offset), size, tuple(low), tuple(high))
        )
        next_positions[offset] = runs[-1].first + size
    return runs


def exact_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int]
) -> dict[int, float | None]:
    """Return linearly interpolated percentiles of a column's non-null values, each None if there are no values."""
    value = F.col(column)

    def get_position(percentile: int, count: int) -> Fraction:
        return Fraction((count - 1) * percentile, 100)

    def get_bounding_positions(count: int) -> list[int]:
        return [
            round_fn(get_position(p, count))
            for p in percentiles
            for round_fn in (math.floor, math.ceil)
        ]

    log_bucket = F.floor(F.signum(value) * F.log1p(F.abs(value.cast("double"))) * 128)
    count, runs = locate_positions(
        df.select(column).dropna(), get_bounding_positions, log_bucket
    )

    def interpolate(position: Fraction) -> float:
        lower = runs[math.floor(position)].low[0]
        upper = runs[math.ceil(position)].low[0]
        return float(lower + (upper - lower) * (position % 1))

    return {
        p: interpolate(get_position(p, count)) if count else None for p in percentiles
    }
