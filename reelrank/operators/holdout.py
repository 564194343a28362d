"""Time-based holdout split: train on the earlier rows of the watch log and test on the later ones."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.selection import locate_positions

_SORT_COLUMNS = ("last_watch_dt", "user_id", "item_id", "total_dur", "watched_pct")
_NULLABLE_COLUMNS = ("total_dur", "watched_pct")
_NULL_SENTINEL = -(2**63)
_COPIES_PER_TASK = 10_000_000


@dataclass(frozen=True)
class Holdout:
    """Hold out the last ``test_size`` fraction of the log, ordered by date and then by its other columns.

    The boundary row belongs to both splits, or only to train if ``shared_boundary`` is False.
    """

    test_size: float = 0.3
    shared_boundary: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.test_size < 1:
            raise ValueError("test_size must lie between 0 and 1")

    def split(self, log: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``log`` into train and test DataFrames.

        The boundary row is located with histograms to avoid sorting the log. Each split is then a filter
        whose date predicate is pushed down to the scan.
        """
        log = log.select([name for name in log.columns if name in _SORT_COLUMNS])
        sort_cols = [
            (
                F.coalesce(c, F.lit(_NULL_SENTINEL)).alias(c)
                if c in _NULLABLE_COLUMNS
                else F.col(c)
            )
            for c in _SORT_COLUMNS
        ]
        keys_df = log.select(*sort_cols)
        train_size = 1 - Fraction(str(self.test_size))
        _, runs = locate_positions(
            keys_df,
            lambda count: [math.floor(count * train_size)],
            F.unix_date("last_watch_dt"),
        )
        if not runs:
            return log, log
        ((position, run),) = runs.items()
        boundary_values = run.literals(keys_df.schema)
        sort_key = F.struct(*sort_cols)
        boundary_key = F.struct(*boundary_values)
        day = F.col("last_watch_dt")
        boundary_day = run.low[0]

        def build_split(
            date_filter: Column, key_filter: Column, n_copies: int
        ) -> DataFrame:
            """Return the rows strictly on one side of the boundary, plus ``n_copies`` of the boundary row."""
            if n_copies == run.size:
                return log.filter(
                    date_filter
                    & ((day != boundary_day) | key_filter | (sort_key == boundary_key))
                )
            copies = log.sparkSession.range(
                0, n_copies, 1, n_copies // _COPIES_PER_TASK + 1
            ).select(*boundary_values)
            copies = copies.withColumns(
                {
                    name: F.nullif(name, F.lit(_NULL_SENTINEL))
                    for name in _NULLABLE_COLUMNS
                }
            )
            typed_copies = copies.select(
                [F.col(name).cast(dtype) for name, dtype in log.dtypes]
            )
            return log.filter(
                date_filter & ((day != boundary_day) | key_filter)
            ).unionByName(typed_copies)

        n_train_copies = position - run.first + 1
        n_test_copies = run.size - n_train_copies + int(self.shared_boundary)
        return build_split(
            day <= boundary_day, sort_key < boundary_key, n_train_copies
        ), build_split(day >= boundary_day, sort_key > boundary_key, n_test_copies)
