"""Running totals over groups that are too large for a single window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry of ``values``, holding its sum over the preceding rows with the same ``keys``.

    Rows are ordered by ``bucket_col``, a coarse form of ``order_cols``, and then by ``order_cols``. The sum has two
    stages: over the totals of preceding buckets, and over preceding rows within a bucket. Each window partition thus
    holds only one bucket's rows, or one row per bucket. ``df`` is read twice, and keys and buckets must not be null.
    """

    def sum_preceding(
        value: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    bucket_keys = [*keys, bucket_col]
    bucket_totals = df.groupBy(*bucket_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = bucket_totals.withColumns(
        {name: sum_preceding(name, keys, [bucket_col]) for name in values}
    )
    sums = {
        name: F.col(name) + sum_preceding(value, bucket_keys, order_cols)
        for name, value in values.items()
    }
    return df.join(offsets, bucket_keys).withColumns(sums).select(*df.columns, *values)
