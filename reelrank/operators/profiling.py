"""Table-agnostic profiling: column summaries, value counts, duplicates, histograms and sketches.

Everything is aggregated before the shuffle, so heavily skewed values add no extra cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FractionalType, IntegralType, StructField

from reelrank.operators.joins import salted_join
from reelrank.sources.literal import create_local_table

# The relative standard error of estimated distinct counts.
APPROX_DISTINCT_RSD = 0.0125


def _to_typed_cell(field: StructField) -> Column:
    """Build a struct of column name and value, cast to bigint, double or string to preserve ordering and equality."""
    value = F.col(field.name)
    if isinstance(field.dataType, DateType):
        target, value = "whole", F.unix_date(value)
    elif isinstance(field.dataType, IntegralType):
        target = "whole"
    else:
        target = "real" if isinstance(field.dataType, FractionalType) else "text"
    dtypes = {"whole": "bigint", "real": "double", "text": "string"}
    value_cols = [
        (value if name == target else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in dtypes.items()
    ]
    return F.struct(F.lit(field.name).alias("column_name"), *value_cols)


def profile_columns(table: DataFrame) -> DataFrame:
    """Profile each column in one scan: row, non-null and distinct counts, plus min and max for numbers and dates."""
    cells = table.select(F.inline(F.array(*map(_to_typed_cell, table.schema))))
    is_not_null = (
        F.col("whole").isNotNull()
        | F.col("real").isNotNull()
        | F.col("text").isNotNull()
    )
    date_cols = [name for name, dtype in table.dtypes if dtype == "date"]

    def format_bound(agg_fn) -> Column:
        as_date = F.when(
            F.col("column_name").isin(date_cols),
            F.date_from_unix_date(agg_fn("whole").try_cast("int")),
        )
        return F.coalesce(
            *(
                value.cast("string")
                for value in (as_date, agg_fn("whole"), agg_fn("real"))
            )
        )

    profile = (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_not_null, F.col("count"))).alias("n_filled"),
            F.count_if(is_not_null).alias("n_distinct"),
            format_bound(F.min).alias("min_value"),
            format_bound(F.max).alias("max_value"),
        )
    )
    columns_df = create_local_table(
        table.sparkSession, [(name,) for name in table.columns], "column_name string"
    )
    return columns_df.join(profile, "column_name", "left").fillna(0)


def value_counts(
    table: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per column and non-null value (cast to string) within each ``group_by`` group."""
    string_df = table.select(
        *group_by, *(F.col(name).cast("string") for name in columns)
    )
    values = string_df.unpivot(
        list(group_by), list(columns), "column_name", "value"
    ).dropna(subset=["value"])
    return values.groupBy(*group_by, "column_name", "value").agg(
        F.count("*").alias("n_rows")
    )


def profile_missing_values(
    table: DataFrame, nullable_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each of ``nullable_cols``, return the ``value_counts`` of ``columns`` in rows where it is ``missing``."""
    missing = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in nullable_cols))
    )
    return value_counts(
        table.withColumn("missing", F.explode(missing)), columns, ["missing"]
    )


def count_duplicates(table: DataFrame, *keys: Column | str) -> DataFrame:
    """Return one row with ``n_rows``, the number of rows whose keys occur more than once. Nulls compare equal."""
    groups = table.groupBy(*keys).count().filter(F.col("count") > 1)
    return groups.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"))


def find_duplicates(table: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return the rows with duplicate ``keys``, along with their group's ``first_id`` and ``group_size``."""
    # Wrap the keys in a struct to make the join null-safe.
    keyed_df = table.select(id_column, F.struct(*keys).alias("key"))
    groups = keyed_df.groupBy("key").agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("group_size")
    )
    duplicates = salted_join(
        keyed_df, groups.filter(F.col("group_size") > 1), ["key"], "inner"
    )
    return duplicates.select(id_column, "key.*", "first_id", "group_size")


def compute_histograms(
    table: DataFrame, measures: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Compute equal-width histograms of integer measures, given as ``name: (value, bins)``, in two scans.

    Bins span each measure's own range and are assigned with integer arithmetic. The maximum falls in the
    last bin, empty bins are included, and nulls are ignored.
    """

    def build_measure_array(fields_fn) -> Column:
        structs = (
            F.struct(
                F.lit(name).alias("measure"), *fields_fn(value.cast("bigint"), bins)
            )
            for name, (value, bins) in measures.items()
        )
        return F.array(*structs)

    def range_fields(value: Column, bins: int) -> list[Column]:
        return [
            F.lit(bins).alias("bins"),
            F.min(value).alias("low"),
            (F.max(value) - F.min(value)).alias("span"),
        ]

    ranges = (
        table.agg(build_measure_array(range_fields).alias("ranges"))
        .select(F.inline("ranges"))
        .dropna()
    )
    values = table.select(
        F.inline(build_measure_array(lambda value, _: [value.alias("value")]))
    ).dropna()
    bin_index = F.expr(
        "cast(if(value - low = span, bins - 1, bins * (value - low) div span) as int)"
    )
    # There is one range per measure, so the broadcast doesn't grow with the table.
    counts = (
        values.join(F.broadcast(ranges), "measure")
        .groupBy("measure", bin_index.alias("bin"))
        .count()
    )
    all_bins = ranges.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.col("bins") - 1))
    )
    return all_bins.join(counts, ["measure", "bin"], "left").select(
        "measure",
        "bin",
        F.expr("low + bin * span / bins").alias("lower_edge"),
        F.coalesce("count", F.lit(0)).alias("n_rows"),
    )


def add_cumulative_shares(counts: DataFrame, key: str) -> DataFrame:
    """Add the percentage and cumulative percentage of ``n_rows``, largest first, to a small frequency table."""
    window = Window.orderBy(F.desc("n_rows"), key)
    total = F.sum("n_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns(
        {
            "share_pct": 100 * F.col("n_rows") / total,
            "cumulative_pct": 100 * F.sum("n_rows").over(window) / total,
        }
    )


def approximate_distinct(
    table: DataFrame, key: str, column: str, output_col: str
) -> DataFrame:
    """Return the exact ``n_rows`` and a HyperLogLog++ estimate of the distinct count of ``column`` for each key."""
    estimate = F.approx_count_distinct(column, APPROX_DISTINCT_RSD)
    return table.groupBy(key).agg(
        F.count("*").alias("n_rows"), estimate.alias(output_col)
    )


def approximate_quantiles(
    table: DataFrame,
    key: str,
    column: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate ``percentiles`` of the non-null values per key, with a rank error of at most ``n_rows / accuracy``."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], accuracy
    )
    groups = (
        table.dropna(subset=[column])
        .groupBy(key)
        .agg(F.count("*").alias("n_rows"), estimates.alias(column))
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), column)
    ).alias("level", column)
    return groups.select(key, "n_rows", by_percentile).select(
        key, "level", "n_rows", column
    )
