"""Top-N selection and conversion between the two recommendation formats.

*Ranked rows* have one row per recommendation: ``user_id, rank, item_id, score``. *Lists* have one row per
user, with ``item_ids`` and ``scores`` as arrays in rank order. Ties are always broken by ascending ``item_id``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.scratch import materialize

RANKED_COLUMNS = ("user_id", "rank", "item_id", "score")

# Floating-point sums vary in their last bits with partitioning, but are stable to this many decimal places.
STABLE_DECIMALS = 9


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, recording each row's source name in a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def order_by_score_desc(
    score: Column | str = "score", tiebreaker: str = "item_id"
) -> list[Column]:
    """Return the default recommendation order: ``score`` descending, then ``tiebreaker`` ascending."""
    return [F.desc(score), F.asc(tiebreaker)]


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, or overall if ``keys`` is empty, with a 1-based ``rank``.

    For ``n`` below 1,000 Spark also limits each group before the shuffle, so no task receives a huge group in full.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def rank_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` distinct items per model and user, as ranked rows with their ``model_name``."""
    deduplicated = candidates.groupBy("model_name", "user_id", "item_id").agg(
        F.max("score").alias("score")
    )
    return top_n(deduplicated, ["user_id", "model_name"], order_by_score_desc(), n)


def list_columns() -> list[Column]:
    """Return the aggregate expressions that collect ranked rows into ``item_ids`` and ``scores``."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "item_id", "score")))
    return [entries["item_id"].alias("item_ids"), entries["score"].alias("scores")]


def fill_missing_lists(lists: DataFrame) -> DataFrame:
    """Replace null ``item_ids`` and ``scores`` with empty arrays."""
    return lists.select(
        "user_id",
        *(F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "scores")),
    )


def to_lists(ranked: DataFrame, users: DataFrame) -> DataFrame:
    """Convert ranked rows to one list for each of ``users``. Users with no rows get an empty list."""
    lists = ranked.groupBy("user_id").agg(*list_columns())
    return fill_missing_lists(users.select("user_id").join(lists, "user_id", "left"))


def to_ranked(lists: DataFrame) -> DataFrame:
    """Explode recommendation lists into ranked rows."""
    entries = lists.select(
        "user_id", "scores", F.posexplode("item_ids").alias("index", "item_id")
    )
    rank = (F.col("index") + 1).alias("rank")
    score = F.get("scores", "index").alias("score")
    return entries.select("user_id", rank, "item_id", score)


def distinct_listed_items(lists: DataFrame) -> DataFrame:
    """Return the distinct items across all lists, materialized so the join planner knows how small the result is."""
    return materialize(lists.select(F.explode("item_ids").alias("item_id")).distinct())
