"""Ranking accuracy metrics for recommendations.

The ground truth is deduplicated to (user, item) pairs and joined to the recommendations, so user histories are
never collected into arrays; only each list's hit ranks are. ``by`` names additional grouping columns that identify
a list, such as the model. Those also present in the ground truth, such as the fold, become part of the join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import array_sum, average_precision, precision_sum
from reelrank.operators.ranking import distinct_listed_items
from reelrank.sources.scratch import materialize


def hit_ranks(
    ranked: DataFrame, ground_truth: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per recommendation list, with the ranks of its relevant items in ``hits``."""
    join_keys = [
        *(name for name in by if name in ground_truth.columns),
        "user_id",
        "item_id",
    ]
    relevant = ground_truth.select(*join_keys).distinct().withColumn("hit", F.lit(True))
    hits = F.collect_list(F.when(F.col("hit"), F.col("rank")))
    return (
        ranked.join(relevant, join_keys, "left")
        .groupBy("user_id", *by)
        .agg(hits.alias("hits"))
    )


def evaluable_hit_ranks(
    ranked: DataFrame, ground_truth: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``hit_ranks`` restricted to users present in ``ground_truth``."""
    return hit_ranks(ranked, ground_truth, by).join(
        ground_truth.select("user_id").distinct(), "user_id", "semi"
    )


def _explode_cutoffs(lists: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Explode each list into one row per cutoff ``k``, keeping only the hits in the top ``k``."""
    exploded = lists.withColumn("k", F.explode(F.lit(list(cutoffs))))
    return exploded.withColumn(
        "hits", F.filter("hits", lambda rank: rank <= F.col("k"))
    )


def list_precision(
    ranked: DataFrame, ground_truth: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each list's ``precision`` (hits / ``k``, even for shorter lists) and average precision ``ap`` at ``k``."""
    lists = evaluable_hit_ranks(ranked.filter(F.col("rank") <= k), ground_truth, by)
    hits = F.col("hits")
    return lists.select(
        *by,
        "user_id",
        (F.size(hits) / k).alias("precision"),
        average_precision(hits).alias("ap"),
    )


def mean_average_precision(
    ranked: DataFrame,
    ground_truth: DataFrame,
    cutoffs: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute MAP@k for each cutoff, sharing one join across all cutoffs."""
    lists = _explode_cutoffs(
        evaluable_hit_ranks(
            ranked.filter(F.col("rank") <= max(cutoffs)), ground_truth, by
        ),
        cutoffs,
    )
    return lists.groupBy(*by, "k").agg(
        F.count("*").alias("n_users"),
        F.avg(average_precision(F.col("hits"))).alias("map_at_k"),
    )


def precision_recall_curve(
    ranked: DataFrame, ground_truth: DataFrame, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and reciprocal rank at each cutoff from 1 to ``n``.

    Precision and recall are averaged over users; reciprocal rank is averaged over relevant (user, item) pairs.
    """
    relevant_counts = ground_truth.groupBy("user_id").agg(
        F.count_distinct("item_id").alias("n_relevant")
    )
    lists = hit_ranks(ranked.filter(F.col("rank") <= n), ground_truth, by).join(
        relevant_counts, "user_id"
    )
    reciprocal_rank_sum = array_sum(F.transform("hits", lambda rank: 1 / rank))
    return (
        _explode_cutoffs(lists, range(1, n + 1))
        .groupBy(*by, "k")
        .agg(
            F.count("*").alias("n_users"),
            F.avg(F.size("hits") / F.col("k")).alias("precision_at_k"),
            F.avg(F.size("hits") / F.col("n_relevant")).alias("recall_at_k"),
            (F.sum(reciprocal_rank_sum) / F.sum("n_relevant")).alias("reciprocal_rank"),
        )
    )


def with_hits(
    lists: DataFrame, ground_truth: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each list's hit ranks (``hits``) and the user's count of distinct relevant items (``n_relevant``).

    Relevant items are looked up in the list rather than exploding it, so the row count is independent of list length.
    """
    group_keys = ["user_id", *by]
    join_keys = [name for name in group_keys if name in ground_truth.columns]
    rank = F.array_position("item_ids", F.col("item_id"))
    joined = lists.join(
        ground_truth.select(*join_keys, "item_id").distinct(), join_keys, "left"
    ).withColumn("rank", rank)
    return joined.groupBy(*group_keys).agg(
        *(
            F.first(name).alias(name)
            for name in lists.columns
            if name not in group_keys
        ),
        F.collect_list(F.nullif("rank", F.lit(0))).alias("hits"),
        F.count("item_id").alias("n_relevant"),
    )


def with_recall(
    lists: DataFrame, ground_truth: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``recall`` and ``recall_ap`` to each list; both are null for users with no relevant items.

    ``recall`` is the fraction of the user's relevant items that were recommended. ``recall_ap`` is average precision
    normalized by the number of relevant items, so unlike ``ap`` it penalizes every missed item.
    """
    return with_hits(lists, ground_truth, by).select(
        *lists.columns,
        F.try_divide(F.size("hits"), "n_relevant").alias("recall"),
        F.try_divide(precision_sum(F.col("hits")), "n_relevant").alias("recall_ap"),
    )


def with_average_precision(
    lists: DataFrame, ground_truth: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the average precision ``ap`` of each list's ``item_ids``.

    Recommendations usually cover a small part of the catalogue, so the ground truth is first filtered to
    recommended items to avoid shuffling the rest.
    """
    lists = materialize(lists)
    possible_hits = ground_truth.join(distinct_listed_items(lists), "item_id", "semi")
    return with_hits(lists, possible_hits, by).select(
        *lists.columns, average_precision(F.col("hits")).alias("ap")
    )
