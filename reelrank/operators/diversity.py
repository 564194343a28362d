"""Beyond-accuracy metrics for recommendations: novelty, diversity and serendipity.

The definitions follow Castells, Hurley and Vargas, "Novelty and Diversity in Recommender Systems" (2015).
``ranked`` must already be truncated to the desired length, and ``by`` names the columns that identify a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import mean_jaccard_distance
from reelrank.operators.joins import mark_watched
from reelrank.sources.scratch import materialize


def _mean_log_popularity(
    list_items: DataFrame, popularity: DataFrame, list_keys: Sequence[str]
) -> DataFrame:
    """Compute the mean log2 of ``item_users`` per list; items missing from ``popularity`` default to one user."""
    joined = list_items.join(
        materialize(popularity),
        [name for name in popularity.columns if name != "item_users"],
        "left",
    )
    return joined.groupBy(*list_keys).agg(
        F.avg(F.log2(F.coalesce("item_users", F.lit(1)))).alias("log_audience")
    )


def novelty(
    ranked: DataFrame, interactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean inverse user frequency: -log2(item's users / all users), averaged within and then across lists."""
    popularity = interactions.groupBy("item_id").agg(
        F.count_distinct("user_id").alias("item_users")
    )
    total_users = interactions.agg(F.count_distinct("user_id")).scalar()
    list_popularity = _mean_log_popularity(ranked, popularity, ["user_id", *by])
    means = list_popularity.groupBy(*by).agg(
        F.count("*").alias("n_users"), F.avg("log_audience").alias("mean")
    )
    return means.select(
        *by, "n_users", (F.log2(total_users) - F.col("mean")).alias("novelty")
    )


def novelty_by_key(
    lists: DataFrame, popularity: DataFrame, total_users: DataFrame, key: str
) -> DataFrame:
    """Compute the ``novelty`` of non-empty lists per ``key``, such as a fold, using that key's own user counts.

    Identical lists are deduplicated and weighted by their frequency, so each is evaluated once.
    """
    list_counts = lists.groupBy(key, "item_ids").count()
    list_popularity = _mean_log_popularity(
        list_counts.withColumn("item_id", F.explode("item_ids")),
        popularity,
        list_counts.columns,
    )
    means = list_popularity.groupBy(key).agg(
        (F.sum(F.col("count") * F.col("log_audience")) / F.sum("count")).alias("mean")
    )
    return means.join(total_users, key).select(
        key, (F.log2("all_users") - F.col("mean")).alias("novelty")
    )


def aggregate_diversity(
    ranked: DataFrame, items: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the number of distinct recommended items and the catalogue coverage."""
    catalogue = items.select("item_id", F.lit(True).alias("in_catalogue"))
    recommended = (
        ranked.select(*by, "item_id").distinct().join(catalogue, "item_id", "left")
    )
    counts = recommended.groupBy(*by).agg(
        F.count("*").alias("n_items"), F.count("in_catalogue").alias("reached")
    )
    coverage = F.try_divide("reached", items.agg(F.count("*")).scalar())
    return counts.select(*by, "n_items", coverage.alias("catalogue_share"))


def intra_list_diversity(
    ranked: DataFrame, item_features: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean pairwise Jaccard distance of item ``features`` per list, ignoring items without features."""
    with_features = ranked.join(
        item_features.filter(F.size("features") > 0), "item_id", "left"
    )
    lists = with_features.groupBy("user_id", *by).agg(
        F.collect_list("features").alias("sets")
    )
    return lists.select(
        *by,
        "user_id",
        F.size("sets").alias("n_items"),
        mean_jaccard_distance(F.col("sets")).alias("diversity"),
    )


def inter_user_diversity(
    ranked: DataFrame, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean of 1 - (shared items / ``n``) over all user pairs; null for fewer than two users.

    No self-join is needed: an item that appears in c lists is shared by exactly c(c - 1)/2 pairs.
    """

    def count_pairs(count: Column) -> Column:
        return count.cast("double") * (count - 1) / 2

    item_counts = ranked.groupBy(*by, "item_id").agg(
        F.count("*").alias("lists"), F.count_if(F.col("rank") == 1).alias("lists_led")
    )
    n_users = F.sum("lists_led")
    overlap = F.try_divide(F.sum(count_pairs(F.col("lists"))), count_pairs(n_users) * n)
    return item_counts.groupBy(*by).agg(
        n_users.alias("n_users"), (1 - overlap).alias("diversity")
    )


def serendipity(
    ranked: DataFrame,
    expected: DataFrame,
    ground_truth: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute mean ``unexpectedness`` and ``serendipity`` over the lists of users present in ``ground_truth``.

    Unexpectedness is the fraction of a list's items not in ``expected``; serendipity is the fraction that are
    both unexpected and watched.
    """
    expected_items = expected.select("item_id", F.lit(True).alias("expected"))
    flagged = mark_watched(ranked, ground_truth, "hit").join(
        expected_items, "item_id", "left"
    )
    is_unexpected = F.col("expected").isNull()
    list_metrics = flagged.groupBy("user_id", *by).agg(
        F.avg(is_unexpected.cast("int")).alias("unexpectedness"),
        F.avg((is_unexpected & F.col("hit")).cast("int")).alias("serendipity"),
    )
    evaluable = list_metrics.join(
        ground_truth.select("user_id").distinct(), "user_id", "semi"
    )
    return evaluable.groupBy(*by).agg(
        F.count("*").alias("n_users"),
        *(F.avg(name).alias(name) for name in ("unexpectedness", "serendipity")),
    )
