"""Blend recommendations from multiple models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import exclude_watched
from reelrank.operators.ranking import RANKED_COLUMNS, top_n


def rank_product_blend(
    ranked: DataFrame, depth: int, n: int, watched: DataFrame | None = None
) -> DataFrame:
    """Return each user's top ``n`` items by lowest product of zero-based ranks, as ranked rows.

    An item ranked first by any model has a product of 0, and absence from a list carries no penalty.
    ``score`` is the ``depth``-th root of the product, so lower is better. Pairs in ``watched`` are excluded
    after the products are computed.
    """
    rank_products = ranked.groupBy("user_id", "item_id").agg(
        F.product(F.col("rank") - 1).alias("product")
    )
    if watched is not None:
        rank_products = exclude_watched(rank_products, watched)
    top_items = top_n(rank_products, ["user_id"], ["product", "item_id"], n)
    return top_items.withColumn("score", F.pow("product", 1 / depth)).select(
        *RANKED_COLUMNS
    )


def pivot_scores_by_model(scored: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Pivot model scores into ``score_0``, ``score_1``, ... per (user, item) pair; missing scores are null."""
    scores = (
        F.max(F.when(F.col("model_name") == name, F.col("score")))
        for name in model_names
    )
    return scored.groupBy("user_id", "item_id").agg(
        *(score.alias(f"score_{i}") for i, score in enumerate(scores))
    )


def merge_lists(lists: Sequence[DataFrame]) -> DataFrame:
    """Merge several models' lists for the same users into the union of their ``item_ids``, in model order.

    ``scores_0``, ``scores_1``, ... are parallel arrays; an entry is null or absent if the model lacks the item.
    """
    merged = lists[0].withColumnRenamed("scores", "scores_0")
    for index, model_lists in enumerate(lists[1:], 1):
        score_maps = model_lists.select(
            "user_id", F.map_from_arrays("item_ids", "scores").alias("added")
        )
        # Force a sort-merge join: the planner estimates a map at a few bytes and would broadcast oversized lists.
        merged = _merge_model_scores(
            merged.join(score_maps.hint("merge"), "user_id"), index
        )
    return merged


def merge_list_columns(df: DataFrame, list_cols: Sequence[str]) -> DataFrame:
    """Merge lists as ``merge_lists`` does, but from struct columns of ``item_ids`` and ``scores`` in the same row."""
    merged = df.withColumns(
        {
            "item_ids": F.col(list_cols[0])["item_ids"],
            "scores_0": F.col(list_cols[0])["scores"],
        }
    )
    for index, name in enumerate(list_cols[1:], 1):
        merged = _merge_model_scores(
            merged.withColumn(
                "added", F.map_from_arrays(f"{name}.item_ids", f"{name}.scores")
            ),
            index,
        )
    return merged.drop(*list_cols)


def _merge_model_scores(lists: DataFrame, model_index: int) -> DataFrame:
    # map_zip_with preserves the key order of the first map and appends new keys.
    aligned_scores = F.map_zip_with(
        F.map_from_arrays("item_ids", "item_ids"), "added", lambda item, _, score: score
    )
    # The explode is an optimizer barrier: without it, Spark re-evaluates the zip for any downstream filter on the items.
    zipped = lists.withColumn("added", F.explode(F.array(aligned_scores)))
    return zipped.withColumns(
        {
            "item_ids": F.map_keys("added"),
            f"scores_{model_index}": F.map_values("added"),
        }
    ).drop("added")


def with_score_features(pairs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``score_scaled`` and fill missing per-model scores with 0.

    ``score_scaled`` is the weighted sum of the non-null scores, each standardized over all pairs that have it. If the
    column is unused, Spark prunes the pass that computes the means and standard deviations.
    """
    score_cols = [f"score_{index}" for index in range(len(weights))]

    def compute_stats(column: str) -> Column:
        stddev = F.when(F.min(column) < F.max(column), F.stddev_pop(column))
        return F.struct(F.avg(column).alias("mean"), stddev.alias("deviation")).alias(
            column
        )

    stats = pairs.agg(F.struct(*map(compute_stats, score_cols))).scalar()

    def standardize(column: str) -> Column:
        centred = F.col(column) - stats[column]["mean"]
        return F.coalesce(F.try_divide(centred, stats[column]["deviation"]), F.lit(0.0))

    weighted_sum = sum(
        weight * standardize(column)
        for weight, column in zip(weights, score_cols, strict=True)
    )
    return pairs.withColumn("score_scaled", weighted_sum).fillna(0.0, score_cols)
