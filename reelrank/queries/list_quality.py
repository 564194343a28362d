"""Validation checks and metrics for the external models' recommendation lists in ``candidates``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import entry_set
from reelrank.functions.watches import latest_watch_date, within_days
from reelrank.operators import accuracy, diversity
from reelrank.operators.audience import validate_recommendations
from reelrank.operators.ranking import rank_candidates
from reelrank.queries.presets import LIST_LENGTH, POPULAR
from reelrank.sources.tables import Dataset, read_table, read_tables

_MODEL_KEYS = ("model_name",)


def _load_ranked_candidates(
    spark: SparkSession, folder: str, n: int = LIST_LENGTH
) -> DataFrame:
    return rank_candidates(read_table(spark, folder, "candidates"), n)


def check_served_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Count each model's lists that are missing, belong to non-target users, or are too short for a submission."""
    return validate_recommendations(
        *read_tables(spark, folder, "candidates", "target_users"), LIST_LENGTH
    )


def list_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision@10 and AP@10 for every list whose user has at least one interaction."""
    interactions = read_table(spark, folder, "interactions")
    metrics = accuracy.list_precision(
        _load_ranked_candidates(spark, folder), interactions, LIST_LENGTH, _MODEL_KEYS
    )
    return metrics.withColumnsRenamed({"precision": "precision10", "ap": "ap10"})


def map_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's mean average precision (MAP) at 10 and at 20."""
    interactions = read_table(spark, folder, "interactions")
    return accuracy.mean_average_precision(
        _load_ranked_candidates(spark, folder, 20), interactions, [10, 20], _MODEL_KEYS
    )


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's precision, recall and reciprocal rank at cutoffs 1 to 10 on the last week's interactions."""
    interactions = read_table(spark, folder, "interactions")
    last_week = interactions.filter(within_days(7, latest_watch_date(interactions)))
    return accuracy.precision_recall_curve(
        _load_ranked_candidates(spark, folder), last_week, LIST_LENGTH, _MODEL_KEYS
    )


def list_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the novelty of each model's recommendations as mean inverse user frequency."""
    interactions = read_table(spark, folder, "interactions")
    return diversity.novelty(
        _load_ranked_candidates(spark, folder), interactions, _MODEL_KEYS
    ).withColumnRenamed("novelty", "novelty10")


def aggregate_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's catalogue coverage."""
    return diversity.aggregate_diversity(
        _load_ranked_candidates(spark, folder),
        read_table(spark, folder, "items"),
        _MODEL_KEYS,
    )


def intra_list_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean pairwise Jaccard distance between the genre sets of the items in each list."""
    genres = read_table(spark, folder, "items").select(
        "item_id", entry_set(F.col("genres")).alias("features")
    )
    return diversity.intra_list_diversity(
        _load_ranked_candidates(spark, folder), genres, _MODEL_KEYS
    )


def inter_user_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean pairwise dissimilarity between users' lists for each model."""
    return diversity.inter_user_diversity(
        _load_ranked_candidates(spark, folder), LIST_LENGTH, _MODEL_KEYS
    )


def unexpectedness_serendipity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's unexpectedness and serendipity relative to the popularity baseline."""
    dataset = Dataset.load(spark, folder)
    popular_items = POPULAR.fit(dataset).top(LIST_LENGTH)
    return diversity.serendipity(
        _load_ranked_candidates(spark, folder),
        popular_items,
        dataset.interactions,
        _MODEL_KEYS,
    )
