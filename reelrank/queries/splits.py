"""Time-based train/test splits of the interactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.watches import pct_at_least
from reelrank.models.documents import filter_document_actions
from reelrank.operators.cleaning import clean_interactions
from reelrank.operators.folds import RecentFolds, ZonedFolds
from reelrank.operators.holdout import Holdout
from reelrank.operators.ranking import union_with_label
from reelrank.session import run_concurrently
from reelrank.sources.tables import read_table


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the interactions 70/30 chronologically, dropping training rows with under 10% watched."""
    train_df, test_df = Holdout(test_size=0.3).split(
        read_table(spark, folder, "interactions")
    )
    return clean_interactions(
        union_with_label(
            "side", {"train": train_df.filter(pct_at_least(10)), "test": test_df}
        )
    )


def weekly_fold_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sizes of the last three weekly folds and the counts removed by each filter."""
    return RecentFolds(folds=3).cut(read_table(spark, folder, "interactions")).stats()


def weekly_fold_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test rows of the last three weekly folds, excluding cold users, cold items and seen pairs."""
    return clean_interactions(
        RecentFolds(folds=3).cut(read_table(spark, folder, "interactions")).test_rows()
    )


def daily_fold_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sizes of the last seven daily folds, with training starting 60 days before the latest date."""
    return (
        RecentFolds(folds=7, step=1, train_days=60)
        .cut(read_table(spark, folder, "interactions"))
        .stats()
    )


def zoned_fold_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the action log's hourly and daily fold sizes for 2024 in Berlin time, treating actions as items."""
    actions_df = filter_document_actions(
        read_table(spark, folder, "action_log")
    ).withColumnRenamed("action", "item_id")
    steps = {"hour": dt.timedelta(hours=1), "day": 1}

    def compute_stats(step_name: str) -> tuple[str, DataFrame]:
        splitter = ZonedFolds(
            dt.datetime(2024, 1, 1),
            dt.datetime(2025, 1, 1),
            step=steps[step_name],
            zone="Europe/Berlin",
        )
        return step_name, splitter.cut(actions_df).stats(as_text=True)

    return union_with_label("step", dict(run_concurrently(spark, compute_stats, steps)))
