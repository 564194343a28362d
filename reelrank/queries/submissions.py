"""Submissions for ``target_users``. Each is validated, written as CSV and returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models import BoostedRanker, Factors, TwoStage, TwoStep
from reelrank.operators.audience import WARM
from reelrank.plans.serving import ServingPolicy
from reelrank.plans.submission import submit
from reelrank.queries import presets
from reelrank.queries.presets import (
    RANKER_CATEGORIES,
    SUBSTANTIAL_BY_SEGMENT,
    SUBSTANTIAL_POPULAR,
)
from reelrank.sources.scratch import create_scratch_dir
from reelrank.sources.submissions import explode_submission
from reelrank.sources.tables import read_table


def _submit(spark: SparkSession, folder: str, policy: ServingPolicy) -> DataFrame:
    return submit(
        spark,
        folder,
        f"{folder}/target_users.parquet",
        policy,
        f"{create_scratch_dir(spark)}/submission.csv",
    )


def _with_warm_flag(recs_df: DataFrame) -> DataFrame:
    return recs_df.select("user_id", (F.col("tier") == WARM).alias("warm"), "item_ids")


def submit_popular(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the ten most popular recent items to every user."""
    return _submit(spark, folder, ServingPolicy(presets.POPULAR)).drop("tier")


def submit_segment_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend by segment popularity for warm users, falling back to overall popularity for cold users."""
    return _with_warm_flag(
        _submit(
            spark,
            folder,
            ServingPolicy(presets.STRICT_BY_SEGMENT, fallback=presets.STRICT_POPULAR),
        )
    )


def submit_two_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main submission: re-ranked segment candidates for warm users and popular items for cold users."""
    ranker = BoostedRanker(("score_0",), RANKER_CATEGORIES, ("countries",))
    model = TwoStage((SUBSTANTIAL_BY_SEGMENT,), ranker, sample=0.3)
    return _with_warm_flag(
        _submit(spark, folder, ServingPolicy(model, fallback=SUBSTANTIAL_POPULAR))
    )


def submit_three_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Re-rank factor model candidates for warm users, falling back to segment or overall popularity.

    The ranker's features include the latent vectors. It trains on a sample of 200,000 labelled pairs and scores
    every candidate.
    """
    ranker = BoostedRanker(
        numeric=("user_vector", "item_vector"),
        categorical=(*RANKER_CATEGORIES, "income"),
        text=("genres",),
        max_examples=200_000,
    )
    model = TwoStep(
        (Factors(factors=50, weighted=True, exclude="closed"),), ranker, depth=150
    )
    return _submit(
        spark,
        folder,
        ServingPolicy(
            model, fallback=SUBSTANTIAL_POPULAR, profile_fallback=SUBSTANTIAL_BY_SEGMENT
        ),
    )


def read_submission_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the submission template's item lists into ranked rows."""
    return explode_submission(read_table(spark, folder, "target_users"))
