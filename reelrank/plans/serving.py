"""Serve recommendations by routing each user to the primary model or a cold-start fallback."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.watches import pct_at_least
from reelrank.models.base import Model, Recommender
from reelrank.operators.audience import COLD, COLD_PROFILE, WARM, assign_user_tiers
from reelrank.operators.ranking import union_all
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import Dataset


@dataclass(frozen=True)
class ServingPolicy:
    """The recommenders that serve top-``n`` recommendations to each user tier.

    ``recommender`` serves users in the training data and ``fallback`` serves cold-start users. If set,
    ``profile_fallback`` serves the cold-start users who have a profile. Without a fallback, all users are treated
    as warm. Interactions watched less than ``min_train_pct`` percent are excluded from training.
    """

    recommender: Recommender
    fallback: Recommender | None = None
    profile_fallback: Recommender | None = None
    n: int = 10
    min_train_pct: int = 0

    def __post_init__(self) -> None:
        if self.n < 1:
            raise ValueError("n must be at least 1")
        if self.profile_fallback is not None and self.fallback is None:
            raise ValueError(
                "a profile_fallback needs a fallback for the users without a profile"
            )

    def tiers(self, users: DataFrame, data: Dataset) -> DataFrame:
        """Assign each distinct user the ``tier`` that determines which model serves them."""
        if self.fallback is None:
            return users.select("user_id").distinct().withColumn("tier", F.lit(WARM))
        profiles = None if self.profile_fallback is None else data.users
        return materialize(assign_user_tiers(users, data.interactions, profiles))

    def train_rows(self, data: Dataset) -> Dataset:
        """Filter ``data`` to interactions that meet the ``min_train_pct`` threshold."""
        return data.with_interactions(
            data.interactions.filter(pct_at_least(self.min_train_pct))
        )

    def fit(self, data: Dataset) -> FittedServingPolicy:
        """Fit the models. Only the primary model applies ``min_train_pct``; fallbacks and tiers use all of ``data``."""
        recommenders = {
            WARM: self.recommender,
            COLD_PROFILE: self.profile_fallback,
            COLD: self.fallback,
        }

        def fit_tier(tier: str) -> tuple[str, Model]:
            return tier, recommenders[tier].fit(
                self.train_rows(data) if tier == WARM else data
            )

        models = run_concurrently(
            data.interactions.sparkSession,
            fit_tier,
            filter(recommenders.get, recommenders),
        )
        return FittedServingPolicy(self, data, dict(models))


@dataclass(frozen=True)
class FittedServingPolicy:
    """A serving policy's fitted ``models``, keyed by tier, and their training data."""

    lineup: ServingPolicy
    data: Dataset
    models: Mapping[str, Model]

    def serve(self, users: DataFrame) -> DataFrame:
        """Return one row of recommendations per distinct user: ``user_id, tier, item_ids``."""
        tiers = self.lineup.tiers(users, self.data)

        def serve_tier(tier: str) -> DataFrame:
            recs = self.models[tier].lists(
                tiers.filter(F.col("tier") == tier), self.lineup.n
            )
            return recs.select("user_id", F.lit(tier).alias("tier"), "item_ids")

        return union_all(run_concurrently(users.sparkSession, serve_tier, self.models))
