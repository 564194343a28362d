"""Base classes for recommenders. As in ``pyspark.ml``, the estimator and the fitted model are separate objects."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelrank.operators.ranking import to_lists
from reelrank.sources.tables import Dataset


@dataclass(frozen=True)
class ListGenerator:
    """Adds a struct column of ``item_ids`` and ``scores`` to a DataFrame of distinct users, in up to three steps.

    Every step preserves the other columns. ``describe`` joins the few user attributes the model needs, ``score``
    computes personalized lists, and ``share`` adds shared lists without repartitioning the rows. Running each step for
    all models before starting the next means that shuffles happen while the rows are still narrow.
    """

    describe: Callable[[DataFrame], DataFrame] | None = None
    score: Callable[[DataFrame], DataFrame] | None = None
    share: Callable[[DataFrame], DataFrame] | None = None

    def attach(self, df: DataFrame) -> DataFrame:
        """Apply all configured steps to ``df`` in order."""
        for step in filter(None, (self.describe, self.score, self.share)):
            df = step(df)
        return df


class Model(ABC):
    """A fitted recommender. ``users`` is always a DataFrame with unique ``user_id`` values."""

    @abstractmethod
    def recommend(self, users: DataFrame, n: int) -> DataFrame:
        """Return up to ``n`` distinct items per user as ranked rows: ``user_id, rank, item_id, score``."""

    def lists(self, users: DataFrame, n: int) -> DataFrame:
        """The same as one row per user: ``user_id, item_ids, scores``, empty where there is nothing."""
        return to_lists(self.recommend(users, n), users)

    def lister(self, output_col: str, n: int, max_users: int) -> ListGenerator | None:
        """Return a generator that adds ``lists`` as ``output_col`` for up to ``max_users`` users.

        Returns None if the model's lists have to be computed separately and joined.
        """
        return None


class Recommender(ABC):
    """An estimator holding hyperparameters. Subclasses are frozen dataclasses, so a search can vary any field."""

    @abstractmethod
    def fit(self, data: Dataset) -> Model:
        """Fit a model on all of ``data.interactions``."""
