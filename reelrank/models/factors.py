"""Latent factor models: user and item vectors learned from the watch log and optional side features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.watches import (
    abandoned_or_finished,
    pct_at_least,
    pct_at_most,
    watched_pct,
)
from reelrank.models.base import ListGenerator, Model, Recommender
from reelrank.operators.factorization import (
    MAX_ITERATIONS,
    TOLERANCE,
    LazyRowFactors,
    factorize,
)
from reelrank.operators.features import LIST_COLUMNS, build_feature_lists
from reelrank.operators.joins import apply_join_hint
from reelrank.operators.ranking import to_ranked, union_all
from reelrank.operators.scoring import score_top_items
from reelrank.sources.scratch import ScratchSpace
from reelrank.sources.tables import Dataset

_EXCLUSION_MODES = ("nothing", "learned", "closed")


@dataclass(frozen=True)
class FactorModel(Model):
    """Factor tables for users, items and any side-feature values, plus the user-item pairs to exclude (``barred``).

    If ``recipes`` is set, user vectors are computed lazily inside the scoring tasks.
    """

    user_factors: DataFrame
    item_factors: DataFrame
    feature_factors: DataFrame | None
    width: int
    barred: DataFrame | None = None
    _: KW_ONLY
    recipes: LazyRowFactors | None = None

    def lists(self, users: DataFrame, n: int) -> DataFrame:
        """Return each user's top ``n`` items. Cold-start users have a zero vector, so they get the highest-bias items."""
        return self._lists(users.select("user_id"), n, users.count())

    def lister(self, output_col: str, n: int, max_users: int) -> ListGenerator:
        def score(df: DataFrame) -> DataFrame:
            lists = self._lists(
                df.select("user_id", F.struct("*").alias("row")), n, max_users, ["row"]
            )
            return lists.select(
                "row.*", F.struct("item_ids", "scores").alias(output_col)
            )

        return ListGenerator(score=score)

    def _lists(
        self,
        users: DataFrame,
        n: int,
        max_users: int,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        options = {"most_users": max_users, "kept": passthrough_cols}
        if self.recipes:
            joined = users.join(
                apply_join_hint(self.recipes.table), "user_id", "left"
            ).withColumn("bias", F.lit(0.0))
            return score_top_items(
                joined,
                self.item_factors,
                n,
                self.barred,
                factors_of=self.recipes.factors,
                **options,
            )
        zero_vector = F.array_repeat(F.lit(0).cast("float"), self.width)
        joined = users.join(apply_join_hint(self.user_factors), "user_id", "left")
        vectors = joined.fillna({"bias": 0.0}).withColumn(
            "factors", F.coalesce("factors", zero_vector)
        )
        return score_top_items(vectors, self.item_factors, n, self.barred, **options)

    def recommend(self, users: DataFrame, n: int) -> DataFrame:
        return to_ranked(self.lists(users, n))


@dataclass(frozen=True)
class FactorRecommender(Recommender):
    """Learns ``factors`` latent factors per user and item from interactions watched ``pct_low`` to ``pct_high`` percent.

    Users and items with no interactions in that range stay in the model, but no preferences are learned for them.

    ``exclude`` selects the pairs to omit from recommendations: ``"nothing"``, the training pairs (``"learned"``), or
    those watched at most ``abandoned_pct`` or at least ``finished_pct`` percent (``"closed"``).
    """

    factors: int = 10
    pct_low: int = 0
    pct_high: int = 100
    _: KW_ONLY
    exclude: str = "nothing"
    abandoned_pct: int = 5
    finished_pct: int = 95
    seed: int = 0

    def __post_init__(self) -> None:
        if self.exclude not in _EXCLUSION_MODES:
            raise ValueError(f"exclude must be one of {_EXCLUSION_MODES}")

    def _learned(self) -> Column:
        return pct_at_least(self.pct_low) & pct_at_most(self.pct_high)

    def _weight(self, row_weight: Column) -> Column:
        return F.when(self._learned(), row_weight).otherwise(0)

    def _watches(self, interactions: DataFrame, row_weight: Column) -> DataFrame:
        """Return every (``user_id``, ``item_id``) with the total ``weight`` of its training rows, or 0 if it has none."""
        weight = F.sum(self._weight(row_weight)).cast("double")
        return interactions.groupBy("user_id", "item_id").agg(weight.alias("weight"))

    def _barred(self, interactions: DataFrame) -> DataFrame | None:
        predicates = {
            "learned": self._learned(),
            "closed": abandoned_or_finished(self.abandoned_pct, self.finished_pct),
        }
        return (
            interactions.filter(predicates[self.exclude])
            if self.exclude in predicates
            else None
        )


@dataclass(frozen=True)
class Factors(FactorRecommender):
    """Regularized truncated SVD of the user-item watch matrix, the fastest factor model to fit.

    If ``weighted``, rows are weighted by the fraction watched; otherwise all rows have equal weight. Fitting stops
    when the relative change in fit between iterations falls below ``tolerance``.

    Each value of ``user_features`` and ``item_features`` is factorized jointly with the ids, as a pseudo-item
    watched by its users or a pseudo-user who watches its items (Singh and Gordon, "Collective Matrix
    Factorization", 2008). It gets its own vector and pulls their vectors towards it, with ``feature_share`` of the
    weight of their own watches. To use features at scoring time, see ``RankingFactors``.
    """

    weighted: bool = False
    user_features: tuple[str, ...] = ()
    item_features: tuple[str, ...] = ()
    list_columns: tuple[str, ...] = LIST_COLUMNS
    feature_share: float = 0.2
    tolerance: float = TOLERANCE
    max_passes: int = MAX_ITERATIONS

    def fit(self, data: Dataset) -> FactorModel:
        interactions = data.interactions
        with ScratchSpace(interactions.sparkSession) as workspace:
            watches = workspace.store(
                self._watches(
                    interactions, watched_pct() / 100 if self.weighted else F.lit(1)
                )
            )
            entries = self._cells(watches, data, workspace)
            result = factorize(
                entries, self.factors, self.tolerance, self.max_passes, self.seed
            )

        row_factors = result.rows.select("row.*", "factors")
        column_factors = result.columns.select("column.*", "bias", "factors")
        is_id = F.col("feature").isNull()
        feature_factors = union_all(
            factors_df.filter(~is_id).select(
                F.lit(entity).alias("entity"), "feature", "factors"
            )
            for entity, factors_df in (("user", column_factors), ("item", row_factors))
        )
        if lazy_factors := result.recipes:
            lazy_factors = replace(
                lazy_factors,
                table=lazy_factors.table.select("row.*", "*")
                .filter(is_id)
                .drop("row", "feature"),
            )
        return FactorModel(
            user_factors=row_factors.filter(is_id).select(
                "user_id", F.lit(0).cast("float").alias("bias"), "factors"
            ),
            item_factors=column_factors.filter(is_id).select(
                "item_id", "bias", "factors"
            ),
            feature_factors=feature_factors,
            width=self.factors,
            barred=self._barred(interactions),
            recipes=lazy_factors,
        )

    def _cells(
        self, watches: DataFrame, data: Dataset, workspace: ScratchSpace
    ) -> DataFrame:
        """Build the matrix to factorize: rows are users and item features, columns are items and user features."""
        null_feature = F.lit(None).cast("string")
        entries = watches.withColumns(
            {"user_feature": null_feature, "item_feature": null_feature}
        )
        feature_sources = [
            ("user", data.users, self.user_features),
            ("item", data.items, self.item_features),
        ]
        for entity, table, feature_cols in feature_sources:
            if feature_cols:
                feature_entries = workspace.store(
                    self._feature_cells(watches, entity, table, feature_cols)
                )
                entries = entries.unionByName(feature_entries, allowMissingColumns=True)

        def build_key(id_column: str, feature_column: str) -> Column:
            return F.struct(id_column, F.col(feature_column).alias("feature"))

        return entries.select(
            build_key("user_id", "item_feature").alias("row"),
            build_key("item_id", "user_feature").alias("column"),
            "weight",
        )

    def _feature_cells(
        self,
        watches: DataFrame,
        entity: str,
        table: DataFrame | None,
        feature_cols: tuple[str, ...],
    ) -> DataFrame:
        if table is None:
            raise ValueError(f"{entity}_features need the {entity}s table")
        id_column = f"{entity}_id"
        feature_lists = build_feature_lists(
            table, id_column, feature_cols, self.list_columns
        )
        totals = watches.groupBy(id_column).agg(F.sum("weight").alias("total"))
        with_features = totals.join(
            feature_lists.withColumn("features", F.array_distinct("features")),
            id_column,
        )
        weight = F.try_divide(
            self.feature_share * (F.col("total") + 1), F.size("features")
        )
        return with_features.select(
            id_column,
            weight.alias("weight"),
            F.explode("features").alias(f"{entity}_feature"),
        )
