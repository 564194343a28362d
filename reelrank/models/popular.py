"""Recommenders based on recent popularity, overall or per user segment. An item's score is its interaction count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.watches import (
    latest_watch_date,
    meets_watch_thresholds,
    within_days,
)
from reelrank.models.base import ListGenerator, Model, Recommender
from reelrank.operators.cleaning import USER_FILL_VALUES
from reelrank.operators.features import UNKNOWN
from reelrank.operators.indexing import find_free_slots
from reelrank.operators.joins import (
    salted_join,
    apply_join_hint,
    repartition_for_compute,
)
from reelrank.operators.ranking import (
    RANKED_COLUMNS,
    order_by_score_desc,
    fill_missing_lists,
    list_columns,
    to_ranked,
    top_n,
)
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import Dataset


def global_segment_key() -> Column:
    """Return the overall ranking's segment key, an empty array. Real segment keys have one value per profile column."""
    return F.array().cast("array<string>")


@dataclass(frozen=True)
class PopularModel(Model):
    """A single ranking for all users, based on ``scores`` (``item_id``, ``score``)."""

    scores: DataFrame

    def top(self, n: int) -> DataFrame:
        """Return the ``n`` most popular items: ``rank, item_id, score``."""
        return top_n(self.scores, [], order_by_score_desc(), n).select(
            "rank", "item_id", "score"
        )

    def shared_list(self, n: int) -> Column:
        """Return the top ``n`` as a scalar subquery: a struct of ``item_ids`` and ``scores`` usable without a join."""
        return self.top(n).agg(F.struct(*list_columns())).scalar()

    def lists(self, users: DataFrame, n: int) -> DataFrame:
        return users.select("user_id", self.shared_list(n).alias("list")).select(
            "user_id", "list.*"
        )

    def lister(self, output_col: str, n: int, max_users: int) -> ListGenerator:
        return ListGenerator(
            share=lambda df: df.withColumn(output_col, self.shared_list(n))
        )

    def recommend(self, users: DataFrame, n: int) -> DataFrame:
        return to_ranked(self.lists(repartition_for_compute(users, "user_id"), n))

    def rankings(self, users: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
        """Return the ``segment`` assigned to each user, and the item scores for each segment."""
        return users.select(
            "user_id", global_segment_key().alias("segment")
        ), self.scores.withColumn("segment", global_segment_key())


@dataclass(frozen=True)
class SegmentModel(Model):
    """One ranking per ``segment`` (an array of profile values), with an optional overall ranking as a fallback."""

    scores: DataFrame
    profiles: DataFrame
    segment: Column
    overall: PopularModel | None

    def top(self, n: int) -> DataFrame:
        """Return each segment's ``n`` most popular items: ``segment, rank, item_id, score``."""
        return top_n(self.scores, ["segment"], order_by_score_desc(), n).select(
            "segment", "rank", "item_id", "score"
        )

    def _stored_lists(self, n: int) -> DataFrame:
        # Every segment is a hot key. Materializing the lists lets Spark broadcast them or split the skewed join.
        return materialize(
            self.top(n).groupBy("segment").agg(F.struct(*list_columns()).alias("list"))
        )

    def _own_or_overall(self, n: int) -> Column:
        return (
            F.col("list")
            if self.overall is None
            else F.coalesce("list", self.overall.shared_list(n))
        )

    def lists(self, users: DataFrame, n: int) -> DataFrame:
        user_lists = self._segments(users).join(
            self._stored_lists(n), "segment", "left"
        )
        return fill_missing_lists(
            user_lists.withColumn("list", self._own_or_overall(n)).select(
                "user_id", "list.*"
            )
        )

    def lister(self, output_col: str, n: int, max_users: int) -> ListGenerator:
        segment_lists = self._stored_lists(n).withColumnRenamed("segment", output_col)
        resolved_list = self._own_or_overall(n)
        list_or_empty = F.struct(
            *(
                F.coalesce(resolved_list[field], F.array()).alias(field)
                for field in ("item_ids", "scores")
            )
        )

        def add_segment(df: DataFrame) -> DataFrame:
            return df.join(self.profiles, "user_id", "left").select(
                *df.columns, self.segment.alias(output_col)
            )

        def join_segment_lists(df: DataFrame) -> DataFrame:
            return (
                df.join(segment_lists, output_col, "left")
                .withColumn(output_col, list_or_empty)
                .select(df.columns)
            )

        return ListGenerator(describe=add_segment, share=join_segment_lists)

    def recommend(self, users: DataFrame, n: int) -> DataFrame:
        return to_ranked(self.lists(repartition_for_compute(users, "user_id"), n))

    def rankings(self, users: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
        """Like ``PopularModel.rankings``. Segments with fewer than ``n`` items fall back to the overall ranking, if any."""
        if self.overall is None:
            return self._segments(users), self.scores
        with_item_counts = self._segments(users).join(
            materialize(self.scores.groupBy("segment").count()), "segment", "left"
        )
        assigned_segment = F.when(F.col("count") >= n, F.col("segment")).otherwise(
            global_segment_key()
        )
        overall_scores = self.overall.scores.withColumn("segment", global_segment_key())
        return with_item_counts.select(
            "user_id", assigned_segment.alias("segment")
        ), self.scores.unionByName(overall_scores)

    def _segments(self, users: DataFrame) -> DataFrame:
        with_profiles = users.select("user_id").join(self.profiles, "user_id", "left")
        return with_profiles.select("user_id", self.segment.alias("segment"))


@dataclass(frozen=True)
class UnseenModel(Model):
    """A popularity ranking that excludes the items in each user's ``history``.

    Watched rank positions are skipped with index arithmetic, so the cost scales with the history and output
    sizes, and a user who has seen the top thousand items still gets a full list.
    """

    popularity: PopularModel | SegmentModel
    history: DataFrame

    def recommend(self, users: DataFrame, n: int) -> DataFrame:
        user_segments, scores = self.popularity.rankings(users, n)
        user_segments = materialize(user_segments)
        # With one row per item, each window partition is bounded by the catalogue size, regardless of log size.
        rank_index = (
            F.row_number().over(
                Window.partitionBy("segment").orderBy(*order_by_score_desc())
            )
            - 1
        )
        ranking = materialize(scores.withColumn("slot", rank_index.cast("bigint")))
        user_history = salted_join(
            self.history.select("user_id", "item_id"),
            user_segments,
            ["user_id"],
            "inner",
        )
        watched_slots = user_history.join(ranking, ["segment", "item_id"])
        free_slots = find_free_slots(
            user_segments, watched_slots, lambda _: F.sequence(F.lit(0), F.lit(n - 1))
        )
        recommendations = free_slots.join(ranking, ["segment", "slot"])
        return recommendations.withColumn("rank", F.col("position") + 1).select(
            *RANKED_COLUMNS
        )


@dataclass(frozen=True)
class Popular(Recommender):
    """Recommends the most watched items in the last ``days`` days of the interactions that meet both thresholds.

    Rows with a null duration are counted only if ``min_dur`` is None.
    """

    days: int = 10
    min_pct: float = 0
    min_dur: float | None = 0
    exclude_seen: bool = False

    def qualifies(self) -> Column:
        """Return the predicate for interactions that count towards popularity."""
        return meets_watch_thresholds(self.min_pct, self.min_dur)

    def fit(self, data: Dataset) -> Model:
        model = self._popularity(data.interactions.filter(self.qualifies()), data)
        return UnseenModel(model, data.interactions) if self.exclude_seen else model

    def _popularity(
        self, interactions: DataFrame, data: Dataset
    ) -> PopularModel | SegmentModel:
        recent = interactions.filter(
            within_days(self.days, latest_watch_date(interactions))
        )
        return PopularModel(recent.groupBy("item_id").agg(F.count("*").alias("score")))


@dataclass(frozen=True)
class SegmentPopular(Popular):
    """Popularity among users grouped by the profile columns in ``segment``.

    Each segment's window ends on its own latest date, or on the overall latest date if ``shared_window`` is set.
    Users whose segment has no interactions get the overall list if ``fall_back`` is set. Null profile values form
    their own segments, labelled with ``missing`` if given, or else with the fill values used during cleaning.
    """

    segment: tuple[str, ...] = ("age", "sex")
    shared_window: bool = False
    fall_back: bool = True
    missing: str | None = None

    def profiles(self, data: Dataset) -> DataFrame:
        """Select ``user_id`` and the segment columns from the users table."""
        if data.users is None or not self.segment:
            raise ValueError(
                "segment popularity needs a users table and at least one of its columns"
            )
        return data.users.select("user_id", *self.segment)

    def segment_key(self) -> Column:
        """Build the segment key from the columns returned by ``profiles``."""
        return F.array(*map(self._label, self.segment))

    def _popularity(self, interactions: DataFrame, data: Dataset) -> SegmentModel:
        profiles = apply_join_hint(self.profiles(data))
        segment = self.segment_key()

        if self.shared_window:
            segment_end_dates = None
            earliest_end = latest_end = interactions.agg(
                F.max("last_watch_dt")
            ).first()[0]
        else:
            # Derive end dates from one row per user, so only recent interactions need to be joined to the profiles.
            user_last_dates = interactions.groupBy("user_id").agg(
                F.max("last_watch_dt").alias("last_day")
            )
            by_segment = user_last_dates.join(profiles, "user_id", "left").groupBy(
                segment.alias("segment")
            )
            segment_end_dates = materialize(
                by_segment.agg(F.max("last_day").alias("last_day"))
            )
            earliest_end, latest_end = segment_end_dates.agg(
                F.min("last_day"), F.max("last_day")
            ).first()

        recent = interactions.filter(within_days(self.days, earliest_end)).select(
            "user_id", "item_id", "last_watch_dt"
        )
        segmented = salted_join(recent, profiles, ["user_id"]).withColumn(
            "segment", segment
        )
        if segment_end_dates is not None:
            segmented = segmented.join(segment_end_dates, "segment").filter(
                within_days(self.days, F.col("last_day"))
            )
        # No segment's window starts later than the overall window, so one aggregation serves both rankings.
        overall_count = F.count_if(within_days(self.days, latest_end)).alias("overall")
        counts = materialize(
            segmented.groupBy("segment", "item_id").agg(
                F.count("*").alias("score"), overall_count
            )
        )
        overall_scores = (
            counts.filter(F.col("overall") > 0)
            .groupBy("item_id")
            .agg(F.sum("overall").alias("score"))
        )
        fallback = PopularModel(overall_scores) if self.fall_back else None
        return SegmentModel(counts.drop("overall"), profiles, segment, fallback)

    def _label(self, column: str) -> Column:
        fill_value = self.missing or str(USER_FILL_VALUES.get(column, UNKNOWN))
        return F.coalesce(F.col(column).cast("string"), F.lit(fill_value))
