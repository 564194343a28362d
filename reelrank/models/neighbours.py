"""Item-based collaborative filtering: recommend the items most similar to those a user watched recently."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.watches import latest_watch_date, within_days
from reelrank.models.base import Model, Recommender
from reelrank.operators.ranking import (
    RANKED_COLUMNS,
    STABLE_DECIMALS,
    order_by_score_desc,
    top_n,
)
from reelrank.operators.similarity import find_nearest_items, count_watches
from reelrank.session import get_task_count
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import Dataset

VOTES_PER_TASK = 5_000_000
# Broadcast the neighbour lists if they hold at most this many entries in total (32 MB).
MAX_BROADCAST_VOTES = 1_000_000


@dataclass(frozen=True)
class NeighbourModel(Model):
    """Each item's nearest ``neighbours``, and the (user, item) watch counts they were computed from."""

    neighbours: DataFrame
    watched: DataFrame

    def recommend(self, users: DataFrame, n: int) -> DataFrame:
        """Score the neighbours of each user's watches by summed similarity, excluding items already watched.

        Watches are partitioned by user before being exploded into votes, so aggregation and top-n need no extra shuffle.
        """
        vote = F.struct(F.col("neighbour_id").alias("item_id"), "similarity")
        neighbour_lists = materialize(
            self.neighbours.groupBy("item_id").agg(F.collect_list(vote).alias("votes"))
        )
        n_votes, max_neighbours = neighbour_lists.agg(
            F.sum(F.size("votes")), F.max(F.size("votes"))
        ).first()
        n_partitions = get_task_count(
            users.sparkSession,
            self.watched.count() * (max_neighbours or 0),
            VOTES_PER_TASK,
        )
        watched, target_users = (
            df.repartition(n_partitions, "user_id")
            for df in (self.watched, users.select("user_id"))
        )
        history = watched.join(target_users.hint("shuffle_hash"), "user_id", "semi")
        if (n_votes or 0) <= MAX_BROADCAST_VOTES:
            history = history.join(F.broadcast(neighbour_lists), "item_id", "left")
        else:
            history = history.join(neighbour_lists, "item_id", "left").repartition(
                n_partitions, "user_id"
            )

        # A vote with a null similarity flags the watched item itself as seen.
        seen_marker = F.struct(
            "item_id", F.lit(None).cast("double").alias("similarity")
        )
        votes = history.select(
            "user_id",
            "n_rows",
            F.inline(F.concat(F.array(seen_marker), F.coalesce("votes", F.array()))),
        )
        scores = votes.groupBy("user_id", "item_id").agg(
            F.sum(F.col("n_rows") * F.col("similarity")).alias("score"),
            F.bool_or(F.isnull("similarity")).alias("seen"),
        )
        unseen = scores.filter("NOT seen")
        return top_n(
            unseen,
            ["user_id"],
            order_by_score_desc(F.round("score", STABLE_DECIMALS)),
            n,
        ).select(*RANKED_COLUMNS)


@dataclass(frozen=True)
class ItemNeighbours(Recommender):
    """Finds ``k`` TF-IDF nearest neighbours per item from interactions at most ``days_back`` days before the latest.

    A positive ``tolerance`` allows each similarity to be underestimated by up to that much, saving work on heavy users.
    """

    k: int = 10
    days_back: int = 60
    tolerance: float = 0.0

    def fit(self, data: Dataset) -> NeighbourModel:
        interactions = data.interactions
        recent = interactions.filter(
            within_days(self.days_back + 1, latest_watch_date(interactions))
        )
        watch_counts = materialize(count_watches(recent))
        return NeighbourModel(
            find_nearest_items(watch_counts, self.k, self.tolerance), watch_counts
        )
