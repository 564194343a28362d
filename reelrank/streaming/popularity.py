"""Popularity ranking, updated incrementally as watch events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.watches import latest_watch_date, within_days
from reelrank.models.popular import Popular, PopularModel
from reelrank.streaming.runner import StreamJob

_COUNTS_SCHEMA = "last_watch_dt date, item_id bigint, score bigint"
_RANKING_SCHEMA = "rank int, item_id bigint, score bigint"


class PopularityStream(StreamJob):
    """After each micro-batch, publishes the ranking that ``model`` would produce on all rows seen so far.

    The state holds a count per day and item within the sliding window. The window only moves forward, so expired
    days can be safely evicted, which bounds the state size by window length times catalogue size.
    """

    table = "interactions"

    def __init__(
        self, spark: SparkSession, folder: str, model: Popular = Popular(), n: int = 10
    ) -> None:
        if type(model) is not Popular or model.exclude_seen:
            raise ValueError(
                "the stream publishes one list for everybody, without segments or exclusions"
            )
        super().__init__(spark, folder)
        self.model = model
        self.n = n

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        window_counts = self.state("window", _COUNTS_SCHEMA)
        new_df = batch_df.filter(self.model.qualifies()).select(
            "last_watch_dt", "item_id", F.lit(1).alias("score")
        )
        combined_df = new_df.unionByName(window_counts.batch(batch_id - 1))
        recent_df = combined_df.filter(
            within_days(self.model.days, latest_watch_date(combined_df))
        )
        window_counts.add(
            batch_id,
            recent_df.groupBy("last_watch_dt", "item_id").agg(
                F.sum("score").alias("score")
            ),
        )
        scores_df = (
            window_counts.batch(batch_id)
            .groupBy("item_id")
            .agg(F.sum("score").alias("score"))
        )
        self.state("list", _RANKING_SCHEMA).add(
            batch_id, PopularModel(scores_df).top(self.n)
        )

    def result(self) -> DataFrame:
        return self.state("list", _RANKING_SCHEMA).current()
