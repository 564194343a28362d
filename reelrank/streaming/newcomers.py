"""Daily active and new user counts that stay exact when watch events arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.scratch import ScratchSpace
from reelrank.streaming.runner import StreamJob

_DAILY_COUNTS_SCHEMA = "last_watch_dt date, n_users bigint, n_new_users bigint"


class NewUserStream(StreamJob):
    """Incrementally updates the stored daily counts with the deltas from each micro-batch.

    A new (user, day) pair increments that day's active user count. If it is the user's earliest day so far, it also
    increments that day's new user count and decrements the count for their previous first day. Each user's active
    days are held in Spark's keyed state, so a batch only looks up its own users.
    """

    table = "interactions"

    def prepare(self, df: DataFrame) -> DataFrame:
        """Return all active ``days`` for each user in a batch, plus those from earlier batches as ``former``."""
        # In a streaming query this is the batch timestamp, which stays the same when the batch is replayed.
        now = F.current_timestamp()
        visits_df = df.select(
            "user_id", F.col("last_watch_dt").alias("day"), now.alias("arrived")
        )
        users_df = visits_df.groupBy("user_id").agg(
            F.collect_set(F.struct("day", "arrived")).alias("visits")
        )
        previous_days = F.filter(
            "visits", lambda visit: visit["arrived"] != F.col("now")
        )["day"].alias("former")
        return users_df.withColumn("now", now).select(
            F.col("visits.day").alias("days"), previous_days
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = self.state("daily", _DAILY_COUNTS_SCHEMA)
        day = F.col("last_watch_dt")
        is_new = ~F.array_contains("former", day)
        is_first, was_first = (
            day.eqNullSafe(F.array_min(days_col)).cast("int")
            for days_col in ("days", "former")
        )
        by_day = batch_df.withColumn(
            "last_watch_dt", F.explode(F.array_distinct("days"))
        ).groupBy(day)
        with ScratchSpace(self.spark) as scratch:
            # Spark only commits state if the batch is consumed, so materialize it even if its counts already exist.
            deltas_df = scratch.store(
                by_day.agg(F.count_if(is_new), F.sum(is_first - was_first))
            )
            totals = (F.sum(name).alias(name) for name in ("n_users", "n_new_users"))
            daily_counts.add(
                batch_id,
                daily_counts.batch(batch_id - 1)
                .union(deltas_df)
                .groupBy(day)
                .agg(*totals),
            )

    def result(self) -> DataFrame:
        return self.state("daily", _DAILY_COUNTS_SCHEMA).current()
