"""An append-only table of dated rows, deduplicated across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.streaming.runner import StreamJob


class DeduplicatedLog:
    """A deduplicated table with the given ``schema``, partitioned by the month of ``last_watch_dt``.

    Duplicates share the same date no matter how late they arrive, so each batch is compared only with existing
    rows for its own dates, and the other month partitions are pruned.
    """

    def __init__(self, job: StreamJob, name: str, schema: str) -> None:
        self._table = job.state(
            name, f"{schema}, month date", grows=True, partition_by=["month"]
        )

    def add(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Write and return the distinct rows of this batch that are not in any earlier batch."""
        dates = [
            date for (date,) in batch_df.select("last_watch_dt").distinct().collect()
        ]
        date_filter = F.col("month").isin(
            {date.replace(day=1) for date in dates}
        ) & F.col("last_watch_dt").isin(dates)
        existing_df = self._table.before(batch_id).filter(date_filter)
        incoming_df = batch_df.distinct()
        new_df = incoming_df.join(
            existing_df,
            [
                incoming_df[name].eqNullSafe(existing_df[name])
                for name in batch_df.columns
            ],
            "left_anti",
        )
        self._table.add(
            batch_id, new_df.withColumn("month", F.trunc("last_watch_dt", "month"))
        )
        return self._table.batch(batch_id).drop("month")

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._table.current().drop("month")
