"""Batch ingestion jobs for raw watch log lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.deliveries import (
    accepted_rows,
    get_latest_watches,
    parse_lines,
    rejected_lines,
)
from reelrank.sources.parts import PartFolder
from reelrank.sources.schemas import SCHEMAS
from reelrank.sources.scratch import materialize


def _content_fingerprint(*columns: str) -> Column:
    """Build an aggregate that identifies a batch by an order-independent hash of its rows."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))
    return F.md5(F.concat_ws(":", F.count("*"), hash_sum))


def ingest_lines(lines: DataFrame, output_folder: str) -> DataFrame:
    """Append valid lines to ``interactions`` and rejected lines to ``quarantine``; return each line's parse result.

    Ingestion is idempotent: replaying an identical batch, for example after a failure, adds no duplicates.
    """
    fingerprint = lines.agg(_content_fingerprint(*lines.columns)).first()[0]
    line_if_rejected = F.when(F.col("status") == "rejected", F.col("line"))
    parsed = materialize(parse_lines(lines).withColumn("line", line_if_rejected))
    for table, df in {
        "interactions": accepted_rows(parsed),
        "quarantine": rejected_lines(parsed),
    }.items():
        PartFolder(lines.sparkSession, f"{output_folder}/{table}").append(
            df, fingerprint
        )
    return parsed.drop("line")


class WatchHistory:
    """A merge-on-read table of the latest watch per (user, item), updated by batch upserts.

    Rewriting the table for every batch would cause heavy write amplification. Instead, a merge writes only the
    batch's latest watches, which ``read`` applies to the base: new pairs are added and older rows are superseded.
    Once ``compact_every`` batches are pending, they are compacted into a new base. Each step is a single atomic
    write, so an interrupted job is safe to rerun.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = 7
    ) -> None:
        # Each base snapshot takes the number of the last batch compacted into it.
        self._bases = PartFolder(spark, f"{folder}/base")
        self._batches = PartFolder(spark, f"{folder}/batches")
        self._compact_every = compact_every

    def load(self, interactions: DataFrame) -> None:
        """Write the initial base snapshot from the watch log, unless it already exists."""
        self._bases.add(0, get_latest_watches(interactions))

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Upsert a batch of watches, unless ``batch_id`` was already merged. Batches may arrive in any order."""
        if not self._batches.has_tag(batch_id):
            self._batches.add(
                max(self._batches.numbers(), default=0) + 1,
                get_latest_watches(batch),
                tag=batch_id,
            )
        if len(self._waiting()) >= self._compact_every:
            self.compact()

    def compact(self) -> None:
        """Compact the pending batches into a new base snapshot."""
        if pending := self._waiting():
            self._bases.add(pending[-1], self.read())

    def read(self) -> DataFrame:
        """Return the current table, one row per (user, item). Only keys in pending batches are deduplicated again."""
        base = self._bases.read(self._bases.numbers()[-1:], SCHEMAS["interactions"])
        if not (pending := self._waiting()):
            return base
        updates = self._batches.read(pending, SCHEMAS["interactions"])
        join_keys = ["user_id", "item_id"]
        candidates = base.join(updates, join_keys, "left_semi").unionByName(updates)
        return base.join(updates, join_keys, "left_anti").unionByName(
            get_latest_watches(candidates)
        )

    def _waiting(self) -> list[int]:
        last_compacted = max(self._bases.numbers(), default=0)
        return [number for number in self._batches.numbers() if number > last_compacted]


def merge_deliveries(history: WatchHistory, lines: DataFrame) -> None:
    """Upsert the valid lines into the history, one batch per ``received_at`` date.

    A previously merged date is skipped unless its lines have changed.
    """
    received_at = F.col("received_at")
    for day, fingerprint in sorted(
        lines.groupBy(F.to_date(received_at))
        .agg(_content_fingerprint("line"))
        .collect()
    ):
        start, end = (
            F.lit(str(bound)).cast("timestamp_ntz")
            for bound in (day, day + dt.timedelta(1))
        )
        batch = lines.filter((received_at >= start) & (received_at < end))
        history.merge(accepted_rows(parse_lines(batch)), f"{day}.{fingerprint}")
