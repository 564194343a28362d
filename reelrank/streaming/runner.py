"""Base class for streaming jobs: a file source with an explicit schema and a restartable micro-batch loop.

Jobs store their tables as Parquet parts keyed by batch ID. Late rows must never be dropped, so no job uses a
watermark. Batches are idempotent: each depends only on the parts of earlier batches and skips any part it has
already written, so replaying it after a crash neither loses nor duplicates rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelrank.sources.schemas import SCHEMAS
from reelrank.streaming.state import COMPACTION_INTERVAL, BatchTable


class StreamJob(ABC):
    """A job that streams the Parquet files of the raw table ``table`` and writes all its output under ``folder``."""

    table: str
    merge_every = COMPACTION_INTERVAL

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, df: DataFrame) -> DataFrame:
        """Transform the input stream. If this aggregates, each micro-batch contains only the updated groups."""
        return df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the state tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(
        self,
        source: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Poll ``source`` every ``interval`` (e.g. ``"5 minutes"``). If unset, process available files and stop."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.prepare(reader.parquet(source))
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, source: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(source, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def state(
        self,
        name: str,
        schema: str,
        grows: bool = False,
        partition_by: Sequence[str] = (),
    ) -> BatchTable:
        """Return the job's state table with the given name."""
        return BatchTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            grows,
            partition_by,
            self.merge_every,
        )
