"""Streaming ingestion of raw CSV lines into the interactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.operators.deliveries import accepted_rows, parse_lines, rejected_lines
from reelrank.sources.schemas import SCHEMAS
from reelrank.streaming.distinct import DeduplicatedLog
from reelrank.streaming.runner import StreamJob
from reelrank.streaming.state import BatchTable


class IngestStream(StreamJob):
    """Deduplicates and appends each batch's valid rows, and quarantines invalid lines."""

    table = "watch_lines"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(batch_df).persist()
        try:
            self._watches().add(batch_id, accepted_rows(parsed_df))
            self._rejected().add(batch_id, rejected_lines(parsed_df))
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        return self._watches().read()

    def quarantine(self) -> DataFrame:
        """Return all lines rejected so far, in their raw form."""
        return self._rejected().current()

    def _watches(self) -> DeduplicatedLog:
        return DeduplicatedLog(self, "interactions", SCHEMAS["interactions"])

    def _rejected(self) -> BatchTable:
        return self.state("quarantine", SCHEMAS[self.table], grows=True)
