"""Batch and streaming jobs that write preprocessed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.deliveries import WATCH_COLUMNS
from reelrank.plans.ingest import WatchHistory, ingest_lines, merge_deliveries
from reelrank.plans.preprocess import export_for_analysts, store_unused
from reelrank.queries.presets import SUBSTANTIAL_POPULAR
from reelrank.sources.scratch import create_scratch_dir
from reelrank.sources.tables import read_table
from reelrank.streaming.ingest import IngestStream
from reelrank.streaming.newcomers import NewUserStream
from reelrank.streaming.popularity import PopularityStream
from reelrank.streaming.runner import StreamJob


def preprocess_unused_items(spark: SparkSession, folder: str) -> DataFrame:
    """Write ten random unwatched items per user as negative samples for the rankers."""
    return store_unused(spark, folder, create_scratch_dir(spark))


def exploration_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the analyst versions of the three cleaned tables, and return the users table."""
    return export_for_analysts(spark, folder, create_scratch_dir(spark))["users"]


def ingest_watch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid input lines, quarantine invalid ones, and return the status of each line."""
    line_statuses = ingest_lines(
        read_table(spark, folder, "watch_lines"), create_scratch_dir(spark)
    )
    return line_statuses.select("line_id", "status", *WATCH_COLUMNS)


def upsert_watch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest watch per user-item pair into a table, then upsert the daily batches."""
    history = WatchHistory(spark, create_scratch_dir(spark))
    history.load(read_table(spark, folder, "interactions"))
    merge_deliveries(history, read_table(spark, folder, "watch_lines"))
    return history.read()


def _process_available(job: StreamJob, folder: str) -> DataFrame:
    # A streaming file source needs a directory or a glob; using a glob also supports single-file tables.
    return job.catch_up(f"{folder}/{{{job.table}.parquet}}")


def stream_popular_items(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the interactions and return the popularity list for cold-start users."""
    return _process_available(
        PopularityStream(spark, create_scratch_dir(spark), SUBSTANTIAL_POPULAR), folder
    )


def stream_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the interactions and return daily counts of active and new users."""
    return _process_available(NewUserStream(spark, create_scratch_dir(spark)), folder)


def stream_ingest_watch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the input lines and return the deduplicated table of valid watches."""
    return _process_available(IngestStream(spark, create_scratch_dir(spark)), folder)
