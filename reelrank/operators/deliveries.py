"""Parse, validate and deduplicate incoming CSV lines of the watch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.formats import (
    WATCH_HEADER,
    split_watch_line,
    parse_watch_fields,
)
from reelrank.operators.cleaning import clean_interactions
from reelrank.operators.ranking import top_n

WATCH_COLUMNS = tuple(WATCH_HEADER.split(","))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` (``header``, ``accepted`` or ``rejected``) and, if accepted, its parsed fields."""
    status = F.when(F.col("watch").isNotNull(), "accepted").when(
        F.col("line") == WATCH_HEADER, "header"
    )
    tokenized = lines.withColumn("fields", split_watch_line(F.col("line")))
    parsed = tokenized.withColumn("watch", parse_watch_fields(F.col("fields")))
    return parsed.select(
        *lines.columns, status.otherwise("rejected").alias("status"), "watch.*"
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines in the watch log schema."""
    return parsed.filter(F.col("status") == "accepted").select(*WATCH_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines in their raw form."""
    return parsed.filter(F.col("status") == "rejected").drop("status", *WATCH_COLUMNS)


def get_latest_watches(interactions: DataFrame) -> DataFrame:
    """Return the latest row per (user, item), breaking ties by highest ``watched_pct``, then longest duration.

    The result is deterministic regardless of batching, input order or duplicate rows.
    """
    newest_first = [F.desc("last_watch_dt"), F.desc("watched_pct"), F.desc("total_dur")]
    return top_n(
        clean_interactions(interactions), ["user_id", "item_id"], newest_first, 1
    ).select(*WATCH_COLUMNS)
