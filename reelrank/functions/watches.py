"""Column expressions for the watch log.

A null ``watched_pct`` is always treated as 0, so raw and cleaned logs give the same results. The
predicates avoid ``coalesce`` because it would prevent predicate pushdown to the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def watched_pct() -> Column:
    """Return the percentage of the title that was watched, from 0 to 100."""
    return F.coalesce("watched_pct", F.lit(0))


def pct_at_least(min_pct: int) -> Column:
    """Match rows whose watched percentage is at least ``min_pct``."""
    return F.col("watched_pct") >= min_pct if min_pct > 0 else F.lit(True)


def pct_at_most(max_pct: int) -> Column:
    """Match rows whose watched percentage is at most ``max_pct``."""
    return (F.col("watched_pct") <= max_pct) | (
        F.col("watched_pct").isNull() & F.lit(max_pct >= 0)
    )


def meets_watch_thresholds(min_pct: int = 0, min_dur: int | None = None) -> Column:
    """Match rows that meet both thresholds. Setting ``min_dur``, even to 0, excludes rows with a null duration."""
    meets_min_duration = (
        F.lit(True) if min_dur is None else F.col("total_dur") >= min_dur
    )
    return pct_at_least(min_pct) & meets_min_duration


def abandoned_or_finished(abandoned_pct: int, finished_pct: int) -> Column:
    """Match titles the user abandoned or finished. Titles between the two thresholds are still worth recommending."""
    return pct_at_most(abandoned_pct) | pct_at_least(finished_pct)


def latest_watch_date(watch_log: DataFrame) -> Column:
    """Return the latest date in ``watch_log`` as a scalar subquery."""
    return watch_log.agg(F.max("last_watch_dt")).scalar()


def within_days(days: int, end_date: Column | dt.date | None) -> Column:
    """Match rows in the ``days`` calendar days ending on ``end_date``, as well as any later rows."""
    return F.col("last_watch_dt") > F.date_sub(F.lit(end_date), days)
