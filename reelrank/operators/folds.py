"""Time-based validation folds: each fold tests on one period and trains on all earlier data."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count, islice, pairwise, takewhile
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import salted_join
from reelrank.sources.literal import create_local_table
from reelrank.sources.scratch import materialize

# For each calendar step, checks whether a date is a fold boundary.
_BOUNDARY_PREDICATES = {
    "week": lambda day: day.weekday() == calendar.SUNDAY,
    "month": lambda day: day.day == 1,
}
# Convert each time type to whole epoch seconds, independently of the session time zone.
_EPOCH_SECONDS_CONVERTERS = {
    "date": lambda col: F.unix_date(col).cast("bigint") * 86_400,
    "timestamp": F.unix_seconds,
    "timestamp_ntz": lambda col: (col - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    ),
}
_COUNT_COLUMNS = (
    "n_train",
    "n_new_users",
    "n_new_user_rows",
    "n_new_items",
    "n_new_item_rows",
    "n_known_pairs",
    "n_test",
)

DateSpan = tuple[dt.date, dt.date]


def get_date_span(log: DataFrame) -> DateSpan | None:
    """Return the earliest and latest dates in the log, or None if it is empty."""
    min_date, max_date = log.agg(F.min("last_watch_dt"), F.max("last_watch_dt")).first()
    return (min_date, max_date) if min_date else None


def _format_boundary(edge: dt.date) -> str:
    """Format a boundary as an ISO string that casts to any time type. Datetimes are converted to UTC."""
    return (
        edge.astimezone(dt.UTC) if isinstance(edge, dt.datetime) else edge
    ).isoformat()


@dataclass(frozen=True)
class FoldFilters:
    """Filters, in order of precedence, that drop test rows a model couldn't learn to recommend from the train set."""

    new_users: bool = True
    new_items: bool = True
    seen_pairs: bool = True


@dataclass(frozen=True)
class Folds:
    """A log split on its ``time`` column into consecutive half-open test periods, ``[start, end)``.

    Boundaries are dates or timezone-aware datetimes. All folds are computed in one query plan: a user, item or pair
    is known to a fold if and only if it was first seen before the fold's start, so one table of first-seen times
    serves any number of folds. Rows are assigned to folds by a range join with the periods table.
    """

    log: DataFrame
    periods: tuple[DateSpan, ...]
    train_from: dt.date | None = None
    filters: FoldFilters = FoldFilters()
    time: str = "last_watch_dt"

    @property
    def starts(self) -> list[dt.date]:
        """The start of each fold's test period, which also identifies the fold."""
        return [start for start, _ in self.periods]

    def moment(self, edge: dt.date) -> Column:
        """Return a boundary as a literal of the log's time type, matching the ``fold_start`` column."""
        return F.lit(_format_boundary(edge)).cast(self._time_type)

    def train(self, start: dt.date) -> DataFrame:
        """Return the train rows of the fold that begins at ``start``."""
        df = self.log.filter(F.col(self.time) < self.moment(start))
        return (
            df
            if self.train_from is None
            else df.filter(F.col(self.time) >= self.moment(self.train_from))
        )

    def test(self, start: dt.date) -> DataFrame:
        """Return the ``test_pairs`` of the fold that begins at ``start``."""
        return self.test_pairs().filter(F.col("fold_start") == self.moment(start))

    def test_pairs(self) -> DataFrame:
        """Return the distinct (``fold_start``, ``user_id``, ``item_id``) rows that pass the filters."""
        return self._judged_pairs.filter(F.col("fate") == "kept").select(
            "fold_start", "user_id", "item_id"
        )

    def test_rows(self) -> DataFrame:
        """Return the log's test rows that pass the filters, with their ``fold_start``."""
        df = salted_join(
            self._period_rows(),
            self.test_pairs(),
            ["user_id", "item_id", "fold_start"],
            "semi",
        )
        return df.select("fold_start", *self.log.columns)

    def stats(self, as_text: bool = False) -> DataFrame:
        """Return one row per fold with its train and test sizes and the counts removed by each filter.

        ``as_text`` formats the boundaries as local time with a UTC offset, such as ``2024-03-31T03:00+02:00``.
        """

        def when_status(status: str, column: str) -> Column:
            return F.when(F.col("fate") == status, F.col(column))

        test_counts = self._judged_pairs.groupBy("fold_start").agg(
            F.count_distinct(when_status("new_user", "user_id")).alias("n_new_users"),
            F.sum(when_status("new_user", "n_rows")).alias("n_new_user_rows"),
            F.count_distinct(when_status("new_item", "item_id")).alias("n_new_items"),
            F.sum(when_status("new_item", "n_rows")).alias("n_new_item_rows"),
            F.count(when_status("seen", "n_rows")).alias("n_known_pairs"),
            F.sum(when_status("kept", "n_rows")).alias("n_test"),
        )
        train_increments = self._by_first_fold(self._any_train(), self.time, [])
        # The unpartitioned window is safe because there is only one row per fold.
        n_train = F.sum("count").over(Window.orderBy("number"))
        train_counts = self._table.join(train_increments, "number", "left").withColumn(
            "n_train", n_train
        )
        boundaries = (
            F.col(f"{name}_text" if as_text else name).alias(name)
            for name in ("fold_start", "fold_end")
        )
        return (
            train_counts.join(test_counts, "fold_start", "left")
            .select(*boundaries, *_COUNT_COLUMNS)
            .fillna(0)
        )

    def train_audience(self, items: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Count distinct train users per fold, for each of ``items`` (``item_users``) and overall (``all_users``)."""
        item_folds = replace(self, log=self.log.join(items, "item_id", "semi"))
        return (
            self._count_per_fold(
                item_folds._first_days("user_id", "item_id"),
                "first_day",
                ["item_id"],
                "item_users",
            ),
            self._count_per_fold(
                self._first_days("user_id"), "first_day", [], "all_users"
            ),
        )

    def _any_train(self) -> DataFrame:
        return self.train(self.starts[-1]) if self.periods else self.log.limit(0)

    @property
    def _time_type(self) -> str:
        return dict(self.log.dtypes)[self.time]

    @cached_property
    def _table(self) -> DataFrame:
        """The periods table: zero-based ``number``, ``fold_start``, ``fold_end`` and their local time strings."""

        def format_local(edge: dt.date) -> str:
            is_whole_minute = isinstance(edge, dt.datetime) and not (
                edge.second or edge.microsecond
            )
            return (
                edge.isoformat(timespec="minutes")
                if is_whole_minute
                else edge.isoformat()
            )

        rows = (
            (i, *map(_format_boundary, period), *map(format_local, period))
            for i, period in enumerate(self.periods)
        )
        schema = "number int, fold_start string, fold_end string, fold_start_text string, fold_end_text string"
        casts = {
            name: F.col(name).cast(self._time_type)
            for name in ("fold_start", "fold_end")
        }
        return create_local_table(self.log.sparkSession, rows, schema).withColumns(
            casts
        )

    def _with_fold(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add a ``fold`` struct with the ``number`` and ``start`` of the period containing each row, or null.

        The range join uses time buckets as long as the shortest fold, so a row is compared with two or three folds
        at most.
        """
        min_fold_seconds = min(
            ((end - start).total_seconds() for start, end in self.periods), default=1
        )

        def to_bucket(name: str) -> Column:
            return F.floor(
                _EPOCH_SECONDS_CONVERTERS[self._time_type](F.col(name))
                / max(min_fold_seconds, 1)
            )

        buckets = self._table.withColumn(
            "bucket",
            F.explode(F.sequence(to_bucket("fold_start"), to_bucket("fold_end"))),
        )
        fold = F.struct(
            "number",
            "bucket",
            F.col("fold_start").alias("start"),
            F.col("fold_end").alias("end"),
        )
        in_period = (F.col("fold.start") <= F.col(time_col)) & (
            F.col(time_col) < F.col("fold.end")
        )
        # Safe to broadcast: the settings bound the number of folds, and the driver already holds them.
        folds = F.broadcast(buckets.select(fold.alias("fold")))
        return df.join(
            folds, (to_bucket(time_col) == F.col("fold.bucket")) & in_period, "left"
        )

    def _period_rows(self) -> DataFrame:
        event_time = F.col(self.time)
        in_test_range = F.lit(False)
        if self.periods:
            in_test_range = (event_time >= self.moment(self.periods[0][0])) & (
                event_time < self.moment(self.periods[-1][1])
            )
        df = self._with_fold(self.log.filter(in_test_range), self.time)
        return df.select(*self.log.columns, F.col("fold.start").alias("fold_start"))

    def _by_first_fold(
        self, df: DataFrame, time_col: str, keys: list[str]
    ) -> DataFrame:
        """Count train rows by ``keys`` and by the ``number`` of the first fold that starts after them."""
        next_fold = F.coalesce(F.col("fold.number") + 1, F.lit(0)).alias("number")
        return (
            self._with_fold(df.select(time_col, *keys), time_col)
            .groupBy(next_fold, *keys)
            .count()
        )

    def _count_per_fold(
        self, df: DataFrame, time_col: str, keys: list[str], output_col: str
    ) -> DataFrame:
        """Count the rows before each fold's start. Only aggregated counts are replicated to later folds."""
        fold_numbers = F.explode(F.sequence("number", F.lit(len(self.periods) - 1)))
        exploded_counts = self._by_first_fold(df, time_col, keys).withColumn(
            "number", fold_numbers
        )
        totals = exploded_counts.groupBy("number", *keys).agg(
            F.sum("count").alias(output_col)
        )
        return totals.join(F.broadcast(self._table), "number").select(
            "fold_start", *keys, output_col
        )

    def _first_days(self, *keys: str) -> DataFrame:
        return self._any_train().groupBy(*keys).agg(F.min(self.time).alias("first_day"))

    @cached_property
    def _judged_pairs(self) -> DataFrame:
        """Each fold's test pairs with their row count (``n_rows``) and filter status (``fate``)."""
        is_known = F.coalesce(F.col("first_day") < F.col("fold_start"), F.lit(False))

        def mark_dropped(
            pairs: DataFrame, first_seen: DataFrame, should_drop: Column, status: str
        ) -> DataFrame:
            joined = pairs.join(first_seen, first_seen.columns[:-1], "left")
            return joined.withColumn(
                "fate", F.when(should_drop, status).otherwise(F.col("fate"))
            ).drop("first_day")

        grouped = self._period_rows().groupBy("fold_start", "user_id", "item_id")
        labeled = grouped.agg(F.count("*").alias("n_rows"), F.lit("kept").alias("fate"))
        # Apply the filters in reverse order so that the first filter matching a pair takes precedence.
        if self.filters.seen_pairs:
            labeled = mark_dropped(
                labeled, self._first_days("user_id", "item_id"), is_known, "seen"
            )
        if self.filters.new_items:
            labeled = mark_dropped(
                labeled, materialize(self._first_days("item_id")), ~is_known, "new_item"
            )
        if self.filters.new_users:
            labeled = mark_dropped(
                labeled, self._first_days("user_id"), ~is_known, "new_user"
            )
        return materialize(labeled)


def _iter_boundary_dates(start: dt.date, step: int | str) -> Iterator[dt.date]:
    if step not in _BOUNDARY_PREDICATES and not (isinstance(step, int) and step > 0):
        raise ValueError(
            f"step must be a positive number of days or one of {sorted(_BOUNDARY_PREDICATES)}"
        )
    days = (start + dt.timedelta(offset) for offset in count())
    return (
        filter(_BOUNDARY_PREDICATES[step], days)
        if step in _BOUNDARY_PREDICATES
        else islice(days, 0, None, step)
    )


def _limit_boundaries(
    boundaries: Iterator[dt.date],
    start: dt.date,
    end: dt.date | None,
    periods: int | None,
    inclusive: str,
) -> list[dt.date]:
    """Truncate infinite ascending ``boundaries`` at ``end`` or after ``periods`` values, then apply ``inclusive``."""
    excluded = {"both": (), "left": (end,), "right": (start,), "neither": (start, end)}
    if (end is None) == (periods is None):
        raise ValueError("give either end or periods")
    if inclusive not in excluded:
        raise ValueError("inclusive must be both, left, right or neither")
    candidates = (
        islice(boundaries, periods)
        if end is None
        else takewhile(lambda edge: edge <= end, boundaries)
    )
    return [edge for edge in candidates if edge not in excluded[inclusive]]


@dataclass(frozen=True)
class CalendarFolds:
    """Folds between consecutive boundaries, generated from ``start`` until ``end`` or for ``periods`` boundaries.

    ``step`` is a number of days, ``"week"`` (boundaries on Sundays) or ``"month"`` (on the first). ``inclusive``
    controls whether ``start`` and ``end`` can be boundaries themselves: ``both``, ``left``, ``right`` or ``neither``.
    Rows before ``train_from`` are excluded from training and don't mark a user, item or pair as known.
    """

    start: dt.date
    end: dt.date | None = None
    periods: int | None = None
    step: int | str = 1
    inclusive: str = "both"
    train_from: dt.date | None = None
    filters: FoldFilters = FoldFilters()

    def __post_init__(self) -> None:
        if len(self.edges()) < 2:
            raise ValueError("these settings give no fold")

    def edges(self) -> list[dt.date]:
        """Return the configured fold boundaries, regardless of the data's date range."""
        return _limit_boundaries(
            _iter_boundary_dates(self.start, self.step),
            self.start,
            self.end,
            self.periods,
            self.inclusive,
        )

    def cut(self, log: DataFrame, date_span: DateSpan | None = None) -> Folds:
        """Build the folds whose boundaries lie within the log's date range. Pass ``date_span`` if already known."""
        date_span = date_span or get_date_span(log)
        boundaries = [
            day
            for day in self.edges()
            if date_span and date_span[0] <= day <= date_span[1]
        ]
        return Folds(log, tuple(pairwise(boundaries)), self.train_from, self.filters)


@dataclass(frozen=True)
class ZonedFolds:
    """Like ``CalendarFolds``, but for a timestamp column ``time`` with boundaries in the time zone ``zone``.

    ``start``, ``end`` and ``train_from`` are local times, and ``normalize`` truncates the first two to midnight.
    A ``timedelta`` step is elapsed time, so hourly folds always last an hour. Calendar steps preserve wall-clock
    time, so a fold may last 23 or 25 hours across a DST transition. Ambiguous local times resolve to their first
    occurrence, and nonexistent ones use the offset from before the transition. Timezone-naive timestamps in the
    log are treated as UTC.
    """

    start: dt.datetime
    end: dt.datetime | None = None
    periods: int | None = None
    step: dt.timedelta | int | str = 1
    zone: str = "UTC"
    normalize: bool = False
    inclusive: str = "both"
    train_from: dt.datetime | None = None
    filters: FoldFilters = FoldFilters()
    time: str = "event_timestamp"

    def __post_init__(self) -> None:
        if isinstance(self.step, dt.timedelta) and self.step <= dt.timedelta(0):
            raise ValueError("step must be positive")
        if len(self.edges()) < 2:
            raise ValueError("these settings give no fold")

    def _moment(self, timestamp: dt.datetime) -> dt.datetime:
        """Localize ``timestamp`` with a fixed UTC offset, so comparisons and arithmetic use elapsed time."""
        zone = ZoneInfo(self.zone)
        local = (
            timestamp.replace(tzinfo=timestamp.tzinfo or zone)
            .astimezone(dt.UTC)
            .astimezone(zone)
        )
        return local.replace(tzinfo=dt.timezone(local.utcoffset()), fold=0)

    def _on_the_clock(self, timestamp: dt.datetime) -> dt.datetime:
        local = (
            timestamp.astimezone(ZoneInfo(self.zone)).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
        return dt.datetime.combine(local.date(), dt.time()) if self.normalize else local

    def edges(self) -> list[dt.datetime]:
        """Return the configured fold boundaries, regardless of the data's time range."""
        local_start = self._on_the_clock(self.start)
        start = self._moment(local_start)
        end = self.end and self._moment(self._on_the_clock(self.end))
        if isinstance(self.step, dt.timedelta):
            times = (start + i * self.step for i in count())
        else:
            times = (
                dt.datetime.combine(day, local_start.time())
                for day in _iter_boundary_dates(local_start.date(), self.step)
            )
        return _limit_boundaries(
            map(self._moment, times), start, end, self.periods, self.inclusive
        )

    def cut(self, log: DataFrame) -> Folds:
        """Build the folds whose boundaries lie within the log's time range."""
        time_range = log.agg(F.min(self.time), F.max(self.time)).toArrow()
        min_time, max_time = (
            column.cast(pa.timestamp("us", "UTC"))[0].as_py() for column in time_range
        )
        boundaries = [
            edge for edge in self.edges() if min_time and min_time <= edge <= max_time
        ]
        train_from = self.train_from and self._moment(self.train_from)
        return Folds(
            log, tuple(pairwise(boundaries)), train_from, self.filters, self.time
        )


@dataclass(frozen=True)
class RecentFolds:
    """Up to ``folds`` folds at the end of the log, each a week starting on Sunday or a fixed number of days.

    If ``train_days`` is set, training starts that many days before the latest date.
    """

    folds: int = 3
    step: int | str = "week"
    train_days: int | None = None
    filters: FoldFilters = FoldFilters()

    def __post_init__(self) -> None:
        if self.folds < 1:
            raise ValueError("these settings give no fold")
        if self.step != "week" and not isinstance(self.step, int):
            raise ValueError("step must be a number of days or 'week'")

    def cut(self, log: DataFrame) -> Folds:
        """Build the most recent folds of ``log``."""
        date_span = get_date_span(log)
        if date_span is None:
            return Folds(log, ())
        max_date = date_span[1]
        plan = CalendarFolds(
            start=max_date
            - dt.timedelta(self.folds * (7 if self.step == "week" else self.step)),
            periods=self.folds + 1,
            step=self.step,
            train_from=(
                None
                if self.train_days is None
                else max_date - dt.timedelta(self.train_days)
            ),
            filters=self.filters,
        )
        return plan.cut(log, date_span)


@dataclass(frozen=True)
class LastDayFold:
    """A single fold that tests on the latest day of the log, including new users and items."""

    filters: FoldFilters = FoldFilters(
        new_users=False, new_items=False, seen_pairs=False
    )

    def cut(self, log: DataFrame) -> Folds:
        """Build the fold for the latest day of ``log``."""
        date_span = get_date_span(log)
        periods = ((date_span[1], date_span[1] + dt.timedelta(1)),) if date_span else ()
        return Folds(log, periods, filters=self.filters)


FoldPlan = CalendarFolds | ZonedFolds | RecentFolds | LastDayFold
