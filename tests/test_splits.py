import datetime as dt
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators.folds import CalendarFolds, FoldFilters, RecentFolds, ZonedFolds
from reelrank.operators.holdout import Holdout
from tests.tables import day, collect_sorted_rows, table, make_watch_row


@pytest.mark.parametrize("shared", [True, False])
@pytest.mark.parametrize(("test_size", "cut"), [(0.9, 1), (0.7, 3), (0.3, 7), (0.1, 9)])
def test_holdout_splits_within_duplicate_rows(spark, shared, test_size, cut):
    duplicates = [make_watch_row(1, 1, 1, None, 0)] * 6
    sorted_rows = [
        make_watch_row(9, 9, 0),
        make_watch_row(1, 1, 1, None, None),
        *duplicates,
        make_watch_row(1, 1, 1),
        make_watch_row(0, 0, 2),
    ]
    train_df, test_df = Holdout(test_size, shared).split(
        table(spark, "interactions", reversed(sorted_rows))
    )
    assert collect_sorted_rows(train_df) == collect_sorted_rows(
        table(spark, "interactions", sorted_rows[: cut + 1])
    )
    assert collect_sorted_rows(test_df) == collect_sorted_rows(
        table(spark, "interactions", sorted_rows[cut + (not shared) :])
    )


@pytest.mark.parametrize(
    ("settings", "edges"),
    [
        ({"periods": 3}, [0, 1, 2]),
        ({"end": day(7), "step": 3}, [0, 3, 6]),
        ({"periods": 3, "step": "week"}, [6, 13, 20]),
        ({"end": day(70), "step": "month"}, [0, 31, 60]),
        ({"end": day(3), "inclusive": "left"}, [0, 1, 2]),
        ({"end": day(3), "inclusive": "neither"}, [1, 2]),
    ],
)
def test_calendar_fold_boundaries(settings, edges):
    assert CalendarFolds(day(0), **settings).edges() == [
        day(offset) for offset in edges
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"end": day(5), "periods": 3},
        {"periods": 1},
        {"end": day(-1)},
        {"periods": 3, "step": 0},
    ],
)
def test_calendar_folds_reject_invalid_settings(settings):
    with pytest.raises(ValueError):
        CalendarFolds(day(0), **settings)


@pytest.mark.parametrize(
    ("last", "starts"), [(34, [13, 20, 27]), (36, [20, 27]), (12, [])]
)
def test_recent_folds_stay_within_interaction_date_range(spark, last, starts):
    interactions_df = table(
        spark, "interactions", [make_watch_row(1, 1, 0), make_watch_row(1, 1, last)]
    )
    assert RecentFolds(3).cut(interactions_df).starts == [
        day(offset) for offset in starts
    ]


@pytest.mark.parametrize(
    ("filters", "counts"),
    [
        (FoldFilters(), (1, 2, 1, 1, 1, 1)),
        (FoldFilters(new_users=False), (0, 0, 2, 2, 1, 2)),
        (FoldFilters(new_items=False), (1, 2, 0, 0, 1, 2)),
        (FoldFilters(seen_pairs=False), (1, 2, 1, 1, 0, 3)),
    ],
)
def test_each_fold_filter_can_be_disabled(spark, filters, counts):
    pre_window_rows = [make_watch_row(3, 3, 0)]
    train_rows = [make_watch_row(1, 1, 1), make_watch_row(2, 2, 1)]
    test_rows = [
        make_watch_row(user, item, 2)
        for user, item in [(3, 1), (3, 4), (1, 3), (1, 1), (1, 1), (1, 2)]
    ]
    interactions_df = table(
        spark,
        "interactions",
        [*pre_window_rows, *train_rows, *test_rows, make_watch_row(1, 1, 3)],
    )
    folds = CalendarFolds(day(2), periods=2, train_from=day(1), filters=filters).cut(
        interactions_df
    )
    assert collect_sorted_rows(folds.stats()) == [(day(2), day(3), 2, *counts)]
    assert folds.test_rows().count() == counts[-1]


HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize(
    "zone", ["Europe/Berlin", "Australia/Lord_Howe", "Asia/Kathmandu"]
)
@pytest.mark.parametrize(
    ("step", "frequency"), [(HOUR, "h"), (HOUR * 1.5, "90min"), (1, "D"), ("week", "W")]
)
@pytest.mark.parametrize(
    ("normalize", "inclusive"), [(False, "both"), (True, "left"), (True, "neither")]
)
def test_zoned_fold_boundaries_match_pandas_across_dst_transitions(
    zone, step, frequency, normalize, inclusive
):
    start = dt.datetime(2024, 3, 3, 10, 30)
    end = dt.datetime(2024, 11, 3, 12)
    edges = ZonedFolds(
        start, end, step=step, zone=zone, normalize=normalize, inclusive=inclusive
    ).edges()
    expected = pd.date_range(
        start, end, freq=frequency, tz=zone, normalize=normalize, inclusive=inclusive
    )
    assert [edge.isoformat() for edge in edges] == [
        edge.isoformat() for edge in expected
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"periods": 1},
        {"periods": 2, "inclusive": "right"},
        {"periods": 3, "step": -HOUR},
    ],
)
def test_zoned_folds_reject_invalid_settings(settings):
    with pytest.raises(ValueError):
        ZonedFolds(dt.datetime(2024, 1, 1), **settings)


@pytest.mark.parametrize(
    ("kind", "step", "frequency"), [("timestamp_ntz", HOUR, "h"), ("timestamp", 1, "D")]
)
def test_zoned_fold_row_counts_are_independent_of_session_time_zone(
    spark, kind, step, frequency
):
    session = spark.newSession()
    start = dt.datetime(2024, 10, 25)
    session.conf.set("spark.sql.session.timeZone", "Europe/London")
    timestamps = pd.date_range("2024-10-25 20:00", periods=300, freq="20min", tz="UTC")
    timestamp_col = F.explode(
        F.lit([ts.isoformat() for ts in timestamps]).cast(f"array<{kind}>")
    )
    interactions_df = session.range(1).select(
        F.lit(1).alias("user_id"),
        F.lit("play").alias("item_id"),
        timestamp_col.alias("at"),
    )
    folds = ZonedFolds(
        start, periods=200, step=step, zone="Europe/Berlin", time="at"
    ).cut(interactions_df)

    edges = pd.date_range(start, periods=200, freq=frequency, tz="Europe/Berlin")
    periods = list(
        pairwise(edges[(edges >= timestamps[0]) & (edges <= timestamps[-1])])
    )
    assert collect_sorted_rows(folds.stats(as_text=True)) == sorted(
        (
            (
                *(edge.isoformat(timespec="minutes") for edge in period),
                (timestamps < period[0]).sum(),
                0,
                0,
                0,
                0,
                1,
                0,
            )
            if period[0] > timestamps[0]
            else (
                *(edge.isoformat(timespec="minutes") for edge in period),
                0,
                1,
                3,
                0,
                0,
                0,
                0,
            )
        )
        for period in periods
    )
    assert folds.train(folds.starts[-1]).count() == (timestamps < periods[-1][0]).sum()
