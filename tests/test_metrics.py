import time

import pytest
from pyspark.sql import functions as F

from reelrank.operators import accuracy
from reelrank.sources.literal import create_local_table
from tests.tables import collect_sorted_rows

# Recommendations in rank order and ground-truth watched items for three users.
RECOMMENDED_ITEMS = {1: [2, 3, 4, 5, 1], 2: [1, 2, 3, 4, 5], 3: [1, 2, 3, 4, 5]}
WATCHED_ITEMS = {1: [1, 10, 9], 2: [1, 2, 3], 3: [10, 20, 30, 40, 50]}


@pytest.fixture
def ranked(spark):
    rows = [
        (user, rank, item)
        for user, items in RECOMMENDED_ITEMS.items()
        for rank, item in enumerate(items, 1)
    ]
    return create_local_table(spark, rows, "user_id int, rank int, item_id int")


@pytest.fixture
def truth(spark):
    rows = [(user, item) for user, items in WATCHED_ITEMS.items() for item in items * 2]
    return create_local_table(spark, rows, "user_id int, item_id int")


@pytest.mark.parametrize(
    ("column", "k", "expected"),
    [
        ("precision", 2, [0, 1, 0]),
        ("precision", 10, [0.1, 0.3, 0]),
        ("ap", 3, [0, 1, 0]),
        ("ap", 5, [0.2, 1, 0]),
    ],
)
def test_precision_metrics_per_user(ranked, truth, column, k, expected):
    result = collect_sorted_rows(
        accuracy.list_precision(ranked, truth, k).select("user_id", column)
    )
    assert [value for _, value in result] == pytest.approx(expected)


def test_mean_average_precision(ranked, truth):
    assert collect_sorted_rows(
        accuracy.mean_average_precision(ranked, truth, [3, 5])
    ) == [
        (3, 3, pytest.approx(1 / 3)),
        (5, 3, pytest.approx(0.4)),
    ]


def test_recall_accounts_for_missed_items(spark, truth):
    recs_df = create_local_table(
        spark,
        [(1, RECOMMENDED_ITEMS[1]), (2, []), (3, RECOMMENDED_ITEMS[3])],
        "user_id int, item_ids array<int>",
    )
    assert collect_sorted_rows(
        accuracy.with_recall(recs_df, truth).drop("item_ids")
    ) == [
        (1, pytest.approx(1 / 3), pytest.approx(0.2 / 3)),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_map_evaluates_100k_users_within_time_limit(spark):
    ranked_df = spark.range(1_000_000).selectExpr(
        "id div 10 AS user_id", "id % 10 AS item_id", "int(id % 10 + 1) AS rank"
    )
    truth_df = spark.range(1_500_000).select(
        F.expr("id div 15 AS user_id"), F.expr("pmod(hash(id), 20) AS item_id")
    )
    start_time = time.monotonic()
    assert (
        accuracy.mean_average_precision(ranked_df, truth_df, [20]).first().n_users
        == 100_000
    )
    assert time.monotonic() - start_time < 15
