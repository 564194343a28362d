"""Test that batched shuffles (parcels) and Bloom prefiltering match the results of standard shuffles and joins."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.operators import joins, parcels


@pytest.mark.parametrize(("kind", "some"), [("bigint", False), ("string", True)])
def test_aggregate_pair_weights_avoids_row_level_shuffle_for_large_input(
    spark, monkeypatch, capsys, kind, some
):
    monkeypatch.setattr(parcels, "ROWS_AT_ONCE", 500)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    user_id_expr = f"cast(nullif(id % 97, 0) AS {kind}) AS user_id"
    interactions_df = spark.range(0, 2000, 1, 2).selectExpr(
        user_id_expr, "nullif(id % 7, 0) AS item_id", "id % 4 / 2 AS weight"
    )
    users_df = spark.range(0, 4, 1, 1).selectExpr(user_id_expr) if some else None
    actual_df = parcels.aggregate_pair_weights(interactions_df, users_df)
    expected_df = (
        (interactions_df.join(users_df, "user_id", "semi") if some else interactions_df)
        .groupBy("user_id", "item_id")
        .agg(F.sum("weight"))
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        map(tuple, expected_df.collect())
    )
    actual_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        "item_id" in columns for columns in shuffle_inputs
    )


def test_prefilters_rows_when_join_table_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(0, 10_000, 1, 2)
    lookup_df = spark.range(0, 10_000, 20, 2)
    candidate_ids = {
        row.id for row in joins.prefilter_for_join(df, lookup_df, "id").collect()
    }
    assert candidate_ids >= set(range(0, 10_000, 20)) and len(candidate_ids) < 1000
    assert {
        row.id for row in joins.split_by_bloom_filter(df, lookup_df, "id")[1].collect()
    } == set(range(10_000)) - candidate_ids
    assert (
        joins.prefilter_for_join(
            df, lookup_df.selectExpr("int(id) AS id"), "id"
        ).count()
        == 10_000
    )


@pytest.mark.parametrize(
    ("kind", "size"), [("bigint", 2000), ("string", 2000), ("bigint", 0)]
)
def test_collect_watched_sets_avoids_row_level_shuffle(
    spark, monkeypatch, capsys, kind, size
):
    monkeypatch.setattr(parcels, "ROWS_AT_ONCE", 500)
    user_id_expr = f"cast(nullif(id % 97, 0) AS {kind}) AS user_id"
    interactions_df = spark.range(0, size, 1, 2).selectExpr(
        user_id_expr, "if(id % 97 = 5, NULL, nullif(id % 31, 0) % 9) AS item_id"
    )
    actual_df = parcels.collect_watched_sets(interactions_df)
    expected_df = interactions_df.groupBy("user_id").agg(F.collect_set("item_id"))
    expected = Counter((user, *sorted(items)) for user, items in expected_df.collect())
    assert (
        Counter((user, *sorted(items)) for user, items in actual_df.collect())
        == expected
    )
    actual_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        not size
        or plan.count("Exchange") == 1
        and plan.index("Exchange") < plan.index("MapInArrow")
    )


def test_aggregate_pair_weights_shuffles_once_without_user_filter(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(parcels, "ROWS_AT_ONCE", 200)
    actual_df = parcels.aggregate_pair_weights(
        spark.range(0, 2000, 1, 2).selectExpr(
            "id % 97 user_id", "id item_id", "1 weight"
        )
    )
    assert len(actual_df.collect()) == 2000
    actual_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "CoGroups" not in plan
