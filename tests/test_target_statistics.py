"""Test running sums and ordered target statistics against a sequential reference implementation."""

import hashlib
import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import product
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from reelrank.models import TargetEncoding
from reelrank.models.specs import recommender_from_spec
from reelrank.operators import target_statistics
from reelrank.operators.running import add_preceding_sums
from reelrank.sources.literal import create_local_table
from reelrank.sources.scratch import ScratchSpace
from tests.tables import collect_sorted_rows, table, make_item_row

ENCODING = TargetEncoding(("sex", "directors"), ("genres",), prior=0.2, strength=2)
SEX_BY_USER = {user: [None, "М", "Ж", "unknown"][user % 4] for user in range(20)}
ITEM_ATTRIBUTES = {
    item: (
        f"d{item % 7}" if item % 5 else None,
        [None, ", ", "a, b a", "A,c"][item % 4],
    )
    for item in range(30)
}
# Includes users and items missing from their dimension tables, and duplicate user-item pairs.
EXAMPLES = [
    (rng.randrange(22), rng.randrange(1, 33), rng.randrange(2), rng.choice([1.0, 2.5]))
    for rng in [random.Random(0)] * 400
]


def get_feature_values(user_id, item_id, crosses):
    directors, genres = ITEM_ATTRIBUTES.get(item_id, (None, None))
    values = {
        "sex": [SEX_BY_USER.get(user_id) or "unknown"],
        "directors": [directors or "unknown"],
        "genres": set(re.findall("[^, ]+", genres or "")),
    }
    return values | {
        columns: list(product(*map(values.get, columns))) for columns in crosses
    }


def encode(pair, label_sums, weight_sums, crosses):
    def smoothed_mean(feature, values):
        return (
            fmean(
                (label_sums[feature, value] + 0.4) / (weight_sums[feature, value] + 2)
                for value in values
            )
            if values
            else None
        )

    return pytest.approx(
        (
            *pair,
            *(
                smoothed_mean(feature, values)
                for feature, values in get_feature_values(*pair, crosses).items()
            ),
        )
    )


def fitted(spark, examples, crosses=()):
    users_df = table(
        spark,
        "users",
        [(user_id, None, None, sex, 0) for user_id, sex in SEX_BY_USER.items()],
    )
    items_df = table(
        spark,
        "items",
        [
            make_item_row(item_id, directors=directors, genres=genres)
            for item_id, (directors, genres) in ITEM_ATTRIBUTES.items()
        ],
    )
    examples_df = create_local_table(
        spark, examples, "user_id bigint, item_id bigint, y int, weight double"
    )
    return replace(ENCODING, crosses=crosses).fit_transform(
        examples_df, users_df, items_df
    )


@pytest.mark.parametrize(
    "crosses",
    [
        (),
        (("genres", "sex"), ("sex", "directors"), ("sex", "directors", "genres")),
        (("directors", "genres"),),
    ],
    ids=["single columns", "crossed with profiles", "crossed within the catalogue"],
)
def test_fit_matches_sequential_reference_and_transform_uses_totals(spark, crosses):
    model, stats_df = fitted(spark, EXAMPLES, crosses)
    label_sums = Counter()
    weight_sums = Counter()
    expected = {}
    for pair in sorted(
        {row[:2] for row in EXAMPLES},
        key=lambda pair: hashlib.md5(b"%d:%d" % pair).hexdigest(),
    ):
        expected[pair] = encode(pair, label_sums, weight_sums, crosses)
        for feature, values in get_feature_values(*pair, crosses).items():
            for value in values:
                label_sums[feature, value] += sum(
                    y * weight for *key, y, weight in EXAMPLES if tuple(key) == pair
                )
                weight_sums[feature, value] += sum(
                    weight for *key, _, weight in EXAMPLES if tuple(key) == pair
                )
    assert collect_sorted_rows(stats_df) == [
        expected[pair] for pair in sorted(expected)
    ]

    unlabelled_pairs = [
        (user_id, item_id) for user_id in (0, 1, 99) for item_id in (0, 1, 2, 3, 99)
    ]
    encoded_df = model.transform(table(spark, "unused", unlabelled_pairs))
    assert collect_sorted_rows(encoded_df) == [
        encode(pair, label_sums, weight_sums, crosses) for pair in unlabelled_pairs
    ]


def test_statistics_accumulate_across_shards(spark, monkeypatch):
    crosses = (("genres", "sex"), ("sex", "directors"))
    unsharded_model, unsharded_df = fitted(spark, EXAMPLES, crosses)
    monkeypatch.setattr(target_statistics, "PAIRS_PER_SHARD", 40)
    sharded_model, sharded_df = fitted(spark, EXAMPLES, crosses)
    assert collect_sorted_rows(sharded_df) == [
        pytest.approx(row) for row in collect_sorted_rows(unsharded_df)
    ]
    assert collect_sorted_rows(sharded_model.totals) == collect_sorted_rows(
        unsharded_model.totals
    )


@pytest.fixture
def stored(monkeypatch):
    """Record the columns and row count of each DataFrame passed to ``ScratchSpace.store``."""
    stored_tables = []
    original_store = ScratchSpace.store

    def store_spy(scratch, df):
        df = original_store(scratch, df)
        stored_tables.append((df.columns, df.count()))
        return df

    monkeypatch.setattr(ScratchSpace, "store", store_spy)
    return stored_tables


def test_stored_pairs_are_not_exploded_by_token(spark, stored):
    fitted(spark, EXAMPLES, (("genres", "sex"),))
    assert max(row_count for _, row_count in stored) <= len(EXAMPLES)


def test_screening_stores_labels_with_statistics(spark, stored):
    examples_df = spark.range(2).selectExpr(
        "0L AS user_id", "0L AS item_id", "int(id) AS y", "1 + 2 * id AS weight"
    )
    screening_df = TargetEncoding(("directors",), prior=0.2).screen(
        examples_df, None, table(spark, "items", [make_item_row(0)])
    )
    assert screening_df.first().log_loss == pytest.approx(
        -(math.log(0.8) + 3 * math.log(0.2)) / 4
    )
    assert (["user_id", "item_id", "y", "weight", "directors_stat"], 2) in stored


def test_encoding_users_before_explode_matches_encoding_pairs(spark):
    model, _ = fitted(spark, EXAMPLES, (("genres", "sex"),))
    item_lists_df = spark.range(3).selectExpr(
        "id * 11 AS user_id", "array(1L, 2L, 3L, 99L) AS item_ids"
    )

    def explode_items(df):
        return df.withColumn("item_id", F.explode("item_ids")).drop("item_ids")

    assert collect_sorted_rows(model.transform(item_lists_df, explode_items)) == list(
        map(
            pytest.approx,
            collect_sorted_rows(model.transform(explode_items(item_lists_df))),
        )
    )


def test_statistic_is_null_for_pairs_without_tokens(spark):
    examples_df = spark.range(2).selectExpr("id AS user_id", "id AS item_id", "1 AS y")
    items_df = table(spark, "items", [make_item_row(0, genres=None)])
    model, stats_df = TargetEncoding(text=("genres",)).fit_transform(
        examples_df, None, items_df, whole_rows=True
    )
    assert (
        collect_sorted_rows(stats_df) == [(0, 0, 1, None), (1, 1, 1, None)]
        and model.totals.isEmpty()
    )


def test_pair_statistics_do_not_leak_own_label(spark):
    pair = EXAMPLES[0][:2]
    relabelled_datasets = (
        [(*row[:2], y, row[3]) if row[:2] == pair else row for row in EXAMPLES]
        for y in (0, 1)
    )
    negative_stats, positive_stats = (
        {row[:2]: row[2:] for row in collect_sorted_rows(fitted(spark, examples)[1])}
        for examples in relabelled_datasets
    )
    assert (
        negative_stats[pair] == positive_stats[pair]
        and negative_stats != positive_stats
    )


@pytest.mark.parametrize(
    "cross", [("sex",), ("sex", "sex"), ("sex", "age"), ("genres", "countries")]
)
def test_rejects_invalid_feature_crosses(cross):
    with pytest.raises(ValueError, match="a cross needs"):
        TargetEncoding(("sex",), ("genres", "countries"), crosses=(cross,))


def test_parses_feature_crosses_from_spec():
    ranker_spec = {
        "targets": {"categorical": ["age", "sex"], "crosses": [["age", "sex"]]}
    }
    model = recommender_from_spec(
        {"type": "TwoStep", "models": [{"type": "Popular"}], "ranker": ranker_spec}
    )
    assert model.ranker.targets == TargetEncoding(
        ("age", "sex"), crosses=(("age", "sex"),)
    )


def test_preceding_sums_partition_skewed_group_by_bucket(spark, capsys):
    df = spark.range(1000).selectExpr(
        "id div 1000 AS value", "id div 100 AS bucket", "id"
    )
    sums_df = add_preceding_sums(
        df, ["value"], "bucket", ["id"], {"before": F.col("id")}
    )
    assert collect_sorted_rows(sums_df.select("id", "before")) == [
        (n, n * (n - 1) // 2) for n in range(1000)
    ]
    sums_df.explain()
    window_specs = re.findall(
        r"sum\((\w+)#\w+\) windowspecdefinition\((.*?) ASC", capsys.readouterr().out
    )
    assert {(column, re.sub(r"#\w+", "", keys)) for column, keys in window_specs} == {
        ("before", "value, bucket"),
        ("id", "value, bucket, id"),
    }
