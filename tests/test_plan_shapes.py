"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from reelrank.functions.watches import meets_watch_thresholds
from reelrank.models import SegmentPopular
from reelrank.operators import similarity
from reelrank.operators.features import LookupTable
from reelrank.operators.holdout import Holdout
from reelrank.operators.joins import count_pairs, repartition_for_compute
from reelrank.operators.scoring import MAX_LIST_ENTRIES_PER_SHARD, Tiling
from reelrank.operators.similarity import find_nearest_items, count_watches
from reelrank.queries import exploration, features, list_quality, recommendations
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import Dataset, read_table


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "query",
    [
        exploration.data_quality_report,
        features.two_stage_features,
        list_quality.check_served_lists,
        list_quality.inter_user_diversity,
        list_quality.unexpectedness_serendipity,
        recommendations.popular_recs,
        recommendations.popular_unseen_recs,
        recommendations.item_neighbours,
        recommendations.stored_factor_recs,
    ],
)
def test_no_cross_join_forced_broadcast_or_row_wise_python_udf(
    spark, awkward_folder, plan_of, query
):
    assert not re.search(
        "Cartesian|Broadcast|BatchEvalPython", plan_of(query(spark, awkward_folder))
    )


def test_holdout_split_pushes_down_filters_without_shuffle(
    spark, sample_folder, plan_of
):
    train_df, _ = Holdout().split(read_table(spark, sample_folder, "interactions"))
    plan = plan_of(train_df.filter(meets_watch_thresholds(10, 2000)))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "LessThanOrEqual(last_watch_dt" in pushed_filters
        and "GreaterThanOrEqual(watched_pct,10)" in pushed_filters
    )
    assert "Exchange" not in plan


def test_scans_prune_unused_columns(spark, sample_folder, plan_of):
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of(exploration.target_user_tiers(spark, sample_folder))
    )
    assert read_schemas == ["struct<user_id:bigint>"] * 3


def test_user_tables_over_row_limit_are_not_broadcast_despite_small_files(
    spark, sample_folder, monkeypatch, capsys
):
    monkeypatch.setattr("reelrank.operators.joins.MAX_BROADCAST_ROWS", 100)
    data = Dataset.load(spark, sample_folder)
    LookupTable(data.users, "user_id", {}).attach(data.interactions).explain()
    SegmentPopular().fit(data).lists(
        read_table(spark, sample_folder, "target_users"), 3
    ).explain()
    assert (
        re.findall(r"(\w+Join) \[user_id#", capsys.readouterr().out)
        == ["SortMergeJoin"] * 2
    )


@pytest.mark.parametrize(
    "query", [features.ordered_target_statistics, features.crossed_target_statistics]
)
def test_target_statistics_require_no_join_or_shuffle(
    spark, awkward_folder, plan_of, query
):
    assert not re.search("Join|Exchange", plan_of(query(spark, awkward_folder)))


@pytest.mark.parametrize("n", [10, 150, 1000])
def test_tiling_limits_list_entries_per_shard(spark, n):
    assert (
        10**7 * n / Tiling.of(10**7, spark.range(2000), n=n).shards
        <= MAX_LIST_ENTRIES_PER_SHARD
    )


def test_count_pairs_limits_partition_size(spark, monkeypatch):
    monkeypatch.setattr("reelrank.operators.joins.COUNTED_PER_TASK", 500)
    counts_df = count_pairs(
        spark.range(0, 20_000, 1, 2).selectExpr(
            "id % 5000 AS user_id", "id % 10000 AS item_id"
        )
    )
    assert counts_df.groupBy("n_rows").count().collect() == [(2, 10_000)]
    assert (
        counts_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 500
    )


def test_top_k_limit_is_applied_before_shuffle(spark, sample_folder, plan_of):
    assert "row_number(), 100, Partial" in plan_of(
        features.candidate_union(spark, sample_folder)
    )


def test_repartition_for_compute_is_not_coalesced(spark):
    users_df = repartition_for_compute(
        spark.range(1000).select((F.col("id") % 500).alias("user_id")).distinct(),
        "user_id",
    )
    assert users_df.select(F.spark_partition_id()).distinct().count() > 4


def test_partition_count_scales_with_input_size_given_few_cores_and_default_config(
    spark, sample_folder, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr("reelrank.operators.joins.INPUT_BYTES_PER_TASK", 5000)
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    interactions_df = repartition_for_compute(
        read_table(session, sample_folder, "interactions"), "user_id"
    )
    assert interactions_df.select(F.spark_partition_id()).distinct().count() > 8


def test_item_pair_rows_are_not_shuffled(spark, sample_folder, plan_of, monkeypatch):
    counts_df = materialize(
        count_watches(read_table(spark, sample_folder, "interactions"))
    )
    plans = []
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: plans.append(plan_of(df)) or materialize(df),
    )
    find_nearest_items(counts_df, 10, rows_per_shard=1000)
    shuffle_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plans[-1])
    assert shuffle_inputs and not any(
        "neighbour_id#" in columns for columns in shuffle_inputs
    )
    assert not re.search("Cartesian|Broadcast|BatchEvalPython", plans[-1])
