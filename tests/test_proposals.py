"""Test that candidate sets too large to materialize are computed on the fly and match materialized results."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.models import Factors
from reelrank.operators.accuracy import with_recall
from reelrank.operators.scoring import score_top_items
from reelrank.sources.literal import create_local_table
from reelrank.sources.scratch import ScratchSpace, materialize
from reelrank.sources.tables import Dataset


@pytest.fixture(scope="module")
def data(spark) -> Dataset:
    """Build a dataset of 40 users, some with missing profiles or null profile attributes."""
    samples = np.random.default_rng(0).integers([40, 25, 9], size=(300, 3)).tolist()
    rows = [
        (user, item, dt.date(2024, 3, 1 + day), 3000, 50) for user, item, day in samples
    ]
    schema = "user_id bigint, item_id bigint, last_watch_dt date, total_dur bigint, watched_pct int"
    profiles = [(user, ["young", "old", None][user % 3], "f") for user in range(33)]
    users_df = create_local_table(
        spark, profiles, "user_id bigint, age string, sex string"
    )
    return Dataset(
        materialize(create_local_table(spark, rows, schema)), materialize(users_df)
    )


@pytest.fixture
def stored_columns(monkeypatch) -> set[str]:
    """Record the column names of every table written to scratch space during the test."""
    column_names = set()
    original_write = ScratchSpace._write

    def record_and_write(self, df, options):
        column_names.update(df.columns)
        return original_write(self, df, options)

    monkeypatch.setattr(ScratchSpace, "_write", record_and_write)
    return column_names


def test_user_vectors_are_computed_at_scoring_time(data):
    spark = data.interactions.sparkSession
    model = Factors(factors=5, max_passes=2, exclude="learned").fit(data)
    assert "factors" not in spark.read.parquet(*model.user_factors.inputFiles()).columns
    users_df = spark.range(43).toDF("user_id")
    assert sorted(model.lists(users_df, 3).collect()) == sorted(
        replace(model, recipes=None).lists(users_df, 3).collect()
    )


def test_scoring_preserves_passthrough_columns_across_item_blocks(spark):
    vectors_df = spark.range(6).select(
        "id", F.lit(0.0).alias("bias"), F.array(F.col("id") + 1.0).alias("factors")
    )
    users_df = vectors_df.withColumnRenamed("id", "user_id").withColumn(
        "note", F.struct(F.array("user_id").alias("own"))
    )
    recs = score_top_items(
        users_df,
        vectors_df.withColumnRenamed("id", "item_id"),
        2,
        items_per_block=3,
        kept=["note"],
    ).collect()
    assert sorted((row.user_id, row.note.own, row.item_ids) for row in recs) == [
        (u, [u], [5, 4]) for u in range(6)
    ]
