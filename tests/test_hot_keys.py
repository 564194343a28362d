"""Test skew joins where one item or segment holds a third of the rows and broadcast joins are disabled."""

import re

import pytest

from reelrank.models import Popular, SegmentPopular
from reelrank.operators.accuracy import with_average_precision
from reelrank.operators.folds import LastDayFold
from reelrank.operators.sampling import sample_unwatched
from reelrank.operators.scoring import score_top_items
from reelrank.queries import exploration
from reelrank.sources.scratch import ScratchSpace
from reelrank.sources.tables import Dataset

N_USERS = 30_000


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return a session with low AQE skew thresholds and the path of a dataset in which every user watched item 0."""
    session = spark.newSession()
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    users_df = session.range(0, N_USERS, 1, 4).toDF("user_id")
    tables = {
        "interactions": users_df.selectExpr(
            "user_id",
            "explode(array(0, 1 + user_id % 499, 500 + user_id % 491)) AS item_id",
            "date'2024-01-01' + int(user_id % 5) AS last_watch_dt",
            "user_id AS total_dur",
        ),
        "users": users_df.selectExpr(
            "user_id", "string(if(user_id % 3 = 0, 0, user_id % 200)) AS age"
        ),
        "items": session.range(1000).toDF("item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return session, data_dir


def factors(ids_df):
    return ids_df.selectExpr(ids_df.columns[0], "0F AS bias", "array(1F) AS factors")


ITEM_KEYED_CASES = {
    "content types": lambda data, data_dir: exploration.approx_duration_quantiles(
        data.users.sparkSession, data_dir
    ),
    "negatives": lambda data, _: sample_unwatched(data.interactions, data.items, 1),
    "barred items": lambda data, _: score_top_items(
        factors(data.users), factors(data.items), 1, data.interactions
    ),
    "hits": lambda data, _: with_average_precision(
        Popular().fit(data).lists(data.users, 3), data.interactions
    ),
    "audiences": lambda data, _: LastDayFold()
    .cut(data.interactions)
    .train_audience(data.items)[0],
    "unseen": lambda data, _: Popular(exclude_seen=True)
    .fit(data)
    .recommend(data.users, 1),
}
SEGMENT_KEYED_CASES = {
    "segments": lambda data, _: SegmentPopular().fit(data).lists(data.users, 1),
    "unseen segments": lambda data, _: SegmentPopular(exclude_seen=True)
    .fit(data)
    .recommend(data.users, 1),
}


@pytest.mark.parametrize("name", ITEM_KEYED_CASES | SEGMENT_KEYED_CASES)
def test_hot_key_triggers_skew_join(skewed, monkeypatch, capsys, name):
    (session, data_dir), build_query, original_store = (
        skewed,
        (ITEM_KEYED_CASES | SEGMENT_KEYED_CASES)[name],
        ScratchSpace.store,
    )
    join_key = "item_id" if name in ITEM_KEYED_CASES else "segment"

    def execute_and_explain(df):
        df.collect()
        df.explain()
        return df

    monkeypatch.setattr(
        ScratchSpace,
        "store",
        lambda scratch, df: original_store(scratch, execute_and_explain(df)),
    )
    execute_and_explain(build_query(Dataset.load(session, data_dir), data_dir))
    final_plans = "".join(
        re.findall(
            r"== Final Plan ==(.*?)== Initial Plan ==",
            capsys.readouterr().out,
            re.DOTALL,
        )
    )
    assert re.search(rf"Join\(skew=true\) \[[^\]]*{join_key}#", final_plans)
    assert not re.search(r"Join \[segment#\d+\]", final_plans)
