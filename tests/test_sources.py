import logging
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelrank.functions.formats import WATCH_HEADER
from reelrank.sources.csv_files import write_csv
from reelrank.sources.parts import PartFolder
from reelrank.sources.schemas import RawKeyColumns
from reelrank.sources.scratch import materialize, shared_folder
from reelrank.sources.tables import Dataset, read_table, overwrite_table
from tests.tables import (
    make_edge_case_tables,
    day,
    collect_sorted_rows,
    table,
    make_watch_row,
)


@pytest.mark.parametrize("name", ["users", "items", "interactions"])
def test_csv_round_trip_preserves_values(spark, tmp_path, name):
    original_df = table(spark, name, make_edge_case_tables()[name])
    write_csv(original_df, f"{tmp_path}/{name}.csv")
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), name)
    ) == collect_sorted_rows(original_df)


def test_external_csv_columns_are_resolved_by_header(spark, tmp_path):
    header = b"item_id,user_id,device,last_watch_dt,total_dur,watched_pct\r\n"
    records = b"2,1,tv,2024-01-01,,72.0\r\n3,1,tv,2024-01-01,9223372036854775807.0,\r\n"
    (tmp_path / "interactions.csv").write_bytes(header + records)
    (tmp_path / "users.csv").write_bytes(
        b'user_id,age,income,sex,kids_flg\r\n1,"a ""b""",,"",1\r\n2,\0,b,c,\r\n'
    )
    data = Dataset.load(spark, str(tmp_path))
    assert collect_sorted_rows(data.interactions) == [
        (1, 2, day(0), None, 72),
        (1, 3, day(0), 2**63 - 1, None),
    ]
    assert collect_sorted_rows(data.users) == [
        (1, 'a "b"', None, "", 1),
        (2, "\0", "b", "c", None),
    ]
    assert data.items is None and data.unused is None


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_csv_values_are_preserved(spark, tmp_path, ending):
    lines = ["user_id,item_id", '1,"a\r\nb\nc"', "2,plain", "3,", '4,""', ""]
    (tmp_path / "target_users.csv").write_bytes(ending.join(lines).encode())
    actual = collect_sorted_rows(read_table(spark, str(tmp_path), "target_users"))
    assert actual == [(1, "a\r\nb\nc"), (2, "plain"), (3, None), (4, "")]


def test_large_users_csv_is_split_into_multiple_partitions(spark, tmp_path):
    lines = (f'{user},age_25_34,"income, {user}",М,0\n' for user in range(300_000))
    (tmp_path / "users.csv").write_text(
        "user_id,age,income,sex,kids_flg\n" + "".join(lines), encoding="utf-8"
    )
    partition_counts = (
        read_table(spark, str(tmp_path), "users")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 1
        and sum(count for _, count in partition_counts) == 300_000
    )


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    "line",
    [
        "1,2,soon,3,4",
        "1,2,2024-01-01,3,72.9",
        "1,2,2024-01-01,10.96,4",
        "1,2,2024-01-01",
    ],
)
def test_malformed_csv_record_raises_on_read(spark, tmp_path, line):
    (tmp_path / "interactions.csv").write_text(f"{WATCH_HEADER}\n{line}\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_table(spark, str(tmp_path), "interactions").collect()


def test_missing_csv_column_is_named_in_error(spark, tmp_path):
    (tmp_path / "interactions.csv").write_text(f"{WATCH_HEADER}\n")
    with pytest.raises(ValueError, match="uid"):
        read_table(spark, str(tmp_path), "interactions", RawKeyColumns(user="uid"))


def test_folder_name_can_contain_glob_characters(spark, tmp_path):
    folder = f"{tmp_path}/out[1]"
    assert collect_sorted_rows(overwrite_table(spark.range(1), folder, "ids")) == [(0,)]
    assert collect_sorted_rows(
        PartFolder(spark, f"{folder}/ids").read([1], "id bigint")
    ) == [(0,)]


def test_load_requires_interactions_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="interactions"):
        Dataset.load(spark, str(tmp_path))


def test_overwrite_replaces_table_and_logs_column_stats(spark, tmp_path, caplog):
    overwrite_table(
        table(spark, "interactions", [make_watch_row(1, 1)]),
        str(tmp_path),
        "interactions",
    )
    with caplog.at_level(logging.INFO, "reelrank"):
        overwrite_table(
            table(spark, "interactions", [make_watch_row(2, 2, duration=None)]),
            str(tmp_path),
            "interactions",
        )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "interactions")) == [
        make_watch_row(2, 2, duration=None)
    ]
    assert "interactions.user_id: bigint, 1 non-null" in caplog.messages
    assert "interactions.total_dur: bigint, 0 non-null" in caplog.messages


def test_failed_write_preserves_previous_version(spark, tmp_path):
    parts = PartFolder(spark, str(tmp_path))
    parts.replace(spark.range(2))
    with pytest.raises((Py4JJavaError, PySparkException)):
        parts.replace(spark.range(9).select((1 / (F.col("id") - 8)).alias("id")))
    assert collect_sorted_rows(parts.latest()) == [(0,), (1,)]


def test_add_part_is_idempotent(spark, tmp_path):
    parts = PartFolder(spark, str(tmp_path))
    for part_number, num_rows in [(0, 1), (1, 2), (1, 5)]:
        parts.add(part_number, spark.range(num_rows))
    assert collect_sorted_rows(parts.read(parts.numbers(), "id bigint")) == [
        (0,),
        (0,),
        (1,),
    ]


def test_materialize_writes_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
