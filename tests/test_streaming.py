"""Compare streaming jobs with batch SQL over the full input, covering out-of-order files, a crash and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from reelrank.queries import loading_sql
from reelrank.queries.presets import (
    SUBSTANTIAL_BY_SEGMENT,
    SUBSTANTIAL_POPULAR,
    UNSEEN_POPULAR,
)
from reelrank.sources.parts import PartFolder
from reelrank.streaming.ingest import IngestStream
from reelrank.streaming.newcomers import NewUserStream
from reelrank.streaming.popularity import PopularityStream
from reelrank.streaming.runner import StreamJob
from reelrank.streaming.state import BatchTable
from tests.compare import assert_matches_sql
from tests.tables import (
    make_edge_case_tables,
    day,
    collect_sorted_rows,
    make_watch_row,
    write_raw_file,
)

JOBS = {
    "popularity": (
        lambda *args: PopularityStream(*args, SUBSTANTIAL_POPULAR),
        loading_sql.CURRENT_POPULAR_ITEMS,
    ),
    "newcomers": (NewUserStream, loading_sql.DAILY_NEW_USERS),
    "ingest": (IngestStream, loading_sql.DISTINCT_VALID_LINES),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_sql_after_crash_and_restarts(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    make_job, sql = JOBS[name]
    monkeypatch.setattr(StreamJob, "merge_every", 2)
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "output")
    table_name = make_job(spark, output_dir).table
    rows = make_edge_case_tables()[table_name]

    def write_input_file(file_index):
        write_raw_file(
            input_dir / f"{file_index}.parquet", table_name, rows[file_index::4]
        )

    def process_available_files():
        return make_job(spark, output_dir).catch_up(str(input_dir), files_per_batch=1)

    write_input_file(0)
    assert process_available_files().count() > 0

    original_add = PartFolder.add

    def add_and_crash(*args):
        original_add(*args)
        raise OSError("a made-up crash after the batch's first write")

    write_input_file(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartFolder, "add", add_and_crash)
        process_available_files()

    write_input_file(2)
    write_input_file(3)
    assert_matches_sql(process_available_files().toArrow(), sql, awkward_folder)
    assert_matches_sql(process_available_files().toArrow(), sql, awkward_folder)


def test_late_event_updates_user_first_seen_date(spark, tmp_path):
    job = NewUserStream(spark, str(tmp_path / "output"))
    input_dir = tmp_path / "arrivals"
    write_raw_file(
        input_dir / "first.parquet", "interactions", [make_watch_row(1, 1, 5)]
    )
    assert collect_sorted_rows(job.catch_up(str(input_dir))) == [(day(5), 1, 1)]
    write_raw_file(
        input_dir / "late.parquet",
        "interactions",
        [make_watch_row(1, 1, 2), make_watch_row(1, 2, 5)],
    )
    assert collect_sorted_rows(job.catch_up(str(input_dir))) == [
        (day(2), 1, 1),
        (day(5), 1, 0),
    ]


def test_state_access_is_limited_to_users_in_current_batch(spark, tmp_path):
    job = NewUserStream(spark, str(tmp_path / "output"))
    input_dir = tmp_path / "arrivals"
    write_raw_file(
        input_dir / "first.parquet",
        "interactions",
        [make_watch_row(user, 1, 0) for user in range(5000)],
    )
    job.catch_up(str(input_dir))
    write_raw_file(
        input_dir / "second.parquet",
        "interactions",
        [make_watch_row(user, 1, 1) for user in range(4950, 5050)],
    )
    query = job.start(str(input_dir))
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (
        100,
        5050,
    ) and state_metrics.customMetrics["rocksdbGetCount"] < 500
    assert collect_sorted_rows(job.result()) == [
        (day(0), 5000, 5000),
        (day(1), 100, 50),
    ]


def test_invalid_lines_are_quarantined_once(spark, tmp_path):
    lines = make_edge_case_tables()["watch_lines"][:5]
    write_raw_file(tmp_path / "arrivals" / "lines.parquet", "watch_lines", lines)
    job = IngestStream(spark, str(tmp_path / "output"))
    for _ in range(2):
        assert job.catch_up(str(tmp_path / "arrivals")).count() == 0
    assert collect_sorted_rows(job.quarantine()) == [*lines[:2], *lines[3:]]


def test_compaction_limits_files_read_per_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", grows=True, merge_every=3)
    for batch_id in range(20):
        assert len(table.before(batch_id).inputFiles()) <= 5
        table.add(batch_id, spark.range(batch_id, batch_id + 1))
    assert len(table.before(18).inputFiles()) == 2
    assert collect_sorted_rows(table.current()) == [
        (batch_id,) for batch_id in range(20)
    ]


@pytest.mark.parametrize("model", [SUBSTANTIAL_BY_SEGMENT, UNSEEN_POPULAR])
def test_popularity_stream_rejects_personalized_models(spark, tmp_path, model):
    with pytest.raises(ValueError, match="one list for everybody"):
        PopularityStream(spark, str(tmp_path), model)
