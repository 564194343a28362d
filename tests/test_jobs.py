import datetime as dt
import json
import logging
from pathlib import Path

import pytest

from reelrank import cli
from reelrank.models import Popular, SegmentPopular
from reelrank.plans.ingest import WatchHistory, ingest_lines, merge_deliveries
from reelrank.plans.preprocess import summarize_folder, preprocess
from reelrank.plans.serving import ServingPolicy
from reelrank.plans.submission import validate_submission, submit
from reelrank.plans.training import Experiment, train
from reelrank.sources.csv_files import write_csv
from reelrank.sources.literal import create_local_table
from reelrank.sources.run_log import read_runs
from reelrank.sources.submissions import explode_submission
from reelrank.sources.tables import read_raw_file, read_table
from tests.tables import collect_sorted_rows, table, make_item_row, make_watch_row

# (user, item, day of month, seconds watched, percent watched). The popularity model scores MAP@10 = 0.85 on this data.
DECEMBER_WATCHES = [
    (1, 1, 6, 4250, 72),
    (1, 2, 7, 4300, 90),
    (2, 1, 8, 4250, 72),
    (3, 3, 8, 4100, 25),
    (3, 4, 8, 5000, 30),
    (1, 5, 14, 3200, 72),
    (1, 3, 18, 4100, 10),
    (2, 4, 19, 5000, 30),
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    tables = {
        "interactions": [
            (user, item, dt.date(2021, 12, day), *rest)
            for user, item, day, *rest in DECEMBER_WATCHES
        ],
        "users": [
            (user, "age_25_34", None, sex, 1) for user, sex in enumerate("МЖМЖ", 1)
        ],
        "items": [make_item_row(item) for item in range(1, 6)],
        "target_users": [(3, None), (4, "[]"), (9, "[0]")],
    }
    for name, rows in tables.items():
        write_csv(table(spark, name, rows), f"{raw_dir}/{name}.csv")
    return str(raw_dir)


def test_train_evaluates_holdout_and_logs_run(spark, raw, tmp_path):
    summary = train(
        spark, raw, Experiment(ServingPolicy(Popular(days=10))), str(tmp_path)
    ).summary
    assert summary == {"map10": pytest.approx(0.85)}
    train(
        spark,
        raw,
        Experiment(ServingPolicy(Popular(days=10)), truth="test"),
        str(tmp_path),
    )
    runs = {
        run.params["truth"]: run for run in read_runs(spark, str(tmp_path)).collect()
    }
    assert (
        runs["all"].metrics == summary
        and runs["all"].params["lineup.recommender.days"] == "10"
    )
    assert runs["test"].metrics["map10"] == pytest.approx(
        ((1 / 3 + 2 / 5) / 2 + 1 / 4) / 2
    )
    assert runs["test"].elapsed_seconds > 0


def test_preprocess_jobs_run_separately_and_are_idempotent(spark, raw, tmp_path):
    output_dir = str(tmp_path)
    preprocess(spark, ["items", "interactions"], raw, output_dir)
    assert collect_sorted_rows(summarize_folder(spark, output_dir)) == [
        ("interactions", 8, 3),
        ("items", 5, None),
    ]
    unwatched_pairs = collect_sorted_rows(
        preprocess(spark, ["unused"], "nowhere", output_dir)["unused"]
    )
    assert unwatched_pairs == [(1, 4), (2, 2), (2, 3), (2, 5), (3, 1), (3, 2), (3, 5)]
    preprocess(spark, ["interactions"], raw, output_dir)
    assert collect_sorted_rows(summarize_folder(spark, output_dir)) == [
        ("interactions", 8, 3),
        ("items", 5, None),
        ("unused", 7, 3),
    ]
    with pytest.raises(ValueError, match="unknown jobs"):
        preprocess(spark, ["ratings"], raw, output_dir)


def test_submission_covers_three_user_tiers_and_round_trips(spark, raw, tmp_path):
    policy = ServingPolicy(
        Popular(days=1), Popular(days=2), SegmentPopular(days=30), n=2, min_train_pct=80
    )
    output_path = tmp_path / "submission.csv"
    submission_df = submit(
        spark, raw, f"{raw}/target_users.csv", policy, str(output_path)
    )
    assert collect_sorted_rows(submission_df) == [
        (3, "warm", [2]),
        (4, "cold_profile", [1, 4]),
        (9, "cold", [3, 4]),
    ]
    lines = {
        line
        for part in output_path.glob("part-*")
        for line in part.read_text().splitlines()
    }
    assert lines == {"user_id,item_id", "3,[2]", '4,"[1, 4]"', '9,"[3, 4]"'}
    exploded_df = explode_submission(
        read_raw_file(spark, str(output_path), "target_users")
    )
    assert collect_sorted_rows(exploded_df) == [
        (3, 1, 2),
        (4, 1, 1),
        (4, 2, 4),
        (9, 1, 3),
        (9, 2, 4),
    ]


@pytest.mark.parametrize(
    ("lists", "message"),
    [([(1, [1])], "1 lists for 2"), ([(1, [1]), (2, None)], "null")],
)
def test_incomplete_submission_fails_validation(spark, lists, message):
    with pytest.raises(ValueError, match=message):
        validate_submission(
            create_local_table(spark, lists, "user_id int, item_ids array<int>"),
            spark.range(2),
        )


def test_ingest_writes_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic test data.
    lines = [
        "user_id,item_id,last_watch_dt,total_dur,watched_pct",
        "1,2,2024-01-01,3000,50.0",
        "1,2",
        None,
    ]
    lines_df = table(
        spark,
        "watch_lines",
        [(i, "a.csv", dt.datetime(2024, 1, 2), line) for i, line in enumerate(lines)],
    )
    ingest_lines(lines_df, str(tmp_path))
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "interactions")) == [
        make_watch_row(1, 2)
    ]
    quarantine_df = read_table(spark, str(tmp_path), "quarantine")
    assert collect_sorted_rows(
        quarantine_df.select("line_id", "file_name", "line")
    ) == [(2, "a.csv", "1,2"), (3, "a.csv", None)]


def create_raw_lines_df(spark, *lines):
    """Create a ``watch_lines`` DataFrame of synthetic lines, all received on the same date."""
    return table(
        spark,
        "watch_lines",
        [(i, "a.csv", dt.datetime(2024, 1, 2), line) for i, line in enumerate(lines)],
    )


def test_ingest_appends_batches_idempotently(spark, tmp_path):
    for user in (1, 2, 1):
        ingest_lines(
            create_raw_lines_df(spark, f"{user},2,2024-01-01,3000,50", f"junk {user}"),
            str(tmp_path),
        )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "interactions")) == [
        make_watch_row(1, 2),
        make_watch_row(2, 2),
    ]
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "quarantine").select("line")
    ) == [("junk 1",), ("junk 2",)]


def test_merges_distinct_batches_with_same_date_and_size(spark, tmp_path):
    history = WatchHistory(spark, str(tmp_path))
    for user in (1, 2, 1):
        merge_deliveries(
            history, create_raw_lines_df(spark, f"{user},2,2024-01-01,3000,50")
        )
    assert collect_sorted_rows(history.read()) == [
        make_watch_row(1, 2),
        make_watch_row(2, 2),
    ]
    assert len(list((tmp_path / "batches").iterdir())) == 2


@pytest.mark.parametrize("compact_every", [1, 2, 9])
def test_history_ignores_stale_and_duplicate_batches_across_restarts(
    spark, tmp_path, compact_every
):
    newer = [make_watch_row(1, 1, 9), make_watch_row(3, 3, 9)]
    older = [
        make_watch_row(1, 1, 7),
        make_watch_row(2, 2, 1),
        make_watch_row(3, 3, 9, None),
    ]
    for batch_id, batch in [
        ("tuesday", newer),
        ("monday", older),
        ("monday", older),
        ("resent", older),
    ]:
        history = WatchHistory(spark, str(tmp_path), compact_every)
        history.load(
            table(
                spark,
                "interactions",
                [
                    make_watch_row(1, 1, 4),
                    make_watch_row(1, 1, 5),
                    make_watch_row(2, 2, 5),
                ],
            )
        )
        history.merge(table(spark, "interactions", batch), batch_id)
        assert collect_sorted_rows(history.read()) == [
            make_watch_row(1, 1, 9),
            make_watch_row(2, 2, 5),
            make_watch_row(3, 3, 9),
        ]
    assert len(list((tmp_path / "batches").iterdir())) == 3


def test_cli_runs_preprocess_train_and_search(spark, raw, tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    run_log_dir = str(tmp_path / "runs")
    cli.main(
        ["preprocess", "--data", raw, "--output", data_dir, "--jobs", "interactions"]
    )
    common_args = [
        "--data",
        data_dir,
        "--model",
        '{"type": "Popular"}',
        "--test-size",
        "0.3",
        "--run-log",
        run_log_dir,
    ]
    cli.main(["train", *common_args])
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "map10": pytest.approx(0.85)
    }
    cli.main(
        [
            "search",
            *common_args,
            "--space",
            '{"days": {"low": 1, "high": 10, "step": 9}, "min_dur": null}',
        ]
    )
    (best_run,) = read_runs(spark, run_log_dir).filter("job = 'search'").collect()
    assert (best_run.params["lineup.recommender.days"], best_run.params["trials"]) == (
        "10",
        "2",
    )


def test_cli_supports_custom_key_columns_and_string_ids(spark, tmp_path, capsys):
    input_lines = [
        "{4},{3},2021-12-{2:02},i{1},u{0}\n".format(*row) for row in DECEMBER_WATCHES
    ]
    (tmp_path / "interactions.csv").write_text(
        "watched_pct,total_dur,dd,iid,uid\n" + "".join(input_lines)
    )
    (tmp_path / "asked.csv").write_text("iid,uid\n,u9\n")
    key_args = [
        "--user-column",
        "uid",
        "--item-column",
        "iid",
        "--date-column",
        "dd",
        "--text-ids",
    ]
    common_args = ["--data", str(tmp_path), "--model", '{"type": "Popular"}', *key_args]
    cli.main(
        ["train", *common_args, "--test-size", "0.3", "--run-log", f"{tmp_path}/runs"]
    )
    assert json.loads(capsys.readouterr().out) == {"map10": pytest.approx(0.85)}
    cli.main(
        [
            "submit",
            *common_args,
            "--template",
            f"{tmp_path}/asked.csv",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    output_lines = {
        line
        for part in (tmp_path / "out").glob("part-*")
        for line in part.read_text().splitlines()
    }
    assert output_lines == {"uid,iid", 'u9,"[i3, i4, i5]"'}


def test_cli_refresh_fits_ranking_factors_and_rejects_other_model_types(
    spark, raw, tmp_path
):
    common_args = [
        "refresh",
        "--data",
        raw,
        "--output",
        f"{tmp_path}/model",
        "--days",
        "1",
        "--model",
    ]
    cli.main(
        [
            *common_args,
            '{"type": "RankingFactors", "factors": 2, "loss": {"epochs": 1}}',
        ]
    )
    vectors_df = read_table(spark, f"{tmp_path}/model", "ranking_vectors")
    assert {
        (row.side, len(row.vector)) for row in vectors_df.collect() if row.vector
    } == {("user_id", 3), ("item_id", 3)}
    with pytest.raises(SystemExit, match="RankingFactors"):
        cli.main([*common_args, '{"type": "Popular"}'])
