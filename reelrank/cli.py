"""Command-line interface: ``python -m reelrank <job> ...``. Models are specified as JSON, inline or in a file."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from reelrank.models import RankingFactors, Recommender
from reelrank.models.specs import recommender_from_spec
from reelrank.operators.folds import RecentFolds
from reelrank.operators.holdout import Holdout
from reelrank.plans.embeddings import store_embeddings
from reelrank.plans.grouping import search_groups
from reelrank.plans.preprocess import JOBS, summarize_folder, preprocess
from reelrank.plans.refreshing import REFRESH_EPOCHS, refresh_model
from reelrank.plans.samplers import Interval, ParzenSampler
from reelrank.plans.serving import ServingPolicy
from reelrank.plans.submission import submit
from reelrank.plans.training import Experiment, train
from reelrank.plans.tuning import search
from reelrank.plans.validation import validate
from reelrank.session import build_session
from reelrank.sources.schemas import RawKeyColumns
from reelrank.sources.tables import Dataset
from reelrank.streaming.ingest import IngestStream
from reelrank.streaming.newcomers import NewUserStream
from reelrank.streaming.popularity import PopularityStream

STREAMS = {
    "ingest": IngestStream,
    "newcomers": NewUserStream,
    "popularity": PopularityStream,
}


def load_json_object(text: str) -> dict:
    """Load a JSON object from ``text``, which is either inline JSON or a file path."""
    return json.loads(
        text
        if text.lstrip().startswith("{")
        else Path(text).read_text(encoding="utf-8")
    )


def model(text: str) -> Recommender:
    """Build a recommender from a JSON spec."""
    try:
        return recommender_from_spec(load_json_object(text))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_search_space(spec: object) -> object:
    if isinstance(spec, list):
        return [
            tuple(option) if isinstance(option, list) else option for option in spec
        ]
    if not isinstance(spec, dict):
        return spec
    low = spec["low"]
    high = spec["high"]
    step = spec.get("step", 1)
    if all(isinstance(number, int) for number in (low, high, step)) and not spec.get(
        "log"
    ):
        return range(low, high + 1, step)
    if "step" in spec:
        return [
            round(low + index * step, 12)
            for index in range(int(round((high - low) / step, 9)) + 1)
        ]
    return Interval(low, high, spec.get("log", False))


def search_space(text: str) -> dict:
    """Map each hyperparameter to a list, a fixed value, or an integer or float range like {"low": 2, "high": 7}."""
    return {
        name: _parse_search_space(spec) for name, spec in load_json_object(text).items()
    }


def _keys(args: argparse.Namespace) -> RawKeyColumns:
    return RawKeyColumns(
        args.user_column, args.item_column, args.date_column, args.text_ids
    )


def _build_lineup(args: argparse.Namespace) -> ServingPolicy:
    return ServingPolicy(
        args.model, args.fallback, args.profile_fallback, args.n, args.min_train_pct
    )


def _build_experiment(args: argparse.Namespace) -> Experiment:
    split = Holdout(args.test_size) if args.folds is None else RecentFolds(args.folds)
    return Experiment(_build_lineup(args), split, args.truth)


def _run_preprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the raw tables and sample negative examples."""
    preprocess(spark, args.jobs, args.data, args.output)
    summarize_folder(spark, args.output).show()


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and evaluate models on a holdout or weekly folds, and log the run."""
    print(
        json.dumps(
            train(
                spark,
                args.data,
                _build_experiment(args),
                args.run_log,
                keys=_keys(args),
            ).summary
        )
    )


def _run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a hyperparameter search and log the best trial."""
    sampler = ParzenSampler() if args.adaptive else None
    options = {
        "seed": args.seed,
        "keys": _keys(args),
        "sampler": sampler,
        "journal": args.journal,
    }
    result = search(
        spark,
        args.data,
        _build_experiment(args),
        args.space,
        args.trials,
        args.run_log,
        **options,
    )
    result.table().show(args.trials)


def _run_segment_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search profile attributes and time windows for segment popularity, and log the best combination."""
    scores = search_groups(
        spark,
        args.data,
        args.attributes,
        args.days,
        RecentFolds(args.folds),
        args.run_log,
    )
    scores.show(scores.count(), truncate=False)


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report a model's MAP and novelty on weekly folds."""
    dataset = Dataset.load(spark, args.data, _keys(args))
    validate(dataset, args.model, RecentFolds(args.folds), args.n, args.run_log).show(
        args.folds
    )


def _run_submit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write recommendations for each user in a submission template."""
    submit(
        spark, args.data, args.template, _build_lineup(args), args.output, _keys(args)
    )


def _run_embeddings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a factor model's user and item embeddings."""
    store_embeddings(spark, args.data, args.model, args.output)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continue training a saved RankingFactors model on recent users, or fit a new one if none exists."""
    if not isinstance(args.model, RankingFactors):
        raise SystemExit("only a model of type RankingFactors can be refreshed")
    refresh_model(
        args.model,
        Dataset.load(spark, args.data, _keys(args)),
        args.output,
        args.days,
        args.epochs,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over a directory of incoming Parquet files."""
    STREAMS[args.job](spark, args.output).start(
        args.data, args.interval
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per job. The selected job's handler is stored in ``args.run``."""
    key_args, output_args, model_args, serving_args, experiment_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    for column in ("user", "item", "date"):
        key_args.add_argument(
            f"--{column}-column",
            default=getattr(RawKeyColumns, column),
            help="its name in the raw files",
        )
    key_args.add_argument(
        "--text-ids", action="store_true", help="read user and item ids as text"
    )
    output_args.add_argument("--output", required=True, help="the folder to write to")
    model_args.add_argument(
        "--model",
        type=model,
        required=True,
        help='such as {"type": "Popular", "days": 7}',
    )
    model_args.add_argument("-n", type=int, default=10, help="the length of a list")
    serving_args.add_argument(
        "--fallback", type=model, help="the model for users without train rows"
    )
    serving_args.add_argument(
        "--profile-fallback",
        type=model,
        help="the model for those of them with a profile",
    )
    serving_args.add_argument(
        "--min-train-pct",
        type=int,
        default=0,
        help="train only on rows watched this far",
    )
    split_group = experiment_args.add_mutually_exclusive_group(required=True)
    split_group.add_argument(
        "--test-size", type=float, help="the latest share of rows to hold out"
    )
    split_group.add_argument("--folds", type=int, help="the number of weekly folds")
    experiment_args.add_argument(
        "--truth",
        choices=("all", "test"),
        default="all",
        help="the rows that count as hits",
    )
    experiment_args.add_argument(
        "--run-log", required=True, help="the table that runs are appended to"
    )

    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_job(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        job_parser.add_argument("--data", required=True, help="the folder to read from")
        job_parser.set_defaults(run=handler)
        return job_parser

    add_job("preprocess", _run_preprocess, output_args).add_argument(
        "--jobs", nargs="+", choices=JOBS, default=JOBS
    )
    add_job("train", _run_train, key_args, model_args, serving_args, experiment_args)
    search_parser = add_job(
        "search", _run_search, key_args, model_args, serving_args, experiment_args
    )
    search_parser.add_argument(
        "--space", type=search_space, required=True, help=search_space.__doc__
    )
    search_parser.add_argument("--trials", type=int, default=10)
    search_parser.add_argument("--seed", type=int, default=0)
    search_parser.add_argument(
        "--adaptive",
        action="store_true",
        help="propose later trials from earlier scores",
    )
    search_parser.add_argument(
        "--journal", help="a folder for the scores, from which a rerun goes on"
    )
    segment_parser = add_job("search-groups", _run_segment_search)
    segment_parser.add_argument(
        "--attributes",
        nargs="+",
        required=True,
        help="the profile columns to choose from",
    )
    segment_parser.add_argument(
        "--days", nargs="+", type=int, required=True, help="the windows to choose from"
    )
    segment_parser.add_argument("--folds", type=int, default=3)
    segment_parser.add_argument("--run-log", required=True)
    validate_parser = add_job("validate", _run_validate, key_args, model_args)
    validate_parser.add_argument("--folds", type=int, default=3)
    validate_parser.add_argument("--run-log")
    add_job(
        "submit", _run_submit, key_args, model_args, serving_args, output_args
    ).add_argument("--template", required=True)
    add_job("embeddings", _run_embeddings, model_args, output_args)
    refresh_parser = add_job("refresh", _run_refresh, key_args, model_args, output_args)
    refresh_parser.add_argument(
        "--days", type=int, required=True, help="how many days the stored model lacks"
    )
    refresh_parser.add_argument("--epochs", type=int, default=REFRESH_EPOCHS)
    stream_parser = add_job("stream", _run_stream, output_args)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--interval",
        help='such as "5 minutes"; without it, stop once the folder is drained',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    args.run(build_session(args.master), args)
