"""Training job: fit a serving policy on a holdout split or folds, evaluate it with MAP, and log the run."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models.specs import flatten_params
from reelrank.operators.accuracy import with_average_precision
from reelrank.operators.audience import WARM
from reelrank.operators.folds import FoldPlan
from reelrank.operators.holdout import Holdout
from reelrank.operators.ranking import union_with_label, union_all
from reelrank.plans.serving import FittedServingPolicy, ServingPolicy
from reelrank.session import run_concurrently
from reelrank.sources.run_log import log_run
from reelrank.sources.schemas import RawKeyColumns
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import Dataset

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Experiment:
    """A serving policy and its evaluation settings.

    With ``truth="all"``, a recommended item is a hit if it appears in any of the user's interactions,
    which also rewards items watched in the training set. With ``truth="test"``, only test rows count.
    """

    lineup: ServingPolicy
    split: Holdout | FoldPlan = Holdout()
    truth: str = "all"

    def __post_init__(self) -> None:
        if self.truth not in ("all", "test"):
            raise ValueError("truth must be 'all' or 'test'")

    @property
    def metric(self) -> str:
        """The main model's metric name. Fallback models use the same name prefixed with ``fallback_``."""
        return f"map{self.lineup.n}"


@dataclass(frozen=True)
class Split:
    """Training rows and test user-item pairs. ``name`` is ``holdout`` or the fold's start date."""

    train: DataFrame
    test: DataFrame
    name: str = "holdout"


@dataclass(frozen=True)
class Evaluation:
    """Experiment results: ``split, tier, item_ids`` and ``ap`` per test user, and the fitted models per split."""

    users: DataFrame
    metric: str
    fitted: Mapping[str, FittedServingPolicy]

    @property
    def metrics(self) -> DataFrame:
        """MAP (``value``) and user count (``n_users``) per split and ``metric``, omitting metrics with no users."""
        metric_name = F.when(F.col("tier") == WARM, self.metric).otherwise(
            f"fallback_{self.metric}"
        )
        grouped = self.users.groupBy("split", metric_name.alias("metric"))
        return grouped.agg(F.avg("ap").alias("value"), F.count("*").alias("n_users"))

    @cached_property
    def summary(self) -> dict[str, float]:
        """The unweighted mean of each metric across folds."""
        rows = self.metrics.collect()
        metric_names = sorted({row.metric for row in rows})
        return {
            name: fmean(row.value for row in rows if row.metric == name)
            for name in metric_names
        }


def make_splits(interactions: DataFrame, plan: Holdout | FoldPlan) -> list[Split]:
    """Build the holdout split, or one split per fold, logging each fold's row counts.

    Returns a single empty split if the interaction history is too short for any fold.
    """
    if isinstance(plan, Holdout):
        return [Split(*plan.split(interactions))]
    folds = plan.cut(interactions)
    for fold_stats in folds.stats().collect():
        logger.info("fold %s", fold_stats.asDict())
    splits = [
        Split(folds.train(start), folds.test(start), str(start))
        for start in folds.starts
    ]
    return splits or [Split(interactions.limit(0), folds.test_pairs())]


def evaluate(
    data: Dataset, experiment: Experiment, splits: list[Split] | None = None
) -> Evaluation:
    """Fit on each split's training rows, recommend for its test users, and score all splits in a single join."""
    policy = experiment.lineup
    splits = splits or make_splits(data.interactions, experiment.split)

    def fit_and_serve(split: Split) -> tuple[FittedServingPolicy, DataFrame]:
        fitted = policy.fit(policy.train_rows(data.with_interactions(split.train)))
        return fitted, fitted.serve(split.test).select(
            F.lit(split.name).alias("split"), "*"
        )

    models, recommendations = zip(
        *run_concurrently(data.interactions.sparkSession, fit_and_serve, splits),
        strict=True,
    )
    test_pairs = union_with_label("split", {split.name: split.test for split in splits})
    ground_truth = data.interactions if experiment.truth == "all" else test_pairs
    scored = with_average_precision(union_all(recommendations), ground_truth, ["split"])
    fitted_by_split = {
        split.name: model for split, model in zip(splits, models, strict=True)
    }
    return Evaluation(materialize(scored), experiment.metric, fitted_by_split)


def train(
    spark: SparkSession,
    data_folder: str,
    experiment: Experiment,
    run_log: str,
    allow_empty: bool = False,
    keys: RawKeyColumns = RawKeyColumns(),
) -> Evaluation:
    """Evaluate an experiment on a data folder and append its metrics, parameters and duration to the run log.

    Raises ``ValueError`` if no user can be evaluated, unless ``allow_empty`` is set.
    """
    start_time = time.monotonic()
    evaluation = evaluate(Dataset.load(spark, data_folder, keys), experiment)
    if not evaluation.summary and not allow_empty:
        raise ValueError("no user can be evaluated")
    params = {"data": data_folder, **flatten_params(experiment)}
    log_run(
        spark,
        run_log,
        "train",
        evaluation.summary,
        params,
        time.monotonic() - start_time,
    )
    return evaluation


def compare_experiments(
    spark: SparkSession,
    data_folder: str,
    experiments: Mapping[str, Experiment],
    run_log: str,
    keys: RawKeyColumns = RawKeyColumns(),
) -> dict[str, Evaluation]:
    """Evaluate named experiments concurrently and log one run for each. Shared splits are built only once."""
    data = Dataset.load(spark, data_folder, keys)
    plans = {experiment.split for experiment in experiments.values()}
    splits_by_plan = {plan: make_splits(data.interactions, plan) for plan in plans}

    def run_experiment(name: str) -> tuple[str, Evaluation, dict[str, float], float]:
        start_time = time.monotonic()
        evaluation = evaluate(
            data, experiments[name], splits_by_plan[experiments[name].split]
        )
        return name, evaluation, evaluation.summary, time.monotonic() - start_time

    evaluations = {}
    # Jobs can't append to the same table concurrently, so log the runs after all of them have finished.
    for name, evaluation, metrics, elapsed in run_concurrently(
        spark, run_experiment, experiments
    ):
        params = {
            "data": data_folder,
            "name": name,
            **flatten_params(experiments[name]),
        }
        log_run(spark, run_log, "compare", metrics, params, elapsed)
        evaluations[name] = evaluation
    return evaluations
