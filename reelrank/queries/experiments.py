"""Training runs, hyperparameter searches and validation studies. The holdout is the last 30% of the interaction log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models import (
    BoostedRanker,
    ConfidenceFactors,
    Factors,
    ItemNeighbours,
    RankBlend,
    RankingFactors,
    RankingLoss,
    Recommender,
    SegmentPopular,
    TwoStage,
    TwoStep,
)
from reelrank.operators.audience import WARM
from reelrank.operators.features import UNKNOWN
from reelrank.operators.folds import FoldPlan, LastDayFold, RecentFolds
from reelrank.operators.ranking import union_with_label, union_all
from reelrank.plans import validation
from reelrank.plans.depth import compare_in_depth
from reelrank.plans.grouping import search_groups
from reelrank.plans.refreshing import evaluate_refresh
from reelrank.plans.samplers import Interval, ParzenSampler
from reelrank.plans.serving import ServingPolicy
from reelrank.plans.training import Evaluation, Experiment, compare_experiments, train
from reelrank.plans.tuning import Search, search
from reelrank.queries import presets
from reelrank.queries.presets import POPULAR, RANKER_CATEGORIES
from reelrank.sources.scratch import create_scratch_dir
from reelrank.sources.tables import Dataset

TWO_STAGE = ServingPolicy(
    TwoStage(
        models=(
            presets.SUBSTANTIAL_BY_SEGMENT,
            Factors(factors=20, pct_low=10, pct_high=90, weighted=True),
        ),
        ranker=BoostedRanker(
            ("score_0", "score_1"), RANKER_CATEGORIES, ("countries", "genres")
        ),
        weights=(0.2, 0.8),
        sample=0.5,
    ),
    fallback=presets.SUBSTANTIAL_POPULAR,
    min_train_pct=10,
)


def _validate(
    spark: SparkSession, folder: str, recommender: Recommender, plan: FoldPlan
) -> DataFrame:
    return validation.validate(
        Dataset.load(spark, folder),
        recommender,
        plan,
        run_log=create_scratch_dir(spark),
    )


def _evaluate_on_holdout(
    spark: SparkSession, folder: str, policy: ServingPolicy
) -> Evaluation:
    return train(spark, folder, Experiment(policy), run_log=create_scratch_dir(spark))


def _select_user_scores(evaluation: Evaluation) -> DataFrame:
    return evaluation.users.select(
        "user_id", (F.col("tier") == WARM).alias("warm"), "item_ids", "ap"
    )


def train_popular_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout MAP@10 for the recent popularity model."""
    return _evaluate_on_holdout(spark, folder, ServingPolicy(POPULAR)).metrics.select(
        F.col("value").alias("map10"), "n_users"
    )


def train_segment_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAP@10 for segment popularity on warm users and for overall popularity on cold users."""
    policy = ServingPolicy(presets.STRICT_BY_SEGMENT, fallback=presets.STRICT_POPULAR)
    return _evaluate_on_holdout(spark, folder, policy).metrics.drop("split")


def train_blend_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAP@10 for a blend of segment and overall popularity that excludes seen items, and for its fallback."""
    blend = RankBlend((presets.UNSEEN_BY_SEGMENT, presets.UNSEEN_POPULAR), depth=10)
    return _evaluate_on_holdout(
        spark, folder, ServingPolicy(blend, fallback=POPULAR)
    ).metrics.drop("split")


def train_popular_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAP@10 for recent popularity on each of the last three weekly folds, and the mean across folds."""
    experiment = Experiment(ServingPolicy(POPULAR), RecentFolds(folds=3))
    evaluation = train(
        spark, folder, experiment, run_log=create_scratch_dir(spark), allow_empty=True
    )
    mean_map10 = F.lit(evaluation.summary.get("map10")).cast("double")
    return evaluation.metrics.select(
        F.to_date("split").alias("fold_start"),
        "n_users",
        F.col("value").alias("map10"),
        mean_map10.alias("mean_map10"),
    )


def train_factor_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return recommendations and AP per test user for a factor model with a popularity fallback.

    The factor model is trained on partial watches.
    """
    policy = ServingPolicy(
        Factors(factors=50, pct_low=10, pct_high=90), fallback=POPULAR
    )
    return _select_user_scores(_evaluate_on_holdout(spark, folder, policy))


def train_featured_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return recommendations and AP per test user for a watch-weighted factor model with a popularity fallback.

    The model uses age, sex and genres as side features and may recommend partially watched items again.
    """
    model = replace(
        presets.WIDE_FACTORS, user_features=("age", "sex"), item_features=("genres",)
    )
    return _select_user_scores(
        _evaluate_on_holdout(spark, folder, ServingPolicy(model, fallback=POPULAR))
    )


def train_weighted_segment_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend for each test user with a watch-weighted factor model, using segment popularity for cold users."""
    policy = ServingPolicy(
        presets.WIDE_FACTORS, fallback=presets.SUBSTANTIAL_BY_SEGMENT, min_train_pct=10
    )
    return _select_user_scores(_evaluate_on_holdout(spark, folder, policy)).drop("ap")


def train_two_step_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Re-rank popular items with a watched/unwatched classifier and return recommendations and AP per test user."""
    ranker = BoostedRanker(
        numeric=("release_year",), categorical=("age", "sex", "content_type")
    )
    return _select_user_scores(
        _evaluate_on_holdout(
            spark, folder, ServingPolicy(TwoStep((POPULAR,), ranker), fallback=POPULAR)
        )
    )


def train_two_stage_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main training job: segment and factor candidates, a learned re-ranker and a cold-user fallback."""
    return _select_user_scores(_evaluate_on_holdout(spark, folder, TWO_STAGE))


def compare_ranking_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Train 10-factor WARP and BPR models on partial watches and return their biases, factors and MAP@10."""

    def build_experiment(loss: str) -> Experiment:
        model = RankingFactors(
            factors=10, pct_low=10, pct_high=90, loss=RankingLoss(loss, max_sampled=10)
        )
        return Experiment(ServingPolicy(model, fallback=POPULAR), truth="test")

    def extract_factors(evaluation: Evaluation) -> DataFrame:
        model = evaluation.fitted["holdout"].models[WARM]
        score = evaluation.summary.get("map10")
        tables = {"user": model.user_factors, "item": model.item_factors}
        factors = union_with_label(
            "entity",
            {entity: df.toDF("id", "bias", "factors") for entity, df in tables.items()},
        )
        float_factors = factors.select(
            "entity",
            "id",
            F.col("bias").cast("float"),
            F.col("factors").cast("array<float>"),
        )
        return float_factors.withColumn("map10", F.lit(score).cast("double"))

    evaluations = compare_experiments(
        spark,
        folder,
        {loss: build_experiment(loss) for loss in ("warp", "bpr")},
        create_scratch_dir(spark),
    )
    return union_with_label(
        "loss",
        {loss: extract_factors(evaluation) for loss, evaluation in evaluations.items()},
    )


def compare_factor_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare 10-factor matrix factorisation methods by MAP@10 on warm users' held-out watches of unseen items."""
    models = {
        "svd": Factors(exclude="learned"),
        "warp": RankingFactors(exclude="learned", loss=RankingLoss("warp")),
        "bpr": RankingFactors(exclude="learned", loss=RankingLoss("bpr")),
        "least_squares": ConfidenceFactors(
            exclude="learned", confidence=0.1, penalty=10
        ),
    }
    experiments = {
        name: Experiment(ServingPolicy(model, fallback=POPULAR), truth="test")
        for name, model in models.items()
    }
    evaluations = compare_experiments(
        spark, folder, experiments, create_scratch_dir(spark)
    )
    metrics = union_with_label(
        "model", {name: evaluation.metrics for name, evaluation in evaluations.items()}
    )
    return metrics.filter(F.col("metric") == "map10").select(
        "model", F.col("value").alias("map10"), "n_users"
    )


def compare_catalogue_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compare full-catalogue rankings by AUC, reciprocal rank and recall at 10, 100 and 1,000 on held-out watches."""
    models = {
        loss: RankingFactors(loss=RankingLoss(loss)) for loss in ("warp", "bpr")
    } | {"svd": Factors()}
    return compare_in_depth(Dataset.load(spark, folder), models, depths=(10, 100, 1000))


def refresh_ranking_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute final-week MAP@10 for a week-old WARP model, before and after updating it on the missed week's users."""
    return evaluate_refresh(
        RankingFactors(exclude="learned"),
        Dataset.load(spark, folder),
        7,
        presets.LIST_LENGTH,
    )


def tune_popular_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAP@10 for each popularity window from 2 to 7 days and flag the best one."""
    result = search(
        spark,
        folder,
        Experiment(ServingPolicy(POPULAR)),
        {"days": range(2, 8)},
        6,
        create_scratch_dir(spark),
    )
    return result.table().drop("trial")


def search_popular_params(spark: SparkSession, folder: str) -> DataFrame:
    """Run a 10-trial random search over the popularity window and both watch thresholds, reporting MAP@10."""
    search_space = {"days": range(2, 15), "min_pct": range(21), "min_dur": range(7001)}
    return search(
        spark,
        folder,
        Experiment(ServingPolicy(POPULAR)),
        search_space,
        10,
        create_scratch_dir(spark),
    ).table()


def _search_segments(
    spark: SparkSession, folder: str, n_trials: int, journal: str | None = None
) -> Search:
    search_space = {
        "days": range(2, 15),
        "min_pct": Interval(0, 100),
        "min_dur": Interval(100, 200_000, log=True),
    }
    experiment = Experiment(
        ServingPolicy(SegmentPopular(missing=UNKNOWN), fallback=POPULAR)
    )
    sampler = ParzenSampler(startup=10)
    return search(
        spark,
        folder,
        experiment,
        search_space,
        n_trials,
        create_scratch_dir(spark),
        sampler=sampler,
        journal=journal,
    )


def adaptive_segment_search(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the segment model on warm-user MAP@10 over 40 trials, sampling adaptively after the first 10."""
    return _search_segments(spark, folder, 40).table()


def resume_segment_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run the segment search for 12 trials, then resume it up to a total of 20.

    Trials flagged ``resumed`` are restored from the journal instead of being recomputed.
    """
    journal = create_scratch_dir(spark)
    _search_segments(spark, folder, 12, journal)
    result = _search_segments(spark, folder, 20, journal)
    return result.table().withColumn(
        "resumed", (F.col("trial") - 1).isin(result.resumed)
    )


def tune_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run a 4-trial random search over factor count and watched percentage range, reporting warm-user test MAP@10."""
    search_space = {
        "factors": range(10, 51, 10),
        "pct_low": range(0, 31, 10),
        "pct_high": range(70, 101, 10),
    }
    experiment = Experiment(ServingPolicy(Factors(), fallback=POPULAR), truth="test")
    return search(
        spark, folder, experiment, search_space, 4, create_scratch_dir(spark)
    ).table()


def tune_two_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Run a 5-trial random search over the two-stage model's components and fallback.

    Returns recommendations and AP per trial and test user.
    """
    search_space = {
        "days": range(2, 15),
        "n_factors": range(10, 51),
        "n_rounds": range(10, 31),
        "sample_share": Interval(0.3, 0.5),
    }
    aliases = {
        "days": ["models.0.days", "fallback.days"],
        "n_factors": ["models.1.factors"],
        "n_rounds": ["ranker.trees"],
        "sample_share": ["sample"],
    }
    result = search(
        spark,
        folder,
        Experiment(TWO_STAGE),
        search_space,
        5,
        create_scratch_dir(spark),
        aliases=aliases,
    )

    def get_trial_user_scores(index: int) -> DataFrame:
        is_best = F.lit(index == result.best).alias("is_best")
        return _select_user_scores(result.evaluation(index)).select(
            *result.labels(index), is_best, "*"
        )

    return union_all(map(get_trial_user_scores, range(len(result.trials))))


def search_socdem_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search popularity models over subsets of profile attributes and 7-, 14- and 30-day windows.

    Returns the mean MAP@10 across weekly folds for each combination.
    """
    attributes = ("age", "income", "kids_flg", "sex")
    return search_groups(
        spark,
        folder,
        attributes,
        (7, 14, 30),
        RecentFolds(folds=3),
        create_scratch_dir(spark),
    )


def baseline_last_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAP@10 and novelty for weekly popularity on the last day of interactions."""
    metrics = _validate(spark, folder, presets.WEEKLY_POPULAR, LastDayFold()).drop(
        "fold_start"
    )
    # A global aggregation returns exactly one row, even when there are no interactions and therefore no fold.
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns)).fillna(
        {"n_users": 0}
    )


def baseline_popular_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAP@10 and novelty for weekly popularity on three weekly folds."""
    return _validate(spark, folder, presets.WEEKLY_POPULAR, RecentFolds(folds=3))


def baseline_socdem_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAP@10 and novelty for popularity grouped by age, income and sex on three weekly folds."""
    return _validate(spark, folder, presets.WEEKLY_BY_GROUP, RecentFolds(folds=3))


def baseline_neighbours_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAP@10 and novelty for item kNN on three weekly folds, fitting on each fold's last 60 training days."""
    return _validate(spark, folder, ItemNeighbours(), RecentFolds(folds=3))


def cold_start_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare overall and segment popularity on the cold-start users in the holdout."""
    models = {
        "popular": presets.SUBSTANTIAL_POPULAR,
        "segment": presets.SUBSTANTIAL_BY_SEGMENT,
    }
    return validation.compare_cold_start(Dataset.load(spark, folder), models)


def segment_candidate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recall of the top 200 segment candidates on warm users' held-out watches."""
    return validation.candidate_coverage(
        Dataset.load(spark, folder), presets.SUBSTANTIAL_BY_SEGMENT, depth=200
    )


def factor_candidate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the warm-user recall of the 100 factor candidates that ``side_feature_rerank_holdout`` re-ranks."""
    return validation.candidate_coverage(
        Dataset.load(spark, folder), presets.WIDE_FACTORS, depth=100
    )


def side_feature_rerank_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Re-rank each warm user's factor candidates using user and item features, and evaluate on test rows only."""
    model = TwoStep(
        models=(presets.WIDE_FACTORS,),
        ranker=BoostedRanker(categorical=RANKER_CATEGORIES, text=("genres",), trees=30),
    )
    return validation.reranking_gain(
        Dataset.load(spark, folder), model, run_log=create_scratch_dir(spark)
    )
