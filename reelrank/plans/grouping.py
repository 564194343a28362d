"""Grid search over the profile attributes and lookback window used to compute group popularity.

Configurations are not fitted separately. Interactions are counted once by full profile, and each coarser grouping is
rolled up from that small aggregate. Users are joined to recommendations only on items they watched.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.arrays import precision_sum
from reelrank.functions.watches import within_days
from reelrank.operators.features import UNKNOWN
from reelrank.operators.folds import FoldPlan, Folds
from reelrank.operators.joins import salted_join
from reelrank.operators.ranking import STABLE_DECIMALS, order_by_score_desc, top_n
from reelrank.sources.literal import create_local_table
from reelrank.sources.run_log import log_run
from reelrank.sources.scratch import ScratchSpace, materialize
from reelrank.sources.tables import read_tables

_FILL_VALUES = {"kids_flg": "0"}
_PARAM_COLUMNS = ("attributes", "days")


def _with_profile(
    df: DataFrame, users: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    fields = (
        F.coalesce(F.col(c).cast("string"), F.lit(_FILL_VALUES.get(c, UNKNOWN))).alias(
            c
        )
        for c in attributes
    )
    joined = salted_join(df, users.select("user_id", *attributes), ["user_id"])
    return joined.select(*df.columns, F.struct(*fields).alias("profile"))


def _explode_grouping_sets(subsets: Sequence[Sequence[str]]) -> Column:
    """Explode ``profile`` into one row per subset, with names in ``attributes`` and their values in ``group``."""

    def build_grouping_set(subset: Sequence[str]) -> Column:
        values = F.array(*(F.col("profile")[name] for name in subset)).cast(
            "array<string>"
        )
        return F.struct(
            F.lit(",".join(subset)).alias("attributes"), values.alias("group")
        )

    return F.inline(F.array(*map(build_grouping_set, subsets)))


def _count_by_window(
    folds: Folds, users: DataFrame, attributes: Sequence[str], windows: Sequence[int]
) -> DataFrame:
    """Count training rows per ``fold_start``, ``days``, ``profile`` and ``item_id``."""
    watch_date = F.col("last_watch_dt")
    train_end_dates = folds.log.agg(
        *(F.max(F.when(watch_date < start, watch_date)) for start in folds.starts)
    ).first()
    earliest_end_date = min(filter(None, train_end_dates), default=None)
    recent = folds.train(folds.starts[-1]).filter(
        within_days(max(windows) + 1, earliest_end_date)
    )
    with_profiles = _with_profile(
        recent.select("user_id", "item_id", watch_date), users, attributes
    )
    daily = with_profiles.groupBy("profile", "item_id", watch_date)
    fold_windows = [
        F.when(
            within_days(days + 1, train_end) & (watch_date < start),
            F.struct(F.lit(start).alias("fold_start"), F.lit(days).alias("days")),
        )
        for start, train_end in zip(folds.starts, train_end_dates, strict=True)
        for days in windows
    ]
    window_counts = daily.count().select(
        "*", F.inline(F.array_compact(F.array(*fold_windows)))
    )
    return window_counts.groupBy("fold_start", "days", "profile", "item_id").agg(
        F.sum("count").alias("score")
    )


def _scores(
    folds: Folds,
    users: DataFrame,
    subsets: Sequence[Sequence[str]],
    windows: Sequence[int],
    n: int,
) -> DataFrame:
    """Compute MAP averaged across folds, as ``score``, for each configuration with at least one hit."""
    with ScratchSpace(users.sparkSession) as workspace:
        keys = ["fold_start", *_PARAM_COLUMNS, "group"]
        counts = _count_by_window(folds, users, subsets[-1], windows).select(
            "*", _explode_grouping_sets(subsets)
        )
        top_items = top_n(
            counts.groupBy(*keys, "item_id").agg(F.sum("score").alias("score")),
            keys,
            order_by_score_desc(),
            n,
        )

        relevant_counts = (
            folds.test_pairs()
            .groupBy("fold_start", "user_id")
            .agg(F.count("*").alias("n_relevant"))
        )
        test_users = workspace.store(_with_profile(relevant_counts, users, subsets[-1]))
        n_users = dict(test_users.groupBy("fold_start").count().collect())
        profiles = (
            test_users.select("fold_start", "profile")
            .distinct()
            .select("*", _explode_grouping_sets(subsets))
        )
        recs = workspace.store(
            profiles.join(top_items, ["fold_start", "attributes", "group"]).drop(
                "group", "score"
            )
        )

        ground_truth = workspace.store(
            folds.test_pairs().join(test_users, ["fold_start", "user_id"])
        )
        hits = salted_join(
            ground_truth, recs, ["fold_start", "profile", "item_id"], "inner"
        )
        ranks = F.collect_list("rank").alias("hits")
        user_hits = hits.groupBy(
            *_PARAM_COLUMNS, "fold_start", "user_id", "n_relevant"
        ).agg(ranks)
        user_weight = F.coalesce(
            *(
                F.when(F.col("fold_start") == start, 1 / count)
                for start, count in n_users.items()
            )
        )
        score = F.sum(
            user_weight * precision_sum(F.col("hits")) / F.col("n_relevant")
        ) / len(n_users)
        return materialize(user_hits.groupBy(*_PARAM_COLUMNS).agg(score.alias("score")))


def search_groups(
    spark: SparkSession,
    data_folder: str,
    attributes: Sequence[str],
    windows: Sequence[int],
    plan: FoldPlan,
    run_log: str,
    n: int = 10,
) -> DataFrame:
    """Evaluate group popularity for every subset of ``attributes`` and every lookback in ``windows`` (in days).

    Returns ``attributes`` (comma-separated), ``days`` and ``map<n>``. The metric is computed as in ``validate`` and is
    null if no fold has a test user. The best configuration is appended to the run log.
    """
    if not attributes or not windows:
        raise ValueError("there is nothing to try")
    start_time, metric = time.monotonic(), f"map{n}"
    interactions, users = read_tables(spark, data_folder, "interactions", "users")
    names, windows, folds = (
        sorted(set(attributes)),
        sorted(set(windows)),
        plan.cut(interactions),
    )
    subsets = [
        subset for size in range(len(names) + 1) for subset in combinations(names, size)
    ]
    configs = [(",".join(subset), days) for subset in subsets for days in windows]
    scores = dict.fromkeys(configs)
    if not folds.test_pairs().isEmpty():
        nonzero_scores = {
            (row.attributes, row.days): row.score
            for row in _scores(folds, users, subsets, windows, n).collect()
        }
        scores = {config: nonzero_scores.get(config, 0.0) for config in configs}
        best_config = max(
            configs, key=lambda config: round(scores[config], STABLE_DECIMALS)
        )
        params = {
            "data": data_folder,
            **dict(zip(_PARAM_COLUMNS, best_config, strict=True)),
        }
        log_run(
            spark,
            run_log,
            "search_groups",
            {metric: scores[best_config]},
            params,
            time.monotonic() - start_time,
        )
    rows = [(*config, score) for config, score in scores.items()]
    return create_local_table(
        spark, rows, f"attributes string, days int, {metric} double"
    )
