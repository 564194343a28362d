"""User and item coverage: ID overlap between tables, warm and cold users, and daily active and new counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import build_membership_flags

WARM = "warm"
COLD_PROFILE = "cold_profile"
COLD = "cold"


def id_overlap(interactions: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Return one row with the count and share of distinct IDs found in both tables and in each table only."""
    in_interactions = F.col("watched")
    in_features = F.col("featured")
    conditions = {
        "both": in_interactions & in_features,
        "only_watched": ~in_features,
        "only_features": ~in_interactions,
    }
    return build_membership_flags(key, watched=interactions, featured=features).agg(
        F.count("*").alias("n_total"),
        *(
            F.count_if(condition).alias(f"n_{name}")
            for name, condition in conditions.items()
        ),
        *(
            F.avg(condition.cast("int")).alias(f"share_{name}")
            for name, condition in conditions.items()
        ),
    )


def assign_user_tiers(
    targets: DataFrame, interactions: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Assign each distinct target user a ``tier``.

    Users with interactions are ``WARM``, those found only in ``profiles`` are ``COLD_PROFILE``, and the rest ``COLD``.
    """
    profiles = targets.limit(0) if profiles is None else profiles
    flags = build_membership_flags(
        "user_id", asked=targets, watched=interactions, profiled=profiles
    ).filter("asked")
    tier = (
        F.when(F.col("watched"), WARM)
        .when(F.col("profiled"), COLD_PROFILE)
        .otherwise(COLD)
    )
    return flags.select("user_id", tier.alias("tier"))


def target_coverage(
    targets: DataFrame, interactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row with the count and share of target users with interactions, and of those with a profile."""
    flags = build_membership_flags(
        "user_id", asked=targets, warm=interactions, profiled=profiles
    ).filter("asked")
    return flags.agg(
        F.count("*").alias("n_targets"),
        *(F.count_if(name).alias(f"n_{name}") for name in ("warm", "profiled")),
        *(
            F.avg(F.col(name).cast("int")).alias(f"share_{name}")
            for name in ("warm", "profiled")
        ),
    )


def activity_distribution(targets: DataFrame, interactions: DataFrame) -> DataFrame:
    """Count target users by number of interactions, excluding users with none."""
    activity = interactions.groupBy("user_id").agg(F.count("*").alias("n_interactions"))
    return (
        activity.join(targets, "user_id", "semi")
        .groupBy("n_interactions")
        .agg(F.count("*").alias("n_users"))
    )


def daily_active_and_new_counts(
    interactions: DataFrame, key: str, active_col: str, new_col: str
) -> DataFrame:
    """Count the distinct active IDs (``active_col``) and first-seen IDs (``new_col``) per day.

    The set collected per ID is bounded by the number of calendar days, regardless of the ID's row count.
    """
    days_per_id = interactions.groupBy(key).agg(
        F.sort_array(F.collect_set("last_watch_dt")).alias("days")
    )
    active_days = days_per_id.select(
        F.posexplode("days").alias("earlier_days", "last_watch_dt")
    )
    return active_days.groupBy("last_watch_dt").agg(
        F.count("*").alias(active_col),
        F.count_if(F.col("earlier_days") == 0).alias(new_col),
    )


def validate_recommendations(
    candidates: DataFrame, targets: DataFrame, n: int
) -> DataFrame:
    """Count each model's missing lists, unrequested lists and requested lists shorter than ``n``.

    ``ok`` is true when there are no missing or unrequested lists.
    """
    lists = candidates.groupBy("user_id", "model_name").agg(
        F.count_distinct("item_id").alias("length")
    )
    flagged = lists.join(
        targets.select("user_id", F.lit(True).alias("asked")), "user_id", "left"
    )
    counts = flagged.groupBy("model_name").agg(
        F.count("*").alias("n_lists"),
        F.count("asked").alias("n_served"),
        F.count_if(F.col("asked") & (F.col("length") < n)).alias("n_short"),
    )
    n_missing = F.col("n_asked") - F.col("n_served")
    n_extra = F.col("n_lists") - F.col("n_served")
    return counts.withColumn("n_asked", targets.agg(F.count("*")).scalar()).select(
        "model_name",
        "n_asked",
        "n_lists",
        n_missing.alias("n_missing"),
        n_extra.alias("n_extra"),
        "n_short",
        ((n_missing == 0) & (n_extra == 0)).alias("ok"),
    )
