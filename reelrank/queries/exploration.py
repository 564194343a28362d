"""Exploratory data analysis of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.watches import watched_pct
from reelrank.operators import audience, profiling
from reelrank.operators.cleaning import clean_items
from reelrank.operators.features import as_category
from reelrank.operators.ranking import union_with_label
from reelrank.operators.selection import exact_quantiles
from reelrank.sources.literal import create_local_table
from reelrank.sources.tables import read_table, read_tables

# Watch durations above this threshold (in seconds) are treated as logging errors.
LONG_WATCH_DURATION = 200_000
QUARTILES = (25, 50, 75)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with duplicate keys, missing values or outlier durations, as well as cold target users."""
    users, items, interactions, targets = read_tables(
        spark, folder, "users", "items", "interactions", "target_users"
    )
    title = F.lower("title")

    def count_rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("n_rows"))

    checks = {
        "repeated_user_id": profiling.count_duplicates(users, "user_id"),
        "repeated_item_id": profiling.count_duplicates(items, "item_id"),
        "repeated_title": profiling.count_duplicates(items, title),
        "repeated_title_orig": profiling.count_duplicates(items, "title_orig"),
        "repeated_title_pair": profiling.count_duplicates(items, title, "title_orig"),
        "repeated_watch": profiling.count_duplicates(
            interactions, "user_id", "item_id"
        ),
        "no_release_year": count_rows(items.filter(F.isnull("release_year"))),
        "no_countries": count_rows(items.filter(F.isnull("countries"))),
        "no_age_rating": count_rows(items.filter(F.isnull("age_rating"))),
        "long_watch": count_rows(
            interactions.filter(F.col("total_dur") > LONG_WATCH_DURATION)
        ),
        "cold_target": count_rows(
            targets.join(
                interactions.select("user_id").distinct(), "user_id", "left_anti"
            )
        ),
    }
    return union_with_label("check_name", checks)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row, non-null and distinct counts and the value range for every column of the three raw tables."""
    tables = read_tables(spark, folder, "users", "items", "interactions")
    profiles = dict(
        zip(
            ("viewers", "titles", "interactions"),
            map(profiling.profile_columns, tables),
            strict=True,
        )
    )
    return union_with_label("table_name", profiles)


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute value counts for the categorical columns."""
    users, items, interactions = read_tables(
        spark, folder, "users", "items", "interactions"
    )
    counts = {
        "viewers": profiling.value_counts(users, ["age", "income", "sex", "kids_flg"]),
        "titles": profiling.value_counts(
            items, ["content_type", "genres", "countries", "for_kids", "age_rating"]
        ),
        "interactions": profiling.value_counts(interactions, ["watched_pct"]),
    }
    return union_with_label("table_name", counts)


def catalogue_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Profile items with a missing original title, release year, country or age rating to guide imputation."""
    items = read_table(spark, folder, "items")
    nullable_columns = ("title_orig", "release_year", "countries", "age_rating")
    return profiling.profile_missing_values(
        items, nullable_columns, ["content_type", "genres", "countries", "age_rating"]
    )


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find items listed under multiple IDs by matching on content type, title, directors and countries."""
    items = clean_items(read_table(spark, folder, "items"))
    duplicates = profiling.find_duplicates(
        items, ["content_type", "title", "directors", "countries"], "item_id"
    )
    return duplicates.select(
        "item_id", "title", F.col("first_id").alias("first_item_id"), "group_size"
    )


def watch_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute equal-width histograms of watched percentage, non-outlier duration, watch date and release year."""
    interactions, items = read_tables(spark, folder, "interactions", "items")
    duration = F.col("total_dur")
    watch_measures = {
        "watched_pct": (watched_pct(), 10),
        "total_dur": (F.when(duration < LONG_WATCH_DURATION, duration), 50),
        "last_watch_dt": (F.unix_date("last_watch_dt"), 50),
    }
    item_measures = {"release_year": (F.col("release_year"), 40)}
    return profiling.compute_histograms(interactions, watch_measures).unionByName(
        profiling.compute_histograms(items, item_measures)
    )


def duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles of watch duration, used to choose duration thresholds."""
    quartiles = exact_quantiles(
        read_table(spark, folder, "interactions"), "total_dur", QUARTILES
    )
    return create_local_table(spark, quartiles.items(), "level int, total_dur double")


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of watch duration per content type in a single pass."""
    interactions, items = read_tables(spark, folder, "interactions", "items")
    enriched = interactions.join(items, "item_id", "left").withColumn(
        "content_type", as_category("content_type")
    )
    return profiling.approximate_quantiles(
        enriched, "content_type", "total_dur", QUARTILES
    )


def approx_item_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's row count and approximate distinct user count, using bounded memory per item."""
    return profiling.approximate_distinct(
        read_table(spark, folder, "interactions"), "item_id", "user_id", "n_users"
    )


def id_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap of user and item IDs between the interactions and the feature tables."""
    interactions, users, items = read_tables(
        spark, folder, "interactions", "users", "items"
    )
    overlaps = {
        "user": audience.id_overlap(interactions, users, "user_id"),
        "item": audience.id_overlap(interactions, items, "item_id"),
    }
    return union_with_label("entity", overlaps)


def target_user_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of target users with interactions and the share with a profile."""
    return audience.target_coverage(
        *read_tables(spark, folder, "target_users", "interactions", "users")
    )


def target_user_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Classify target users as warm, cold with a profile, or cold without a profile."""
    return audience.assign_user_tiers(
        *read_tables(spark, folder, "target_users", "interactions", "users")
    )


def target_activity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of interaction counts across warm target users."""
    return audience.activity_distribution(
        *read_tables(spark, folder, "target_users", "interactions")
    )


def release_year_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each release year's share of interactions, and the cumulative share in descending order of count."""
    interactions, items = read_tables(spark, folder, "interactions", "items")
    item_counts = (
        interactions.groupBy("item_id").count().join(clean_items(items), "item_id")
    )
    year_counts = item_counts.groupBy("release_year").agg(
        F.sum("count").alias("n_rows")
    )
    return profiling.add_cumulative_shares(year_counts, "release_year")


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count active and new users and items per day to quantify the cold-start problem."""
    interactions = read_table(spark, folder, "interactions")
    user_counts = audience.daily_active_and_new_counts(
        interactions, "user_id", "n_users", "n_new_users"
    )
    item_counts = audience.daily_active_and_new_counts(
        interactions, "item_id", "n_items", "n_new_items"
    )
    daily_counts = user_counts.join(item_counts, "last_watch_dt")
    return daily_counts.select(
        "last_watch_dt", "n_users", "n_items", "n_new_users", "n_new_items"
    )
