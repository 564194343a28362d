"""Clean the raw users, items and interactions tables. Each step is a projection: no rows are dropped or shuffled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import RUSSIAN_TO_LATIN, canonical_list, transliterate
from reelrank.functions.watches import watched_pct

# Per-column fill values for nulls in the cleaned tables.
USER_FILL_VALUES = {
    "age": "age_unknown",
    "income": "income_unknown",
    "sex": "unknown",
    "kids_flg": -1,
}
ITEM_FILL_VALUES = {
    "title_orig": "None",
    "release_year": 2020,
    "countries": "Россия",
    "for_kids": -1,
    "age_rating": 0,
    "studios": "Unknown",
    "directors": "Unknown",
    "actors": "Unknown",
    "description": "-",
    "keywords": "Unknown",
}

# Map the Cyrillic sex codes to their Latin transliterations and to the codes analysts use.
SEX_TRANSLITERATION = {"м": "m", "ж": "zh"}
ANALYST_SEX_CODES = {"М": "M", "Ж": "F"}

# Release years are bucketed by decade within these bounds, with an open-ended bucket on each side.
FIRST_DECADE, LAST_DECADE = 1920, 2020
MAX_CHILD_AGE_RATING = 12

# Default feature values that rankers use for unknown users and items.
MISSING_VALUE_DEFAULTS = {
    **USER_FILL_VALUES,
    **ITEM_FILL_VALUES,
    "genres": "genres_unknown",
    "release_year_cat": f"{LAST_DECADE}_inf",
    "for_kids_rating": -1,
}


def release_decade(year: Column) -> Column:
    """Bucket a release year into ``inf_1920``, a decade such as ``1990-2000``, or ``2020_inf``."""
    decade_start = year - year % 10
    return (
        F.when(year < FIRST_DECADE, f"inf_{FIRST_DECADE}")
        .when(year >= LAST_DECADE, f"{LAST_DECADE}_inf")
        .otherwise(
            F.concat(
                decade_start.cast("string"),
                F.lit("-"),
                (decade_start + 10).cast("string"),
            )
        )
    )


def clean_users(
    users: DataFrame, letters: Mapping[str, str] = RUSSIAN_TO_LATIN
) -> DataFrame:
    """Fill nulls in user profiles and transliterate ``sex`` to lowercase Latin letters. Idempotent."""
    return users.fillna(USER_FILL_VALUES).withColumn(
        "sex", transliterate(F.col("sex"), letters)
    )


def clean_items(items: DataFrame) -> DataFrame:
    """Fill nulls in the catalogue, normalize text and list columns, and add the release decade and child rating."""
    is_child_friendly = (F.col("age_rating") <= MAX_CHILD_AGE_RATING).cast("int")
    return (
        items.withColumn(
            "for_kids_rating",
            F.coalesce(
                is_child_friendly, F.lit(MISSING_VALUE_DEFAULTS["for_kids_rating"])
            ),
        )
        .fillna(ITEM_FILL_VALUES)
        .withColumns(
            {
                "title": F.lower("title"),
                "directors": F.lower("directors"),
                "countries": canonical_list(F.col("countries")),
                "studios": canonical_list(F.col("studios")),
                "release_year_cat": release_decade(F.col("release_year")),
            }
        )
        .select(*items.columns, "release_year_cat", "for_kids_rating")
    )


def clean_interactions(log: DataFrame) -> DataFrame:
    """Cast ``last_watch_dt`` to a date and ``watched_pct`` to an integer, filling missing percentages with 0."""
    return log.withColumns(
        {
            "last_watch_dt": F.to_date("last_watch_dt"),
            "watched_pct": watched_pct().cast("int"),
        }
    )


def analyst_users(users: DataFrame) -> DataFrame:
    """Clean user profiles for analysts, with ``sex`` coded as ``M`` or ``F`` and a boolean ``kids_flg``."""
    filled = users.fillna({**USER_FILL_VALUES, "sex": "sex_unknown", "kids_flg": 0})
    return filled.replace(ANALYST_SEX_CODES, subset=["sex"]).withColumn(
        "kids_flg", F.col("kids_flg") != 0
    )


def analyst_items(items: DataFrame) -> DataFrame:
    """Clean the catalogue for analysts, with a boolean ``for_kids`` and the release decade instead of the year."""
    cleaned = clean_items(items.fillna({"for_kids": 0}))
    return cleaned.withColumn("for_kids", F.col("for_kids") != 0).drop(
        "release_year", "for_kids_rating"
    )
