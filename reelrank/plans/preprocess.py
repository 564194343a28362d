"""Preprocess raw tables into datasets for training and analysis."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.cleaning import (
    analyst_items,
    analyst_users,
    clean_interactions,
    clean_items,
    clean_users,
)
from reelrank.operators.ranking import union_with_label
from reelrank.operators.sampling import sample_unwatched
from reelrank.session import run_concurrently
from reelrank.sources.tables import read_optional_table, read_table, overwrite_table

_CLEANERS = {
    "users": clean_users,
    "items": clean_items,
    "interactions": clean_interactions,
}
_ANALYST_CLEANERS = {
    "users": analyst_users,
    "items": analyst_items,
    "interactions": clean_interactions,
}

JOBS = (*_CLEANERS, "unused")


def _store_cleaned(
    spark: SparkSession,
    cleaners: Mapping[str, Callable],
    raw_folder: str,
    output_folder: str,
) -> dict[str, DataFrame]:
    def clean_and_write(name: str) -> tuple[str, DataFrame]:
        return name, overwrite_table(
            cleaners[name](read_table(spark, raw_folder, name)), output_folder, name
        )

    return dict(run_concurrently(spark, clean_and_write, cleaners))


def preprocess(
    spark: SparkSession,
    jobs: Collection[str],
    raw_folder: str,
    output_folder: str,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Run the selected ``JOBS`` and return the tables they wrote. Other tables in the output folder are unchanged.

    ``users``, ``items`` and ``interactions`` each clean the raw table of the same name. ``unused`` reads the
    cleaned tables from the output folder, so it can run on its own.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {JOBS}")
    cleaners = {name: cleaner for name, cleaner in _CLEANERS.items() if name in jobs}
    tables = _store_cleaned(spark, cleaners, raw_folder, output_folder)
    if "unused" in jobs:
        tables["unused"] = store_unused(spark, output_folder, output_folder, seed=seed)
    return tables


def store_unused(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    samples_per_user: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample unwatched items per user as negative examples for the rankers, and write them to ``unused``."""
    interactions = read_table(spark, data_folder, "interactions")
    items = read_table(spark, data_folder, "items")
    return overwrite_table(
        sample_unwatched(interactions, items, samples_per_user, seed),
        output_folder,
        "unused",
    )


def summarize_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and distinct users of each table in a preprocessed folder."""
    tables = {
        name: table
        for name in JOBS
        if (table := read_optional_table(spark, folder, name)) is not None
    }
    if not tables:
        raise FileNotFoundError(f"no tables in {folder}")

    def summarize_table(table: DataFrame) -> DataFrame:
        n_users = (
            F.count_distinct("user_id")
            if "user_id" in table.columns
            else F.lit(None).cast("bigint")
        )
        return table.agg(F.count("*").alias("n_rows"), n_users.alias("n_users"))

    return union_with_label(
        "table_name", {name: summarize_table(table) for name, table in tables.items()}
    )


def export_for_analysts(
    spark: SparkSession, raw_folder: str, output_folder: str
) -> dict[str, DataFrame]:
    """Write and return the analyst-facing versions of the three cleaned tables."""
    return _store_cleaned(spark, _ANALYST_CLEANERS, raw_folder, output_folder)
