"""Locate, read and write the tables in a data folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.sources.csv_files import read_csv
from reelrank.sources.files import exists, literal_path
from reelrank.sources.parts import PartFolder
from reelrank.sources.schemas import TABLE_ALIASES, SCHEMAS, RawKeyColumns
from reelrank.sources.scratch import materialize

logger = logging.getLogger(__name__)


def read_raw_file(
    spark: SparkSession, path: str, name: str, keys: RawKeyColumns = RawKeyColumns()
) -> DataFrame:
    """Read raw table ``name`` with canonical column names: as CSV if ``path`` ends in ``.csv``, else as Parquet."""
    schema = keys.raw_schema(name)
    df = (
        read_csv(spark, path, schema)
        if path.endswith(".csv")
        else spark.read.schema(schema).parquet(path)
    )
    return df.toDF(*StructType.fromDDL(SCHEMAS[name]).names)


def read_optional_table(
    spark: SparkSession,
    folder: str,
    name: str,
    keys: RawKeyColumns = RawKeyColumns(),
    parse_once: bool = False,
) -> DataFrame | None:
    """Read a table from a versioned ``name/`` folder, ``name.parquet`` or ``name.csv``; return ``None`` if absent.

    With ``parse_once``, CSV is first materialized as Parquet, for callers that scan the table many times.
    """
    part_folder = PartFolder(spark, f"{folder}/{name}")
    if part_folder.numbers():
        return part_folder.latest()
    for stem in (name, *TABLE_ALIASES.get(name, ())):
        for path in (f"{folder}/{stem}.parquet", f"{folder}/{stem}.csv"):
            if exists(spark, path):
                df = read_raw_file(spark, literal_path(path), name, keys)
                return materialize(df) if parse_once and path.endswith(".csv") else df
    return None


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    keys: RawKeyColumns = RawKeyColumns(),
    parse_once: bool = False,
) -> DataFrame:
    """Like ``read_optional_table``, but raise ``FileNotFoundError`` if the table is missing."""
    df = read_optional_table(spark, folder, name, keys, parse_once)
    if df is None:
        raise FileNotFoundError(f"no table {name!r} in {folder}")
    return df


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several required tables."""
    return [read_table(spark, folder, name) for name in names]


def overwrite_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` in ``folder`` with ``df`` and return the written table.

    Logs each column's type and non-null count, using metrics collected during the write.
    """
    observation = Observation()
    non_null_counts = [F.count(df[index]) for index in range(len(df.columns))]
    observed_df = df.observe(
        observation,
        F.count("*").alias("rows"),
        F.array(*non_null_counts).alias("filled"),
    )
    written_df = PartFolder(df.sparkSession, f"{folder}/{name}").replace(observed_df)
    metrics = observation.get
    logger.info("%s: %d rows", name, metrics["rows"])
    for (column, dtype), non_null in zip(df.dtypes, metrics["filled"], strict=True):
        logger.info("%s.%s: %s, %d non-null", name, column, dtype, non_null)
    return written_df


@dataclass(frozen=True)
class Dataset:
    """Model training data: interactions plus optional user profiles, item catalogue and negative examples."""

    interactions: DataFrame
    users: DataFrame | None = None
    items: DataFrame | None = None
    unused: DataFrame | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, keys: RawKeyColumns = RawKeyColumns()
    ) -> Dataset:
        """Load the tables from a raw or preprocessed folder. Only ``interactions`` is required."""
        interactions = read_table(spark, folder, "interactions", keys, parse_once=True)
        optional_tables = ("users", "items", "unused")
        return cls(
            interactions,
            **{
                name: read_optional_table(spark, folder, name, keys, parse_once=True)
                for name in optional_tables
            },
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the available tables, keyed by name."""
        return {name: df for name, df in vars(self).items() if df is not None}

    def renamed(self, column_mapping: Mapping[str, str]) -> Dataset:
        """Return a copy with source columns renamed to canonical names, e.g. ``{"uid": "user_id"}``."""
        return Dataset(
            **{
                name: df.withColumnsRenamed(dict(column_mapping))
                for name, df in self.tables().items()
            }
        )

    def with_interactions(self, interactions: DataFrame) -> Dataset:
        """Return a copy with the given interactions and the same side tables."""
        return replace(self, interactions=interactions)
