"""The run log: a Parquet table with one row per training or search run."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.literal import create_local_table

_RUN_LOG_SCHEMA = (
    "run_id string, job string, elapsed_seconds double, "
    "metrics map<string, double>, params map<string, string>"
)


def log_run(
    spark: SparkSession,
    path: str,
    job: str,
    metrics: Mapping[str, float],
    params: Mapping[str, object],
    elapsed_seconds: float,
) -> None:
    """Append a run with its metrics, parameters and elapsed time."""
    string_params = {name: str(value) for name, value in params.items()}
    run_df = create_local_table(
        spark,
        [(uuid.uuid4().hex, job, elapsed_seconds, dict(metrics), string_params)],
        _RUN_LOG_SCHEMA,
    )
    run_df.withColumn("finished_at", F.current_timestamp()).write.mode(
        "append"
    ).parquet(path)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read all logged runs."""
    return spark.read.schema(f"{_RUN_LOG_SCHEMA}, finished_at timestamp").parquet(path)
