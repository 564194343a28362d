"""Intermediate tables stored in the cluster's shared checkpoint folder, so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

ZSTD_WRITE_OPTIONS = {"compression": "zstd"}
# Check the size after every row; by default Parquet buffers 100 rows before its first check.
LARGE_ROW_WRITE_OPTIONS = {
    **ZSTD_WRITE_OPTIONS,
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, shared_folder(spark)).path


class ScratchSpace:
    """Temporary storage for one computation's intermediate tables, deleted when the ``with`` block exits.

    Results needed after the block must be written elsewhere first, for example with ``materialize``.
    """

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(spark, shared_folder(spark))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame backed by the written files."""
        return self._write(rows, {})

    def store_compact(self, rows: DataFrame) -> DataFrame:
        """Like ``store``, but with zstd compression for smaller files and slightly slower reads."""
        return self._write(rows, ZSTD_WRITE_OPTIONS)

    def store_packed(self, rows: DataFrame) -> DataFrame:
        """Like ``store``, but tuned for multi-megabyte rows so that writers and readers buffer only a few."""
        return self._write(rows, LARGE_ROW_WRITE_OPTIONS)

    def _write(self, rows: DataFrame, options: Mapping[str, object]) -> DataFrame:
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        rows.write.options(**options).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        """Delete all tables in this scratch space."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. The files are kept until the application exits.

    This truncates the lineage of a reused DataFrame and gives the planner its actual size. That matters for an
    aggregate joined on a skewed key: once materialized, it is broadcast if it is small, and otherwise adaptive
    query execution can split the skewed join.
    """
    return ScratchSpace(rows.sparkSession).store(rows)
