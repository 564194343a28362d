"""Path utilities built on the Hadoop FileSystem API, so that they work on any storage Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_GLOB_METACHARACTERS = re.compile(r"[*?\[\]{}\\]")
_UNKNOWN_SIZE = 2**63 - 1


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def literal_path(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers match it literally."""
    return _GLOB_METACHARACTERS.sub(r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{literal_path(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def largest_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest input of ``df``. Uses plan statistics, so no job is triggered."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


class TemporaryFolder:
    """A randomly named subfolder of ``parent``, deleted by ``remove`` or on exit. ``parent`` is left intact."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/reelrank-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
