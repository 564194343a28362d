"""Parquet tables with atomic appends and overwrites."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.sources.files import literal_path, glob_paths
from reelrank.sources.literal import create_local_table

_APPENDED_PREFIX = "appended."


def read_parts(
    spark: SparkSession, base_path: str, part_paths: Sequence[str], schema: str
) -> DataFrame:
    """Read the ``schema`` columns from Parquet parts under ``base_path``. The result is empty if no parts are given."""
    if not part_paths:
        return create_local_table(spark, [], schema)
    df = (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*map(literal_path, part_paths))
    )
    return df.select(StructType.fromDDL(schema).names)


@dataclass(frozen=True)
class PartFolder:
    """A folder of numbered Parquet parts, each an appended batch or a full version of a table.

    Each write goes to its own subfolder and is committed only once Spark writes the ``_SUCCESS`` marker. Readers
    therefore never see partial writes, a failed job leaves the previous table intact, and a replayed batch is
    detected by its number. Nothing is deleted here; old versions are left to the storage retention policy.
    """

    spark: SparkSession
    path: str

    def folders(self) -> dict[int, str]:
        """Return the paths of the committed parts, keyed by part number."""
        success_markers = glob_paths(self.spark, self.path, "part=*/_SUCCESS")
        part_paths = (marker.removesuffix("/_SUCCESS") for marker in success_markers)
        return {
            int(path.rpartition("part=")[2].partition("_")[0]): path
            for path in part_paths
        }

    def numbers(self) -> list[int]:
        """Return the committed part numbers in ascending order."""
        return sorted(self.folders())

    def has_tag(self, tag: str) -> bool:
        """Return whether any committed part has this tag."""
        return any(path.endswith(f"_{tag}") for path in self.folders().values())

    def add(
        self,
        part_number: int,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        tag: str | None = None,
    ) -> None:
        """Write ``rows`` as the given part, unless that part is already committed."""
        if part_number not in self.folders():
            part_name = "_".join(
                filter(None, [f"{part_number:08d}", uuid.uuid4().hex[:8], tag])
            )
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(
                f"{self.path}/part={part_name}", partitionBy=list(partition_by)
            )

    def read(self, part_numbers: Iterable[int], schema: str) -> DataFrame:
        """Read the given parts as one DataFrame, which is empty if no parts are given."""
        committed_paths = self.folders()
        return read_parts(
            self.spark,
            self.path,
            [committed_paths[number] for number in part_numbers],
            schema,
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the latest version and read it back."""
        self.add(max(self.numbers(), default=0) + 1, rows)
        return self.latest()

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append ``rows`` to the latest version, using ``batch_name`` as an idempotency key."""
        if not self.has_tag(_APPENDED_PREFIX + batch_name):
            self.add(
                max(self.numbers(), default=0) + 1,
                rows,
                tag=_APPENDED_PREFIX + batch_name,
            )

    def latest(self) -> DataFrame:
        """Read the latest version, including all batches appended to it."""
        current_paths = []
        for _, path in sorted(self.folders().items()):
            current_paths = (
                [*current_paths, path]
                if _APPENDED_PREFIX in path.rpartition("/")[2]
                else [path]
            )
        if not current_paths:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return self.spark.read.parquet(*map(literal_path, current_paths))
