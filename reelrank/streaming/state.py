"""State storage for streaming jobs, laid out so that per-batch work doesn't grow with the number of batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.files import glob_paths
from reelrank.sources.parts import PartFolder, read_parts

COMPACTION_INTERVAL = 8


@dataclass(frozen=True)
class BatchTable:
    """A table with the given ``schema``, stored as one part per batch ID, starting at 0.

    If ``grows`` is set, the table is append-only and uses tiered compaction: every ``merge_every`` parts are also
    written as a single part at the next level. The rows of n batches then span about log n parts, and each row is
    rewritten about log n times. No directory listed during a batch holds more than ``merge_every`` parts.
    """

    spark: SparkSession
    path: str
    schema: str
    grows: bool = False
    partition_by: Sequence[str] = ()
    merge_every: int = COMPACTION_INTERVAL

    def add(self, part_id: int, df: DataFrame) -> None:
        """Write a batch unless it already exists, then compact if due. At level 0, ``part_id`` is the batch ID."""
        self._store(0, part_id, df)
        level = 0
        while self.grows and (part_id + 1) % self.merge_every == 0:
            level = level + 1
            part_id = part_id // self.merge_every
            self._store(level, part_id, self._read(self._folders(level, [part_id])))

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows of one batch, or an empty DataFrame if ``batch_id`` is negative."""
        return self._read(self._folders(0, [batch_id] if batch_id >= 0 else []))

    def before(self, end_id: int) -> DataFrame:
        """Return the rows of all batches with an ID less than ``end_id``."""
        folders, level = [], 0
        while end_id:
            folders += self._folders(
                level, range(end_id - end_id % self.merge_every, end_id)
            )
            level = level + 1
            end_id = end_id // self.merge_every
        return self._read(folders)

    def count(self) -> int:
        """Return the number of completed batches."""
        for group_path in reversed(
            glob_paths(self.spark, self.path, "level=0/group=*")
        ):
            if batch_ids := PartFolder(self.spark, group_path).numbers():
                return batch_ids[-1] + 1
        return 0

    def current(self) -> DataFrame:
        """Return the rows of all batches if the table is append-only, otherwise those of the latest batch."""
        return self.before(self.count()) if self.grows else self.batch(self.count() - 1)

    def _group(self, level: int, part_id: int) -> PartFolder:
        return PartFolder(
            self.spark,
            f"{self.path}/level={level}/group={part_id // self.merge_every:012d}",
        )

    def _store(self, level: int, part_id: int, df: DataFrame) -> None:
        self._group(level, part_id).add(
            part_id, df.hint("rebalance", *self.partition_by), self.partition_by
        )

    def _folders(self, level: int, part_ids: Sequence[int]) -> list[str]:
        """Return the folders of the given parts in one group, using lower-level parts for any not yet compacted."""
        committed = self._group(level, part_ids[0]).folders() if part_ids else {}
        folders = []
        for part_id in part_ids:
            if part_id in committed:
                folders.append(committed[part_id])
            elif level > 0:
                folders += self._folders(
                    level - 1,
                    range(part_id * self.merge_every, (part_id + 1) * self.merge_every),
                )
            else:
                raise FileNotFoundError(f"batch {part_id} is missing from {self.path}")
        return folders

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return read_parts(self.spark, self.path, folders, self.schema)
