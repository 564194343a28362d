"""Size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.sources.literal import create_local_table

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row is in the 20% of ids held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping null ids, invalid labels and ids with conflicting labels."""
    label = F.col("label").cast("int")
    by_id = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1)).groupBy(
        "doc_id"
    )
    label_ranges = by_id.agg(F.min(label).alias("label"), F.max(label).alias("highest"))
    return label_ranges.filter(F.col("label") == F.col("highest")).drop("highest")


@dataclass(frozen=True)
class TrainingSampler:
    """Samples up to ``max_examples`` distinct texts and ``max_bytes`` in total. Each label gets half of both limits."""

    max_examples: int = 10_000
    max_bytes: int = 24 * 2**20
    seed: int = 0

    def draw(self, docs: DataFrame, labels: DataFrame) -> pa.Table:
        """Sample in seeded hash order, within the limits, and return untruncated ``text``, ``label`` and ``text_hash``."""
        sample_key = F.xxhash64(F.lit(self.seed), "text").alias("lot")
        doc_sizes = docs.select(
            "doc_id",
            sample_key,
            F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"),
        )
        labelled = (
            doc_sizes.distinct()
            .join(clean_labels(labels), "doc_id")
            .select("lot", "size", "label")
            .distinct()
        )
        negatives, positives = (
            labelled.filter(F.col("label") == label)
            .orderBy("lot")
            .limit(self.max_examples // 2)
            for label in (0, 1)
        )
        remaining_bytes = [self.max_bytes // 2] * 2
        selected = []
        for key, size, label in sorted(negatives.union(positives).collect()):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected.append((key, label))
        # Fetch texts with a broadcast join of at most max_examples rows, deduplicating map-side before the shuffle.
        selected_df = F.broadcast(
            create_local_table(docs.sparkSession, selected, "lot bigint, label int")
        )
        examples = (
            docs.select(sample_key, "text")
            .join(selected_df, "lot")
            .distinct()
            .withColumn("text_hash", F.xxhash64("text"))
        )
        return (
            examples.toArrow()
            .sort_by([("lot", "ascending"), ("label", "ascending")])
            .drop_columns("lot")
        )
