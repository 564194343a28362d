"""Resample sources to target weights using hash thresholds, without sorting any documents.

Each document gets a sampling hash (``draw``) from its id and text. A source is repeated in full as many times as fit
its target, and documents whose hash is below a threshold get one extra copy. The threshold comes from a histogram of
token counts by hash prefix, in which only the boundary bucket is refined. A larger budget only raises thresholds, so
the mixes are nested.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.corpus import text_or_empty, split_words
from reelrank.operators.joins import salted_join
from reelrank.operators.ranking import union_all
from reelrank.operators.running import add_preceding_sums
from reelrank.sources.scratch import ScratchSpace, materialize

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit(list(weights))[source_index % len(weights)]


def _compute_sampling_thresholds(
    sizes_df: DataFrame, quotas_df: DataFrame, bucket_bits: int, scratch: ScratchSpace
) -> DataFrame:
    """Find the hash ``threshold`` per ``origin`` and ``budget`` whose sample is closest to ``wanted`` tokens.

    If duplicate rows hash to the threshold itself, ``tied`` is the number of them to include.
    """
    non_empty_df = sizes_df.filter(F.col("size") > 0).select("origin", "draw", "size")
    pending_df = quotas_df.select(
        "origin", "budget", "wanted", F.lit(0).cast("bigint").alias("prefix")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("origin", "budget").orderBy("prefix")
    ) - F.col("tokens")
    has_single_hash = F.col("lowest") == F.col("highest")
    hash_bounds = (F.min("draw").alias("lowest"), F.max("draw").alias("highest"))
    resolved_dfs = []
    for shift in range(SAMPLING_HASH_BITS, 0, -bucket_bits):
        bucketed_df = non_empty_df.withColumn("prefix", F.shiftright("draw", shift))
        next_prefix = F.shiftright("draw", max(shift - bucket_bits, 0)).alias("prefix")
        boundaries_df = scratch.store(
            salted_join(bucketed_df, pending_df, ["origin", "prefix"], "inner")
            .groupBy("origin", "budget", "wanted", next_prefix)
            .agg(
                F.sum("size").alias("tokens"), F.count("*").alias("rows"), *hash_bounds
            )
            .withColumn("wanted", F.col("wanted") - preceding_tokens)
            .filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("tokens")))
        )
        resolved_dfs.append(boundaries_df.filter(has_single_hash))
        pending_df = boundaries_df.filter(~has_single_hash).select(pending_df.columns)
        if pending_df.isEmpty():
            break
    n_sampled = F.ceil(F.col("wanted") / F.col("tokens") * F.col("rows") - 0.5)
    threshold = F.col("lowest") + (n_sampled == F.col("rows")).cast("bigint")
    n_tied = n_sampled % F.col("rows")
    return union_all(resolved_dfs).select(
        "origin", "budget", threshold.alias("threshold"), n_tied.alias("tied")
    )


@dataclass(frozen=True, eq=False)
class SourceMixer:
    """Resample documents by their ``source`` column to match target weights. Sizes are measured in words.

    ``weight`` is evaluated on a table with one row per source and can use ``source`` and ``source_size``. Sources with
    a null or non-positive weight are excluded. Each budget, a multiple of the corpus size, is allocated by weight. A
    source is capped at ``max_repeats`` times its own size, and the excess is redistributed to the other sources.

    A null source is treated as a regular source, and null text has size 0. Documents are never split, so a source
    misses its target by at most half a document. Rows with the same id and text have the same hash; if the threshold
    falls on them, an arbitrary subset of the required size gets the extra copy. Null ids need no special handling, and
    other columns have no effect. The result depends only on the rows and ``seed``. Empty input returns no rows.
    """

    weight: Column
    max_repeats: int = 3
    seed: int = 0
    bucket_bits: int = BUCKET_BITS

    def _drawn(self, docs: DataFrame, *columns: Column | str) -> DataFrame:
        sampling_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
        )
        # Wrap the source in a struct to make the join key null-safe.
        return docs.select(
            *columns, F.struct("source").alias("origin"), sampling_hash.alias("draw")
        )

    def _sized(self, docs: DataFrame) -> DataFrame:
        return self._drawn(
            docs,
            "doc_id",
            F.size(split_words(text_or_empty())).cast("bigint").alias("size"),
        )

    def _quotas(self, sizes_df: DataFrame, budgets: Sequence[float]) -> DataFrame:
        """Compute the ``target`` per source and budget, split into full repeats (``whole``) and a token remainder.

        The remainder is returned as ``wanted``. The window functions only process one row per source.
        """
        sources_df = (
            sizes_df.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .select("*", "origin.source")
        )
        weighted_df = sources_df.withColumn(
            "weight", F.greatest(self.weight.cast("double"), F.lit(0.0))
        )
        size = F.col("source_size")
        weight = F.col("weight")
        cap = size * self.max_repeats
        # Water-filling: sources reach their caps in this order. For each source, assume all earlier ones are capped
        # and compute the tokens per unit of weight left for the rest. The highest of these levels is the solution.
        budget_window = Window.partitionBy("budget")
        running_window = budget_window.orderBy(
            F.try_divide(cap, weight).asc_nulls_last(), "origin"
        )
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        remaining_tokens = F.col("budget") * F.sum(size).over(budget_window) - (
            F.sum(cap).over(running_window) - cap
        )
        remaining_weight = (
            F.sum(weight).over(budget_window)
            - F.sum(weight).over(running_window)
            + weight
        )
        target_tokens = F.round("target").cast("bigint")
        return (
            weighted_df.withColumn(
                "budget",
                F.explode(F.lit(sorted({float(budget) for budget in budgets}))),
            )
            .withColumn(
                "level",
                F.when(weight > 0, remaining_tokens / remaining_weight).otherwise(0),
            )
            .withColumn(
                "target",
                F.least(
                    cap.cast("double"), F.max("level").over(budget_window) * weight
                ),
            )
            .withColumn("wanted", target_tokens % F.greatest(size, F.lit(1)))
            .withColumn(
                "whole",
                F.round(
                    (target_tokens - F.col("wanted")) / F.greatest(size, F.lit(1))
                ).cast("int"),
            )
            .select("origin", "budget", "source_size", "target", "whole", "wanted")
        )

    def _with_copies(
        self, df: DataFrame, sizes_df: DataFrame, budgets: Sequence[float]
    ) -> DataFrame:
        if min(budgets) < 0:
            raise ValueError("a budget can't be negative")
        with ScratchSpace(df.sparkSession) as scratch:
            quotas_df = scratch.store(self._quotas(sizes_df, budgets))
            thresholds_df = _compute_sampling_thresholds(
                sizes_df, quotas_df, self.bucket_bits, scratch
            )
            plan_df = materialize(
                quotas_df.join(thresholds_df, ["origin", "budget"], "left").hint(
                    "rebalance"
                )
            )
        joined_df = salted_join(df, plan_df, ["origin"], "inner", ["draw"])
        extra_copy = F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0)
        assigned_df = joined_df.withColumn("copies", F.col("whole") + extra_copy)
        if plan_df.filter(F.col("tied") > 0).isEmpty():
            return assigned_df
        # Number duplicates within their existing partitions, so a large group is never shuffled into a single task.
        is_tied = F.col("draw").eqNullSafe(
            F.when(F.col("tied") > 0, F.col("threshold"))
        )
        tied_df = materialize(
            joined_df.filter(is_tied).withColumn("part", F.spark_partition_id())
        )
        ranked_df = add_preceding_sums(
            tied_df, ["origin", "budget"], "part", ["draw"], {"earlier": F.lit(1)}
        )
        resolved_df = ranked_df.select(
            *joined_df.columns,
            F.col("whole") + (F.col("earlier") < F.col("tied")).cast("int"),
        )
        return assigned_df.filter(~is_tied).union(resolved_df)

    def assign(self, docs: DataFrame, budgets: Sequence[float] = (1.0,)) -> DataFrame:
        """Compute the number of copies of each row for each budget.

        Returns ``doc_id``, ``source``, ``size``, ``budget``, ``source_size``, ``target`` and ``copies``.
        """
        sizes_df = materialize(self._sized(docs))
        assigned_df = self._with_copies(sizes_df, sizes_df, budgets)
        return assigned_df.select(
            "doc_id",
            "origin.source",
            "size",
            "budget",
            "source_size",
            "target",
            "copies",
        )

    def mix(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Replicate each row of ``docs``, with all its columns, by the number of copies that ``assign`` computes."""
        with ScratchSpace(docs.sparkSession) as scratch:
            hashed_df = self._drawn(docs, F.struct("*").alias("row"))
            assigned_df = self._with_copies(
                hashed_df, scratch.store(self._sized(docs)), [budget]
            )
        return assigned_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")
