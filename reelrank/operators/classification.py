"""Binary classification metrics for predicted watch probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.running import add_preceding_sums
from reelrank.sources.scratch import materialize

_MIN_PROBABILITY = 1e-15


def evaluate_classifier(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_cases``, ``n_positive``, ``auc`` and ``log_loss`` from a 0/1 label ``y`` and a ``probability``.

    ``auc`` is the exact fraction of correctly ordered (positive, negative) pairs, with ties counting half, and is null
    unless both classes are present. Rows are aggregated by probability and then range-partitioned for the cumulative
    counts, so no ``by`` group is sorted in a single task. Rows with a null ``y``, ``probability`` or ``by`` column
    are dropped.
    """

    def negative_log(probability: Column) -> Column:
        return -F.log(F.greatest(probability, F.lit(_MIN_PROBABILITY)))

    probability, positives, negatives = map(
        F.col, ("probability", "positives", "negatives")
    )
    grouped = predictions.dropna(subset=[*by, "y", "probability"]).groupBy(
        *by, probability
    )
    label_counts = grouped.agg(
        F.sum("y").alias("positives"), F.sum(1 - F.col("y")).alias("negatives")
    )
    partitioned = materialize(
        label_counts.repartitionByRange(*by, probability).withColumn(
            "range", F.spark_partition_id()
        )
    )
    cumulative_counts = add_preceding_sums(
        partitioned, by, "range", ["probability"], {"below": negatives}
    )
    concordant_pairs = F.sum(positives * (F.col("below") + negatives / 2))
    total_loss = F.sum(
        positives * negative_log(probability)
        + negatives * negative_log(1 - probability)
    )
    metrics = cumulative_counts.groupBy(*by).agg(
        F.sum(positives + negatives).alias("n_cases"),
        F.sum(positives).alias("n_positive"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        (total_loss / F.sum(positives + negatives)).alias("log_loss"),
    )
    return metrics.fillna(0, ["n_cases", "n_positive"])
