"""Embeddings of user action sequences: tokens are embedded from their contexts, and a document is their mean.

A token's contexts are the documents it occurs in and the tokens that precede it. Skip-gram training implicitly
factorizes these co-occurrence counts (Levy and Goldberg, "Neural Word Embedding as Implicit Matrix Factorization",
2014). Factorizing them directly means the vocabulary never has to fit on a single machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.arrays import dot
from reelrank.operators.factorization import MAX_BROADCAST_ELEMENTS, factorize
from reelrank.operators.joins import salted_join
from reelrank.sources.scratch import ScratchSpace, materialize


def filter_document_actions(actions: DataFrame) -> DataFrame:
    """Return the action log rows that belong to a document: those with a non-null user and action."""
    return actions.dropna(subset=["user_id", "action"]).select(
        "user_id", "event_timestamp", "action"
    )


@dataclass(frozen=True)
class DocumentModel:
    """A fitted embedding with a ``vector`` for each ``action`` in the vocabulary."""

    tokens: DataFrame
    size: int

    def transform(self, actions: DataFrame) -> DataFrame:
        """Embed each user in an action log, returning ``doc_len``, ``n_known`` and the mean token ``vector``.

        The mean is aggregated from token counts, so documents are never collected into a single row. Users with no
        in-vocabulary tokens get a zero vector.
        """
        counts = materialize(
            filter_document_actions(actions).groupBy("user_id", "action").count()
        )
        n_known = F.sum(F.when(F.col("vector").isNotNull(), F.col("count")))
        means = (
            F.sum(F.col("count") * F.col("vector")[j]) / n_known
            for j in range(self.size)
        )
        return (
            salted_join(counts, self.tokens, ["action"])
            .groupBy("user_id")
            .agg(
                F.sum("count").alias("doc_len"),
                F.coalesce(n_known, F.lit(0)).alias("n_known"),
                F.array(*(F.coalesce(mean, F.lit(0.0)) for mean in means))
                .cast("array<float>")
                .alias("vector"),
            )
        )


@dataclass(frozen=True)
class DocumentEmbedding:
    """Estimator for document embeddings. Tokens that occur fewer than ``min_count`` times are ignored."""

    size: int = 50
    min_count: int = 2
    seed: int = 0
    max_broadcast: int = MAX_BROADCAST_ELEMENTS

    def fit(self, actions: DataFrame) -> DocumentModel:
        """Learn a unit vector for every token. The last component is derived from token frequency and is never 0."""
        actions = filter_document_actions(actions)
        # Sequences restart each day, which splits long histories at boundaries that depend only on the data.
        daily_window = Window.partitionBy(
            "user_id", F.to_date("event_timestamp")
        ).orderBy("event_timestamp", "action")
        contexts = F.array(
            F.xxhash64(F.lit("in"), "user_id"), F.xxhash64(F.lit("after"), "previous")
        )
        with ScratchSpace(actions.sparkSession) as workspace:
            vocabulary = workspace.store(
                actions.groupBy("action")
                .count()
                .filter(F.col("count") >= self.min_count)
            )
            known_actions = salted_join(actions, vocabulary, ["action"], "semi")
            cooccurrences = (
                known_actions.withColumn("previous", F.lag("action").over(daily_window))
                .select(
                    F.explode(contexts).alias("row"), F.col("action").alias("column")
                )
                .groupBy("row", "column")
                .agg(F.log1p(F.count("*")).alias("weight"))
            )
            result = factorize(
                workspace.store(cooccurrences),
                self.size - 1,
                seed=self.seed,
                max_broadcast=self.max_broadcast,
            )
        tokens = result.columns.select(
            "column", F.array_append("factors", F.col("bias"))
        ).toDF("action", "raw")
        repeated_norm = F.array_repeat(
            F.sqrt(dot(F.col("raw"), F.col("raw"))), self.size
        )
        unit_vector = F.zip_with("raw", repeated_norm, lambda x, norm: x / norm).alias(
            "vector"
        )
        return DocumentModel(tokens.select("action", unit_vector), self.size)
