"""Paragraph vectors (doc2vec): a trained, order-sensitive embedding for each document of actions.

Documents are split into bounded-length chunks, which are distributed across shards. Each shard receives vectors only
for its own actions and documents, so no machine has to hold the full vocabulary or an entire long history.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import salted_join
from reelrank.operators.matrices import (
    flatten_list_array,
    pack_rows,
    to_matrix,
    unpack_rows,
)
from reelrank.operators.negative_sampling import (
    NOISE_POWER,
    NegativeSampling,
    NoiseDistribution,
)
from reelrank.operators.sequences import chunk_sequences
from reelrank.operators.sharding import (
    hash_bucket,
    run_sharded_sgd,
    in_shards,
    reduce_by_key,
    get_shard_count,
    unpack_vectors,
)
from reelrank.sources.scratch import ScratchSpace, materialize

ACTIONS_PER_SHARD = 500_000
NUM_NOISE_ACTIONS = 8192


@dataclass(frozen=True)
class _ShardedDocuments:
    """Document ``sizes`` and chunks (``pieces``) of in-vocabulary action keys, distributed over ``shards`` shards."""

    sizes: DataFrame
    pieces: DataFrame
    shards: int

    @classmethod
    def of(
        cls,
        events: DataFrame,
        by: Sequence[str],
        vocabulary: DataFrame,
        chunk_length: int,
        workspace: ScratchSpace,
    ) -> _ShardedDocuments:
        valid_events = events.dropna(subset=[*by, "action"]).select(
            *by, "event_timestamp", "action"
        )
        tokenized = salted_join(
            valid_events,
            vocabulary.select("action", F.xxhash64("action").alias("token")),
            ["action"],
        )
        runs = workspace.store(
            tokenized.groupBy(tokenized.columns)
            .count()
            .withColumn("key", F.xxhash64(F.lit(0), *by))
        )
        is_known = F.col("token").isNotNull()
        n_known = F.sum(F.when(is_known, F.col("count")).otherwise(0))
        n_shards = get_shard_count(runs.agg(n_known).first()[0] or 0, ACTIONS_PER_SHARD)
        chunks = chunk_sequences(
            runs.filter(is_known),
            "key",
            "event_timestamp",
            "action",
            "token",
            chunk_length,
        )
        return cls(
            runs.groupBy("key", *by).agg(
                F.sum("count").alias("doc_len"), n_known.alias("n_known")
            ),
            workspace.store(
                chunks.withColumn(
                    "shard",
                    ((hash_bucket("key", n_shards) + F.col("piece")) % n_shards).cast(
                        "int"
                    ),
                )
            ),
            n_shards,
        )

    def routes(self) -> DataFrame:
        """Return the routing table: one row for each distinct action ``key`` in each ``shard``."""
        return self.pieces.select(
            "shard", F.explode(F.array_distinct("tokens")).alias("key")
        ).distinct()


@dataclass(frozen=True)
class ParagraphVectors:
    """Trains ``size``-dimensional vectors for ``passes`` epochs on actions that occur at least ``min_count`` times.

    Shards merge their copies of the vectors every ``passes_per_turn`` epochs. Documents are split into chunks of
    ``piece_length`` in-vocabulary actions, and context windows never cross a chunk boundary.
    """

    size: int = 50
    min_count: int = 2
    passes: int = 50
    passes_per_turn: int = 10
    piece_length: int = 1000
    objective: NegativeSampling = NegativeSampling()
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.size, self.passes, self.passes_per_turn, self.piece_length) < 1:
            raise ValueError("sizes and passes must be at least 1")

    def fit(
        self, events: DataFrame, by: Sequence[str] = ("user_id",)
    ) -> ParagraphModel:
        """Fit on an action log, grouped into documents on the ``by`` columns and ordered by timestamp, then action.

        Rows with a null action or a null in any ``by`` column are ignored.
        """

        def train_shard(
            round_index: int, shard: int, chunks: pa.Table, shard_vectors: pa.Table
        ) -> pa.Table:
            epochs = min(
                self.passes_per_turn, self.passes - round_index * self.passes_per_turn
            )
            return self.objective.train(
                chunks,
                shard_vectors,
                self.size,
                epochs,
                self.seed,
                (round_index, shard),
            ).to_table(shard)

        with ScratchSpace(events.sparkSession) as workspace:
            counts = events.dropna(subset=[*by, "action"]).groupBy("action").count()
            vocabulary = workspace.store(
                counts.filter(F.col("count") >= self.min_count)
            )
            documents = _ShardedDocuments.of(
                events, by, vocabulary, self.piece_length, workspace
            )
            action_routes = documents.routes().select(
                "shard", F.explode(F.array("key", F.bitwise_not("key"))).alias("key")
            )
            routes = workspace.store(
                action_routes.union(documents.pieces.select("shard", "key").distinct())
            )
            vectors = run_sharded_sgd(
                *(
                    table.withColumn("stratum", F.lit(0))
                    for table in (documents.pieces, routes)
                ),
                train_shard,
                width=self.size,
                shards=documents.shards,
                strata=1,
                turns=math.ceil(self.passes / self.passes_per_turn),
                workspace=workspace,
            )
            output_vectors = vectors.select(
                F.bitwise_not("key").alias("key"), F.col("vector").alias("output")
            )
            keyed_vocabulary = vocabulary.withColumn("key", F.xxhash64("action"))
            action_vectors = keyed_vocabulary.join(
                vectors.withColumnRenamed("vector", "context"), "key"
            ).join(output_vectors, "key")
            document_vectors = documents.sizes.join(vectors, "key").select(
                *by, "vector"
            )
            return ParagraphModel(
                self, materialize(action_vectors), materialize(document_vectors)
            )


@dataclass(frozen=True)
class ParagraphModel:
    """Each known ``action`` with its ``count``, ``context`` and ``output``, and each training document's ``vector``."""

    settings: ParagraphVectors
    actions: DataFrame
    documents: DataFrame

    @cached_property
    def _noise(self) -> NoiseDistribution | None:
        """The noise distribution for negative sampling during inference, over at most ``NUM_NOISE_ACTIONS`` actions.

        Larger vocabularies are reduced by priority sampling, whose adjusted weights are unbiased estimates for the full
        vocabulary (Duffield, Lund and Thorup, 2007).
        """
        weight = F.pow("count", NOISE_POWER)
        uniform = (F.shiftrightunsigned(F.xxhash64("key"), 11) + 1) / 2**53
        prioritized = self.actions.select(
            "key",
            "output",
            weight.alias("weight"),
            (weight / uniform).alias("priority"),
        )
        top_actions = (
            prioritized.orderBy(F.desc("priority"), "key")
            .limit(NUM_NOISE_ACTIONS + 1)
            .toArrow()
        )
        sample = top_actions[:NUM_NOISE_ACTIONS]
        threshold = top_actions["priority"].to_numpy()[NUM_NOISE_ACTIONS:].sum()
        if not len(sample):
            return None
        return NoiseDistribution(
            sample["key"].to_numpy(),
            to_matrix(sample["output"]),
            np.maximum(sample["weight"].to_numpy(), threshold),
        )

    def infer(self, events: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
        """Return ``doc_len``, ``n_known`` and an inferred ``vector`` for each document in an action log.

        The model is not updated. Out-of-vocabulary actions are skipped. Documents whose remaining sequences are equal
        get equal vectors, or zeros if no actions remain. A long document gets the length-weighted mean of its chunks'
        vectors.
        """
        settings, noise = self.settings, self._noise

        def infer_chunks(_: int, chunks: pa.Table, shard_vectors: pa.Table) -> pa.Table:
            vectors = settings.objective.infer(
                chunks["tokens"], shard_vectors, noise, settings.passes, settings.seed
            )
            weighted = (
                np.column_stack([np.ones(len(vectors)), vectors])
                * flatten_list_array(chunks["tokens"])[1][:, None]
            )
            return chunks.select(["shard", "key"]).append_column(
                "vector", pack_rows(weighted)
            )

        def unpack_weighted_vectors(batch: pa.RecordBatch) -> np.ndarray:
            return unpack_rows(batch["vector"], settings.size + 1, np.float64)

        with ScratchSpace(events.sparkSession) as workspace:
            documents = _ShardedDocuments.of(
                events, by, self.actions, settings.piece_length, workspace
            )
            routed_vectors = documents.routes().join(
                self.actions.select("key", "context", "output"), "key"
            )
            schema = "shard int, key bigint, vector binary"
            inferred = in_shards(
                documents.pieces, routed_vectors, documents.shards, infer_chunks, schema
            )
            means = reduce_by_key(
                inferred,
                unpack_weighted_vectors,
                lambda sums: (sums[:, 1:] / sums[:, :1]).astype(np.float32),
            )
            vector = F.coalesce(
                "vector", F.array_repeat(F.lit(0).cast("float"), settings.size)
            ).alias("vector")
            joined = documents.sizes.join(
                unpack_vectors(means, settings.size).hint("merge"), "key", "left"
            )
            return materialize(joined.select(*by, "doc_len", "n_known", vector))
