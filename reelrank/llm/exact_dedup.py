"""Exact deduplication using content-defined chunking.

A text is split wherever the hash of the next eight bytes falls below a threshold, so identical content is chunked
identically. Each distinct chunk gets an id, and a text's recipe is the ordered list of its chunk ids. Chunk bytes
are shuffled once, after map-side deduplication, to verify that each id maps to a single byte sequence.
Later stages shuffle only the recipes, which are about 1% of the size of the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.buffers import (
    WHITESPACE_BYTES,
    HASH_MULTIPLIER,
    to_binary_array,
    uint64_windows,
    hash_spans,
    joined,
    slice_batches,
)
from reelrank.llm.corpus import (
    KEY_TYPE,
    document_key,
    filter_kept_documents,
    text_or_empty,
    with_bloom_filter_flag,
)
from reelrank.operators.joins import salted_join
from reelrank.operators.matrices import to_list_array
from reelrank.sources.scratch import materialize

_CHUNKED_SCHEMA = (
    f"key {KEY_TYPE}, n_chars bigint, text_sha256 string, fingerprints array<bigint>"
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings. Chunks are 0.25 to 4 times ``target_bytes`` long, though a text's last chunk may be shorter.

    Results are exact for any ``fingerprint_bits``; fewer bits only mean more hash collisions to resolve.
    """

    target_bytes: int = 2048
    fingerprint_bits: int = 64

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk boundaries of all texts in ``data``, which are delimited by ``offsets``."""
        min_size = max(self.target_bytes // 4, 1)
        max_size = self.target_bytes * 4
        anchors = np.flatnonzero(
            uint64_windows(data) * HASH_MULTIPLIER
            <= np.uint64((2**64 - 1) // self.target_bytes)
        )
        boundaries = [0]
        for end in offsets[1:].tolist():
            while (start := boundaries[-1]) < end:
                next_anchor = anchors[anchors.searchsorted(start + min_size) :][
                    :1
                ].tolist()
                # An anchor is valid only if its eight-byte window lies within this text.
                boundaries.append(
                    min(
                        start + max_size,
                        end,
                        *(anchor for anchor in next_anchor if anchor + 8 <= end),
                    )
                )
        return np.array(boundaries, np.int64)

    def apply(self, docs: DataFrame, with_chunks: bool) -> DataFrame:
        """Return each document's digest and chunk ``fingerprints``, plus its ``chunks`` if ``with_chunks`` is set."""

        def chunk_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                texts = [
                    text.translate(None, WHITESPACE_BYTES)
                    for text in batch["text"].cast(pa.binary()).to_pylist()
                ]
                data, offsets = joined(pa.array(texts, pa.large_binary()))
                boundaries = self.cuts(data, offsets)
                chunk_counts = np.diff(boundaries.searchsorted(offsets))
                fingerprints = hash_spans(
                    data, boundaries[:-1], boundaries[1:]
                ) >> np.uint64(64 - self.fingerprint_bits)
                columns = {
                    "key": batch["key"],
                    "n_chars": batch["n_chars"],
                    "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
                    "fingerprints": to_list_array(
                        pa.array(fingerprints.view(np.int64)), chunk_counts
                    ),
                }
                if with_chunks:
                    columns["chunks"] = to_list_array(
                        to_binary_array(data, boundaries), chunk_counts
                    )
                yield pa.record_batch(columns)

        text = text_or_empty()
        keyed = docs.select(document_key(), F.length(text).cast("bigint"), text).toDF(
            "key", "n_chars", "text"
        )
        return keyed.mapInArrow(
            chunk_batches, _CHUNKED_SCHEMA + ", chunks array<binary>" * with_chunks
        )


def _resolve_chunk_collisions(chunks: DataFrame) -> DataFrame:
    """Find distinct chunks that share a fingerprint, and return all but the first with a ``variant`` numbered from 1."""
    contents = chunks.groupBy("fingerprint").agg(
        F.collect_set("chunk").alias("contents")
    )
    variants = F.posexplode(F.sort_array("contents")).alias("variant", "chunk")
    return (
        contents.filter(F.size("contents") > 1)
        .select("fingerprint", variants)
        .filter(F.col("variant") > 0)
    )


def recipes(docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()) -> DataFrame:
    """Return each row's ``key``, ``n_chars``, ``text_sha256`` and ``recipe``, an array of (fingerprint, variant).

    Two chunks have the same (fingerprint, variant) if and only if their bytes are equal.
    """
    pairs = F.arrays_zip(
        F.col("fingerprints").alias("fingerprint"), F.col("chunks").alias("chunk")
    )
    chunks = chunking.apply(docs, with_chunks=True).select(
        "text_sha256", F.posexplode(pairs)
    )
    chunks = chunks.select("text_sha256", "pos", "col.*")
    collisions = materialize(_resolve_chunk_collisions(chunks))
    fingerprinted = chunking.apply(docs, with_chunks=False)
    if collisions.isEmpty():
        fingerprinted = fingerprinted.withColumn(
            "variants", F.lit(None).cast("map<int, int>")
        )
    else:
        variant_by_pos = F.map_from_entries(
            F.collect_set(F.struct("pos", "variant"))
        ).alias("variants")
        # Reshuffle only the chunks that may collide. Salt the join, since one chunk can occur in a third of all texts.
        candidates = with_bloom_filter_flag(
            chunks, F.col("fingerprint"), collisions.select("fingerprint")
        ).filter("suspect")
        colliding = salted_join(
            materialize(candidates.distinct()),
            collisions,
            ["fingerprint", "chunk"],
            "inner",
        )
        variants = materialize(colliding.groupBy("text_sha256").agg(variant_by_pos))
        fingerprinted = salted_join(
            materialize(fingerprinted), variants, ["text_sha256"]
        )

    def to_chunk_id(fingerprint: Column, pos: Column) -> Column:
        variant = F.coalesce(F.try_element_at("variants", pos), F.lit(0))
        return F.struct(fingerprint.alias("fingerprint"), variant.alias("variant"))

    return fingerprinted.select(
        "key",
        "n_chars",
        "text_sha256",
        F.transform("fingerprints", to_chunk_id).alias("recipe"),
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and choose one row to keep per group.

    Keeps the row with the most code points in its original text, breaking ties by smallest ``doc_id`` (nulls last).
    For every input row, returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text without
    whitespace), ``n_chunks`` and ``key``. Null, empty and whitespace-only texts form one group. Duplicate rows are each
    counted and returned, but only one of them is ``kept``. Long texts simply produce more chunks. Other columns are
    ignored, and empty input returns no rows.
    """
    # Materialize to keep the row ids stable. They only break ties between otherwise identical rows.
    doc_recipes = materialize(
        recipes(docs, chunking).withColumn("row", F.monotonically_increasing_id())
    )
    sort_key = F.struct(-F.col("n_chars"), "key", "row")
    groups = doc_recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    matched = salted_join(
        doc_recipes, groups.filter(F.col("group_size") > 1), ["recipe"]
    )
    is_unique = F.col("group_size").isNull()
    return matched.select(
        "key.doc_id",
        F.when(is_unique, F.col("key.doc_id"))
        .otherwise(F.col("best.key.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("best.row"))).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
        "key",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` marks as ``kept``, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, chunking))
