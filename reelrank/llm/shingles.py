"""Convert documents to sets of word shingles, each ordered by ascending document frequency.

Counting shingles is the largest shuffle in a similarity join, so its volume is minimized. Texts are stored in blocks of
bounded size. A block sends each distinct shingle once, as a 32-bit array element, to the bucket that counts it, and
receives a one-byte frequency level. Even a shingle that occurs in a third of all documents costs one entry per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.buffers import (
    HASH_MULTIPLIER,
    hash_spans,
    is_whitespace,
    joined,
    segment_sums,
    slice_batches,
    find_true_runs,
)
from reelrank.llm.corpus import KEY_TYPE, document_key
from reelrank.llm.set_index import prefix_length
from reelrank.operators.matrices import (
    flatten_list_array,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    splitmix64,
)
from reelrank.session import get_task_count
from reelrank.sources.scratch import ScratchSpace

# At 128 bytes or more per row, a block's row count fits in a smallint.
BLOCK_BYTES = 4_000_000
BLOCKS_PER_BUCKET = 2

_RARITY_BITS = 7
_RANKED_SCHEMA = f"node bigint, key {KEY_TYPE}, size bigint, fingerprint binary, shared array<bigint>"


def _shingle_slice(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = joined(pc.ascii_lower(texts), b" ")
    starts, ends = find_true_runs(~is_whitespace(data))
    n_words = np.diff(starts.searchsorted(offsets))
    # Zero padding between texts completes the single shingle of a text with fewer than ``width`` words.
    padded_offsets = lengths_to_offsets(n_words + width - 1)
    word_hashes = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], n_words)] = hash_spans(
        data, starts, ends
    )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes * HASH_MULTIPLIER
            + word_hashes[shift : shift + len(window_hashes)]
        )
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = splitmix64(window_hashes[concat_ranges(padded_offsets[:-1], counts)])
    set_offsets = lengths_to_offsets(counts)
    for start, end in pairwise(set_offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[set_offsets[:-1][counts > 0]] = True
    return hashes[is_first], segment_sums(is_first, set_offsets)


def compute_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the size of each set."""
    hashes, sizes = zip(
        *(_shingle_slice(chunk["text"], width) for chunk in slice_batches([batch])),
        strict=True,
    )
    return np.concatenate(hashes), np.concatenate(sizes)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in slice_batches(batches, BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_block(block: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _count_block_shingles(blocks: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Return one row per block and hash-range bucket, with its shingles and their document counts within the block."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"], batch["rows"], strict=True):
                hashes, counts = np.unique(
                    compute_shingle_sets(_deserialize_block(payload), width)[0],
                    return_counts=True,
                )
                bucket_ids = (
                    (hashes >> np.uint64(32)) * np.uint64(n_buckets)
                ) >> np.uint64(32)
                buckets, lengths = np.unique(
                    bucket_ids.astype(np.int32), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block_id, len(buckets)),
                        "bucket": buckets,
                        "keys": to_list_array(
                            pa.array(hashes.astype(np.int32)), lengths
                        ),
                        "counts": to_list_array(
                            pa.array(counts.astype(np.int16)), lengths
                        ),
                    }
                )

    return blocks.mapInArrow(
        count_shingles,
        "block bigint, bucket int, keys array<int>, counts array<smallint>",
    )


def _compute_frequency_levels(tallies: pa.Table) -> pa.Table:
    """Compute the frequency level of each shingle in a bucket: 0 for a single document, plus 2 per doubling.

    Shingles whose 32-bit hashes collide are counted together. This can only overestimate frequency, so no match is lost.
    """
    (keys, lengths), (counts, _) = flatten_list_array(
        tallies["keys"]
    ), flatten_list_array(tallies["counts"])
    _, shingle_idx = np.unique(keys, return_inverse=True)
    levels = (2 * np.log2(np.bincount(shingle_idx, counts))).astype(np.int8)[
        shingle_idx
    ]
    return tallies.select(["block", "bucket"]).append_column(
        "grades", to_list_array(pa.array(levels), lengths)
    )


def _rank_block(
    block_id: int,
    batch: pa.RecordBatch,
    levels: np.ndarray,
    width: int,
    threshold: float,
) -> pa.Table:
    hashes, sizes = compute_shingle_sets(batch, width)
    offsets = lengths_to_offsets(sizes)
    token_levels = levels[np.unique(hashes, return_inverse=True)[1]].astype(np.int64)
    tokens = token_levels << (63 - _RARITY_BITS) | (
        hashes >> np.uint64(_RARITY_BITS + 1)
    ).view(np.int64)
    is_candidate = (sizes > 0) & (
        segment_sums(token_levels == 0, offsets) < prefix_length(sizes, threshold)
    )
    fingerprints = [None] * len(batch)
    shared_tokens = [None] * len(batch)
    seen = set()
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        fingerprints[row] = hashlib.sha256(hashes[row_slice]).digest()[:16]
        if fingerprints[row] not in seen:
            seen.add(fingerprints[row])
            shared_tokens[row] = np.sort(tokens[row_slice][token_levels[row_slice] > 0])
    return pa.table(
        {
            "node": (block_id << 15) + np.arange(len(batch)),
            "key": pa.StructArray.from_arrays(
                batch["key"].flatten(), batch["key"].type.names
            ),
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shared": pa.array(shared_tokens, pa.list_(pa.int64())),
        }
    )


def build_ranked_sets(
    docs: DataFrame, width: int, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Materialize each row's unique ``node`` ID, ``key``, and its set's ``size``, ``fingerprint`` and ``shared`` tokens.

    ``shared`` lists the shingles that also occur in other rows, encoded as tokens that sort rarest first. Shingles
    unique to the row precede them and don't need to be stored. A set whose prefix has only unique shingles cannot meet
    ``threshold`` with any other set, so its fingerprint and tokens are null. Among identical sets in a block, only the
    smallest node stores the tokens.
    """

    def rank_cogroup(block: pa.Table, bucket_levels: pa.Table) -> pa.Table:
        levels = (
            flatten_list_array(bucket_levels.sort_by("bucket")["grades"])[0]
            if len(bucket_levels)
            else np.zeros(0, np.int8)
        )
        return _rank_block(
            block["block"][0].as_py(),
            _deserialize_block(block["rows"][0]),
            levels,
            width,
            threshold,
        )

    with ScratchSpace(docs.sparkSession) as block_scratch:
        serialized = docs.select(document_key().alias("key"), "text").mapInArrow(
            _serialize_blocks, "rows binary"
        )
        # Allows about a million blocks per partition and leaves room to append the row index as the low bits.
        block_id = (
            F.shiftleft(F.spark_partition_id().cast("bigint"), 20)
            + F.monotonically_increasing_id() % 2**20
        )
        blocks = block_scratch.store(serialized.withColumn("block", block_id))
        n_buckets = get_task_count(docs.sparkSession, blocks.count(), BLOCKS_PER_BUCKET)
        counts_by_bucket = _count_block_shingles(blocks, width, n_buckets).groupBy(
            "bucket"
        )
        levels_df = counts_by_bucket.applyInArrow(
            _compute_frequency_levels, "block bigint, bucket int, grades array<tinyint>"
        )
        return scratch.store(
            blocks.groupBy("block")
            .cogroup(levels_df.groupBy("block"))
            .applyInArrow(rank_cogroup, _RANKED_SCHEMA)
        )
