"""Pack documents into training sequences in order, choosing split points by dynamic programming."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.buffers import to_binary_array, slice_batches
from reelrank.llm.shards import partition_into_ordered_runs
from reelrank.llm.tokenizing import ID_TYPE, CachingEncoder, TokenBatch
from reelrank.operators.matrices import concat_ranges, run_starts
from reelrank.operators.ranking import union_all

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "occurrence bigint"
)


def find_optimal_splits(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Select the split points that minimize padding plus penalties from ``positions``, sorted from 0 to the end.

    A sequence is padded to ``max_length`` tokens unless its length is a power of two. The token count is fixed, so
    minimizing padding is the same as minimizing the total padded length. A split therefore costs either ``max_length``
    more than the cheapest split in range, tracked with a monotonic queue, or a power of two more than a split exactly
    that far back. Ties prefer a padded sequence, then the shortest.
    """
    powers = [2**bits for bits in range((max_length - 1).bit_length())]
    shifted = np.add(positions, max_length)
    is_candidate = np.zeros(shifted[-1] + 1, bool)
    is_candidate[shifted] = True
    # For each position, a bitmask of the power-of-two distances to earlier candidates.
    masks = sum(
        (is_candidate[shifted - power] * power for power in powers),
        np.zeros(len(positions), int),
    ).tolist()
    distances_by_mask = {
        mask: [power for power in powers if mask & power] for mask in set(masks)
    }

    costs = {0: 0}
    predecessors = {}
    min_queue = deque([(0, 0)])
    for position, penalty, mask in islice(
        zip(positions, penalties, masks, strict=True), 1, None
    ):
        while min_queue[0][1] < position - max_length:
            min_queue.popleft()
        cost, start = min_queue[0]
        cost += max_length
        for power in distances_by_mask[mask]:
            if costs[position - power] + power < cost:
                cost = costs[position - power] + power
                start = position - power
        cost += penalty
        costs[position], predecessors[position] = cost, start
        while min_queue and min_queue[-1][0] >= cost:
            min_queue.pop()
        min_queue.append((cost, position))
    splits = [positions[-1]]
    while splits[-1]:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


@dataclass(frozen=True)
class SequencePacker:
    """Pack documents into sequences of at most ``length`` tokens, appending ``separator`` to each document.

    Each padding token costs 1. Splitting between documents is free, and splitting at the end of a sentence or line
    costs ``sentence_penalty``. A sentence longer than an eighth of a sequence can be split internally at a cost of
    ``inside_penalty``. Splits are optimized per run of about ``run_bytes`` of text, and each run ends with one short
    sequence.
    """

    length: int = 1024
    separator: int = 0
    sentence_penalty: int = 16
    inside_penalty: int = 128
    run_bytes: int = 3_000_000

    def __post_init__(self):
        if self.length < 1 or min(self.sentence_penalty, self.inside_penalty) < 0:
            raise ValueError("the length must be positive, and no penalty negative")

    def _cuts(self, tokens: TokenBatch, doc_offsets: np.ndarray) -> np.ndarray:
        """Return the sequence boundaries in the token stream. Both these and ``doc_offsets`` count separators."""
        sentence_ends = (
            tokens.sentence_ends
            + tokens.offsets.searchsorted(tokens.sentence_ends, "right")
            - 1
        )
        penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
        penalties[sentence_ends] = self.sentence_penalty
        penalties[doc_offsets] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        gaps = np.diff(boundaries)
        stride = max(self.length // 128, 1)
        counts = np.where(gaps > self.length // 8, (gaps - 1) // stride, 0)
        penalties[
            np.repeat(boundaries[:-1], counts) + stride * concat_ranges(1, counts)
        ] = self.inside_penalty
        candidates = np.flatnonzero(penalties >= 0)
        return np.array(
            find_optimal_splits(
                candidates.tolist(), penalties[candidates].tolist(), self.length
            )
        )

    def _pack_run(self, run: pa.Table, encoder: CachingEncoder) -> pa.Table:
        run = run.flatten().sort_by("place")
        doc_ids = run["key.doc_id"].fill_null(0).to_numpy()
        text_hashes = run["key.text_hash"].to_numpy()
        group_starts = np.union1d(run_starts(doc_ids), run_starts(text_hashes))
        run = run.take(
            np.argsort(
                concat_ranges(0, np.diff(group_starts, append=len(run))), kind="stable"
            )
        )
        tokens = TokenBatch.concatenate(
            [encoder.encode(batch["text"]) for batch in slice_batches(run.to_batches())]
        )
        # Arrow's pool retains freed memory, including from the worker's earlier tasks. NumPy and Python can't reuse it.
        pa.default_memory_pool().release_unused()
        token_stream = np.insert(tokens.ids, tokens.offsets[1:], self.separator)
        doc_offsets = tokens.offsets + np.arange(len(run) + 1)
        splits = self._cuts(tokens, doc_offsets)
        chunk_offsets = np.union1d(splits, doc_offsets)
        starts = chunk_offsets[:-1]
        doc_idx = doc_offsets.searchsorted(starts, "right") - 1
        seq_idx = splits.searchsorted(starts, "right") - 1
        return pa.table(
            {
                "doc_id": run["key.doc_id"].take(doc_idx),
                "start": starts - doc_offsets[doc_idx],
                "length": np.diff(chunk_offsets),
                "ids": to_binary_array(
                    token_stream.view(np.uint8), chunk_offsets * ID_TYPE.itemsize
                ),
                "doc_tokens": np.diff(doc_offsets)[doc_idx],
                # A run has fewer sequences than bytes, so these ids never collide with those of the next run.
                "sequence_id": run["place"][0].as_py() + seq_idx,
                "offset": starts - splits[seq_idx],
                "occurrence": run["place"].take(doc_idx),
            }
        )

    def pack(self, docs: DataFrame, tokenizer: str) -> DataFrame:
        """Tokenize documents with a definition from ``read_tokenizer`` and pack them in ``doc_id`` order, nulls last.

        Returns one row per document chunk: ``doc_id``, ``start`` (within the document), ``length``, ``ids``
        (little-endian, 32 bits each), ``doc_tokens``, ``sequence_id`` (increasing but not consecutive), ``offset``
        (within the sequence) and ``occurrence`` (identifies the input row). Every token belongs to exactly one chunk.

        Null or empty text produces only a separator, and long text spans multiple sequences. Texts with the same id are
        ordered by hash. Duplicate rows are all packed, with the extra copies moved to the end of their run to keep them
        apart; if they fill more than one run, they come after all other rows. Ties between splits are broken as in
        ``find_optimal_splits``, and the result is independent of partitioning. Other columns are ignored, and empty
        input returns no rows.
        """
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            {"definition": tokenizer}
        )

        def pack_run(run: pa.Table) -> pa.Table:
            # Workers cache broadcast values across tasks, so storing the encoder here also preserves its word cache.
            state = broadcast_state.value
            if "encoder" not in state:
                state["encoder"] = CachingEncoder(state["definition"])
            return self._pack_run(run, state["encoder"])

        run_dfs = partition_into_ordered_runs(docs, self.run_bytes)
        return union_all(
            df.groupBy("shard", "run").applyInArrow(pack_run, _PIECES_SCHEMA)
            for df in run_dfs
        )

    def sequences(self, chunks_df: DataFrame) -> DataFrame:
        """Concatenate chunks into sequences, returning ``sequence_id``, ``n_tokens`` and ``ids``.

        The ids are padded to ``length`` with the separator, unless the token count is a power of two.
        """
        sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
        ids = F.aggregate(
            sorted_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
        )
        padded_ids = F.rpad(
            ids,
            self.length * ID_TYPE.itemsize,
            F.lit(np.array(self.separator, ID_TYPE).tobytes()),
        )
        output_ids = F.when(F.bit_count(F.sum("length")) == 1, ids).otherwise(
            padded_ids
        )
        return chunks_df.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"), output_ids.alias("ids")
        )
