"""Document quality scoring with a linear-chain conditional random field (CRF) that labels lines as good or bad."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.buffers import (
    WHITESPACE_BYTES,
    HASH_MULTIPLIER,
    byte_lookup_table,
    hash_spans,
    is_whitespace,
    joined,
    slice_batches,
    find_true_runs,
)
from reelrank.llm.crf import fit_crf, predict_marginals
from reelrank.llm.descent import Weights
from reelrank.llm.labelled import TrainingSampler
from reelrank.operators.matrices import to_list_array, run_starts

DOCUMENTS_PER_CHAIN = 2

# Byte classes whose relative frequencies are used as line features. Any other byte falls into an extra symbol class.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": WHITESPACE_BYTES,
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
    "layout": b"|<>[]{}/\\_=",
}
_BYTE_TO_CLASS = np.select(
    [byte_lookup_table(class_bytes) for class_bytes in _BYTE_CLASSES.values()],
    range(len(_BYTE_CLASSES)),
    len(_BYTE_CLASSES),
)
_SENTENCE_END_BYTES = byte_lookup_table(b'.!?"')
_UPPERCASE_BYTES = byte_lookup_table(_BYTE_CLASSES["upper"])


@dataclass(frozen=True)
class _LineFeatures:
    """Parallel arrays with one entry per non-blank line.

    ``text`` is the document's row index, ``number`` the line number within it and ``length`` the size in bytes.
    ``opens`` flags each document's first non-blank line, and ``features`` is the feature matrix.
    """

    text: np.ndarray
    number: np.ndarray
    length: np.ndarray
    opens: np.ndarray
    features: np.ndarray


def _count_distinct_per_line(
    line_ids: np.ndarray, hashes: np.ndarray, n_lines: int
) -> np.ndarray:
    keys = np.sort(line_ids << 32 | (hashes >> np.uint64(32)).view(np.int64))
    return np.bincount(keys[run_starts(keys)] >> 32, minlength=n_lines)


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    """Extract surface features for each non-blank line, concatenated with those of the previous and next lines."""
    data, offsets = joined(texts, b"\n")
    line_offsets = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    word_starts, word_ends = find_true_runs(~is_whitespace(data))
    first_word_idx = word_starts.searchsorted(line_offsets)
    non_blank_idx = np.flatnonzero(np.diff(first_word_idx))
    n_lines = len(non_blank_idx)
    n_words = np.diff(first_word_idx)[non_blank_idx]
    lengths = np.diff(line_offsets)[non_blank_idx] - 1

    n_classes = len(_BYTE_CLASSES) + 1
    bin_idx = np.repeat(
        np.arange(len(line_offsets) - 1) * n_classes, np.diff(line_offsets)
    ) + _BYTE_TO_CLASS.take(data)
    class_counts = np.bincount(
        bin_idx, minlength=(len(line_offsets) - 1) * n_classes
    ).reshape(-1, n_classes)
    class_ratios = class_counts[non_blank_idx] / (lengths[:, None] + 1)
    line_ids = np.repeat(np.arange(n_lines), n_words)
    hashes = hash_spans(data, word_starts, word_ends)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[first_word_idx[non_blank_idx]] = 0
    base_features = np.column_stack(
        [
            np.sqrt(class_ratios),
            np.log(n_words),
            np.log(lengths / n_words),
            np.bincount(line_ids, hashes == prev_hashes, n_lines) / n_words,
            _count_distinct_per_line(line_ids, hashes, n_lines) / n_words,
            _count_distinct_per_line(
                line_ids, prev_hashes * HASH_MULTIPLIER + hashes, n_lines
            )
            / n_words,
            _UPPERCASE_BYTES[data[word_starts[first_word_idx[non_blank_idx]]]],
            _SENTENCE_END_BYTES[
                data[word_ends[first_word_idx[non_blank_idx + 1] - 1] - 1]
            ],
        ]
    )
    doc_idx = offsets.searchsorted(line_offsets[non_blank_idx], "right") - 1
    is_doc_start = np.diff(doc_idx, prepend=-1) != 0
    is_doc_end = np.roll(is_doc_start, -1)
    row_idx = np.arange(n_lines)
    # A document's first and last lines use their own features in place of the missing neighbour's.
    features = np.column_stack(
        [
            base_features,
            base_features[row_idx - ~is_doc_start],
            base_features[row_idx + ~is_doc_end],
            is_doc_start,
            is_doc_end,
        ]
    )
    return _LineFeatures(
        doc_idx,
        non_blank_idx - line_offsets.searchsorted(offsets)[doc_idx],
        lengths,
        is_doc_start,
        features,
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    sampler: TrainingSampler = TrainingSampler(4000, 8 * 2**20),
) -> Weights:
    """Fit the CRF on documents that ``sampler`` draws from those in ``labels`` (``doc_id``, ``label``: 1 for good).

    Lines inherit their document's label. Each training chain concatenates a random pair of documents, so the model also
    learns transitions between good and bad lines. With no labels, the model gives every line a probability of 0.5.
    """
    examples = sampler.draw(docs, labels)
    feature_batches = [_extract_line_features(pa.array([], pa.string()))]
    line_labels = [np.zeros(0, np.int64)]
    for batch in slice_batches(examples.to_batches()):
        feature_batches.append(_extract_line_features(batch["text"]))
        line_labels.append(batch["label"].to_numpy()[feature_batches[-1].text])
    is_doc_start = np.concatenate([lines.opens for lines in feature_batches])
    is_chain_start = is_doc_start & (
        (np.cumsum(is_doc_start) - 1) % DOCUMENTS_PER_CHAIN == 0
    )
    return fit_crf(
        np.concatenate([lines.features for lines in feature_batches]),
        np.concatenate(line_labels),
        is_chain_start,
    )


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """Score each row, returning ``doc_id``, ``score`` and ``lines``: (number, length, good) for every non-blank line.

    ``good`` is the line's forward-backward marginal probability, and ``score`` is the mean of these weighted by line
    length in bytes. Null, empty and blank texts score 0. Rows are scored independently without a shuffle, so duplicate
    rows and null ids are preserved. A long text is processed as a single chain without truncation. Other columns are
    ignored, and empty input returns no rows.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = _extract_line_features(batch["text"])
            good_probs = predict_marginals(weights, lines.features, lines.opens)
            doc_lengths = np.maximum(
                np.bincount(lines.text, lines.length, len(batch)), 1
            )
            scored_lines = pa.StructArray.from_arrays(
                [lines.number, lines.length, good_probs], ["number", "length", "good"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": (
                        np.bincount(lines.text, good_probs * lines.length, len(batch))
                        / doc_lengths
                    ).round(9),
                    "lines": to_list_array(
                        scored_lines, np.bincount(lines.text, minlength=len(batch))
                    ),
                }
            )

    schema = "doc_id bigint, score double, lines array<struct<number bigint, length bigint, good double>>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score_partition, schema
    )
