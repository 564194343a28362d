"""A NumPy convolutional text classifier, based on Kim, "Convolutional Neural Networks for Sentence Classification".

Hash embeddings replace a vocabulary: a word's vector is the sum of several embedding rows, so a single collision doesn't
make two words identical. One row represents the whole word, and the others represent stems shared by its inflections.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.buffers import (
    byte_lookup_table,
    uint64_windows,
    hash_spans,
    joined,
    slice_batches,
    find_true_runs,
)
from reelrank.llm.descent import Adam, Weights, sigmoid
from reelrank.operators.matrices import lengths_to_offsets, concat_ranges, splitmix64

_WORD_BYTES = byte_lookup_table(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)
_STEM_BYTES = (4, 5, 6, 7)
_ROWS_PER_WORD = 1 + len(_STEM_BYTES)
_WINDOWS_PER_BATCH = 8192
_SMOOTHING = 24


@dataclass(frozen=True)
class ConvNet:
    """A text CNN with 2 ** ``bits`` embedding rows and ``filters`` filters for each kernel width in ``widths``.

    Training makes ``epochs`` passes over the untruncated texts in at most ``steps`` steps, regardless of text length.
    """

    bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    epochs: int = 5
    steps: int = 600
    rate: float = 0.02
    embedding_rate: float = 0.02
    decay: float = 1e-3
    seed: int = 0

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding ids of all words and each text's offset. Id 0, a zero vector, pads both ends of a text."""
        data, byte_offsets = joined(pc.utf8_lower(texts), b" ")
        starts, ends = find_true_runs(_WORD_BYTES.take(data))
        prefixes = uint64_windows(data)[starts]
        lengths = ends - starts
        word_counts = np.diff(starts.searchsorted(byte_offsets))
        padding = max(self.widths)
        offsets = lengths_to_offsets(word_counts + 2 * padding)
        ids = np.zeros((_ROWS_PER_WORD, offsets[-1]), np.int32)
        positions = concat_ranges(offsets[:-1] + padding, word_counts)
        word_hashes = hash_spans(data, starts, ends)
        # Fall back to the whole-word hash when a word is too short for a given stem length.
        stems = [
            np.where(lengths > size, prefixes & np.uint64(256**size - 1), word_hashes)
            for size in _STEM_BYTES
        ]
        for i, keys in enumerate([word_hashes, *stems]):
            ids[i, positions] = np.maximum(
                splitmix64(keys + np.uint64(i << 56)) >> np.uint64(64 - self.bits), 1
            )
        return ids, offsets

    def _strongest(
        self, weights: Weights, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the max-pooling indices: the start of the highest-activation window for each text and filter."""
        max_width = max(self.widths)
        kernel = weights["kernel"]
        filter_indices = np.arange(len(kernel))
        max_activations = np.full((len(offsets) - 1, len(kernel)), -np.inf, np.float32)
        pool_indices = np.zeros(max_activations.shape, np.int64)
        for batch_start in range(0, offsets[-1] - max_width + 1, _WINDOWS_PER_BATCH):
            batch_end = min(
                batch_start + _WINDOWS_PER_BATCH, offsets[-1] - max_width + 1
            )
            vectors = (
                weights["embeddings"]
                .take(ids[:, batch_start : batch_end + max_width - 1], axis=0)
                .sum(axis=0)
            )
            windows = np.lib.stride_tricks.sliding_window_view(
                vectors.ravel(), max_width * self.dimensions
            )
            activations = (
                kernel.reshape(len(kernel), -1)
                @ np.ascontiguousarray(windows[:: self.dimensions]).T
            )
            for text_idx in range(
                offsets.searchsorted(batch_start, "right") - 1,
                offsets.searchsorted(batch_end),
            ):
                start = max(offsets[text_idx], batch_start)
                end = min(offsets[text_idx + 1] - max_width + 1, batch_end)
                if start < end:
                    argmax = start + activations[
                        :, start - batch_start : end - batch_start
                    ].argmax(axis=1)
                    batch_max = activations[filter_indices, argmax - batch_start]
                    pool_indices[text_idx] = np.where(
                        batch_max > max_activations[text_idx],
                        argmax,
                        pool_indices[text_idx],
                    )
                    max_activations[text_idx] = np.maximum(
                        max_activations[text_idx], batch_max
                    )
        return pool_indices

    def _forward(
        self, weights: Weights, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the probabilities, the pooled features, and the vectors and embedding ids of the pooled windows."""
        pooled_ids = ids[
            :,
            self._strongest(weights, ids, offsets)[:, :, None]
            + np.arange(max(self.widths)),
        ]
        windows = weights["embeddings"].take(pooled_ids, axis=0).sum(axis=0)
        features = np.maximum(
            np.einsum("tfwd,fwd->tf", windows, weights["kernel"]) + weights["bias"], 0
        )
        logits = (features * weights["output"]).sum(axis=1, dtype=np.float64) + weights[
            "intercept"
        ]
        return sigmoid(logits), features, windows, pooled_ids

    def score(self, weights: Weights, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        return self._forward(weights, *self._encode(texts))[0]

    def _reach(self) -> np.ndarray:
        """Return the kernel mask: 1 within each filter's width and 0 beyond it."""
        widths = np.repeat(self.widths, self.filters)
        return (np.arange(max(self.widths)) < widths[:, None]).astype(np.float32)[
            :, :, None
        ]

    def _initial(
        self, examples: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> Weights:
        """Initialize weights randomly, except embedding dimension 0: the smoothed log ratio of positive to negative texts.

        Max pooling sends gradients to only a few words per text, so a purely random start learns rare features too slowly.
        """
        doc_freq = np.zeros((2, 2**self.bits), np.float32)
        for ids, label in zip(examples, labels, strict=True):
            doc_freq[label, ids.ravel()] += 1
        doc_freq[:, 0] = 0
        priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
        # Discount one text per label to avoid overfitting to words that occur in a single text.
        log_counts = np.log1p(
            np.maximum(doc_freq - 1, 0) / (_SMOOTHING * priors[:, None])
        )
        frequent_ids = np.flatnonzero(doc_freq.sum(axis=0) >= _SMOOTHING)
        embeddings = np.zeros((2**self.bits, self.dimensions), np.float32)
        embeddings[frequent_ids] = rng.normal(
            0, 0.03, (len(frequent_ids), self.dimensions)
        )
        embeddings[:, 0] = (log_counts[1] - log_counts[0]) / _ROWS_PER_WORD
        mask = self._reach()
        kernel = rng.normal(0, 0.2, (*mask.shape[:2], self.dimensions)) * mask
        output = rng.normal(0, 0.1, len(kernel))
        kernel[:: self.filters, :, 0], output[:: self.filters] = (
            mask[:: self.filters, :, 0],
            1,
        )
        dense = {
            "kernel": kernel,
            "bias": np.zeros(len(kernel)),
            "output": output,
            "intercept": [-len(self.widths)],
        }
        return {
            "embeddings": embeddings,
            **{name: np.array(values, np.float32) for name, values in dense.items()},
        }

    def gradients(
        self,
        weights: Weights,
        encoded_texts: list[np.ndarray],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Backpropagate the weighted cross-entropy; return the dense gradients, embedding ids and embedding gradients."""
        offsets = lengths_to_offsets([ids.shape[1] for ids in encoded_texts])
        scores, features, windows, pooled_ids = self._forward(
            weights, np.hstack(encoded_texts), offsets
        )
        errors = ((scores - labels) * sample_weights).astype(np.float32)
        conv_grads = errors[:, None] * weights["output"] * (features > 0)
        dense_grads = {
            "kernel": np.einsum("tf,tfwd->fwd", conv_grads, windows) * self._reach(),
            "bias": conv_grads.sum(axis=0),
            "output": errors @ features,
            "intercept": errors.sum(keepdims=True),
        }
        return dense_grads, pooled_ids, conv_grads[:, :, None, None] * weights["kernel"]

    def fit(self, sample: pa.Table) -> Weights:
        """Minimize the class-balanced cross-entropy of ``label`` given ``text`` by backpropagation."""
        examples = []
        for batch in slice_batches(sample.to_batches()):
            ids, offsets = self._encode(batch["text"])
            examples += [ids[:, start:end] for start, end in pairwise(offsets)]
        labels = sample["label"].to_numpy()
        rng = np.random.default_rng(self.seed)
        weights = self._initial(examples, labels, rng)
        optimizer = Adam(weights, self.rate)
        class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        # Batches are stratified by label, so a very small sample yields fewer steps.
        n_steps = min(
            [self.steps, *(self.epochs * len(indices) for indices in class_indices)]
        )
        shuffled = (
            np.concatenate([rng.permutation(indices) for _ in range(self.epochs)])
            for indices in class_indices
        )
        for step, strata in enumerate(
            zip(*(np.array_split(order, n_steps) for order in shuffled), strict=True)
        ):
            batch_indices, sizes = np.concatenate(strata), np.array(
                list(map(len, strata))
            )
            sample_weights = np.repeat(1 / len(strata) / sizes, sizes)
            encoded_texts = [examples[index] for index in batch_indices]
            grads, pooled_ids, embedding_grads = self.gradients(
                weights, encoded_texts, labels[batch_indices], sample_weights
            )
            lr_scale = 1 - step / n_steps
            np.add.at(
                weights["embeddings"],
                pooled_ids,
                -self.embedding_rate * lr_scale * embedding_grads,
            )
            weights["embeddings"][0] = 0
            optimizer.rate = self.rate * lr_scale
            optimizer.step(
                grads
                | {
                    name: grads[name] + self.decay * weights[name]
                    for name in ("kernel", "output")
                }
            )
        return weights
