"""Task-level computations for the distributed-memory paragraph vector model (PV-DM; Le and Mikolov, 2014).

At each position, the document vector plus the mean context vector of nearby tokens is trained to distinguish the target
token's output vector from those of a few negative samples. A token's context vector is stored under its key, and its
output vector under the bitwise complement of that key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelrank.operators.matrices import (
    flatten_list_array,
    lengths_to_offsets,
    run_starts,
    sum_by_row,
    to_matrix,
)
from reelrank.operators.sharding import AdaGradParameters

# Tokens are sampled in proportion to their counts raised to this power.
NOISE_POWER = 0.75

_POSITIONS_PER_BATCH = 2048
# A power of two, so that mapping a quantile to its cell has no rounding error.
_GRID_CELLS = 2**17


def build_context_windows(
    places: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return context positions and averaging weights for ``places``, within the chunks delimited by ``offsets``."""
    chunk_idx = offsets.searchsorted(places, "right")
    context_positions = places[:, None] + np.delete(
        np.arange(-window, window + 1), window
    )
    in_bounds = (context_positions >= offsets[chunk_idx - 1, None]) & (
        context_positions < offsets[chunk_idx, None]
    )
    weights = in_bounds / np.maximum(in_bounds.sum(axis=1, keepdims=True), 1)
    return np.where(in_bounds, context_positions, places[:, None]), weights.astype(
        np.float32
    )


def gradients(
    hidden: np.ndarray, outputs: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss gradients with respect to ``hidden`` and to its dot products with ``outputs``.

    The first of each position's ``tokens`` is the target. Negative samples equal to the target are masked out.
    """
    errors = 0.5 + 0.5 * np.tanh(0.5 * np.einsum("ptd,pd->pt", outputs, hidden))
    errors[:, 0] -= 1
    errors[:, 1:] *= tokens[:, 1:] != tokens[:, :1]
    return np.einsum("pt,ptd->pd", errors, outputs), errors


@dataclass(frozen=True)
class NoiseDistribution:
    """Candidate ``tokens`` for negative sampling, with their output ``vectors`` and sampling ``weights``."""

    tokens: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray


def _sample_tokens(weights: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Return the token indices at ``quantiles`` of the distribution given by ``weights`` (inverse CDF sampling).

    Most are resolved by a lookup in a uniform grid. Only cells that span several tokens need a binary search.
    """
    cum_weights = weights.cumsum()
    edges = cum_weights[:-1].searchsorted(
        np.arange(_GRID_CELLS + 1) / _GRID_CELLS * cum_weights[-1], "right"
    )
    samples = np.where(edges[:-1] == edges[1:], edges[:-1], -1).take(
        (quantiles * _GRID_CELLS).astype(np.intp)
    )
    unresolved = np.flatnonzero(samples < 0)
    samples.put(
        unresolved,
        cum_weights[:-1].searchsorted(
            quantiles.take(unresolved) * cum_weights[-1], "right"
        ),
    )
    return samples


@lru_cache
def _gradient_source_indices(places: int, inputs: int, outputs: int) -> np.ndarray:
    """Return the gradient term index of every input in a batch, followed by that of every output."""
    input_indices = np.arange(places)[:, None] + places * (np.arange(inputs) > 0)
    return np.concatenate(
        [input_indices.ravel(), 2 * places + np.arange(places * outputs)]
    )


@dataclass(frozen=True)
class NegativeSampling:
    """Training and inference with ``window`` context tokens per side and ``negatives`` negative samples per position.

    Updates use AdaGrad, with an L2 ``penalty`` on the vectors used at each position.
    """

    window: int = 5
    negatives: int = 5
    learning_rate: float = 0.1
    penalty: float = 0.01
    batch_size: int = 256

    def train(
        self,
        chunks: pa.Table,
        shard_params: pa.Table,
        dim: int,
        epochs: int,
        seed: int,
        stream: tuple[int, ...],
    ) -> AdaGradParameters:
        """Train for ``epochs`` passes over a shard's ``chunks``, each with a document ``key`` and its ``tokens``.

        A shard is a random sample of the documents, so negatives are sampled from its own tokens.
        """
        chunks = chunks.sort_by([("key", "ascending"), ("piece", "ascending")])
        doc_keys, (tokens, lengths) = chunks["key"].to_numpy(), flatten_list_array(
            chunks["tokens"]
        )
        vocab, token_indices, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        parameters = AdaGradParameters(
            np.concatenate([doc_keys, vocab, ~vocab]), shard_params, dim, seed
        )
        inputs, weights = self._inputs(parameters, doc_keys, tokens, lengths)
        output_rows = parameters.rows(~vocab).astype(np.int32)
        noise_weights = counts**NOISE_POWER
        rng = np.random.default_rng([seed, *stream])
        for _ in range(epochs):
            negatives = _sample_tokens(
                noise_weights, rng.random((len(tokens), self.negatives))
            )
            outputs = output_rows.take(np.column_stack([token_indices, negatives]))
            order = rng.permutation(len(tokens))
            for batch in np.split(
                order, range(self.batch_size, len(order), self.batch_size)
            ):
                self._step(
                    parameters,
                    *(
                        array.take(batch, axis=0)
                        for array in (inputs, weights, outputs)
                    ),
                )
        return parameters

    def _inputs(
        self,
        parameters: AdaGradParameters,
        doc_keys: np.ndarray,
        tokens: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's document and context row indices (padded at chunk boundaries) and context weight."""
        padding = len(parameters.keys)
        offsets = lengths_to_offsets(lengths)
        context_rows = parameters.rows(tokens)
        inputs = np.empty((len(tokens), 1 + 2 * self.window), np.int32)
        weights = np.empty(len(tokens), np.float32)
        inputs[:, 0] = np.repeat(parameters.rows(doc_keys), lengths)
        for batch in np.split(
            np.arange(len(tokens)),
            range(_POSITIONS_PER_BATCH, len(tokens), _POSITIONS_PER_BATCH),
        ):
            context_positions, window_weights = build_context_windows(
                batch, offsets, self.window
            )
            inputs[batch, 1:] = np.where(
                window_weights > 0, context_rows[context_positions], padding
            )
            weights[batch] = window_weights.max(axis=1, initial=0)
        return inputs, weights

    def _step(
        self,
        parameters: AdaGradParameters,
        inputs: np.ndarray,
        weights: np.ndarray,
        outputs: np.ndarray,
    ) -> None:
        """Apply one mini-batch update. A position's context tokens share the same gradient, so it is computed once."""
        batch_size = len(inputs)
        dim = parameters.values.shape[1]
        input_weights = np.ones(inputs.shape, np.float32)
        input_weights[:, 1:] = weights[:, None]
        hidden = np.einsum(
            "pi,pid->pd", input_weights, parameters.padded.take(inputs, axis=0)
        )
        hidden_grad, errors = gradients(
            hidden, parameters.values.take(outputs, axis=0), outputs
        )
        grad_terms = np.empty((2 * batch_size + outputs.size, dim), np.float32)
        grad_terms[:batch_size] = hidden_grad
        np.einsum(
            "p,pd->pd",
            weights,
            hidden_grad,
            out=grad_terms[batch_size : 2 * batch_size],
        )
        np.einsum(
            "pt,pd->ptd",
            errors,
            hidden,
            out=grad_terms[2 * batch_size :].reshape(*outputs.shape, dim),
        )
        rows = np.concatenate([inputs.ravel(), outputs.ravel()])
        sources = _gradient_source_indices(*inputs.shape, outputs.shape[1])
        non_padding = np.flatnonzero(rows < len(parameters.keys))
        unique_rows, grad_sums, counts = sum_by_row(
            rows.take(non_padding), grad_terms, sources.take(non_padding)
        )
        parameters.step(
            unique_rows, grad_sums, self.learning_rate, self.penalty, counts
        )

    def infer(
        self,
        chunks: pa.ChunkedArray,
        model: pa.Table,
        noise: NoiseDistribution,
        epochs: int,
        seed: int,
    ) -> np.ndarray:
        """Infer a vector for each token chunk from the ``context`` and ``output`` vectors in ``model``.

        Each vector starts at zero and gets one update per epoch, with negatives determined by position within the
        chunk. The result therefore depends only on the chunk's own tokens and their order.
        """
        model, (tokens, lengths) = model.sort_by("key"), flatten_list_array(chunks)
        rows = model["key"].to_numpy().searchsorted(tokens)
        chunk_offsets = lengths_to_offsets(lengths)
        context_vectors = to_matrix(model["context"]).astype(np.float32)
        output_vectors = np.vstack([noise.vectors, to_matrix(model["output"])]).astype(
            np.float32
        )
        output_keys = np.concatenate([noise.tokens, model["key"].to_numpy()])
        negatives = _sample_tokens(
            noise.weights,
            np.random.default_rng(seed).random((lengths.max(), epochs, self.negatives)),
        )

        def infer_batch(start: int, end: int) -> np.ndarray:
            batch_rows = rows[chunk_offsets[start] : chunk_offsets[end]]
            batch_lengths = lengths[start:end]
            offsets = lengths_to_offsets(batch_lengths)
            context_positions, weights = build_context_windows(
                np.arange(len(batch_rows)), offsets, self.window
            )
            context_mean = np.einsum(
                "pi,pid->pd",
                weights,
                context_vectors.take(batch_rows[context_positions], axis=0),
            )
            positions = np.arange(len(batch_rows)) - np.repeat(
                offsets[:-1], batch_lengths
            )
            vectors = np.zeros((len(batch_lengths), context_mean.shape[1]), np.float32)
            squared_grad_sum = np.ones_like(vectors)
            outputs = np.repeat(
                batch_rows[:, None] + len(noise.tokens), 1 + self.negatives, axis=1
            )
            for epoch in range(epochs):
                outputs[:, 1:] = negatives[:, epoch].take(positions, axis=0)
                hidden = np.repeat(vectors, batch_lengths, axis=0)
                hidden += context_mean
                hidden_grad, _ = gradients(
                    hidden,
                    output_vectors.take(outputs, axis=0),
                    output_keys.take(outputs),
                )
                grad = (
                    np.add.reduceat(hidden_grad, offsets[:-1])
                    + self.penalty * batch_lengths[:, None] * vectors
                )
                squared_grad_sum += grad * grad
                vectors -= self.learning_rate * grad / np.sqrt(squared_grad_sum)
            return vectors

        batch_ranges = pairwise(
            [*run_starts(chunk_offsets[:-1] // _POSITIONS_PER_BATCH), len(lengths)]
        )
        return np.vstack([infer_batch(start, end) for start, end in batch_ranges])
