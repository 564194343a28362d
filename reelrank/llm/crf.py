"""A binary linear-chain conditional random field (CRF), vectorized across sequences."""

from __future__ import annotations

import numpy as np

from reelrank.llm.descent import Adam, Weights

_MAX_LOGIT = 40


def _forward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the forward messages, each up to a scale factor, as an array indexed by (label, position).

    The messages are cumulative products of 2 x 2 matrices, computed by a prefix scan in log n vectorized steps. The
    matrix at the start of a sequence has identical rows, which removes any dependence on the previous sequence.
    """
    products = np.where(is_start, 1.0, transitions[:, :, None]) * emissions
    max_length = np.diff(np.flatnonzero(is_start), append=len(is_start)).max(initial=0)
    stride = 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products.sum(axis=0)


def forward_backward(
    logits: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal probability of label 1 and the expected count of each transition.

    ``logits`` are the per-position scores for label 1 versus label 0, ``transitions[i, j]`` is the score of label j
    following label i, and ``is_start`` marks the first position of each sequence.
    """
    emissions = np.exp(
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT) * np.array([[-0.5], [0.5]])
    )
    potentials = np.exp(transitions)
    alpha = _forward(emissions, potentials, is_start)
    beta = _forward(emissions[:, ::-1], potentials.T, np.roll(is_start, -1)[::-1])[
        :, ::-1
    ]
    unary = alpha * beta / emissions
    pairwise = (alpha[:, None, :-1] * potentials[:, :, None] * beta[None, :, 1:])[
        :, :, ~is_start[1:]
    ]
    return unary[1] / unary.sum(axis=0), (pairwise / pairwise.sum(axis=(0, 1))).sum(
        axis=2
    )


def predict_marginals(
    weights: Weights, features: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return each position's probability of label 1, given the features of its entire sequence."""
    return forward_backward(
        features @ weights["features"] + weights["intercept"],
        weights["transitions"],
        is_start,
    )[0]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    is_start: np.ndarray,
    steps: int = 400,
    weight_decay: float = 1e-4,
) -> Weights:
    """Maximize the L2-regularized conditional likelihood. The loss gradient is expected minus observed counts."""
    weights = {
        "features": np.zeros(features.shape[1]),
        "intercept": np.zeros(1),
        "transitions": np.zeros((2, 2)),
    }
    if not len(labels):
        return weights
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    scaled = (features - mean) / scale
    observed = np.bincount(
        (2 * labels[:-1] + labels[1:])[~is_start[1:]], minlength=4
    ).reshape(2, 2)
    optimizer = Adam(weights, 0.1)
    for _ in range(steps):
        logits = scaled @ weights["features"] + weights["intercept"]
        probabilities, expected = forward_backward(
            logits, weights["transitions"], is_start
        )
        errors = probabilities - labels
        grads = {
            "features": errors @ scaled,
            "intercept": errors.sum(keepdims=True),
            "transitions": expected - observed,
        }
        optimizer.step(
            {
                name: grad / len(labels) + weight_decay * weights[name]
                for name, grad in grads.items()
            }
        )
    weights["features"] /= scale
    weights["intercept"] -= mean @ weights["features"]
    return weights
