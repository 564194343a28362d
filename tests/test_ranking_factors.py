"""Loop-based reference implementations of ranking losses, and tests for factor models that sum feature vectors."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from reelrank.operators.matrices import lengths_to_offsets, sum_runs
from tests.tables import table, make_watch_row
from tests.test_models import make_segmented_dataset, users

WIDTH, SEED = 4, 3
USER_FEATURES = {user: [user, 9000 + user % 2] for user in range(1000, 1060)}
ITEM_FEATURES = {item: [item, *range(8000, 8000 + item % 3)] for item in range(14)}
# User 1000 has watched every item. Zero-weight pairs are neither positives nor negatives.
WATCHES = {
    (user, item): (user * item) % 4 / 2
    for user in USER_FEATURES
    for item in ITEM_FEATURES
    if user == 1000 or (user + item**2) % 5 < 2
}
# Warm-start vectors for a subset of users, items and features, plus one stale key.
WARM_START_VECTORS = {
    key: [math.sin(key + n) for n in range(WIDTH)]
    for key in [*range(1000, 1040), *range(9), 8000, 9001, 7777]
}


def sigmoid(logit):
    return 1 / (1 + math.exp(-logit))


def compute_reference_gradients(loss, get_vector, user, item, weight, sampled_items):
    """Yield (key, gradient) pairs for a single interaction."""
    user_vector = sum(map(get_vector, USER_FEATURES[user]))

    def get_item_vector(item_id):
        return sum(map(get_vector, ITEM_FEATURES[item_id]))

    def score(item_id):
        return (
            user_vector[1:] @ get_item_vector(item_id)[1:]
            + user_vector[0]
            + get_item_vector(item_id)[0]
        )

    negative_samples = [
        (attempt, candidate)
        for attempt, candidate in enumerate(sampled_items, 1)
        if (user, candidate) not in WATCHES
    ]
    user_gradient, negative_item, pos_scale, neg_scale = np.zeros(WIDTH), None, 0, 0
    for attempt, candidate in negative_samples:
        if loss.name == "bpr":
            negative_item, pos_scale, neg_scale = (
                candidate,
                *[sigmoid(score(candidate) - score(item))] * 2,
            )
        elif loss.name == "logistic":
            negative_item, pos_scale, neg_scale = (
                candidate,
                1 - sigmoid(score(item)),
                sigmoid(score(candidate)),
            )
        elif score(candidate) > score(item) - 1:
            negative_item, pos_scale, neg_scale = (
                candidate,
                *[
                    math.log(1 + len(ITEM_FEATURES) // attempt)
                    / math.log(1 + len(ITEM_FEATURES))
                ]
                * 2,
            )
        if negative_item is not None:
            user_gradient = weight * (
                neg_scale * get_item_vector(negative_item)
                - pos_scale * get_item_vector(item)
            )
            yield from (
                (key, -weight * pos_scale * np.r_[1, user_vector[1:]])
                for key in ITEM_FEATURES[item]
            )
            yield from (
                (key, weight * neg_scale * np.r_[1, user_vector[1:]])
                for key in ITEM_FEATURES[negative_item]
            )
            break
    if negative_samples:
        user_gradient[0] = weight * (
            sigmoid(score(item)) - 1 + sigmoid(score(negative_samples[0][1]))
        )
    yield from ((key, user_gradient) for key in USER_FEATURES[user])


def train_reference_tile(loss, state, shard_users, item_block, rng):
    """Train one user shard on one item block, returning an updated copy of the state and per-vector update counts."""
    state, update_counts = dict(state), Counter()
    interactions = [
        (user, item)
        for user in shard_users
        for item in item_block
        if WATCHES.get((user, item))
    ]
    shuffled_interactions = [
        interactions[index] for index in rng.permutation(len(interactions))
    ]

    def sample_kth_positive(user):
        positive_items = [item for user_id, item in interactions if user_id == user]
        user_vector = sum(state[key][0] for key in USER_FEATURES[user])
        sampled_items = [
            positive_items[rng.integers(len(positive_items))] for _ in range(loss.of_n)
        ]
        return sorted(
            sampled_items,
            key=lambda item_id: -np.r_[1, user_vector[1:]]
            @ sum(state[key][0] for key in ITEM_FEATURES[item_id]),
        )[loss.kth - 1]

    for start in range(0, len(shuffled_interactions), loss.batch_size):
        batch, batch_gradients = shuffled_interactions[
            start : start + loss.batch_size
        ], defaultdict(float)
        positives = [
            sample_kth_positive(user) if loss.name == "warp-kos" else item
            for user, item in batch
        ]
        for pair, item in zip(batch, positives, strict=True):
            sampled_items = [
                item_block[index]
                for index in rng.integers(len(item_block), size=loss.max_sampled)
            ]
            for key, gradient in compute_reference_gradients(
                loss,
                lambda key: state[key][0],
                pair[0],
                item,
                WATCHES[pair],
                sampled_items,
            ):
                batch_gradients[key] += gradient + loss.penalty * state[key][0]
                update_counts[key] += 1
        for key, batch_gradient in batch_gradients.items():
            squared_grad_sum = state[key][1] + batch_gradient**2
            state[key] = np.array(
                [
                    state[key][0]
                    - loss.rate * batch_gradient / np.sqrt(squared_grad_sum),
                    squared_grad_sum,
                ]
            )
    return state, update_counts


@pytest.mark.parametrize("lengths", [[1, 1], [30, 1], [*range(12, 0, -1), 2, 8]])
def test_sum_runs_handles_variable_lengths(lengths):
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(np.array(lengths))
    matrix = rng.integers(100, size=(20, 3)).astype(np.float32)
    row_indices = rng.integers(20, size=sum(lengths))
    expected = [
        matrix[run].sum(axis=0).tolist() for run in np.split(row_indices, offsets[1:-1])
    ]
    assert (
        sum_runs(matrix, row_indices, offsets[:-1], np.array(lengths)).tolist()
        == expected
    )


FILMS, SERIES = [0, 2, 4, 6], [1, 3, 5, 7]


@pytest.fixture(scope="module")
def data(spark):
    return make_segmented_dataset(spark, range(96))
