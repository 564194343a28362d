"""Test the tiled matrix operators against dense NumPy results, using small tile sizes to force many tiles."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators import factorization, similarity
from reelrank.operators.scoring import (
    lookup_user_factors,
    prune_items_by_recall,
    score_top_items,
)
from reelrank.sources.literal import create_local_table
from reelrank.sources.scratch import ScratchSpace, materialize
from tests.tables import collect_user_lists, collect_sorted_rows, table, make_watch_row


@pytest.fixture(scope="module")
def weights():
    """Return a sparse random matrix with slowly decaying singular values and an all-zero row and column."""
    rng = np.random.default_rng(0)
    matrix = rng.uniform(1, 2, (90, 40)) * (rng.random((90, 40)) < 0.2)
    matrix[0], matrix[:, 0] = 0, 0
    return matrix


def fitted(spark, weights, **kwargs):
    """Factorize ``weights`` and return the full score matrix, column biases and number of passes."""
    cells = [
        (f"r{row:02}", 2**40 + column, weight)
        for (row, column), weight in np.ndenumerate(weights)
    ]
    cells_df = create_local_table(
        spark, cells, "row string, column bigint, weight double"
    )
    result = factorization.factorize(cells_df, 3, **kwargs)
    row_factors = np.array([factors for _, factors in collect_sorted_rows(result.rows)])
    _, bias, column_factors = map(
        np.array, zip(*collect_sorted_rows(result.columns), strict=True)
    )
    return row_factors @ column_factors.T, bias, result.passes


def test_iteration_shuffles_one_matrix_per_core_not_per_file(
    spark, weights, monkeypatch
):
    session = spark.newSession()
    partial_counts = []
    original_sum_pieces = factorization.sum_pieces
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")

    def count_and_sum(partials_df, shape):
        partial_counts.append(partials_df.count())
        return original_sum_pieces(partials_df, shape)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(factorization, "CELLS_PER_TASK", weights.size // 6)
    monkeypatch.setattr(factorization, "sum_pieces", count_and_sum)
    fitted(session, weights, max_passes=1)
    assert partial_counts == [2]


def test_factorization_converges_to_leading_singular_vectors(spark, weights):
    scores, bias, n_passes = fitted(spark, weights, tolerance=1e-12)
    row_totals = weights.sum(axis=1, keepdims=True) + factorization.ROW_PRIOR
    scale = (
        weights.sum(axis=0) + factorization.COLUMN_PRIOR * weights.sum(axis=0).mean()
    ) ** -0.5
    _, singular_values, vectors = np.linalg.svd(weights * scale / np.sqrt(row_totals))
    assert singular_values[3] > 0.9 * singular_values[2]
    assert scores == pytest.approx(
        weights * scale / row_totals @ vectors[:3].T @ vectors[:3] / scale, abs=1e-6
    )
    assert bias == pytest.approx(weights.sum(axis=0) / weights.sum())
    assert (
        fitted(spark, weights, tolerance=0.01)[2]
        < n_passes
        < factorization.MAX_ITERATIONS
    )


def test_iteration_scans_cells_once_regardless_of_factor_count(monkeypatch):
    rng = np.random.default_rng(1)
    calls = []
    original_bincount = np.bincount
    weights = rng.random((40, 30)) * (rng.random((40, 30)) < 0.1)
    basis = rng.random((30, 200))
    weights[0], weights[1] = 0, 1
    cells = [
        [{"key": key, "weight": weight} for key, weight in enumerate(row)]
        for row in weights
    ]
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args, **kwargs: calls.append(1) or original_bincount(*args, **kwargs),
    )
    sums = factorization._column_sums(
        [pa.record_batch({"cells": cells})], np.arange(30), basis
    )
    means = (
        weights @ basis / (weights.sum(axis=1, keepdims=True) + factorization.ROW_PRIOR)
    )
    assert sums == pytest.approx(weights.T @ means, abs=1e-12) and len(calls) < 5


def test_row_blocks_are_built_without_collect_list(spark, weights, monkeypatch, capsys):
    keys = [
        None,
        (None, None),
        ("a", None),
        (None, "a"),
        *((f"u{row % 9}", f"f{row // 9}") for row in range(86)),
    ]
    nonzero_cells = [
        (keys[row - 1], column, float(weight))
        for (row, column), weight in np.ndenumerate(weights)
        if weight
    ]
    cells_df = spark.createDataFrame(
        nonzero_cells,
        "row struct<id: string, feature: string>, column int, weight double",
    )
    original_write = ScratchSpace._write
    block_counts = []

    def explain_and_write(scratch_space, df, options):
        df.explain()
        stored_df = original_write(scratch_space, df, options)
        block_counts.extend([stored_df.count()] if "cells" in df.columns else [])
        return stored_df

    def compute_scores(max_broadcast):
        result = factorization.factorize(
            cells_df, 3, max_passes=3, max_broadcast=max_broadcast
        )
        row_factors = [row.factors for row in result.rows.orderBy("row").collect()]
        return (
            np.array(row_factors)
            @ np.array(
                [factors for *_, factors in collect_sorted_rows(result.columns)]
            ).T
        )

    expected = compute_scores(0)
    monkeypatch.setattr(ScratchSpace, "_write", explain_and_write)
    assert compute_scores(10**6) == pytest.approx(expected, abs=1e-6)
    assert (
        "collect_list" not in capsys.readouterr().out
        and block_counts[0] <= spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "keys",
    [[7, None, 3], [[1, 2], [], None], [{"id": 1, "tags": ["a"]}, {"id": 1}, None]],
)
def test_blocks_do_not_split_rows_for_any_key_type(monkeypatch, keys):
    monkeypatch.setattr(factorization, "CELLS_PER_BLOCK", 3)
    cells = pa.table({"row": keys * 4, "key": range(12), "weight": np.ones(12)})
    blocks = factorization._blocks(0, cells, None)
    rows, cells_by_row = (
        [factorization._deserialize_block(block)[0][0].as_py() for block in column]
        for column in blocks.columns
    )
    actual = {
        repr(row): [cell["key"] for cell in row_cells]
        for row, row_cells in zip(rows, cells_by_row, strict=True)
    }
    assert actual == {
        repr(row): list(range(start, 12, 3))
        for start, row in enumerate(cells["row"][:3].to_pylist())
    }


def test_broadcast_and_sharded_factorization_match_before_convergence(spark, weights):
    broadcast_scores, sharded_scores = (
        fitted(spark, weights, max_passes=3, max_broadcast=limit)[0]
        for limit in (10**6, 0)
    )
    assert sharded_scores == pytest.approx(broadcast_scores, abs=1e-6)
    assert fitted(spark, weights, max_passes=3, seed=1)[0] != pytest.approx(
        broadcast_scores, abs=1e-3
    )


def test_skewed_row_and_column_are_split_and_vectors_sent_once_per_shard(
    spark, weights, tmp_path, monkeypatch
):
    skewed_weights = weights.copy()
    scratch_dir_counts = []
    original_in_shards = factorization.in_shards
    skewed_weights[1], skewed_weights[:, 1] = 1.5, 1.5
    nonzero_cells = [
        (row, column, weight)
        for (row, column), weight in np.ndenumerate(skewed_weights)
        if weight
    ]
    cells_df = create_local_table(
        spark, nonzero_cells, "row int, column int, weight double"
    )

    def compute_scores(max_broadcast):
        result = factorization.factorize(
            cells_df, 3, max_passes=4, tolerance=0, max_broadcast=max_broadcast
        )
        row_factors, column_factors = (
            np.array([row[-1] for row in collect_sorted_rows(df)])
            for df in (result.rows, result.columns)
        )
        return row_factors @ column_factors.T

    def spy_in_shards(rows_df, vectors_df, *args):
        if len(scratch_dir_counts) < 2:
            max_row_size = rows_df.selectExpr("max(size(cells))").first()[0]
            routing_keys = collect_sorted_rows(vectors_df.drop("vector"))
            assert (
                max_row_size < 40
                and len(routing_keys) == len(set(routing_keys)) < len(nonzero_cells) / 2
            )
        scratch_dir_counts.append(len(list(tmp_path.iterdir())))
        return original_in_shards(rows_df, vectors_df, *args)

    expected = compute_scores(10**6)
    monkeypatch.setattr(factorization, "NUMBERS_PER_SHARD", 9 * 100)
    monkeypatch.setattr(factorization, "in_shards", spy_in_shards)
    monkeypatch.setattr(
        "reelrank.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    assert compute_scores(0) == pytest.approx(expected, abs=1e-6)
    # Scratch storage only ever holds the shards and the output of the latest pass.
    assert len(scratch_dir_counts) == 10 and max(scratch_dir_counts) == 2


@pytest.mark.parametrize("max_broadcast", [10**6, 0], ids=["broadcast", "shards"])
@pytest.mark.parametrize("weight", [0.0, 1.0])
def test_factors_beyond_matrix_rank_are_zero(spark, max_broadcast, weight):
    cells_df = create_local_table(
        spark, [(1, 1, weight)], "row int, column int, weight double"
    )
    (factors,) = (
        factorization.factorize(cells_df, 4, max_broadcast=max_broadcast)
        .rows.select("factors")
        .first()
    )
    assert factors[1:] == [0, 0, 0] and bool(factors[0]) == bool(weight)


def create_factors_df(spark, table_name, matrix):
    return table(
        spark,
        table_name,
        [(key, row[0], list(row[1:])) for key, row in enumerate(matrix)],
    )


@pytest.mark.parametrize(
    ("n_items", "items_per_block"), [(1500, 2000), (1500, 400), (3, 1)]
)
def test_top_items_match_full_sort(spark, n_items, items_per_block):
    rng = np.random.default_rng(1)
    users = rng.integers(-2, 3, (70, 4)) / 2
    items = rng.integers(-2, 3, (n_items, 4)) / 2
    is_excluded = rng.random((70, n_items)) < np.linspace(0, 1, 70)[:, None] ** 8
    excluded_df = table(
        spark, "unused", [*np.argwhere(is_excluded).tolist(), (0, 99_999)]
    )
    factor_dfs = create_factors_df(spark, "user_factors", users), create_factors_df(
        spark, "item_factors", items
    )
    result = collect_sorted_rows(
        score_top_items(
            *factor_dfs, 5, excluded_df, decimals=9, items_per_block=items_per_block
        )
    )

    scores = users[:, 1:] @ items[:, 1:].T + users[:, :1] + items[:, 0]
    assert len(result) == 70
    for user, actual_items, actual_scores in result:
        expected_items = [
            item
            for item in np.argsort(-scores[user], kind="stable")
            if not is_excluded[user, item]
        ][:5]
        assert (actual_items, actual_scores) == (
            expected_items,
            list(scores[user, expected_items]),
        )


def test_pruning_low_scoring_items_preserves_top_items(spark):
    rng = np.random.default_rng(4)
    users = rng.normal(size=(200, 9))
    items = rng.normal(size=(5_000, 9)) * rng.lognormal(0, 0.5, (5_000, 1))
    result_df = score_top_items(
        create_factors_df(spark, "user_factors", users),
        create_factors_df(spark, "item_factors", items),
        50,
    )
    users = users.astype(np.float32).astype(float)
    items = items.astype(np.float32).astype(float)
    expected_items = np.argsort(-(users[:, 1:] @ items[:, 1:].T + items[:, 0]), axis=1)[
        :, :50
    ]
    assert collect_user_lists(result_df) == dict(enumerate(expected_items.tolist()))


def test_pruned_items_reach_target_recall_regardless_of_parallelism(spark, monkeypatch):
    rng = np.random.default_rng(2)
    users_df = create_factors_df(spark, "user_factors", rng.normal(size=(12_000, 6)))
    items_df = create_factors_df(spark, "item_factors", rng.normal(size=(2_000, 6)))
    exact_recs = collect_user_lists(score_top_items(users_df, items_df, 10))
    results = []
    for n_cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        candidates_df = prune_items_by_recall(users_df, items_df, 10, recall=0.95)
        results.append(collect_user_lists(score_top_items(users_df, candidates_df, 10)))
    assert candidates_df.count() < 1000 and results[0] == results[1]
    assert (
        0.93
        < np.mean(
            [
                len(set(exact_recs[user]) & set(results[0][user])) / 10
                for user in exact_recs
            ]
        )
        < 0.97
    )


def test_strict_lookup_raises_on_unknown_user(spark):
    factors_df = create_factors_df(spark, "user_factors", np.zeros((2, 3)))
    assert (
        lookup_user_factors(
            spark.range(2).toDF("user_id"), factors_df, strict=True
        ).count()
        == 2
    )
    with pytest.raises(KeyError, match="such as 2"):
        lookup_user_factors(spark.range(3).toDF("user_id"), factors_df, strict=True)


@pytest.fixture(scope="module")
def watch_matrix():
    """Return user-item watch counts for a mix of light and heavy users.

    One user watched every item. Another watched all but one, which gives an IDF weight of zero.
    """
    rng = np.random.default_rng(3)
    density = np.where(np.arange(80) < 6, 0.8, 0.03)[:, None]
    counts = rng.integers(1, 4, (80, 150)) * (rng.random((80, 150)) < density)
    counts[:, 1] = 1
    counts[0], counts[1], counts[1, 0] = 1, 2, 0
    return counts


def compute_neighbours_and_cosines(spark, counts, **kwargs):
    interactions = [
        make_watch_row(user, item)
        for (user, item), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    counts_df = materialize(
        similarity.count_watches(table(spark, "interactions", interactions))
    )
    weights = np.sqrt(counts) * (
        np.log(counts.shape[1]) - np.log(1 + (counts > 0).sum(axis=1, keepdims=True))
    )
    unit_vectors = weights / np.linalg.norm(weights, axis=0)
    return (
        collect_sorted_rows(similarity.find_nearest_items(counts_df, 5, **kwargs)),
        unit_vectors.T @ unit_vectors,
    )


@pytest.mark.parametrize("rows_per_shard", [10**6, 400, 40])
def test_neighbours_match_dense_cosines(spark, watch_matrix, rows_per_shard):
    neighbours, cosines = compute_neighbours_and_cosines(
        spark, watch_matrix, rows_per_shard=rows_per_shard
    )
    assert neighbours == [
        (item, rank, neighbour, pytest.approx(row[neighbour], abs=1e-12))
        for item, row in enumerate(cosines)
        for rank, neighbour in enumerate(
            np.argsort(-row.round(9), kind="stable")[:5], 1
        )
    ]


def test_tolerance_approximates_cosines_with_bounded_error(spark, watch_matrix):
    neighbours, cosines = compute_neighbours_and_cosines(
        spark, watch_matrix, tolerance=0.04
    )
    errors = [
        cosines[item, neighbour] - estimate
        for item, _, neighbour, estimate in neighbours
    ]
    assert min(errors) > -1e-12 and 1e-6 < max(errors) < 0.04


def test_eight_shards_shuffle_less_than_half_of_item_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    item_clusters = np.arange(300) // 5
    watch_probs = np.where(rng.integers(60, size=(2400, 1)) == item_clusters, 0.9, 0.04)
    counts = (rng.random(watch_probs.shape) < watch_probs).astype(int)
    shuffle_sizes = []
    original_add = similarity._Tiles.add

    def count_and_add(tiles, partials_df, select_fn):
        partials_df = materialize(partials_df)
        selected_df = materialize(original_add(tiles, partials_df, select_fn))
        n_sent, n_requested = (
            df.selectExpr("sum(size(neighbour_ids))").first()[0]
            for df in (partials_df, selected_df)
        )
        shuffle_sizes.append(n_sent + 8 * n_requested)
        return selected_df

    monkeypatch.setattr(similarity._Tiles, "add", count_and_add)
    neighbours, cosines = compute_neighbours_and_cosines(
        spark, counts, rows_per_shard=counts.sum() // 8 + 1
    )
    expected_ids = np.argsort(-cosines.round(9), kind="stable")[:, :5]
    assert [row[2] for row in neighbours] == expected_ids.ravel().tolist()
    assert [row[3] for row in neighbours] == pytest.approx(
        np.take_along_axis(cosines, expected_ids, 1).ravel(), abs=1e-12
    )
    total_pairs = sum(
        np.count_nonzero(shard.T @ shard) for shard in np.split(counts, 8)
    )
    assert len(shuffle_sizes) == 3 and sum(shuffle_sizes) < total_pairs / 2
