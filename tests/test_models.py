import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.models import (
    DocumentEmbedding,
    Factors,
    ItemNeighbours,
    Popular,
    SegmentPopular,
)
from reelrank.operators.blending import merge_lists, rank_product_blend
from reelrank.sources.literal import create_local_table
from reelrank.sources.tables import Dataset
from tests.tables import (
    collect_user_lists,
    collect_sorted_rows,
    table,
    make_item_row,
    make_watch_row,
)


def users(spark, *user_ids):
    return create_local_table(spark, [(user,) for user in user_ids], "user_id bigint")


def create_interactions_df(spark, items_by_user, **row_kwargs):
    return table(
        spark,
        "interactions",
        [
            make_watch_row(user, item, **row_kwargs)
            for user in items_by_user
            for item in items_by_user[user]
        ],
    )


def make_segmented_dataset(spark, user_ids):
    """Build a dataset where even user IDs (men) watch even item IDs (films) and odd user IDs watch odd item IDs."""
    interactions = [
        make_watch_row(user, item, (user + item) % 7)
        for user in user_ids
        for item in range(user % 2, 8, 2)
        if item != user % 8
    ]
    profiles = [(user, "age_18_24", None, "МЖ"[user % 2], 0) for user in user_ids]
    items = [
        make_item_row(
            n, content_type=("film", "series")[n % 2], genres=("a, b", "c")[n % 2]
        )
        for n in range(8)
    ]
    return Dataset(
        table(spark, "interactions", interactions),
        table(spark, "users", profiles),
        table(spark, "items", items),
    )


@pytest.fixture(scope="module")
def two_tastes(spark):
    return make_segmented_dataset(spark, range(24))


def test_popularity_window_ends_on_last_qualifying_day(spark):
    interactions = [
        make_watch_row(1, 1, 0),
        make_watch_row(1, 2, 1),
        make_watch_row(1, 3, 2),
        make_watch_row(2, 3, 2),
        make_watch_row(1, 4, 9, pct=5),
        make_watch_row(1, 5, 9, None),
    ]
    model = Popular(days=2, min_pct=10).fit(
        Dataset(table(spark, "interactions", interactions))
    )
    assert collect_sorted_rows(model.recommend(users(spark, 7), 5)) == [
        (7, 1, 3, 2),
        (7, 2, 2, 1),
    ]


def test_popular_items_are_ranked_per_segment(spark):
    profiles_df = table(
        spark,
        "users",
        [(user, "10-15", "1000+", "m" if user < 4 else "f", 1) for user in range(1, 6)],
    )
    data = Dataset(
        create_interactions_df(spark, {1: [1, 2], 2: [1], 4: [1, 2], 5: [2]}),
        profiles_df,
    )
    model = SegmentPopular(days=1, segment=("sex",)).fit(data)
    expected = {1: [1, 2], 2: [1, 2], 3: [1, 2], 4: [2, 1], 5: [2, 1], 6: [1, 2]}
    assert collect_user_lists(model.lists(users(spark, *expected), 2)) == expected


def test_exclude_seen_handles_long_watch_histories(spark):
    model = Popular(exclude_seen=True).fit(
        Dataset(create_interactions_df(spark, {1: range(3000), 2: range(2998), 3: [1]}))
    )
    assert collect_user_lists(model.lists(users(spark, 1, 2, 3, 4), 3)) == {
        1: [],
        2: [2998, 2999],
        3: [0, 2, 3],
        4: [1, 0, 2],
    }


def test_factor_model_recommends_only_unseen_items(spark):
    model = Factors(exclude="learned").fit(
        Dataset(create_interactions_df(spark, {1: [1, 2, 3, 4], 2: [5, 2]}, pct=100))
    )
    recs = collect_user_lists(model.lists(users(spark, 1, 2, 3), 10))
    assert (recs[1], sorted(recs[2]), recs[3]) == ([5], [1, 3, 4], [2, 1, 3, 4, 5])


def test_partially_watched_items_can_be_recommended(spark):
    interactions = [
        make_watch_row(1, item, pct=pct)
        for item, pct in enumerate([None, 5, 6, 94, 95])
    ]
    model = Factors(weighted=True, exclude="closed").fit(
        Dataset(table(spark, "interactions", interactions))
    )
    assert sorted(collect_user_lists(model.lists(users(spark, 1), 10))[1]) == [2, 3]


def test_side_features_personalize_recs_for_zero_weight_users(spark, two_tastes):
    interactions_df = two_tastes.interactions.withColumn(
        "watched_pct", F.when(F.col("user_id") > 1, 50)
    )
    recommender = Factors(
        factors=2, weighted=True, user_features=("sex",), item_features=("genres",)
    )
    model = recommender.fit(two_tastes.with_interactions(interactions_df))
    recs = collect_user_lists(model.lists(users(spark, 0, 1), 4))
    assert (sorted(recs[0]), sorted(recs[1])) == ([0, 2, 4, 6], [1, 3, 5, 7])
    learned_features = {
        (entity, feature)
        for entity, feature, factors in model.feature_factors.collect()
        if any(factors)
    }
    assert learned_features == {
        ("user", "М"),
        ("user", "Ж"),
        ("item", "a"),
        ("item", "b"),
        ("item", "c"),
    }


@pytest.mark.parametrize(
    "recommender",
    [Factors(factors=2, exclude="learned"), ItemNeighbours(k=4)],
    ids=repr,
)
def test_recommends_unseen_item_with_string_ids_and_renamed_columns(
    spark, two_tastes, recommender
):
    interactions_df = two_tastes.interactions.selectExpr(
        "concat('u', user_id) AS uid",
        "concat('i', item_id) AS iid",
        "last_watch_dt AS dd",
        "watched_pct",
    )
    model = recommender.fit(
        Dataset(interactions_df).renamed(
            {"uid": "user_id", "iid": "item_id", "dd": "last_watch_dt"}
        )
    )
    target_users_df = create_local_table(spark, [("u2",), ("u13",)], "user_id string")
    assert collect_user_lists(model.lists(target_users_df, 1)) == {
        "u2": ["i2"],
        "u13": ["i5"],
    }


def test_blend_prioritizes_items_ranked_first_by_any_model(spark):
    recs = {
        ("u1", "a"): "1234",
        ("u1", "b"): "4132",
        ("u2", "a"): "1234",
        ("u2", "b"): "1432",
    }
    rows = [
        (user, rank, f"i{item}")
        for (user, _), items in recs.items()
        for rank, item in enumerate(items, 1)
    ]
    blended_df = rank_product_blend(
        create_local_table(spark, rows, "user_id string, rank int, item_id string"),
        4,
        2,
    )
    assert collect_sorted_rows(blended_df) == [
        ("u1", 1, "i1", 0),
        ("u1", 2, "i4", 0),
        ("u2", 1, "i1", 0),
        ("u2", 2, "i2", 3**0.25),
    ]


def test_merge_lists_aligns_scores_with_items(spark):
    candidate_lists = [list(range(90, 0, -3)), [], list(range(0, 99, 2))]
    schema = "user_id int, item_ids array<bigint>, scores array<double>"
    candidate_dfs = [
        create_local_table(spark, [(1, items, [item / 2 for item in items])], schema)
        for items in candidate_lists
    ]
    ((_, merged_items, *scores),) = merge_lists(candidate_dfs).collect()
    assert merged_items == list(dict.fromkeys(candidate_lists[0] + candidate_lists[2]))
    for items, aligned_scores in zip(candidate_lists, scores, strict=True):
        actual = {
            item: score
            for item, score in zip(merged_items, aligned_scores, strict=False)
            if score is not None
        }
        assert actual == {item: item / 2 for item in items}


def test_weights_are_proportional_to_watched_pct(spark):
    interactions = [
        *(make_watch_row(user, 1, pct=10) for user in range(6)),
        *(make_watch_row(user, 2, pct=90) for user in range(2)),
    ]
    data = Dataset(table(spark, "interactions", interactions))
    unweighted, weighted = (
        Factors(factors=1, weighted=flag).fit(data) for flag in (False, True)
    )
    assert dict(
        weighted.item_factors.select("item_id", "bias").collect()
    ) == pytest.approx({1: 0.25, 2: 0.75})
    assert [
        collect_user_lists(model.lists(users(spark, 0), 1))[0]
        for model in (unweighted, weighted)
    ] == [[1], [2]]


def actions(spark, documents):
    start = dt.datetime(2024, 1, 1)
    events = [
        (user, offset, token)
        for user, text in documents.items()
        for offset, token in enumerate(text.split())
    ]
    return table(
        spark,
        "action_log",
        [
            (user, start + dt.timedelta(hours=offset), token)
            for user, offset, token in events
        ],
    )


def test_document_embedding_transforms_unseen_documents(spark):
    model = DocumentEmbedding(size=4).fit(
        actions(spark, {1: "a b c a b c", 2: "a once"})
    )
    first, second, third = collect_sorted_rows(
        model.transform(actions(spark, {7: "a b", 8: "b new a", 9: "once"}))
    )
    assert [row[:3] for row in (first, second, third)] == [
        (7, 2, 2),
        (8, 3, 2),
        (9, 1, 0),
    ]
    assert any(first[3]) and first[3] == second[3] and third[3] == [0] * 4


def test_token_vectors_are_distinct_regardless_of_partitioning_and_broadcast_limit(
    spark,
):
    rng = random.Random(0)
    actions_df = actions(
        spark,
        {
            user: " ".join(f"t{rng.randrange(60)}" for _ in range(50))
            for user in range(20)
        },
    )

    def compute_cosine_similarities(num_partitions, broadcast_limit):
        model = DocumentEmbedding(size=6, max_broadcast=broadcast_limit).fit(
            actions_df.repartition(num_partitions)
        )
        vectors = np.array([vector for _, vector in collect_sorted_rows(model.tokens)])
        return vectors @ vectors.T

    broadcast_similarities = compute_cosine_similarities(2, 10**6)
    assert np.array_equal(
        broadcast_similarities > 1 - 1e-6, np.eye(60)
    ) and compute_cosine_similarities(5, 0) == pytest.approx(
        broadcast_similarities, abs=1e-5
    )
