"""Property tests for queries with trained, sampled or approximate results, verified with DuckDB or NumPy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelrank.models import Factors
from reelrank.queries import (
    experiments,
    exploration,
    features,
    loading,
    recommendations,
    submissions,
)
from reelrank.queries.experiments_sql import popular_holdout_map_sql
from reelrank.queries.exploration_sql import TARGET_USER_TIERS
from reelrank.queries.features_sql import ACTION_DOCUMENTS
from reelrank.queries.presets import WIDE_FACTORS
from reelrank.queries.shared_sql import (
    ANY_DURATION_FILTER,
    SUBSTANTIAL_WATCH_FILTER,
    neighbours,
    ranking,
    segment_lists_ctes,
)
from reelrank.sources.tables import Dataset
from tests.checker import ResultChecker
from tests.compare import connect_duckdb

SKIPPED_OR_COMPLETED_FILTER = "coalesce(watched_pct, 0) <= 5 OR watched_pct >= 95"
PARTIAL_WATCH_FILTER = "watched_pct BETWEEN 10 AND 90"
WARM_USERS_SQL = "SELECT user_id FROM train INTERSECT SELECT user_id FROM test"


def parametrize_query(query):
    """Parametrize a test to run the query on both the sample and edge-case datasets."""
    return pytest.mark.parametrize(
        ("query", "tables"), [(query, "sample"), (query, "awkward")]
    )


@pytest.fixture
def check(outcome, folder, tables):
    with connect_duckdb(folder) as connection:
        yield ResultChecker(connection, outcome.result(), has_signal=tables == "sample")


def refit(spark, check, recommender, n):
    """Fit on DuckDB's train split and register the warm users' recommendations in DuckDB as ``refitted``."""
    train_df, users_df = (
        spark.createDataFrame(check.db.sql(sql).to_arrow_table())
        for sql in ("FROM train", WARM_USERS_SQL)
    )
    check.db.register(
        "refitted", recommender.fit(Dataset(train_df)).recommend(users_df, n).toArrow()
    )


@parametrize_query(loading.preprocess_unused_items)
def test_unused_items_are_unwatched_and_uniformly_sampled(check):
    check.define(
        pool="SELECT item_id FROM titles INTERSECT SELECT item_id FROM interactions",
        sizes="SELECT user_id, count(*) FILTER (item_id IN (FROM pool)) AS seen FROM watched GROUP BY user_id",
        free="""SELECT user_id, items - seen AS free, least(10, free) / greatest(free, 1) AS chance
                FROM sizes, (SELECT count(*) AS items FROM pool)""",
    )
    check.assert_none("FROM result SEMI JOIN watched USING (user_id, item_id)")
    check.assert_none("FROM result ANTI JOIN pool USING (item_id)")
    check.assert_same(
        "SELECT user_id, count(*), count(DISTINCT item_id) FROM result GROUP BY user_id",
        "SELECT user_id, least(10, free), least(10, free) FROM free WHERE free > 0",
    )
    check.assert_none(
        """WITH expected AS (SELECT item_id, greatest(0, (SELECT sum(chance) FROM free) - sum(chance)) AS e
               FROM watched JOIN free USING (user_id) JOIN pool USING (item_id) GROUP BY item_id)
           FROM expected LEFT JOIN (SELECT item_id, count(*) AS n FROM result GROUP BY ALL) USING (item_id)
           WHERE abs(coalesce(n, 0) - e) > 6 * sqrt(e) + 6"""
    )


@parametrize_query(features.sample_candidate_pairs)
def test_samples_half_of_candidate_pairs_uniformly(check):
    check.define(
        pairs="""SELECT DISTINCT c.user_id, c.item_id, (w.user_id IS NOT NULL)::INT AS y
                 FROM candidates c LEFT JOIN watched w ON c.user_id = w.user_id AND c.item_id = w.item_id"""
    )
    assert check.count("FROM result") == check.count("FROM pairs") // 2
    check.assert_none("FROM result EXCEPT ALL FROM pairs")
    for key in ("user_id", "item_id", "y"):
        check.assert_none(
            f"""SELECT {key} FROM pairs LEFT JOIN (SELECT *, 1 AS drawn FROM result) USING (user_id, item_id, y)
                GROUP BY {key} HAVING abs(count(drawn) - count(*) / 2) > 3 * sqrt(count(*)) + 1"""
        )


@parametrize_query(features.interaction_matrix)
def test_matrix_has_dense_one_to_one_indexes(check):
    check.assert_same(
        "SELECT user_id, item_id, weight FROM result",
        "SELECT user_id, item_id, count(*) FROM interactions GROUP BY ALL",
    )
    for entity in ("user", "item"):
        n_ids = check.count(f"SELECT DISTINCT {entity}_id FROM result")
        mapping_sql = f"SELECT DISTINCT {entity}_id, {entity}_index FROM result"
        check.assert_same(
            f"SELECT {entity}_index FROM ({mapping_sql})", f"FROM range({n_ids})"
        )


@parametrize_query(exploration.approx_item_audience)
def test_approx_audience_counts_are_within_tolerance(check):
    check.assert_same(
        "SELECT item_id, n_rows FROM result",
        "SELECT item_id, count(*) FROM interactions GROUP BY ALL",
    )
    join_sql = "result JOIN audience USING (item_id)"
    assert (
        check.value(
            f"SELECT avg((abs(n_users - n) <= greatest(0.05 * n, 2))::INT) FROM {join_sql}"
        )
        >= 0.99
    )
    check.assert_none(
        f"FROM {join_sql} WHERE n_users < 1 OR abs(n_users - n) > greatest(0.2 * n, 5)"
    )


@parametrize_query(exploration.approx_duration_quantiles)
def test_approx_quartiles_are_within_tolerance(check):
    groups = check.rows(
        """SELECT coalesce(content_type, 'unknown'), list(total_dur ORDER BY total_dur)
           FROM interactions LEFT JOIN titles USING (item_id) WHERE total_dur IS NOT NULL GROUP BY 1"""
    )
    assert check.count("FROM result") == 3 * len(groups)
    for content_type, percentile, n_rows, duration in check.rows("FROM result"):
        values = np.array(dict(groups)[content_type])
        assert n_rows == len(values)
        assert (
            np.abs(
                np.flatnonzero(values == duration) + 1 - n_rows * percentile / 100
            ).min()
            <= n_rows / 1000 + 1
        )


@parametrize_query(recommendations.approx_item_neighbours)
def test_approx_neighbours_are_within_tolerance(check):
    check.define(
        cosines=f"WITH {neighbours('interactions')} SELECT item_id, neighbour_id, similarity AS cosine FROM cosines",
        exact=f"WITH {neighbours('interactions')} FROM neighbours",
        found="FROM result LEFT JOIN cosines USING (item_id, neighbour_id)",
    )
    check.assert_none(
        "FROM found WHERE cosine IS NULL OR cosine - similarity NOT BETWEEN -1e-9 AND 0.04"
    )
    check.assert_none(
        "FROM found QUALIFY rank <> row_number() OVER (PARTITION BY item_id ORDER BY rank) OR rank > 10"
    )
    check.assert_none(
        "FROM found QUALIFY similarity > lag(similarity) OVER (PARTITION BY item_id ORDER BY rank)"
    )
    exact_total = check.value(
        "SELECT sum(similarity) FROM exact WHERE item_id <> neighbour_id"
    )
    assert (
        check.value("SELECT sum(cosine) FROM found WHERE item_id <> neighbour_id")
        >= 0.9 * exact_total
    )


@parametrize_query(recommendations.approx_factor_recs)
def test_approx_factor_recs_have_high_recall(check):
    check.assert_ranked("user_factors", 10, "item_factors")
    item_ids, item_bias, item_factors = map(
        np.array, zip(*check.rows("FROM item_factors ORDER BY item_id"), strict=True)
    )
    recalls = []
    for bias, vector, recommended_ids, scores in check.rows(
        """SELECT bias, factors, list(item_id ORDER BY rank), list(score ORDER BY rank)
           FROM result JOIN user_factors USING (user_id) GROUP BY user_id, bias, factors"""
    ):
        exact_scores = item_factors @ vector + item_bias + bias
        assert (
            np.abs(
                exact_scores[np.searchsorted(item_ids, recommended_ids)] - scores
            ).max()
            < 1e-9
        )
        recalls.append(np.mean(scores >= np.partition(exact_scores, -10)[-10] - 1e-6))
    assert np.mean(recalls) >= 0.9
    if check.has_signal:
        assert np.mean(recalls) < 1


@parametrize_query(features.action_doc_vectors)
def test_document_vectors_are_closer_for_similar_users(check):
    check.assert_same(
        "SELECT user_id, doc_len FROM result",
        f"SELECT user_id, doc_len FROM ({ACTION_DOCUMENTS})",
    )
    rows = check.rows(
        f"SELECT doc, n_known, vector FROM result JOIN ({ACTION_DOCUMENTS}) USING (user_id)"
    )
    token_counts = Counter(token for document, _, _ in rows for token in document)
    for document, n_known, vector in rows:
        assert n_known == sum(token_counts[token] > 1 for token in document)
        assert (
            len(vector) == 50
            and np.isfinite(vector).all()
            and any(vector) == (n_known > 0)
        )
    rows = [row for row in rows if row[1]]
    top_tokens = [
        Counter(sorted(document)).most_common(1)[0][0] for document, _, _ in rows
    ]
    labels = np.unique(top_tokens, return_inverse=True)[1]
    unit_vectors = np.array([vector / np.linalg.norm(vector) for _, _, vector in rows])
    cosines = unit_vectors @ unit_vectors.T
    same_label = labels[:, None] == labels
    if check.has_signal:
        assert (
            cosines[same_label & ~np.eye(len(rows), dtype=bool)].mean()
            > cosines[~same_label].mean()
        )


@parametrize_query(features.export_embeddings)
def test_exported_embeddings_score_watched_items_higher(check):
    check.assert_same(
        "SELECT entity, id FROM result",
        "SELECT 'user', user_id FROM watched UNION SELECT 'item', item_id FROM watched",
    )
    check.assert_none(
        "FROM result WHERE len(factors) <> 50 OR NOT isfinite(list_sum(factors) + bias)"
    )
    check.define(
        items="SELECT *, row_number() OVER (ORDER BY id) - 1 AS place FROM result WHERE entity = 'item'",
        duels="""SELECT user_id, item_id, (hash(user_id, item_id, total_dur) % (SELECT count(*) FROM items))::BIGINT
                 AS place FROM interactions WHERE watched_pct > 0""",
    )
    pairwise_accuracy = check.value(
        """SELECT avg((list_dot_product(u.factors, a.factors) + a.bias
                     > list_dot_product(u.factors, b.factors) + b.bias)::INT)
           FROM duels d JOIN result u ON u.entity = 'user' AND u.id = d.user_id
           JOIN items a ON a.id = d.item_id JOIN items b ON b.place = d.place
           ANTI JOIN watched w ON w.user_id = d.user_id AND w.item_id = b.id"""
    )
    if check.has_signal:
        assert pairwise_accuracy >= 0.8


@parametrize_query(recommendations.factor_unseen_recs)
def test_factor_recs_exclude_partially_watched_items(check):
    check.assert_ranked("warm_targets", 10, "interactions", PARTIAL_WATCH_FILTER)
    if check.has_signal:
        check.assert_personal_and_well_known()


@parametrize_query(recommendations.featured_factor_recs)
def test_side_feature_recs_exclude_watched_items(check):
    check.assert_ranked("warm_targets", 10, "interactions", "true")
    if check.has_signal:
        check.assert_personal_and_well_known()


@parametrize_query(recommendations.weighted_factor_candidates)
def test_weighted_candidates_beat_popularity_baseline(check):
    check.assert_ranked("warm_targets", 100, "interactions")
    check.define(
        learned=f"SELECT DISTINCT user_id, item_id FROM interactions WHERE {PARTIAL_WATCH_FILTER}",
        popular="SELECT item_id FROM learned GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 100",
    )
    popularity_hits = check.count(
        "FROM learned JOIN warm_targets USING (user_id) JOIN popular USING (item_id)"
    )
    if check.has_signal:
        assert (
            check.count("FROM learned JOIN result USING (user_id, item_id)")
            > popularity_hits
        )


@parametrize_query(recommendations.boosted_rerank)
def test_boosted_rerank_separates_watched_from_unwatched(check):
    check.assert_same(
        "SELECT user_id, item_id FROM result",
        "SELECT DISTINCT user_id, item_id FROM candidates",
    )
    check.assert_same(
        "SELECT user_id, item_id FROM result WHERE y = 1",
        "SELECT user_id, item_id FROM candidates INTERSECT FROM watched",
    )
    check.assert_none("FROM result WHERE probability NOT BETWEEN 0 AND 1")
    check.assert_none(
        "FROM result QUALIFY rank <> row_number() OVER (PARTITION BY user_id ORDER BY probability DESC, item_id)"
    )
    check.assert_none(
        """SELECT item_id FROM result LEFT JOIN viewers USING (user_id)
            JOIN (SELECT user_id, item_id, list_sort(list(DISTINCT model_name || score)) AS scores
                  FROM candidates GROUP BY ALL) USING (user_id, item_id)
            GROUP BY item_id, age, sex, scores HAVING count(DISTINCT probability) > 1"""
    )
    if check.has_signal:
        assert compute_auc(check) >= 0.6


def compute_auc(check, predicate="true"):
    return check.value(
        f"""SELECT sum(watched * (up_to_here - others / 2)) / sum(watched) / sum(others)
            FROM (SELECT sum(y) AS watched, sum(1 - y) AS others,
                         sum(sum(1 - y)) OVER (ORDER BY probability) AS up_to_here
                  FROM result WHERE {predicate} GROUP BY probability)"""
    )


def assert_ranks_held_out_candidates(check):
    check.assert_same(
        "SELECT user_id, item_id FROM result",
        "SELECT DISTINCT user_id, item_id FROM candidates",
    )
    check.assert_none(
        "FROM result QUALIFY rank <> row_number() OVER (PARTITION BY user_id ORDER BY probability DESC, item_id)"
    )
    if check.has_signal:
        assert compute_auc(check, "held_out") >= 0.6


@parametrize_query(recommendations.target_encoded_rerank)
def test_target_encoded_rerank_generalizes_to_held_out_users(check):
    assert_ranks_held_out_candidates(check)


@parametrize_query(recommendations.symmetric_rerank)
def test_symmetric_tree_rerank_generalizes_to_held_out_users(check):
    assert_ranks_held_out_candidates(check)


@parametrize_query(recommendations.crossed_rerank)
def test_feature_cross_rerank_generalizes_to_held_out_users(check):
    assert_ranks_held_out_candidates(check)


@parametrize_query(recommendations.boosting_learning_curve)
def test_boosting_stops_early_three_trees_after_lowest_loss(check):
    tree_counts, losses, is_best = map(
        list, zip(*check.rows("FROM result ORDER BY n_trees"), strict=True)
    )
    (best_iteration,) = np.flatnonzero(is_best)
    assert tree_counts == list(range(min(best_iteration + 3, 60) + 1))
    assert (losses[0], losses[best_iteration]) == pytest.approx(
        (np.log(2), min(losses))
    )
    if check.has_signal:
        assert losses[best_iteration] < 0.3


@parametrize_query(experiments.compare_catalogue_ranks)
def test_full_catalogue_ranking_uses_same_test_pairs_for_all_models(check):
    check.define(
        later="""SELECT DISTINCT user_id, item_id FROM test ANTI JOIN train USING (user_id, item_id)
                 WHERE user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train)"""
    )
    expected_sql = "SELECT unnest(['warp', 'bpr', 'svd', 'viewers']), count(DISTINCT user_id), count(*) FROM later"
    check.assert_same("SELECT model, n_users, n_pairs FROM result", expected_sql)
    check.assert_none(
        "FROM result WHERE NOT (0 <= recall_10 AND recall_10 <= recall_100 AND recall_1000 <= 1)"
    )
    if check.has_signal:
        assert check.value("SELECT min(auc) FROM result") > 0.55


@parametrize_query(experiments.resume_segment_search)
def test_resumed_search_evaluates_only_new_trials(check):
    assert check.rows("SELECT trial, resumed FROM result ORDER BY trial") == [
        (n, n <= 12) for n in range(1, 21)
    ]
    best_trial_sql = (
        "SELECT trial FROM result ORDER BY round(map10, 9) DESC, trial LIMIT 1"
    )
    check.assert_same("SELECT trial FROM result WHERE is_best", best_trial_sql)


@parametrize_query(recommendations.compare_boosters)
def test_both_boosters_are_evaluated_on_all_candidates(check):
    check.define(pairs="SELECT DISTINCT user_id, item_id FROM candidates")
    expected_counts = check.count("FROM pairs"), check.count(
        "FROM pairs INTERSECT FROM watched"
    )
    actual = check.rows(
        "SELECT booster, sum(n_cases), sum(n_positive) FROM result GROUP BY ALL ORDER BY ALL"
    )
    assert actual == [("one_hot", *expected_counts), ("symmetric", *expected_counts)]
    if check.has_signal:
        check.assert_none("FROM result WHERE auc < 0.6 OR log_loss > ln(2)")


@parametrize_query(experiments.refresh_ranking_factors)
def test_stale_and_refreshed_factors_are_evaluated_on_last_week_users(check):
    check.define(
        weeks="SELECT user_id, (max(last_watch_dt) OVER () - last_watch_dt) // 7 AS ago FROM interactions",
        asked="SELECT bool_or(ago = 1) AS active FROM weeks GROUP BY user_id HAVING min(ago) = 0",
    )
    expected_sql = "SELECT model, active, count(*) FROM asked, (VALUES ('stale'), ('refreshed')) m(model) GROUP BY ALL"
    check.assert_same("SELECT model, active, n_users FROM result", expected_sql)
    check.assert_none("FROM result WHERE NOT map10 BETWEEN 0 AND 1")
    if check.has_signal:
        assert (
            check.value("SELECT min(map10) FROM result WHERE model = 'refreshed'")
            >= 0.02
        )


@parametrize_query(experiments.search_popular_params)
def test_popularity_search_scores_match_reference_sql(check):
    check.assert_same("SELECT trial FROM result", "FROM range(1, 11)")
    assert check.count("SELECT DISTINCT days, min_pct, min_dur FROM result") == 10
    check.assert_same(
        "SELECT map10 FROM result WHERE is_best", "SELECT max(map10) FROM result"
    )
    for _, days, min_pct, min_dur, score, _ in check.rows("FROM result"):
        assert 2 <= days <= 14 and 0 <= min_pct <= 20 and 0 <= min_dur <= 7000
        predicate = f"coalesce(watched_pct, 0) >= {min_pct} AND total_dur >= {min_dur}"
        assert score == pytest.approx(
            check.value(popular_holdout_map_sql(days, predicate)), abs=1e-12
        )


@parametrize_query(experiments.tune_factor_model)
def test_factor_search_flags_best_trial(spark, check):
    assert (
        check.count("SELECT DISTINCT factors, pct_low, pct_high FROM result")
        == check.count("FROM result")
        > 1
    )
    check.assert_same(
        "SELECT map10 FROM result WHERE is_best", "SELECT max(map10) FROM result"
    )

    ((*best_params, score),) = check.rows(
        "SELECT factors, pct_low, pct_high, map10 FROM result WHERE is_best"
    )
    if check.has_signal:
        refit(spark, check, Factors(*best_params), 10)
        assert score == pytest.approx(
            check.mean_precision("FROM refitted", WARM_USERS_SQL, "test"), abs=1e-6
        )


@pytest.mark.parametrize(("query", "tables"), [(experiments.tune_two_stage, "sample")])
def test_two_stage_search(check):
    trials = sorted(
        check.rows(
            "SELECT DISTINCT trial, days, n_factors, n_rounds, sample_share, is_best FROM result"
        )
    )
    assert [trial[0] for trial in trials] == [1, 2, 3, 4, 5] and len(
        {trial[1:5] for trial in trials}
    ) == 5
    best_trial = check.value(
        "SELECT trial FROM result WHERE warm GROUP BY trial ORDER BY avg(ap) DESC, trial"
    )
    check.define(
        train="FROM train WHERE watched_pct >= 10",
        all_results="FROM result",
        all_listed="FROM listed",
    )
    for trial, days, n_factors, n_rounds, sample_share, is_best in trials:
        assert (
            2 <= days <= 14
            and 10 <= n_factors <= 50
            and 10 <= n_rounds <= 30
            and 0.3 <= sample_share <= 0.5
        )
        check.define(
            result=f"FROM all_results WHERE trial = {trial}",
            listed=f"FROM all_listed WHERE trial = {trial}",
        )
        check.assert_holdout_users()
        check.assert_popular_lists("NOT warm", "train", SUBSTANTIAL_WATCH_FILTER, days)
        check.assert_precisions("interactions")
        assert is_best == (trial == best_trial)
        if is_best:
            check.assert_near_popularity(SUBSTANTIAL_WATCH_FILTER)


@parametrize_query(features.ranker_training_examples)
def test_ranker_examples_include_positives_sampled_negatives_and_features(check):
    check.assert_same(
        "SELECT user_id, item_id FROM result WHERE y = 1",
        "SELECT user_id, item_id FROM interactions",
    )
    check.define(
        pool="FROM interactions SEMI JOIN titles USING (item_id)",
        drawn="SELECT *, row_number() OVER (PARTITION BY user_id) AS rank FROM result WHERE y = 0",
    )
    check.assert_as_long_as_possible(
        "drawn", "(SELECT DISTINCT user_id FROM watched)", 10, "pool", "true"
    )
    check.assert_same(
        "FROM result",
        """SELECT user_id, item_id, y, coalesce(age, 'age_unknown'), coalesce(income, 'income_unknown'),
               translate(lower(coalesce(sex, 'unknown')), 'мдругой', 'mdrugoj').replace('ж', 'zh'), content_type,
               CASE WHEN year < 1920 THEN 'inf_1920' WHEN year >= 2020 THEN '2020_inf'
                    ELSE (year // 10 * 10) || '-' || (year // 10 * 10 + 10) END,
               coalesce(replace(genres, ', ', ' '), 'genres_unknown')
           FROM (SELECT user_id, item_id, y FROM result) LEFT JOIN viewers USING (user_id)
           LEFT JOIN (SELECT *, coalesce(release_year, 2020) AS year FROM titles) USING (item_id)""",
    )


@parametrize_query(experiments.train_factor_holdout)
def test_factor_holdout(check):
    check.assert_holdout_users()
    check.assert_popular_lists("NOT warm", "train", ANY_DURATION_FILTER)
    check.assert_precisions("interactions")
    if check.has_signal:
        check.assert_near_popularity(ANY_DURATION_FILTER)


@parametrize_query(experiments.train_featured_holdout)
def test_side_feature_factor_holdout(check):
    check.assert_holdout_users(SKIPPED_OR_COMPLETED_FILTER)
    check.assert_popular_lists("NOT warm", "train", ANY_DURATION_FILTER)
    check.assert_precisions("interactions")
    if check.has_signal:
        check.assert_near_popularity(ANY_DURATION_FILTER)


@parametrize_query(experiments.train_weighted_segment_holdout)
def test_weighted_holdout_with_segment_fallback(check):
    check.define(train="FROM train WHERE watched_pct >= 10")
    check.assert_holdout_users(SKIPPED_OR_COMPLETED_FILTER)
    cold_recs_sql = "SELECT user_id, rank, item_id FROM listed WHERE NOT warm"
    check.assert_same(cold_recs_sql, check.segment_candidates("NOT warm", "train", 10))
    n_warm_pairs = check.count(
        "SELECT DISTINCT user_id, item_id FROM test JOIN result USING (user_id) WHERE warm"
    )
    expected_random_hits = (
        n_warm_pairs * 10 / check.count("SELECT DISTINCT item_id FROM train")
    )
    if check.has_signal:
        assert (
            check.count(
                "FROM listed SEMI JOIN test USING (user_id, item_id) WHERE warm"
            )
            >= 2 * expected_random_hits
        )


@parametrize_query(experiments.train_two_step_holdout)
def test_two_step_holdout(check):
    check.assert_holdout_users()
    check.assert_full_lists(
        "warm",
        f"(SELECT item_id FROM {ranking('train', ANY_DURATION_FILTER)} WHERE rank <= 100)",
    )
    check.assert_one_list_per_profile()
    check.assert_popular_lists("NOT warm", "train", ANY_DURATION_FILTER)
    check.assert_precisions("interactions")
    warm_users_sql = "SELECT user_id FROM result WHERE warm"
    random_baseline = check.mean_precision(
        check.random_lists(warm_users_sql), warm_users_sql, "interactions"
    )
    if check.has_signal:
        assert (
            check.value("SELECT avg(ap) FROM result WHERE warm") >= 2 * random_baseline
        )


@parametrize_query(experiments.train_two_stage_holdout)
def test_two_stage_holdout(check):
    check.define(train="FROM train WHERE watched_pct >= 10")
    check.assert_holdout_users()
    check.assert_popular_lists("NOT warm", "train", SUBSTANTIAL_WATCH_FILTER)
    check.assert_precisions("interactions")
    if check.has_signal:
        check.assert_near_popularity(SUBSTANTIAL_WATCH_FILTER)


@parametrize_query(experiments.factor_candidate_coverage)
def test_factor_candidate_recall_beats_random_baseline(spark, check):
    ((n_users, mean_recall, p25_recall),) = check.rows("FROM result")
    assert n_users == check.count(WARM_USERS_SQL)
    if check.has_signal:
        assert mean_recall > 4 * 100 / check.count("SELECT DISTINCT item_id FROM train")
        refit(spark, check, WIDE_FACTORS, 100)
        recall_sql = """SELECT count(rank) / count(*) AS share
                    FROM (SELECT DISTINCT user_id, item_id FROM test SEMI JOIN train USING (user_id))
                    LEFT JOIN refitted USING (user_id, item_id) GROUP BY user_id"""
        (expected,) = check.rows(
            f"SELECT avg(share), quantile_cont(share, 0.25) FROM ({recall_sql})"
        )
        assert (mean_recall, p25_recall) == pytest.approx(expected, abs=1e-3)


@parametrize_query(experiments.side_feature_rerank_holdout)
def test_side_feature_reranking(check):
    users_sql = "SELECT user_id FROM result"
    check.assert_same(
        users_sql, "SELECT user_id FROM train INTERSECT SELECT user_id FROM test"
    )
    check.assert_full_lists("true", "train", SKIPPED_OR_COMPLETED_FILTER)
    check.assert_precisions("test")
    if check.has_signal:
        assert check.count("SELECT DISTINCT item_ids FROM result") > 50
        random_baseline = check.mean_precision(
            check.random_lists(users_sql), users_sql, "test"
        )
        assert check.value("SELECT avg(ap) FROM result") > random_baseline


@parametrize_query(submissions.submit_two_stage)
def test_two_stage_submission(check):
    check.assert_same(
        "SELECT user_id, warm FROM result",
        f"SELECT user_id, tier = 'warm' FROM ({TARGET_USER_TIERS})",
    )
    check.assert_popular_lists("NOT warm", "interactions", SUBSTANTIAL_WATCH_FILTER)
    check.assert_one_list_per_profile()
    check.define(
        offered=check.segment_candidates("warm", "interactions", 100),
        chosen="FROM listed WHERE warm",
    )
    check.assert_none(
        "SELECT user_id, item_id FROM chosen EXCEPT ALL SELECT user_id, item_id FROM offered"
    )
    check.assert_same(
        "SELECT user_id, rank FROM chosen",
        "SELECT user_id, rank FROM offered WHERE rank <= 10",
    )

    def compute_watched_fraction(table_name):
        return check.count(
            f"FROM {table_name} JOIN watched USING (user_id, item_id)"
        ) / check.count(f"FROM {table_name}")

    if check.has_signal:
        assert compute_watched_fraction("chosen") > compute_watched_fraction("offered")


@parametrize_query(submissions.submit_three_tier)
def test_three_tier_submission(check):
    check.assert_same("SELECT user_id, tier FROM result", TARGET_USER_TIERS)
    check.assert_popular_lists(
        "tier = 'cold'", "interactions", SUBSTANTIAL_WATCH_FILTER
    )
    cold_profile_filter = "tier = 'cold_profile'"
    expected_sql = check.segment_candidates(cold_profile_filter, "interactions", 10)
    check.assert_same(
        f"SELECT user_id, rank, item_id FROM listed WHERE {cold_profile_filter}",
        expected_sql,
    )
    check.assert_full_lists(
        "tier = 'warm'", "interactions", SKIPPED_OR_COMPLETED_FILTER
    )
    if check.has_signal:
        assert (
            check.count("SELECT DISTINCT item_ids FROM result WHERE tier = 'warm'") > 20
        )
        mean_rec_audience = check.value(
            "SELECT avg(n) FROM listed JOIN audience USING (item_id) WHERE tier = 'warm'"
        )
        assert mean_rec_audience > check.value("SELECT avg(n) FROM audience")


def get_factor_arrays(check, entity, predicate="true"):
    """Return the result's user or item IDs in ascending order, along with their factor vectors."""
    rows = check.rows(
        f"SELECT id, factors FROM result WHERE entity = '{entity}' AND {predicate} ORDER BY id"
    )
    return tuple(map(np.array, zip(*rows, strict=True)))


@parametrize_query(experiments.compare_ranking_losses)
def test_warp_and_bpr_rank_watched_items_higher(check):
    entities_sql = (
        "SELECT 'user', user_id FROM train UNION SELECT 'item', item_id FROM train"
    )
    check.assert_same(
        "SELECT entity, id, loss FROM result",
        f"FROM ({entities_sql}), unnest(['warp', 'bpr'])",
    )
    check.assert_none(
        "FROM result WHERE len(factors) <> 10 OR NOT isfinite(list_sum(factors) + bias)"
    )
    for loss_filter in ("loss = 'warp'", "loss = 'bpr'"):
        (user_ids, user_factors), (item_ids, item_factors) = (
            get_factor_arrays(check, entity, loss_filter) for entity in ("user", "item")
        )
        biases = np.ravel(
            check.rows(
                f"SELECT bias FROM result WHERE entity = 'item' AND {loss_filter} ORDER BY id"
            )
        )
        recs = [
            (
                user_id,
                item_ids[
                    np.argsort(
                        -(
                            item_factors @ user_factors[user_ids.searchsorted(user_id)]
                            + biases
                        ),
                        kind="stable",
                    )[:10]
                ],
            )
            for (user_id,) in check.rows(WARM_USERS_SQL)
        ]
        check.db.register(
            "lists",
            pa.table(
                dict(zip(["user_id", "items"], zip(*recs, strict=True), strict=True))
            ),
        )
        ranked_sql = "SELECT user_id, unnest(items) AS item_id, generate_subscripts(items, 1) AS rank FROM lists"
        expected = check.mean_precision(ranked_sql, WARM_USERS_SQL, "test")
        assert check.rows(f"SELECT DISTINCT map10 FROM result WHERE {loss_filter}") == [
            (pytest.approx(expected),)
        ]
        if not check.has_signal:
            continue

        check.define(
            items=f"SELECT *, row_number() OVER (ORDER BY id) - 1 AS place FROM result WHERE entity = 'item' AND {loss_filter}"
        )
        pairwise_accuracy_sql = f"""
            SELECT avg((list_dot_product(u.factors, a.factors) + a.bias
                      > list_dot_product(u.factors, b.factors) + b.bias)::INT), avg((a.bias > b.bias)::INT)
            FROM (SELECT *, (hash(user_id, item_id) % {len(item_factors)})::BIGINT AS place FROM ({{}})) d
            JOIN result u ON u.entity = 'user' AND u.id = d.user_id AND u.{loss_filter}
            JOIN items a ON a.id = d.item_id JOIN items b ON b.place = d.place
            ANTI JOIN watched w ON w.user_id = d.user_id AND w.item_id = b.id"""
        ((accuracy, bias_only_accuracy),) = check.rows(
            pairwise_accuracy_sql.format(
                f"SELECT DISTINCT user_id, item_id FROM train WHERE {PARTIAL_WATCH_FILTER}"
            )
        )
        assert accuracy >= 0.75 and accuracy > bias_only_accuracy
        held_out_pairs_sql = "SELECT user_id, item_id FROM test EXCEPT SELECT user_id, item_id FROM train"
        assert check.value(pairwise_accuracy_sql.format(held_out_pairs_sql)) >= 0.65
        counts_sql = f"SELECT item_id AS id, count(*) FILTER ({PARTIAL_WATCH_FILTER}) AS n FROM train GROUP BY ALL"
        assert (
            check.value(
                f"SELECT corr(bias, n) FROM items JOIN ({counts_sql}) USING (id)"
            )
            > 0
        )


@pytest.mark.parametrize(
    ("query", "tables"), [(experiments.compare_factor_models, "sample")]
)
def test_all_factor_models_beat_random_baseline_on_holdout(check):
    assert check.rows("SELECT count(DISTINCT model), max(n_users) FROM result") == [
        (4, check.count(WARM_USERS_SQL))
    ]
    random_baseline = check.mean_precision(
        check.random_lists(WARM_USERS_SQL), WARM_USERS_SQL, "test"
    )
    assert check.value("SELECT min(map10) FROM result") > 2 * random_baseline


@parametrize_query(recommendations.serve_from_features)
def test_feature_based_recs_are_ranked_by_summed_embeddings(check):
    check.define(
        pool="FROM interactions UNION ALL BY NAME SELECT item_id, 50 AS watched_pct FROM titles"
    )
    check.assert_as_long_as_possible(
        "result", "target_users", 10, "pool", SKIPPED_OR_COMPLETED_FILTER
    )
    check.assert_none(
        "FROM result QUALIFY score > lag(score) OVER (PARTITION BY user_id ORDER BY rank) + 1e-9"
    )
    scores, *embeddings = map(
        np.array,
        zip(*check.rows("SELECT score, COLUMNS('_part') FROM result"), strict=True),
    )
    user_vectors = sum(embeddings[:3])
    item_vectors = sum(embeddings[3:])
    assert scores == pytest.approx(
        user_vectors[:, 0]
        + item_vectors[:, 0]
        + (user_vectors * item_vectors)[:, 1:].sum(axis=1),
        abs=1e-9,
    )
    assert user_vectors.shape[1] == 11 and all(
        embedding.any() for embedding in embeddings
    )
    check.define(described="FROM result LEFT JOIN viewers USING (user_id)")
    for feature in ("age", "sex"):
        check.assert_none(
            f"SELECT 1 FROM described GROUP BY coalesce({feature}, 'unknown') HAVING count(DISTINCT {feature}_part) > 1"
        )
    check.define(cold="FROM result ANTI JOIN interactions USING (user_id)")
    check.assert_none("FROM cold WHERE list_dot_product(user_part, user_part) > 0")
    if check.has_signal:
        assert (
            check.count(
                "SELECT DISTINCT list(item_id ORDER BY rank) FROM cold GROUP BY user_id"
            )
            > 3
        )
        check.assert_personal_and_well_known()


@parametrize_query(features.confidence_weighted_factors)
def test_confidence_weighted_factors_converge_and_report_loss(check):
    check.assert_same(
        "SELECT entity, id FROM result",
        "SELECT 'user', user_id FROM watched UNION SELECT 'item', item_id FROM watched",
    )
    (user_ids, user_factors), (item_ids, item_factors) = (
        get_factor_arrays(check, entity) for entity in ("user", "item")
    )
    pairs = check.rows(
        f"SELECT user_id, item_id, sum(watched_pct) FROM interactions WHERE {PARTIAL_WATCH_FILTER} GROUP BY ALL"
    )
    pair_users, pair_items, weights = map(np.array, zip(*pairs, strict=True))
    pair_users, pair_items = user_ids.searchsorted(pair_users), item_ids.searchsorted(
        pair_items
    )

    def compute_loss(left, right):
        predictions = (left[pair_users] * right[pair_items]).sum(axis=1)
        base_loss = np.vdot(left.T @ left, right.T @ right) + 0.1 * (
            (left**2).sum() + (right**2).sum()
        )
        return (
            base_loss + ((1 + weights) * (1 - predictions) ** 2 - predictions**2).sum()
        )

    def solve_als_step(n_rows, row_idx, fixed_factors, fixed_idx):
        lhs = np.tile(
            fixed_factors.T @ fixed_factors + 0.1 * np.eye(20), (n_rows, 1, 1)
        )
        rhs = np.zeros((n_rows, 20, 1))
        np.add.at(
            lhs,
            row_idx,
            np.einsum(
                "p,pi,pj->pij",
                weights,
                fixed_factors[fixed_idx],
                fixed_factors[fixed_idx],
            ),
        )
        np.add.at(
            rhs,
            row_idx,
            ((1 + weights[:, None]) * fixed_factors[fixed_idx])[:, :, None],
        )
        return np.linalg.solve(lhs, rhs)[:, :, 0]

    ((reported_loss,),) = check.rows("SELECT DISTINCT loss FROM result")
    assert (
        reported_loss == pytest.approx(compute_loss(user_factors, item_factors))
        and reported_loss <= 0.6 * (1 + weights).sum()
    )
    assert (
        compute_loss(
            solve_als_step(len(user_factors), pair_users, item_factors, pair_items),
            item_factors,
        )
        > 0.99 * reported_loss
    )
    assert (
        compute_loss(
            user_factors,
            solve_als_step(len(item_factors), pair_items, user_factors, pair_users),
        )
        > 0.99 * reported_loss
    )
    assert (
        not np.delete(user_factors, pair_users, axis=0).any()
        and not np.delete(item_factors, pair_items, axis=0).any()
    )


@parametrize_query(features.infer_action_vectors)
def test_inferred_vectors_are_order_sensitive_and_identify_users(check):
    check.define(
        dated="""SELECT *, if(event_timestamp::DATE > max(event_timestamp::DATE) OVER () - 28, 'new', 'old') AS period
                 FROM action_log WHERE user_id IS NOT NULL AND action IS NOT NULL""",
        known="SELECT action, true AS known FROM dated WHERE period = 'old' GROUP BY action HAVING count(*) > 1",
        sequences="""SELECT user_id, period, count(*) AS doc_len, count(known) AS n_known,
                            list(action ORDER BY event_timestamp, action) FILTER (known) AS tokens
                     FROM dated LEFT JOIN known USING (action) GROUP BY ALL""",
        both_orders="""SELECT unnest([tokens, list_sort(tokens)]) AS tokens, unnest([vector, sorted_vector]) AS vector
                       FROM result JOIN sequences USING (user_id, period)""",
        long="FROM result WHERE n_known >= 10",
    )
    check.assert_same(
        *(
            f"SELECT user_id, period, doc_len, n_known FROM {name}"
            for name in ("result", "sequences")
        )
    )
    check.assert_none(
        "SELECT tokens FROM both_orders GROUP BY tokens HAVING count(DISTINCT vector) > 1"
    )
    check.assert_none(
        "FROM both_orders WHERE (list_dot_product(vector, vector) = 0) <> (tokens IS NULL)"
    )
    check.assert_none(
        "FROM both_orders WHERE len(vector) <> 50 OR NOT isfinite(list_sum(vector))"
    )
    vectors_differ_sql = "list_distance(vector, sorted_vector) > 0.001 * sqrt(list_dot_product(vector, vector))"
    user_match_rate_sql = """
        SELECT avg((list_cosine_similarity(n.vector, own.vector) > list_cosine_similarity(n.vector, o.vector))::INT)
        FROM long n JOIN long own USING (user_id) JOIN long o ON o.user_id <> n.user_id
        WHERE n.period = 'new' AND own.period = 'old' AND o.period = 'old'"""
    if check.has_signal:
        assert (
            check.value(f"SELECT avg(({vectors_differ_sql})::INT) FROM long") >= 0.9
            and check.value(user_match_rate_sql) >= 0.7
        )


@parametrize_query(experiments.adaptive_segment_search)
def test_adaptive_search_scores_match_reference_sql_and_improve(check):
    check.assert_same("SELECT trial FROM result", "FROM range(1, 41)")
    assert check.count("SELECT DISTINCT days, min_pct, min_dur FROM result") == 40
    check.assert_same(
        "SELECT round(map10, 9) FROM result WHERE is_best",
        "SELECT round(max(map10), 9) FROM result",
    )
    scores = []
    for _, days, min_pct, min_dur, score, _ in check.rows("FROM result ORDER BY trial"):
        assert 2 <= days <= 14 and 0 <= min_pct <= 100 and 100 <= min_dur <= 200_000
        predicate = f"coalesce(watched_pct, 0) >= {min_pct}::DOUBLE AND total_dur >= {min_dur}::DOUBLE"
        ranking_ctes = segment_lists_ctes(
            "train", predicate, f"({WARM_USERS_SQL})", days=days
        )
        recs_sql = f"WITH {ranking_ctes} FROM segment_lists WHERE rank <= 10"
        assert score == pytest.approx(
            check.mean_precision(recs_sql, WARM_USERS_SQL, "interactions"), abs=1e-12
        )
        scores.append(score)
    assert np.median(scores[20:]) >= np.median(scores[:10])
