"""Compare each exact-result query with its reference SQL on sample data, edge cases and empty interactions."""

import pytest

from reelrank.queries import (
    experiments,
    experiments_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    list_quality,
    list_quality_sql,
    loading,
    loading_sql,
    recommendations,
    recommendations_sql,
    splits,
    splits_sql,
    submissions,
    submissions_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    loading.exploration_export: loading_sql.ANALYST_USERS,
    loading.ingest_watch_lines: loading_sql.LINE_OUTCOMES,
    loading.upsert_watch_history: loading_sql.LAST_WATCHES,
    loading.stream_popular_items: loading_sql.CURRENT_POPULAR_ITEMS,
    loading.stream_new_users: loading_sql.DAILY_NEW_USERS,
    loading.stream_ingest_watch_lines: loading_sql.DISTINCT_VALID_LINES,
    exploration.data_quality_report: exploration_sql.DATA_QUALITY_REPORT,
    exploration.column_profile: exploration_sql.COLUMN_PROFILE,
    exploration.category_frequencies: exploration_sql.CATEGORY_FREQUENCIES,
    exploration.catalogue_gaps: exploration_sql.CATALOGUE_GAPS,
    exploration.duplicate_titles: exploration_sql.DUPLICATE_TITLES,
    exploration.watch_histograms: exploration_sql.WATCH_HISTOGRAMS,
    exploration.duration_quantiles: exploration_sql.DURATION_QUANTILES,
    exploration.id_overlap: exploration_sql.ID_OVERLAP,
    exploration.target_user_coverage: exploration_sql.TARGET_USER_COVERAGE,
    exploration.target_user_tiers: exploration_sql.TARGET_USER_TIERS,
    exploration.target_activity_distribution: exploration_sql.TARGET_ACTIVITY_DISTRIBUTION,
    exploration.release_year_share: exploration_sql.RELEASE_YEAR_SHARE,
    exploration.daily_activity: exploration_sql.DAILY_ACTIVITY,
    splits.holdout_split: splits_sql.HOLDOUT_SPLIT,
    splits.weekly_fold_stats: splits_sql.WEEKLY_FOLD_STATS,
    splits.weekly_fold_test_rows: splits_sql.WEEKLY_FOLD_TEST_ROWS,
    splits.daily_fold_stats: splits_sql.DAILY_FOLD_STATS,
    splits.zoned_fold_stats: splits_sql.ZONED_FOLD_STATS,
    features.user_histories: features_sql.USER_HISTORIES,
    features.user_top_items: features_sql.USER_TOP_ITEMS,
    features.action_documents: features_sql.ACTION_DOCUMENTS,
    features.onehot_users: features_sql.ONEHOT_USERS,
    features.feature_vocabulary: features_sql.FEATURE_VOCABULARY,
    features.feature_lists: features_sql.FEATURE_LISTS,
    features.ranker_input_table: features_sql.RANKER_INPUT_TABLE,
    features.candidate_union: features_sql.CANDIDATE_UNION,
    features.two_stage_features: features_sql.TWO_STAGE_FEATURES,
    features.ordered_target_statistics: features_sql.ORDERED_TARGET_STATISTICS,
    features.crossed_target_statistics: features_sql.CROSSED_TARGET_STATISTICS,
    features.screen_category_crosses: features_sql.LOSSES_OF_TARGET_STATISTICS,
    features.pair_factor_features: features_sql.PAIR_FACTOR_FEATURES,
    features.user_factor_lookup: features_sql.USER_FACTOR_LOOKUP,
    recommendations.popular_titles: recommendations_sql.POPULAR_TITLES,
    recommendations.popular_recs: recommendations_sql.POPULAR_RECS,
    recommendations.popular_unseen_recs: recommendations_sql.POPULAR_UNSEEN_RECS,
    recommendations.segment_top_items: recommendations_sql.SEGMENT_TOP_ITEMS,
    recommendations.segment_recs: recommendations_sql.SEGMENT_RECS,
    recommendations.segment_unseen_recs: recommendations_sql.SEGMENT_UNSEEN_RECS,
    recommendations.socdem_recs: recommendations_sql.SOCDEM_RECS,
    recommendations.item_neighbours: recommendations_sql.ITEM_NEIGHBOURS,
    recommendations.neighbour_recs: recommendations_sql.NEIGHBOUR_RECS,
    recommendations.stored_factor_recs: recommendations_sql.STORED_FACTOR_RECS,
    recommendations.stored_factor_ranks: recommendations_sql.STORED_FACTOR_RANKS,
    recommendations.rank_blend: recommendations_sql.RANK_BLEND,
    recommendations.rank_blend_unseen: recommendations_sql.RANK_BLEND_UNSEEN,
    list_quality.check_served_lists: list_quality_sql.CHECK_SERVED_LISTS,
    list_quality.list_precision: list_quality_sql.LIST_PRECISION,
    list_quality.map_by_model: list_quality_sql.MAP_BY_MODEL,
    list_quality.precision_recall_curve: list_quality_sql.PRECISION_RECALL_CURVE,
    list_quality.list_novelty: list_quality_sql.LIST_NOVELTY,
    list_quality.aggregate_diversity: list_quality_sql.AGGREGATE_DIVERSITY,
    list_quality.intra_list_diversity: list_quality_sql.INTRA_LIST_DIVERSITY,
    list_quality.inter_user_diversity: list_quality_sql.INTER_USER_DIVERSITY,
    list_quality.unexpectedness_serendipity: list_quality_sql.UNEXPECTEDNESS_SERENDIPITY,
    experiments.train_popular_holdout: experiments_sql.POPULAR_HOLDOUT_MAP,
    experiments.train_segment_holdout: experiments_sql.SEGMENT_HOLDOUT_MAP,
    experiments.train_blend_holdout: experiments_sql.BLEND_HOLDOUT_MAP,
    experiments.train_popular_folds: experiments_sql.POPULAR_FOLDS_MAP,
    experiments.tune_popular_days: experiments_sql.POPULAR_MAP_BY_DAYS,
    experiments.search_socdem_groups: experiments_sql.MAP_BY_PROFILE_ATTRIBUTES,
    experiments.baseline_last_day: experiments_sql.BASELINE_LAST_DAY,
    experiments.baseline_popular_folds: experiments_sql.BASELINE_POPULAR_FOLDS,
    experiments.baseline_socdem_folds: experiments_sql.BASELINE_SOCDEM_FOLDS,
    experiments.baseline_neighbours_folds: experiments_sql.BASELINE_NEIGHBOURS_FOLDS,
    experiments.cold_start_comparison: experiments_sql.COLD_START_COMPARISON,
    experiments.segment_candidate_coverage: experiments_sql.SEGMENT_CANDIDATE_COVERAGE,
    submissions.submit_popular: submissions_sql.POPULAR_SUBMISSION,
    submissions.submit_segment_fallback: submissions_sql.SEGMENT_SUBMISSION,
    submissions.read_submission_lists: submissions_sql.SUBMISSION_ROWS,
}

QUERIES_REQUIRING_TEST_USERS = {
    experiments.train_popular_holdout,
    experiments.train_segment_holdout,
    experiments.train_blend_holdout,
    experiments.tune_popular_days,
}


@pytest.mark.parametrize("tables", ["sample", "awkward", "unwatched"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(query, tables, folder, outcome):
    if tables == "unwatched" and query in QUERIES_REQUIRING_TEST_USERS:
        with pytest.raises(ValueError, match="no user can be evaluated"):
            outcome.result()
    else:
        assert_matches_sql(outcome.result(), SQL_BY_QUERY[query], folder)
