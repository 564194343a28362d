"""DuckDB reference queries that define the exact expected results of ``experiments``."""

from reelrank.queries.shared_sql import (
    ANY_DURATION_FILTER,
    HOLDOUT_CTES,
    STRICT_WATCH_FILTER,
    SUBSTANTIAL_WATCH_FILTER,
    WEEKLY_FOLDS_CTES,
    hit_precisions_subquery,
    neighbour_lists_sql,
    with_profile_subquery,
    ranking,
    segment_lists_ctes,
    top_unseen_subquery,
)

_WARM_AND_COLD_CTES = """
warm AS (SELECT DISTINCT user_id FROM test SEMI JOIN train USING (user_id)),
cold AS (SELECT DISTINCT user_id FROM test ANTI JOIN train USING (user_id))
"""

# MAP@10 of ``warm_lists`` for warm users and of the overall top 10 for cold users.
_WARM_AND_FALLBACK_MAP = f"""
lists AS (
    SELECT user_id, rank, item_id FROM warm_lists WHERE rank <= 10
    UNION ALL SELECT user_id, rank, item_id FROM cold, overall WHERE rank <= 10
)
SELECT metric, avg(coalesce(total / hits, 0)) AS value, count(*) AS n_users
FROM (SELECT user_id, 'map10' AS metric FROM warm UNION ALL SELECT user_id, 'fallback_map10' FROM cold)
LEFT JOIN {hit_precisions_subquery("lists", "interactions")} USING (user_id)
GROUP BY metric
"""

_FOLD_USERS_CTE = """
fold_users AS (SELECT fold_start, user_id, count(DISTINCT item_id) AS relevant FROM fold_test GROUP BY ALL)
"""

# Per-fold MAP@10 and novelty of the baseline recommendations in ``lists``.
_BASELINE_METRICS = f"""
novelties AS (
    SELECT fold_start, user_id, avg(-log2(item_users / all_users)) AS novelty
    FROM lists
    JOIN (SELECT fold_start, item_id, count(DISTINCT user_id) AS item_users FROM fold_train GROUP BY ALL)
        USING (fold_start, item_id)
    JOIN (SELECT fold_start, count(DISTINCT user_id) AS all_users FROM fold_train GROUP BY ALL) USING (fold_start)
    GROUP BY ALL
)
SELECT fold_start, count(*) AS n_users, avg(coalesce(total, 0) / relevant) AS map10, avg(novelty) AS novelty10
FROM fold_users LEFT JOIN novelties USING (fold_start, user_id)
LEFT JOIN {hit_precisions_subquery("lists", "fold_test", "fold_start, user_id", "fold_start, user_id, item_id")}
    USING (fold_start, user_id)
GROUP BY fold_start
"""


def _fold_lists_ctes(predicate: str, days: int) -> str:
    popular = ranking("fold_train", predicate, days, ("fold_start",))
    return f"{_FOLD_USERS_CTE}, lists AS (FROM fold_users JOIN {popular} USING (fold_start) WHERE rank <= 10)"


def _fold_neighbour_lists_sql(number: int) -> str:
    fold_start = (
        f"(SELECT fold_start FROM folds ORDER BY fold_start LIMIT 1 OFFSET {number})"
    )
    train, users = (
        f"(FROM {table} WHERE fold_start = {fold_start})"
        for table in ("fold_train", "fold_users")
    )
    return f"SELECT {fold_start} AS fold_start, * FROM ({neighbour_lists_sql(train, users)})"


def popular_holdout_map_sql(days: int, predicate: str = ANY_DURATION_FILTER) -> str:
    """Build the holdout MAP@10 query for popularity over ``days`` days of training rows matching ``predicate``."""
    return f"""
WITH {HOLDOUT_CTES}, users AS (SELECT DISTINCT user_id FROM test),
lists AS (FROM users, {ranking("train", predicate, days)} WHERE rank <= 10)
SELECT avg(coalesce(total / hits, 0)) AS map10, count(*) AS n_users
FROM users LEFT JOIN {hit_precisions_subquery("lists", "interactions")} USING (user_id)
"""


POPULAR_HOLDOUT_MAP = popular_holdout_map_sql(10)

SEGMENT_HOLDOUT_MAP = f"""
WITH {HOLDOUT_CTES}, {_WARM_AND_COLD_CTES}, {segment_lists_ctes("train", STRICT_WATCH_FILTER, "warm")},
warm_lists AS (FROM segment_lists), {_WARM_AND_FALLBACK_MAP}
"""

BLEND_HOLDOUT_MAP = f"""
WITH {HOLDOUT_CTES}, {_WARM_AND_COLD_CTES}, {segment_lists_ctes("train", ANY_DURATION_FILTER, "warm", at_least=10)},
overall_lists AS (FROM warm, overall),
warm_lists AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY product(p.rank - 1), item_id) AS rank
    FROM (FROM {top_unseen_subquery("segment_lists", "train")} UNION ALL FROM {top_unseen_subquery("overall_lists", "train")}) p
    GROUP BY user_id, item_id
),
{_WARM_AND_FALLBACK_MAP}
"""

POPULAR_FOLDS_MAP = f"""
WITH {WEEKLY_FOLDS_CTES}, {_fold_lists_ctes(ANY_DURATION_FILTER, 10)}
SELECT *, avg(map10) OVER () AS mean_map10 FROM (
    SELECT fold_start, count(*) AS n_users, avg(coalesce(total / hits, 0)) AS map10
    FROM fold_users
    LEFT JOIN {hit_precisions_subquery("lists", "interactions", "fold_start, user_id")} USING (fold_start, user_id)
    GROUP BY fold_start
)
"""

POPULAR_MAP_BY_DAYS = f"""
SELECT *, row_number() OVER (ORDER BY round(map10, 9) DESC, days) = 1 AS is_best
FROM ({" UNION ALL ".join(f"SELECT {days} AS days, map10 FROM ({popular_holdout_map_sql(days)})" for days in range(2, 8))})
"""

BASELINE_LAST_DAY = f"""
SELECT coalesce(max(n_users), 0) AS n_users, max(map10) AS map10, max(novelty10) AS novelty10 FROM (
    WITH dated AS (SELECT max(last_watch_dt) OVER () AS fold_start, * FROM interactions),
    fold_train AS (FROM dated WHERE last_watch_dt < fold_start),
    fold_test AS (FROM dated WHERE last_watch_dt = fold_start),
    {_fold_lists_ctes("true", 7)}, {_BASELINE_METRICS}
)
"""

BASELINE_POPULAR_FOLDS = (
    f"WITH {WEEKLY_FOLDS_CTES}, {_fold_lists_ctes('true', 7)}, {_BASELINE_METRICS}"
)

BASELINE_SOCDEM_FOLDS = f"""
WITH {WEEKLY_FOLDS_CTES}, {_FOLD_USERS_CTE},
recent AS (FROM fold_train QUALIFY last_watch_dt >= max(last_watch_dt) OVER (PARTITION BY fold_start) - 7),
lists AS (
    FROM {with_profile_subquery("fold_users")}
    JOIN {ranking(with_profile_subquery("recent"), "true", 8, ("fold_start", "age", "income", "sex"))}
        USING (fold_start, age, income, sex)
    WHERE rank <= 10
),
{_BASELINE_METRICS}
"""

_GROUPED_ROWS_SQL = """
SELECT r.*, s.*, [
    if(attributes LIKE '%age%', coalesce(age, 'unknown'), ''),
    if(attributes LIKE '%income%', coalesce(income, 'unknown'), ''),
    if(attributes LIKE '%kids_flg%', coalesce(kids_flg, 0)::VARCHAR, ''),
    if(attributes LIKE '%sex%', coalesce(sex, 'unknown'), '')
] AS peers
FROM {} r LEFT JOIN viewers v ON r.user_id = v.user_id, settings s
"""

MAP_BY_PROFILE_ATTRIBUTES = f"""
WITH {WEEKLY_FOLDS_CTES},
settings AS (
    SELECT concat_ws(',', a, b, c, d) AS attributes, days
    FROM unnest(['age', NULL]) s(a), unnest(['income', NULL]) t(b), unnest(['kids_flg', NULL]) u(c),
         unnest(['sex', NULL]) v(d), unnest([7, 14, 30]) w(days)
),
recent AS (
    SELECT *, max(last_watch_dt) OVER (PARTITION BY fold_start) - last_watch_dt AS days_ago
    FROM fold_train QUALIFY days_ago <= 30
),
counted AS ({_GROUPED_ROWS_SQL.format("recent")} WHERE days_ago <= days),
tested AS (SELECT fold_start, user_id, count(DISTINCT item_id) AS n_relevant FROM fold_test GROUP BY ALL),
members AS ({_GROUPED_ROWS_SQL.format("tested")}),
lists AS (
    FROM members JOIN {ranking("counted", "true", 31, ("fold_start", "attributes", "days", "peers"))}
        USING (fold_start, attributes, days, peers)
    WHERE rank <= 10
),
by_fold AS (
    SELECT attributes, days, avg(coalesce(total, 0) / n_relevant) AS map10
    FROM members LEFT JOIN
        {hit_precisions_subquery("lists", "fold_test", "fold_start, attributes, days, user_id", "fold_start, user_id, item_id")}
        USING (fold_start, attributes, days, user_id)
    GROUP BY fold_start, attributes, days
)
SELECT attributes, days, avg(map10) AS map10 FROM settings LEFT JOIN by_fold USING (attributes, days) GROUP BY ALL
"""

BASELINE_NEIGHBOURS_FOLDS = f"""
WITH {WEEKLY_FOLDS_CTES}, {_FOLD_USERS_CTE},
lists AS ({" UNION ALL ".join(map(_fold_neighbour_lists_sql, range(3)))}),
{_BASELINE_METRICS}
"""

COLD_START_COMPARISON = f"""
WITH {HOLDOUT_CTES}, {_WARM_AND_COLD_CTES}, {segment_lists_ctes("train", SUBSTANTIAL_WATCH_FILTER, "cold")},
popular AS (FROM cold, overall WHERE rank <= 10), segment AS (FROM segment_lists WHERE rank <= 10)
""" + " UNION ALL ".join(
    f"""
    SELECT '{model_name}' AS model_name, count(*) AS n_users, avg(coalesce(total / hits, 0)) AS map10
    FROM cold LEFT JOIN {hit_precisions_subquery(model_name, "test")} USING (user_id)
    """ for model_name in ("popular", "segment")
)

SEGMENT_CANDIDATE_COVERAGE = f"""
WITH {HOLDOUT_CTES}, {_WARM_AND_COLD_CTES}, {segment_lists_ctes("train", SUBSTANTIAL_WATCH_FILTER, "warm")},
shares AS (
    SELECT count(*) FILTER (rank <= 200) / count(*) AS coverage
    FROM (SELECT DISTINCT user_id, item_id FROM test) JOIN warm USING (user_id)
    LEFT JOIN segment_lists USING (user_id, item_id)
    GROUP BY user_id
)
SELECT count(*) AS n_users, avg(coverage) AS mean_coverage, quantile_cont(coverage, 0.25) AS q25_coverage
FROM shares
"""
