"""DuckDB reference queries that produce the exact results of ``splits``."""

from reelrank.queries.shared_sql import HOLDOUT_CTES, WEEKLY_FOLDS_CTES, folds

_FOLD_STATS = """
SELECT f.fold_start, fold_end, (SELECT count(*) FROM fold_train t WHERE t.fold_start = f.fold_start) AS n_train,
       count(DISTINCT user_id) FILTER (fate = 'new_user') AS n_new_users,
       count(*) FILTER (fate = 'new_user') AS n_new_user_rows,
       count(DISTINCT item_id) FILTER (fate = 'new_item') AS n_new_items,
       count(*) FILTER (fate = 'new_item') AS n_new_item_rows,
       count(DISTINCT (user_id, item_id)) FILTER (fate = 'seen') AS n_known_pairs,
       count(*) FILTER (fate = 'kept') AS n_test
FROM folds f LEFT JOIN judged j ON f.fold_start = j.fold_start
GROUP BY f.fold_start, fold_end
"""

HOLDOUT_SPLIT = f"""
WITH {HOLDOUT_CTES}
SELECT 'train' AS side, * FROM train WHERE watched_pct >= 10
UNION ALL SELECT 'test', * REPLACE (coalesce(watched_pct, 0) AS watched_pct) FROM test
"""

WEEKLY_FOLD_STATS = f"WITH {WEEKLY_FOLDS_CTES} {_FOLD_STATS}"

WEEKLY_FOLD_TEST_ROWS = f"""
WITH {WEEKLY_FOLDS_CTES} SELECT * REPLACE (coalesce(watched_pct, 0) AS watched_pct) FROM fold_test
"""

DAILY_FOLD_STATS = f"WITH {folds(7, 1, train_days=60)} {_FOLD_STATS}"

# Berlin is UTC+1, or UTC+2 during daylight saving time (31 March to 27 October 2024).
ZONED_FOLD_STATS = """
WITH events AS (
    SELECT user_id, action, event_timestamp AS t,
           min(t) OVER (PARTITION BY user_id) AS user_since, min(t) OVER (PARTITION BY action) AS item_since,
           min(t) OVER (PARTITION BY user_id, action) AS pair_since
    FROM action_log WHERE user_id IS NOT NULL AND action IS NOT NULL
),
hours AS (
    SELECT edge, 1 + (edge >= '2024-03-31 01:00' AND edge < '2024-10-27 01:00')::INT AS ahead,
           edge + to_hours(ahead) AS clock, strftime(clock, '%Y-%m-%dT%H:%M+0') || ahead || ':00' AS text
    FROM generate_series(TIMESTAMP '2023-12-31 23:00', TIMESTAMP '2024-12-31 23:00', INTERVAL 1 HOUR) edges(edge)
    WHERE edge BETWEEN (SELECT min(t) FROM events) AND (SELECT max(t) FROM events)
),
folds AS (
    SELECT step, edge, lead(edge) OVER onward AS next_edge, text AS fold_start, lead(text) OVER onward AS fold_end
    FROM (SELECT 'hour' AS step, * FROM hours UNION ALL SELECT 'day', * FROM hours WHERE hour(clock) = 0)
    WINDOW onward AS (PARTITION BY step ORDER BY edge) QUALIFY next_edge IS NOT NULL
),
judged AS (
    SELECT step, edge, user_id, action,
           CASE WHEN user_since >= edge THEN 'new_user' WHEN item_since >= edge THEN 'new_item'
                WHEN pair_since < edge THEN 'seen' ELSE 'kept' END AS fate
    FROM folds JOIN events ON t >= edge AND t < next_edge
)
SELECT step, fold_start, fold_end, (SELECT count(*) FROM events WHERE t < edge) AS n_train,
       count(DISTINCT user_id) FILTER (fate = 'new_user') AS n_new_users,
       count(*) FILTER (fate = 'new_user') AS n_new_user_rows,
       count(DISTINCT action) FILTER (fate = 'new_item') AS n_new_items,
       count(*) FILTER (fate = 'new_item') AS n_new_item_rows,
       count(DISTINCT (user_id, action)) FILTER (fate = 'seen') AS n_known_pairs,
       count(*) FILTER (fate = 'kept') AS n_test
FROM folds LEFT JOIN judged USING (step, edge) GROUP BY step, edge, fold_start, fold_end
"""
