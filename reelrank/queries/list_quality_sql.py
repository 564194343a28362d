"""DuckDB reference queries that reproduce the results of ``list_quality`` exactly."""

from reelrank.queries.shared_sql import (
    ANY_DURATION_FILTER,
    WATCHED_CTE,
    candidate_lists_cte,
    hit_precisions_subquery,
    ranking,
)


def _list_metrics_subquery(k: int) -> str:
    return f"""(
    WITH {candidate_lists_cte(k)}
    SELECT model_name, user_id, coalesce(hits, 0) AS hits, coalesce(total / hits, 0) AS ap
    FROM (SELECT DISTINCT model_name, user_id FROM lists SEMI JOIN interactions USING (user_id))
    LEFT JOIN {hit_precisions_subquery("lists", "interactions", "model_name, user_id")} USING (model_name, user_id)
)"""


CHECK_SERVED_LISTS = """
WITH lists AS (
    SELECT model_name, count(DISTINCT item_id) AS length, user_id IN (SELECT user_id FROM target_users) AS asked
    FROM candidates GROUP BY model_name, user_id
)
SELECT model_name, n_asked, count(*) AS n_lists, n_asked - count(*) FILTER (asked) AS n_missing,
       count(*) FILTER (NOT asked) AS n_extra, count(*) FILTER (asked AND length < 10) AS n_short,
       n_missing = 0 AND n_extra = 0 AS ok
FROM lists, (SELECT count(*) AS n_asked FROM target_users) GROUP BY model_name, n_asked
"""

LIST_PRECISION = f"SELECT model_name, user_id, hits / 10 AS precision10, ap AS ap10 FROM {_list_metrics_subquery(10)}"

MAP_BY_MODEL = " UNION ALL ".join(
    f"SELECT model_name, {k} AS k, count(*) AS n_users, avg(ap) AS map_at_k FROM {_list_metrics_subquery(k)} GROUP BY model_name"
    for k in (10, 20)
)

PRECISION_RECALL_CURVE = f"""
WITH {candidate_lists_cte(10)},
test AS (
    SELECT DISTINCT user_id, item_id FROM interactions
    WHERE last_watch_dt > (SELECT max(last_watch_dt) FROM interactions) - 7
),
per_user AS (
    SELECT model_name, k, count(*) AS pairs, count(*) FILTER (rank <= k) AS hits,
           coalesce(sum(1 / rank) FILTER (rank <= k), 0) AS reciprocals
    FROM (SELECT DISTINCT model_name, user_id FROM lists) JOIN test USING (user_id)
    LEFT JOIN lists USING (model_name, user_id, item_id), range(1, 11) cuts(k)
    GROUP BY model_name, user_id, k
)
SELECT model_name, k::INT AS k, count(*) AS n_users, avg(hits / k) AS precision_at_k,
       avg(hits / pairs) AS recall_at_k, sum(reciprocals) / sum(pairs) AS reciprocal_rank
FROM per_user GROUP BY model_name, k
"""

LIST_NOVELTY = f"""
WITH {candidate_lists_cte(10)},
audience AS (SELECT item_id, count(DISTINCT user_id) AS n FROM interactions GROUP BY item_id),
per_list AS (
    SELECT model_name, avg(-log2(coalesce(n, 1) / everyone)) AS novelty
    FROM lists LEFT JOIN audience USING (item_id),
         (SELECT nullif(count(DISTINCT user_id), 0) AS everyone FROM interactions)
    GROUP BY model_name, user_id
)
SELECT model_name, count(*) AS n_users, avg(novelty) AS novelty10 FROM per_list GROUP BY model_name
"""

AGGREGATE_DIVERSITY = f"""
WITH {candidate_lists_cte(10)}
SELECT model_name, count(DISTINCT l.item_id) AS n_items,
       count(DISTINCT t.item_id) / (SELECT nullif(count(*), 0) FROM titles) AS catalogue_share
FROM lists l LEFT JOIN titles t ON l.item_id = t.item_id GROUP BY model_name
"""

INTRA_LIST_DIVERSITY = f"""
WITH {candidate_lists_cte(10)},
genres AS (
    SELECT item_id, list(DISTINCT genre) AS g
    FROM (SELECT item_id, lower(trim(unnest(string_split(genres, ',')), ' ')) AS genre FROM titles)
    WHERE genre <> '' GROUP BY item_id
),
described AS (FROM lists LEFT JOIN genres USING (item_id)),
distances AS (
    SELECT model_name, user_id,
           avg(1 - len(list_intersect(a.g, b.g)) / len(list_distinct(a.g || b.g))) AS diversity
    FROM described a JOIN described b USING (model_name, user_id)
    WHERE a.item_id < b.item_id AND a.g IS NOT NULL AND b.g IS NOT NULL GROUP BY ALL
)
SELECT model_name, user_id, n_items, diversity
FROM (SELECT model_name, user_id, count(g)::INT AS n_items FROM described GROUP BY ALL)
LEFT JOIN distances USING (model_name, user_id)
"""

INTER_USER_DIVERSITY = f"""
WITH {candidate_lists_cte(10)},
sets AS (SELECT model_name, user_id, list(item_id) AS items FROM lists GROUP BY ALL),
distances AS (
    SELECT model_name, avg(1 - len(list_intersect(a.items, b.items)) / 10) AS diversity
    FROM sets a JOIN sets b USING (model_name) WHERE a.user_id < b.user_id GROUP BY model_name
)
SELECT model_name, count(*) AS n_users, any_value(diversity) AS diversity
FROM sets LEFT JOIN distances USING (model_name) GROUP BY model_name
"""

UNEXPECTEDNESS_SERENDIPITY = f"""
WITH {candidate_lists_cte(10)}, {WATCHED_CTE},
marked AS (
    SELECT model_name, l.user_id, w.user_id IS NOT NULL AS hit,
           l.item_id NOT IN (SELECT item_id FROM {ranking("interactions", ANY_DURATION_FILTER)} WHERE rank <= 10) AS unexpected
    FROM lists l LEFT JOIN watched w ON l.user_id = w.user_id AND l.item_id = w.item_id
),
per_list AS (
    SELECT model_name, avg(unexpected::INT) AS u, avg((unexpected AND hit)::INT) AS s
    FROM marked SEMI JOIN watched USING (user_id) GROUP BY model_name, user_id
)
SELECT model_name, count(*) AS n_users, avg(u) AS unexpectedness, avg(s) AS serendipity
FROM per_list GROUP BY model_name
"""
