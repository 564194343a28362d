"""DuckDB reference queries that reproduce the results of ``features`` exactly."""

from reelrank.queries.shared_sql import WATCHED_CTE, candidate_lists_cte

_PAIRS_SUBQUERY = "(SELECT DISTINCT user_id, item_id FROM candidates)"
_TRANSLITERATED_SEX = (
    "replace(replace(lower(coalesce(sex, 'unknown')), 'м', 'm'), 'ж', 'zh')"
)
_SIDE_FEATURES_CTE = """
sides AS (
    SELECT 'user' AS entity, user_id AS id, [coalesce(age, 'age_unknown'), coalesce(sex, 'unknown')] AS features
    FROM viewers
    UNION ALL
    SELECT 'item', item_id, list_filter(regexp_split_to_array(coalesce(genres, ''), ', *'), lambda g: g <> '')
    FROM titles
)
"""

USER_HISTORIES = """
SELECT user_id, list(item_id ORDER BY last_watch_dt, item_id) AS item_ids FROM interactions GROUP BY user_id
"""

USER_TOP_ITEMS = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, item_id)::INT AS rank,
       item_id, count(*) AS n_rows
FROM interactions GROUP BY user_id, item_id QUALIFY rank <= 2
"""

ACTION_DOCUMENTS = """
SELECT user_id, count(*)::INT AS doc_len, list(action ORDER BY event_timestamp, action) AS doc
FROM action_log WHERE user_id IS NOT NULL AND action IS NOT NULL GROUP BY user_id
"""

ONEHOT_USERS = f"""
WITH cleaned AS (
    SELECT user_id, [coalesce(age, 'age_unknown'), coalesce(income, 'income_unknown'), 'sex_' || {_TRANSLITERATED_SEX}] AS active
    FROM viewers
),
indicators AS (SELECT DISTINCT unnest([1, 2, 3]) AS part, unnest(active) AS name FROM cleaned)
SELECT user_id, list((active[part] = name)::INT ORDER BY part, name) AS flags, active
FROM cleaned, indicators GROUP BY user_id, active
"""

FEATURE_VOCABULARY = f"""
WITH {_SIDE_FEATURES_CTE}
SELECT entity, feature, count(DISTINCT id) AS n_ids
FROM (SELECT entity, id, unnest(features) AS feature FROM sides) GROUP BY ALL
"""

FEATURE_LISTS = f"""
WITH {_SIDE_FEATURES_CTE}
SELECT * FROM sides
WHERE entity = 'user' AND id IN (SELECT user_id FROM interactions)
   OR entity = 'item' AND id IN (SELECT item_id FROM interactions)
"""

RANKER_INPUT_TABLE = f"""
WITH users AS (SELECT user_id, coalesce(age, 'age_unknown') AS age, sex FROM viewers),
items AS (SELECT item_id, content_type, genres, coalesce(release_year, 2020) AS y FROM titles)
SELECT user_id, item_id, coalesce(age, 'unknown') AS age, {_TRANSLITERATED_SEX} AS sex,
       CASE WHEN y IS NULL THEN 'unknown' WHEN y < 1920 THEN 'inf_1920' WHEN y >= 2020 THEN '2020_inf'
            ELSE (y // 10 * 10) || '-' || (y // 10 * 10 + 10) END AS release_year_cat,
       coalesce(content_type, 'unknown') AS content_type,
       replace(replace(coalesce(genres, ''), ',', ' '), '  ', ' ') AS genres_text
FROM {_PAIRS_SUBQUERY} LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
"""

CANDIDATE_UNION = (
    f"WITH {candidate_lists_cte(100)} SELECT DISTINCT user_id, item_id FROM lists"
)

TWO_STAGE_FEATURES = f"""
WITH {candidate_lists_cte(100)}, {WATCHED_CTE},
standardized AS (
    SELECT *, CASE WHEN min(score) OVER model = max(score) OVER model THEN 0
                   ELSE (score - avg(score) OVER model) / stddev_pop(score) OVER model END AS z
    FROM lists WHERE model_name IN ('editorial', 'session') WINDOW model AS (PARTITION BY model_name)
)
SELECT s.user_id, s.item_id, coalesce(sum(score) FILTER (model_name = 'editorial'), 0) AS score_0,
       coalesce(sum(score) FILTER (model_name = 'session'), 0) AS score_1,
       sum(z * CASE model_name WHEN 'editorial' THEN 0.2 ELSE 0.8 END) AS score_scaled,
       (count(w.user_id) > 0)::INT AS y
FROM standardized s LEFT JOIN watched w ON s.user_id = w.user_id AND s.item_id = w.item_id
GROUP BY s.user_id, s.item_id
"""

PAIR_FACTOR_FEATURES = f"""
SELECT user_id, item_id, u.factors AS user_vector, i.factors AS item_vector,
       list_dot_product(u.factors::DOUBLE[], i.factors::DOUBLE[]) + u.bias + i.bias AS factor_score
FROM {_PAIRS_SUBQUERY} LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id)
"""

USER_FACTOR_LOOKUP = """
SELECT user_id, bias IS NOT NULL AS known, bias, factors FROM target_users LEFT JOIN user_factors USING (user_id)
"""

ORDERED_TARGET_STATISTICS = """
WITH pairs AS (
    SELECT user_id, item_id, (watched IS NOT NULL)::INT AS y, md5(user_id || ':' || item_id) AS ticket,
           age, sex, content_type, directors, genres
    FROM (SELECT DISTINCT user_id, item_id FROM candidates)
    LEFT JOIN (SELECT DISTINCT user_id, item_id, true AS watched FROM interactions) USING (user_id, item_id)
    LEFT JOIN viewers USING (user_id) LEFT JOIN titles USING (item_id)
),
uses AS (
    SELECT *, unnest(['age', 'sex', 'content_type', 'directors']) AS feature,
           unnest([coalesce(v, 'unknown') FOR v IN [age, sex, content_type, directors]]) AS value FROM pairs
    UNION ALL
    SELECT *, 'genres', unnest(list_distinct(regexp_extract_all(genres, '[^, ]+'))) FROM pairs
),
encoded AS (
    SELECT *, (coalesce(sum(y) OVER earlier, 0)::DOUBLE + 0.5) / (count(*) OVER earlier + 1) AS statistic FROM uses
    WINDOW earlier AS (
        PARTITION BY feature, value ORDER BY ticket, user_id, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT user_id, item_id, y,
       avg(statistic) FILTER (feature = 'age') AS age_stat,
       avg(statistic) FILTER (feature = 'sex') AS sex_stat,
       avg(statistic) FILTER (feature = 'content_type') AS content_type_stat,
       avg(statistic) FILTER (feature = 'directors') AS directors_stat,
       avg(statistic) FILTER (feature = 'genres') AS genres_stat
FROM encoded GROUP BY user_id, item_id, y
"""

CROSSED_TARGET_STATISTICS = """
WITH pairs AS (
    SELECT user_id, item_id, (watched IS NOT NULL)::INT AS y, md5(user_id || ':' || item_id) AS ticket,
           coalesce(age, 'unknown') AS a, coalesce(sex, 'unknown') AS s, coalesce(content_type, 'unknown') AS c, genres
    FROM (SELECT DISTINCT user_id, item_id FROM candidates)
    LEFT JOIN (SELECT DISTINCT user_id, item_id, true AS watched FROM interactions) USING (user_id, item_id)
    LEFT JOIN viewers USING (user_id) LEFT JOIN titles USING (item_id)
),
uses AS (
    SELECT *, unnest(['age', 'sex', 'content_type', 'age_x_sex_x_content_type']) AS feature,
           unnest([[a], [s], [c], [a, s, c]]) AS value FROM pairs
    UNION ALL
    SELECT * EXCLUDE (g), unnest(['genres', 'age_x_genres', 'sex_x_genres']), unnest([[g], [a, g], [s, g]])
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(genres, '[^, ]+'))) AS g FROM pairs)
),
encoded AS (
    SELECT *, (coalesce(sum(y) OVER earlier, 0)::DOUBLE + 1) / (count(*) OVER earlier + 20) AS statistic FROM uses
    WINDOW earlier AS (
        PARTITION BY feature, value ORDER BY ticket, user_id, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT user_id, item_id, y,
       avg(statistic) FILTER (feature = 'age') AS age_stat,
       avg(statistic) FILTER (feature = 'sex') AS sex_stat,
       avg(statistic) FILTER (feature = 'content_type') AS content_type_stat,
       avg(statistic) FILTER (feature = 'genres') AS genres_stat,
       avg(statistic) FILTER (feature = 'age_x_genres') AS age_x_genres_stat,
       avg(statistic) FILTER (feature = 'sex_x_genres') AS sex_x_genres_stat,
       avg(statistic) FILTER (feature = 'age_x_sex_x_content_type') AS age_x_sex_x_content_type_stat
FROM encoded GROUP BY user_id, item_id, y
"""

LOSSES_OF_TARGET_STATISTICS = f"""
WITH statistics AS ({CROSSED_TARGET_STATISTICS}),
losses AS (
    SELECT name[:-6] AS feature, avg(-ln(if(y = 1, coalesce(chance, 0.05), 1 - coalesce(chance, 0.05)))) AS log_loss
    FROM statistics UNPIVOT INCLUDE NULLS (chance FOR name IN (COLUMNS('_stat$'))) GROUP BY name
)
SELECT whole.feature, whole.log_loss, min(part.log_loss) - whole.log_loss AS gain
FROM losses whole
LEFT JOIN losses part ON part.feature <> whole.feature AND list_contains(split(whole.feature, '_x_'), part.feature)
GROUP BY whole.feature, whole.log_loss
"""
