"""DuckDB reference queries that define the exact expected results of ``exploration``."""

from reelrank.sources.schemas import SCHEMAS

_VIEWS = {"viewers": "users", "titles": "items", "interactions": "interactions"}
_CATEGORICAL_COLUMNS = {
    "viewers": ("age", "income", "sex", "kids_flg"),
    "titles": ("content_type", "genres", "countries", "for_kids", "age_rating"),
    "interactions": ("watched_pct",),
}


def _duplicates_subquery(table: str, keys: str) -> str:
    return f"(SELECT 1 FROM {table} QUALIFY count(*) OVER (PARTITION BY {keys}) > 1)"


DATA_QUALITY_REPORT = f"""
SELECT 'repeated_user_id' AS check_name, count(*) AS n_rows FROM {_duplicates_subquery("viewers", "user_id")}
UNION ALL SELECT 'repeated_item_id', count(*) FROM {_duplicates_subquery("titles", "item_id")}
UNION ALL SELECT 'repeated_title', count(*) FROM {_duplicates_subquery("titles", "lower(title)")}
UNION ALL SELECT 'repeated_title_orig', count(*) FROM {_duplicates_subquery("titles", "title_orig")}
UNION ALL SELECT 'repeated_title_pair', count(*) FROM {_duplicates_subquery("titles", "lower(title), title_orig")}
UNION ALL SELECT 'repeated_watch', count(*) FROM {_duplicates_subquery("interactions", "user_id, item_id")}
UNION ALL SELECT 'no_release_year', count(*) FROM titles WHERE release_year IS NULL
UNION ALL SELECT 'no_countries', count(*) FROM titles WHERE countries IS NULL
UNION ALL SELECT 'no_age_rating', count(*) FROM titles WHERE age_rating IS NULL
UNION ALL SELECT 'long_watch', count(*) FROM interactions WHERE total_dur > 200000
UNION ALL SELECT 'cold_target', count(*) FROM target_users ANTI JOIN interactions USING (user_id)
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{view}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count({column}) AS n_filled,
           count(DISTINCT {column}) AS n_distinct,
           CASE WHEN '{data_type}' <> 'string' THEN min({column})::VARCHAR END AS min_value,
           CASE WHEN '{data_type}' <> 'string' THEN max({column})::VARCHAR END AS max_value
    FROM {view}
    """
    for view, table in _VIEWS.items()
    for column, data_type in map(str.split, SCHEMAS[table].split(","))
)

CATEGORY_FREQUENCIES = " UNION ALL ".join(f"""
    SELECT '{view}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS n_rows
    FROM {view} WHERE {column} IS NOT NULL GROUP BY {column}
    """ for view, columns in _CATEGORICAL_COLUMNS.items() for column in columns)

CATALOGUE_GAPS = " UNION ALL ".join(
    f"""
    SELECT '{nullable_column}' AS missing, '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS n_rows
    FROM titles WHERE {nullable_column} IS NULL AND {column} IS NOT NULL GROUP BY {column}
    """
    for nullable_column in ("title_orig", "release_year", "countries", "age_rating")
    for column in ("content_type", "genres", "countries", "age_rating")
)

DUPLICATE_TITLES = """
SELECT item_id, lower(t.title) AS title, min(item_id) OVER work AS first_item_id, count(*) OVER work AS group_size
FROM titles t
WINDOW work AS (
    PARTITION BY content_type, lower(t.title), lower(coalesce(directors, 'unknown')),
                 list_sort(list_distinct(string_split(lower(coalesce(countries, 'Россия')), ', ')))
)
QUALIFY group_size > 1
"""

WATCH_HISTOGRAMS = """
WITH measured AS (
    SELECT 'watched_pct' AS measure, 10 AS bins, coalesce(watched_pct, 0)::BIGINT AS x FROM interactions
    UNION ALL SELECT 'total_dur', 50, total_dur FROM interactions WHERE total_dur < 200000
    UNION ALL SELECT 'last_watch_dt', 50, last_watch_dt - DATE '1970-01-01' FROM interactions
    UNION ALL SELECT 'release_year', 40, release_year FROM titles WHERE release_year IS NOT NULL
),
ranges AS (SELECT measure, bins, min(x) AS lo, max(x) AS hi FROM measured GROUP BY ALL),
counts AS (
    SELECT measure, CASE WHEN x = hi THEN bins - 1 ELSE bins * (x - lo) // (hi - lo) END AS bin, count(*) AS n
    FROM measured JOIN ranges USING (measure, bins) GROUP BY ALL
)
SELECT measure, bin::INT AS bin, lo + bin * (hi - lo) / bins AS lower_edge, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)
"""

DURATION_QUANTILES = " UNION ALL ".join(
    f"SELECT {percentile} AS level, quantile_cont(total_dur, {percentile / 100})::DOUBLE AS total_dur FROM interactions"
    for percentile in (25, 50, 75)
)

ID_OVERLAP = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, count(*) AS n_total, count(*) FILTER (w.id = f.id) AS n_both,
           count(*) FILTER (f.id IS NULL) AS n_only_watched, count(*) FILTER (w.id IS NULL) AS n_only_features,
           n_both / nullif(n_total, 0) AS share_both, n_only_watched / nullif(n_total, 0) AS share_only_watched,
           n_only_features / nullif(n_total, 0) AS share_only_features
    FROM (SELECT DISTINCT {entity}_id AS id FROM interactions) w
    FULL JOIN (SELECT DISTINCT {entity}_id AS id FROM {view}) f ON w.id = f.id
    """ for entity, view in (("user", "viewers"), ("item", "titles")))

TARGET_USER_COVERAGE = """
SELECT count(*) AS n_targets, count(*) FILTER (warm) AS n_warm, count(*) FILTER (profiled) AS n_profiled,
       n_warm / nullif(n_targets, 0) AS share_warm, n_profiled / nullif(n_targets, 0) AS share_profiled
FROM (
    SELECT user_id IN (SELECT user_id FROM interactions) AS warm, user_id IN (SELECT user_id FROM viewers) AS profiled
    FROM target_users
)
"""

TARGET_USER_TIERS = """
SELECT user_id, CASE WHEN user_id IN (SELECT user_id FROM interactions) THEN 'warm'
                     WHEN user_id IN (SELECT user_id FROM viewers) THEN 'cold_profile' ELSE 'cold' END AS tier
FROM target_users
"""

TARGET_ACTIVITY_DISTRIBUTION = """
SELECT n_interactions, count(*) AS n_users
FROM (SELECT count(*) AS n_interactions FROM interactions SEMI JOIN target_users USING (user_id) GROUP BY user_id)
GROUP BY n_interactions
"""

RELEASE_YEAR_SHARE = """
WITH years AS (
    SELECT coalesce(release_year, 2020) AS release_year, count(*) AS n_rows
    FROM interactions JOIN titles USING (item_id) GROUP BY 1
)
SELECT release_year, n_rows, 100 * n_rows / sum(n_rows) OVER () AS share_pct,
       100 * sum(n_rows) OVER (ORDER BY n_rows DESC, release_year) / sum(n_rows) OVER () AS cumulative_pct
FROM years
"""

DAILY_ACTIVITY = """
SELECT last_watch_dt, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT user_id) FILTER (last_watch_dt = user_since) AS n_new_users,
       count(DISTINCT item_id) FILTER (last_watch_dt = item_since) AS n_new_items
FROM (
    SELECT *, min(last_watch_dt) OVER (PARTITION BY user_id) AS user_since,
           min(last_watch_dt) OVER (PARTITION BY item_id) AS item_since
    FROM interactions
)
GROUP BY last_watch_dt
"""
