"""DuckDB reference queries that produce the exact results of ``recommendations``."""

from reelrank.queries.shared_sql import (
    ANY_DURATION_FILTER,
    SUBSTANTIAL_WATCH_FILTER,
    candidate_lists_cte,
    neighbour_lists_sql,
    neighbours,
    with_profile_subquery,
    ranking,
    segment_lists_ctes,
    top_ten_sql,
    top_unseen_subquery,
)

_TARGET_USERS_SUBQUERY = "(SELECT user_id FROM target_users)"


def _rank_blend_sql(source: str) -> str:
    return f"""
WITH {candidate_lists_cte(100)}, products AS (SELECT user_id, item_id, product(rank - 1) AS p FROM lists GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY p, item_id)::INT AS rank, item_id,
       pow(p, 0.01) AS score
FROM {source} QUALIFY rank <= 10
"""


POPULAR_TITLES = f"""
SELECT rank, item_id, lower(title) AS title, score
FROM {ranking("interactions", "watched_pct >= 20 AND total_dur >= 7000", 14)} LEFT JOIN titles USING (item_id)
WHERE rank <= 10
"""

POPULAR_RECS = f"""
SELECT user_id, rank, item_id, score FROM {_TARGET_USERS_SUBQUERY}, {ranking("interactions", ANY_DURATION_FILTER)} WHERE rank <= 10
"""

POPULAR_UNSEEN_RECS = f"""
WITH offered AS (FROM {_TARGET_USERS_SUBQUERY}, {ranking("interactions", ANY_DURATION_FILTER)})
FROM {top_unseen_subquery("offered", "interactions")}
"""

SEGMENT_TOP_ITEMS = f"""
SELECT age, sex, rank, item_id, score
FROM {ranking(with_profile_subquery("interactions", "age_unknown"), SUBSTANTIAL_WATCH_FILTER, by=("age", "sex"))} WHERE rank <= 100
"""

SEGMENT_RECS = f"""
WITH {segment_lists_ctes("interactions", SUBSTANTIAL_WATCH_FILTER, "target_users")} FROM segment_lists WHERE rank <= 10
"""

SEGMENT_UNSEEN_RECS = f"""
WITH {segment_lists_ctes("interactions", ANY_DURATION_FILTER, "target_users", at_least=10)}
FROM {top_unseen_subquery("segment_lists", "interactions")}
"""

SOCDEM_RECS = f"""
WITH recent AS (FROM interactions QUALIFY last_watch_dt >= max(last_watch_dt) OVER () - 7)
SELECT user_id, rank, item_id, score
FROM {with_profile_subquery(_TARGET_USERS_SUBQUERY)}
JOIN {ranking(with_profile_subquery("recent"), "true", 8, ("age", "income", "sex"))} USING (age, income, sex)
WHERE rank <= 10
"""

ITEM_NEIGHBOURS = f"WITH {neighbours('interactions')} FROM neighbours"

NEIGHBOUR_RECS = neighbour_lists_sql("interactions", _TARGET_USERS_SUBQUERY)

STORED_FACTOR_RECS = f"""
WITH closed AS (FROM interactions WHERE coalesce(watched_pct, 0) <= 5 OR watched_pct >= 95),
scores AS (
    SELECT user_id, item_id, list_dot_product(u.factors::DOUBLE[], i.factors::DOUBLE[]) + u.bias + i.bias AS score
    FROM (FROM user_factors SEMI JOIN target_users USING (user_id)) u, item_factors i
)
{top_ten_sql("scores ANTI JOIN closed USING (user_id, item_id)")}
"""

RANK_BLEND = _rank_blend_sql("products")

RANK_BLEND_UNSEEN = _rank_blend_sql(
    "products ANTI JOIN interactions USING (user_id, item_id)"
)

STORED_FACTOR_RANKS = """
WITH firsts AS (SELECT user_id, item_id, min(last_watch_dt) AS first_day FROM interactions GROUP BY ALL),
recent AS (FROM firsts WHERE first_day > (SELECT max(last_watch_dt) - 7 FROM interactions)),
scores AS (
    SELECT user_id, item_id,
           list_dot_product(u.factors::DOUBLE[], i.factors::DOUBLE[]) + u.bias::DOUBLE + i.bias::DOUBLE AS score
    FROM (FROM user_factors SEMI JOIN recent USING (user_id)) u, item_factors i
),
rivals AS (SELECT user_id, score AS rival FROM scores ANTI JOIN firsts USING (user_id, item_id))
SELECT user_id, item_id, score, count(*) FILTER (rival > score + 1e-9) AS n_above,
       count(*) FILTER (rival BETWEEN score - 1e-9 AND score + 1e-9) AS n_tied, count(rival) AS n_rivals
FROM (FROM scores SEMI JOIN recent USING (user_id, item_id)) LEFT JOIN rivals USING (user_id)
GROUP BY user_id, item_id, score
"""
