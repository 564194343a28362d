"""DuckDB reference queries that produce the exact results of ``submissions``."""

from reelrank.queries.shared_sql import (
    ANY_DURATION_FILTER,
    STRICT_WATCH_FILTER,
    ranking,
    segment_lists_ctes,
)

_OVERALL_LIST_SUBQUERY = (
    "(SELECT coalesce(list(item_id ORDER BY rank), []) FROM overall WHERE rank <= 10)"
)

POPULAR_SUBMISSION = f"""
WITH overall AS {ranking("interactions", ANY_DURATION_FILTER)}
SELECT user_id, {_OVERALL_LIST_SUBQUERY} AS item_ids FROM target_users
"""

SEGMENT_SUBMISSION = f"""
WITH warm_users AS (FROM target_users SEMI JOIN interactions USING (user_id)),
{segment_lists_ctes("interactions", STRICT_WATCH_FILTER, "warm_users")},
own AS (SELECT user_id, list(item_id ORDER BY rank) AS items FROM segment_lists WHERE rank <= 10 GROUP BY user_id)
SELECT user_id, user_id IN (SELECT user_id FROM warm_users) AS warm, coalesce(items, {_OVERALL_LIST_SUBQUERY}) AS item_ids
FROM target_users LEFT JOIN own USING (user_id)
"""

SUBMISSION_ROWS = r"""
SELECT user_id, generate_subscripts(entries, 1)::INT AS rank, trim(unnest(entries))::BIGINT AS item_id
FROM (
    SELECT user_id, string_split(item_id[2:-2], ',') AS entries FROM target_users
    WHERE regexp_full_match(item_id, '\[ *\d{1,18} *(, *\d{1,18} *)*\]')
)
"""
