"""DuckDB reference queries that reproduce the results of ``loading`` exactly."""

from reelrank.queries.exploration_sql import DAILY_ACTIVITY
from reelrank.queries.shared_sql import SUBSTANTIAL_WATCH_FILTER, ranking

_VALID_LINES_CTE = r"""
valid AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
           try_cast(f[3] AS DATE) AS last_watch_dt, try_cast(f[4] AS BIGINT) AS total_dur,
           coalesce(try_cast(f[5] AS INT), 0) AS watched_pct
    FROM (SELECT *, string_split(line, ',') AS f FROM watch_lines)
    WHERE regexp_full_match(line, '\d{1,18},\d{1,18},\d{4}-\d\d-\d\d,\d{0,18},(\d{1,3}(\.0)?)?')
      AND last_watch_dt >= DATE '0001-01-01' AND watched_pct <= 100
)
"""

ANALYST_USERS = """
SELECT user_id, coalesce(age, 'age_unknown') AS age, coalesce(income, 'income_unknown') AS income,
       CASE sex WHEN 'М' THEN 'M' WHEN 'Ж' THEN 'F' ELSE coalesce(sex, 'sex_unknown') END AS sex,
       coalesce(kids_flg <> 0, false) AS kids_flg
FROM viewers
"""

LINE_OUTCOMES = f"""
WITH {_VALID_LINES_CTE}
SELECT line_id, CASE WHEN line = 'user_id,item_id,last_watch_dt,total_dur,watched_pct' THEN 'header'
                     WHEN user_id IS NULL THEN 'rejected' ELSE 'accepted' END AS status,
       user_id, item_id, last_watch_dt, total_dur, watched_pct
FROM watch_lines LEFT JOIN valid USING (line_id)
"""

LAST_WATCHES = f"""
WITH {_VALID_LINES_CTE}
SELECT * FROM (
    SELECT * REPLACE (coalesce(watched_pct, 0) AS watched_pct) FROM interactions
    UNION ALL SELECT * EXCLUDE (line_id) FROM valid
)
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY last_watch_dt DESC, watched_pct DESC, total_dur DESC NULLS LAST) = 1
"""

DISTINCT_VALID_LINES = (
    f"WITH {_VALID_LINES_CTE} SELECT DISTINCT * EXCLUDE (line_id) FROM valid"
)

CURRENT_POPULAR_ITEMS = f"SELECT rank, item_id, score FROM {ranking('interactions', SUBSTANTIAL_WATCH_FILTER)} WHERE rank <= 10"

DAILY_NEW_USERS = f"SELECT last_watch_dt, n_users, n_new_users FROM ({DAILY_ACTIVITY})"
