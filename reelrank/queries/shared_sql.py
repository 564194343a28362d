"""Shared DuckDB SQL fragments for the reference queries, written to be as simple as possible."""

# ``train`` and ``test``: a chronological 70/30 split of the interactions. The boundary row is in both sets.
HOLDOUT_CTES = """
numbered AS (
    SELECT *, count(*) OVER () * 7 // 10 AS cut, row_number() OVER (
        ORDER BY last_watch_dt, user_id, item_id, total_dur NULLS FIRST, watched_pct NULLS FIRST) - 1 AS place
    FROM interactions
),
train AS (SELECT * EXCLUDE (cut, place) FROM numbered WHERE place <= cut),
test AS (SELECT * EXCLUDE (cut, place) FROM numbered WHERE place >= cut)
"""

# ``watched``: the distinct user-item pairs across all interactions.
WATCHED_CTE = "watched AS (SELECT DISTINCT user_id, item_id FROM interactions)"

ANY_DURATION_FILTER = "total_dur >= 0"
SUBSTANTIAL_WATCH_FILTER = "watched_pct >= 10 AND total_dur >= 2000"
STRICT_WATCH_FILTER = "watched_pct >= 20 AND total_dur >= 2000"


def folds(
    lookback_days: int, step_days: int, edge: str = "true", train_days: int = 100_000
) -> str:
    """Build the CTEs ``folds``, ``fold_train``, ``judged`` (test rows with filter status) and ``fold_test`` (filtered)."""
    return f"""
span AS (SELECT min(last_watch_dt) AS earliest, max(last_watch_dt) AS latest FROM interactions),
folds AS (
    SELECT fold_start, fold_start + {step_days} AS fold_end, latest - {train_days} AS train_from
    FROM (SELECT *, latest - unnest(range({lookback_days + 1}))::INT AS fold_start FROM span)
    WHERE {edge} AND fold_start >= earliest AND fold_start + {step_days} <= latest
),
fold_train AS (
    SELECT fold_start, i.* FROM folds JOIN interactions i
    ON last_watch_dt >= train_from AND last_watch_dt < fold_start
),
judged AS (
    SELECT f.fold_start, i.*, CASE
        WHEN NOT EXISTS (FROM fold_train t WHERE t.fold_start = f.fold_start AND t.user_id = i.user_id)
            THEN 'new_user'
        WHEN NOT EXISTS (FROM fold_train t WHERE t.fold_start = f.fold_start AND t.item_id = i.item_id)
            THEN 'new_item'
        WHEN EXISTS (FROM fold_train t WHERE t.fold_start = f.fold_start AND t.user_id = i.user_id
            AND t.item_id = i.item_id) THEN 'seen'
        ELSE 'kept' END AS fate
    FROM folds f JOIN interactions i ON last_watch_dt >= fold_start AND last_watch_dt < fold_end
),
fold_test AS (SELECT * EXCLUDE (fate) FROM judged WHERE fate = 'kept')
"""


WEEKLY_FOLDS_CTES = folds(21, 7, edge="dayofweek(fold_start) = 0")


def ranking(
    source: str, predicate: str, days: int | str = 10, by: tuple[str, ...] = ()
) -> str:
    """Build a subquery ranking items by matching row count over the last ``days`` days of each ``by`` group."""
    group_keys = "".join(f"{key}, " for key in by)
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    return f"""(
    SELECT {group_keys}item_id, count(*) AS score,
           row_number() OVER ({partition_clause} ORDER BY count(*) DESC, item_id)::INT AS rank
    FROM (SELECT * FROM {source} WHERE {predicate} QUALIFY last_watch_dt > max(last_watch_dt) OVER ({partition_clause}) - {days})
    GROUP BY {group_keys}item_id
)"""


def with_profile_subquery(source: str, default_age: str = "unknown") -> str:
    """Build a subquery that adds the user's age, income and sex to each row, filling nulls with defaults."""
    return f"""(
    SELECT r.*, coalesce(age, '{default_age}') AS age, coalesce(income, 'unknown') AS income,
           coalesce(sex, 'unknown') AS sex
    FROM {source} r LEFT JOIN viewers v ON r.user_id = v.user_id
)"""


def segment_lists_ctes(
    source: str, predicate: str, users: str, at_least: int = 1, days: int = 10
) -> str:
    """Build the CTEs ``overall`` and ``segment_lists``.

    Each user gets their segment's ranking, or the overall ranking if the segment has fewer than ``at_least`` items.
    """
    return f"""
overall AS {ranking(source, predicate, days)},
by_segment AS (
    FROM {ranking(with_profile_subquery(source), predicate, days, by=("age", "sex"))}
    QUALIFY count(*) OVER (PARTITION BY age, sex) >= {at_least}
),
members AS {with_profile_subquery(f"(SELECT DISTINCT user_id FROM {users})")},
segment_lists AS (
    SELECT user_id, rank, item_id, score FROM members JOIN by_segment USING (age, sex)
    UNION ALL
    SELECT user_id, rank, item_id, score FROM (FROM members ANTI JOIN by_segment USING (age, sex)), overall
)
"""


def top_unseen_subquery(recs: str, history: str) -> str:
    """Build a subquery of each user's top ten ``recs`` that are not in ``history``, with ranks renumbered."""
    return f"""(
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY l.rank)::INT AS rank, item_id, score
    FROM {recs} l ANTI JOIN {history} USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY l.rank) <= 10
)"""


def hit_precisions_subquery(
    recs: str,
    ground_truth: str,
    group_keys: str = "user_id",
    join_keys: str = "user_id, item_id",
) -> str:
    """Build a subquery of hit count (``hits``) and summed precision at each hit (``total``) per list with any hits."""
    return f"""(
    SELECT {group_keys}, count(*) AS hits, sum(so_far / rank) AS total
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {group_keys} ORDER BY rank) AS so_far
        FROM {recs} SEMI JOIN {ground_truth} USING ({join_keys})
    )
    GROUP BY {group_keys}
)"""


def candidate_lists_cte(n: int) -> str:
    """Build the ``lists`` CTE: the top ``n`` deduplicated candidates per model and user."""
    return f"""
lists AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY score DESC, item_id) AS rank
    FROM (SELECT DISTINCT * FROM candidates) QUALIFY rank <= {n}
)
"""


def top_ten_sql(scores: str) -> str:
    """Build a query that ranks each user's top ten items, comparing scores to nine decimal places."""
    return f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank,
       item_id, score
FROM {scores} QUALIFY rank <= 10
"""


def neighbours(source: str) -> str:
    """Build the item similarity CTEs over the last 60 days of ``source``.

    ``counts`` holds user-item counts, ``cosines`` the cosine similarities and ``neighbours`` the top ten per item.
    """
    return f"""
counts AS (
    SELECT user_id, item_id, count(*) AS n FROM {source}
    WHERE last_watch_dt >= (SELECT max(last_watch_dt) FROM {source}) - 60 GROUP BY ALL
),
weights AS (
    SELECT user_id, item_id, sqrt(n) * (ln(n_items) - ln(1 + count(*) OVER (PARTITION BY user_id))) AS w
    FROM counts, (SELECT count(DISTINCT item_id) AS n_items FROM counts)
),
units AS (SELECT user_id, item_id, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS u FROM weights WHERE w <> 0),
cosines AS (
    SELECT a.item_id, b.item_id AS neighbour_id, sum(a.u * b.u) AS similarity
    FROM units a JOIN units b USING (user_id) GROUP BY ALL HAVING similarity > 0
),
neighbours AS (
    SELECT item_id, row_number() OVER (
        PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank, neighbour_id, similarity
    FROM cosines QUALIFY rank <= 10
)
"""


def neighbour_lists_sql(source: str, users: str) -> str:
    """Build a query recommending the ten unseen items most similar to each user's recent history in ``source``."""
    return f"""
WITH {neighbours(source)},
scores AS (
    SELECT user_id, neighbour_id AS item_id, sum(n * similarity) AS score
    FROM counts SEMI JOIN {users} USING (user_id) JOIN neighbours USING (item_id) GROUP BY user_id, neighbour_id
)
{top_ten_sql("scores ANTI JOIN counts USING (user_id, item_id)")}
"""
