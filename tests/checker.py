"""Shared DuckDB assertions for query results."""

from reelrank.queries.shared_sql import (
    HOLDOUT_CTES,
    SUBSTANTIAL_WATCH_FILTER,
    hit_precisions_subquery,
    ranking,
    segment_lists_ctes,
)


class ResultChecker:
    """Loads ``result`` alongside the input tables and explodes any recommendation lists into ranked ``listed`` rows.

    Accuracy is only checked when ``has_signal`` is set. The edge-case data is random, so there is nothing to learn.
    """

    def __init__(self, connection, result, has_signal):
        self.db, self.has_signal = connection, has_signal
        self.db.register("arrived", result)
        self.define(
            result="FROM arrived",
            train=f"WITH {HOLDOUT_CTES} FROM train",
            test=f"WITH {HOLDOUT_CTES} FROM test",
            watched="SELECT DISTINCT user_id, item_id FROM interactions",
            audience="SELECT item_id, count(*) AS n FROM watched GROUP BY ALL",
            warm_targets="SELECT user_id FROM target_users SEMI JOIN interactions USING (user_id)",
        )
        if "item_ids" in result.column_names:
            self.define(
                listed="SELECT *, unnest(item_ids) AS item_id, generate_subscripts(item_ids, 1) AS rank FROM result"
            )

    def define(self, **tables):
        for name, sql in tables.items():
            self.db.execute(f"CREATE OR REPLACE TABLE {name} AS {sql}")

    def rows(self, sql):
        return self.db.execute(sql).fetchall()

    def value(self, sql):
        return self.rows(sql)[0][0]

    def count(self, sql):
        return self.value(f"SELECT count(*) FROM ({sql})")

    def assert_none(self, sql):
        assert self.rows(f"FROM ({sql}) LIMIT 3") == []

    def assert_same(self, left, right):
        self.assert_none(f"({left}) EXCEPT ALL ({right})")
        self.assert_none(f"({right}) EXCEPT ALL ({left})")

    def precisions(self, recs, users, ground_truth):
        return f"""SELECT user_id, coalesce(total / hits, 0) AS expected
                   FROM ({users}) LEFT JOIN {hit_precisions_subquery(f"({recs})", ground_truth)} USING (user_id)"""

    def mean_precision(self, recs, users, ground_truth):
        return self.value(
            f"SELECT avg(expected) FROM ({self.precisions(recs, users, ground_truth)})"
        )

    def random_lists(self, users):
        n_items = self.count("SELECT DISTINCT item_id FROM train")
        return f"""
            WITH pool AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS place FROM train GROUP BY 1)
            SELECT user_id, rank, item_id FROM pool JOIN (
                SELECT user_id, unnest(range(1, 11)) AS rank,
                       (hash(user_id, unnest(range(1, 11))) % {n_items})::BIGINT AS place
                FROM ({users})
            ) USING (place)"""

    def assert_as_long_as_possible(self, recs, users, n, source, exclude=None):
        """Assert that ``recs`` covers only ``users``, each with ``n`` distinct items from ``source``.

        Items in a user's own rows that match ``exclude`` are ineligible. If fewer than ``n`` remain, all must appear.
        """
        self.define(
            catalogue=f"SELECT DISTINCT item_id FROM {source}",
            barred=(
                f"SELECT DISTINCT user_id, item_id FROM {source} WHERE {exclude}"
                if exclude
                else "FROM watched LIMIT 0"
            ),
            room=f"""SELECT user_id, least({n}, (SELECT count(*) FROM catalogue) - count(item_id)) AS length
                     FROM (SELECT user_id FROM {users}) LEFT JOIN barred USING (user_id) GROUP BY user_id""",
        )
        expected_ranks = "SELECT user_id, unnest(range(1, length + 1)) FROM room"
        self.assert_same(f"SELECT user_id, rank FROM {recs}", expected_ranks)
        self.assert_none(
            f"SELECT user_id, item_id FROM {recs} GROUP BY ALL HAVING count(*) > 1"
        )
        self.assert_none(f"FROM {recs} ANTI JOIN catalogue USING (item_id)")
        self.assert_none(f"FROM {recs} SEMI JOIN barred USING (user_id, item_id)")

    def assert_ranked(self, users, n, source, exclude=None):
        """Assert that ``result`` has a full-length ranking per user, with finite scores in descending order."""
        self.assert_as_long_as_possible("result", users, n, source, exclude)
        self.assert_none("FROM result WHERE NOT isfinite(score)")
        self.assert_none(
            "FROM result QUALIFY rank <> row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)"
        )

    def assert_personal_and_well_known(self):
        """Assert that rankings are personalized and skew towards popular items.

        Some item pairs must appear in both orders, which filtering a single global ranking cannot produce.
        """
        ordered_pairs = """SELECT a.item_id AS x, b.item_id AS y FROM result a JOIN result b USING (user_id)
                    WHERE a.rank < b.rank"""
        assert (
            self.count(
                f"({ordered_pairs}) INTERSECT (SELECT y, x FROM ({ordered_pairs}))"
            )
            > 20
        )
        mean_popularity = self.value(
            "SELECT avg(n) FROM result JOIN audience USING (item_id)"
        )
        assert mean_popularity >= 2 * self.value("SELECT avg(n) FROM audience")

    def assert_full_lists(self, user_filter, source, exclude=None):
        recs, users = (
            f"(FROM {table} WHERE {user_filter})" for table in ("listed", "result")
        )
        self.assert_as_long_as_possible(recs, users, 10, source, exclude)

    def assert_popular_lists(self, user_filter, source, watch_filter, days=10):
        popular = ranking(source, watch_filter, days)
        expected = f"SELECT user_id, rank, item_id FROM result, {popular} WHERE {user_filter} AND rank <= 10"
        self.assert_same(
            f"SELECT user_id, rank, item_id FROM listed WHERE {user_filter}", expected
        )

    def segment_candidates(self, user_filter, source, n):
        ctes = segment_lists_ctes(
            source, SUBSTANTIAL_WATCH_FILTER, f"(FROM result WHERE {user_filter})"
        )
        return f"WITH {ctes} SELECT user_id, rank, item_id FROM segment_lists WHERE rank <= {n}"

    def assert_holdout_users(self, exclude=None):
        expected = (
            "SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM train) FROM test"
        )
        self.assert_same("SELECT user_id, warm FROM result", expected)
        self.assert_full_lists("warm", "train", exclude)

    def assert_precisions(self, ground_truth):
        expected = self.precisions(
            "FROM listed", "SELECT user_id FROM result", ground_truth
        )
        self.assert_none(
            f"FROM result JOIN ({expected}) USING (user_id) WHERE abs(ap - expected) > 1e-9"
        )

    def assert_near_popularity(self, watch_filter):
        """Assert that warm users get varied recommendations with at least half the popularity baseline's MAP."""
        warm_users = "SELECT user_id FROM result WHERE warm"
        baseline_recs = (
            f"FROM ({warm_users}), {ranking('train', watch_filter)} WHERE rank <= 10"
        )
        baseline_map = self.mean_precision(baseline_recs, warm_users, "interactions")
        assert self.value("SELECT avg(ap) FROM result WHERE warm") >= baseline_map / 2
        assert self.count("SELECT DISTINCT item_ids FROM result WHERE warm") > 50

    def assert_one_list_per_profile(self):
        self.assert_none(
            """SELECT age, sex FROM result JOIN viewers USING (user_id) WHERE warm
               GROUP BY ALL HAVING count(DISTINCT item_ids) > 1"""
        )
