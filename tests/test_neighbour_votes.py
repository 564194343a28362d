"""Test that neighbour votes are aggregated within the partition that holds each user's interactions."""

import re

import pytest

from reelrank.models import neighbours
from reelrank.sources.literal import create_local_table
from tests.tables import collect_sorted_rows


@pytest.mark.parametrize("broadcast_votes", [100, 0])
def test_vote_rows_are_not_shuffled(spark, monkeypatch, capsys, broadcast_votes):
    monkeypatch.setattr(
        neighbours, "MAX_BROADCAST_VOTES", broadcast_votes, raising=False
    )
    similarities = [
        (1, 1, 1.0),
        (1, 2, 0.5),
        (1, 3, 0.25),
        (1, 4, 0.75),
        (2, 3, 0.5),
        (2, 5, 0.125),
    ]
    watch_counts = [(7, 1, 2), (7, 2, 1), (7, 4, 1), (8, 2, 1), (9, 1, 1)]
    model = neighbours.NeighbourModel(
        create_local_table(
            spark,
            similarities,
            "item_id bigint, neighbour_id bigint, similarity double",
        ),
        create_local_table(
            spark, watch_counts, "user_id bigint, item_id bigint, n_rows bigint"
        ),
    )
    ranked_df = model.recommend(
        create_local_table(spark, [(6,), (7,), (8,)], "user_id bigint"), 3
    )
    ranked_df.explain()
    assert not re.search(
        r"hashpartitioning\(user_id#\d+L, \w+#", capsys.readouterr().out
    )
    assert collect_sorted_rows(ranked_df) == [
        (7, 1, 3, 1.0),
        (7, 2, 5, 0.125),
        (8, 1, 3, 0.5),
        (8, 2, 5, 0.125),
    ]
