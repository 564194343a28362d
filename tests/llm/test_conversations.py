"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from reelrank.llm.conversations import ConversationRepair, with_sections
from reelrank.llm.turn_grammar import (
    CLOSING_EDITS,
    START,
    EditCosts,
    follow_backpointer,
    viterbi_step,
)
from reelrank.sources.literal import create_local_table
from reelrank.sources.scratch import materialize
from tests.llm.documents import sort_rows, generate_text

WHITESPACE = " \t\n\v\f\r"
EDGE_CASE_TURNS = [
    (None, 2**63 - 1, "assistant", "Nobody's."),
    (None, 2**63 - 4, "user", "Whose?\n"),
    (-(2**63), None, None, None),
    (2**63 - 1, None, "system", "Only this."),
    (901, 0, "user", generate_text(1, 30_000) + "!"),
    (901, 0, "user", generate_text(1, 30_000) + "!"),
    (901, 1, "agent", "Ünï 😀 \x00. "),
    (902, -3, "", "." * 50_000 + " " * 50_000 + "x"),
    (902, None, "User", WHITESPACE),
    (902, 5, None, "\xa0"),
]


def create_turns_df(spark, rows):
    """Create a materialized DataFrame of turns.

    The optimizer eagerly evaluates expressions over a local relation, which would produce a different query plan.
    """
    df = materialize(
        create_local_table(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )
    return df.withColumns(
        {name: F.lit("other") for name in ("conv", "section", "fault", "copy", "cost")}
    )


def group_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, *turn in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        conversations[conv_id].append(tuple(turn))
    return conversations


def find_min_cost_repair(roles, faults):
    """Return (cost, audit, repaired (role, row index) pairs) by exhaustive search, using a regex as the grammar."""

    @cache
    def repair_suffix(index, initials, n_inserted):
        if not re.fullmatch("s?(ua)*u?", initials):
            return None
        moves = [(2, "I", role, 0) for role in ("user", "assistant") if n_inserted < 3]
        if index < len(roles):
            moves.append((3, "D", None, 1))
        if index < len(roles) and faults[index] not in ("blank", "duplicate"):
            penalty = faults[index] == "truncated"
            moves += [
                (penalty, "K", roles[index] or "?", 1),
                *((2 + penalty, "R", new, 1) for new in ("user", "assistant")),
            ]
        candidates = (
            [(0, "", ())]
            if index == len(roles) and re.fullmatch("(s?(ua)+)?", initials)
            else []
        )
        for cost, edit, role, step in moves:
            if suffix := repair_suffix(
                index + step, initials + (role or "")[:1], 0 if step else n_inserted + 1
            ):
                turn = ((role, index if step else None),) if role else ()
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], turn + suffix[2])
                )
        return min(candidates, key=lambda candidate: candidate[:2], default=None)

    return repair_suffix(0, "", 0)


def brute_force(conv_id, turns):
    """Return the expected report row and repaired rows for one conversation."""

    def detect_fault(index):
        text = (turns[index][2] or "").strip(WHITESPACE)
        is_duplicate = turns[index][1:] in [turn[1:] for turn in turns[:index]]
        return (
            "blank"
            if not text
            else (
                "duplicate"
                if is_duplicate
                else "" if text[-1] in ".!?" else "truncated"
            )
        )

    roles = [turn[1] for turn in turns]
    faults = list(map(detect_fault, range(len(turns))))
    cost, audit, alignment = find_min_cost_repair(roles, faults)
    repaired = [
        (role, "" if index is None else turns[index][2]) for role, index in alignment
    ]
    turn_numbers = {turn[0] for turn in turns} - {None}
    report = (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            (prev or "?")[0] + (curr or "?")[0] not in ("su", "ua", "au")
            for prev, curr in pairwise(roles)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
    return report, [
        (conv_id, turn_number, *turn) for turn_number, turn in enumerate(repaired)
    ]


def test_backpointers_give_lexicographically_first_min_cost_edits_for_all_short_conversations():
    costs = EditCosts()
    turn_types = [*product("sua?", ["", "truncated"]), ("u", "blank")]
    for rows in (
        rows for length in range(4) for rows in product(turn_types, repeat=length)
    ):
        costs_to_end = costs.to_end()
        backpointers = []
        state = START
        audit = ""
        for row in reversed(rows):
            costs_to_end, backpointer = viterbi_step(costs.moves(*row), costs_to_end)
            backpointers.append(backpointer)
        for row in rows:
            edits, state, _ = follow_backpointer(
                costs.moves(*row), backpointers.pop(), state
            )
            audit += edits
        assert (
            audit + CLOSING_EDITS[state]
            == find_min_cost_repair([row[0] for row in rows], [row[1] for row in rows])[
                1
            ]
        )


@pytest.fixture(scope="module")
def random_turns():
    """Return random and edge-case turns, along with the brute-force result for each conversation."""
    rng = random.Random(0)
    roles = ["user", "assistant"] * 3 + ["system", "tool", None]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(length), *range(length)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, length in enumerate([*range(1, 13)] * 8 + [40] * 3)
        for texts in [
            [
                None,
                " ",
                *(f"{n}{end}" for n in range(length // 2) for end in ("", ".", "? ")),
            ]
        ]
        * length
    ] + EDGE_CASE_TURNS
    return rows, [
        brute_force(*conversation)
        for conversation in group_by_conversation(rows).items()
    ]


@pytest.mark.parametrize("section_turns", [1000, 3], ids=["whole", "in sections"])
def test_repairs_match_brute_force_across_arrow_batches(
    spark, random_turns, section_turns
):
    session, (rows, expected) = spark.newSession(), random_turns
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    turns_df = create_turns_df(session, rows)
    repair = ConversationRepair(section_turns=section_turns)
    assert sort_rows(repair.report(turns_df)) == sort_rows(
        report for report, _ in expected
    )
    assert sort_rows(repair.repair(turns_df)) == sort_rows(
        row for _, repaired in expected for row in repaired
    )


def test_last_turn_of_long_conversation_determines_all_earlier_edits(spark):
    turns_df = spark.range(40_001).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "if(id = 40000, 'assistant', 'user') AS role",
        "concat(id, '.') AS text",
    )
    sectioned_repair = ConversationRepair(section_turns=5000)
    (report,) = ConversationRepair().report(turns_df).collect()
    assert (report.cost, report.audit) == (40_000, "KI" + "KR" * 19_999 + "KK")
    assert sectioned_repair.report(turns_df).collect() == [report]


def test_sections_are_balanced_despite_outlier_turn_numbers(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = [None, None, -(2**63), *range(2**60, 2**60 + 996), 2**63 - 1]
    df = create_local_table(
        session,
        [(conv, turn) for turn in turns for conv in "ab"],
        "conv string, turn bigint",
    )
    expected = [
        (conv, turn, position // 100)
        for position, turn in enumerate(turns)
        for conv in "ab"
    ]
    assert sort_rows(with_sections(df, 100)) == sort_rows(expected)


def test_report_shuffles_once_and_empty_input_returns_no_rows(spark, capsys):
    turns_df = create_turns_df(spark, EDGE_CASE_TURNS)
    ConversationRepair().report(turns_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    empty_df = turns_df.limit(0)
    assert (
        ConversationRepair().report(empty_df).isEmpty()
        and ConversationRepair().repair(empty_df).isEmpty()
    )
