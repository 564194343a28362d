"""Repair conversation structure with minimum-cost edits, using streaming Viterbi passes over sorted turns.

Turns are shuffled once, by conversation. The backward pass streams them in reverse order through a dynamic program
whose state (four costs) carries across Arrow batches. Each turn is emitted with a two-byte backpointer, so Spark's
sorter can spill the backpointers of a very large conversation. The forward pass follows them to recover the edits.

A conversation too long for one task is split into sections. Each section is first reduced to its state-to-state
transition costs, which determine the states at the section boundaries, and then goes through the same two passes.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import batched, chain, groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.llm.corpus import has_word
from reelrank.llm.turn_grammar import (
    NEXT_STATE,
    BLANK,
    CLOSING_EDITS,
    EXPECTED_ROLE,
    DUPLICATE,
    FAULTS,
    VALID_ROLE_PAIRS,
    IDENTITY_TRANSITIONS,
    START,
    TRUNCATED,
    EditCosts,
    Transition,
    follow_backpointer,
    viterbi_step,
)
from reelrank.operators.joins import salted_join
from reelrank.operators.ranking import union_all
from reelrank.operators.running import add_preceding_sums
from reelrank.sources.scratch import ScratchSpace, materialize

TURNS_PER_SECTION = 1_000_000

_SECTION_KEYS = ("conv", "section")
_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_ROWS_PER_FRAME = 1000
# Sentinel ``last_state`` for the final section of a conversation.
_UNRESOLVED_STATE = -1

_TURN_SCHEMA = "turn string, role string, text string, initial string, fault string"
_SECTION_STATES_SCHEMA = "conv string, section bigint, first_state int, last_state int"
_BACKPOINTER_SCHEMA = (
    f"{_SECTION_STATES_SCHEMA}, {_TURN_SCHEMA}, from_end bigint, pointer smallint"
)
_EDITS_SCHEMA = f"conv string, section bigint, step bigint, position bigint, {_TURN_SCHEMA}, edit string, cost bigint"
_REPORT_SCHEMA = (
    "conv string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def _encode_as_string(col_name: str) -> Column:
    """Encode a column as a non-null string, since pandas would convert nullable integers to floats."""
    return F.coalesce(F.concat(F.lit("="), F.col(col_name).cast("string")), F.lit(""))


def _decode_from_string(encoded_col: str, turns: DataFrame, col_name: str) -> Column:
    return (
        F.when(F.col(encoded_col) != "", F.substr(F.col(encoded_col), F.lit(2)))
        .cast(turns.schema[col_name].dataType)
        .alias(col_name)
    )


def _map_sorted_groups(
    df: DataFrame,
    keys: Iterable[str],
    func: Callable[[Iterator], Iterable],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as a lazy iterator of ``(key, rows)`` groups, which may span Arrow batches."""
    columns = StructType.fromDDL(schema).names

    def process_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = groupby(
            chain.from_iterable(frame.itertuples(index=False) for frame in frames),
            attrgetter(*keys),
        )
        return (
            pd.DataFrame(batch, columns=columns)
            for batch in batched(func(groups), _ROWS_PER_FRAME)
        )

    return df.mapInPandas(process_partition, schema)


def _with_faults(df: DataFrame, seen_in_earlier_section: Column) -> DataFrame:
    """Add ``fault``, the role's ``initial``, and ``copy``, the row's number among its duplicates in the section."""
    text = F.coalesce("text", F.lit(""))
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~has_word(text), BLANK)
        .when(seen_in_earlier_section | (F.col("copy") > 1), DUPLICATE)
        .when(~text.rlike(_SENTENCE_END_PATTERN), TRUNCATED)
        .otherwise("")
    )
    numbered_df = df.withColumn(
        "copy",
        _long_row_number(
            Window.partitionBy(*_SECTION_KEYS, "role", "text").orderBy("turn")
        ),
    )
    return numbered_df.withColumns(
        {
            "fault": fault,
            "initial": F.when(initial.isin(*"sua"), initial).otherwise("?"),
        }
    )


def _long_row_number(window: WindowSpec) -> Column:
    """Return a 64-bit row number over ``window``."""
    return F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _sort_sections_descending(df: DataFrame) -> DataFrame:
    """Sort each section's rows in reverse order and number them as ``from_end``. Shuffles only if necessary."""
    sort_cols = [F.desc(name) for name in ("turn", "role", "text", "copy")]
    numbered_df = df.withColumn(
        "from_end",
        _long_row_number(Window.partitionBy(*_SECTION_KEYS).orderBy(*sort_cols)),
    )
    return numbered_df.sortWithinPartitions(*_SECTION_KEYS, *sort_cols)


def with_sections(df: DataFrame, section_size: int) -> DataFrame:
    """Add ``section``: the number of rows in the ``conv`` with an earlier ``turn``, floor-divided by ``section_size``.

    Rows are counted over range partitions, so sections stay balanced even when turn numbers are unevenly spaced.
    """
    turn_key = _encode_as_string("turn").alias("place")
    turn_counts = df.groupBy("conv", "turn").count().repartitionByRange("conv", "turn")
    with ScratchSpace(df.sparkSession) as scratch:
        partitioned_counts = scratch.store(
            turn_counts.withColumn("range", F.spark_partition_id())
        )
        running_counts = add_preceding_sums(
            partitioned_counts, ["conv"], "range", ["turn"], {"before": F.col("count")}
        )
        sections = materialize(
            running_counts.select(
                "conv",
                turn_key,
                F.floor(F.col("before") / section_size).alias("section"),
            )
        )
    return salted_join(
        df.select("*", turn_key), sections, ["conv", "place"], "inner"
    ).drop("place")


def _summarize_conversations(conversations: Iterator) -> Iterator[tuple]:
    for conv, edits in conversations:
        counts, audit, digest = Counter(), bytearray(), hashlib.sha256()
        prev_turn = prev_initial = separator = ""
        for row in edits:
            counts["cost"] += row.cost
            counts[row.fault] += 1
            audit += row.edit.encode()
            if row.edit != "D":
                digest.update(f"{separator}{row.role}:{row.text}".encode())
                separator = "\n"
            if row.edit != "I":
                counts["illegal"] += (
                    bool(prev_initial)
                    and prev_initial + row.initial not in VALID_ROLE_PAIRS
                )
                counts["gaps"] += (
                    max(int(row.turn) - int(prev_turn) - 1, 0) if prev_turn else 0
                )
                prev_turn, prev_initial = row.turn, row.initial
        totals = (
            min(counts[name], 2**63 - 1)
            for name in ("gaps", *FAULTS, "illegal", "cost")
        )
        yield conv, *totals, audit.decode(), digest.hexdigest()


@dataclass(frozen=True)
class ConversationRepair:
    """Repairs a table of ``conv_id``, ``turn``, ``role`` and ``text`` to follow the role order in ``turn_grammar``.

    A row's fault is the first match among ``blank``, ``duplicate`` (the same role and text appeared earlier in the
    conversation) and ``truncated`` (it doesn't end in one of ``.!?``). Blank and duplicate rows are always deleted.
    Other rows may be kept, relabelled with the expected role or deleted, and empty turns may be inserted. The repair
    with the lowest total under ``costs`` is chosen, with ties broken by the lexicographic order of the edits.

    Rows are ordered by ``turn`` (nulls first), then role, then text, so an identical row follows its original and is
    flagged as a duplicate. A null text is blank, a null role never matches the expected role, and rows with a null
    ``conv_id`` form one conversation. Texts of any length are read in full. Extra columns are ignored, and empty input
    produces empty output.

    A conversation with more than ``section_turns`` rows is split into sections of that size, which does not affect the
    result. Rows with the same turn stay in one section and are streamed in bounded memory, however many there are.
    """

    costs: EditCosts = EditCosts()
    section_turns: int = TURNS_PER_SECTION

    def repair(self, turns: DataFrame) -> DataFrame:
        """Return the repaired conversations with the same four columns and turns renumbered from 0."""
        unsplit_df, *split_dfs = (
            edits.where(F.col("edit") != "D") for edits in self._edits(turns)
        )
        # Positions restart in each section, so recompute them across the whole conversation.
        materialized_dfs = (materialize(df.drop("position")) for df in split_dfs)
        renumbered_dfs = (
            add_preceding_sums(
                df, ["conv"], "section", ["step"], {"position": F.lit(1)}
            )
            for df in materialized_dfs
        )
        repaired_df = union_all([unsplit_df, *renumbered_dfs])
        return repaired_df.select(
            _decode_from_string("conv", turns, "conv_id"),
            F.col("position").alias("turn"),
            "role",
            "text",
        )

    def report(self, turns: DataFrame) -> DataFrame:
        """Return one row per ``conv_id`` summarizing the faults found and the edits applied.

        ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count faults; and ``illegal``
        counts invalid role transitions between adjacent rows. ``audit`` has one letter per edit, ``cost`` is the total
        edit cost, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. The digest must be
        computed sequentially, so all sections of a long conversation stream through a single task.
        """
        unsplit_df, *split_dfs = self._edits(turns)
        sorted_dfs = [
            unsplit_df,
            *(
                edits.repartition("conv").sortWithinPartitions(*_SECTION_KEYS, "step")
                for edits in split_dfs
            ),
        ]
        report_df = union_all(
            _map_sorted_groups(
                edits, ["conv"], _summarize_conversations, _REPORT_SCHEMA
            )
            for edits in sorted_dfs
        )
        return report_df.select(
            _decode_from_string("conv", turns, "conv_id"), *report_df.columns[1:]
        )

    def _edits(self, turns: DataFrame) -> list[DataFrame]:
        """Return the edits for unsplit conversations, then for split ones if any, sorted within each section."""
        df = turns.select(
            _encode_as_string("conv_id").alias("conv"),
            F.col("turn").cast("bigint"),
            "role",
            "text",
        )
        section_defaults = {
            "section": 0,
            "first_state": START,
            "last_state": _UNRESOLVED_STATE,
        }
        oversized_convs, split_dfs = (
            materialize(
                df.groupBy("conv").count().where(F.col("count") > self.section_turns)
            ),
            [],
        )
        if not oversized_convs.isEmpty():
            sections = with_sections(
                salted_join(df, oversized_convs, ["conv"], "semi"), self.section_turns
            )
            df, split_dfs = salted_join(df, oversized_convs, ["conv"], "anti"), [
                self._with_states(sections)
            ]
        unsplit_df = df.withColumns(
            {name: F.lit(value) for name, value in section_defaults.items()}
        )
        flagged_df = _with_faults(unsplit_df.repartition("conv"), F.lit(False))
        return [self._edit(part_df) for part_df in (flagged_df, *split_dfs)]

    def _with_states(self, sections: DataFrame) -> DataFrame:
        """Apply ``_with_faults`` to split conversations and add each section's ``first_state`` and ``last_state``."""
        join_keys = [*_SECTION_KEYS, "digest"]
        with ScratchSpace(sections.sparkSession) as scratch:
            hashed_df = scratch.store(
                sections.withColumn(
                    "digest", F.sha2(F.to_json(F.struct("role", "text")), 256)
                )
            )
            first_occurrences = hashed_df.groupBy("conv", "digest").agg(
                F.min("section").alias("section"), F.lit(True).alias("is_new")
            )
            flagged_df = materialize(
                _with_faults(
                    hashed_df.join(first_occurrences, join_keys, "left"),
                    F.col("is_new").isNull(),
                )
            )
        reversed_turns = _sort_sections_descending(flagged_df).select(
            *_SECTION_KEYS, "initial", "fault", "from_end"
        )
        transitions = _map_sorted_groups(
            reversed_turns,
            _SECTION_KEYS,
            self._reduce,
            "conv string, section bigint, moves string",
        )
        sorted_transitions = transitions.repartition("conv").sortWithinPartitions(
            "conv", F.desc("section")
        )
        boundary_states = _map_sorted_groups(
            sorted_transitions, ["conv"], self._settle, _SECTION_STATES_SCHEMA
        )
        return flagged_df.join(materialize(boundary_states), list(_SECTION_KEYS))

    def _reduce(self, sections: Iterator) -> Iterator[tuple]:
        """Compose the rows of each section, read in reverse order, into a single transition table."""
        prepend = cache(
            lambda initial, fault, acc: self.costs.joined(
                self.costs.moves(initial, fault), acc
            )
        )
        for key, rows in sections:
            transitions = IDENTITY_TRANSITIONS
            for row in rows:
                transitions = prepend(row.initial, row.fault, transitions)
            yield *key, json.dumps(transitions)

    def _settle(self, conversations: Iterator) -> Iterator[tuple]:
        """Resolve section boundary states by running both Viterbi passes over each conversation's sections."""
        for conv, sections in conversations:
            costs_to_go = self.costs.to_end()
            stack = []
            state = START
            for row in sections:
                transitions = [
                    [Transition(*fields) for fields in outgoing]
                    for outgoing in json.loads(row.moves)
                ]
                costs_to_go, backpointer = viterbi_step(transitions, costs_to_go)
                stack.append((row.section, transitions, backpointer))
            while stack:
                section, transitions, backpointer = stack.pop()
                first_state = state
                state = follow_backpointer(transitions, backpointer, state).state
                yield conv, section, first_state, state if stack else _UNRESOLVED_STATE

    def _edit(self, df: DataFrame) -> DataFrame:
        keys = [*_SECTION_KEYS, "first_state", "last_state"]
        turn = F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("turn")
        reversed_turns = _sort_sections_descending(df).select(
            *keys, turn, "role", "text", "initial", "fault", "from_end"
        )
        backpointers = _map_sorted_groups(
            reversed_turns, keys, self._point, _BACKPOINTER_SCHEMA
        )
        return _map_sorted_groups(
            backpointers.sortWithinPartitions(*_SECTION_KEYS, F.desc("from_end")),
            keys,
            self._follow,
            _EDITS_SCHEMA,
        )

    def _point(self, sections: Iterator) -> Iterator[tuple]:
        """Run the backward pass. Costs are relative to the minimum, so few distinct vectors occur and steps cache well."""
        cached_step = cache(
            lambda initial, fault, costs_to_go: viterbi_step(
                self.costs.moves(initial, fault), costs_to_go
            )
        )
        for (*_, last_state), rows in sections:
            costs_to_go = self.costs.to_end(
                None if last_state == _UNRESOLVED_STATE else last_state
            )
            for row in rows:
                costs_to_go, backpointer = cached_step(
                    row.initial, row.fault, costs_to_go
                )
                yield *row, backpointer

    def _follow(self, sections: Iterator) -> Iterator[tuple]:
        """Run the forward pass, yielding one row per edit with its ``position`` among the section's retained turns."""
        get_transitions = cache(self.costs.moves)
        get_cost = cache(self.costs.of)

        def expand_edits(edits: str, state: int, row: tuple | None) -> Iterator[tuple]:
            for edit in edits:
                if edit == "I":
                    yield "", EXPECTED_ROLE[state], "", "", "", edit, get_cost(edit)
                    state = NEXT_STATE[state]
                else:
                    role = EXPECTED_ROLE[state] if edit == "R" else row.role
                    yield row.turn, role, row.text, row.initial, row.fault, edit, get_cost(
                        edit, row.fault
                    )

        def iter_section_edits(
            rows: Iterator, state: int, last_state: int
        ) -> Iterator[tuple]:
            for row in rows:
                transition = follow_backpointer(
                    get_transitions(row.initial, row.fault), row.pointer, state
                )
                yield from expand_edits(transition.edits, state, row)
                state = transition.state
            if last_state == _UNRESOLVED_STATE:
                yield from expand_edits(CLOSING_EDITS[state], state, None)

        for (*section_key, first_state, last_state), rows in sections:
            position = 0
            for step, (*turn_fields, edit, cost) in enumerate(
                iter_section_edits(rows, first_state, last_state)
            ):
                yield *section_key, step, position, *turn_fields, edit, cost
                position += edit != "D"
