"""State machine for valid conversation role order, and the Viterbi steps that find a minimum-cost repair.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are identified
by their first letter, as are edits: Keep, Rerole (change the role), Delete and Insert.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
VALID_ROLE_PAIRS = ("su", "ua", "au")
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Indexed by state: the expected role, the state that role leads to, and the edits needed to end the conversation.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
CLOSING_EDITS = ("", "II", "I", "")

_BACKPOINTER_BITS = 3


class Transition(NamedTuple):
    """A transition that consumes one row or a whole section: its ``edits``, target ``state`` and ``cost``."""

    edits: str
    state: int
    cost: int


# The outgoing transitions of each state, sorted lexicographically by their edits.
TransitionTable = tuple[tuple[Transition, ...], ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and nothing less than nothing"
            )

    def of(self, edit: str, fault: str = "") -> int:
        """Return the cost of applying ``edit`` to a row with the given ``fault``."""
        base_cost = {"K": 0, "R": self.rerole, "D": self.delete, "I": self.insert}[edit]
        return base_cost + self.truncated * (edit in "KR" and fault == TRUNCATED)

    def moves(self, role_initial: str, fault: str) -> TransitionTable:
        """Build one row's transition table. Insertions only precede a retained row, as inserting earlier never helps."""

        def get_keep_options(state: int, prefix: str = "") -> list[tuple[str, int]]:
            next_by_role = {EXPECTED_ROLE[state][0]: NEXT_STATE[state]} | (
                {"s": AFTER_SYSTEM} if state == START else {}
            )
            return (
                [(prefix + "K", next_by_role[role_initial])]
                if role_initial in next_by_role
                else []
            )

        def get_transitions(state: int) -> tuple[Transition, ...]:
            options, next_state = [("D", state)], NEXT_STATE[state]
            if fault not in (BLANK, DUPLICATE):
                options += [
                    *get_keep_options(next_state, "I"),
                    ("IR", NEXT_STATE[next_state]),
                    *get_keep_options(state),
                    ("R", next_state),
                ]
            return tuple(
                Transition(edits, target, sum(self.of(edit, fault) for edit in edits))
                for edits, target in options
            )

        return tuple(map(get_transitions, STATES))

    def to_end(self, final_state: int | None = None) -> tuple[float, ...]:
        """Return each state's terminal cost for a conversation, or for a section that must end in ``final_state``."""
        if final_state is None:
            return tuple(self.insert * len(edits) for edits in CLOSING_EDITS)
        return tuple(0 if state == final_state else math.inf for state in STATES)

    def joined(
        self, first: TransitionTable, second: TransitionTable
    ) -> TransitionTable:
        """Compose the tables of two consecutive row ranges, keeping the cheapest transition for each pair of states.

        Edits are dropped, but their ordering is preserved. Costs are normalized to a minimum of zero. Two insertions
        and a deletion make up for any difference in state, so a transition that exceeds the cheapest from its source
        state by more than that is never optimal and is pruned. This keeps the number of distinct results small.
        """

        def compose(transitions: Sequence[Transition]) -> list[tuple[int, int]]:
            paths = [
                (tail.state, head.cost + tail.cost)
                for head in transitions
                for tail in second[head.state]
            ]
            min_costs = dict(sorted(paths, reverse=True))
            cost_limit = min(min_costs.values()) + 2 * self.insert + self.delete
            return [
                (state, cost)
                for state, cost in dict.fromkeys(paths)
                if cost == min_costs[state] <= cost_limit
            ]

        paths_by_state = list(map(compose, first))
        min_cost = min(cost for outgoing in paths_by_state for _, cost in outgoing)
        return tuple(
            tuple(Transition("", state, cost - min_cost) for state, cost in outgoing)
            for outgoing in paths_by_state
        )


IDENTITY_TRANSITIONS: TransitionTable = tuple(
    (Transition("", state, 0),) for state in STATES
)


def viterbi_step(
    transitions: TransitionTable, remaining_costs: tuple[float, ...]
) -> tuple[tuple[float, ...], int]:
    """Propagate ``remaining_costs`` back through ``transitions``; return them, minus their minimum, and a backpointer.

    The backpointer packs the cheapest transition of every state into 12 bits in total. Ties go to the first transition,
    so following the backpointers from the start gives the lexicographically smallest minimum-cost edit sequence.
    """
    best = [
        min(
            (t.cost + remaining_costs[t.state], index)
            for index, t in enumerate(outgoing)
        )
        for outgoing in transitions
    ]
    backpointer = sum(
        index << _BACKPOINTER_BITS * state for state, (_, index) in enumerate(best)
    )
    return tuple(cost - min(best)[0] for cost, _ in best), backpointer


def follow_backpointer(
    transitions: TransitionTable, backpointer: int, state: int
) -> Transition:
    """Return the transition that ``backpointer`` encodes for ``state``."""
    return transitions[state][
        (backpointer >> _BACKPOINTER_BITS * state) % 2**_BACKPOINTER_BITS
    ]
