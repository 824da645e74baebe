"""Find the minimum-cost edits that make roles alternate, using iterative-deepening A* (Korf, 1985).

A valid conversation is either empty or an optional system message followed by user/assistant pairs.
The search operates on an outline with one character per row: the role's initial (`s`, `u` or `a`, or
`x` for any other role), uppercased if the text is truncated, or `-` for a row that must be deleted.
A search state consists of the number of rows processed and the initial of the last output role.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

OTHER_ROLE, UNUSABLE = "x", "-"

# Sentinel states for the start (no role output yet) and the end of a valid conversation.
START, END = "^", "$"

_ALLOWED_NEXT_ROLES = {START: "su", "s": "u", "u": "a", "a": "u"}
_ALLOWED_END_ROLES = (START, "a")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free, but `truncated` is added for retaining a truncated row."""

    delete: int = 2
    insert: int = 5
    rerole: int = 1
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Edit(NamedTuple):
    """An edit's code (the initial of Delete, Insert, Keep or Rerole), cost and resulting search state."""

    initial: str
    cost: int
    rows_done: int
    role: str


class Transition(NamedTuple):
    """The cost of repairing a range of rows, given the last role before (`entry`) and after it (`exit`)."""

    entry: str
    exit: str
    cost: int


@lru_cache(maxsize=4096)
def cheapest_edits(
    outline: str, costs: EditCosts, entry: str = START, exit: str = END
) -> tuple[Edit, ...]:
    """Return the minimum-cost edits from `entry` to `exit`, breaking ties lexicographically by edit code.

    Edits are explored depth-first in code order, under a cost bound that increases only after a failed
    iteration, so the first path to reach a goal is the answer. Failed states are memoized with a lower
    bound on their remaining cost and revisited only if the remaining budget covers that bound.
    """
    if not _can_transition(outline, entry, exit):
        raise ValueError(f"no edits lead from {entry} to {exit}")
    heuristic = [
        *accumulate((_min_row_cost(row, costs) for row in reversed(outline)), initial=0)
    ][::-1]
    goals = {
        (len(outline), role) for role in (_ALLOWED_END_ROLES if exit == END else [exit])
    }
    lower_bounds: dict[tuple[int, str], float] = {}

    def get_successors(previous: Edit) -> Iterator[Edit]:
        return _generate_valid_edits(
            outline, previous.rows_done, previous.role, costs, may_append=exit == END
        )

    def estimate_cost(edit: Edit) -> float:
        return edit.cost + lower_bounds.get(
            (edit.rows_done, edit.role), heuristic[edit.rows_done]
        )

    start = Edit("", 0, 0, entry)
    while True:
        path = [(start, estimate_cost(start), get_successors(start))]
        while path:
            last, budget, successors = path[-1]
            if (last.rows_done, last.role) in goals:
                return tuple(edit for edit, _, _ in path[1:])
            if edit := next(
                (edit for edit in successors if estimate_cost(edit) <= budget), None
            ):
                path.append((edit, budget - edit.cost, get_successors(edit)))
            else:
                lower_bounds[last.rows_done, last.role] = min(
                    map(estimate_cost, get_successors(last)), default=math.inf
                )
                path.pop()


def find_transitions(
    outline: str, costs: EditCosts, is_first: bool, is_last: bool
) -> list[Transition]:
    """Return all feasible transitions for one part of a long conversation, sorted by their edit codes."""
    role_pairs = [
        (entry, exit)
        for entry in ([START] if is_first else _ALLOWED_NEXT_ROLES)
        for exit in ([END] if is_last else _ALLOWED_NEXT_ROLES)
        if _can_transition(outline, entry, exit)
    ]
    edits_by_pair = {pair: cheapest_edits(outline, costs, *pair) for pair in role_pairs}
    role_pairs.sort(key=lambda pair: [edit.initial for edit in edits_by_pair[pair]])
    return [
        Transition(*pair, sum(edit.cost for edit in edits_by_pair[pair]))
        for pair in role_pairs
    ]


def chain_transitions(
    parts: Sequence[Sequence[Transition]], entry: str = START, exit: str = END
) -> list[Transition]:
    """Select one `find_transitions` result per part so the chain matches a single search over all parts."""
    return _trace_cheapest_path(parts, _remaining_costs(parts, exit), entry)


def merge_transitions(parts: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Merge consecutive parts' transitions into those of a single part, preserving the tie-break order."""
    merged = []
    for exit in {transition.exit for transition in parts[-1]}:
        remaining = _remaining_costs(parts, exit)
        for entry, cost in remaining[0].items():
            sort_key = [
                part.index(step)
                for part, step in zip(
                    parts, _trace_cheapest_path(parts, remaining, entry)
                )
            ]
            merged.append((sort_key, Transition(entry, exit, cost)))
    return [transition for _, transition in sorted(merged)]


def _remaining_costs(
    parts: Sequence[Sequence[Transition]], exit: str
) -> list[dict[str, int]]:
    """Return the minimum cost to `exit` per role that can reach it, before each part and after the last."""
    remaining = [{exit: 0}]
    for part in reversed(parts):
        next_costs, min_costs = remaining[-1], {}
        for step in part:
            if step.exit in next_costs:
                min_costs[step.entry] = min(
                    min_costs.get(step.entry, math.inf),
                    step.cost + next_costs[step.exit],
                )
        remaining.append(min_costs)
    return remaining[::-1]


def _trace_cheapest_path(
    parts: Sequence[Sequence[Transition]],
    remaining: Sequence[dict[str, int]],
    role: str,
) -> list[Transition]:
    """Trace the minimum-cost path through the parts, choosing the first transition on ties."""
    path = []
    for part, next_costs in zip(parts, remaining[1:]):
        candidates = (
            step for step in part if step.entry == role and step.exit in next_costs
        )
        path.append(min(candidates, key=lambda step: step.cost + next_costs[step.exit]))
        role = path[-1].exit
    return path


def _generate_valid_edits(
    outline: str, rows_done: int, role: str, costs: EditCosts, may_append: bool
) -> Iterator[Edit]:
    """Yield the edits that keep the role sequence valid, in edit code order."""
    expected_role = "a" if role == "u" else "u"
    row = outline[rows_done : rows_done + 1]
    if row:
        yield Edit("D", costs.delete, rows_done + 1, role)
    # An insertion at the boundary between two parts belongs to the second part.
    if row or may_append:
        yield Edit("I", costs.insert, rows_done, expected_role)
    if row and row != UNUSABLE:
        truncation_penalty = costs.truncated * row.isupper()
        if row.lower() in _ALLOWED_NEXT_ROLES[role]:
            yield Edit("K", truncation_penalty, rows_done + 1, row.lower())
        if row.lower() != expected_role:
            yield Edit(
                "R", costs.rerole + truncation_penalty, rows_done + 1, expected_role
            )


def _min_row_cost(row: str, costs: EditCosts) -> int:
    return (
        costs.delete
        if row == UNUSABLE
        else min(costs.delete, costs.truncated * row.isupper())
    )


def _can_transition(outline: str, entry: str, exit: str) -> bool:
    """Check whether `exit` is reachable. Edits can create user and assistant messages, but not system ones."""
    return exit in (entry, "u", "a", END) or (
        entry == START and exit in outline.lower()
    )
