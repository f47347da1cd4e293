"""Find the minimum-cost edits that give a run of turns a valid role order, using iterative-deepening A* (Korf, 1985).

A valid conversation is either empty, or an optional system turn followed by one or more user/assistant pairs.
A run of turns is encoded as two strings with one character per turn: its role's initial and its fault code.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, product
from typing import NamedTuple

# Conversation states: at the start, or after a system, user or assistant turn respectively.
STATES = START, INSTRUCTED, ASKED, ANSWERED = range(4)

# Maps each state to the expected next role and the resulting state.
EXPECTED_TRANSITIONS = {
    START: ("user", ASKED),
    INSTRUCTED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}

# A route is a run's (entry state, exit state) pair. The last run must leave the conversation complete,
# which is encoded as the exit state START.
ROUTES = tuple(product(STATES, STATES))
FULL_CONVERSATION_ROUTE = ROUTES.index((START, START))

BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
SOUND = "."
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a turn is free; ``truncated`` is a penalty for not deleting a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Repair(NamedTuple):
    cost: int
    audit: str


def next_state(state: int, role_initial: str) -> int | None:
    """Return the state after a turn with this role initial, or ``None`` if the transition is invalid."""
    expected_role, target_state = EXPECTED_TRANSITIONS[state]
    if role_initial == expected_role[0]:
        return target_state
    return INSTRUCTED if (state, role_initial) == (START, "s") else None


class EditSearch:
    """IDA* search over one run. ``goal`` is the state after its last turn, or ``None`` for a complete conversation."""

    def __init__(self, initials: str, faults: str, goal: int | None, costs: EditCosts):
        self.initials = initials
        self.faults = faults
        self.goal = goal
        self.costs = costs
        min_cost_by_fault = {SOUND: 0, TRUNCATED: min(costs.delete, costs.truncated)}
        reversed_costs = (
            min_cost_by_fault.get(fault, costs.delete) for fault in reversed(faults)
        )
        self.heuristic = list(accumulate(reversed_costs, initial=0))[::-1]
        # Transposition table: maps each failed (position, state) to the minimum budget worth retrying with.
        self.failed: dict[tuple[int, int], float] = {}

    def cheapest(self, state: int) -> Repair | None:
        """Return the minimum-cost repair from ``state``, breaking ties in ASCII order, or ``None`` if there is none."""
        while (bound := self._at_least(0, state)) < math.inf:
            if (edit_script := self._descend(0, state, bound)) is not None:
                return Repair(bound, edit_script)
        return None

    def _at_least(self, position: int, state: int) -> float:
        if self.goal not in (None, state) and (
            position == len(self.faults) or self.goal < min(state, ASKED)
        ):
            return math.inf
        return self.failed.get((position, state), self.heuristic[position])

    def _descend(self, position: int, state: int, budget: float) -> str | None:
        if position == len(self.faults) and state in (
            (START, ANSWERED) if self.goal is None else (self.goal,)
        ):
            return ""
        next_bound = math.inf
        for op, cost, *successor in self._edits(position, state):
            within_budget = cost + self._at_least(*successor) <= budget
            if (
                within_budget
                and (suffix := self._descend(*successor, budget - cost)) is not None
            ):
                return op + suffix
            next_bound = min(next_bound, cost + self._at_least(*successor))
        self.failed[position, state] = next_bound
        return None

    def _edits(self, position: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Yield the valid next edits in ASCII order, as (operation, cost, next position, next state)."""
        fault = self.faults[position : position + 1]
        expected_state = EXPECTED_TRANSITIONS[state][1]
        if fault:
            yield DELETE, self.costs.delete, position + 1, state
        yield INSERT, self.costs.insert, position, expected_state
        if fault in (SOUND, TRUNCATED):
            penalty = self.costs.truncated * (fault == TRUNCATED)
            state_if_kept = next_state(state, self.initials[position])
            if state_if_kept is not None:
                yield KEEP, penalty, position + 1, state_if_kept
            if state_if_kept != expected_state:
                yield REROLE, penalty + self.costs.rerole, position + 1, expected_state


def find_repairs_by_route(
    initials: str, faults: str, is_last: bool, costs: EditCosts
) -> list[Repair | None]:
    """Return a run's minimum-cost repair for each route in ``ROUTES``."""
    goals = {START: None} if is_last else dict(zip(STATES, STATES))
    searches = {
        state: EditSearch(initials, faults, goal, costs)
        for state, goal in goals.items()
    }
    return [
        searches[exit_state].cheapest(entry_state) if exit_state in searches else None
        for entry_state, exit_state in ROUTES
    ]


def ranked(options: Sequence[tuple | None]) -> list[tuple[int, int] | None]:
    """Replace the sort key in each (cost, sort key) option with its rank among the options."""
    sort_keys = sorted(option[1] for option in options if option)
    return [option and (option[0], sort_keys.index(option[1])) for option in options]


def chain_routes(
    runs: Sequence[Sequence[tuple[int, int] | None]],
) -> list[tuple[int, tuple, tuple] | None]:
    """For each route through consecutive runs, return its minimum cost and the rank and route chosen in each run.

    No edit script of a run is a prefix of another, so concatenated scripts sort in the same order as their ranks.
    """
    best = {(state, state): (0, (), ()) for state in STATES}
    for options in runs:
        next_best: dict[tuple[int, int], tuple] = {}
        for ((entry_state, mid_state), (cost, ranks, routes)), exit_state in product(
            best.items(), STATES
        ):
            route = ROUTES.index((mid_state, exit_state))
            if options[route]:
                candidate = (
                    cost + options[route][0],
                    (*ranks, options[route][1]),
                    (*routes, route),
                )
                next_best[entry_state, exit_state] = min(
                    candidate, next_best.get((entry_state, exit_state), candidate)
                )
        best = next_best
    return [best.get(route) for route in ROUTES]


def iter_repaired_turns(
    initials: str, edit_script: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's original position (``None`` if inserted) and new role (``None`` if unchanged)."""
    position = 0
    for op in edit_script:
        if op == KEEP:
            yield position, None
            state = next_state(state, initials[position])
        elif op != DELETE:
            role, state = EXPECTED_TRANSITIONS[state]
            yield position if op == REROLE else None, role
        position += op != INSERT
