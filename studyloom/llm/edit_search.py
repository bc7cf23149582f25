"""Find the minimum-cost edits that repair a conversation's role order, by iterative-deepening A*.

A conversation is valid if it is empty, or is an optional system turn followed by pairs of user and
assistant turns. The depth-first search tries edits in the ASCII order of their one-letter codes,
raising its cost bound until it finds a path. The first path found therefore has the minimum cost,
with ties broken by the lexicographic order of the edit codes.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import accumulate
from math import inf

DELETE, INSERT, KEEP, REROLE = "DIKR"

# Fault codes for a row's text. `SOUND` means no fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

# The state is the role of the last turn. `FINISHED` is only a goal: either valid terminal state.
START, SYSTEM, USER, ASSISTANT, FINISHED = range(5)
STATES = (START, SYSTEM, USER, ASSISTANT)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

# (edit code, cost, total rows consumed after the edit, next state)
_Move = tuple[str, int, int, int]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. `KEEP` is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )


@dataclass(frozen=True)
class EditScript:
    """A sequence of edits: its total `cost`, its edit codes in `audit`, and the resulting `turns`.

    Each turn is a pair of its row index (None if inserted) and its new role (None if unchanged).
    """

    cost: int
    audit: str
    turns: tuple[tuple[int | None, str | None], ...]


@lru_cache(maxsize=1 << 12)
def cheapest_script(
    initials: str,
    faults: str,
    costs: EditCosts,
    entry: int = START,
    goal: int = FINISHED,
) -> EditScript | None:
    """Return the minimum-cost edit script from `entry` to `goal`, or None if it is unreachable.

    `initials` and `faults` hold each row's role initial and fault code. A goal other than
    `FINISHED` is for a segment followed by more rows, so nothing is inserted after its last row.
    """
    search = _cached_search(initials, faults, costs, goal)
    while (bound := search.least[0][entry]) < inf:
        if (path := search.first_path(entry, bound)) is not None:
            turns = (
                (
                    None if edit == INSERT else n_consumed - 1,
                    None if edit == KEEP else ROLES[state],
                )
                for edit, _, n_consumed, state in path
                if edit != DELETE
            )
            return EditScript(bound, "".join(move[0] for move in path), tuple(turns))
    return None


class _Search:
    """One search problem and its transposition table.

    `least[n][state]` is a lower bound on the cost of the rows from `n` on, initialized to the
    unavoidable cost of their faults. When a state fails, its bound is raised, so neither another
    path nor a later iteration revisits it with the same or a smaller budget.
    """

    def __init__(self, initials: str, faults: str, costs: EditCosts, goal: int):
        self._initials = initials
        self._faults = faults
        self._costs = costs
        self._goal = goal
        min_costs = {SOUND: 0, TRUNCATED: min(costs.delete, costs.truncated)}
        suffix_costs = accumulate(
            (min_costs.get(f, costs.delete) for f in faults[::-1]), initial=0
        )
        # Once past `START` or `SYSTEM`, no edit transitions back to it.
        dead_states = [goal < USER and state > goal for state in STATES]
        self.least = [
            [inf if is_dead else cost for is_dead in dead_states]
            for cost in suffix_costs
        ][::-1]

    def first_path(self, entry: int, bound: int) -> list[_Move] | None:
        """Return the first path, in edit order, that reaches the goal within `bound`, or None."""
        goals = (START, ASSISTANT) if self._goal == FINISHED else (self._goal,)
        lower_bounds = self.least
        stack = [(("", 0, 0, entry), bound, self._moves(0, entry))]
        while stack:
            (_, _, n_consumed, state), budget, pending_moves = stack[-1]
            if n_consumed == len(self._faults) and state in goals:
                return [move for move, _, _ in stack[1:]]
            for move in pending_moves:
                _, cost, next_row, next_state = move
                if cost + lower_bounds[next_row][next_state] <= budget:
                    stack.append(
                        (move, budget - cost, self._moves(next_row, next_state))
                    )
                    break
            else:
                estimates = (
                    cost + lower_bounds[n][target]
                    for _, cost, n, target in self._moves(n_consumed, state)
                )
                lower_bounds[n_consumed][state] = min(estimates, default=inf)
                stack.pop()
        return None

    def _moves(self, n_consumed: int, state: int) -> Iterator[_Move]:
        costs = self._costs
        expected_role = ASSISTANT if state == USER else USER
        if n_consumed == len(self._faults):
            if self._goal == FINISHED:
                yield INSERT, costs.insert, n_consumed, expected_role
            return
        yield DELETE, costs.delete, n_consumed + 1, state
        yield INSERT, costs.insert, n_consumed, expected_role
        if (fault := self._faults[n_consumed]) in (SOUND, TRUNCATED):
            penalty = costs.truncated if fault == TRUNCATED else 0
            for role in (SYSTEM, expected_role) if state == START else (expected_role,):
                if self._initials[n_consumed] == ROLES[role][0]:
                    yield KEEP, penalty, n_consumed + 1, role
            yield REROLE, costs.rerole + penalty, n_consumed + 1, expected_role


# Lower bounds do not depend on the entry state, so searches for the same goal share one table.
_cached_search = lru_cache(maxsize=len(STATES))(_Search)
