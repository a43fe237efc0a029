"""Min-plus transfer matrices over the automaton of well-formed conversations, ``(s?(ua)+)?`` in role initials.

A *transfer table* summarises a run of consecutive rows. For each start state, it lists the minimum-cost path to
each reachable end state. Each path has an *edit script*: ``K`` keeps a row, ``D`` deletes it, ``Ru`` and ``Ra``
change its role, and ``Iu`` and ``Ia`` insert a turn. Scripts are stored as ropes, so composing two tables takes
constant time regardless of how many rows they cover.

Cost ties are broken by the lexicographically smallest script, without ever comparing ropes. An insertion is
attached to the following row, so no script of a run is a prefix of another. Keeping each state's paths in
lexicographic order therefore keeps their concatenations in lexicographic order too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache, reduce
from itertools import product
from typing import NamedTuple

from riskloom.llm.re_pair import re_pair

# Each row is encoded as two characters: its role (system, user, assistant or other) and its first fault.
ROLES = "suao"
SOUND, BLANK, DUPLICATE, TRUNCATED = FAULTS = "-BDT"

START, _BRIEFED, _ASKED, _ANSWERED = _STATES = range(4)
_TRANSITIONS = {
    (START, "s"): _BRIEFED,
    (START, "u"): _ASKED,
    (_BRIEFED, "u"): _ASKED,
    (_ASKED, "a"): _ANSWERED,
    (_ANSWERED, "u"): _ASKED,
}
_TERMINALS = {
    role + fault: symbol for symbol, (role, fault) in enumerate(product(ROLES, FAULTS))
}

Rope = str | tuple


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the additional penalty for keeping a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )


class RepairPath(NamedTuple):
    cost: int
    end: int
    script: Rope


TransferTable = list[list[RepairPath]]


def then(first: TransferTable, second: TransferTable) -> TransferTable:
    """Compose the transfer tables of two consecutive runs using the min-plus product."""
    return [
        _min_cost_paths(
            (cost + next_cost, end, (script, next_script))
            for cost, mid_state, script in paths
            for next_cost, end, next_script in second[mid_state]
        )
        for paths in first
    ]


def compute_transfer_tables(
    runs: Sequence[str], costs: EditCosts
) -> list[TransferTable]:
    """Compute the transfer table of each run of rows, with its scripts flattened to strings.

    The runs are compressed into a shared Re-Pair grammar, and each rule is evaluated once, bottom-up.
    """
    encoded_runs = [
        [_TERMINALS[run[i : i + 2]] for i in range(0, len(run), 2)] for run in runs
    ]
    grammar = re_pair(encoded_runs, len(_TERMINALS))
    transfers = [_build_row_transfer(*terminal, costs) for terminal in _TERMINALS]
    for first, second in grammar.rules:
        transfers.append(then(transfers[first], transfers[second]))
    return [
        _flatten_scripts(reduce(then, (transfers[symbol] for symbol in sequence)))
        for sequence in grammar.sequences
    ]


def find_min_cost_repair(
    transfers: Iterable[TransferTable], costs: EditCosts
) -> tuple[int, list[str]]:
    """Return the minimum repair cost of the conversation formed by these runs, and each run's edit script."""
    ((path,),) = reduce(
        then, [*transfers, _build_final_transfer(costs)], [[RepairPath(0, START, "")]]
    )
    _, *scripts, last_script, trailing_inserts = _iter_rope_leaves(path.script)
    return path.cost, [*scripts, last_script + trailing_inserts]


def _flatten_scripts(transfer: TransferTable) -> TransferTable:
    return [
        [
            RepairPath(cost, end, "".join(_iter_rope_leaves(script)))
            for cost, end, script in paths
        ]
        for paths in transfer
    ]


def _iter_rope_leaves(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            yield node
        else:
            stack += reversed(node)


def _min_cost_paths(paths: Iterable[tuple[int, int, Rope]]) -> list[RepairPath]:
    """Keep the first minimum-cost path for each end state, preserving input order."""
    best_by_end = {}
    for cost, end, script in paths:
        if end not in best_by_end or cost < best_by_end[end].cost:
            best_by_end.pop(end, None)
            best_by_end[end] = RepairPath(cost, end, script)
    return list(best_by_end.values())


def _expected_role(state: int) -> str:
    return "a" if state == _ASKED else "u"


def _insertion_paths(state: int, costs: EditCosts) -> Iterator[RepairPath]:
    """Yield the paths that insert zero, one and two turns. A third would reach the same state as the first."""
    script = ""
    for n_inserts in range(3):
        yield RepairPath(n_inserts * costs.insert, state, script)
        script += f"I{_expected_role(state)}"
        state = _TRANSITIONS[state, _expected_role(state)]


@lru_cache
def _build_row_transfer(role: str, fault: str, costs: EditCosts) -> TransferTable:
    truncation_penalty = costs.truncated * (fault == TRUNCATED)

    def iter_candidate_paths(start: int) -> Iterator[RepairPath]:
        for cost, state, script in _insertion_paths(start, costs):
            yield RepairPath(cost + costs.delete, state, f"{script}D")
            if fault in (BLANK, DUPLICATE):
                continue
            if (state, role) in _TRANSITIONS:
                yield RepairPath(
                    cost + truncation_penalty, _TRANSITIONS[state, role], f"{script}K"
                )
            new_role = _expected_role(state)
            yield RepairPath(
                cost + truncation_penalty + costs.rerole,
                _TRANSITIONS[state, new_role],
                f"{script}R{new_role}",
            )

    return [
        _min_cost_paths(
            sorted(iter_candidate_paths(start), key=lambda path: path.script)
        )
        for start in _STATES
    ]


@lru_cache
def _build_final_transfer(costs: EditCosts) -> TransferTable:
    """Build the transfer table that reaches an accepting state with the fewest insertions."""
    accepting_paths = (
        [
            path
            for path in _insertion_paths(start, costs)
            if path.end in (START, _ANSWERED)
        ]
        for start in _STATES
    )
    return [[paths[0]._replace(end=START)] for paths in accepting_paths]
