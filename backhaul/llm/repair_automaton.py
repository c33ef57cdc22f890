"""Find the minimum-cost edits that make a role sequence valid, using dynamic programming over shared suffixes.

A *signature* has one symbol per turn, encoding its role and fault. Reversed signatures form an acyclic automaton with
one node per distinct suffix (after Daciuk et al., 2000). The remaining cost depends only on the node and the grammar
state, so it is computed once for all conversations that share that suffix.
"""

from collections.abc import Iterable, Iterator
from os.path import commonprefix
from typing import NamedTuple

# For each fault, the symbols for turns whose role begins with s, u, a or anything else.
ROLE_INITIALS = "suao"
SYMBOLS = {
    "sound": ROLE_INITIALS,
    "truncated": "SUAO",
    "blank": "0123",
    "duplicate": "4567",
}
# Blank and duplicate turns are deleted regardless of role, so they share one automaton symbol.
FORCED_DELETE = "x"

# States of the grammar (s?(ua)+)?, and each state's transitions keyed by role initial.
_START, _BRIEFED, _ASKED, _ANSWERED = range(4)
_TRANSITIONS = (
    {"s": _BRIEFED, "u": _ASKED},
    {"u": _ASKED},
    {"a": _ANSWERED},
    {"u": _ASKED},
)


class EditCosts(NamedTuple):
    """The cost of each edit. Keeping a turn is free, but any retained truncated turn adds the ``truncated`` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Step(NamedTuple):
    """An optimal edit path as a linked list: its remaining ``cost``, first ``edit`` and shared tail (``rest``)."""

    cost: float
    edit: str
    rest: "Step | None"


def build_terminal_node(costs: EditCosts) -> list[Step]:
    """Return the optimal step from each state when no turns remain."""
    terminal_steps = [
        Step(0 if state in (_START, _ANSWERED) else float("inf"), "", None)
        for state in range(len(_TRANSITIONS))
    ]
    return _with_inserts(terminal_steps, costs)


def node_before(symbol: str, following: list[Step], costs: EditCosts) -> list[Step]:
    """Return the optimal step from each state before a turn. Candidates have distinct first edits, which break ties."""
    steps = []
    truncation_penalty = costs.truncated * symbol.isupper()
    for state, transitions in enumerate(_TRANSITIONS):
        candidates = [("D", costs.delete, state)]
        if symbol != FORCED_DELETE:
            candidates.append(
                ("R", costs.rerole + truncation_penalty, _next_state(state))
            )
        if symbol.lower() in transitions:
            candidates.append(("K", truncation_penalty, transitions[symbol.lower()]))
        steps.append(
            min(
                Step(cost + following[target].cost, edit, following[target])
                for edit, cost, target in candidates
            )
        )
    return _with_inserts(steps, costs)


def solve_repairs(
    reversed_signatures: Iterable[str], costs: EditCosts
) -> Iterator[tuple[str, int, str]]:
    """Yield each reversed signature with its cost and edit script. With sorted input, every node is built exactly once.
    Only the current signature's nodes are held in memory."""
    nodes, previous = [build_terminal_node(costs)], ""
    for signature in reversed_signatures:
        del nodes[len(commonprefix([previous, signature])) + 1 :]
        for symbol in signature[len(nodes) - 1 :]:
            nodes.append(node_before(symbol, nodes[-1], costs))
        previous = signature
        step = nodes[-1][_START]
        edits = []
        while step:
            edits.append(step.edit)
            step = step.rest
        yield signature, nodes[-1][_START].cost, "".join(edits)


def _next_state(state: int) -> int:
    """Return the state after a user or assistant turn, whichever is valid in ``state``."""
    return _ANSWERED if state == _ASKED else _ASKED


def _with_inserts(steps: list[Step], costs: EditCosts) -> list[Step]:
    """Relax ``steps`` with insertions, which stay at the same node. More than two in a row would revisit a state."""
    for state in (_ASKED, _ANSWERED, _START, _BRIEFED):
        next_step = steps[_next_state(state)]
        steps[state] = min(
            steps[state], Step(costs.insert + next_step.cost, "I", next_step)
        )
    return steps
