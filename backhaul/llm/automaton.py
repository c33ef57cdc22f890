"""Compile regular expressions into a single minimal byte-level DFA.

Supports literals, character classes, groups, alternation, greedy quantifiers and the ``i`` and ``s`` flags. Patterns
match UTF-8 bytes: character classes and case folding are ASCII-only, and a negated class matches each byte of a
non-ASCII character.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from re import _parser as syntax

import numpy as np

# This byte never occurs in valid UTF-8.
TEXT_SEPARATOR = 0xFF

_ALL_BYTES = frozenset(range(256))
_MAX_STATES = 50_000
_MAX_PATTERNS = 63
_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A deterministic finite automaton (DFA) over bytes.

    ``transitions[state, byte]`` is the next state. Bit *i* of ``accepts[state]`` is set if pattern *i* matches.
    ``dead`` is the state from which no match is reachable, or -1 if there is none.
    """

    transitions: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def match_ends(self, data: memoryview, position: int) -> Iterator[int]:
        """Yield the end offset of every match starting at ``position``, shortest first."""
        transitions = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        state = self.start
        while state != self.dead:
            if accepts[state]:
                yield position
            if position == len(data):
                return
            state = transitions[state, data[position]]
            position = position + 1

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that run speculatively from the start state in one vectorized pass. Each lane
        is then rerun from the previous lane's actual end state until the runs converge, usually within a byte or two.
        """
        padded = np.concatenate([data, np.zeros(-len(data) % _LANE_BYTES, np.uint8)])
        bytes_by_step = padded.reshape(-1, _LANE_BYTES).T.copy()
        states_by_step = np.empty(bytes_by_step.shape, np.int32)
        lane_states = np.full(bytes_by_step.shape[1], self.start, np.int32)
        for step, step_bytes in enumerate(bytes_by_step):
            lane_states = states_by_step[step] = self.transitions.take(
                lane_states * 256 + step_bytes
            )

        states = states_by_step.T.flatten()
        transitions = memoryview(self.transitions)
        state_view = memoryview(states)
        data_view = memoryview(padded)
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for position in range(lane_start, len(data)):
                if (
                    state := transitions[state_view[position - 1], data_view[position]]
                ) == state_view[position]:
                    break
                state_view[position] = state
        return states[: len(data)]


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts only full matches of ``pattern``."""
    return _Nfa([pattern], backwards=False).determinise()


def compile_reverse_search(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text backwards and accepts at every position where a pattern's match starts.

    ``TEXT_SEPARATOR`` resets it to the start state, so a single run can scan multiple texts.
    """
    nfa = _Nfa(patterns, backwards=True)
    nfa.moves[0].append((_ALL_BYTES, 0))
    dfa = nfa.determinise()
    dfa.transitions[:, TEXT_SEPARATOR] = dfa.start
    return dfa


class _Nfa:
    """An NFA built with Thompson's construction, in which all patterns share start state 0."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > _MAX_PATTERNS:
            raise ValueError(f"One automaton takes {_MAX_PATTERNS} patterns at most.")
        self.moves = defaultdict(list)
        self.skips = defaultdict(list)
        self._states, self._backwards = 1, backwards
        trees = [syntax.parse(pattern.encode()) for pattern in patterns]
        self.finals = [
            self._sequence(tree, self._after(0), tree.state.flags) for tree in trees
        ]

    def _after(self, *states: int) -> int:
        """Create a state with an epsilon transition from each of ``states``."""
        new_state, self._states = self._states, self._states + 1
        for state in states:
            self.skips[state].append(new_state)
        return new_state

    def _sequence(self, nodes: Iterable, state: int, flags: int) -> int:
        for opcode, operand in list(nodes)[:: -1 if self._backwards else 1]:
            if opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = operand
                state = self._sequence(
                    subpattern, state, (flags | add_flags) & ~del_flags
                )
            elif opcode is syntax.BRANCH:
                state = self._after(
                    *[
                        self._sequence(branch, self._after(state), flags)
                        for branch in operand[1]
                    ]
                )
            elif opcode is syntax.MAX_REPEAT:
                state = self._repeat(*operand, state, flags)
            else:
                source, state = state, self._after()
                self.moves[source].append(
                    (_bytes_matched(opcode, operand, flags), state)
                )
        return state

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: Iterable,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self._sequence(subpattern, state, flags)
        if max_count is syntax.MAXREPEAT:
            loop_state = self._after(state)
            self.skips[self._sequence(subpattern, loop_state, flags)].append(loop_state)
            return self._after(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self._sequence(subpattern, exit_states[-1], flags))
        return self._after(*exit_states)

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)

    def determinise(self) -> Automaton:
        """Convert to a minimal DFA using subset construction over byte equivalence classes."""
        labels = list(
            {label for edges in self.moves.values() for label, _ in edges}
            | {_ALL_BYTES}
        )
        membership = [[byte in label for label in labels] for byte in range(256)]
        _, class_reps, byte_to_class = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )
        closure = cache(self._closure)
        subsets = [closure((0,))]
        state_ids, table = {subsets[0]: 0}, []
        for subset in subsets:
            edges = [edge for state in subset for edge in self.moves[state]]
            targets = [
                closure(frozenset([dst for label, dst in edges if byte in label]))
                for byte in class_reps.tolist()
            ]
            for target in targets:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            if len(subsets) > _MAX_STATES:
                raise ValueError(
                    f"The patterns need over {_MAX_STATES} states; use fewer counted repeats."
                )
            table.append([state_ids[target] for target in targets])
        accepts = [
            sum(1 << bit for bit, final in enumerate(self.finals) if final in subset)
            for subset in subsets
        ]
        return _minimise(np.array(table), np.array(accepts, np.int64), byte_to_class)


def _minimise(
    table: np.ndarray, accepts: np.ndarray, byte_to_class: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm, merging states with equal accept masks and equivalent successors."""
    groups, num_groups = accepts, 0
    while True:
        signatures = np.column_stack([groups, groups[table]])
        _, group_reps, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(group_reps) == num_groups:
            break
        num_groups = len(group_reps)
    transitions = np.ascontiguousarray(
        groups[table[group_reps]][:, byte_to_class], np.int32
    )
    is_dead = (accepts[group_reps] == 0) & (
        transitions == np.arange(num_groups)[:, None]
    ).all(axis=1)
    return Automaton(
        transitions,
        accepts[group_reps],
        int(groups[0]),
        int(is_dead.argmax()) if is_dead.any() else -1,
    )


def _bytes_matched(opcode, operand, flags: int) -> frozenset[int]:
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        low, high = operand if opcode is syntax.RANGE else (operand, operand)
        members = bytes(range(low, high + 1))
        return frozenset(
            members + members.swapcase() if flags & re.IGNORECASE else members
        )
    if opcode is syntax.NOT_LITERAL:
        return _ALL_BYTES - _bytes_matched(syntax.LITERAL, operand, flags)
    if opcode is syntax.ANY:
        return _ALL_BYTES if flags & re.DOTALL else _ALL_BYTES - {ord("\n")}
    if opcode is syntax.CATEGORY:
        (escape,) = (
            text
            for text, node in syntax.CATEGORIES.items()
            if node == (syntax.IN, [(opcode, operand)])
        )
        return frozenset(b"".join(re.findall(escape.encode(), bytes(range(256)))))
    if opcode is syntax.IN:
        members = frozenset().union(
            *[
                _bytes_matched(*item, flags)
                for item in operand
                if item[0] is not syntax.NEGATE
            ]
        )
        return _ALL_BYTES - members if operand[0][0] is syntax.NEGATE else members
    raise ValueError(
        f"An automaton can't express {opcode}: no anchors, look-arounds, lazy repeats or back-references."
    )
