"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA).

See ``patterns.parse_pattern`` for the supported syntax.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from riskweave.llm.patterns import Alternation, Part, Repeat, parse_pattern

# This byte never occurs in valid UTF-8, so it can separate texts. No pattern matches it.
BOUNDARY = b"\xff"

MAX_PATTERNS = 63
MAX_STATES = 50_000
LANE_BYTES = 256


class Automaton(NamedTuple):
    """A DFA with transition table ``moves[state, byte]`` and start state 0.

    Bit ``i`` of ``accepts[state]`` is set if the state is accepting for pattern ``i``.
    """

    moves: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that run in lockstep, each speculatively from state 0. A lane
        with the wrong start state is rerun until it converges with its previous run, usually
        within a few bytes.
        """
        lanes = (
            np.pad(data, (0, -len(data) % LANE_BYTES)).reshape(-1, LANE_BYTES).T.copy()
        )
        transitions = self.moves.ravel()
        states = np.zeros((LANE_BYTES + 1, lanes.shape[1]), transitions.dtype)
        for step, column in enumerate(lanes):
            states[step + 1] = transitions.take((states[step] << 8) + column)
        while len(stale_lanes := np.flatnonzero(states[0, 1:] != states[-1, :-1]) + 1):
            states[0, stale_lanes] = states[-1, stale_lanes - 1]
            for step, column in enumerate(lanes):
                corrected = self.moves[states[step, stale_lanes], column[stale_lanes]]
                changed = corrected != states[step + 1, stale_lanes]
                states[step + 1, stale_lanes] = corrected
                if not len(stale_lanes := stale_lanes[changed]):
                    break
        return states[1:].T.ravel()[: len(data)]


def build_anchored_dfa(patterns: Sequence[str]) -> Automaton:
    """Build a DFA that runs from the start of a match and accepts at every possible match end."""
    return _minimise(_determinise(_NFA(patterns, backwards=False)))


def build_reverse_dfa(patterns: Sequence[str]) -> Automaton:
    """Build a DFA that scans a text backwards and accepts at every match start."""
    nfa = _NFA(patterns, backwards=True)
    nfa.reads[0].append((frozenset(range(256)), 0))
    return _minimise(_determinise(nfa))


class _NFA:
    """An NFA built by Thompson's construction; all patterns share start state 0."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
        self.backwards = backwards
        self.reads: list[list[tuple[frozenset[int], int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        self.accepts: dict[int, int] = {}
        for pattern_id, pattern in enumerate(patterns):
            accept_state = self._after(
                self._add(parse_pattern(pattern), self._after(0))
            )
            if accept_state in self.closure([0]):
                raise ValueError(f"{pattern!r} matches the empty text")
            self.accepts[accept_state] = 1 << pattern_id

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)

    def _after(self, *sources: int) -> int:
        state = len(self.reads)
        self.reads.append([])
        self.skips.append([])
        for source in sources:
            self.skips[source].append(state)
        return state

    def _add(self, node: Part, state: int) -> int:
        """Add the NFA fragment for ``node`` starting at ``state``, and return its end state."""
        if isinstance(node, Alternation):
            return self._after(
                *(self._add_sequence(option, state) for option in node.options)
            )
        if isinstance(node, Repeat):
            return self._add_repeat(node, state)
        target = self._after()
        self.reads[state].append((node.difference(BOUNDARY), target))
        return target

    def _add_sequence(self, nodes: list[Part], state: int) -> int:
        for node in reversed(nodes) if self.backwards else nodes:
            state = self._add(node, state)
        return state

    def _add_repeat(self, repeat: Repeat, state: int) -> int:
        state = self._add_sequence([repeat.body] * repeat.least, state)
        if repeat.most is None:
            loop_state = self._after(state)
            self.skips[self._add(repeat.body, loop_state)].append(loop_state)
            return self._after(loop_state)
        for _ in range(repeat.most - repeat.least):
            state = self._after(state, self._add(repeat.body, state))
        return state


def _determinise(nfa: _NFA) -> Automaton:
    """Convert an NFA to a DFA by subset construction: one state per reachable set of NFA states."""
    subsets = [nfa.closure([0])]
    state_ids = {subsets[0]: 0}
    transitions = []
    for subset in subsets:
        targets_by_byte = defaultdict(list)
        for state in subset:
            for byte_set, target in nfa.reads[state]:
                for byte in byte_set:
                    targets_by_byte[byte].append(target)
        row = [tuple(targets_by_byte[byte]) for byte in range(256)]
        closures = {targets: nfa.closure(targets) for targets in dict.fromkeys(row)}
        for closure in closures.values():
            if state_ids.setdefault(closure, len(subsets)) == len(subsets):
                subsets.append(closure)
        if len(subsets) > MAX_STATES:
            raise ValueError(f"the patterns need more than {MAX_STATES} states")
        transitions.append([state_ids[closures[targets]] for targets in row])
    accepts = [sum(nfa.accepts.get(state, 0) for state in subset) for subset in subsets]
    return Automaton(np.array(transitions, np.int32), np.array(accepts, np.int64))


def _minimise(dfa: Automaton) -> Automaton:
    """Minimise a DFA by merging equivalent states, found with Moore's partition refinement."""
    transitions = np.unique(dfa.moves, axis=1)
    groups, num_groups = dfa.accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[transitions]])
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures]
        )
        if len(group_ids) == num_groups:
            break
        num_groups = len(group_ids)
    representatives = np.unique(groups, return_index=True)[1]
    return Automaton(
        groups[dfa.moves[representatives]].astype(np.int32),
        dfa.accepts[representatives],
    )
