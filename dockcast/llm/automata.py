"""Compile regular expressions into minimal byte-level DFAs, stored as transition tables.

Patterns must be ASCII and may use literals, `\\xHH`, `\\d`, `\\s`, `\\w`, `.`, character classes,
groups, `|`, `?`, `*`, `+` and `{m,n}`. Anchors, lookaround, lazy quantifiers and backreferences
are rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it is a safe text delimiter.
SEPARATOR = 0xFF

_TOKEN_PATTERN = re.compile(
    r"""(?P<symbol>\[\^?\]?(?:\\.|[^]\\])*\]|\\x[0-9a-fA-F]{2}|\\[dDsSwWnrtfv\W]|[^\\()|?*+{^$[])
      | (?P<repeat>[?*+]|\{\d+(?:,\d*)?\})(?![?+])
      | (?P<syntax>\((?:\?:|(?!\?))|[|)])""",
    re.VERBOSE,
)
_QUANTIFIER_RANGES = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_LANE_BYTES = 512


class Automaton(NamedTuple):
    """A DFA with start state 0 and transition table `moves[state, byte]`.

    Bit `i` of `accepts[state]` is set if a match of pattern `i` ends at the last byte consumed.
    """

    moves: np.ndarray
    accepts: np.ndarray

    def dead_state(self) -> int:
        """Return the state from which no match is reachable, for a DFA from `compile_pattern`."""
        return int(self.moves[0, SEPARATOR])


class _Fragment(NamedTuple):
    """The first and last position sets of a subexpression, and whether it can match empty input."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _PositionAutomaton:
    """The position (Glushkov) automaton of a pattern: one state per symbol, plus start state 0."""

    def __init__(self, pattern: str, ignore_case: bool) -> None:
        tokens = list(_TOKEN_PATTERN.finditer(pattern))
        if not pattern.isascii() or "".join(token[0] for token in tokens) != pattern:
            raise ValueError(f"unsupported syntax in {pattern!r}")
        self._flags = re.IGNORECASE if ignore_case else re.NOFLAG
        re.compile(pattern)
        self._tokens = [(token.lastgroup, token[0]) for token in tokens] + [
            ("syntax", ")")
        ]
        self.symbols = [np.zeros(256, bool)]
        self.follow = defaultdict(set)
        start = _Fragment(frozenset({0}), frozenset({0}), False)
        self.final = self._chain(start, self._alternatives(0)[0]).last

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in left.last:
            self.follow[position] |= right.first
        first = left.first | right.first if left.optional else left.first
        last = left.last | right.last if right.optional else right.last
        return _Fragment(first, last, left.optional and right.optional)

    def _alternatives(self, index: int) -> tuple[_Fragment, int]:
        branch = _Fragment()
        while self._tokens[index][1] not in ("|", ")"):
            fragment, index = self._repeated(index)
            branch = self._chain(branch, fragment)
        if self._tokens[index][1] == ")":
            return branch, index + 1
        other_branches, index = self._alternatives(index + 1)
        return (
            _Fragment(*(left | right for left, right in zip(branch, other_branches))),
            index,
        )

    def _repeated(self, index: int) -> tuple[_Fragment, int]:
        atom, next_index = self._atom(index)
        kind, text = self._tokens[next_index]
        if kind != "repeat":
            return atom, next_index
        bounds = _QUANTIFIER_RANGES.get(text, text)[1:-1].split(",")
        min_count = int(bounds[0])
        unbounded = not bounds[-1]
        copies = [
            self._atom(index)[0]
            for _ in range(max(min_count, 1) if unbounded else int(bounds[-1]))
        ]
        if unbounded:
            self._chain(copies[-1], copies[-1])
        result = _Fragment()
        for i, copy in reversed(list(enumerate(copies))):
            result = self._chain(copy, result)
            result = result._replace(optional=result.optional or i >= min_count)
        return result, next_index + 1

    def _atom(self, index: int) -> tuple[_Fragment, int]:
        kind, text = self._tokens[index]
        if kind == "syntax":
            return self._alternatives(index + 1)
        matching_bytes = re.findall(text.encode(), bytes(range(SEPARATOR)), self._flags)
        self.symbols.append(np.isin(np.arange(256), list(b"".join(matching_bytes))))
        position = frozenset({len(self.symbols) - 1})
        return _Fragment(position, position, False), index + 1


def _determinize(
    start: Iterable[Hashable],
    step: Callable[[frozenset, int], Iterable[Hashable]],
    accepts: Callable[[frozenset], int],
    byte_signatures: np.ndarray,
) -> Automaton:
    """Build a minimal DFA by subset construction.

    Bytes with identical columns in `byte_signatures` form one equivalence class, whose transitions
    are computed only once.
    """
    _, class_bytes, classes = np.unique(
        byte_signatures, axis=1, return_index=True, return_inverse=True
    )
    subsets = [frozenset(start)]
    state_ids = {subsets[0]: 0}
    transitions = []
    for subset in subsets:
        targets = [frozenset(step(subset, byte)) for byte in class_bytes.tolist()]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    minimal = _minimize(
        np.array(transitions), np.array([accepts(s) for s in subsets], np.uint64)
    )
    table = np.ascontiguousarray(minimal.moves[:, classes.ravel()], np.int32)
    return Automaton(table, minimal.accepts)


def _minimize(transitions: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Minimize a DFA with Moore's algorithm: split blocks until each has only equivalent states."""
    blocks = np.unique(accepts, return_inverse=True)[1]
    while True:
        block_ids = {}
        signatures = np.column_stack([blocks, blocks[transitions]])
        refined = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures]
        )
        if refined.max() == blocks.max():
            representatives = np.unique(refined, return_index=True)[1]
            return Automaton(
                refined[transitions[representatives]], accepts[representatives]
            )
        blocks = refined


def compile_pattern(pattern: str, ignore_case: bool = False) -> Automaton:
    """Compile a pattern into a DFA that accepts exactly the strings it fully matches."""
    nfa = _PositionAutomaton(pattern, ignore_case)
    symbols = np.array(nfa.symbols)

    def step(subset: frozenset, byte: int) -> list[int]:
        return [dst for src in subset for dst in nfa.follow[src] if symbols[dst, byte]]

    return _determinize({0}, step, lambda subset: bool(subset & nfa.final), symbols)


def build_search_automaton(automata: Sequence[Automaton]) -> Automaton:
    """Build one search DFA that accepts where each pattern's shortest match from any offset ends.

    Longer matches are not tracked, which prevents state explosion from loops in the patterns.
    """
    if not 0 < len(automata) <= 64 or any(
        automaton.accepts[0] for automaton in automata
    ):
        raise ValueError(
            "1 to 64 patterns are needed, none of which may match the empty text"
        )
    tables = [automaton.moves.tolist() for automaton in automata]
    start_states = frozenset((i, 0) for i in range(len(automata)))
    dead_states = {(i, automaton.dead_state()) for i, automaton in enumerate(automata)}
    accept_states = {
        (i, state)
        for i, automaton in enumerate(automata)
        for state in np.flatnonzero(automaton.accepts).tolist()
    }

    def step(subset: frozenset, byte: int) -> set:
        next_states = {
            (i, tables[i][state][byte]) for i, state in subset - accept_states
        }
        return next_states - dead_states | start_states

    def accept_mask(subset: frozenset) -> int:
        return sum({1 << i for i, _ in subset & accept_states})

    return _determinize(
        start_states, step, accept_mask, np.vstack([dfa.moves for dfa in automata])
    )


def build_reverse_automaton(automaton: Automaton) -> Automaton:
    """Build a DFA that scans text backwards and accepts wherever a match starts."""
    accept_states = frozenset(np.flatnonzero(automaton.accepts).tolist())
    targets_by_byte = automaton.moves.T.tolist()

    def step(subset: frozenset, byte: int) -> frozenset:
        return accept_states | {
            src for src, dst in enumerate(targets_by_byte[byte]) if dst in subset
        }

    return _determinize(
        accept_states, step, lambda subset: 0 in subset, automaton.moves
    )


def run_automaton(automaton: Automaton, data: np.ndarray) -> np.ndarray:
    """Run the DFA over `data` and return the state after each byte.

    The input is split into lanes that are scanned in one vectorized pass, each speculatively from
    the start state. Each lane is then rescanned from its actual initial state until the two scans
    converge, which is usually immediate.
    """
    lanes = (
        np.pad(data, (0, -len(data) % _LANE_BYTES)).reshape(-1, _LANE_BYTES).T.copy()
    )
    flat_transitions = automaton.moves.ravel()
    states_by_step = np.empty(lanes.shape, np.int32)
    lane_states = np.zeros(lanes.shape[1], np.int32)
    for step, column in enumerate(lanes):
        lane_states = states_by_step[step] = flat_transitions.take(
            lane_states << 8 | column
        )
    result = np.ascontiguousarray(states_by_step.T).ravel()[: len(data)]

    table = memoryview(automaton.moves)
    states = memoryview(result)
    source = memoryview(data)
    for pos in range(_LANE_BYTES, len(data), _LANE_BYTES):
        while (
            pos < len(data)
            and (state := table[states[pos - 1], source[pos]]) != states[pos]
        ):
            states[pos] = state
            pos += 1
    return result
