"""Tests for the finite automata, using Python's `re` module as the reference."""

import re
from itertools import accumulate, product

import numpy as np
import pytest

from dockcast.llm import automata

PATTERNS = [
    "a(b|c)*",
    "(ab|a)(bc|c)?",
    "a{2,3}b{2}",
    "[^a]{2,}a?",
    "(a*b)+|c{0,2}",
    r"(?:a|)\x62.",
]
TEXTS = [
    "".join(letters) for size in range(7) for letters in product("abc", repeat=size)
]


def trace_states(automaton, data):
    return list(
        accumulate(data, lambda state, byte: automaton.moves[state, byte], initial=0)
    )


@pytest.mark.parametrize("pattern", PATTERNS)
def test_forward_and_reverse_automata_match_python_regex(pattern):
    automaton = automata.compile_pattern(pattern)
    reverse_automaton = automata.build_reverse_automaton(automaton)
    for text in TEXTS:
        data = text.encode()
        assert automaton.accepts[trace_states(automaton, data)[-1]] == bool(
            re.fullmatch(pattern, text)
        )
        assert reverse_automaton.accepts[
            trace_states(reverse_automaton, data[::-1])[-1]
        ] == bool(re.match(pattern, text))


def test_equivalent_patterns_compile_to_same_minimal_automaton():
    first, second = map(automata.compile_pattern, ["(a|b)*abb", "(a*b*)*ab{2}"])
    assert len(first.moves) == 5
    assert np.array_equal(first.moves, second.moves)


def test_search_automaton_reports_patterns_ending_at_each_byte():
    automaton = automata.build_search_automaton(
        [automata.compile_pattern(p) for p in ("abc", "bc+", "c")]
    )
    match_masks = automaton.accepts[trace_states(automaton, b"xabccb")[1:]]
    assert match_masks.tolist() == [0, 0, 0, 0b111, 0b100, 0]


def test_parallel_scan_matches_sequential_scan_when_states_never_converge():
    automaton = automata.build_search_automaton([automata.compile_pattern("x(aa)*y")])
    data = b"a" * 510 + b"x" + b"a" * 3000 + b"y" + b"xay" * 400
    states = automata.run_automaton(automaton, np.frombuffer(data, np.uint8))
    assert states.tolist() == trace_states(automaton, data)[1:]


@pytest.mark.parametrize(
    "pattern", ["^a", "a$", "a*?", r"(a)\1", "(?=a)b", r"\bword", "é"]
)
def test_rejects_unsupported_syntax(pattern):
    with pytest.raises(ValueError, match="unsupported"):
        automata.compile_pattern(pattern)
