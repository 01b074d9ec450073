"""Finding and redacting credentials with one deterministic automaton for all rules.

Every byte of the corpus passes once through the combined automaton, at a cost that does not depend
on the number of rules. Only around its rare hits do a rule's own automata fix the exact span. No
row is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.names import quoted_col
from dockcast.llm import automata
from dockcast.llm.tasks import apply_text_udf, sizes_to_offsets

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match of `secret` that directly follows a match of `context`.

    A rule's matches are the leftmost longest ones that do not overlap, and the context takes as
    much of each as it can. A secret of under `min_length` characters is dropped, but still uses
    up its text.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1
    ignore_case: bool = False


GENERIC_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        context=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=12,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The published shapes of some widely used credentials.
FORMAT_RULES = (
    Rule("github_token", r"(gh[opsur]|github_pat)_\w+", min_length=40),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("google_key", r"AIza[\w-]+", min_length=39),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w.-]+", min_length=30),
    Rule(
        "bearer",
        r"[\w.~+/=-]+",
        context=r"authorization:\x20*bearer\x20+",
        min_length=16,
        ignore_case=True,
    ),
    Rule(
        "private_key",
        r"[A-Za-z0-9+/=]+(\r?\n[A-Za-z0-9+/=]+)*",
        context=r"-----BEGIN ((RSA|DSA|EC|OPENSSH|ENCRYPTED) )?PRIVATE KEY-----\s*",
        min_length=32,
    ),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class _MatchLocator:
    """Turns a rule's hits into byte places: where a match starts, its secret starts, both end."""

    def __init__(self, rule: Rule) -> None:
        self.whole = automata.compile_pattern(
            f"({rule.context})({rule.secret})", rule.ignore_case
        )
        self._context = automata.compile_pattern(rule.context, rule.ignore_case)
        self._backwards = automata.build_reverse_automaton(self.whole)

    def spans(
        self, data: bytes, hit_ends: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        begins_match = self._match_starts(data, hit_ends)
        end = 0
        while (start := begins_match.find(1, end)) >= 0:
            end = _longest_match_end(self.whole, data, start, len(data))
            yield start, _longest_match_end(self._context, data, start, end), end

    def _match_starts(self, data: bytes, hit_ends: Sequence[int]) -> bytearray:
        moves = memoryview(self._backwards.moves)
        accepts = self._backwards.accepts.tolist()
        begins_match = bytearray(len(data))
        at = len(data)
        while hits_left := bisect_left(hit_ends, at + 1):
            state = 0
            for at in reversed(range(hit_ends[hits_left - 1])):
                state = moves[state, data[at]]
                begins_match[at] = accepts[state]
                if state == 0:
                    break
        return begins_match


def _longest_match_end(
    automaton: automata.Automaton, data: bytes, start: int, limit: int
) -> int:
    moves = memoryview(automaton.moves)
    accepts = memoryview(automaton.accepts)
    state = 0
    end = start
    dead = automaton.dead_state()
    for at in range(start, limit):
        state = moves[state, data[at]]
        if state == dead:
            break
        if accepts[state]:
            end = at + 1
    return end


class Scanner:
    """The compiled form of some rules, which tasks apply to slices of texts."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._locators = [_MatchLocator(rule) for rule in rules]
        self._combined = automata.build_search_automaton(
            [locator.whole for locator in self._locators]
        )

    def spans(
        self, texts: pa.Array, with_context: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        """Each text's secrets as kind, start and end in code points, by start and then rule."""
        contents = texts.cast(pa.binary()).to_pylist()
        data = bytes([automata.SEPARATOR]).join(contents)
        text_starts = sizes_to_offsets([len(content) + 1 for content in contents])
        codes = np.frombuffer(data, np.uint8)
        states = automata.run_automaton(self._combined, codes)
        hits = np.flatnonzero((self._combined.accepts != 0).take(states))
        hit_rules = self._combined.accepts[states[hits]]
        found = sorted(
            (match if with_context else secret, number, secret, end)
            for number, locator in enumerate(self._locators)
            for match, secret, end in locator.spans(
                data, hits[hit_rules >> number & 1 == 1] + 1
            )
        )

        starts, numbers, secrets, ends = np.array(found, np.int64).reshape(-1, 4).T
        rows = np.searchsorted(text_starts, starts, "right") - 1
        places = np.stack([text_starts[rows], starts, secrets, ends])
        places -= np.searchsorted(np.flatnonzero(codes & 0xC0 == 0x80), places)
        spans = [[] for _ in contents]
        within_text = (places[1:] - places[0]).tolist()
        for row, number, start, secret, end in zip(rows, numbers, *within_text):
            if end - secret >= self._rules[number].min_length:
                spans[row].append((self._rules[number].kind, start, end))
        return spans


@lru_cache(maxsize=8)
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text: str = "text",
    with_context: bool = False,
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and `end` of every secret, by start and then by rule.

    Places count code points from 0, the end excluded. Secrets of different kinds may overlap.
    A span is the secret alone or, `with_context`, its rule's whole match, as from `token=` on.
    Each row, repeated or not, is scanned whole and on its own; a null or empty text has no
    secrets. Other columns pass through, except that one named `secrets` is replaced.
    """
    scanner = _get_scanner(tuple(rules))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.spans(texts, with_context), pa.list_(_ARROW_SPAN_TYPE))

    return docs.withColumn("secrets", apply_text_udf(docs, text, scan, _SPANS_SCHEMA))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text: str = "text",
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret of `find_secrets` by a placeholder; overlapping ones share one.

    Every row stays. Null texts, texts without secrets and all other columns are unchanged.
    """
    scanner = _get_scanner(tuple(rules))

    def changed_texts(texts: pa.Array) -> pa.Array:
        changed = [
            _redact_spans(content.as_py(), spans, placeholder) if spans else None
            for content, spans in zip(texts, scanner.spans(texts))
        ]
        return pa.array(changed, pa.string())

    redacted = apply_text_udf(docs, text, changed_texts, "string")
    return docs.withColumn(text, F.coalesce(redacted, quoted_col(text)))


def _redact_spans(
    text: str, spans: Sequence[tuple[str, int, int]], placeholder: str
) -> str:
    kept, done = [], 0
    for _, start, end in spans:
        if start >= done:
            kept.append(text[done:start])
        done = max(done, end)
    return placeholder.join([*kept, text[done:]])


def format_spans(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, joined by commas."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")
