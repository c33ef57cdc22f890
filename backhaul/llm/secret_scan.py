"""Detect and redact credentials with a combined deterministic finite automaton (DFA).

A single reverse pass over the bytes finds the start positions of matches for all rules. The small anchored DFAs of
each rule then run only from those few candidate positions to find where the secret starts and ends.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm.automaton import (
    TEXT_SEPARATOR,
    compile_anchored,
    compile_reverse_search,
)
from backhaul.llm.batches import flatten_bytes, map_texts

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A ``secret`` pattern with an optional ``lead`` prefix pattern. Spans exclude the prefix unless ``spans_lead``.

    Matches are leftmost-longest and don't overlap within a rule. A match whose secret is shorter than ``min_length``
    characters consumes its input but isn't reported.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1
    spans_lead: bool = False


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of common tokens, and credentials in key files, HTTP headers and URLs.
FORMAT_RULES = (
    Rule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", min_length=24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=30),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", r"(?i:authorization: *(bearer|basic)) +", 12),
    Rule("url_login", r"[^\s:/@]+:[^\s/@]+@", r"://"),
)
RULES = BASE_RULES + FORMAT_RULES


class Scanner:
    """A secret scanner that compiles its rules into DFA transition tables."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._starts = compile_reverse_search(
            [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        )
        self._parts = [
            (compile_anchored(rule.lead), compile_anchored(rule.secret))
            for rule in rules
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each text's secrets as (kind, start, end) in code points, sorted by start and then rule order."""
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], TEXT_SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        states = self._starts.run(data[::-1])[::-1]
        match_starts = np.flatnonzero((self._starts.accepts != 0)[states])
        bounds = np.searchsorted(match_starts, offsets)
        spans_by_text = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(np.diff(bounds)):
            starts, (begin, end) = (
                match_starts[bounds[i] : bounds[i + 1]],
                offsets[i : i + 2],
            )
            spans_by_text[i] = self._spans(
                data[begin : end - 1],
                starts - begin,
                self._starts.accepts[states[starts]],
            )
        return spans_by_text

    def _spans(
        self, text: np.ndarray, starts: np.ndarray, rule_bits: np.ndarray
    ) -> list[tuple[str, int, int]]:
        continuation_bytes = np.flatnonzero(text >> 6 == 0b10)
        spans = []
        for rule_idx, rule in enumerate(self._rules):
            for offsets in self._matches(
                rule_idx,
                memoryview(text),
                starts[rule_bits >> rule_idx & 1 == 1].tolist(),
            ):
                start, secret_start, end = (
                    offsets - np.searchsorted(continuation_bytes, offsets)
                ).tolist()
                if end - secret_start >= rule.min_length:
                    spans.append(
                        (rule.kind, start if rule.spans_lead else secret_start, end)
                    )
        return sorted(spans, key=lambda span: span[1])

    def _matches(
        self, rule_idx: int, text: memoryview, starts: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the (match start, secret start, end) byte offsets of each match of a rule."""
        (lead_dfa, secret_dfa), last_end = self._parts[rule_idx], 0
        for start in starts:
            if start < last_end:
                continue
            for secret_start in reversed(list(lead_dfa.match_ends(text, start))):
                if (
                    end := max(secret_dfa.match_ends(text, secret_start), default=None)
                ) is not None:
                    last_end = end
                    yield start, secret_start, end
                    break


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and ``end`` (0-based code point offsets, end exclusive).

    Spans of different kinds may overlap. Null or empty texts have no spans, and long texts are scanned in full. Rows
    are scanned independently without a shuffle, so nulls in other columns, duplicate rows and empty inputs pass
    through. An existing ``secrets`` column is replaced and all other columns are preserved.
    """
    scanner = Scanner(rules)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spans_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        )
        return (pa.array(scanner.scan(texts), spans_type) for texts in batches)

    return docs.withColumn("secrets", map_texts("text", scan_batches, _SPANS_SCHEMA))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. Texts without secrets are unchanged, and nulls stay null.
    """
    scanner = Scanner(rules)

    def redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pairs = zip(texts, scanner.scan(texts))
            yield pa.array(
                [
                    redact_spans(text.as_py(), spans) if spans else None
                    for text, spans in pairs
                ],
                pa.string(),
            )

    return docs.withColumn(
        "text", F.coalesce(map_texts("text", redact_batches, "string"), "text")
    )
