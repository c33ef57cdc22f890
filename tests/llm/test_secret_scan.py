"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from backhaul.llm.automaton import compile_anchored, compile_reverse_search
from backhaul.llm.queries import secret_findings
from backhaul.llm.secret_scan import RULES, Scanner, find_secrets, redact_secrets
from tests.llm.brute_force import find_base_secrets, sha256
from tests.llm.samples import (
    create_data_dir,
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import collect_records

SCANNER = Scanner(RULES)
PATTERNS = [r"(a|b)*abb", r"(?i)a[^a\d]{2,3}", r"b?\d+(a.|)", r"(?s)1.(ab+)+"]
START_FINDER = compile_reverse_search(PATTERNS)
FRAGMENTS = [
    "token",
    "API_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "abc",
    "é😀",
    "\n",
    "AKIA",
    "Q7" * 4,
    "0f" * 6,
]


@given(st.text("abAB1\n", max_size=40), st.integers(1, 30))
def test_reverse_search_finds_match_starts_for_all_patterns_in_one_pass(text, repeats):
    text *= repeats
    start_masks = START_FINDER.accepts[
        START_FINDER.run(np.frombuffer(text.encode(), np.uint8)[::-1])[::-1]
    ]
    for bit, pattern in enumerate(map(re.compile, PATTERNS)):
        assert (start_masks >> bit & 1).tolist() == [
            bool(pattern.match(text, start)) for start in range(len(text))
        ]


def test_automata_are_minimal_and_reject_unsupported_patterns():
    assert len(compile_anchored("(a|b)*abb").transitions) == 4 + 1
    assert len(compile_anchored("a+|aa+|(aaa)+").transitions) == 2 + 1
    for pattern in (r"(a)\1", "a(?=b)", "^a", "a+?"):
        with pytest.raises(ValueError, match="can't express"):
            compile_anchored(pattern)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + ["token=", "0f" * 12]), max_size=40).map(
            "".join
        ),
        min_size=1,
    )
)
def test_spans_match_reference_regexes(texts):
    assert SCANNER.scan(pa.array(texts)) == [find_base_secrets(text) for text in texts]


def test_short_values_consume_input_and_matches_do_not_span_documents():
    texts = ["token=token: abcdefgh", "password =", "abcdefgh", "0f" * 6, "0f" * 6]
    assert SCANNER.scan(pa.array(texts)) == [[]] * 5


@pytest.mark.parametrize(
    "kind, before, secret",
    [
        ("github", "", "ghp_" + "x" * 36),
        ("slack", "", "xoxb-" + "0-x" * 6),
        ("stripe", "", "sk_test_" + "x" * 24),
        ("google", "", "AIza" + "x" * 35),
        ("jwt", "", "eyJxxxxxxxxx.eyJxxxxxxxxx.xxxxxxxxx"),
        (
            "private_key",
            "",
            "-----BEGIN RSA PRIVATE KEY-----\nmadeUp==\n-----END RSA PRIVATE KEY-----",
        ),
        ("bearer", "Authorization: Bearer ", "made.up.for.test"),
        ("url_login", "postgres://", "nobody:madeup@"),
    ],
)
def test_detects_known_credential_formats(kind, before, secret):
    start = len(before) + 2
    assert SCANNER.scan(pa.array([f"é {before}{secret} é"])) == [
        [(kind, start, start + len(secret))]
    ]


def test_scans_edge_case_rows_without_truncation(spark, tmp_path):
    rows = make_edge_case_documents() + [
        (20, f"{make_edge_case_documents()[-1][1]} secret: '{'ab' * 700}'"),
        (21, "😀 apikey=AKIA" + "Q7" * 8),
    ]
    actual = secret_findings(
        spark, create_data_dir(tmp_path, "documents", documents(spark, rows))
    )

    def build_expected_row(doc_id, text, *_):
        spans = find_base_secrets(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(span[0] for span in spans)
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(serialized_spans),
            serialized_spans,
        )

    assert Counter(map(tuple, actual.collect())) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    rows = [(1, f'é token = "X{"0f" * 12}Y" and {"1e" * 12}.'), (2, None), (3, "clean")]
    docs = add_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS secrets"
    )
    redacted = redact_secrets(docs)

    assert [row["text"] for row in collect_records(redacted)] == [
        'é token = "[SECRET]" and [SECRET].',
        None,
        "clean",
    ]
    assert redacted.columns == find_secrets(docs).columns == docs.columns
    assert not any(row["secrets"] for row in collect_records(find_secrets(redacted)))
    assert find_secrets(docs.limit(0)).isEmpty()


def test_skips_span_extraction_for_matches_crossing_document_boundaries(monkeypatch):
    scanner = Scanner(RULES)
    monkeypatch.setattr(
        Scanner, "_spans", lambda *_: pytest.fail("A start was marked.")
    )
    assert scanner.scan(pa.array(["eyJ" * 350_000, "", ".eyJa.b"])) == [[], [], []]


def test_assignment_span_starts_at_key_but_detection_depends_on_value(spark, tmp_path):
    rows = [(1, f'é token = "{"0f" * 12}" password=short')]
    (actual,) = collect_records(
        secret_findings(
            spark, create_data_dir(tmp_path, "documents", documents(spark, rows))
        )
    )

    assert (actual["n_assign"], actual["n_access"], actual["n_hex"]) == (1, 0, 1)
    assert actual["spans"] == "assign:2:35,hex:11:35" and actual[
        "base_sha256"
    ] == sha256(actual["spans"])
