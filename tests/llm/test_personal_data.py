"""Test rule-based PII detection against reference patterns, and bootstrapped detection of other identifiers.

All addresses, numbers and accounts in this file are synthetic.
"""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwise.llm import jobs, personal_data
from stallwise.llm.kernels.identifiers import find_candidate_spans, find_rule_spans
from stallwise.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- (é\U0001f600٣a01",
    "b.c",
    "x@y.z",
    "1.2.",
    "255",
    "256",
    "0007",
    "+1 555",
    "0000",
    "4" + "1" * 15,
]


def brute_force_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_spans(docs_df, **config):
    rows = collect_sorted(find_personal_data(docs_df, BootstrapConfig(**config)))
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join))
def test_rule_spans_match_reference_patterns(text):
    assert find_rule_spans(text) == brute_force_spans(text)


def test_scans_long_character_runs_in_linear_time():
    text = "\n".join(
        [
            "a" * 10**6 + "@",
            "7" * 10**6 + ".",
            "1-" * 10**5,
            "+1" + " " * 10**6,
            "1" + "a" * 10**6,
        ]
    )
    assert (
        find_rule_spans(text) == [] and len(list(find_candidate_spans(text, []))) == 2
    )


def test_confidence_propagates_from_rules_to_unseen_identifiers_across_iterations(
    spark,
):
    texts = ["Account holder: ZK-9000-X", "Invoice total 1234567 paid"]
    texts += [f"Reach me at ZK-100{i}-X\nAccount holder: ZK-100{i}-X" for i in range(8)]
    texts += [f"Reach me at user{i}@mail.example" for i in range(30)]
    docs_df = documents(spark, texts)
    initial_spans = collect_detected_spans(docs_df, iterations=1)
    final_spans = collect_detected_spans(docs_df)
    assert initial_spans[:3] == [[], [], [("identifier", "ZK-1000-X")] * 2]
    assert (
        final_spans[:2] == [[("identifier", "ZK-9000-X")], []]
        and final_spans[2:] == initial_spans[2:]
    )
    assert final_spans[-1] == [("email", "user29@mail.example")]


def test_learns_patterns_from_seeds_but_not_from_duplicate_texts(spark):
    texts = ["badge EMP-999", "ping 555-777", *(f"badge EMP-10{i}" for i in range(8))]
    texts += ["ping 10.0.0.1"] * 50
    spans = collect_detected_spans(
        documents(spark, texts), seeds=tuple(f"EMP-10{i}" for i in range(8))
    )
    assert spans[:2] == [[("identifier", "EMP-999")], []]


def test_detects_and_learns_from_seeds_of_any_format(spark):
    seeds = ("jdoe_42", "al", "Zoë Example", "k+y(1)", "m.roe", "bo-b", "_tmp", "#7")
    texts = [
        *(f"login {seed}" for seed in seeds),
        "login newcomer",
        "also metal, says al.",
    ]
    expected = [[("identifier", name)] for name in (*seeds, "newcomer", "al")]
    assert (
        collect_detected_spans(documents(spark, texts), seeds=seeds, iterations=1)
        == expected
    )


@pytest.mark.parametrize("strings_per_scan", [500_000, 5])
def test_only_high_confidence_patterns_detect_identifiers_of_any_format(
    spark, monkeypatch, strings_per_scan
):
    monkeypatch.setattr(personal_data, "STRINGS_PER_SCAN", strings_per_scan)
    names = [
        "jdoe_42",
        "zoë",
        "x",
        "m.roe",
        "kim7",
        "lee",
        "noor",
        "sam",
        "_tmp",
        "bo-b",
    ]
    texts = [
        "owner: quinn",
        "Thanks, jdoe_42!",
        "see KEY-12345",
        *(f"see {'w' * length}" for length in range(1, 40)),
    ]
    texts += [f"user name: {name}\nowner: {name}" for name in names]
    texts += [f"user name: u{i}@mail.example\nsee u{i}@mail.example" for i in range(40)]
    spans = collect_detected_spans(documents(spark, texts), iterations=2)
    assert spans[:3] == [
        [("identifier", name)] for name in ("quinn", "jdoe_42", "KEY-12345")
    ]
    assert spans[3:52] == [[]] * 39 + [[("identifier", name)] * 2 for name in names]


def test_redaction_handles_edge_case_rows(spark):
    text = "\U0001f600 1.2.3.4@mail.example, +1 (555) 010-9999 é"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, text),
        (50, text),
        (51, "x " * 200_000 + "10.0.0.1"),
        (None, text),
    ]
    docs_df = table(spark, rows)
    redacted_df = redact_personal_data(docs_df)
    expected = "\U0001f600 [EMAIL], [PHONE] é"
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in collect_sorted(redacted_df)] == [
        *EDGE_CASE_TEXTS,
        expected,
        expected,
        "x " * 200_000 + "[IP]",
        expected,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = brute_force_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()

    expected = [
        build_expected_row(*doc)
        for doc in jobs.read_corpus_table(spark, sample_dir)
        .select("doc_id", "text")
        .collect()
    ]
    columns = "doc_id, n_email, n_ip, n_card, n_phone, base_sha256"
    assert_rows(jobs.personal_data_spans(spark, sample_dir), columns, expected)
