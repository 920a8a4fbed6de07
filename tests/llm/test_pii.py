"""Tests for PII detection. All addresses, numbers and codes are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm.pii import BootstrapConfig, detect_pii
from cuadre.llm.pii_mentions import find_mentions
from cuadre.llm.queries import personal_data
from cuadre.sources.literals import literal_frame
from tests.llm.support import EDGE_CASE_DOCS, docs_frame, normalize_docs, table_rows
from tests.support import assert_rows_equal, get_data_folder, rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+- ()1😀٣",
    "a@b.c",
    "255.",
    "0256",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+1 555",
]


def is_valid_pii(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
    )
    return {
        "email": lambda: True,
        "ip": lambda: max(map(int, value.split("."))) <= 255,
        "card": lambda: 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_pii(kind, match[0])
    ]


def learned(spark, texts, **options):
    findings = detect_pii(docs_frame(spark, list(enumerate(texts))), **options)
    return sorted(
        (span["kind"], texts[doc_id][span["start"] : span["end"]])
        for doc_id, spans in rows(findings.documents)
        for span in spans
        if span["learned"]
    )


@settings(max_examples=1500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_detection_rules_match_reference_patterns(text):
    actual_spans = [mention[:3] for mention in find_mentions(text) if mention.kind]
    assert sorted(actual_spans) == sorted(reference_pii_spans(text))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a-", "a@", "+1 ", "(", "a:", "1-"]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_mentions(f"0.0.0.{unit * 100_000}_@")
    assert time.process_time() - start_time < 10


def test_bootstrapping_iteratively_learns_identifiers_and_contexts(spark):
    local_numbers = [f"555-01{n:02}" for n in range(30)]
    texts = [
        *(f"Call me on +44 20 7946 {n:04}." for n in range(100)),
        *(f"😀 Call me on {number}." for number in local_numbers),
        *(f"Fax: {number}" for number in [*local_numbers, "555-0199"]),
        *(f"Write to ann{n}@example.com" for n in range(10)),
        "Write to bob [at] example [dot] com",
        *(f"Order 2024-{n:04} was shipped" for n in range(40)),
        "Order +44 20 7946 0001 was shipped",
    ]
    first_iteration_pii = [
        ("email", "bob [at] example [dot] com"),
        *(("phone", number) for number in local_numbers * 2),
    ]
    assert learned(spark, texts, bootstrap=BootstrapConfig(iterations=1)) == sorted(
        first_iteration_pii
    )
    assert learned(spark, texts) == sorted(
        [*first_iteration_pii, ("phone", "555-0199")]
    )


def test_learns_new_kind_from_custom_seeds_and_ignores_duplicate_evidence(spark):
    texts = [f"Staff badge QX-{n:04}" for n in range(10)]
    texts += ["Server 10.0.0.1"] * 50 + ["Server 123456"]
    seed_rows = [("badge", f"QX-{n:04}") for n in range(9)] + [
        (None, "123456"),
        ("badge", None),
    ]
    seeds_df = literal_frame(spark, seed_rows, "kind string, value string")
    assert learned(spark, texts, seeds=seeds_df) == [
        ("badge", f"QX-{n:04}") for n in range(10)
    ]


@pytest.mark.parametrize(
    "docs", [EDGE_CASE_DOCS + [(9, "é a@b.co")] * 2, []], ids=["odd", "empty"]
)
def test_returns_spans_for_every_row(spark, docs):
    email_span = {"kind": "email", "start": 2, "end": 8, "learned": False}
    expected = [
        (doc_id, [email_span] * (doc_id == 9)) for doc_id, _ in normalize_docs(docs)
    ]
    assert_rows_equal(detect_pii(docs_frame(spark, docs)).documents, expected)


def test_personal_data_query_matches_reference(spark):
    expected = []
    for doc_id, text in table_rows("documents", "doc_id", "text"):
        spans = reference_pii_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(personal_data(spark, get_data_folder("sf0.01")), expected)
