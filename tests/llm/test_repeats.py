import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm.queries import repeated_passages
from cuadre.llm.repeats import remove_duplicate_substrings
from cuadre.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    docs_frame,
    normalize_docs,
    generate_text,
    table_rows,
)
from tests.support import assert_rows_equal, get_data_folder


def reference_window_dedup(docs, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(normalize_docs(docs))):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (doc_id, len(data), spans, deduplicated)
    return [results[doc_id] for doc_id, _ in normalize_docs(docs)]


@settings(database=None)
@given(st.text("ab", min_size=20, max_size=80), st.integers(8, 20))
def test_suffixes_are_sorted_and_grouped_by_prefix(text, depth):
    starts = np.arange(len(text) - depth + 1)
    sorted_starts, is_group_start = sort_suffixes(
        np.frombuffer(text.encode(), "u1"), starts, starts == 0, depth
    )
    assert list(sorted_starts) == sorted(
        starts, key=lambda start: text[start : start + depth]
    )
    windows = [text[start : start + depth] for start in sorted_starts]
    assert list(is_group_start) == [
        window != previous for window, previous in zip(windows, [None, *windows])
    ]


def test_dedup_handles_edge_case_documents_and_window_boundaries(spark):
    first = generate_text(20, 30)[:100]
    second = generate_text(21, 30)[:100]
    docs = [
        *EDGE_CASE_DOCS,
        (10, first),
        (11, second),
        (12, f"<{first[:99]}>"),
        (13, first + second),
        (14, f"{first}-{second}"),
        (15, first[:50]),
        (16, first[50:]),
        (17, "é" * 100_000),
        (18, LONG_TEXT[1000:200_000]),
    ]
    assert_rows_equal(
        remove_duplicate_substrings(docs_frame(spark, docs)),
        reference_window_dedup(docs, 100),
    )
    assert_rows_equal(remove_duplicate_substrings(docs_frame(spark, [])), [])


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (8, {}),
        (21, {"piece_bytes": 37}),
        (50, {"busy_anchor": 4}),
        (100, {"busy_anchor": 2}),
    ],
)
def test_chunk_size_and_skew_threshold_do_not_affect_results(spark, window, options):
    rng = random.Random(window)
    parts = ["".join(rng.choices("abñ", k=rng.randint(1, window))) for _ in range(8)]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(0, 9)))) for i in range(150)]
    result_df = remove_duplicate_substrings(docs_frame(spark, docs), window, **options)
    assert_rows_equal(result_df, reference_window_dedup(docs, window))


def test_dedup_handles_anchor_exceeding_sort_batch_size(spark):
    rng = random.Random(0)
    docs = [
        (i, f"{rng.randrange(10**5):05}{'=' * 90}{i % 2:05}") for i in range(60_000)
    ]
    assert_rows_equal(
        remove_duplicate_substrings(docs_frame(spark, docs)),
        reference_window_dedup(docs, 100),
    )


def test_repeated_passages_query_matches_reference(spark):
    docs = table_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_window_dedup(docs, 100)
    ]
    assert_rows_equal(repeated_passages(spark, get_data_folder("sf0.01")), expected)
