"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from cuadre.llm import decontamination
from cuadre.llm.decontamination import find_benchmark_items, mark_contaminated
from cuadre.llm.queries import benchmark_contamination
from cuadre.sources.literals import literal_frame
from tests.llm.support import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    docs_frame,
    normalize_docs,
    generate_text,
    table_rows,
)
from tests.support import assert_rows_equal, get_data_folder, rows

TEMPLATE = (
    "{0} walks {1} {2} to the market and {3} walks {4} {5} to the river. If {6} rests while {7} "
    "waits, how many {8} farther does {9} walk than {10}?"
)
QUESTION = TEMPLATE.format(*"Ana 12 miles Ben 7 miles Ana he miles Ana Ben".split())
GERMAN = "Die große Straße führt außen um das weiße Schloß herum und schließlich über den Fluß"
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, GERMAN),
    (3, "what colour are ripe lemons?"),
    (4, "WHICH PLANET SPINS FASTEST AROUND ITS OWN TILTED AXIS"),
    (5, "yes"),
    (6, ""),
    (7, None),
    (None, generate_text(6, 40)),
]


def benchmark(spark, items=ITEMS):
    return literal_frame(spark, items, "item_id bigint, text string")


def test_matches_only_copies_and_consistent_variants(spark):
    expected_by_text = {
        QUESTION: (1, False),
        QUESTION.upper().replace(" ", "\n"): (1, False),
        QUESTION.lower().replace(",", " — ").replace("?", "”"): (1, False),
        QUESTION.replace("the river", "the wide river"): (1, False),
        " ".join(QUESTION.split()[:14]): (1, False),
        TEMPLATE.format(*"Émile 3.5 km Zoe nine km Émile she km Émile Zoe".split()): (
            1,
            True,
        ),
        GERMAN.upper(): (2, False),
        "What colour are ripe lemons": (3, False),
        ITEMS[4][1].lower(): (4, False),
    }
    clean_texts = [
        TEMPLATE.format(*"Kim 1 km Lee 2 feet Max he yards Ned Ola".split()),
        " ".join(QUESTION.split()[:9]),
        "yes",
        generate_text(6, 40),
        generate_text(1, 40).upper(),
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
    ]
    docs = [
        (i, f"{generate_text(i + 50, 9)} {text} end")
        for i, text in enumerate([*expected_by_text, *clean_texts])
    ]
    matches = rows(find_benchmark_items(docs_frame(spark, docs), benchmark(spark)))
    assert_rows_equal(
        [
            (doc_id, item_id, num_changed > 0)
            for doc_id, item_id, _, num_changed in matches
        ],
        [(i, *expected) for i, expected in enumerate(expected_by_text.values())],
    )


def test_handles_edge_case_docs_and_ignores_items_split_across_docs(spark):
    injected_docs = [(10, f"{LONG_TEXT} {QUESTION}")] * 2 + [
        (11, "what colour are"),
        (12, "ripe lemons"),
    ]
    docs = EDGE_CASE_DOCS + injected_docs
    expected = [(i, i == 10, int(i == 10), 0) for i, _ in normalize_docs(docs)]
    assert_rows_equal(
        mark_contaminated(docs_frame(spark, docs).coalesce(1), benchmark(spark)),
        expected,
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    candidate_pairs = []
    original_occurrences = decontamination._consistent_occurrences

    def record_candidates(candidates_df, matching):
        candidate_pairs.extend(
            rows(candidates_df.select("doc_id", "item_id").distinct())
        )
        return original_occurrences(candidates_df, matching)

    monkeypatch.setattr(decontamination, "_consistent_occurrences", record_candidates)
    phrase = "which of the following statements is true of all of the usual"
    items = [(n, f"{phrase} {generate_text(n, 20)}") for n in range(200)]
    docs = [(n, f"{phrase} {generate_text(1000 + n, 20)}") for n in range(200)]
    # Document 501 reaches the 13-word threshold only if the common phrase's 12 words are counted.
    docs += [(500, items[5][1]), (501, " ".join(items[6][1].split()[:13]))]
    matches_df = find_benchmark_items(docs_frame(spark, docs), benchmark(spark, items))
    assert_rows_equal(matches_df, [(500, 5, 1.0, 0), (501, 6, 13 / 32, 0)])
    assert sorted(candidate_pairs) == [(500, 5), (501, 6)]


def test_matches_mostly_numeric_questions_with_substituted_numbers(spark):
    def format_numbers(start, count=12):
        return ", ".join(map(str, range(start, start + count)))

    mean_prompt = "what is the mean of"
    gap_prompt = "find the widest gap between neighbours in this list"
    items = [
        (1, f"{mean_prompt} {format_numbers(1)}"),
        (2, f"{mean_prompt} {format_numbers(21)}"),
        (3, f"{gap_prompt} {format_numbers(41)}"),
        (4, "which is the mode among " + "5 6 " * 6),
    ]
    docs = [
        (1, f"so {mean_prompt} {format_numbers(100)} then"),
        (2, f"{gap_prompt} right here: {format_numbers(100)}"),
        (3, format_numbers(100, 50)),
        (4, f"{gap_prompt} {generate_text(1, 30)} {format_numbers(100)}"),
        (5, f"which is the mode among {format_numbers(100)}"),
        (6, f"{items[2][1]}, {format_numbers(100)}"),
    ]
    matches_df = find_benchmark_items(docs_frame(spark, docs), benchmark(spark, items))
    assert_rows_equal(
        matches_df, [(1, 1, 1.0, 12), (1, 2, 1.0, 12), (2, 3, 1.0, 12), (6, 3, 1.0, 0)]
    )


def test_matches_long_items_with_few_spaces(spark):
    texts = [
        "太阳系中哪一颗行星的自转速度最快，为什么？",
        "𠮷野さんが駅まで歩くと何分かかりますか",
        "ดาวเคราะห์ดวงใดหมุนเร็วที่สุด",
        "Define Donaudampfschifffahrtsgesellschaft",
        "GATTACAGATTACACCGGTTAA",
    ]
    docs = [(n, f"请回答{text}谢谢") for n, text in enumerate(texts)]
    docs += [
        (10, "太阳系中哪一颗行星\n的自转速度最快, 为什么?"),
        (11, "太阳系中有八颗行星。Other Names Here, not sure"),
    ]
    items_df = benchmark(spark, list(enumerate([*texts, "not sure" + "." * 20])))
    expected = [(n, n, 1.0, 0) for n in range(len(texts))] + [(10, 0, 1.0, 0)]
    assert_rows_equal(find_benchmark_items(docs_frame(spark, docs), items_df), expected)


def test_handles_empty_benchmark_or_corpus(spark):
    docs_df = docs_frame(spark, [(1, QUESTION)])
    assert_rows_equal(
        mark_contaminated(docs_df, benchmark(spark, [])), [(1, False, 0, 0)]
    )
    assert_rows_equal(
        mark_contaminated(docs_frame(spark, []), benchmark(spark, [(1, "")])), []
    )


def test_contamination_query_flags_docs_containing_benchmark_items(spark):
    items = [text.casefold() for (text,) in table_rows("benchmark", "text")]
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in table_rows("documents", "doc_id", "text")
    ]
    result_df = benchmark_contamination(spark, get_data_folder("sf0.01"))
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)
