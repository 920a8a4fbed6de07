import random
from itertools import combinations

import pytest

from cuadre.llm.census import BLOCK_SIZE_SETTING, choose_block_size
from cuadre.llm.jaccard import JaccardJoin
from cuadre.session import configured
from tests.llm.support import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    docs_frame,
    normalize_docs,
    generate_text,
)
from tests.support import assert_rows_equal


def shingles(text, width):
    words = text.encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


class BruteForceJaccard:
    def __init__(self, docs, width=5, percent=75):
        shingle_sets = {
            doc_id: shingles(text, width)
            for doc_id, text in sorted(normalize_docs(docs))
        }
        min_id_by_set = {
            shingle_set: doc_id
            for doc_id, shingle_set in reversed(shingle_sets.items())
            if shingle_set
        }
        canonical_ids = {
            doc_id: min_id_by_set.get(shingle_set, doc_id)
            for doc_id, shingle_set in shingle_sets.items()
        }
        self.links, component_ids = [], dict(canonical_ids)
        for a, b in combinations(sorted(set(canonical_ids.values())), 2):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            if overlap and 100 * overlap >= percent * union_size:
                self.links.append((a, b, overlap, union_size))
                min_id, max_id = sorted([component_ids[a], component_ids[b]])
                component_ids = {
                    i: min_id if label == max_id else label
                    for i, label in component_ids.items()
                }
        self.members = [
            (i, len(shingle_sets[i]), canonical_ids[i]) for i, _ in normalize_docs(docs)
        ]
        self.components = [
            (i, len(shingle_sets[i]), component_ids[i]) for i, _ in normalize_docs(docs)
        ]


def generate_near_duplicates(seed, count=250):
    """Generate documents by lightly editing earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    vocabulary = generate_text(seed, 90).split()
    word_lists = [rng.sample(vocabulary, size) for size in (1, 3, 4, 8, 12, 20, 40, 60)]
    while len(word_lists) < count:
        words = list(rng.choice(word_lists))
        for _ in range(rng.randint(1, 1 + len(words) // 3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = rng.sample(
                vocabulary, rng.randint(0, 1)
            )
        word_lists.append(words)
    rng.shuffle(word_lists)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)]


@pytest.mark.parametrize(
    ("percent", "boundary"), [(75, None), (75, 0), (60, 1000), (70, 6)], ids=str
)
def test_join_matches_brute_force_for_any_boundary(spark, percent, boundary):
    docs = generate_near_duplicates(percent + (boundary or 1))
    join = JaccardJoin(
        docs_frame(spark, docs), width=1, percent=percent, boundary=boundary
    )
    expected = BruteForceJaccard(docs, 1, percent)
    assert_rows_equal(join.links(), expected.links)
    assert_rows_equal(join.members(), expected.members)
    assert_rows_equal(join.components(), expected.components)


def test_handles_edge_case_docs_and_borderline_similarity(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (10, LONG_TEXT[: len(LONG_TEXT) * 4 // 5]),
        (11, "Few\tWORDS "),
        (12, "few words"),
        (13, "few words more"),
        (14, "É"),
        (15, "é"),
        (16, "a b c d e f g"),
        (17, "a b c d e f g h"),
        (18, "a b c d e f"),
    ]
    assert_rows_equal(
        JaccardJoin(docs_frame(spark, docs)).components(),
        BruteForceJaccard(docs).components,
    )
    assert_rows_equal(JaccardJoin(docs_frame(spark, [])).components(), [])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    words = generate_text(1, 150).split()
    docs = [
        (i, " ".join(words).replace(words[i % 150], f"edit{i}")) for i in range(3000)
    ]
    components_df = JaccardJoin(docs_frame(spark, docs)).components()
    assert_rows_equal(components_df, [(i, 146, 0) for i, _ in docs])
    assert sum(pair_counts) < 10 * len(docs)


def test_default_boundary_separates_short_and_long_prefixes(spark):
    docs = [
        (2 * n + variant, f"{generate_text(n, n)} end{variant}")
        for n in (14, 400)
        for variant in (0, 1)
    ]
    assert 3 < JaccardJoin(docs_frame(spark, docs)).boundary < 90


def test_block_size_scales_with_corpus_size_within_bounds():
    sizes_mib = [
        choose_block_size(size) // 2**20 for size in (0, 2**36, 2**40, 2**46, 2**60)
    ]
    assert sizes_mib == [4, 4, 16, 128, 128]


def test_block_size_does_not_affect_links(spark):
    docs = generate_near_duplicates(3)
    with configured(spark, {BLOCK_SIZE_SETTING: "1000"}):
        assert_rows_equal(
            JaccardJoin(docs_frame(spark, docs)).links(), BruteForceJaccard(docs).links
        )
