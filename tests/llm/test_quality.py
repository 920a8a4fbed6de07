import zlib

import numpy as np
import pyarrow as pa

from cuadre.llm.boosting import BoostingParams
from cuadre.llm.quality import QualityClassifier
from cuadre.llm.queries import quality_scores
from cuadre.llm.text_statistics import STATISTICS, compute_text_statistics
from cuadre.sources.literals import literal_frame
from tests.llm.support import EDGE_CASE_DOCS, docs_frame, generate_text, table_rows
from tests.support import assert_rows_equal, get_data_folder, rows, write_parquet

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_are_independent_of_batch():
    text = "Go go go 42.\nGo go go 42."
    batch_stats = compute_text_statistics(pa.array(["Go", "", text, "42. x"]))
    assert np.array_equal(batch_stats[2], compute_text_statistics(pa.array([text]))[0])
    assert not batch_stats[1].any()
    expected = {
        "words": 8,
        "stuttered_word_share": 2 / 8,
        "distinct_word_share": 3 / 8,
        "top_word_share": 4 / 8,
        "wordless_token_share": 2 / 8,
        "distinct_line_share": 1 / 2,
        "sentence_line_share": 1,
    }
    assert {
        name: batch_stats[2][STATISTICS.index(name)] for name in expected
    } == expected


def test_boosted_trees_learn_xor_and_match_naive_traversal():
    points = np.random.default_rng(0).normal(size=(4000, 3))
    labels = ((points[:, 0] > 0.3) ^ (points[:, 1] > -0.4)).astype(float)
    forest = BoostingParams().fit(points[:3000], labels[:3000])
    assert np.mean((forest.probabilities(points[3000:]) > 0.5) == labels[3000:]) > 0.97

    def predict_naively(point):
        margin = forest.bias
        for features, thresholds, values in zip(
            forest.features, forest.thresholds, forest.values
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += values[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert np.allclose(
        forest.probabilities(points[:50]),
        [predict_naively(point) for point in points[:50]],
    )


def test_classifier_handles_edge_case_documents_and_labels(spark):
    good = [(100 + n, generate_text(n, 30 + n)) for n in range(30)]
    spam = [(200 + n, "BUY!! " * (30 + n)) for n in range(30)]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in (good + spam)[1:-1]]
    labels += [(100, 0), (100, 1), (101, 1), (229, None), (5, 7), (None, 1), (999, 0)]
    docs_df = docs_frame(spark, good + spam + EDGE_CASE_DOCS)
    classifier = QualityClassifier.train(
        docs_df, literal_frame(spark, labels, LABEL_SCHEMA), 50
    )

    scores = dict(rows(docs_df.select("doc_id", classifier.score("text"))))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == scores[2]
    accepted_df = classifier.accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    accepted_ids = [doc_id for (doc_id,) in rows(accepted_df.select("doc_id"))]
    assert sorted(i for i in accepted_ids if 100 <= i < 300) == [
        doc_id for doc_id, _ in good
    ]
    assert accepted_ids.count(6) == 2


def test_score_is_one_half_with_empty_training_set(spark):
    empty_df = docs_frame(spark, [])
    classifier = QualityClassifier.train(
        empty_df, literal_frame(spark, [], LABEL_SCHEMA)
    )
    assert_rows_equal(
        docs_frame(spark, [(1, "x")]).select(classifier.score("text")), [(0.5,)]
    )
    assert_rows_equal(classifier.accepted(empty_df), [])


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    scored = rows(quality_scores(spark, get_data_folder("sf0.01")))
    labels = dict(table_rows("labels", "doc_id", "quality"))
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in scored if is_held_out
    }
    assert set(held_out) == {
        i for i, *_ in scored if zlib.crc32(str(i).encode()) % 5 == 0
    }
    assert (
        np.mean([held_out[i] == label for i, label in labels.items() if i in held_out])
        > 0.95
    )

    flipped_labels = [
        (i, 1 - label if i in held_out else label) for i, label in labels.items()
    ]
    write_parquet(tmp_path / "labels.parquet", flipped_labels, LABEL_SCHEMA)
    (tmp_path / "documents.parquet").symlink_to(
        f"{get_data_folder('sf0.01')}/documents.parquet"
    )
    assert_rows_equal(quality_scores(spark, str(tmp_path)), scored)
