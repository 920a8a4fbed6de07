import pytest

from corpus_pipeline import STAGES, run
from cuadre.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.support import EDGE_CASE_DOCS, docs_frame, generate_text
from tests.support import rows, write_parquet

ITEM = generate_text(900, 20)
EXPECTED_EDGE_CASE_IDS = {
    "quality_classifier": [-7, 1, 2, 3, 4, 5, 6, 6, 2**62],
    "exact_dedup": [2, 3, 4, 5, 6, 2**62],
    "ngram_jaccard_join": [-7, 1, 2, 3, 4, 5, 6, 6],
    "benchmark_decontamination": [-7, 1, 2, 3, 4, 5, 2**62],
}


def write_dataset(folder, docs, labels, items):
    doc_rows = [(doc_id, text, None, None, None) for doc_id, text in docs]
    for table, records in ((DOCUMENTS, doc_rows), (LABELS, labels), (BENCHMARK, items)):
        write_parquet(folder / f"{table.name}.parquet", records, table.schema)
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [(n, generate_text(n, 80 + n)) for n in range(30)]
    spam_docs = [(100 + n, "BUY!! " * (80 + n)) for n in range(30)]
    injected_docs = [
        (200, clean_docs[0][1]),
        (201, f"{clean_docs[1][1]} more"),
        (202, f"{generate_text(77, 70)} {ITEM}"),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in clean_docs + spam_docs]
    pieces_df = run(
        spark,
        write_dataset(
            tmp_path, clean_docs + spam_docs + injected_docs, labels, [(1, ITEM)]
        ),
    )
    assert {doc_id for doc_id, *_ in rows(pieces_df)} == {*range(1, 30), 200}


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert rows(run(spark, write_dataset(tmp_path, [], [], []))) == []


@pytest.mark.parametrize(("name", "stage"), STAGES[:-1])
def test_filter_stage_returns_retained_edge_case_rows_unchanged(
    spark, tmp_path, name, stage
):
    docs_df = docs_frame(spark, EDGE_CASE_DOCS)
    filtered = stage(
        spark, docs_df, write_dataset(tmp_path, [], [], [(1, generate_text(6, 20))])
    )
    assert filtered.columns == docs_df.columns
    filtered = rows(filtered)
    assert sorted(row[0] for row in filtered) == EXPECTED_EDGE_CASE_IDS[name]
    assert set(filtered) <= set(rows(docs_df))
