import os

import pytest
from pyspark.sql import functions as F

from cuadre.llm.exact_dedup import (
    drop_duplicate_documents,
    start_dedup_stream,
    read_dedup_results,
    sha256,
)
from tests.llm.support import EDGE_CASE_DOCS, LONG_TEXT, docs_frame, normalize_docs
from tests.support import assert_rows_equal, killed_while_publishing, write_parquet

SCHEMA = "doc_id bigint, text string"


def read_dedup_decisions(spark, location):
    return read_dedup_results(spark, location).select(
        "doc_id", "keep_id", "group_size", "kept"
    )


def reference_exact_dedup(docs):
    ids_by_text = {}
    for doc_id, text in sorted(normalize_docs(docs)):
        ids_by_text.setdefault(text, []).append(doc_id)
    return [
        (doc_id, doc_ids[-1], len(doc_ids), rank == len(doc_ids))
        for doc_ids in ids_by_text.values()
        for rank, doc_id in enumerate(doc_ids, 1)
    ]


def length_parity(text):
    return (F.length(text) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, length_parity])
def test_recovers_state_after_crash_and_deduplicates_only_identical_text(
    spark, tmp_path, location, digest
):
    source_dir = tmp_path / "arriving documents"
    second_batch = [
        (0, LONG_TEXT),
        (20, "ab"),
        (21, "AB"),
        (22, "ab"),
        (23, ""),
        (24, "ab "),
    ]

    def run_stream():
        query = start_dedup_stream(spark, str(source_dir), location, digest=digest)
        query.awaitTermination()
        return query

    write_parquet(source_dir / "1.parquet", EDGE_CASE_DOCS, SCHEMA)
    run_stream()
    assert_rows_equal(
        read_dedup_decisions(spark, location), reference_exact_dedup(EDGE_CASE_DOCS)
    )

    write_parquet(source_dir / "2.parquet", second_batch, SCHEMA)
    os.utime(source_dir / "2.parquet", (10**9, 10**9))
    with killed_while_publishing(after=digest is sha256):
        run_stream()
    write_parquet(source_dir / "3.parquet", [(30, "AB"), (19, "ab")], SCHEMA)
    (state_operator,) = run_stream().lastProgress.stateOperators
    all_docs = [*EDGE_CASE_DOCS, *second_batch, (30, "AB"), (19, "ab")]
    assert_rows_equal(
        read_dedup_decisions(spark, location), reference_exact_dedup(all_docs)
    )
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)


def test_rereads_earlier_file_only_on_digest_match(spark, tmp_path, location):
    source_dir = tmp_path / "documents"

    def ingest_doc(doc_id, text):
        write_parquet(source_dir / f"{doc_id}.parquet", [(doc_id, text)], SCHEMA)
        start_dedup_stream(spark, str(source_dir), location).awaitTermination()

    ingest_doc(1, "a")
    ingest_doc(2, "b")
    # Corrupt the file so that any attempt to read it fails.
    (source_dir / "2.parquet").write_bytes(b"not Parquet")
    ingest_doc(3, "a")
    assert_rows_equal(
        read_dedup_decisions(spark, location),
        [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)],
    )
    (source_dir / "2.parquet").write_bytes(b"")
    with pytest.raises(Exception, match="a file seen earlier is gone"):
        ingest_doc(4, "b")


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["awkward", "empty"])
def test_keeps_one_row_per_text_and_preserves_columns(spark, docs):
    docs_df = docs_frame(spark, docs)
    deduped_df = drop_duplicate_documents(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(row[0],) for row in reference_exact_dedup(docs) if row[3]],
    )


def test_streams_in_place_only_for_full_folder_scan(spark, location):
    docs_frame(spark, [(1, "a"), (2, "a"), (3, "a"), (None, "b")]).write.parquet(
        location
    )
    source_df = spark.read.parquet(location)
    deduped_df = drop_duplicate_documents(source_df)
    assert set(source_df.inputFiles()) <= set(deduped_df.inputFiles())
    assert_rows_equal(deduped_df.select("doc_id"), [(3,)])
    assert_rows_equal(
        drop_duplicate_documents(source_df.where("doc_id < 3")).select("doc_id"), [(2,)]
    )
    docs_frame(spark, [(4, "a")]).write.parquet(location, mode="append")
    assert_rows_equal(drop_duplicate_documents(source_df).select("doc_id"), [(3,)])
