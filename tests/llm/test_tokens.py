"""Tests for tokenization, the rANS entropy coder, and token files."""

from glob import glob
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm import rans, tokens
from cuadre.llm.queries import STORAGE_VOCABULARY, token_file_round_trip
from cuadre.llm.token_files import read_token_files, read_token_range, write_token_files
from cuadre.llm.tokens import Vocabulary
from cuadre.session import configured
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_DOCS,
    crc,
    docs_frame,
    ids_of,
    normalize_docs,
    pack_ids,
    generate_text,
)
from tests.support import LARGE_DATA_CONF, assert_rows_equal, get_data_folder, rows

EDGE_CASE_FRAGMENTS = [
    *"aAJzßÿÀÞ×é\u0301\u030cİΣ.,!?'<>|s1 \t\n\x1c\x85\xa0\u2028😀",
    *("<|endoftext|>", "'ll"),
]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def iter_expected_documents(docs):
    start = 0
    for doc_id, text in sorted(normalize_docs(docs)):
        yield doc_id, start, ids_of(text, 1)
        start += len(ids_of(text, 1))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(texts):
    assert encode_texts(STORAGE_VOCABULARY, texts) == [
        ids_of(text, 1) for text in texts
    ]


def test_latin_character_encoding_matches_tokenizer():
    texts = [f"{chr(code)}a{chr(code)}." for code in range(0x20, 0x180)]
    assert encode_texts(STORAGE_VOCABULARY, texts) == [
        ids_of(text, 1) for text in texts
    ]


def test_word_cache_collisions_and_overflow_do_not_affect_ids(monkeypatch):
    monkeypatch.setattr(tokens._CachedWordEncoder, "_SLOT_BITS", 3)
    monkeypatch.setattr(tokens._CachedWordEncoder, "_MAX_WORDS", 50)
    encoder = tokens._CachedWordEncoder(support.tokenizer())
    for text in [generate_text(seed % 3, 10 * seed) for seed in range(9)]:
        assert encode_texts(encoder, [text]) == [ids_of(text, 1)[:-1]]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    text = "Two  spaces,\n\nand lines."
    name = "byte_bpe_50k.json"
    expected = support.tokenizer(name).encode(text, add_special_tokens=False).ids
    assert encode_texts(Vocabulary(name, 70_000), [text, ""]) == [
        [*expected, 70_000],
        [70_000],
    ]


@pytest.mark.parametrize("count", [1, 511, 512, 513, 100_000, 1_200_001])
@pytest.mark.parametrize("size", [1, 2, 70_000])
def test_rans_decodes_ids_from_each_checkpoint(count, size):
    ids = (np.random.default_rng(count).zipf(1.2, count) % size).astype("<u4")
    table = rans.FrequencyTable.from_counts(np.bincount(ids, minlength=size))
    stream, checkpoints = rans.encode(ids, table)
    decoded = [rans.decode(stream, checkpoint, table) for checkpoint in checkpoints]
    assert np.array_equal(np.concatenate(decoded), ids)
    assert len(checkpoints) == (3 if count > 2**20 else 1)


def test_rans_encoded_size_is_near_entropy_bound():
    ids = (np.random.default_rng(0).zipf(1.2, 500_000) % 50_000).astype("<u2")
    counts = np.bincount(ids)
    stream, _ = rans.encode(ids, rans.FrequencyTable.from_counts(counts))
    assert 8 * len(stream) < -1.01 * np.log2(counts[ids] / len(ids)).sum()


@pytest.mark.parametrize(
    "damage", [lambda data: data[:100], lambda data: b"\1\2" + data[2:]]
)
def test_decoding_corrupt_block_raises(damage):
    ids = np.arange(5000, dtype="<u2")
    table = rans.FrequencyTable.from_counts(np.bincount(ids))
    stream, (checkpoint,) = rans.encode(ids, table)
    with pytest.raises(rans.CorruptBlockError):
        rans.decode(damage(stream), checkpoint, table)


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["awkward", "empty"])
def test_token_files_round_trip_documents_in_order(spark, location, docs):
    with configured(spark, LARGE_DATA_CONF):
        write_token_files(
            docs_frame(spark, docs), location, STORAGE_VOCABULARY, block_tokens=100
        )
    expected = [
        (i, start, len(ids), pack_ids(ids))
        for i, start, ids in iter_expected_documents(docs)
    ]
    assert_rows_equal(read_token_files(spark, location), expected)

    files = sorted(glob(f"{location}/blocks/*.parquet"))
    stored_doc_ids = [
        i for ids in pq.read_table(files)["doc_ids"].to_pylist() for i in ids
    ]
    assert stored_doc_ids == [row[0] for row in expected]
    segments = sorted(rows(read_token_range(spark, location, 150, 9000)))
    assert (
        b"".join(ids for _, ids in segments)
        == b"".join(row[3] for row in expected)[600:36000]
    )


def test_reading_corrupt_file_raises(spark, location):
    write_token_files(
        docs_frame(spark, [(1, generate_text(1, 99))]), location, STORAGE_VOCABULARY
    )
    corrupt_path = Path(f"{location}-damaged")
    for dataset in ("frequencies", "blocks"):
        table = pq.read_table(f"{location}/{dataset}")
        if dataset == "blocks":
            # Deliberately corrupt the stream by reversing its bytes.
            table = table.set_column(5, "stream", [[table["stream"][0].as_py()[::-1]]])
        pq.write_to_dataset(table, corrupt_path / dataset)
    with pytest.raises(Exception, match="token block is damaged"):
        read_token_files(spark, str(corrupt_path)).collect()


def test_token_file_round_trip_query(spark):
    docs = support.table_rows("documents", "doc_id", "text")
    expected = [
        (i, start, len(ids), crc(ids))
        for i, start, ids in iter_expected_documents(docs)
    ]
    assert_rows_equal(token_file_round_trip(spark, get_data_folder("sf0.01")), expected)
