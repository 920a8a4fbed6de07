import math
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm.packing import (
    AttentionCost,
    assemble_sequences,
    assign_to_sequences,
    pack,
)
from cuadre.llm.queries import PACKING_VOCABULARY, packed_pieces
from tests.llm.support import (
    EDGE_CASE_DOCS,
    crc,
    docs_frame,
    ids_of,
    normalize_docs,
    table_rows,
)
from tests.support import assert_rows_equal, get_data_folder, rows

COST = AttentionCost(quadratic=1 / 16)


def reference_assignment(lengths, capacity):
    free_space = [capacity] * math.ceil(sum(lengths) / capacity)
    costs = [0.0] * len(free_space)
    pending = [(length, piece_id, 0) for piece_id, length in enumerate(lengths)]
    while pending:
        pending.sort(key=lambda entry: (-entry[0], entry[1]))
        length, piece_id, piece_offset = pending.pop(0)
        packed_length = min(length, max(free_space))
        sequence_id = min(
            (s for s, free in enumerate(free_space) if free >= packed_length),
            key=costs.__getitem__,
        )
        yield sequence_id, capacity - free_space[
            sequence_id
        ], piece_id, piece_offset, packed_length
        free_space[sequence_id] -= packed_length
        costs[sequence_id] += COST(packed_length)
        if packed_length < length:
            pending.append(
                (length - packed_length, piece_id, piece_offset + packed_length)
            )


def validate_and_measure_sequences(pieces_df, docs):
    """Assert pieces cover documents and sequences with no gaps or overlaps; return sequence lengths."""
    text_by_id = dict(docs)
    sequence_lengths = defaultdict(int)
    boundary_counts = Counter()
    for doc_id, text in docs:
        boundary_counts.update({(doc_id, 0): -1, (doc_id, len(ids_of(text, 2))): 1})
    for piece in sorted(
        pieces_df.toArrow().to_pylist(), key=lambda piece: piece["offset"]
    ):
        doc_id = piece["doc_id"]
        start = piece["start"]
        stop = piece["start"] + piece["length"]
        token_ids = ids_of(text_by_id[doc_id], 2)
        assert start < stop <= len(token_ids) == piece["doc_tokens"]
        assert piece["ids_crc32"] == crc(token_ids[start:stop])
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
        boundary_counts.update({(doc_id, start): 1, (doc_id, stop): -1})
    assert not any(boundary_counts.values())
    return list(sequence_lengths.values())


@settings(database=None)
@given(st.lists(st.integers(1, 32), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    assert list(assign_to_sequences(lengths, 32, COST)) == list(
        reference_assignment(lengths, 32)
    )


def test_attention_cost_balances_sequences_better_than_length_alone():
    lengths = (
        np.random.default_rng(0).lognormal(4, 1, 3000).clip(1, 700).astype(int).tolist()
    )

    def compute_cost_stddev(cost_fn):
        sequence_ids, *_, packed_lengths = np.array(
            list(assign_to_sequences(lengths, 4096, cost_fn))
        ).T
        return np.bincount(sequence_ids, COST(packed_lengths)).std()

    assert compute_cost_stddev(COST) < compute_cost_stddev(AttentionCost(quadratic=0))


def test_packs_edge_case_docs_losslessly_regardless_of_input_order(spark):
    def pack_docs(docs):
        return pack(
            docs_frame(spark, docs),
            PACKING_VOCABULARY,
            capacity=128,
            group_bytes=50_000,
        )

    assert (
        max(
            validate_and_measure_sequences(
                pack_docs(EDGE_CASE_DOCS), normalize_docs(EDGE_CASE_DOCS)
            )
        )
        == 128
    )
    assert_rows_equal(pack_docs(EDGE_CASE_DOCS[::-1]), rows(pack_docs(EDGE_CASE_DOCS)))
    assert_rows_equal(pack_docs([]), [])


def test_assembled_sequences_preserve_piece_order(spark):
    pieces_df = pack(docs_frame(spark, [(1, "a"), (2, "b c")]), PACKING_VOCABULARY)
    ((_, token_bytes, _, lengths),) = rows(assemble_sequences(pieces_df))
    assert np.frombuffer(token_bytes, "<u4").tolist() == ids_of("b c", 2) + ids_of(
        "a", 2
    )
    assert lengths == [3, 2]


def test_packing_query_minimizes_sequence_count(spark):
    pieces_df = packed_pieces(spark, get_data_folder("sf0.01"))
    lengths = validate_and_measure_sequences(
        pieces_df, table_rows("documents", "doc_id", "text")
    )
    assert max(lengths) == 4096
    assert len(lengths) == math.ceil(sum(lengths) / 4096)
