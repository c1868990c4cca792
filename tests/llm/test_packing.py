"""Tests that sequence packing places each token exactly once and matches a linear best-fit search."""

import math
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faunaflow.llm import queries
from faunaflow.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
    compute_num_shards,
)
from tests.llm.corpora import (
    TEXT_SCHEMA,
    token_ids_to_bytes,
    read_corpus_rows,
    crc32,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def check_sequence_lengths(packed_pieces, capacity: int) -> dict[int, int]:
    """Assert that sequences have no gaps and fit within capacity, then return their lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return sequence_lengths


@settings(deadline=None)
@given(st.data(), st.integers(1, 33))
def test_packer_selects_best_fit_bin(data, capacity):
    packer = BestFitPacker(capacity)
    bin_loads = defaultdict(int)
    for length in data.draw(st.lists(st.integers(1, capacity), max_size=60)):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        bin_id, offset = packer.place(length)
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length
    assert packer.bins == len(bin_loads)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_packer_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        BestFitPacker(8).place(length)


def test_job_packs_all_tokens_with_high_utilization(spark, corpus, plain_ids):
    expected = []
    for doc_id, text, *_ in read_corpus_rows(corpus, "documents"):
        token_ids = [*plain_ids(text), 0]
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.append(
                (doc_id, piece_index, start, end - start, crc32(token_ids[start:end]))
            )
    packed_pieces = queries.best_fit_packing(spark, corpus).collect()
    assert_rows_equal([piece[:5] for piece in packed_pieces], expected)
    sequence_lengths = check_sequence_lengths(packed_pieces, 2048)
    assert (
        len(sequence_lengths)
        <= math.ceil(1.01 * sum(sequence_lengths.values()) / 2048) + 1
    )


def test_sequence_ids_are_unique_across_shards_and_independent_of_row_order(spark):
    rows = [(n, 0, n * 7 % 50 + 1) for n in range(2000)]
    forward_result, reversed_result = (
        pack_pieces(
            make_df(spark, input_rows, "doc_id long, piece int, length long"), 5, 64
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert_rows_equal(forward_result, reversed_result)
    sequence_lengths = check_sequence_lengths(forward_result, 64)
    assert (
        len(forward_result) == len(rows)
        and len(sequence_lengths) <= 1.03 * sum(sequence_lengths.values()) / 64
    )


@pytest.mark.parametrize(
    "texts, shards", [([], 1), ([None], 1), (["a"] * 25, 3), (["é" * 200, None], 4)]
)
def test_shard_count_scales_with_rows_and_bytes(spark, texts, shards):
    documents_df = make_df(spark, enumerate(texts), TEXT_SCHEMA)
    assert (
        compute_num_shards(
            documents_df, documents_per_shard=10, text_bytes_per_shard=100
        )
        == shards
    )


def test_assembles_sequences_from_null_empty_and_duplicate_rows(spark, vocabulary):
    rows = [(1, "a b c d"), (2, "a b c"), (3, None), (3, None), (None, "")]
    internal_columns = "ids piece start length offset sequence_id"
    documents_df = with_conflicting_columns(
        make_df(spark, rows, TEXT_SCHEMA), internal_columns
    )
    sequences_df = assemble_sequences(
        pack_documents(documents_df, vocabulary, 0, capacity=4)
    )
    expected = [
        ([1], [0], token_ids_to_bytes([275, 269, 288, 0])),
        ([2], [0], token_ids_to_bytes([64, 275, 269, 0])),
        ([None, 1, 3, 3], [0, 1, 2, 3], token_ids_to_bytes([0, 64, 0, 0])),
    ]
    assert_rows_equal(sequences_df.drop("sequence_id"), expected)
