"""Test sum-of-squares bin packing against its objective, and round-trip packed documents."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from rosterlake.llm import queries
from rosterlake.llm.packing import (
    PackingSettings,
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    build_padded_sequences,
)
from rosterlake.plans.pruning import get_formatted_plan
from tests.llm.corpus import documents, make_edge_case_documents, run_sql


def make_piece(length):
    return Piece(0, length, 0, bytes(4 * length))


def get_sequence_lengths(pieces, window):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.length == len(piece.ids) // 4 > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


def assert_each_token_is_packed_once(pieces, rows, encode):
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    encoded_docs = [(row[0], [*encode(row[1]), 1]) for row in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )


def test_each_placement_minimizes_sum_of_squares():
    window, rng = 24, Random(1)
    packer = SumOfSquaresPacker(PackingSettings(window))

    def compute_placement_cost(level, length):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + length] += 1
        return (counts[1:window] ** 2).sum()

    for length in (rng.randint(1, window) for _ in range(2_000)):
        candidate_levels = [
            n for n in range(window - length + 1) if n == 0 or packer.counts[n]
        ]
        _, negated_level = min(
            (compute_placement_cost(level, length), -level)
            for level in candidate_levels
        )
        assert packer.best_level(length) == -negated_level
        packer.add(make_piece(length))


def test_memory_and_padding_are_bounded_when_pieces_exceed_half_window():
    packer = SumOfSquaresPacker(PackingSettings(window=100, min_gap=4, max_open=50))
    for _ in range(1_000):
        packer.add(make_piece(51))
        assert packer.counts.sum() <= 50
    packer.close()
    sequence_lengths = [
        sum(piece.length for piece in sequence) for sequence in packer.take_finished()
    ]
    assert (
        sum(sequence_lengths) == 51_000
        and max(sequence_lengths) <= 100
        and len(sequence_lengths) <= 1.05 * 510
    )


def test_packs_edge_case_documents_without_losing_tokens(spark, tokenizer_path, encode):
    docs_df = documents(spark, make_edge_case_documents())
    pieces = pack_documents(
        docs_df, tokenizer_path, 1, PackingSettings(window=256)
    ).collect()
    assert_each_token_is_packed_once(pieces, make_edge_case_documents(), encode)
    assert get_sequence_lengths(pieces, 256)


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b c d", 7)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_path, encode, text, padding
):
    pieces_df = pack_documents(
        documents(spark, [(1, text)]), tokenizer_path, 1, PackingSettings(window=12)
    )
    [sequence] = build_padded_sequences(pieces_df, pad_id=300, window=12).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *encode(text),
        1,
        *[300] * padding,
    ]
    assert sequence.lengths == [len(encode(text)) + 1]


def test_empty_input_returns_no_pieces(spark, tokenizer_path):
    assert pack_documents(documents(spark, []), tokenizer_path, 1).collect() == []


def test_sample_is_packed_with_high_fill_rate_and_no_shuffle(spark, sample_dir, encode):
    result_df = queries.pack_and_digest(
        queries.read_table(spark, sample_dir, "documents")
    )
    pieces = result_df.collect()
    _, rows = run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    assert_each_token_is_packed_once(pieces, rows, encode)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    assert np.mean(get_sequence_lengths(pieces, 2048)) > 0.99 * 2048
    assert "Exchange" not in get_formatted_plan(result_df)
