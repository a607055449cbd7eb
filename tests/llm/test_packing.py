"""Tests for histogram-based sequence packing against a piece-by-piece reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.llm import packing, queries
from beatbook.llm.vocabulary import Vocabulary
from beatbook.session import create_small_dataframe
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    stored,
    table,
    with_conflicting_columns,
)


def _reference_sequence_lengths(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    seq_lengths = []
    while large_lengths:
        longest = large_lengths.pop(0)
        paired_length = next(
            (length for length in large_lengths if longest + length <= capacity), 0
        )
        if paired_length:
            large_lengths.remove(paired_length)
        seq_lengths.append(longest + paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max(
            (
                seq_length
                for seq_length in seq_lengths
                if seq_length + length <= capacity
            ),
            default=0,
        )
        if best_fit:
            seq_lengths.remove(best_fit)
        seq_lengths.append(best_fit + length)
    return sorted(seq_lengths)


def _sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length) placements, asserting they are contiguous."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


def _reference_pieces(rows, capacity):
    tokenizer = Vocabulary.load().tokenizer()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, piece_index, start, len(
                chunk := token_ids[start : start + capacity]
            ), chunk.tobytes()


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 40))
def test_slot_plan_matches_reference_packing(data, capacity):
    histogram = Counter(
        data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 12)))
    )
    placements = {
        (slots.length, rank): (
            slots.first_sequence + slot_index // slots.per_sequence,
            slots.offset + slot_index % slots.per_sequence * slots.length,
            slots.length,
        )
        for slots in packing.plan_slots(histogram, capacity)
        for slot_index, rank in enumerate(range(slots.first_rank, slots.end_rank))
    }
    assert set(placements) == {
        (length, rank) for length, count in histogram.items() for rank in range(count)
    }
    assert _sequence_lengths(placements.values()) == _reference_sequence_lengths(
        list(histogram.elements()), capacity
    )


def test_slot_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length + 7 * length for length in range(1, 2049)}
    assert len(packing.plan_slots(histogram, 2048)) < 20_000


def test_chunks_and_packs_edge_cases_with_skewed_lengths(spark):
    rows = make_edge_case_documents() + [(9, "the same")] * 300
    pieces_df = packing.tokenize_and_chunk(
        table(spark, "documents", rows), Vocabulary.load(), 100
    )
    packed = packing.pack(
        with_conflicting_columns(pieces_df).selectExpr("*", "'old' AS offset"),
        100,
        shard_tokens=200,
    ).collect()
    assert to_sorted_tuples(row[:5] for row in packed) == to_sorted_tuples(
        _reference_pieces(rows, 100)
    )
    seq_lengths = _sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert seq_lengths == _reference_sequence_lengths(
        [row.length for row in packed], 100
    )
    assert {row["row"] for row in packed} == {"mine"}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack(create_small_dataframe(spark, [(length,)], "length int"), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack(
            packing.tokenize_and_chunk(table(spark, "documents", []), Vocabulary.load())
        ).collect()
        == []
    )


def test_query_sequence_count_is_near_optimal(spark, medium_dir):
    packed = queries.packed_pieces(spark, medium_dir).collect()
    rows = [(row["doc_id"], row["text"]) for row in stored(medium_dir, "documents")]
    expected = [
        (*metadata, zlib.crc32(id_bytes))
        for *metadata, id_bytes in _reference_pieces(rows, 2048)
    ]
    assert to_sorted_tuples(row[:5] for row in packed) == to_sorted_tuples(expected)
    seq_lengths = _sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert max(seq_lengths) <= 2048 and len(seq_lengths) <= math.ceil(
        1.01 * sum(seq_lengths) / 2048
    )
