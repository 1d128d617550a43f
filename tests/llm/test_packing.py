"""Tests for sequence packing: all tokens are preserved, capacity is respected and unused space is near minimal."""

import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from platewatch.errors import DataError
from platewatch.llm import queries
from platewatch.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    minimum_slack_patterns,
    pack_pieces,
)
from platewatch.llm.queries import TRAINING_VOCABULARY, load_named_encoder
from tests.brute_force import read_rows
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns

COUNTS = st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5)


def reference_chunks(tokenizers: dict, text: str | None, capacity: int) -> list[bytes]:
    ids = np.array(
        [
            *tokenizers[TRAINING_VOCABULARY]
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ],
        "<u4",
    )
    return [
        ids[start : start + capacity].tobytes()
        for start in range(0, len(ids), capacity)
    ]


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return each sequence's length and assert that sequence ids and offsets are contiguous."""
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == length_by_sequence[piece["sequence_id"]]
        length_by_sequence[piece["sequence_id"]] += piece["length"]
    assert sorted(length_by_sequence) == list(range(len(length_by_sequence)))
    return list(length_by_sequence.values())


@given(COUNTS, st.integers(0, 70))
def test_subset_sum_is_optimal(counts, capacity):
    combinations = itertools.product(
        *[range(0, length * count + 1, length) for length, count in counts.items()]
    )
    solution = solve_subset_sum(counts, capacity)
    assert all(count <= counts[length] for length, count in solution.items())
    assert sum(Counter(solution).elements()) == max(
        total for total in map(sum, combinations) if total <= capacity
    )


@given(COUNTS)
def test_patterns_use_every_piece_once(counts):
    used_counts = Counter()
    for pattern, repeats in minimum_slack_patterns(counts, 30):
        assert sum(Counter(pattern).elements()) <= 30
        used_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == +Counter(counts)


def test_finds_packing_missed_by_best_fit_decreasing():
    assert list(minimum_slack_patterns({3: 2 * 10**9, 2: 4 * 10**9}, 7)) == [
        ({3: 1, 2: 2}, 2 * 10**9)
    ]


def test_sample_packing_is_lossless_and_near_optimal(strained, sample_dir, tokenizers):
    packed_df = queries.packed_sequences(strained, sample_dir)
    expected = [
        (row["doc_id"], piece_index, 2048 * piece_index, len(ids) // 4, zlib.crc32(ids))
        for row in read_rows(sample_dir, "documents")
        for piece_index, ids in enumerate(
            reference_chunks(tokenizers, row["text"], 2048)
        )
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(collect_records(packed_df))
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_edge_case_rows_round_trip_through_packing(odd_docs, no_docs, tokenizers):
    encoder = load_named_encoder(TRAINING_VOCABULARY)
    packed_df = pack_pieces(
        with_conflicting_columns(tokenize_and_split(odd_docs, encoder, 50, end_id=0)),
        50,
    )
    assert max(sequence_lengths(collect_records(packed_df))) == 50
    unpacked_pieces = Counter(
        ids[4 * (end - length) : 4 * end]
        for _, ids, lengths in collect_rows(assemble_sequences(packed_df))
        for length, end in zip(lengths, itertools.accumulate(lengths))
    )
    assert unpacked_pieces == Counter(
        ids
        for row in EDGE_CASE_ROWS
        for ids in reference_chunks(tokenizers, row[1], 50)
    )
    assert pack_pieces(tokenize_and_split(no_docs, encoder, 50, end_id=0), 50).isEmpty()


def test_splits_only_documents_exceeding_sequence_length(spark):
    docs = make_df(spark, doc_id=[3, 4], text=["a " * 3, "a " * 4])
    pieces_df = tokenize_and_split(
        docs, load_named_encoder(TRAINING_VOCABULARY), 4, end_id=0
    )
    assert_same_rows(pieces_df.drop("ids"), [(3, 0, 0, 4), (4, 0, 0, 4), (4, 1, 4, 1)])


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(DataError, match="3 pieces"):
        pack_pieces(make_df(spark, length=[5, 0, 9, None]), 8, keys=["length"])
