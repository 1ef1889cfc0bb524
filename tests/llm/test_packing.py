"""Test sequence packing against a piece-by-piece reference implementation and by reconstructing the documents."""

import math
from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pytest

from leadflume.llm import queries
from leadflume.llm.packing import (
    SequenceCapacity,
    FitHeuristic,
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack,
)
from leadflume.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    checksum,
    make_documents_df,
    expected_ids,
    pack_int32,
    generate_prose,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def reference_packing(lengths, capacity, fit):
    limits, residuals, placements = np.array(astuple(capacity)), [], []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        candidates = [
            index
            for index, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        best = min(
            candidates,
            key=lambda n: fit.slack(residuals[n][None] / limits, demand / limits),
            default=len(residuals),
        )
        residuals += [limits.copy()] * (best == len(residuals))
        placements.append((best, capacity.tokens - residuals[best][0]))
        residuals[best] -= demand
    return placements


def validated_sequence_lengths(rows, capacity):
    """Return the piece lengths per sequence, asserting that pieces are contiguous and within all capacity limits."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length or 0)
    for lengths in sequences.values():
        assert np.all(
            np.array([sum(lengths), len(lengths), sum(np.square(lengths))])
            <= astuple(capacity)
        )
    return sequences


@pytest.mark.parametrize(
    "fit",
    [
        FitHeuristic(),
        FitHeuristic("dot"),
        FitHeuristic("norm", (1, 1, 1)),
        FitHeuristic("dot", (1, 2, 3)),
    ],
)
@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(64, 64, 4096),
        SequenceCapacity(64, 3, 4096),
        SequenceCapacity(64, 8, 1700),
    ],
)
def test_batching_equal_length_pieces_matches_sequential_packing(capacity, fit):
    lengths = np.sort(np.random.default_rng(0).integers(0, 41, 300))[::-1]
    assert list(zip(*best_fit_decreasing(lengths, capacity, fit))) == reference_packing(
        lengths, capacity, fit
    )


def test_each_capacity_limit_is_enforced():
    def assign_sequences(capacity):
        return best_fit_decreasing(np.array([7, 4, 4, 2]), capacity, FitHeuristic())[
            0
        ].tolist()

    assert assign_sequences(SequenceCapacity(10, 9, 100)) == [0, 1, 1, 1]
    assert assign_sequences(SequenceCapacity(10, 2, 100)) == [0, 1, 1, 0]
    assert assign_sequences(SequenceCapacity(10, 2, 50)) == [0, 1, 1, 2]
    with pytest.raises(ValueError, match="0 to 6 tokens"):
        assign_sequences(SequenceCapacity(10, 2, 48))


def test_sharded_packing_is_near_lower_bound_with_duplicate_rows(spark):
    lengths = [
        *np.random.default_rng(0).integers(1, 1200, 8000).tolist(),
        *[300] * 4000,
        None,
    ]
    pieces = make_df(
        spark,
        "length long, number string, Offset string",
        [(length, "mine", "old") for length in lengths],
    )
    rows = pack(pieces, shard_pieces=3000).collect()
    assert_same_rows(
        [(row.length, row.number) for row in rows],
        [(length, "mine") for length in lengths],
    )
    assert len({row.sequence_id >> 32 for row in rows}) == 5
    assert (
        len(validated_sequence_lengths(rows, SequenceCapacity()))
        <= 1.01 * sum(lengths[:-1]) / 2048
    )


def test_packed_sequences_preserve_all_document_token_ids(spark):
    rows = [(doc_id, generate_prose(doc_id, doc_id * 2)) for doc_id in range(30)]
    capacity = SequenceCapacity(50, 3, 1600)
    pieces = tokenize_and_split(
        make_documents_df(spark, rows), tokenizer_path(queries.TOKENIZER_FILE), capacity
    )
    packed_df = pack(pieces, capacity)
    placements = packed_df.orderBy("piece").collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sequences.keys() == validated_sequence_lengths(placements, capacity).keys()
    for doc_id, text in rows:
        doc_pieces = [
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
            for row in placements
            if row.doc_id == doc_id
        ]
        assert b"".join(doc_pieces) == pack_int32(expected_ids(text))


def test_edge_case_rows_are_split_with_short_piece_first(spark, odd_corpus, no_corpus):
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = expected_ids(text)
        bounds = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        expected += [
            (doc_id, n, start, end - start, checksum(ids[start:end]))
            for n, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]
    rows = queries.packed_pieces(spark, odd_corpus).collect()
    assert_same_rows([tuple(row[:5]) for row in rows], expected)
    assert len(validated_sequence_lengths(rows, SequenceCapacity())) == math.ceil(
        sum(row.length for row in rows) / 2048
    )
    assert collect_tuples(queries.packed_pieces(spark, no_corpus)) == []
