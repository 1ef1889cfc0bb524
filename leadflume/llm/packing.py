"""Pack documents into training sequences with best-fit decreasing vector bin packing (Panigrahy et al., 2011).

A piece of n tokens consumes n tokens, one document slot and an attention cost of n squared. In descending length order,
each piece is assigned to the tightest-fitting open sequence that has enough capacity in all three dimensions.

Pieces are hash-partitioned into shards of bounded size, which are packed in parallel. Each shard has the same length
distribution as the corpus, so this is as efficient as packing globally, apart from about one partially filled sequence
per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.llm.characters import segment_ids, segment_positions
from leadflume.llm.tasks import (
    Columns,
    lengths_to_offsets,
    select_id_and_text,
    map_batches,
    map_groups,
)
from leadflume.llm.tokens import encode_documents, ids_to_binary
from leadflume.sources.scratch import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits. Setting `attention` below `tokens` squared balances the cost of training steps."""

    tokens: int = 2048
    documents: int = 256
    attention: int = 2048**2

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.attention))


@dataclass(frozen=True)
class FitHeuristic:
    """A heuristic that scores a piece's fit from weighted fractions of the token, document and attention capacities.

    `norm` uses the squared norm of the residual capacity after placement. `dot` uses the dot product of that residual
    with the piece's demand.
    """

    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot") or min(self.weights) < 0:
            raise ValueError(
                "the rule is 'norm' or 'dot', and weights are not negative"
            )

    def slack(self, available: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score each row of `available` capacity against `demand`. The lowest score is the best fit."""
        residual = available - demand
        return (
            residual * (residual if self.rule == "norm" else demand) * self.weights
        ).sum(axis=1)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: SequenceCapacity = SequenceCapacity(),
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document's full `text`, append `end_id`, and split only documents too long for one sequence.

    Return one row per piece with `doc_id`, a zero-based `piece` index, its `start` offset in the document, its
    `length`, and its `ids` as little-endian 32-bit integers. Every piece after a document's first has the maximum
    length. Null or empty text produces only `end_id`. Each row gets its own pieces even if its `doc_id` is duplicated
    or null, and other columns are dropped. A long text is tokenized in full by one task, and empty input produces
    empty output.
    """
    split_batches = partial(
        _tokenize_and_split_batches,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        capacity.longest_piece,
        end_id,
    )
    return map_batches(select_id_and_text(docs), split_batches, PIECE_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    fit: FitHeuristic = FitHeuristic(),
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence. Pieces are contiguous from offset 0.

    Only `length` is read, with null treated as 0. A piece too long for an empty sequence fails the job. Other columns
    pass through, but existing `sequence_id` and `offset` columns are overwritten. Duplicate rows are packed like any
    others. Ties are broken by row order for equal lengths and by sequence order for equal fit scores. Each shard holds
    about `shard_pieces` pieces.
    """
    # Materialize the row IDs so that they are stable across task retries.
    indexed_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("number"),
            F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
            F.struct("*").alias("piece"),
        )
    )
    n_shards = max(1, math.ceil(indexed_df.count() / shard_pieces))
    lengths_df = indexed_df.select(
        "number", "length", F.pmod(F.xxhash64("number"), F.lit(n_shards)).alias("shard")
    )
    pack_shard = partial(_pack_shard, capacity, fit)
    assignments_df = map_groups(
        lengths_df, "shard", pack_shard, "number long, sequence_id long, offset long"
    )
    return indexed_df.join(assignments_df, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, plus `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    ).alias("members")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: SequenceCapacity, fit: FitHeuristic
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each piece. `lengths` must be sorted in descending order.

    Adding a piece only reduces a sequence's slack, so it remains the best fit for that length until it is full.
    Ranking the sequences once per distinct length therefore gives the same result as placing pieces one at a time.
    """
    if len(lengths) and not 0 <= lengths[-1] <= lengths[0] <= capacity.longest_piece:
        raise ValueError(f"pieces must have from 0 to {capacity.longest_piece} tokens")
    limits = np.array(astuple(capacity))
    available = np.tile(limits, (len(lengths), 1))
    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_open = 0
    group_bounds = np.flatnonzero(np.diff(lengths, prepend=-1, append=-1))
    for start, end in zip(group_bounds, group_bounds[1:]):
        length, count = lengths[start], end - start
        demand = np.array([length, 1, length**2])
        feasible = np.flatnonzero(available[:n_open, 0] >= length)
        feasible = feasible[(available[feasible] >= demand).all(axis=1)]
        ranking = np.argsort(
            fit.slack(available[feasible] / limits, demand / limits), kind="stable"
        )
        candidates = np.concatenate([feasible[ranking], n_open + np.arange(count)])[
            :count
        ]

        free_slots = (available[candidates][:, demand > 0] // demand[demand > 0]).min(
            axis=1
        )
        assignment_bounds = np.minimum(lengths_to_offsets(free_slots), count)
        sequences[start:end] = assigned = candidates[segment_ids(assignment_bounds)]
        offsets[start:end] = (
            capacity.tokens
            - available[assigned, 0]
            + segment_positions(assignment_bounds) * length
        )
        available[candidates] -= np.outer(np.diff(assignment_bounds), demand)
        n_open = max(n_open, assigned.max() + 1)
    return sequences, offsets


def _pack_shard(
    capacity: SequenceCapacity, fit: FitHeuristic, shard: pa.Table
) -> Columns:
    shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
    sequences, offsets = best_fit_decreasing(shard["length"].to_numpy(), capacity, fit)
    sequence_ids = shard["shard"].to_numpy() << 32 | sequences
    return {
        "number": shard["number"].to_numpy(),
        "sequence_id": sequence_ids,
        "offset": offsets,
    }


def _tokenize_and_split_batches(
    tokenizer: str, size: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for doc_ids, token_ids, doc_bounds in encode_documents(batches, tokenizer, end_id):
        n_pieces = -(-np.diff(doc_bounds) // size)
        doc_idx = segment_ids(lengths_to_offsets(n_pieces))
        piece_idx = segment_positions(lengths_to_offsets(n_pieces))
        piece_bounds = np.concatenate(
            [[0], doc_bounds[doc_idx + 1] - (n_pieces[doc_idx] - 1 - piece_idx) * size]
        )
        yield {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx,
            "start": piece_bounds[:-1] - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "ids": ids_to_binary(token_ids, piece_bounds),
        }
