"""Exact Hamming-distance search over 64-bit fingerprints, without an all-pairs comparison.

Candidate generation: if the bits are split into more groups than the radius, two fingerprints within that radius match
exactly on some groups (Manku, Jain and Das Sarma, 2007). Each fingerprint is therefore assigned to one bucket per
combination of groups. Oversized buckets are split the same way on the remaining bits until all are small enough.

Comparison: fingerprints are stored as 64 bit planes, so one machine word holds the same bit of 64 fingerprints.
Distances from a fingerprint to a whole block accumulate in parallel in bit-sliced counters, and a block is pruned once
all of its members exceed the radius.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.llm.characters import segment_ids, segment_positions
from leadflume.llm.expressions import large_literal
from leadflume.llm.tasks import Columns, lengths_to_offsets, map_batches
from leadflume.operators.joins import lookup_dimension
from leadflume.operators.reshape import union_all
from leadflume.sources.scratch import materialize

BITS = LANES = 64
BUCKET_KEY = ["mask", "shared_bits"]
ALL_LANES_MASK = np.uint64(2**LANES - 1)
LOWER_LANE_MASKS = np.array([2**lane - 1 for lane in range(LANES + 1)], np.uint64)
PLANES_BETWEEN_CHECKS = 8
BLOCKS_PER_BATCH = 16384


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket_size: int = 4096
) -> DataFrame:
    """Return edges (a, b) spanning the connected components of distinct `fingerprint` values within `radius` bits.

    Tasks emit spanning trees rather than all matching pairs. No task compares more than `max_bucket_size` fingerprints
    with each other; the components do not depend on that limit.
    """
    if not 0 <= radius < max_bucket_size.bit_length() - 1:
        raise ValueError(
            "the radius must not be negative, and a bucket must hold 2 ** (radius + 1) fingerprints"
        )
    bucketed_df = (
        _split_into_buckets(fingerprints_df, radius, max_bucket_size)
        .repartition(*BUCKET_KEY)
        .sortWithinPartitions(*BUCKET_KEY)
    )
    return map_batches(bucketed_df, partial(_link_buckets, radius), "a long, b long")


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: row p holds bit p of fingerprint i in lane i % 64 of word i // 64."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES)).astype("<u8")
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def compare_blocks(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block, and return the probe and member indices of the matches."""
    # Initialise the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(
            len(probes), ALL_LANES_MASK if initial_count >> digit & 1 else 0, np.uint64
        )
        for digit in range(counter_bits)
    ]
    probe_indices = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit].take(blocks) ^ (probes >> bit & 1) * ALL_LANES_MASK
            for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two difference planes to the lowest counter bit, leaving a single carry to propagate.
        partial_sum = diff_a ^ diff_b
        counters[0], carry = counters[0] ^ partial_sum, (diff_a & diff_b) | (
            counters[0] & partial_sum
        )
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            active_indices = np.flatnonzero(lane_masks)
            probe_indices, probes, blocks, lane_masks, *counters = (
                values[active_indices]
                for values in (probe_indices, probes, blocks, lane_masks, *counters)
            )
    matches, matched_lanes = np.nonzero(
        np.unpackbits(
            lane_masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
    )
    return probe_indices[matches], blocks[matches] * LANES + matched_lanes


def _split_into_buckets(
    fingerprints_df: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most `max_bucket_size`, so that any two within `radius` share a bucket.

    The loop terminates because at most 2 ** k distinct fingerprints can share all but k bits.
    """
    pending_df = fingerprints_df.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    )
    refined_masks = {0: _refine_mask(0, radius, agreeing=2)}
    completed_dfs = []
    while True:
        mask_lookup = F.map_from_arrays(
            large_literal(list(refined_masks), "array<long>"),
            large_literal(list(refined_masks.values()), "array<array<long>>"),
        )
        bucketed_df = pending_df.select(
            "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        )
        bucketed_df = bucketed_df.withColumn(
            "shared_bits", F.expr("fingerprint & mask")
        )
        oversized_df = materialize(
            bucketed_df.groupBy(*BUCKET_KEY)
            .count()
            .where(F.col("count") > max_bucket_size)
            .select(*BUCKET_KEY)
        )
        if oversized_df.isEmpty():
            return union_all([*completed_dfs, bucketed_df])
        completed_dfs.append(
            lookup_dimension(bucketed_df, oversized_df, BUCKET_KEY, "left_anti")
        )
        pending_df = materialize(
            lookup_dimension(
                bucketed_df, oversized_df, BUCKET_KEY, "left_semi"
            ).distinct()
        )
        masks = oversized_df.select("mask").distinct().collect()
        refined_masks = {
            mask: _refine_mask(mask, radius, agreeing=1) for (mask,) in masks
        }


def _refine_mask(mask: int, radius: int, agreeing: int) -> list[int]:
    """Extend `mask` with each combination of `agreeing` out of `radius + agreeing` groups of unset bits, as signed ints."""
    unset_bits = [
        value
        for value in (*(1 << bit for bit in range(BITS - 1)), -(1 << BITS - 1))
        if not mask & value
    ]
    group_masks = [
        sum(unset_bits[offset :: radius + agreeing])
        for offset in range(radius + agreeing)
    ]
    return [
        mask + sum(combination) for combination in combinations(group_masks, agreeing)
    ]


def _link_buckets(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for fingerprints, offsets in _iter_complete_buckets(batches):
        roots = _find_connected_components(
            fingerprints.view(np.uint64), offsets, radius
        )
        has_edge = fingerprints[roots] != fingerprints
        yield {"a": fingerprints[roots[has_edge]], "b": fingerprints[has_edge]}


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket offsets per sorted batch, buffering the last bucket as it may span batches."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("fingerprint", *BUCKET_KEY)],
            ]
        )
        offsets = np.concatenate(
            [[0], np.flatnonzero((rows[1:, 1:] != rows[1:, :-1]).any(axis=0)) + 1]
        )
        yield rows[0, : offsets[-1]], offsets
        buffered = rows[:, offsets[-1] :]
    yield buffered[0], np.array([0, buffered.shape[1]])


def _find_connected_components(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return each fingerprint's root: the lowest index in its connected component within its bucket."""
    roots = np.arange(len(fingerprints))
    planes = to_bit_planes(fingerprints)
    bucket_ends = offsets[1:][segment_ids(offsets)]
    # Each fingerprint probes the blocks that hold the later members of its bucket.
    probe_indices = np.flatnonzero(roots + 1 < bucket_ends)
    probe_offsets = lengths_to_offsets(
        (bucket_ends[probe_indices] - 1) // LANES - (probe_indices + 1) // LANES + 1
    )
    all_probes = probe_indices[segment_ids(probe_offsets)]
    all_blocks = (all_probes + 1) // LANES + segment_positions(probe_offsets)
    for start in range(0, len(all_probes), BLOCKS_PER_BATCH):
        probes, blocks = (
            all_probes[start : start + BLOCKS_PER_BATCH],
            all_blocks[start : start + BLOCKS_PER_BATCH],
        )
        start_lanes, end_lanes = (
            np.clip(index - blocks * LANES, 0, LANES)
            for index in (probes + 1, bucket_ends[probes])
        )
        lane_masks = LOWER_LANE_MASKS[end_lanes] & ~LOWER_LANE_MASKS[start_lanes]
        matches, members = compare_blocks(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        roots = _union_components(roots, probes[matches], members)
    return roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
