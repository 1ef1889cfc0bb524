"""Poisson bootstrap (Chamandy et al., 2012), which computes thousands of resampled totals in a single pass.

Each resample gives every unit an independent Poisson(1) weight, so tasks need no coordination. The weights of n units
with identical values sum to one Poisson(n) weight, so duplicates are grouped first and sampled together. Weights are
seeded by a hash of the values and sums are exact, so results do not depend on row order or partitioning.
"""

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.functions.numbers import AMOUNT_TYPE, zero_if_null
from leadflume.sources.shipping import ship_library

DECIMAL_SCALE = 4
# Amounts are split into three limbs of this many bits, so weighted sums fit in int64 for up to 2 ** 39 units per task.
LIMB_BITS = 23
LIMB_SHIFTS = (0, LIMB_BITS, 2 * LIMB_BITS)
ROW_BATCH_SIZE = 256


def bootstrap_totals(df: DataFrame, resamples: int, seed: int = 0) -> DataFrame:
    """Return one row per `resample` with the weighted total of every column in `df`.

    `df` must have one row per independent sampling unit and only amount columns. Nulls count as 0, and empty input
    returns no rows. Each resampling task shuffles one row per resample, regardless of its input size.
    """
    names = df.columns
    amounts = df.select(
        *(zero_if_null(name).cast(AMOUNT_TYPE).alias(name) for name in names)
    )
    value_counts = amounts.groupBy(*names).agg(
        F.count("*").alias("_units"), F.xxhash64(F.lit(seed), *names).alias("_seed")
    )
    ship_library(df.sparkSession)
    schema = ", ".join(
        ["resample int", *(f"`{name}` decimal(38,{DECIMAL_SCALE})" for name in names)]
    )
    partial_totals = value_counts.mapInArrow(
        partial(_compute_partial_totals, names, resamples), schema
    )
    return partial_totals.groupBy("resample").agg(
        *(F.sum(name).alias(name) for name in names)
    )


def _compute_partial_totals(
    names: list[str], resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    limb_sums = np.zeros((resamples, len(names) * len(LIMB_SHIFTS)), np.int64)
    num_rows = 0
    for batch in batches:
        for start in range(0, len(batch), ROW_BATCH_SIZE):
            rows = batch.slice(start, ROW_BATCH_SIZE).to_pylist()
            rngs = (np.random.default_rng(row["_seed"] % 2**64) for row in rows)
            weights = [
                rng.poisson(row["_units"], resamples) for row, rng in zip(rows, rngs)
            ]
            limbs = [
                [limb for name in names for limb in _split_into_limbs(row[name])]
                for row in rows
            ]
            limb_sums += np.einsum("kr,kl->rl", weights, limbs)
            num_rows += len(rows)
    if num_rows:
        totals = (
            limb_sums.astype(object).reshape(resamples, len(names), -1)
            << np.array(LIMB_SHIFTS, object)
        ).sum(axis=2)
        amounts = (
            [Decimal(f"{unscaled}E-{DECIMAL_SCALE}") for unscaled in column]
            for column in totals.T
        )
        columns = [
            pa.array(column, pa.decimal128(38, DECIMAL_SCALE)) for column in amounts
        ]
        yield pa.record_batch(
            [pa.array(range(resamples), pa.int32()), *columns], ["resample", *names]
        )


def _split_into_limbs(amount: Decimal) -> list[int]:
    unscaled = int(amount.scaleb(DECIMAL_SCALE))
    return [
        *((unscaled >> shift) % 2**LIMB_BITS for shift in LIMB_SHIFTS[:-1]),
        unscaled >> LIMB_SHIFTS[-1],
    ]
