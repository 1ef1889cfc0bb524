"""Building blocks for loops and lookups inside one column expression."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element.

    Aggregating over an empty array binds the value without copying it or the result, unlike `transform`.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def repeat_until(
    initial_state: Column,
    step: Callable[[Column], Column],
    is_done: Callable[[Column], Column],
    step_bound: Column,
) -> Column:
    """Apply `step` to a state until `is_done` holds, which must happen within `step_bound` steps.

    `aggregate` cannot exit early, and it copies the state even on no-op steps. Steps therefore run in batches of
    doubling size, so that a skipped batch costs only one copy.
    """

    def skip_if_done(
        merge_fn: Callable[[Column, Column], Column],
    ) -> Callable[[Column, Column], Column]:
        return lambda state, item: F.when(is_done(state), state).otherwise(
            merge_fn(state, item)
        )

    def run_batch(state: Column, exponent: Column) -> Column:
        steps = F.array_repeat(
            F.lit(0), F.call_function("shiftleft", F.lit(1), exponent)
        )
        return F.aggregate(steps, state, skip_if_done(lambda acc, _: step(acc)))

    return F.aggregate(
        F.sequence(F.lit(1), F.ceil(F.log2(step_bound + 2)).cast("int")),
        initial_state,
        skip_if_done(run_batch),
    )


def large_literal(value: list, data_type: str) -> Column:
    """Build a constant of SQL type `data_type` from a single JSON string, which the optimizer folds into a literal."""
    return F.from_json(
        F.lit(json.dumps(value, separators=(",", ":"))), data_type, {"mode": "FAILFAST"}
    )
