"""Test iteration within a single column expression."""

from pyspark.sql import functions as F

from leadflume.llm.expressions import repeat_until
from tests.support import collect_tuples


def test_repeat_until_stops_as_soon_as_condition_is_met(spark):
    target = F.col("id").cast("int")
    counters = [
        repeat_until(F.lit(0), lambda n: n + 1, lambda n: n == target, max_steps)
        for max_steps in (target, F.lit(2**29))
    ]
    assert collect_tuples(spark.range(70).select(*counters)) == [
        (steps, steps) for steps in range(70)
    ]
