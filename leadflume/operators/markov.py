"""Hitting probabilities for a first-order Markov chain estimated from transition counts.

Self-loops are dropped, since they do not affect which states are eventually reached. Linear chains, which are runs of
states with a single successor, are compressed by pointer doubling. The remaining equations are solved by
`operators.linear`. The Markov chain is never collected to the driver, and the same algorithm is used at every size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.functions.numbers import zero_if_null
from leadflume.operators.joins import lookup, lookup_dimension
from leadflume.operators.linear import solve_fixed_points
from leadflume.operators.reshape import union_all
from leadflume.sources.scratch import WorkingTable, materialize


def goal_probabilities(
    transitions: DataFrame, goal: str, start: str | None = None, batch_size: int = 256
) -> DataFrame:
    """Compute each state's probability of reaching `goal`, given one (state, next_state) row per observed transition.

    A null `next_state` ends the walk and is the only transition out of `goal`. The result has one row per `state` with
    its transition count (`moves`) and its probability (`chance`), which is exactly 0 if the goal is unreachable.

    If `start` is given, the result also has `via`: the probability that a walk from `start` visits this state and then
    reaches the goal. This requires one linear system per state. Systems are solved in batches of about `batch_size`,
    which bounds the rows per state without affecting the result.
    """
    counts = materialize(
        transitions.groupBy("state", "next_state").agg(F.count("*").alias("weight"))
    )
    states = materialize(counts.groupBy("state").agg(F.sum("weight").alias("moves")))
    matrix = materialize(_transition_probabilities(counts))
    n_states = states.count()
    state = F.col("state")

    n_batches = 1 if start is None else n_states // batch_size + 1
    targets = states.where(state == goal) if start is None else states
    batches = (
        targets.where(F.pmod(F.xxhash64(state), F.lit(n_batches)) == batch_id)
        for batch_id in range(n_batches)
    )
    is_needed = (F.col("target") == goal) | (state == start)
    hitting_probs = union_all(
        materialize(_hitting_probabilities(matrix, batch, n_states).where(is_needed))
        for batch in batches
    )
    to_goal = hitting_probs.where(F.col("target") == goal).select("state", "chance")
    goal_probs = states.join(to_goal, "state", "left").withColumn(
        "chance", zero_if_null("chance")
    )
    if start is None:
        return goal_probs
    from_start = hitting_probs.where(state == start).selectExpr(
        "target AS state", "chance AS via"
    )
    return goal_probs.join(from_start, "state", "left").withColumn(
        "via", zero_if_null("via") * F.col("chance")
    )


def _transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, normalize `weight` to a probability (`share`) and count each state's successors (`ways`)."""
    total_weight = F.sum("weight")
    outgoing = (
        transitions.where("state IS DISTINCT FROM next_state")
        .groupBy("state", "next_state")
        .agg(total_weight.alias("weight"))
    )
    totals = outgoing.groupBy("state").agg(
        total_weight.alias("total"), F.count("next_state").alias("ways")
    )
    return lookup(outgoing, totals, "state", "inner").selectExpr(
        "state", "next_state", "weight / total AS share", "ways"
    )


def _hitting_probabilities(
    matrix: DataFrame, targets: DataFrame, n_states: int
) -> DataFrame:
    """Compute the hitting probability (`chance`) from each `state` to each reachable `target`."""
    targets = targets.select("state")
    matrix = _compress_linear_chains(matrix, targets, n_states)
    incoming = lookup_dimension(
        matrix, targets.toDF("next_state"), "next_state", "left_semi"
    )
    constants = incoming.selectExpr("next_state AS system", "state", "share AS value")
    solution = solve_fixed_points(
        matrix, constants, included=F.col("state") != F.col("system")
    )
    hitting_probs = solution.selectExpr(
        "state", "system AS target", "least(greatest(value, 0D), 1D) AS chance"
    )
    return union_all(
        [hitting_probs, targets.selectExpr("state", "state AS target", "1D AS chance")]
    )


def _compress_linear_chains(
    matrix: DataFrame, targets: DataFrame, n_states: int
) -> DataFrame:
    """Redirect transitions past non-target states with a single successor. Each iteration halves every linear chain."""
    working_table = WorkingTable()
    for _ in range(n_states.bit_length()):
        chain_edges = lookup_dimension(
            matrix.where("ways = 1"), targets, "state", "left_anti"
        )
        next_hops = chain_edges.selectExpr(
            "state AS next_state", "next_state AS beyond", "share AS onward_share"
        )
        joined = lookup(matrix, next_hops, "next_state")
        if joined.where("ways = 1 AND onward_share IS NOT NULL").isEmpty():
            break
        redirected = joined.selectExpr(
            "state",
            "IF(onward_share IS NULL, next_state, beyond) AS next_state",
            "share * coalesce(onward_share, 1D) AS weight",
        )
        matrix = working_table.replace(_transition_probabilities(redirected))
    return matrix
