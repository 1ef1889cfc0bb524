"""Distributed solver for sparse systems x = b + P x, using Arnoldi's full orthogonalisation method (Saad, 1981).

Fixed-point iteration x <- b + P x is limited by the slowest-decaying mode of P. This method also multiplies by P once
per iteration, with a join and an aggregation, but then orthogonalises the residual against the previous ones. A slowly
decaying cycle then costs one extra iteration instead of thousands. Vectors stay distributed, and only their dot
products are collected to the driver.
"""

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.operators.joins import lookup
from leadflume.operators.reshape import union_all
from leadflume.sources.scratch import WorkingTable

TOLERANCE = 1e-13
ORTHOGONALISING_SWEEPS = 3


@dataclass
class _SolverState:
    """Driver-side scalars for one system. At iteration j: residual = scales[j] b - (I - P) estimate."""

    scales: list[float] = field(default_factory=lambda: [1.0])
    overlaps: list[list[float]] = field(default_factory=list)

    def is_solved(self, tolerance: float) -> bool:
        return (
            self.overlaps[-1][-1]
            <= (tolerance * self.scales[-1]) ** 2 * self.overlaps[0][0]
        )

    def next_weights(self, matvec_dots: list[float], tolerance: float) -> list[float]:
        """Return weights that combine all residuals and (I - P) times the latest into a new orthogonal residual."""
        n_residuals = len(self.scales)
        if self.is_solved(tolerance):
            weights = [0.0] * (n_residuals - 1) + [1.0, 0.0]
        else:
            # Extra sweeps correct for the loss of orthogonality that rounding causes in earlier residuals.
            coefficients = [0.0] * n_residuals
            for i in [*range(n_residuals)] * ORTHOGONALISING_SWEEPS:
                projected_dot = math.fsum(
                    self.overlaps[max(i, j)][min(i, j)] * coefficients[j]
                    for j in range(n_residuals)
                )
                coefficients[i] += (matvec_dots[i] - projected_dot) / self.overlaps[i][
                    i
                ]
            weights = [
                value / math.sqrt(self.overlaps[-1][-1])
                for value in (*coefficients, -1.0)
            ]
        self.scales.append(
            math.fsum(weight * scale for weight, scale in zip(weights, self.scales))
        )
        return weights


def solve_fixed_points(
    matrix: DataFrame,
    constants: DataFrame,
    included: Column,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Solve a small batch of systems that share one `matrix`, given as (state, next_state, share) rows.

    `constants` holds each system's b as (system, state, value), and the result holds x with the same schema. Each
    system is restricted to the states where `included` is true. States that cannot reach an entry of b are omitted.
    Iteration stops when every residual is within `tolerance` relative to its b, after at most one iteration per state.
    """
    working_table, solvers = WorkingTable(), {}
    vectors = constants.selectExpr(
        "system", "state", "array(value) AS residuals", "array(0D) AS estimates"
    )
    while True:
        vectors = working_table.replace(_with_matvec_product(vectors, matrix, included))
        dot_products = _dot_products(vectors)
        for system, (residual_dots, _) in dot_products.items():
            solvers.setdefault(system, _SolverState()).overlaps.append(residual_dots)
        if all(solver.is_solved(tolerance) for solver in solvers.values()):
            scale = _lookup_by_system(
                {system: solver.scales[-1:] for system, solver in solvers.items()}
            )[0]
            return vectors.select(
                "system", "state", (F.col("estimates")[0] / scale).alias("value")
            )
        weights = {
            name: solvers[name].next_weights(dots, tolerance)[::-1]
            for name, (_, dots) in dot_products.items()
        }
        vectors = vectors.withColumn("weights", _lookup_by_system(weights)).selectExpr(
            "system",
            "state",
            _prepend_weighted_sum_sql("residuals", "array_prepend(residuals, image)"),
            _prepend_weighted_sum_sql(
                "estimates", "array_prepend(estimates, -residuals[0])"
            ),
        )


def _with_matvec_product(
    vectors: DataFrame, matrix: DataFrame, included: Column
) -> DataFrame:
    """Add `image`: (I - P) times the latest residual. Arrays are ordered latest first and may omit trailing zeros."""
    latest_residual = vectors.selectExpr(
        "system", "state AS next_state", "residuals[0] AS value"
    )
    joined = lookup(matrix, latest_residual, "next_state", "inner").where(included)
    identity_terms = vectors.selectExpr("*", "residuals[0] AS image")
    matrix_terms = joined.selectExpr("system", "state", "-share * value AS image")
    history_exprs = (
        F.expr(f"coalesce(any_value({name}, true), array(0D)) AS {name}")
        for name in ("residuals", "estimates")
    )
    return (
        union_all([identity_terms, matrix_terms], pad=True)
        .groupBy("system", "state")
        .agg(*history_exprs, F.sum("image").alias("image"))
    )


def _dot_products(vectors: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Collect each residual's dot products with the latest residual and with `image`, per system, oldest first."""
    terms = vectors.selectExpr(
        "system",
        "residuals[0] AS newest",
        "image",
        "posexplode(residuals) AS (age, value)",
    )
    sums = terms.groupBy("system", "age").agg(
        F.expr("sum(value * newest)"), F.expr("sum(value * image)")
    )
    dot_products = {}
    for system, _, *dots in sorted(sums.collect(), reverse=True):
        for acc, dot in zip(dot_products.setdefault(system, ([], [])), dots):
            acc.append(dot)
    return dot_products


def _lookup_by_system(values: dict[str, list[float]]) -> Column:
    arrays_sql = ", ".join(
        f"array({', '.join(f'{number!r}D' for number in numbers)})"
        for numbers in values.values()
    )
    position = F.array_position(
        F.lit(list(values)).cast("array<string>"), F.col("system")
    ).cast("int")
    return F.get(
        F.expr(f"CAST(array({arrays_sql}) AS array<array<double>>)"), position - 1
    )


def _prepend_weighted_sum_sql(column: str, terms_sql: str) -> str:
    weighted_sql = (
        f"zip_with({terms_sql}, weights, (term, weight) -> coalesce(term, 0D) * weight)"
    )
    return f"array_prepend({column}, aggregate({weighted_sql}, 0D, (so_far, term) -> so_far + term)) AS {column}"
