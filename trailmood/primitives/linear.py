"""A solver for sparse linear systems whose matrix and vectors are DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trailmood.primitives.joins import join_lookup
from trailmood.scratch import discard, materialize


def solve_positive_definite(
    unknowns: DataFrame, off_diagonal: DataFrame, max_residual: float
) -> DataFrame:
    """Solve for the ``value`` at each ``index``, to a residual norm of at most ``max_residual``.

    ``unknowns`` has each ``index`` with its ``diagonal`` entry and right-hand side ``target``.
    ``off_diagonal`` is a materialized table of the remaining entries: ``index``, ``other`` and
    ``entry``. Uses the conjugate gradient method with a Jacobi (diagonal) preconditioner, with one
    matrix-vector product and one global aggregation per iteration.
    """
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    diagonal = col("diagonal")
    state = unknowns.select("index", "diagonal", col("target").alias("residual"))
    state = state.withColumns({"value": lit(0.0), "direction": residual / diagonal})
    checkpoint = state
    while True:
        directions = state.select(col("index").alias("other"), "direction")
        terms = join_lookup(off_diagonal, directions, ["other"]).groupBy("index")
        row_sums = terms.agg(F.sum(col("entry") * direction).alias("sum"))
        joined = state.join(row_sums, "index", "left").fillna({"sum": 0.0})
        joined = joined.withColumn("product", diagonal * direction + col("sum"))
        prev_checkpoint = checkpoint
        checkpoint = materialize(joined.drop("sum"), "gradient-step")
        discard(prev_checkpoint)

        scaled_residual = residual / diagonal
        terms = [
            F.pow(residual, 2),
            residual * scaled_residual,
            direction * product,
            product * scaled_residual,
        ]
        (
            residual_sq,
            weighted_residual_sq,
            curvature,
            cross_term,
            weighted_product_sq,
        ) = checkpoint.agg(
            *map(F.sum, terms), F.sum(product * product / diagonal)
        ).first()
        if (residual_sq or 0) <= max_residual**2:
            return checkpoint.select("index", "value")
        alpha = weighted_residual_sq / curvature
        beta = 1 - (2 * cross_term - alpha * weighted_product_sq) / curvature
        next_residual = residual - alpha * product
        state = checkpoint.withColumns(
            {
                "value": col("value") + alpha * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal + beta * direction,
            }
        )
