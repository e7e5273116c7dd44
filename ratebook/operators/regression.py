"""Grouped ridge regression: fit one small linear model per group in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr


def fit_ridge(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression per group, with ``penalty`` as the L2 regularization strength.

    Returns ``observation_count`` and a ``<feature>_weight`` for each feature. There is no intercept
    unless a constant feature is supplied. The normal equations are sums of products, so they are
    partially aggregated map-side, then solved by Gauss-Jordan elimination in one row per group.
    """
    n = len(features)
    values = [f"CAST({name} AS double)" for name in (*features, target)]
    sums = [
        expr(
            f"sum({values[i]} * {values[j]}) + {penalty if i == j else 0}D AS a_{i}_{j}"
        )
        for i in range(n)
        for j in range(n + 1)
    ]
    equations_df = df.groupBy(*group_cols).agg(
        count("*").alias("observation_count"), *sums
    )

    for p in range(n):
        # Clamp the pivot: in a regularized system, only rounding can push it below the penalty.
        scaled = {
            j: f"a_{p}_{j} / greatest(a_{p}_{p}, {penalty}D)"
            for j in range(p + 1, n + 1)
        }
        equations_df = equations_df.withColumns(
            {
                f"a_{i}_{j}": expr(
                    term if i == p else f"a_{i}_{j} - a_{i}_{p} * ({term})"
                )
                for i in range(n)
                for j, term in scaled.items()
            }
        )
    weights = [f"a_{i}_{n} AS {name}_weight" for i, name in enumerate(features)]
    return equations_df.selectExpr(*group_cols, "observation_count", *weights)


def prediction(features: Sequence[str]) -> Column:
    """Return the predicted value for rows that contain the features and their weights.

    Weights are rounded to nine decimal places so that floating-point summation order across tasks
    does not affect the result.
    """
    return expr(" + ".join(f"{name} * round({name}_weight, 9)" for name in features))
