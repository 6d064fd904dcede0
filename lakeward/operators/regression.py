"""Least absolute deviations linear regression, which is robust to outliers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit


def fit_linear_model(
    df: DataFrame, feature_cols: Sequence[str], target_col: str, num_iterations: int = 6
) -> list[float] | None:
    """Return the fitted intercept and one coefficient per feature, or ``None`` if the input is empty.

    Uses iteratively reweighted least squares, weighting each row by the inverse of its previous
    absolute error. Each iteration runs one aggregation and collects only the normal equations.
    """
    terms = [
        lit(1.0),
        *[col(name).cast("double") for name in (*feature_cols, target_col)],
    ]
    coefficients, weight, abs_error = None, lit(1.0), F.abs(col(target_col))
    for _ in range(num_iterations):
        moment_exprs = [
            avg(weight * left * right) for left in terms[:-1] for right in terms
        ]
        mean_abs_error, *moments = df.agg(avg(abs_error), *moment_exprs).first()
        if mean_abs_error is None:
            return None
        coefficients = _solve_normal_equations(
            np.reshape(moments, (len(terms) - 1, len(terms)))
        )
        abs_error = F.abs(col(target_col) - predict(coefficients, feature_cols))
        weight = 1 / greatest(abs_error, lit(mean_abs_error / 100 or 1.0))
    return coefficients


def predict(coefficients: Sequence[float], feature_cols: Sequence[str]) -> Column:
    """Return the prediction column for the fitted ``coefficients``, which start with the intercept."""
    return sum(
        (
            coef * col(name)
            for coef, name in zip(coefficients[1:], feature_cols, strict=True)
        ),
        lit(coefficients[0]),
    )


def _solve_normal_equations(equations: np.ndarray) -> list[float]:
    """Solve for the coefficients, scaling features for numerical stability. Tolerates constant or duplicate features."""
    gram = equations[:, :-1]
    moments = equations[:, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), moments / scale, rcond=1e-10)[0]
        / scale
    ).tolist()
