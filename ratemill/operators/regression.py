"""Linear regressions not available in MLlib: per-group least squares and fixed-threshold Huber regression."""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from ratemill.functions.numbers import has_variation
from ratemill.operators.vectors import sum_over_blocks
from ratemill.scratch import Scratch

# A feature is treated as collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11
STEP_TOLERANCE = 1e-11
MAX_ITERATIONS = 500


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    target_col: str,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Fit OLS per group, returning `observations`, `intercept`, an array of `coefficients` and `r_squared`.

    A single aggregation computes each group's covariance matrix, and Gauss-Jordan elimination solves
    the normal equations, so a group's rows are never collected. Values must not be null.
    All statistics except the count are null when the solution is not unique.
    """
    columns = [*feature_cols, target_col]
    target_index = len(feature_cols)
    index_pairs = list(itertools.product(range(len(columns)), repeat=2))

    def get_entry(row: int, column: int) -> Column:
        return col(f"_c{row}_{column}")

    stats_df = df.groupBy(*group_cols).agg(
        count("*").alias("observations"),
        array(*map(avg, columns)).alias("_means"),
        array(
            *(when(has_variation(col(name)), var_pop(name)) for name in columns)
        ).alias("_variances"),
        *(
            covar_pop(columns[min(i, j)], columns[max(i, j)]).alias(f"_c{i}_{j}")
            for i, j in index_pairs
        ),
    )
    means = col("_means")
    variances = col("_variances")
    for k in range(target_index):
        pivot = when(
            get_entry(k, k) > COLLINEARITY_TOLERANCE * variances[k], get_entry(k, k)
        )
        updated_entries = {
            f"_c{i}_{j}": (
                get_entry(k, j) / pivot
                if i == k
                else get_entry(i, j) - get_entry(i, k) * get_entry(k, j) / pivot
            )
            for i, j in index_pairs
            if j > k
        }
        stats_df = stats_df.withColumns(updated_entries)
    coefficients = [get_entry(k, target_index) for k in range(target_index)]
    return stats_df.select(
        *group_cols,
        "observations",
        (
            means[target_index]
            - sum(coefficient * means[k] for k, coefficient in enumerate(coefficients))
        ).alias("intercept"),
        array(*coefficients).alias("coefficients"),
        (
            1
            - try_divide(get_entry(target_index, target_index), variances[target_index])
        ).alias("r_squared"),
    )


@dataclass(frozen=True)
class HuberFit:
    """Result of a Huber regression. Constant features have a coefficient of 0."""

    observations: int
    intercept: float
    coefficients: tuple[float, ...]
    mean_loss: float
    features_vary: bool


def _huber_terms(
    design_matrix: np.ndarray, residuals: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the loss, negative gradient, inlier Hessian and reweighted outlier Hessian as one flat array."""
    abs_residuals = np.abs(residuals)
    clipped_residuals = np.minimum(abs_residuals, threshold)
    is_outlier = abs_residuals > threshold
    inliers = design_matrix[~is_outlier]
    outliers = design_matrix[is_outlier]
    return np.concatenate(
        [
            [clipped_residuals @ (abs_residuals - clipped_residuals / 2)],
            design_matrix.T @ np.copysign(clipped_residuals, residuals),
            (inliers.T @ inliers).ravel(),
            (outliers.T * (threshold / abs_residuals[is_outlier]) @ outliers).ravel(),
        ]
    )


def _minimise_huber_loss(
    objective: Callable[[np.ndarray], list[np.ndarray]], num_weights: int
) -> tuple[np.ndarray, float]:
    """Return the optimal weights and their loss, given an `objective` that computes the `_huber_terms`.

    Starts with iteratively reweighted least squares (IRLS), which always reduces the loss, and shifts
    to Newton's method, which reaches the exact minimiser once the set of outliers is stable.
    """
    weights, damping = np.zeros(num_weights), 1.0
    loss, neg_gradient, inlier_hessian, outlier_hessian = objective(weights)
    for _ in range(MAX_ITERATIONS):
        step = np.linalg.lstsq(
            inlier_hessian + damping * outlier_hessian, neg_gradient
        )[0]
        if np.abs(step).max() <= STEP_TOLERANCE * (1 + np.abs(weights).max()):
            return weights, float(loss)
        trial_terms = objective(weights + step)
        if trial_terms[0] <= loss * (1 + 1e-14) or damping == 1:
            weights, damping = weights + step, damping / 100
            loss, neg_gradient, inlier_hessian, outlier_hessian = trial_terms
        else:
            damping = min(1.0, damping * 10)
    raise RuntimeError(f"The Huber fit did not converge in {MAX_ITERATIONS} passes.")


def fit_huber(
    df: DataFrame,
    target_col: str,
    feature_cols: Sequence[str],
    threshold: float,
    l2_penalty: float = 0.0,
) -> HuberFit | None:
    """Fit a linear model by minimising the total Huber loss over non-null rows. Return None for empty input.

    The input is materialised once, and each iteration is one distributed pass over it. Ridge regularisation
    adds `l2_penalty` times half the sum of squared weights (on standardised features) to the loss.
    """
    num_weights = len(feature_cols) + 1
    with Scratch(df.sparkSession) as scratch:
        training_df = scratch.keep(df.select(target_col, *feature_cols))
        scale_exprs = (
            when(has_variation(col(name)), stddev_pop(name)).otherwise(np.inf)
            for name in feature_cols
        )
        row_count, means, scales = training_df.agg(
            count("*"), array(*map(avg, feature_cols)), array(*scale_exprs)
        ).first()
        if not row_count:
            return None

        def evaluate_objective(weights: np.ndarray) -> list[np.ndarray]:
            def compute_block_terms(block: pd.DataFrame) -> np.ndarray:
                values = block.to_numpy(dtype=float)
                design_matrix = np.column_stack(
                    [np.ones(len(values)), (values[:, 1:] - means) / scales]
                )
                return _huber_terms(
                    design_matrix, values[:, 0] - design_matrix @ weights, threshold
                )

            totals = sum_over_blocks(
                training_df,
                compute_block_terms,
                (1 + num_weights + 2 * num_weights**2,),
            )
            loss = totals[0] + l2_penalty * weights @ weights / 2
            neg_gradient = totals[1 : num_weights + 1] - l2_penalty * weights
            inlier_hessian, outlier_hessian = totals[num_weights + 1 :].reshape(
                2, num_weights, num_weights
            )
            return [
                loss,
                neg_gradient,
                inlier_hessian + l2_penalty * np.eye(num_weights),
                outlier_hessian,
            ]

        weights, loss = _minimise_huber_loss(evaluate_objective, num_weights)

    coefficients = weights[1:] / scales
    intercept = float(weights[0] - coefficients @ means)
    return HuberFit(
        row_count,
        intercept,
        tuple(coefficients.tolist()),
        loss / row_count,
        bool(np.isfinite(scales).all()),
    )
