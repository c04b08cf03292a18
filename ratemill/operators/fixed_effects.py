"""Least squares with unit and period fixed effects, exact on unbalanced panels.

There are many units, so their effects are absorbed by demeaning within each unit. That leaves one dummy per
period, and there are few periods, so Spark can aggregate the remaining normal equations in a single pass.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from ratemill.operators.regression import COLLINEARITY_TOLERANCE
from ratemill.operators.vectors import sum_over_blocks


class TwoWayFit(NamedTuple):
    """Result of a two-way fixed effects fit. `slope` is None if the regressor is collinear with the fixed effects."""

    observations: int
    units: int
    periods: int
    slope: float | None


def _sufficient_statistics(
    unit_ids: np.ndarray, period_ids: np.ndarray, values: np.ndarray, n_periods: int
) -> np.ndarray:
    """Compute additive sufficient statistics for (regressor, target) values, flattened into one vector for `_solve`."""
    _, first_rows, unit_ids, rows_per_unit = np.unique(
        unit_ids, return_index=True, return_inverse=True, return_counts=True
    )
    # Subtract each unit's first value before demeaning so that a constant series becomes exactly zero.
    values = values - values[first_rows][unit_ids]
    values -= np.column_stack(
        [np.bincount(unit_ids, column) / rows_per_unit for column in values.T]
    )[unit_ids]
    incidence = np.zeros((len(rows_per_unit), n_periods))
    incidence[unit_ids, period_ids] = 1

    rows_per_period = incidence.sum(axis=0)
    value_gram = values.T @ values
    period_sums = [np.bincount(period_ids, column, n_periods) for column in values.T]
    dummy_gram = np.diag(rows_per_period) - incidence.T / rows_per_unit @ incidence
    return np.concatenate(
        [len(rows_per_unit), rows_per_period, value_gram, period_sums, dummy_gram],
        axis=None,
    )


def _part_sizes(n_periods: int) -> list[int]:
    return [1, n_periods, 2 * 2, 2 * n_periods, n_periods * n_periods]


def _solve(stats: np.ndarray, n_periods: int) -> TwoWayFit:
    n_units, rows_per_period, value_gram, period_sums, dummy_gram, _ = np.split(
        stats, np.cumsum(_part_sizes(n_periods))
    )
    # Scale by period size so that a period with few observations is not mistaken for a collinear dummy.
    scale = np.sqrt(np.maximum(rows_per_period, 1))
    period_sums = period_sums.reshape(2, n_periods) / scale
    dummy_gram = dummy_gram.reshape(n_periods, n_periods) / np.outer(scale, scale)
    explained = (
        period_sums
        @ np.linalg.pinv(dummy_gram, rcond=COLLINEARITY_TOLERANCE, hermitian=True)
        @ period_sums.T
    )
    ss_xx, ss_xy = value_gram[:2] - explained[0]
    slope = (
        float(ss_xy / ss_xx) if ss_xx > COLLINEARITY_TOLERANCE * value_gram[0] else None
    )
    return TwoWayFit(
        int(rows_per_period.sum()),
        int(n_units[0]),
        int(np.count_nonzero(rows_per_period)),
        slope,
    )


def fit_two_way_fixed_effects(
    df: DataFrame,
    unit_col: str,
    period_col: str,
    n_periods: int,
    target_col: str,
    regressor_cols: Sequence[str],
) -> dict[str, TwoWayFit]:
    """Regress the target on each regressor separately, using the rows where neither is missing.

    Periods must be numbered from 0 to `n_periods` - 1, with at most one row per unit and period.
    """
    columns = [period_col, target_col, *regressor_cols]
    shape = (len(regressor_cols), sum(_part_sizes(n_periods)))

    def compute_block_stats(units_pdf: pd.DataFrame) -> np.ndarray:
        unit_ids = np.repeat(np.arange(len(units_pdf)), units_pdf[period_col].map(len))
        period_ids, target, *regressors = (
            np.concatenate(units_pdf[column].to_list()) for column in columns
        )
        stats = np.zeros(shape)
        for index, regressor in enumerate(regressors):
            values = np.column_stack([regressor, target]).astype(float)
            is_valid = ~np.isnan(values[:, 0])
            if is_valid.any():
                stats[index] = _sufficient_statistics(
                    unit_ids[is_valid],
                    period_ids[is_valid],
                    values[is_valid],
                    n_periods,
                )
        return stats

    unit_rows = collect_list(struct(*columns))
    units_df = (
        df.dropna(subset=target_col)
        .groupBy(unit_col)
        .agg(*(unit_rows[column].alias(column) for column in columns))
    )
    total_stats = sum_over_blocks(units_df, compute_block_stats, shape)
    return {
        regressor: _solve(stats, n_periods)
        for regressor, stats in zip(regressor_cols, total_stats)
    }
