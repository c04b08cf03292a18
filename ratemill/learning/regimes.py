"""Detect exchange-rate regimes with a hidden Markov model (HMM) shared by all currencies.

The model is trained with Baum-Welch. In each iteration, tasks run the forward-backward algorithm on their
currencies and Spark sums the expected counts, so only a few dozen numbers are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, size, sort_array, struct

from ratemill.analytics.rate_risk import with_spike_flag
from ratemill.functions.periods import month_start, value_at_offset
from ratemill.operators.vectors import (
    repeatable,
    sum_over_blocks,
    to_matrix,
    used_positions,
)
from ratemill.plans.rate_series import (
    RATE_SERIES_KEY,
    country_month_window,
    read_series,
    with_returns,
)
from ratemill.scratch import materialize

# Bounds on each regime's mean and standard deviation of monthly log returns. Fitted parameters are clipped
# to these bounds, so a regime keeps its meaning even if the data contains no example of it.
REGIMES = {
    "pegged": ((0.0, 0.0), (0.0005, 0.002)),
    "crawling": ((0.002, 0.03), (0.001, 0.005)),
    "floating": ((-0.01, 0.02), (0.008, 0.05)),
    "crisis": ((0.0, 0.4), (0.08, 0.5)),
}
MAX_ITERATIONS = 500
# Training stops when an iteration improves the mean log-likelihood per month by less than this.
TOLERANCE = 1e-3

_NUM_STATES = len(REGIMES)
_MEAN_RANGE, _SPREAD_RANGE = np.array(list(REGIMES.values())).transpose(1, 2, 0)
_COUNTS_SHAPE = (5 + _NUM_STATES, _NUM_STATES)


@dataclass(frozen=True)
class RegimeModel:
    """Gaussian HMM parameters: start and transition probabilities, and each regime's mean and standard deviation."""

    start: np.ndarray
    transition: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def initial(cls) -> "RegimeModel":
        transition = 0.9 * np.eye(_NUM_STATES) + 0.1 / _NUM_STATES
        mean = _MEAN_RANGE.mean(axis=0) / 2
        std = np.sqrt(_SPREAD_RANGE.prod(axis=0))
        return cls(np.full(_NUM_STATES, 1 / _NUM_STATES), transition, mean, std)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "RegimeModel":
        """Estimate the model parameters from the output of `expected_counts` (the M-step)."""
        _, starts, n_months, sums, sum_squares = counts[:5]
        starts = starts + 1
        transitions = counts[5:] + 0.1
        n_months = n_months + 1e-9
        mean = np.clip(sums / n_months, *_MEAN_RANGE)
        variance = np.clip(
            (sum_squares - 2 * mean * sums) / n_months + mean**2, *_SPREAD_RANGE**2
        )
        params = (
            starts / starts.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            mean,
            np.sqrt(variance),
        )
        return cls(*map(repeatable, params))

    def smooth(self, returns: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Return regime posteriors, expected transition counts and log-likelihood for a month-by-currency matrix.

        A missing month (NaN) contributes no observation but still counts as a time step.
        """
        observed = ~np.isnan(returns)
        started = observed.cumsum(axis=0) > 0
        not_ended = observed[::-1].cumsum(axis=0)[::-1] > 0
        log_density = np.nan_to_num(
            -(((returns[..., None] - self.mean) / self.spread) ** 2) / 2
            - np.log(self.spread)
        )
        max_log_density = log_density.max(axis=2, keepdims=True)
        density = np.exp(log_density - max_log_density)

        posterior = np.empty_like(density)
        likelihood = np.empty_like(max_log_density)
        prior = self.start
        for month in range(len(returns)):
            joint = prior * density[month]
            likelihood[month] = joint.sum(axis=1, keepdims=True)
            posterior[month] = joint / likelihood[month]
            prior = np.where(
                started[month, :, None], posterior[month] @ self.transition, self.start
            )

        beta = np.ones_like(posterior[0])
        transitions = np.zeros((_NUM_STATES, _NUM_STATES))
        for month in range(len(returns) - 1, 0, -1):
            weighted_beta = density[month] * beta / likelihood[month]
            active = started[month - 1] & not_ended[month]
            transitions += self.transition * (
                posterior[month - 1, active].T @ weighted_beta[active]
            )
            beta = weighted_beta @ self.transition.T
            posterior[month - 1] *= beta
        return (
            posterior,
            transitions,
            float((np.log(likelihood) + max_log_density).sum()),
        )

    def expected_counts(self, vectors: pd.DataFrame) -> np.ndarray:
        """Compute the sufficient statistics (the E-step), with one column per regime.

        The rows are the log-likelihood, start counts, month counts, sum of returns, sum of squared returns,
        and then the transition counts.
        """
        returns = _to_monthly_matrix(vectors)
        posterior, transitions, log_likelihood = self.smooth(returns)
        observed = ~np.isnan(returns)
        starts = posterior[observed.argmax(axis=0), np.arange(len(vectors))].sum(axis=0)
        moments = [
            returns[observed] ** power @ posterior[observed] for power in range(3)
        ]
        return np.vstack(
            [np.full(_NUM_STATES, log_likelihood), starts, *moments, transitions]
        )


def _to_monthly_matrix(vectors: pd.DataFrame) -> np.ndarray:
    months = used_positions(vectors)
    return to_matrix(vectors, range(months[0], months[-1] + 1), missing=np.nan).T


def fit_regimes(vectors: DataFrame) -> RegimeModel:
    """Fit the model to vectors of monthly log returns."""
    model = RegimeModel.initial()
    prev_log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        counts = sum_over_blocks(vectors, model.expected_counts, _COUNTS_SHAPE)
        model = RegimeModel.from_counts(counts)
        log_likelihood = counts[0, 0] / max(counts[2].sum(), 1)
        if log_likelihood - prev_log_likelihood < TOLERANCE:
            return model
        prev_log_likelihood = log_likelihood
    raise RuntimeError(f"The regime model did not converge in {MAX_ITERATIONS} passes.")


def label_regimes(vectors: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each month with its most probable regime given the currency's full series, including suspect returns."""

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            returns = _to_monthly_matrix(batch)
            posterior = model.smooth(returns)[0].transpose(1, 0, 2)[
                ~np.isnan(returns.T)
            ]
            yield pd.DataFrame(
                {
                    "country_code": batch["country_code"]
                    .repeat(batch["positions"].map(len))
                    .to_numpy(),
                    "month": np.concatenate(batch["positions"].to_list()),
                    "log_return": np.concatenate(batch["values"].to_list()),
                    "state": posterior.argmax(axis=1),
                    "probability": posterior.max(axis=1).round(6),
                    "is_suspect": np.concatenate(batch["suspects"].to_list()),
                }
            )

    schema = "country_code string, month int, log_return double, state int, probability double, is_suspect boolean"
    return vectors.mapInPandas(label_batches, schema).select(
        "country_code",
        month_start(col("month")).alias("month_start"),
        "log_return",
        lit(list(REGIMES))[col("state")].alias("regime"),
        "probability",
        "is_suspect",
    )


def detect_regimes(series: DataFrame) -> DataFrame:
    """Fit the regime model and label every month that has a return.

    A return into or out of a spike may be a data entry error or a real devaluation that has only just happened.
    It is excluded from training, but still labelled and flagged as `is_suspect`.
    """
    is_suspect = col("is_spike") | value_at_offset(
        col("is_spike"), country_month_window(), -1
    )
    returns = (
        with_returns(with_spike_flag(series))
        .withColumn("is_suspect", is_suspect)
        .dropna(subset="log_return")
    )
    months = sort_array(
        collect_list(struct("month_number", "log_return", "is_suspect"))
    )
    currencies = materialize(
        returns.groupBy(*RATE_SERIES_KEY).agg(months.alias("months"))
    )
    training_df = currencies.withColumn(
        "months", F.filter("months", lambda month: ~month["is_suspect"])
    )
    vector_exprs = ("months.month_number AS positions", "months.log_return AS values")
    model = fit_regimes(training_df.where(size("months") > 0).selectExpr(*vector_exprs))
    return label_regimes(
        currencies.selectExpr(
            "country_code", *vector_exprs, "months.is_suspect AS suspects"
        ),
        model,
    )


def fx_regime_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each currency's months as pegged, crawling, floating or crisis, with the label's probability."""
    return detect_regimes(read_series(spark, data_dir))
