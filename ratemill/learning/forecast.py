"""Forecast a year of monthly rates using a random walk with drift shrunk according to its significance.

Prediction intervals are calibrated to 80% coverage on backtests from the end of every earlier year,
so they do not rely on normally distributed returns.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    make_date,
    sqrt,
    struct,
    try_divide,
    when,
)

from ratemill.analytics.rate_risk import with_spike_flag
from ratemill.functions.numbers import clamp
from ratemill.functions.periods import month_number
from ratemill.plans.rate_series import RATE_SERIES_KEY, read_series, with_returns
from ratemill.scratch import materialize

FORECAST_YEAR = 2025
MIN_HISTORY_MONTHS = 24
LOOKBACK_YEARS = 5
COVERAGE = 0.8
RETURN_LIMIT = 0.1
# Monthly volatility: the default when there are too few returns to estimate it, and the floor for a hard peg.
DEFAULT_VOLATILITY = 0.02
MIN_VOLATILITY = 1e-4
# Backtest errors, in standard deviations, are binned by log(1 + error) to keep the histogram small at any magnitude.
ERROR_BINS_PER_UNIT = 200
# The prior is the interval half-width for normal returns, weighted as `PRIOR_ERRORS` backtest errors.
NORMAL_BAND_WIDTH = 1.2816
PRIOR_ERRORS = 50
# Prevents the intervals of floating currencies from collapsing when nearly all currencies are pegged.
MIN_BAND_WIDTH = NORMAL_BAND_WIDTH / 2


def _build_forecast_origins(history: DataFrame) -> DataFrame:
    """Return the last rate (preferring non-spikes) and the trailing drift and volatility per country and year."""
    clamped_return = clamp(col("log_return"), -RETURN_LIMIT, RETURN_LIMIT)
    flagged = with_spike_flag(history).withColumn(
        "last_rate", col("rate").cast("double")
    )
    last_rate_sort_key = struct(
        ~col("is_spike"), col("month_number").alias("last_month"), "last_rate"
    )
    yearly_stats = (
        with_returns(flagged.withColumn("rate", when(~col("is_spike"), col("rate"))))
        .groupBy(*RATE_SERIES_KEY, F.year("month_start").alias("year"))
        .agg(
            F.max(last_rate_sort_key).alias("last"),
            F.count("*").alias("months"),
            F.count(clamped_return).alias("moves"),
            F.sum(clamped_return).alias("total"),
            F.sum(clamped_return * clamped_return).alias("squares"),
        )
    )
    cumulative_window = Window.partitionBy(*RATE_SERIES_KEY).orderBy("year")
    lookback_window = cumulative_window.rangeBetween(1 - LOOKBACK_YEARS, 0)
    yearly_stats = yearly_stats.withColumns(
        {
            name: F.sum(name).over(lookback_window)
            for name in ("moves", "total", "squares")
        }
    )
    n_returns = col("moves")
    mean = try_divide("total", "moves")
    sample_variance = (col("squares") - n_returns * mean**2) / (n_returns - 1)
    variance = when(n_returns > 2, greatest(sample_variance, lit(MIN_VOLATILITY**2)))
    shrinkage_factor = mean**2 / (mean**2 + variance / n_returns)
    return yearly_stats.select(
        "country_code",
        (col("year") + 1).alias("target_year"),
        "last.last_month",
        "last.last_rate",
        F.sum("months").over(cumulative_window).alias("history_months"),
        coalesce(mean * shrinkage_factor, lit(0.0)).alias("drift"),
        coalesce(sqrt(variance), lit(DEFAULT_VOLATILITY)).alias("volatility"),
    ).filter(col("history_months") >= MIN_HISTORY_MONTHS)


def _projection() -> tuple[Column, Column]:
    """Return the point forecast from an origin to `month_start`, and its log-scale standard deviation."""
    horizon = month_number(col("month_start")) - col("last_month")
    return col("last_rate") * exp(col("drift") * horizon), col("volatility") * sqrt(
        horizon
    )


def _calibrate_band_width(history: DataFrame, origins: DataFrame) -> float:
    """Estimate the half-width for `COVERAGE`, in standard deviations, from a backtest error histogram and a prior."""
    forecast, log_stddev = _projection()
    actuals = history.withColumn("target_year", F.year("month_start")).join(
        origins, ["country_code", "target_year"]
    )
    error = F.abs(log(col("rate") / forecast)) / log_stddev
    histogram = dict(
        sorted(
            actuals.groupBy(ceil(log1p(error) * ERROR_BINS_PER_UNIT)).count().collect()
        )
    )
    n_errors = sum(histogram.values())
    cumulative_counts = zip(histogram, accumulate(histogram.values()))
    log_quantile = (
        next(
            (edge for edge, count in cumulative_counts if count >= COVERAGE * n_errors),
            0,
        )
        / ERROR_BINS_PER_UNIT
    )
    log_half_width = (
        n_errors * log_quantile + PRIOR_ERRORS * math.log1p(NORMAL_BAND_WIDTH)
    ) / (n_errors + PRIOR_ERRORS)
    return max(math.expm1(log_half_width), MIN_BAND_WIDTH)


def forecast_rates(series: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return monthly forecasts, prediction intervals and actual rates for `year`, fitting on earlier rates only."""
    series = materialize(series.drop("candidates"))
    history = series.filter(F.year("month_start") < year)
    origins = materialize(_build_forecast_origins(history))
    half_width = _calibrate_band_width(history, origins)

    forecast, log_stddev = _projection()
    months = array(
        *(make_date(lit(year), lit(month), lit(1)) for month in range(1, 13))
    )
    return (
        origins.filter(col("target_year") == year)
        .withColumn("month_start", explode(months))
        .join(
            series.filter(F.year("month_start") == year),
            ["country_code", "month_start"],
            "left",
        )
        .select(
            "country_code",
            "month_start",
            forecast.alias("forecast_rate"),
            (forecast * exp(-half_width * log_stddev)).alias("lower_rate"),
            (forecast * exp(half_width * log_stddev)).alias("upper_rate"),
            col("rate").alias("actual_rate"),
        )
    )


def fx_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each currency's monthly rates for 2025 from earlier data, with 80% prediction intervals and actuals."""
    return forecast_rates(read_series(spark, data_dir))
