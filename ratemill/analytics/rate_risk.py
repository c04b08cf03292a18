"""Currency risk metrics: volatility, drawdowns, pegs and spikes, computed with per-country window functions."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lead,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from ratemill.functions.numbers import (
    median_rate,
    ratio,
    to_thousandths,
    integer_divide,
)
from ratemill.functions.periods import value_at_offset
from ratemill.plans.rate_series import (
    RATE_SERIES_KEY,
    country_month_window,
    log_returns,
    read_series,
    with_returns,
)

MIN_RETURNS_FOR_VOLATILITY = 6
VARIANCE_DECAY = 0.94
PEG_BAND_PER_MILLE = 5
MIN_PEG_MONTHS = 12
SPIKE_HALF_WINDOW_MONTHS = 3
SPIKE_MIN_NEIGHBOURS = 4
SPIKE_FACTOR = 3


def compute_rolling_volatility(series: DataFrame) -> DataFrame:
    """Compute the mean rate and annualised volatility over a trailing window of twelve calendar months."""
    year_window = country_month_window().rangeBetween(-11, 0)
    return_count = count("log_return").over(year_window)
    volatility = stddev_samp("log_return").over(year_window) * math.sqrt(12)
    monthly_rates = with_returns(series).withColumn(
        "thousandths", to_thousandths(col("rate"))
    )
    return monthly_rates.select(
        "country_code",
        "month_start",
        (
            F.sum("thousandths").over(year_window)
            / (1000 * count("*").over(year_window))
        ).alias("moving_avg"),
        return_count.cast("int").alias("return_count"),
        when(return_count >= MIN_RETURNS_FOR_VOLATILITY, volatility).alias(
            "volatility"
        ),
    )


def compute_ewma_volatility(series: DataFrame) -> DataFrame:
    """Compute annualised, exponentially weighted (EWMA) volatility after each return.

    The recurrence v[n] = d * v[n-1] + (1 - d) * r[n]**2 unrolls to d**n times a running sum of terms
    scaled by d**-i. The terms are positive and, with at most `MONTH_SPAN` of them, far from overflow.
    """
    return_number = col("return_number")
    decay = F.pow(lit(VARIANCE_DECAY), return_number)
    term = (
        when(return_number == 1, 1.0).otherwise(1 - VARIANCE_DECAY)
        * col("log_return") ** 2
        / decay
    )
    variance = decay * F.sum(term).over(country_month_window())
    returns = log_returns(series).withColumn(
        "return_number", row_number().over(country_month_window())
    )
    return returns.select(
        "country_code",
        "month_start",
        return_number,
        sqrt(12 * variance).alias("volatility"),
    )


def compute_max_drawdown(series: DataFrame) -> DataFrame:
    """Compute each currency's maximum drawdown in dollar value. The peak value is at the running minimum rate."""
    month = col("month_start")
    rate = col("rate")
    peak = col("peak")
    worst = col("worst")
    # Distinct ratios of two rates differ by more than 1e-16, so 18 decimal places order them exactly.
    value_ratio = integer_divide(peak["rate"] * 10**18, rate)
    drawdown = struct(
        value_ratio.alias("value_left"),
        month.alias("trough_month"),
        rate.alias("trough_rate"),
        peak,
    )
    peak_rate = worst["peak"]["rate"]
    trough_rate = worst["trough_rate"]
    recovered = (
        (trough_rate > peak_rate)
        & (month > worst["trough_month"])
        & (rate <= peak_rate)
    )
    return (
        series.withColumn(
            "peak", F.min(struct(rate, month)).over(country_month_window())
        )
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy(*RATE_SERIES_KEY)))
        .groupBy(*RATE_SERIES_KEY, "worst")
        .agg(F.min(when(recovered, month)).alias("recovery_month"))
        .select(
            "country_code",
            ratio(trough_rate - peak_rate, trough_rate).alias("max_drawdown"),
            worst["peak"]["month_start"].alias("peak_month"),
            "worst.trough_month",
            "recovery_month",
        )
    )


def find_peg_periods(series: DataFrame, min_months: int = MIN_PEG_MONTHS) -> DataFrame:
    """Find runs of consecutive months in which each rate is within 0.5% of the previous month's rate."""
    window = country_month_window()
    rate = col("rate")
    months_to_next = col("months_to_next")
    previous_rate = value_at_offset(rate, window, -1)
    within_band = (
        F.abs(rate - previous_rate) * 1000 <= previous_rate * PEG_BAND_PER_MILLE
    )
    month_diff = lead("month_number").over(window) - col("month_number")
    flagged = series.withColumns(
        {"breaks": ~within_band.eqNullSafe(True), "months_to_next": month_diff}
    )
    return (
        flagged.withColumn("spell", F.sum(col("breaks").cast("int")).over(window))
        .groupBy(*RATE_SERIES_KEY, "spell")
        .agg(
            F.min("month_start").alias("start_month"),
            F.max("month_start").alias("end_month"),
            count("*").cast("int").alias("months"),
            F.min(rate).alias("low_rate"),
            F.max(rate).alias("high_rate"),
            max_by(months_to_next, "month_start").alias("months_to_next"),
        )
        .filter(col("months") >= min_months)
        .withColumn(
            "ended_by",
            when(months_to_next == 1, "move")
            .when(months_to_next > 1, "gap")
            .otherwise("end_of_data"),
        )
        .drop("currency_code", "spell", "months_to_next")
    )


def with_spike_flag(series: DataFrame) -> DataFrame:
    """Add `is_spike`, flagging rates above three times or below one third of the centred rolling median."""
    rate = col("rate")
    median = col("local_median")
    window_rates = collect_list(rate).over(
        country_month_window().rangeBetween(
            -SPIKE_HALF_WINDOW_MONTHS, SPIKE_HALF_WINDOW_MONTHS
        )
    )
    is_outlier = (rate > median * SPIKE_FACTOR) | (rate * SPIKE_FACTOR < median)
    return (
        series.withColumn("around", sort_array(window_rates))
        .withColumns(
            {"neighbours": size("around"), "local_median": median_rate(col("around"))}
        )
        .withColumn(
            "is_spike", (col("neighbours") >= SPIKE_MIN_NEIGHBOURS) & is_outlier
        )
        .drop("around")
    )


def fx_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve-month moving average and annualised volatility of each currency."""
    return compute_rolling_volatility(read_series(spark, data_dir))


def fx_smoothed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the EWMA volatility of each currency over its full history, for risk limits."""
    return compute_ewma_volatility(read_series(spark, data_dir))


def fx_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's maximum drawdown in dollar value and its recovery month."""
    return compute_max_drawdown(read_series(spark, data_dir))


def fx_peg_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of at least a year in which a currency was pegged, and why each ended."""
    return find_peg_periods(read_series(spark, data_dir))


def fx_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates that are outliers relative to neighbouring months, e.g. due to a misplaced decimal point."""
    spikes = with_spike_flag(read_series(spark, data_dir)).filter("is_spike")
    spike_ratio = col("rate").cast("double") / col("local_median").cast("double")
    return spikes.select(
        "country_code",
        "month_start",
        "rate",
        "neighbours",
        "local_median",
        spike_ratio.alias("ratio"),
    )
