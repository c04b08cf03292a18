"""Deduplicated monthly rates and returns per country, used by all monthly analyses.

Each country has at most `MONTH_SPAN` rows, regardless of how often its rates were loaded. Per-country
window partitions are therefore small, and all windows share a single shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, when

from ratemill.functions.numbers import (
    from_thousandths,
    percent_change,
    ratio,
    to_thousandths,
)
from ratemill.functions.periods import (
    month_start,
    months_since_start,
    is_plausible_year,
    value_at_offset,
)
from ratemill.operators.vectors import to_vectors
from ratemill.plans.staging import parse_raw_rates, with_country_code
from ratemill.sources.inputs import Inputs

# Either code identifies a series. Grouping by both lets Spark reuse the shuffle from the country lookup.
RATE_SERIES_KEY = ("country_code", "currency_code")

_RATE_UPPER_BOUND = 100_000_000


def country_month_window() -> WindowSpec:
    """Return a per-country window whose range frames are measured in calendar months."""
    return Window.partitionBy(*RATE_SERIES_KEY).orderBy("month_number")


def monthly_series(raw_rates: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each month's latest positive rate per country in the code list, breaking same-day ties by maximum rate."""
    year, rate = col("year"), col("exchange_rate")
    # Pack the day and rate into one long, because max over a struct would force a sort-based aggregation.
    packed_day_rate = col("day").cast("long") * _RATE_UPPER_BOUND + to_thousandths(rate)
    # Map invalid rows to null so the aggregation skips them; a filter would parse the strings a second time.
    candidate = when(is_plausible_year(year) & (rate > 0), packed_day_rate)
    monthly_df = (
        parse_raw_rates(raw_rates)
        .withColumns(
            {
                "month_number": months_since_start(year, col("month")),
                "candidate": candidate,
            }
        )
        .groupBy("country_currency_code", "month_number")
        .agg(F.max("candidate").alias("latest"), count("candidate").alias("candidates"))
        .filter(col("candidates") > 0)
    )
    return with_country_code(monthly_df, countries, "inner").select(
        "country_code",
        col("country_currency_code").alias("currency_code"),
        month_start(col("month_number")).alias("month_start"),
        from_thousandths(col("latest") % _RATE_UPPER_BOUND, 8).alias("rate"),
        "candidates",
        "month_number",
    )


def with_returns(series: DataFrame) -> DataFrame:
    """Add rate changes over exactly one and twelve months. Positive values mean the currency depreciated."""
    rate = col("rate")
    prev_month_rate = col("_month_ago")
    prev_year_rate = col("_year_ago")
    window = country_month_window()
    change_exprs = {
        "monthly_change_pct": percent_change(rate, prev_month_rate),
        "log_return": log(ratio(rate, prev_month_rate)),
        "yearly_change_pct": percent_change(rate, prev_year_rate),
    }
    lag_exprs = {
        "_month_ago": value_at_offset(rate, window, -1),
        "_year_ago": value_at_offset(rate, window, -12),
    }
    return series.withColumns(lag_exprs).withColumns(change_exprs).drop(*lag_exprs)


def log_returns(series: DataFrame) -> DataFrame:
    """Return the months of a series with a non-null `log_return`."""
    returns = with_returns(series).filter(col("log_return").isNotNull())
    return returns.select(*RATE_SERIES_KEY, "month_start", "month_number", "log_return")


def return_vectors(returns: DataFrame) -> DataFrame:
    """Build one vector per country, with month numbers as `positions` and log returns as `values`."""
    return to_vectors(returns, RATE_SERIES_KEY, "month_number", "log_return").drop(
        "currency_code"
    )


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `monthly_series` from the inputs in `data_dir`."""
    inputs = Inputs(spark, data_dir)
    return monthly_series(inputs.raw_rates, inputs.countries)


def fx_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rate per country and month, with the number of candidate source rows."""
    return read_series(spark, data_dir).drop("month_number")


def fx_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-on-month and year-on-year rate changes; null where the comparison month is missing."""
    return with_returns(read_series(spark, data_dir)).drop(
        "currency_code", "candidates", "month_number"
    )
