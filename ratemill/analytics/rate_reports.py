"""Reports on exchange rate levels: forward-filled series, period summaries, cross rates and top movers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    inline,
    lead,
    lit,
    make_date,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    year,
)

from ratemill.codes import HOME_CURRENCIES, MONTH_SPAN
from ratemill.functions.numbers import median_rate, ratio
from ratemill.plans.panel import yearly_depreciation
from ratemill.plans.rate_series import (
    RATE_SERIES_KEY,
    country_month_window,
    read_series,
)
from ratemill.sources.inputs import Inputs

MAX_BROADCAST_ROWS = 500_000
MOVERS_PER_LIST = 10


def forward_fill_rates(series: DataFrame) -> DataFrame:
    """Forward-fill each rate through the month before the country's next observation."""
    month = col("month_number")
    gap = coalesce(lead(month).over(country_month_window()) - month - 1, lit(0))
    filled = series.withColumn("gap", gap).withColumn(
        "months_carried", explode(sequence(lit(0), "gap"))
    )
    return filled.select(
        "country_code",
        add_months("month_start", "months_carried").alias("month_start"),
        "rate",
        col("month_start").alias("source_month"),
        "months_carried",
    )


def summarize_periods(series: DataFrame) -> DataFrame:
    """Compute quarterly and yearly open, high, low, close and median rates per country."""
    # Collect each year's rates into a twelve-element array so that every period is a slice of it.
    by_month = array(
        *(F.max(when(col("month") == month, col("rate"))) for month in range(1, 13))
    )
    dated = series.withColumns(
        {"year": year("month_start"), "month": F.month("month_start")}
    )
    rates_by_year = dated.groupBy(*RATE_SERIES_KEY, "year").agg(
        by_month.alias("by_month")
    )

    def build_period(grain: str, first_month: int, month_count: int) -> Column:
        return struct(
            lit(grain).alias("grain"),
            make_date("year", lit(first_month), lit(1)).alias("period_start"),
            array_compact(F.slice("by_month", first_month, month_count)).alias("rates"),
        )

    periods = array(
        build_period("year", 1, 12),
        *(build_period("quarter", month, 3) for month in (1, 4, 7, 10)),
    )
    return (
        rates_by_year.select("country_code", inline(periods))
        .filter(size("rates") > 0)
        .select(
            "country_code",
            "grain",
            "period_start",
            size("rates").alias("months"),
            element_at("rates", 1).alias("open_rate"),
            array_max("rates").alias("high_rate"),
            array_min("rates").alias("low_rate"),
            element_at("rates", -1).alias("close_rate"),
            median_rate(sort_array("rates")).alias("median_rate"),
        )
    )


def compute_cross_rates(
    series: DataFrame, base_currencies: Sequence[str] = HOME_CURRENCIES
) -> DataFrame:
    """Compute cross rates via the dollar, in units of quote currency per unit of base currency."""
    base_rates = series.filter(col("currency_code").isin(*base_currencies)).select(
        "month_start",
        col("currency_code").alias("base_currency"),
        col("rate").alias("base_rate"),
    )
    if len(base_currencies) * MONTH_SPAN <= MAX_BROADCAST_ROWS:
        base_rates = broadcast(base_rates)
    return (
        series.join(base_rates, "month_start")
        .filter(col("currency_code") != col("base_currency"))
        .select(
            "month_start",
            "base_currency",
            col("currency_code").alias("quote_currency"),
            ratio(col("rate"), col("base_rate")).alias("cross_rate"),
        )
    )


def get_top_movers(depreciation: DataFrame, count: int = MOVERS_PER_LIST) -> DataFrame:
    """Return the largest moves per year and direction. Each task keeps only its local top N before the shuffle."""
    change = col("depreciation_pct")
    rank_window = Window.partitionBy("year", "direction").orderBy(
        F.abs(change).desc(), "country_code"
    )
    return (
        depreciation.filter(change != 0)
        .withColumn("direction", when(change > 0, "weakened").otherwise("strengthened"))
        .select(
            "year",
            "direction",
            row_number().over(rank_window).alias("position"),
            "country_code",
            change,
        )
        .filter(col("position") <= count)
    )


def fx_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's forward-filled monthly series, with the source month of each rate."""
    return forward_fill_rates(read_series(spark, data_dir))


def fx_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly and yearly open, high, low, close and median rates per country."""
    return summarize_periods(read_series(spark, data_dir))


def fx_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cross rates for every currency against each of the five home currencies."""
    return compute_cross_rates(read_series(spark, data_dir))


def fx_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten currencies that weakened most and the ten that strengthened most in each year."""
    inputs = Inputs(spark, data_dir)
    return get_top_movers(yearly_depreciation(inputs.raw_rates, inputs.countries))
