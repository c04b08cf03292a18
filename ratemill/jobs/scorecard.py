"""Build a scorecard of each country's latest rate and indicators from the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from ratemill.codes import MAIN_INDICATORS
from ratemill.jobs.build import RAW_TABLES, prepare_warehouse
from ratemill.jobs.cycle import run_feeds_concurrently
from ratemill.jobs.indicator_refresh import refresh_indicators
from ratemill.jobs.rate_refresh import refresh_rates
from ratemill.operators.merge import latest_per_key
from ratemill.plans.rate_series import monthly_series, with_returns
from ratemill.sources.inputs import Inputs
from ratemill.streaming.indicators import LATEST_READINGS, start_newest_readings
from ratemill.streaming.rates import LIVE_AVERAGES, start_stored_averages
from ratemill.streaming.runner import await_streams
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.tables import COUNTRIES, RAW_INDICATORS, RAW_RATES

SCORECARD = Table(
    "marts",
    "country_scorecard",
    "country_code string, month_start date, rate decimal(8,3), yearly_change_pct double, "
    "year_avg decimal(10,3), previous_year_avg decimal(10,3), rate_count bigint, "
    + ", ".join(f"{name}_year int, {name} double" for name in MAIN_INDICATORS),
)


def build_scorecard(
    countries: DataFrame, raw_rates: DataFrame, averages: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return one row per listed country with its latest monthly rate, yearly averages and latest readings."""
    returns = with_returns(monthly_series(raw_rates, countries))
    monthly_rates = returns.select(
        "country_code", "month_start", "rate", "yearly_change_pct"
    )
    latest_rates = latest_per_key(monthly_rates, ["country_code"], ["month_start"])

    year_lag = year("month_start") - col("year")
    yearly_rates = averages.dropna(subset="country_code").join(
        latest_rates, "country_code", "left"
    )
    rate_summary = yearly_rates.groupBy(*latest_rates.columns).agg(
        F.max(when(year_lag == 0, col("avg_usd_exchange_rate"))).alias("year_avg"),
        F.max(when(year_lag == 1, col("avg_usd_exchange_rate"))).alias(
            "previous_year_avg"
        ),
        F.sum("rate_count").alias("rate_count"),
    )
    pivot_exprs = (
        F.max(when(col("indicator_code") == code, col(source_col))).alias(target_col)
        for name, code in MAIN_INDICATORS.items()
        for source_col, target_col in (
            ("year", f"{name}_year"),
            ("indicator_value", name),
        )
    )
    indicators = (
        readings.filter(col("indicator_code").isin(*MAIN_INDICATORS.values()))
        .groupBy("country_code")
        .agg(*pivot_exprs)
    )
    scorecard = countries.join(rate_summary, "country_code", "left").join(
        indicators, "country_code", "left"
    )
    return scorecard.fillna({"rate_count": 0}).select(*SCORECARD.schema.names)


def refresh_live_tables(warehouse: Warehouse) -> None:
    """Incrementally update the live averages and latest readings from the raw tables."""
    await_streams(
        start_stored_averages(warehouse, warehouse.stream(RAW_RATES)),
        start_newest_readings(warehouse, warehouse.stream(RAW_INDICATORS)),
    )


def publish_scorecard(warehouse: Warehouse) -> DataFrame:
    """Refresh the live tables, then publish and return the scorecard."""
    refresh_live_tables(warehouse)
    sources = map(
        warehouse.read, (COUNTRIES, RAW_RATES, LIVE_AVERAGES, LATEST_READINGS)
    )
    warehouse.replace(SCORECARD, build_scorecard(*sources))
    return warehouse.read(SCORECARD)


def warehouse_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard of a temporary warehouse, running the streams before and after refreshing both feeds."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    prepare_warehouse(warehouse, inputs, *RAW_TABLES)
    refresh_live_tables(warehouse)
    run_feeds_concurrently(
        warehouse,
        lambda: refresh_rates(warehouse, inputs.rate_responses),
        lambda: refresh_indicators(warehouse, inputs.indicator_responses),
    )
    return publish_scorecard(warehouse)
