"""Publish reporting tables outside the star schema: the panel, indicator history and validated averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from ratemill.functions.numbers import rounded_mean
from ratemill.jobs.build import create_temp_warehouse
from ratemill.plans.indicator_series import value_history
from ratemill.plans.marts import currency_year_totals
from ratemill.plans.panel import build_panel
from ratemill.plans.staging import parse_raw_rates, with_country_code
from ratemill.quality.checks import with_failed_checks
from ratemill.quality.suites import run_rate_checks
from ratemill.sources.inputs import Inputs
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.tables import COUNTRIES, FCT_USD_AVG, RAW_INDICATORS, RAW_RATES

PANEL = Table(
    "marts",
    "country_year_panel",
    "country_code string, year int, country_name string, region_name string, "
    "avg_usd_exchange_rate decimal(10,3), depreciation_pct decimal(16,4), log_change double, "
    "gdp double, unemployment double, inflation double, gdp_growth_pct double, gdp_local double",
)
HISTORY = Table(
    "snapshots",
    "indicator_history",
    "country_code string, indicator_code string, year int, version int, indicator_value double, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
)
CHECKED_AVERAGES = Table(
    "marts",
    "fct_usd_avg_checked",
    f"{FCT_USD_AVG.ddl}, passed_rows bigint, quarantined_rows bigint",
)
QUARANTINED_RATES = Table(
    "audit",
    "quarantined_rates",
    "country_code string, country_name string, country_currency_code string, exchange_rate decimal(8,3), "
    "date string, year int, month int, day int, failed_checks array<struct<column_name: string, check_name: string>>",
)


def publish_panel(warehouse: Warehouse) -> None:
    """Rebuild the country-year panel in the marts layer."""
    warehouse.replace(
        PANEL, build_panel(*map(warehouse.read, (RAW_RATES, RAW_INDICATORS, COUNTRIES)))
    )


def publish_history(warehouse: Warehouse) -> None:
    """Rebuild the version history of indicator values in the snapshots layer."""
    warehouse.replace(HISTORY, value_history(warehouse.read(RAW_INDICATORS)))


def publish_checked_averages(warehouse: Warehouse) -> None:
    """Quarantine staged rates that fail any check, then publish yearly averages of the valid rows.

    Totals are exact, so valid totals are derived by subtracting quarantined totals from overall totals.
    This avoids running the checks twice and guarantees that each row is counted in exactly one group.
    """
    raw_rates = warehouse.read(RAW_RATES)
    countries = warehouse.read(COUNTRIES)
    checked_rates = run_rate_checks(with_failed_checks, raw_rates, countries)
    warehouse.replace(
        QUARANTINED_RATES, checked_rates.filter(col("failed_checks").isNotNull())
    )

    join_keys = ["country_currency_code", "year"]
    quarantined_totals = currency_year_totals(warehouse.read(QUARANTINED_RATES)).select(
        *join_keys,
        col("rate_total").alias("quarantined_total"),
        col("row_count").alias("quarantined_rows"),
    )
    totals = with_country_code(
        currency_year_totals(parse_raw_rates(raw_rates)), countries, "inner"
    )
    passed_total = col("rate_total") - zeroifnull("quarantined_total")
    averages = (
        totals.dropna(subset=join_keys)
        .join(quarantined_totals, join_keys, "left")
        .fillna({"quarantined_rows": 0})
        .withColumn("passed_rows", col("row_count") - col("quarantined_rows"))
        .filter(col("passed_rows") > 0)
        .withColumn(
            "avg_usd_exchange_rate", rounded_mean(passed_total, col("passed_rows"))
        )
    )
    warehouse.replace(CHECKED_AVERAGES, averages)


def country_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return average rate, GDP, unemployment and inflation per country and year."""
    warehouse = create_temp_warehouse(Inputs(spark, data_dir))
    publish_panel(warehouse)
    return warehouse.read(PANEL)


def indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every version of each indicator value with its validity interval (SCD Type 2)."""
    warehouse = create_temp_warehouse(Inputs(spark, data_dir))
    publish_history(warehouse)
    return warehouse.read(HISTORY)


def fx_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return yearly averages of rates that pass all checks, with passed and quarantined row counts."""
    warehouse = create_temp_warehouse(Inputs(spark, data_dir))
    publish_checked_averages(warehouse)
    return warehouse.read(CHECKED_AVERAGES)
