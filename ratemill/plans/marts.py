"""Star schema with two fact tables and two dimension tables, joined on natural keys.

The rate marts aggregate by currency before the country lookup, so only aggregates are shuffled,
regardless of currency skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ratemill.functions.numbers import sum_rates, rounded_mean
from ratemill.plans.staging import parse_raw_rates, with_country_code


def currency_year_totals(rates: DataFrame) -> DataFrame:
    """Aggregate parsed rates into exact, additive totals per currency and year. Supports streaming DataFrames."""
    return rates.groupBy("country_currency_code", "year").agg(
        sum_rates(col("exchange_rate")).alias("rate_total"),
        count("*").alias("row_count"),
        count("exchange_rate").alias("rate_count"),
    )


def averages_from_totals(totals: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the mean rate and row counts per country and year. Unmatched currencies fall under a null country."""
    avg_rate = rounded_mean(F.sum("rate_total"), F.sum("rate_count")).alias(
        "avg_usd_exchange_rate"
    )
    return (
        with_country_code(totals, countries)
        .groupBy("country_code", "year")
        .agg(
            avg_rate,
            F.sum("row_count").alias("row_count"),
            F.sum("rate_count").alias("rate_count"),
        )
        .select(
            "country_code", "avg_usd_exchange_rate", "year", "row_count", "rate_count"
        )
    )


def yearly_averages(raw_rates: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the unweighted mean of three-decimal rates per country and year, including partial years."""
    return averages_from_totals(
        currency_year_totals(parse_raw_rates(raw_rates)), countries
    ).drop("row_count", "rate_count")


def listed_yearly_averages(raw_rates: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute `yearly_averages` for countries in the code list. Each has one currency, which saves a shuffle."""
    totals = with_country_code(
        currency_year_totals(parse_raw_rates(raw_rates)), countries, "inner"
    )
    avg_rate = rounded_mean(col("rate_total"), col("rate_count"))
    return totals.select(
        "country_code", avg_rate.alias("avg_usd_exchange_rate"), "year"
    )


def country_dimension(raw_rates: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the distinct country codes, names and currencies in the rate data, with one row per spelling."""
    name_variants = (
        parse_raw_rates(raw_rates)
        .select("country_name", "country_currency_code")
        .distinct()
    )
    return with_country_code(name_variants, countries)


def indicator_facts(staged_indicators: DataFrame) -> DataFrame:
    """Return every staged value by country, indicator and year. Repeated loads are not deduplicated."""
    return staged_indicators.select(
        "country_code", "indicator_code", "year", "indicator_value"
    )


def indicator_dimension(staged_indicators: DataFrame) -> DataFrame:
    """Return the distinct indicator codes and names. A renamed indicator has one row per name."""
    return staged_indicators.select("indicator_code", "indicator_name").distinct()
