"""Completeness and freshness audits that identify missing or stale data to refetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lead,
    lit,
    months_between,
    sequence,
    size,
)

from ratemill.functions.numbers import parse_finite_number
from ratemill.functions.periods import month_start
from ratemill.plans.indicator_series import valid_readings
from ratemill.plans.rate_series import country_month_window, read_series
from ratemill.scratch import materialize
from ratemill.sources.indicator_replies import find_missing_pages
from ratemill.sources.inputs import Inputs
from ratemill.sources.rate_replies import parse_rate_replies
from ratemill.sources.replies import deduplicate_replies

INDICATOR_CADENCE_DAYS = 365


def find_missing_months(series: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each country's missing month ranges, from its first month to the latest month across all countries.

    For a country with no rates, the gap starts at the earliest month across all countries.
    """
    month = col("month_number")
    next_month = col("resumes")
    gap_boundaries = materialize(
        series.select(
            "country_code",
            month,
            lead(month).over(country_month_window()).alias("resumes"),
            F.min(month).over(country_month_window()).alias("begins"),
        ).filter(next_month.isNull() | (next_month > month + 1))
    )
    month_bounds = gap_boundaries.agg(F.min("begins"), F.max(month)).first()
    min_month, max_month = (lit(bound).cast("int") for bound in month_bounds)
    gap_start = coalesce(month + 1, min_month)
    gap_end = coalesce(next_month - 1, max_month)
    return (
        countries.join(gap_boundaries, "country_code", "left")
        .filter(gap_start <= gap_end)
        .select(
            "country_code",
            "currency_code",
            month_start(gap_start).alias("gap_start"),
            month_start(gap_end).alias("gap_end"),
            (gap_end - gap_start + 1).alias("months"),
            (gap_end == max_month).alias("open_ended"),
        )
    )


def freshness(
    series: DataFrame, raw_indicators: DataFrame, countries: DataFrame
) -> DataFrame:
    """Measure each country's rate and indicator lag against the latest data overall, not the current time."""
    combined = series.select("country_code", "month_start").unionByName(
        valid_readings(raw_indicators).select("country_code", "retrieved_at"),
        allowMissingColumns=True,
    )
    latest = materialize(
        combined.groupBy("country_code").agg(
            F.max("month_start").alias("last_rate_month"),
            F.max("retrieved_at").alias("last_indicator_load"),
        )
    )
    latest_month, latest_load = (
        latest.agg(F.max(column)).scalar() for column in latest.columns[1:]
    )
    lags = countries.join(latest, "country_code", "left").select(
        "country_code",
        "last_rate_month",
        months_between(latest_month, "last_rate_month")
        .cast("int")
        .alias("months_behind"),
        "last_indicator_load",
        datediff(latest_load, "last_indicator_load").alias("days_behind"),
    )
    return lags.withColumns(
        {
            "rates_stale": coalesce(col("months_behind") > 0, lit(True)),
            "indicators_stale": coalesce(
                col("days_behind") > INDICATOR_CADENCE_DAYS, lit(True)
            ),
        }
    )


def coverage(
    raw_indicators: DataFrame, countries: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Count the tracked countries that report each tracked indicator per year, including years with no data."""
    reported = (
        valid_readings(raw_indicators)
        .select("country_code", "indicator_code", "year")
        .distinct()
    )
    counts = materialize(
        reported.join(countries, "country_code")
        .groupBy("indicator_code", "year")
        .agg(count("*").alias("reporting"))
        .join(indicators.select("indicator_code"), "indicator_code")
    )
    years = counts.agg(sequence(F.min("year"), F.max("year"))).scalar()
    expected = indicators.withColumn("years", years).select(
        "indicator_code", explode("years").alias("year")
    )
    country_count = countries.agg(count("*")).scalar()
    reporting = col("reporting")
    filled = expected.join(counts, ["indicator_code", "year"], "left").fillna(
        {"reporting": 0}
    )
    return filled.withColumns(
        {"missing": country_count - reporting, "coverage": reporting / country_count}
    )


def symbol_response_stats(responses: DataFrame) -> DataFrame:
    """Count how often each currency was requested, omitted, unusable or unrequested in successful responses.

    Each row holds both the request and its response, so no join is needed.
    """
    successful = parse_rate_replies(deduplicate_replies(responses)).filter(
        ~col("failed")
    )
    requested = array_distinct(array_compact("symbols"))
    returned = col("rates.key")
    invalid = F.filter(
        "rates", lambda rate: ~(parse_finite_number(rate["value"]) > 0).eqNullSafe(True)
    )["key"]
    findings = {
        "requested": requested,
        "left_out": array_except(requested, returned),
        "unusable": array_intersect(requested, invalid),
        "unrequested": array_except(returned, requested),
    }
    return (
        successful.withColumns(findings)
        .unpivot([], list(findings), "finding", "currencies")
        .select("finding", explode("currencies").alias("currency_code"))
        .groupBy("currency_code")
        .agg(*(count_if(col("finding") == name).alias(name) for name in findings))
    )


def fx_symbol_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit successful responses for currencies that are omitted, lack a positive rate or were not requested."""
    return symbol_response_stats(Inputs(spark, data_dir).rate_responses)


def fx_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month ranges in which each currency has no valid rate."""
    return find_missing_months(
        read_series(spark, data_dir), Inputs(spark, data_dir).countries
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each country's monthly rates and yearly indicators are up to date."""
    inputs = Inputs(spark, data_dir)
    return freshness(
        read_series(spark, data_dir), inputs.raw_indicators, inputs.countries
    )


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of tracked countries that report each indicator per year."""
    inputs = Inputs(spark, data_dir)
    return coverage(inputs.raw_indicators, inputs.countries, inputs.indicators)


def indicator_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series request received all its pages, and list any that are missing."""
    missing = col("missing")
    return find_missing_pages(Inputs(spark, data_dir).indicator_responses).select(
        "request_id",
        "country_code",
        "indicator_code",
        "pages_expected",
        (col("pages_expected") - size(missing)).alias("pages_received"),
        array_join(missing.cast("array<string>"), ",").alias("missing_pages"),
        (size(missing) == 0).alias("complete"),
    )
