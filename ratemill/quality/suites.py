"""Data quality check suites for the two staging models."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from ratemill.codes import FIRST_YEAR, LAST_YEAR
from ratemill.operators.frames import union_all
from ratemill.plans.staging import stage_indicators, parse_raw_rates, with_country_code
from ratemill.quality.checks import (
    DATE_FORMAT_PATTERNS,
    Between,
    MatchesDateFormat,
    ListedIn,
    NotNull,
    Unique,
    check_report,
    violations,
)
from ratemill.sources.inputs import Inputs

# The sixteen checks on staged rates: a not-null check and a validity check for each column.
RATE_CHECKS = (
    NotNull("country_code"),
    ListedIn("country_code", "countries", "country_code"),
    NotNull("country_name"),
    ListedIn("country_name", "countries", "country_name"),
    NotNull("country_currency_code"),
    ListedIn("country_currency_code", "countries", "currency_code"),
    NotNull("exchange_rate"),
    Between("exchange_rate", low=0),
    NotNull("date"),
    MatchesDateFormat("date", "%Y-%m-%d"),
    NotNull("year"),
    Between("year", FIRST_YEAR, LAST_YEAR),
    NotNull("month"),
    Between("month", 1, 12),
    NotNull("day"),
    Between("day", 1, 31),
)

# Similar checks on staged indicators, plus business key uniqueness, which repeated loads violate.
INDICATOR_CHECKS = (
    NotNull("country_code"),
    ListedIn("country_code", "countries", "country_code"),
    NotNull("country_name"),
    NotNull("indicator_code"),
    ListedIn("indicator_code", "indicators", "indicator_code"),
    NotNull("indicator_name"),
    NotNull("year"),
    Between("year", FIRST_YEAR, LAST_YEAR),
    NotNull("indicator_value"),
    Unique("business_key", ("country_code", "indicator_code", "year")),
)

DATE_TEXT_COLUMNS = {"exchange_rate_raw": "date", "indicator_raw": "date_retrieved"}


def run_rate_checks(
    check_runner: Callable[..., DataFrame], raw_rates: DataFrame, countries: DataFrame
) -> DataFrame:
    """Apply `check_report`, `violations` or `with_failed_checks` to the staged rates."""
    add_country_code = partial(with_country_code, countries=countries)
    return check_runner(
        parse_raw_rates(raw_rates), RATE_CHECKS, add_country_code, countries=countries
    )


def rate_report(raw_rates: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the result of each check in `RATE_CHECKS`. Only counts are shuffled, never rows."""
    return run_rate_checks(check_report, raw_rates, countries)


def indicator_report(
    raw_indicators: DataFrame, countries: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return the result of each check in `INDICATOR_CHECKS`."""
    return check_report(
        stage_indicators(raw_indicators),
        INDICATOR_CHECKS,
        countries=countries,
        indicators=indicators,
    )


def date_format_report(
    df: DataFrame,
    column: str,
    date_formats: tuple[str, ...] = tuple(DATE_FORMAT_PATTERNS),
) -> DataFrame:
    """For each date format, count the column's non-null values that do not match and report the smallest one."""
    checks = {
        f"misfit_{index}": MatchesDateFormat(column, date_format)
        for index, date_format in enumerate(date_formats)
    }
    mismatches = df.withColumns(
        {name: when(check.fails(), col(column)) for name, check in checks.items()}
    )
    results = [
        struct(
            lit(column).alias("column_name"),
            lit(check.date_format).alias("date_format"),
            count(column).alias("checked_rows"),
            count(name).alias("failing_rows"),
            F.min(name).alias("first_failing"),
        )
        for name, check in checks.items()
    ]
    return mismatches.agg(array(*results).alias("outcomes")).select(inline("outcomes"))


def fx_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing row count and status of each of the sixteen checks on staged rates."""
    inputs = Inputs(spark, data_dir)
    return rate_report(inputs.raw_rates, inputs.countries)


def fx_quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rate rows that fail each check, so they can be fixed."""
    inputs = Inputs(spark, data_dir)
    return run_rate_checks(violations, inputs.raw_rates, inputs.countries)


def indicator_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing row count and status of each of the ten checks on staged indicators."""
    inputs = Inputs(spark, data_dir)
    return indicator_report(inputs.raw_indicators, inputs.countries, inputs.indicators)


def date_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw table's date strings against every supported date format."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        date_format_report(inputs.read(table), column).select(
            lit(table).alias("table_name"), "*"
        )
        for table, column in DATE_TEXT_COLUMNS.items()
    )
