"""Current indicator values and their version history, derived from the append-only raw table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from ratemill.functions import parsing
from ratemill.functions.numbers import is_finite
from ratemill.functions.periods import is_plausible_year
from ratemill.operators.merge import all_not_null, latest_per_key
from ratemill.operators.versions import versions
from ratemill.sources.inputs import Inputs

SERIES_KEY = ("country_code", "indicator_code")
VALUE_KEY = (*SERIES_KEY, "year")
LOAD_ORDER = ("retrieved_at", "indicator_value")


def is_valid_reading() -> Column:
    """Return whether a raw row has both codes, a plausible integer year and a finite value. Never null."""
    has_valid_year = expr(parsing.is_year("year")) & is_plausible_year(
        col("year").try_cast("int")
    )
    return (
        all_not_null([*VALUE_KEY, "value"]) & is_finite(col("value")) & has_valid_year
    )


def valid_readings(raw_indicators: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid raw rows with typed columns. `retrieved_at` is null if the load timestamp is unparseable."""
    return raw_indicators.filter(is_valid_reading()).selectExpr(
        *SERIES_KEY,
        "try_cast(year AS INT) AS year",
        "value AS indicator_value",
        f"{parsing.parse_timestamp('date_retrieved')} AS retrieved_at",
        *passthrough_cols,
    )


def latest_values(raw_indicators: DataFrame) -> DataFrame:
    """Return the latest loaded value per country, indicator and year, breaking ties by maximum value.

    The result has at most `YEAR_SPAN` rows per series, regardless of how often it was loaded.
    """
    grouped = valid_readings(raw_indicators).groupBy(*VALUE_KEY)
    latest_df = grouped.agg(
        F.max(struct(*LOAD_ORDER)).alias("latest"), count("*").alias("row_count")
    )
    return latest_df.select(
        *VALUE_KEY, "latest.indicator_value", "latest.retrieved_at", "row_count"
    )


def newest_readings(raw_indicators: DataFrame) -> DataFrame:
    """Return the current value for the most recent year of each series. Supports streaming DataFrames."""
    return latest_per_key(
        valid_readings(raw_indicators), SERIES_KEY, ("year", *LOAD_ORDER)
    )


def value_history(raw_indicators: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each value. Rows without a load timestamp are ignored."""
    timestamped_df = valid_readings(raw_indicators).filter(
        col("retrieved_at").isNotNull()
    )
    history_df = versions(timestamped_df, VALUE_KEY, "retrieved_at", "indicator_value")
    return history_df.withColumn("is_current", col("valid_to").isNull())


def read_listed_values(inputs: Inputs) -> DataFrame:
    """Read the `latest_values` from a data directory, restricted to countries in the code list."""
    # An inner join runs after the aggregation, where there is no country skew; a semi join would be pushed below it.
    return latest_values(inputs.raw_indicators).join(
        inputs.countries.select("country_code"), "country_code"
    )


def indicator_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value per country, indicator and year, with its load timestamp and loaded row count."""
    return latest_values(Inputs(spark, data_dir).raw_indicators)
