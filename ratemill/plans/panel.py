"""Country-year panel combining the yearly average exchange rate with the three main indicators."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from ratemill.codes import MAIN_INDICATORS
from ratemill.functions.numbers import ratio, rounded_percent_change
from ratemill.functions.periods import is_plausible_year, value_at_offset
from ratemill.plans.indicator_series import latest_values
from ratemill.plans.marts import listed_yearly_averages
from ratemill.sources.inputs import Inputs

MACRO_MEASURES = ("inflation", "unemployment", "gdp_growth_pct")


def country_year_window() -> WindowSpec:
    """Return a per-country window (at most `YEAR_SPAN` rows) whose range frames are measured in years."""
    return Window.partitionBy("country_code").orderBy("year")


def _valid_yearly_averages(raw_rates: DataFrame, countries: DataFrame) -> DataFrame:
    averages = listed_yearly_averages(raw_rates, countries)
    return averages.filter(
        is_plausible_year(col("year")) & (col("avg_usd_exchange_rate") > 0)
    )


def _with_depreciation(yearly_df: DataFrame) -> DataFrame:
    avg_rate = col("avg_usd_exchange_rate")
    prev_year_avg_rate = col("_earlier_average")
    change_exprs = {
        "depreciation_pct": rounded_percent_change(avg_rate, prev_year_avg_rate),
        "log_change": 100 * log(ratio(avg_rate, prev_year_avg_rate)),
    }
    yearly_df = yearly_df.withColumn(
        "_earlier_average", value_at_offset(avg_rate, country_year_window(), -1)
    )
    return yearly_df.withColumns(change_exprs).drop("_earlier_average")


def yearly_depreciation(raw_rates: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the panel's non-null `depreciation_pct` values without reading indicator data."""
    yearly_df = _with_depreciation(_valid_yearly_averages(raw_rates, countries))
    return yearly_df.filter(col("depreciation_pct").isNotNull()).select(
        "country_code", "year", "depreciation_pct"
    )


def build_panel(
    raw_rates: DataFrame, raw_indicators: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build one row per country in the code list and year with an average rate or a main indicator."""
    indicator_code = col("indicator_code")
    gdp = col("gdp")
    prev_year_gdp = col("_earlier_gdp")
    indicator_values = latest_values(
        raw_indicators.filter(indicator_code.isin(*MAIN_INDICATORS.values()))
    ).select(
        "country_code",
        "year",
        *(
            when(indicator_code == code, col("indicator_value")).alias(name)
            for name, code in MAIN_INDICATORS.items()
        ),
    )
    # Both inputs are already aggregated, so the pivot, windows and join share one shuffle by country.
    yearly_df = (
        indicator_values.unionByName(
            _valid_yearly_averages(raw_rates, countries), allowMissingColumns=True
        )
        .repartition("country_code")
        .groupBy("country_code", "year")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("avg_usd_exchange_rate", *MAIN_INDICATORS)
            )
        )
        .withColumn("_earlier_gdp", value_at_offset(gdp, country_year_window(), -1))
    )
    return (
        _with_depreciation(yearly_df)
        .join(countries, "country_code")
        .select(
            "country_code",
            "year",
            "country_name",
            "region_name",
            "avg_usd_exchange_rate",
            "depreciation_pct",
            "log_change",
            *MAIN_INDICATORS,
            when(
                (gdp > 0) & (prev_year_gdp > 0),
                100 * (gdp - prev_year_gdp) / prev_year_gdp,
            ).alias("gdp_growth_pct"),
            (gdp * col("avg_usd_exchange_rate")).alias("gdp_local"),
        )
    )


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from the inputs in `data_dir`."""
    inputs = Inputs(spark, data_dir)
    return build_panel(inputs.raw_rates, inputs.raw_indicators, inputs.countries)
