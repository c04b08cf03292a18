"""Reports that combine exchange rates with the main macroeconomic indicators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    product,
    struct,
    when,
)

from ratemill.codes import LARGE_DEVALUATION_PCT, MAIN_INDICATORS, MONTH_SPAN, YEAR_SPAN
from ratemill.functions.numbers import clamp, ratio
from ratemill.functions.periods import month_number, value_at_offset
from ratemill.operators.ranking import rank_within_groups, ranked_median
from ratemill.plans.indicator_series import LOAD_ORDER, SERIES_KEY, valid_readings
from ratemill.plans.panel import MACRO_MEASURES, country_year_window, read_panel
from ratemill.plans.rate_series import read_series
from ratemill.scratch import materialize
from ratemill.sources.inputs import Inputs

EVENT_WINDOW_YEARS = 3
ROLLUP_LEVELS = {
    "region_year": ("region_name", "year"),
    "region": ("region_name",),
    "year": ("year",),
    "total": (),
}


def compute_real_rate_index(panel: DataFrame) -> DataFrame:
    """Compute each country's chain-linked dollar price index, rebased to 100 when a rate or inflation is missing."""
    avg_rate = col("avg_usd_exchange_rate")
    inflation = col("inflation")
    link = col("link")
    previous_rate = value_at_offset(avg_rate, country_year_window(), -1)
    chain_window = Window.partitionBy("country_code", "base_year").orderBy("year")
    real_index = product(coalesce(link, lit(100.0))).over(chain_window)
    return (
        panel.filter(avg_rate.isNotNull())
        .withColumn(
            "link",
            when(
                inflation > -100, (1 + inflation / 100) * ratio(previous_rate, avg_rate)
            ),
        )
        .withColumn(
            "base_year",
            F.max(when(link.isNull(), col("year"))).over(country_year_window()),
        )
        .select("country_code", "year", "base_year", real_index.alias("real_index"))
    )


def join_indicators_as_of(series: DataFrame, raw_indicators: DataFrame) -> DataFrame:
    """Join each monthly rate to the latest year's main indicators available as of the start of the month.

    A value stays current until it is revised, so the as-of value is a running maximum over readings
    ordered by year, then load order. Readings are aggregated to one row per series and month and unioned
    with the rates. This replaces a range join with a single window bounded by the number of months.
    """
    code = col("indicator_code")
    readings = valid_readings(
        raw_indicators.filter(code.isin(*MAIN_INDICATORS.values()))
    )
    available_from = clamp(
        month_number(expr("retrieved_at - INTERVAL 1 MICROSECOND")) + 1, 0, MONTH_SPAN
    )
    # Readings without a valid load timestamp must never match, so date them after the last month.
    dated = readings.withColumn(
        "month_number", coalesce(available_from, lit(MONTH_SPAN))
    )
    updates = dated.groupBy(*SERIES_KEY, "month_number").agg(
        F.max(struct("year", *LOAD_ORDER)).alias("reading")
    )

    as_of_columns = {}
    running_window = Window.partitionBy("country_code").orderBy("month_number")
    for name, main_code in MAIN_INDICATORS.items():
        reading = F.max(when(code == main_code, col("reading"))).over(running_window)
        as_of_columns |= {
            f"{name}_year": reading["year"],
            name: reading["indicator_value"],
        }
    timeline = series.unionByName(updates, allowMissingColumns=True).withColumns(
        as_of_columns
    )
    return timeline.filter(col("rate").isNotNull()).select(
        "country_code", "month_start", "rate", *as_of_columns
    )


def compute_devaluation_event_study(panel: DataFrame, country_count: int) -> DataFrame:
    """Compute the mean and exact median of each macro measure by year offset from a large devaluation."""
    event_year = when(col("depreciation_pct") >= LARGE_DEVALUATION_PCT, col("year"))
    event_years = collect_list(event_year).over(
        country_year_window().rangeBetween(-EVENT_WINDOW_YEARS, EVENT_WINDOW_YEARS)
    )
    values = (
        panel.withColumn("event_years", event_years)
        .withColumn("event_year", explode("event_years"))
        .withColumn("offset_years", col("year") - col("event_year"))
        .unpivot("offset_years", list(MACRO_MEASURES), "measure", "value")
        .filter(col("value").isNotNull())
    )
    group_key = ["measure", "offset_years"]
    return (
        rank_within_groups(values, group_key, "value", country_count * YEAR_SPAN)
        .groupBy(*group_key)
        .agg(
            count("*").alias("events"),
            avg("value").alias("mean_value"),
            ranked_median("value").alias("median_value"),
        )
    )


def compute_regional_rollup(panel: DataFrame) -> DataFrame:
    """Aggregate GDP, GDP-weighted inflation and exact median depreciation by region and year, with subtotals."""
    gdp, inflation = col("gdp"), col("inflation")
    depreciation = col("depreciation_pct").cast("double")
    country_years = materialize(
        panel.select(
            "country_code", "region_name", "year", gdp, inflation, depreciation
        )
    )
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            *(
                when(lit(column in columns), col(column)).alias(column)
                for column in ROLLUP_LEVELS["region_year"]
            ),
        )
        for level, columns in ROLLUP_LEVELS.items()
    ]
    exploded = country_years.withColumn("cell", explode(array(*grouping_sets)))
    weight = when(inflation.isNotNull() & (gdp > 0), gdp)
    totals = exploded.groupBy("cell").agg(
        count_distinct("country_code").alias("country_count"),
        F.sum(gdp).alias("total_gdp"),
        (F.sum(weight * inflation) / F.sum(weight)).alias("weighted_inflation"),
    )
    rate_changes = exploded.select("cell", "depreciation_pct").dropna(
        subset="depreciation_pct"
    )
    medians = (
        rank_within_groups(
            rate_changes, ["cell"], "depreciation_pct", country_years.count()
        )
        .groupBy("cell")
        .agg(ranked_median("depreciation_pct").alias("median_depreciation_pct"))
    )
    return totals.join(medians, "cell", "left").select("cell.*", "*").drop("cell")


def fx_real_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's real exchange rate index. Values above 100 mean inflation exceeded depreciation."""
    return compute_real_rate_index(read_panel(spark, data_dir))


def fx_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly rate with its point-in-time indicator values, avoiding look-ahead bias."""
    return join_indicators_as_of(
        read_series(spark, data_dir), Inputs(spark, data_dir).raw_indicators
    )


def devaluation_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inflation, unemployment and growth in the three years before and after a large devaluation."""
    return compute_devaluation_event_study(
        read_panel(spark, data_dir), Inputs(spark, data_dir).countries.count()
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard aggregates of GDP, inflation and depreciation by region and year, with subtotals."""
    return compute_regional_rollup(read_panel(spark, data_dir))
