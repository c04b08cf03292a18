"""Time-series and cross-country reports on macroeconomic indicators."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    lead,
    lit,
    ln,
    max_by,
    min_by,
    pandas_udf,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from ratemill.codes import MAIN_INDICATORS
from ratemill.functions.numbers import snap_to_zero
from ratemill.functions.periods import value_at_offset
from ratemill.operators.ranking import rank_within_groups
from ratemill.plans.indicator_series import (
    SERIES_KEY,
    VALUE_KEY,
    indicator_latest,
    read_listed_values,
    value_history,
)
from ratemill.sources.inputs import Inputs

BAND_PERCENTILES = (5, 25, 50, 75, 95)
QUANTILE_ACCURACY = 1000
TREND_SMOOTHING = 100
MIN_TREND_YEARS = 5


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("year")


def interpolate_missing_years(values: DataFrame) -> DataFrame:
    """Linearly interpolate missing years within each series, without extrapolating."""
    value = col("indicator_value")
    span = col("span")
    step = col("step")
    segments = values.withColumns(
        {
            "span": coalesce(lead("year").over(_series_window()) - col("year"), lit(1)),
            "next_value": lead(value).over(_series_window()),
        }
    )
    interpolated = snap_to_zero(
        (value * (span - step) + col("next_value") * step) / span
    )
    return segments.withColumn("step", explode(sequence(lit(0), span - 1))).select(
        *SERIES_KEY,
        (col("year") + step).alias("year"),
        when(step > 0, interpolated).otherwise(value).alias("indicator_value"),
        (step > 0).alias("interpolated"),
    )


def compute_growth_rates(values: DataFrame) -> DataFrame:
    """Compute year-over-year change and five-year CAGR from the values exactly one and five years earlier."""
    value = col("indicator_value")
    previous, base = (
        value_at_offset(value, _series_window(), offset) for offset in (-1, -5)
    )
    return values.select(
        *VALUE_KEY,
        value,
        (value - previous).alias("change"),
        try_divide(100 * (value - previous), F.abs(previous)).alias("growth_pct"),
        when((value > 0) & (base > 0), 100 * (F.pow(value / base, 1 / 5) - 1)).alias(
            "compound_growth_pct"
        ),
    )


def rank_countries(values: DataFrame, country_count: int) -> DataFrame:
    """Rank countries by descending value per indicator and year. Ties share a rank."""
    group_size = col("group_size")
    smaller_count = col("smaller")
    values = values.select(*VALUE_KEY, "indicator_value")
    ranked = rank_within_groups(
        values, ["indicator_code", "year"], "indicator_value", country_count
    ).select(
        *values.columns,
        group_size.alias("ranked"),
        (group_size - smaller_count - col("equal") + 1).alias("value_rank"),
        try_divide(smaller_count, group_size - 1).alias("percentile"),
    )
    return ranked.withColumn(
        "previous_rank", value_at_offset(col("value_rank"), _series_window(), -1)
    )


def compute_quantile_bands(values: DataFrame) -> DataFrame:
    """Compute approximate cross-country percentiles per indicator and year, with at most 0.1% rank error."""
    quantiles = percentile_approx(
        "indicator_value", [pct / 100 for pct in BAND_PERCENTILES], QUANTILE_ACCURACY
    )
    return values.groupBy("indicator_code", "year").agg(
        count("*").alias("value_count"),
        *(
            quantiles[index].alias(f"p{pct:02d}")
            for index, pct in enumerate(BAND_PERCENTILES)
        ),
    )


def summarize_revisions(history: DataFrame) -> DataFrame:
    """Summarize the number of revised values and their absolute net revision per indicator and year."""
    abs_revision = F.abs(
        max_by("indicator_value", "version") - min_by("indicator_value", "version")
    )
    per_value = history.groupBy(*VALUE_KEY).agg(
        F.max("version").alias("versions"), abs_revision.alias("revision")
    )
    return per_value.groupBy("indicator_code", "year").agg(
        count("*").alias("series"),
        count_if(col("versions") > 1).alias("revised"),
        F.max("versions").alias("max_versions"),
        avg("revision").alias("mean_abs_revision"),
        F.max("revision").alias("max_abs_revision"),
    )


def _hodrick_prescott(runs: pd.Series) -> pd.Series:
    """Return each run's Hodrick-Prescott trend. Equal-length runs share a linear system and are solved together."""
    trends = np.empty(len(runs), dtype=object)
    for length, indices in runs.groupby(runs.map(len)).indices.items():
        diff2 = np.diff(np.eye(length), 2, axis=0)
        solution = np.linalg.solve(
            np.eye(length) + TREND_SMOOTHING * diff2.T @ diff2,
            np.stack(runs.iloc[indices]).T,
        )
        for index, trend in zip(indices, solution.T):
            trends[index] = trend
    return pd.Series(trends)


def decompose_trend_and_cycle(values: DataFrame) -> DataFrame:
    """Decompose log GDP into a Hodrick-Prescott trend and cycle within each run of consecutive years."""
    gdp = col("indicator_value").alias("gdp")
    annual_gdp = values.where(
        (col("indicator_code") == MAIN_INDICATORS["gdp"]) & (gdp > 0)
    )
    run_id = col("year") - row_number().over(
        Window.partitionBy("country_code").orderBy("year")
    )
    runs = (
        annual_gdp.withColumn("run", run_id)
        .groupBy("country_code", "run")
        .agg(
            F.min("year").alias("run_start"),
            sort_array(collect_list(struct("year", gdp)))["gdp"].alias("gdp"),
        )
        .where(size("gdp") >= MIN_TREND_YEARS)
    )
    hp_filter_udf = pandas_udf(_hodrick_prescott, "array<double>")
    smoothed = runs.withColumn("trend", hp_filter_udf(transform("gdp", ln)))
    points = smoothed.select(
        "*", posexplode(arrays_zip("gdp", "trend")).alias("step", "point")
    )
    trend_gdp = exp("point.trend")
    return points.select(
        "country_code",
        (col("run_start") + col("step")).alias("year"),
        "run_start",
        "point.gdp",
        trend_gdp.alias("trend_gdp"),
        (col("point.gdp") / trend_gdp).alias("cycle_ratio"),
    )


def indicator_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every indicator series with missing years interpolated and flagged."""
    return interpolate_missing_years(indicator_latest(spark, data_dir))


def indicator_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change and five-year CAGR of every indicator series."""
    return compute_growth_rates(indicator_latest(spark, data_dir))


def indicator_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed country's rank per indicator and year, along with its prior-year rank."""
    inputs = Inputs(spark, data_dir)
    return rank_countries(read_listed_values(inputs), inputs.countries.count())


def indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles across listed countries per indicator and year, for dashboard bands."""
    return compute_quantile_bands(read_listed_values(Inputs(spark, data_dir)))


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and magnitude of provider revisions to each indicator after first publication."""
    return summarize_revisions(value_history(Inputs(spark, data_dir).raw_indicators))


def gdp_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's trend GDP and the ratio of actual to trend GDP."""
    return decompose_trend_and_cycle(indicator_latest(spark, data_dir))
