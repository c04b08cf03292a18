"""Impute the indicator series that a country never reports, using a factor model.

Each value is converted to a z-score across countries for its indicator and year. A few latent
factors explain the correlations between scores. A country's factors are inferred from the
indicators it does report and then used to predict the missing ones. A country that reports
no indicators falls back to the mean factors of its region.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asinh,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    greatest,
    least,
    lit,
    sinh,
    size,
    stddev_pop,
    struct,
    when,
)

from ratemill.functions.numbers import clamp, has_variation
from ratemill.learning.factor_model import NUM_FACTORS, fit_factors
from ratemill.operators.frames import create_local_frame
from ratemill.operators.joins import lookup_join
from ratemill.operators.vectors import to_vectors
from ratemill.plans.indicator_series import VALUE_KEY, read_listed_values
from ratemill.scratch import materialize
from ratemill.sources.inputs import Inputs

# Beyond this many standard deviations, a value is more likely a data entry error than a true extreme.
SCORE_LIMIT = 4.0
# A non-negative indicator typically above this threshold is treated as a level (e.g. GDP) rather than a percentage.
LEVEL_THRESHOLD = 100


def _scale_value(value: Column, is_level: Column) -> Column:
    """Apply a log-like (asinh) transform to level indicators, which span orders of magnitude."""
    return when(is_level, asinh(value)).otherwise(value)


def _compute_yearly_stats(values: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and range per indicator and year, excluding outliers."""
    value = col("indicator_value")
    is_level = (F.min(value) >= 0) & (avg(asinh(value)) > math.asinh(LEVEL_THRESHOLD))
    indicator_stats = values.groupBy("indicator_code").agg(
        is_level.alias("is_level"),
        when(is_level, avg(asinh(value))).otherwise(avg(value)).alias("centre"),
        when(is_level, stddev_pop(asinh(value)))
        .otherwise(stddev_pop(value))
        .alias("width"),
        has_variation(value).alias("varies"),
    )
    scaled = _scale_value(value, col("is_level"))
    is_inlier = ~col("varies") | (
        F.abs(scaled - col("centre")) <= SCORE_LIMIT * col("width")
    )
    return (
        lookup_join(values, indicator_stats, "indicator_code")
        .filter(is_inlier)
        .groupBy("indicator_code", "year", "is_level")
        .agg(
            avg(scaled).alias("mean"),
            stddev_pop(scaled).alias("spread"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )


def _build_score_vectors(values: DataFrame, yearly_stats: DataFrame) -> DataFrame:
    """Build one vector of clamped z-scores per country and year."""
    z_score = (
        _scale_value(col("indicator_value"), col("is_level")) - col("mean")
    ) / col("spread")
    score = when(
        col("spread") > 0, clamp(z_score, -SCORE_LIMIT, SCORE_LIMIT)
    ).otherwise(0.0)
    scores = values.join(yearly_stats, ["indicator_code", "year"]).withColumn(
        "score", score
    )
    return to_vectors(scores, ["country_code", "year"], "indicator_code", "score")


def _add_non_reporting_countries(
    profiles: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add non-reporting countries with their region's mean factors. Null regions are treated as one group."""
    regions = countries.select("country_code", struct("region_name").alias("region"))
    mean_factors = array(*(avg(col("traits")[i]) for i in range(NUM_FACTORS)))
    region_means = (
        profiles.join(regions, "country_code")
        .groupBy("region", "year")
        .agg(mean_factors.alias("traits"))
    )
    non_reporting = regions.join(profiles, "country_code", "left_anti").join(
        region_means, "region"
    )
    return profiles.unionByName(
        non_reporting.drop("region").withColumn("known_indicators", lit(0))
    )


def _find_unreported_series(
    profiles: DataFrame, values: DataFrame, codes: list[str]
) -> DataFrame:
    """Explode each profile into one row per listed indicator that its country never reports."""
    reported = values.groupBy("country_code").agg(
        collect_set("indicator_code").alias("reported")
    )
    missing = array_except(
        from_json(lit(json.dumps(codes)), "array<string>"),
        coalesce("reported", array()),
    )
    return profiles.join(reported, "country_code", "left").withColumn(
        "indicator_code", explode(missing)
    )


def _estimate() -> Column:
    """Convert the predicted score to the indicator's units. Casting to float masks summation-order differences."""
    score = col("offset") + sum(
        col("traits")[i] * col("loadings")[i] for i in range(NUM_FACTORS)
    )
    scaled = col("mean") + col("spread") * score
    value = when(col("is_level"), sinh(scaled)).otherwise(scaled)
    return least(greatest(value.cast("float"), "lowest"), "highest")


def impute_series(
    values: DataFrame, countries: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Impute each listed indicator that a country never reports, for the years in which other countries report it.

    `known_indicators` counts the country's observed values used for an estimate, and `explained_share` is the
    fraction of the indicator's variance explained by the factors. Estimates are clamped to the observed range.
    """
    # Only the model, which has six parameters per listed indicator, is collected to the driver.
    codes = sorted(indicators.select("indicator_code").toArrow()[0].to_pylist())
    values = materialize(
        values.join(indicators, "indicator_code").select(*VALUE_KEY, "indicator_value")
    )
    yearly_stats = materialize(_compute_yearly_stats(values))
    score_vectors = materialize(_build_score_vectors(values, yearly_stats))

    model = fit_factors(score_vectors, codes)
    parameters = create_local_frame(
        values.sparkSession,
        zip(codes, model.loadings.tolist(), model.offsets, (1 - model.noise).clip(0)),
        "indicator_code string, loadings array<double>, offset double, explained_share double",
    )
    profiles = score_vectors.select(
        "country_code",
        "year",
        model.traits().alias("traits"),
        size("values").alias("known_indicators"),
    )
    unreported = _find_unreported_series(
        _add_non_reporting_countries(materialize(profiles), countries), values, codes
    )
    return unreported.join(
        yearly_stats.join(parameters, "indicator_code"), ["indicator_code", "year"]
    ).select(
        *VALUE_KEY,
        _estimate().alias("estimated_value"),
        "known_indicators",
        "explained_share"
    )


def indicator_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed yearly values for the series that each listed country never reports."""
    inputs = Inputs(spark, data_dir)
    return impute_series(
        read_listed_values(inputs), inputs.countries, inputs.indicators
    )
