"""Audits for inconsistent keys and names that would duplicate, drop or mislabel rows in reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    pandas_udf,
    struct,
    when,
)

from ratemill.operators.frames import union_all
from ratemill.plans.marts import country_dimension, indicator_dimension, indicator_facts
from ratemill.plans.staging import stage_indicators
from ratemill.sources.inputs import Inputs


def _problem_struct(name: str, condition: Column, row_count: Column) -> Column:
    return when(
        condition,
        struct(lit(name).alias("problem"), col("code"), row_count.alias("row_count")),
    )


def find_key_violations(
    dim_countries: DataFrame, dim_indicators: DataFrame, facts: DataFrame
) -> DataFrame:
    """Find duplicate dimension keys, and country codes present only in the facts or only in the dimension."""
    dim_count = col("in_dimension")
    fact_count = col("in_facts")
    sides = (("dimension", dim_countries), ("facts", facts))
    countries = (
        union_all(
            df.select(col("country_code").alias("code"), lit(side).alias("side"))
            for side, df in sides
        )
        .groupBy("code")
        .agg(*(count_if(col("side") == side).alias(f"in_{side}") for side, _ in sides))
    )
    country_problems = array(
        _problem_struct("repeated_country", dim_count > 1, dim_count),
        _problem_struct("orphan_country", dim_count == 0, fact_count),
        _problem_struct("unused_country", fact_count == 0, dim_count),
    )
    indicators = dim_indicators.groupBy(col("indicator_code").alias("code")).agg(
        count("*").alias("in_dimension")
    )
    indicator_problems = array(
        _problem_struct("repeated_indicator", dim_count > 1, dim_count)
    )
    problems = countries.select(inline(country_problems)).unionByName(
        indicators.select(inline(indicator_problems))
    )
    return problems.where(col("code").isNotNull())


def _normalise_name(name: Column) -> Column:
    """NFC-normalise, lowercase and trim a name. Uses a UDF because Spark has no built-in Unicode normalisation."""
    normalise_udf = pandas_udf(
        lambda names: names.str.normalize("NFC").str.lower().str.strip(" "), "string"
    )
    return normalise_udf(name)


def find_name_variants(
    raw_rates: DataFrame, raw_indicators: DataFrame, countries: DataFrame
) -> DataFrame:
    """List each feed's spellings of tracked country names and classify how they match the reference name."""

    def count_variants(
        feed: str, raw_df: DataFrame, raw_key: str, join_key: str
    ) -> DataFrame:
        names = raw_df.select(
            col(raw_key).alias(join_key), col("country_name").alias("raw_name")
        ).dropna()
        counts = names.groupBy(join_key, "raw_name").agg(count("*").alias("row_count"))
        return counts.join(countries, join_key).withColumn("feed", lit(feed))

    raw_name = col("raw_name")
    reference_name = col("country_name")
    normalised_raw = _normalise_name(raw_name)
    normalised_reference = _normalise_name(reference_name)
    match_kind = (
        when(raw_name == reference_name, "exact")
        .when(normalised_raw == normalised_reference, "folded")
        .when(normalised_raw.startswith(normalised_reference), "prefix")
        .otherwise("other")
    )
    variants = count_variants(
        "fx", raw_rates, "country_currency_code", "currency_code"
    ).unionByName(
        count_variants("indicator", raw_indicators, "country_code", "country_code")
    )
    return variants.select(
        "feed",
        "country_code",
        "raw_name",
        reference_name.alias("listed_name"),
        match_kind.alias("match_kind"),
        "row_count",
    )


def mart_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star-schema keys that would duplicate or drop rows in a join. Empty if the marts are valid."""
    inputs = Inputs(spark, data_dir)
    staged = stage_indicators(inputs.raw_indicators)
    dim_countries = country_dimension(inputs.raw_rates, inputs.countries)
    return find_key_violations(
        dim_countries, indicator_dimension(staged), indicator_facts(staged)
    )


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both providers' country name spellings with the reference table."""
    inputs = Inputs(spark, data_dir)
    return find_name_variants(inputs.raw_rates, inputs.raw_indicators, inputs.countries)
