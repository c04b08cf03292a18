"""Regressions of yearly depreciation on the macro measures of the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from ratemill.codes import FIRST_YEAR, YEAR_SPAN
from ratemill.operators.fixed_effects import fit_two_way_fixed_effects
from ratemill.operators.frames import create_local_frame
from ratemill.operators.regression import fit_huber, fit_least_squares
from ratemill.plans.panel import MACRO_MEASURES, read_panel

MIN_MODEL_ROWS = 30
HUBER_THRESHOLD = 10.0
COEFFICIENT_NAMES = {
    "inflation": "inflation_coef",
    "unemployment": "unemployment_coef",
    "gdp_growth_pct": "growth_coef",
}


def fit_macro_regressions(panel: DataFrame) -> DataFrame:
    """Fit OLS regressions of the log change on all three macro measures, globally and per region."""
    region = col("region_name")
    scoped_panel = (
        panel.dropna(subset=["log_change", *MACRO_MEASURES])
        .withColumn(
            "scope",
            explode(
                when(region.isNull(), lit(["world"])).otherwise(
                    lit(["world", "region"])
                )
            ),
        )
        .withColumn("region_name", when(col("scope") == "region", region))
    )
    fits = fit_least_squares(
        scoped_panel, ["scope", "region_name"], "log_change", list(COEFFICIENT_NAMES)
    )
    return fits.filter(col("observations") >= MIN_MODEL_ROWS).select(
        "scope",
        region,
        "observations",
        "intercept",
        *(
            col("coefficients")[index].alias(name)
            for index, name in enumerate(COEFFICIENT_NAMES.values())
        ),
        "r_squared",
    )


def fit_robust_inflation_regression(panel: DataFrame) -> DataFrame:
    """Return a single-row Huber fit of the log change on inflation. Estimates are null unless inflation varies."""
    fit = fit_huber(
        panel.dropna(subset=["log_change", "inflation"]),
        "log_change",
        ["inflation"],
        HUBER_THRESHOLD,
    )
    estimates = (
        (fit.intercept, *fit.coefficients, fit.mean_loss)
        if fit and fit.features_vary
        else (None, None, None)
    )
    schema = "observations bigint, intercept double, slope double, mean_loss double"
    return create_local_frame(
        panel.sparkSession, [(fit.observations if fit else 0, *estimates)], schema
    )


def fit_fixed_effects(panel: DataFrame) -> DataFrame:
    """Estimate the slope of the log change on each measure, with country and year fixed effects."""
    indexed_panel = panel.withColumn("period", col("year") - FIRST_YEAR)
    fits = fit_two_way_fixed_effects(
        indexed_panel, "country_code", "period", YEAR_SPAN, "log_change", MACRO_MEASURES
    )
    schema = "measure string, observations bigint, country_count bigint, year_count int, slope double"
    return create_local_frame(
        panel.sparkSession, [(measure, *fit) for measure, fit in fits.items()], schema
    )


def fx_macro_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress yearly depreciation on inflation, unemployment and growth, globally and per region."""
    return fit_macro_regressions(read_panel(spark, data_dir))


def fx_robust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress depreciation on inflation, downweighting outliers such as crises and data entry errors."""
    return fit_robust_inflation_regression(read_panel(spark, data_dir))


def fx_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress depreciation on each macro measure, controlling for persistent country differences and global shocks."""
    return fit_fixed_effects(read_panel(spark, data_dir))
