"""Predict large next-year devaluations with a logistic regression on historical panel data."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, count, count_if, exp, least, lit

from ratemill.codes import LARGE_DEVALUATION_PCT
from ratemill.functions.numbers import clamp
from ratemill.functions.periods import value_at_offset
from ratemill.learning.linear_model import LinearModel
from ratemill.plans.panel import country_year_window

FEATURES = (
    "prices",
    "jobless",
    "growth",
    "recession",
    "slide",
    "usual_prices",
    "usual_slide",
    "usual_swing",
)
L2_PENALTY = 1e-3


def _symlog_scale(percent: str) -> Column:
    """Clamp a percentage and map it to a scale that is linear near zero and logarithmic beyond ten."""
    return asinh(clamp(col(percent), -100, 100) / 10)


def examples(panel: DataFrame) -> DataFrame:
    """Build features from the current and prior years, labelled by whether the next year had a large devaluation."""
    window = country_year_window()
    inflation = _symlog_scale("inflation")
    growth = _symlog_scale("gdp_growth_pct")
    depreciation = _symlog_scale("log_change")
    features = {
        "prices": inflation,
        "jobless": _symlog_scale("unemployment"),
        "growth": growth,
        "recession": least(growth, lit(0.0)),
        "slide": depreciation,
        "usual_prices": avg(inflation).over(window),
        "usual_slide": avg(depreciation).over(window),
        "usual_swing": avg(F.abs(depreciation)).over(window),
        "devalued": value_at_offset(col("depreciation_pct"), window, 1)
        >= LARGE_DEVALUATION_PCT,
    }
    df = panel.withColumns(features).dropna(subset=["inflation", "unemployment"])
    return df.select("country_code", "year", "devalued", *FEATURES).fillna(
        0.0, subset=list(FEATURES)
    )


def train(df: DataFrame) -> LinearModel:
    """Fit the log-odds of a devaluation, falling back to the smoothed base rate if only one class is present."""
    df = df.dropna(subset="devalued").withColumn(
        "label", col("devalued").cast("double")
    )
    row_count, positive_count = df.agg(count("*"), count_if("devalued")).first()
    if positive_count in (0, row_count):
        return LinearModel(
            math.log((positive_count + 1) / (row_count - positive_count + 1)), {}
        )
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(df)
    model = LogisticRegression(regParam=L2_PENALTY + 1 / row_count).fit(assembled)
    return LinearModel.from_fit(model.intercept, FEATURES, model.coefficients.toArray())


def predict(df: DataFrame, model: LinearModel) -> DataFrame:
    """Return the probability of a large next-year devaluation for each example."""
    return df.select(
        "country_code",
        "year",
        "devalued",
        (1 / (1 + exp(-model.score()))).alias("probability"),
    )
