"""Nowcast a year's inflation ahead of publication, using that year's exchange rates and prior years' data.

The model predicts the change from the previous year's inflation. Huber loss and feature clamping
prevent outliers, such as crises and data entry errors, from dominating the coefficients.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col

from ratemill.functions.numbers import clamp
from ratemill.functions.periods import value_at_offset
from ratemill.learning.linear_model import LinearModel
from ratemill.operators.regression import fit_huber
from ratemill.plans.panel import country_year_window

FEATURES = (
    "recent_inflation",
    "usual_inflation",
    "slide",
    "previous_slide",
    "usual_slide",
    "previous_growth",
)
HUBER_THRESHOLD = 2.0
# Weight, in examples, of the prior that shrinks the fit towards zero change. Only matters for small training sets.
PRIOR_EXAMPLES = 10.0


def examples(panel: DataFrame) -> DataFrame:
    """Build features from rates up to and including each year, and from indicators of prior years only."""
    window = country_year_window()
    inflation = col("inflation")
    clamped_inflation = clamp(inflation, -20, 100)
    depreciation = clamp(col("log_change"), -30, 60)
    features = {
        "previous_inflation": value_at_offset(inflation, window, -1),
        "recent_inflation": value_at_offset(clamped_inflation, window, -1),
        "usual_inflation": avg(clamped_inflation).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        "slide": depreciation,
        "previous_slide": value_at_offset(depreciation, window, -1),
        "usual_slide": avg(depreciation).over(window),
        "previous_growth": value_at_offset(
            clamp(col("gdp_growth_pct"), -25, 25), window, -1
        ),
    }
    df = panel.withColumns(features).dropna(subset=["log_change", "previous_inflation"])
    df = df.fillna(0.0, subset=list(FEATURES))
    return df.select("country_code", "year", "previous_inflation", inflation, *FEATURES)


def train(df: DataFrame) -> LinearModel:
    """Fit the year-over-year change in inflation. Fewer labelled examples mean more shrinkage towards zero."""
    training_df = df.dropna(subset="inflation").withColumn(
        "change", col("inflation") - col("previous_inflation")
    )
    fit = fit_huber(training_df, "change", FEATURES, HUBER_THRESHOLD, PRIOR_EXAMPLES)
    return (
        LinearModel.from_fit(fit.intercept, FEATURES, fit.coefficients)
        if fit
        else LinearModel(0.0, {})
    )


def predict(df: DataFrame, model: LinearModel) -> DataFrame:
    """Return predicted inflation for each example, with the previous year's value and the actual value if published."""
    estimate = col("previous_inflation") + model.score()
    return df.select(
        "country_code",
        "year",
        "previous_inflation",
        "inflation",
        estimate.alias("predicted_inflation"),
    )
