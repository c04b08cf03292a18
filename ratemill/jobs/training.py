"""Train predictive models on the panel, save them to the warehouse, and score with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratemill.learning import devaluation_warning, nowcast
from ratemill.learning.linear_model import LinearModel
from ratemill.plans.panel import read_panel
from ratemill.scratch import materialize
from ratemill.warehouse import Warehouse

# Each module implements `examples(panel)`, `train(df)` and `predict(df, model)`.
MODEL_MODULES = {
    "devaluation_warning": devaluation_warning,
    "inflation_nowcast": nowcast,
}
BACKTEST_FROM_YEAR = 2019


def train_model(
    warehouse: Warehouse, name: str, examples: DataFrame, cutoff_year: int
) -> None:
    """Fit a model on examples before `cutoff_year` and save it, overwriting the previous version."""
    MODEL_MODULES[name].train(examples.filter(col("year") < cutoff_year)).save(
        warehouse, name
    )


def score(
    warehouse: Warehouse, name: str, examples: DataFrame, start_year: int
) -> DataFrame:
    """Return a saved model's predictions for examples from `start_year` onward."""
    return MODEL_MODULES[name].predict(
        examples.filter(col("year") >= start_year), LinearModel.load(warehouse, name)
    )


def _backtest(name: str, panel: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(panel.sparkSession)
    examples = materialize(MODEL_MODULES[name].examples(panel))
    train_model(warehouse, name, examples, BACKTEST_FROM_YEAR)
    return score(warehouse, name, examples, BACKTEST_FROM_YEAR)


def devaluation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on years before 2019 and predict the probability of a large next-year devaluation from 2019 onward."""
    return _backtest("devaluation_warning", read_panel(spark, data_dir))


def inflation_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on years before 2019 and estimate yearly inflation ahead of publication from 2019 onward."""
    return _backtest("inflation_nowcast", read_panel(spark, data_dir))
