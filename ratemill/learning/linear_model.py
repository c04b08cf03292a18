"""A fitted linear model, persisted in the warehouse as a table of coefficients."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from ratemill.operators.frames import create_local_frame
from ratemill.warehouse import Table, Warehouse

# Round coefficients for reproducibility: partial sums merge in arbitrary order, which perturbs the last digits.
COEFFICIENT_DECIMALS = 6

_INTERCEPT = "(intercept)"


def _model_table(name: str) -> Table:
    return Table("models", name, "feature string, coefficient double")


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def from_fit(
        cls, intercept: float, features: Sequence[str], coefficients: Sequence[float]
    ) -> "LinearModel":
        intercept, *coefficients = (
            round(float(value), COEFFICIENT_DECIMALS)
            for value in (intercept, *coefficients)
        )
        return cls(intercept, dict(zip(features, coefficients, strict=True)))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "LinearModel":
        coefficients = dict(warehouse.read(_model_table(name)).collect())
        if not coefficients:
            raise LookupError(f"The warehouse holds no model named {name}.")
        return cls(coefficients.pop(_INTERCEPT), coefficients)

    def save(self, warehouse: Warehouse, name: str) -> None:
        rows = [(_INTERCEPT, self.intercept), *self.coefficients.items()]
        warehouse.replace(
            _model_table(name),
            create_local_frame(warehouse.spark, rows, _model_table(name).ddl),
        )

    def score(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        return sum(
            (weight * col(name) for name, weight in sorted(self.coefficients.items())),
            lit(self.intercept),
        )
