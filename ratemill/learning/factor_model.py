"""Factor analysis of standardised variables, most of which are missing in any given sample.

The model is fitted by expectation-maximisation (Rubin and Thayer, 1982), accelerated by parameter expansion
(Liu, Rubin and Wu, 1998). Each iteration accumulates one small matrix per variable over the observed values,
so no dense variable-by-variable or sample-by-variable matrix is ever built.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from ratemill.operators.vectors import repeatable, sum_over_blocks

NUM_FACTORS = 4
MAX_ITERATIONS = 500
# Stop when an iteration improves the penalised log-likelihood per observed value by less than this.
TOLERANCE = 1e-3
# Lower bound on each variable's noise variance.
MIN_NOISE = 0.05
# Weight, in samples, of the prior that each variable is pure noise.
PRIOR_CASES = 30.0

# The sufficient statistics are cross-products of a sample's factors, a constant and the variable's score.
_NUM_TERMS = NUM_FACTORS + 2


def _batch_outer(vectors: np.ndarray) -> np.ndarray:
    return vectors[:, :, None] * vectors[:, None, :]


def _batch_solve(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrices, vectors[..., None])[..., 0]


@dataclass(frozen=True)
class FactorModel:
    """Latent factor model in which each variable's score is `offset + loadings @ factors + noise`."""

    variables: Sequence[str]
    loadings: np.ndarray
    offsets: np.ndarray
    noise: np.ndarray

    @classmethod
    def initial(cls, variables: Sequence[str]) -> "FactorModel":
        """Initialise with seeded random loadings that explain half of each variable's variance on average."""
        loadings = np.random.default_rng(0).normal(
            0, np.sqrt(0.5 / NUM_FACTORS), (len(variables), NUM_FACTORS)
        )
        return cls(
            variables, loadings, np.zeros(len(variables)), np.full(len(variables), 0.5)
        )

    def _present(
        self, samples: pd.DataFrame
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of observed values per sample, and the variable index and score of each value."""
        var_idx = pd.Index(self.variables).get_indexer(
            np.concatenate(samples["positions"].to_list())
        )
        return (
            samples["positions"].map(len).to_numpy(),
            var_idx,
            np.concatenate(samples["values"].to_list()),
        )

    def _posterior(
        self, sizes: np.ndarray, var_idx: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each sample's posterior factor mean and covariance, and the total log-likelihood up to a constant."""
        starts = np.cumsum(sizes) - sizes
        noise = self.noise[var_idx]
        residuals = scores - self.offsets[var_idx]
        precision_terms = (_batch_outer(self.loadings) / self.noise[:, None, None])[
            var_idx
        ]
        covariance = np.linalg.inv(
            np.add.reduceat(precision_terms, starts) + np.eye(NUM_FACTORS)
        )
        projected_residuals = np.add.reduceat(
            self.loadings[var_idx] * (residuals / noise)[:, None], starts
        )
        factors = np.einsum("nij,nj->ni", covariance, projected_residuals)
        factor_term = (factors * projected_residuals).sum() + np.linalg.slogdet(
            covariance
        )[1].sum()
        return (
            factors,
            covariance,
            (factor_term - (residuals**2 / noise + np.log(noise)).sum()) / 2,
        )

    def expected_sums(self, samples: pd.DataFrame) -> np.ndarray:
        """E-step: for each variable, sum the expected cross-products of (factors, 1, score) where it is observed.

        A final matrix holds the cross-products of (factors, 1) over all samples, with the log-likelihood in its last cell.
        """
        sizes, var_idx, scores = self._present(samples)
        factors, covariance, log_likelihood = self._posterior(sizes, var_idx, scores)
        design_matrix = np.column_stack([factors, np.ones(len(factors))])
        products = _batch_outer(design_matrix)
        products[:, :NUM_FACTORS, :NUM_FACTORS] += covariance
        stats = np.zeros((len(self.variables) + 1, _NUM_TERMS, _NUM_TERMS))
        n_variables = len(self.variables)
        for row, column in np.ndindex(products.shape[1:]):
            stats[:-1, row, column] = np.bincount(
                var_idx, products[:, row, column].repeat(sizes), n_variables
            )
        for column, term in enumerate([*design_matrix.repeat(sizes, axis=0).T, scores]):
            stats[:-1, -1, column] = np.bincount(var_idx, term * scores, n_variables)
        stats[-1, :-1, :-1], stats[-1, -1, -1] = products.sum(axis=0), log_likelihood
        return stats

    def refitted(self, stats: np.ndarray) -> "FactorModel":
        """M-step: return the MAP estimate given the `expected_sums`, rescaled to factors with unit covariance."""
        stats, totals = stats[:-1], stats[-1]
        cross_products = stats[:, -1, :-1]
        sum_squares = stats[:, -1, -1]
        counts = stats[:, NUM_FACTORS, NUM_FACTORS]
        weights = _batch_solve(
            stats[:, :-1, :-1] + PRIOR_CASES * np.eye(NUM_FACTORS + 1), cross_products
        )
        noise = (sum_squares - (weights * cross_products).sum(axis=1) + PRIOR_CASES) / (
            counts + PRIOR_CASES
        )
        loadings = weights[:, :NUM_FACTORS]
        noise = noise.clip(MIN_NOISE)

        # Parameter expansion: absorb the factor covariance into the loadings, subject to the penalty on the loadings.
        loadings = loadings @ np.linalg.cholesky(
            totals[:NUM_FACTORS, :NUM_FACTORS] / totals[NUM_FACTORS, NUM_FACTORS]
        )
        eigvals, eigvecs = np.linalg.eigh(
            PRIOR_CASES
            * (loadings.T / noise)
            @ loadings
            / totals[NUM_FACTORS, NUM_FACTORS]
        )
        loadings = (
            loadings
            @ (eigvecs * np.sqrt(2 / (1 + np.sqrt(1 + 4 * eigvals.clip(0)))))
            @ eigvecs.T
        )
        return FactorModel(
            self.variables, *map(repeatable, (loadings, weights[:, NUM_FACTORS], noise))
        )

    def penalty(self) -> float:
        """Return the prior's regularisation penalty, which is subtracted from the log-likelihood."""
        sum_squares = (self.loadings**2).sum(axis=1) + self.offsets**2 + 1
        return PRIOR_CASES * (sum_squares / self.noise + np.log(self.noise)).sum() / 2

    def traits(self) -> Column:
        """Return a column with the posterior mean of each sample's latent factors, given its observed scores."""

        def infer_factors(positions: pd.Series, values: pd.Series) -> pd.Series:
            observed = self._present(
                pd.DataFrame({"positions": positions, "values": values})
            )
            return pd.Series(list(self._posterior(*observed)[0]))

        return pandas_udf(infer_factors, "array<double>")("positions", "values")


def fit_factors(samples: DataFrame, variables: Sequence[str]) -> FactorModel:
    """Fit the model to sparse score vectors. Each must be non-empty, with all of its positions in `variables`."""
    model = FactorModel.initial(variables)
    best_objective = -np.inf
    for _ in range(MAX_ITERATIONS):
        stats = sum_over_blocks(
            samples, model.expected_sums, (len(variables) + 1, _NUM_TERMS, _NUM_TERMS)
        )
        n_values = stats[:-1, NUM_FACTORS, NUM_FACTORS].sum()
        objective = stats[-1, -1, -1] - model.penalty()
        if not n_values or objective - best_objective < TOLERANCE * n_values:
            return model
        model = model.refitted(stats)
        best_objective = objective
    raise RuntimeError(f"The factor model did not converge in {MAX_ITERATIONS} passes.")
