"""Table-count sampling for the Chinese restaurant representation of a Pitman-Yor process.

For a dish with c customers at t tables, the seating arrangements have total weight S(c, t) * a^t. S is the generalised
Stirling number for the discount, and a is the new-table weight: the restaurant's opening weight times the parent's
probability of the dish. Dishes are conditionally independent given those two, so a Gibbs step resamples all customers
of a dish as a block. See Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes", and Buntine and
Hutter, "A Bayesian View of the Poisson-Dirichlet Process".
"""

from dataclasses import dataclass

import numpy as np

from ratemill.llm.shards import run_starts

# Sampling is exact up to this many customers per dish. Above it, a saddle-point approximation matches the mean within
# a few percent and the spread within 25%; at that size, the table count has little effect on the dish's probability.
MAX_PRECOMPUTED_COUNT = 256


@dataclass(frozen=True)
class PitmanYorParams:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength must be positive."
            )

    def opening_weight(self, n_tables: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalised probability of opening a new table in a restaurant with `n_tables` tables."""
        return self.strength + self.discount * n_tables

    def draw_opening_weight(
        self, n_tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample the auxiliary gamma variable that decouples a restaurant's dishes. Its mean is `opening_weight`."""
        return rng.gamma(self.opening_weight(n_tables) / self.discount, self.discount)

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Compute log S(c, t) for c and t from 0 to `max_customers`, using the new-or-existing-table recurrence."""
        log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_s[0, 0] = 0
        for n_customers in range(max_customers):
            log_s[n_customers + 1, 1:] = log_s[n_customers, :-1]
            n_tables = np.arange(1, n_customers + 1)
            existing_table_term = log_s[n_customers, n_tables] + np.log(
                n_customers - self.discount * n_tables
            )
            log_s[n_customers + 1, n_tables] = np.logaddexp(
                log_s[n_customers + 1, n_tables], existing_table_term
            )
        return log_s

    def draw_tables(
        self,
        n_customers: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample each dish's table count from its conditional distribution."""
        new_table_weight = np.maximum(
            np.broadcast_to(new_table_weight, n_customers.shape).astype(float), 1e-100
        )
        n_tables = np.minimum(n_customers, 1)
        log_s = self.log_stirling(
            min(MAX_PRECOMPUTED_COUNT, n_customers.max(initial=0))
        )
        exact_indices = np.flatnonzero(
            (n_customers > 1) & (n_customers <= MAX_PRECOMPUTED_COUNT)
        )
        exact_indices = exact_indices[
            np.argsort(n_customers[exact_indices].astype(np.uint16), kind="stable")
        ]
        for indices in np.split(exact_indices, run_starts(n_customers[exact_indices]))[
            1:
        ]:
            support = np.arange(1, n_customers[indices[0]] + 1)[:, None]
            log_weights = log_s[len(support), support] + support * np.log(
                new_table_weight[indices]
            )
            cum_weights = np.cumsum(
                np.exp(log_weights - log_weights.max(axis=0)), axis=0
            )
            n_tables[indices] += (
                cum_weights < rng.random(len(indices)) * cum_weights[-1]
            ).sum(axis=0)
        use_approx = n_customers > MAX_PRECOMPUTED_COUNT
        n_tables[use_approx] += self._draw_further_tables(
            n_customers[use_approx] - 1, new_table_weight[use_approx], rng
        )
        return n_tables

    def _draw_further_tables(
        self,
        n_remaining: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample extra table counts for `n_remaining` customers after the first, from a moment-matched binomial.

        The generating function is (1 - z)^(d - 1) * exp(s * a * (1 - (1 - z)^d) / d), where z counts customers and s
        tables. Moments are taken at the saddle point: the z (as odds) at which `n_remaining` customers are expected.
        """
        one_minus_d = 1 - self.discount
        low = np.full(len(n_remaining), -60.0)
        high = np.full(len(n_remaining), 60.0)
        for _ in range(40):
            mid = (low + high) / 2
            odds = np.exp(mid)
            extra_table_customers = (
                new_table_weight * odds * (1 + odds) ** -self.discount
            )
            below_target = one_minus_d * odds + extra_table_customers < n_remaining
            low = np.where(below_target, mid, low)
            high = np.where(below_target, high, mid)
        mean = (
            -new_table_weight
            * np.expm1(-self.discount * np.log1p(odds))
            / self.discount
        )
        customer_variance = one_minus_d * odds * (1 + odds) + extra_table_customers * (
            1 + one_minus_d * odds
        )
        n_trials = np.ceil(
            np.minimum(
                customer_variance * (mean / extra_table_customers) ** 2, n_remaining
            )
        )
        return rng.binomial(n_trials.astype(np.int64), np.minimum(mean / n_trials, 1))
