"""Vectorized Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish. In a
restaurant with discount d and strength s, the dishes are coupled by their total of T tables. Given
the auxiliary variable z ~ Gamma(s / d + T) they are conditionally independent, and c customers of
a dish with parent probability p occupy t tables with probability proportional to

    S(c, t) * (d * z * p) ** t

where S are the generalized Stirling numbers (Teh, "A Bayesian Interpretation of Interpolated
Kneser-Ney", 2006). All dishes can therefore be resampled in parallel, across any number of tasks.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

# Stirling numbers are precomputed up to this many customers. Larger counts use a saddle-point
# approximation, which gives the mean and variance of the table count to within a few percent.
MAX_TABULATED_CUSTOMERS = 256

# Floor for log weights: smaller weights cannot affect a sample, and their underflow is slow.
_NEGLIGIBLE_LOG = -100.0


@dataclass(frozen=True)
class PitmanYorPrior:
    """The ``discount`` and ``strength`` shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def usual_tables(self, customers: np.ndarray) -> np.ndarray:
        """Estimate table counts from their approximate power law, to initialize the sampler."""
        return np.rint(customers**self.discount).astype(np.int64)

    def new_table_weight(self, table_counts: np.ndarray | int) -> np.ndarray:
        """Return the pseudo-count that a restaurant assigns to its parent distribution."""
        return self.strength + self.discount * table_counts

    def draw_vigour(
        self, table_counts: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the scaled auxiliary variable ``d * z``, given each restaurant's table count."""
        return self.discount * rng.gamma(self.strength / self.discount + table_counts)

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count, given its ``customers`` and its rate ``d * z * p``."""
        rates = np.maximum(rates, 1e-300)
        table_counts = np.minimum(customers, 1)
        sizes = np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1).astype(np.int16)
        indices_by_size = np.split(
            np.argsort(sizes, kind="stable"), np.cumsum(np.bincount(sizes))
        )
        for size, indices in enumerate(indices_by_size):
            if size < 2 or not len(indices):
                continue
            if size > MAX_TABULATED_CUSTOMERS:
                table_counts[indices] = self._draw_many(
                    customers[indices], rates[indices], rng
                )
            else:
                table_counts[indices] = self._draw_few(size, rates[indices], rng)
        return table_counts

    def _draw_few(
        self, num_customers: int, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        support = np.arange(1, num_customers + 1)[:, None]
        log_weights = _log_stirling(self.discount)[
            num_customers, support
        ] + support * np.log(rates)
        cumulative = np.exp(
            np.maximum(log_weights - log_weights.max(axis=0), _NEGLIGIBLE_LOG)
        ).cumsum(axis=0)
        return (cumulative < rng.random(len(rates)) * cumulative[-1]).sum(axis=0) + 1

    def _draw_many(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts as one plus a binomial matched to the saddle-point moments.

        Seating arrangements have the generating function exp(rate / d * (1 - (1 - q) ** d)).
        Bisection finds the odds of the q at which the expected customer count is the given one.
        """
        d = self.discount
        low = np.full(len(rates), -60.0)
        high = np.full(len(rates), 60.0)
        for _ in range(50):
            mid = (low + high) / 2
            odds = np.exp(mid)
            other_table_customers = rates * odds * (1 + odds) ** -d
            below_target = (1 - d) * odds + other_table_customers < customers - 1
            low = np.where(below_target, mid, low)
            high = np.where(below_target, high, mid)
        mean = -rates / d * np.expm1(-d * np.log1p(odds))
        customer_variance = (1 - d) * odds * (1 + odds) + other_table_customers * (
            1 + (1 - d) * odds
        )
        success_prob = np.maximum(
            other_table_customers**2 / customer_variance / mean, 1e-3
        )
        trials = np.maximum(np.rint(mean / success_prob), 1).astype(np.int64)
        return np.minimum(
            1 + rng.binomial(trials, np.minimum(mean / trials, 1.0)), customers
        )


@cache
def _log_stirling(
    discount: float, customers: int = MAX_TABULATED_CUSTOMERS
) -> np.ndarray:
    """Tabulate log S(c, t): each new customer opens a table or joins one with weight c - d * t."""
    log_s = np.full((customers + 1, customers + 1), -np.inf)
    log_s[1, 1] = 0.0
    for c in range(1, customers):
        t = np.arange(1, c + 1)
        log_s[c + 1, t + 1] = log_s[c, t]
        log_s[c + 1, t] = np.logaddexp(
            log_s[c + 1, t], log_s[c, t] + np.log(c - discount * t)
        )
    return log_s
