"""Maximum likelihood priors on the voting rate.

The method of moments treats all variance in observed rates as real, although much of it is
sampling noise from short histories. The beta-binomial likelihood separates the two.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rollscore.runtime import register_pickle_by_value

# Search bounds for alpha and beta.
LEAST_PARAMETER, GREATEST_PARAMETER = 0.01, 1000.0

_GRID_POINTS, _ZOOMS, _HALVINGS = 200, 4, 50

register_pickle_by_value(__name__)


def fit_priors(counts: DataFrame) -> DataFrame:
    """Fit a prior for each ``party`` from its ``records`` counts by ``n_eligible`` and ``n_voted``.

    Regardless of its size, a party has at most one row per pair of counts that the calendar allows.
    """
    schema = "party string, established bigint, alpha double, beta double, log_likelihood double"
    return counts.groupBy("party").applyInPandas(_fit_party, schema)


def _fit_party(cells: pd.DataFrame) -> pd.DataFrame:
    total_records = cells["records"].sum()
    weights = cells["records"].to_numpy() / total_records
    fit = _maximize_likelihood(
        cells["n_eligible"].to_numpy(), cells["n_voted"].to_numpy(), weights
    )
    return pd.DataFrame([(cells["party"].iloc[0], total_records, *fit)])


def _maximize_likelihood(
    n: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Return the maximum likelihood alpha and beta, and their mean log-likelihood.

    For a fixed prior strength (alpha + beta) the log-likelihood is concave in alpha, so bisection
    finds its maximum. The strength is found by a grid search, refined around its best point.
    """
    k = np.arange(n.max())
    successes, failures, trials = (
        weights @ (count[:, None] > k) for count in (y, n - y, n)
    )
    min_strength = 2 * LEAST_PARAMETER
    max_strength = 2 * GREATEST_PARAMETER
    for _ in range(_ZOOMS):
        strength = np.geomspace(min_strength, max_strength, _GRID_POINTS)[:, None]
        low = np.maximum(LEAST_PARAMETER, strength - GREATEST_PARAMETER)
        high = np.minimum(GREATEST_PARAMETER, strength - LEAST_PARAMETER)
        for _ in range(_HALVINGS):
            mid = (low + high) / 2
            gradient_terms = successes / (mid + k) - failures / (strength - mid + k)
            is_increasing = gradient_terms.sum(axis=1, keepdims=True) > 0
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        alpha, beta = np.clip(
            [low, strength - low], LEAST_PARAMETER, GREATEST_PARAMETER
        )
        log_likelihood = (
            np.log(alpha + k) @ successes
            + np.log(beta + k) @ failures
            - np.log(alpha + beta + k) @ trials
        )
        best_idx = log_likelihood.argmax()
        min_strength, max_strength = strength.take(
            [best_idx - 1, best_idx + 1], mode="clip"
        )
    return alpha[best_idx, 0], beta[best_idx, 0], log_likelihood[best_idx]
