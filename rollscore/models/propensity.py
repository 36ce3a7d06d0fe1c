"""A Rasch model: each voter has a propensity and each election a difficulty.

A voter of ability ``t`` votes in an election of difficulty ``d`` with probability
``1 / (1 + exp(d - t))``, and all ``t`` and ``d`` have standard normal priors. Because eligibility
runs from some election to the last, voters with equal ``n_eligible`` and ``n_voted`` have the same
estimate of ``t``. The roll therefore aggregates losslessly to 91 groups for twelve elections.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from rollscore.elections import Calendar
from rollscore.functions.election_sets import VoteBitset
from rollscore.functions.sql_text import array_sql
from rollscore.operators.relational import join_lookup, with_join_hint

_GROUP_COLUMNS = ["n_eligible", "n_voted"]
_MAX_STEPS, _TOLERANCE = 200, 1e-8


@dataclass(frozen=True)
class PropensityModel:
    """A fitted model: a ``propensity`` per group of voters and a ``difficulty`` per election."""

    calendar: Calendar
    propensities: DataFrame
    difficulties: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, calendar: Calendar) -> PropensityModel:
        """Fit the model to a voting history in a single scan."""
        votes_sql = array_sql(
            f"sum({vote})" for vote in map(VoteBitset(calendar).bit, calendar)
        )
        grouped = history.groupBy(*_GROUP_COLUMNS).agg(
            count("*").alias("records"), expr(votes_sql)
        )
        groups = grouped.toDF(*_GROUP_COLUMNS, "records", "votes").toArrow()
        vote_counts = np.array(groups["votes"].to_pylist(), float).reshape(
            -1, len(calendar)
        )
        ability, difficulty = _maximize_posterior(
            groups["n_eligible"].to_numpy(), groups["records"].to_numpy(), vote_counts
        )
        propensities = groups.select(_GROUP_COLUMNS).append_column(
            "propensity", [_logistic(ability)]
        )
        difficulties = pa.table({"election": calendar.names, "difficulty": difficulty})
        dfs = map(history.sparkSession.createDataFrame, (propensities, difficulties))
        return cls(calendar, *dfs)

    def predict(self, history: DataFrame) -> DataFrame:
        """Add ``propensity``, the probability of voting in an election of difficulty 0."""
        lookup = with_join_hint(
            self.propensities, at_most=(len(self.calendar) + 1) ** 2
        )
        return join_lookup(history, lookup, _GROUP_COLUMNS)


def _maximize_posterior(
    n_eligible: np.ndarray, group_sizes: np.ndarray, vote_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the posterior by damped Newton steps; ``vote_counts`` has shape (groups, elections)."""
    num_groups, num_elections = vote_counts.shape
    trials = group_sizes[:, None] * (
        np.arange(num_elections) >= num_elections - n_eligible[:, None]
    )
    ability = np.zeros(num_groups)
    difficulty = np.zeros(num_elections)
    for _ in range(_MAX_STEPS):
        prob = _logistic(ability[:, None] - difficulty)
        residuals = vote_counts - trials * prob
        information = trials * prob * (1 - prob)
        ability_gradient = residuals.sum(axis=1) - group_sizes * ability
        ability_curvature = information.sum(axis=1) + group_sizes
        # The Hessian's ability block is diagonal, so eliminate it, leaving one equation per election.
        coupling = information / ability_curvature[:, None]
        difficulty_step = np.linalg.solve(
            np.diag(information.sum(axis=0) + 1) - information.T @ coupling,
            coupling.T @ ability_gradient - residuals.sum(axis=0) - difficulty,
        )
        ability_step = ability_gradient / ability_curvature + coupling @ difficulty_step
        step_norm = np.abs(np.concatenate([ability_step, difficulty_step])).max()
        ability += ability_step / max(step_norm, 1)
        difficulty += difficulty_step / max(step_norm, 1)
        if step_norm < _TOLERANCE:
            return ability, difficulty
    raise RuntimeError(f"the propensity model did not converge in {_MAX_STEPS} steps")


def _logistic(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-value))
