"""DuckDB reference queries for the jobs in ``estimates`` that have closed-form results."""

from rollscore.plans.shared_sql import SCORED_CTE


def with_priors(value_sql: str) -> str:
    """Return CTEs defining ``priored``: ``scored`` plus ``p``, the prior on ``value_sql``."""
    moments = f"avg({value_sql}) AS m, m * (1 - m) / nullif(var_samp({value_sql}), 0) - 1 AS k"
    return f"""
own AS (SELECT party, {moments} FROM scored WHERE n_eligible >= 6 GROUP BY party),
overall AS (SELECT {moments} FROM scored WHERE n_eligible >= 6),
priored AS (
    SELECT scored.*,
           IF(own.k > 1e-12, struct_pack(m := own.m, k := own.k, origin := 'party'),
              (SELECT struct_pack(m, k, origin := 'overall') FROM overall WHERE k > 1e-12)) AS p
    FROM scored LEFT JOIN own ON own.party IS NOT DISTINCT FROM scored.party)"""


_RATE = "n_voted / n_eligible"
_SCORE = "coalesce(normalized_turnout, 0)"
_SOURCE = "IF(n_eligible < 6, 'imputed', 'observed') AS score_source"

SCORE_AND_IMPUTE_VOTERS = f"""
WITH {SCORED_CTE}, {with_priors(_RATE)}
SELECT record_id, n_eligible, n_voted, normalized_turnout,
       IF(n_eligible < 6, (p.m * p.k + n_voted) / (p.k + n_eligible), {_RATE})
           AS imputed_turnout_rate,
       {_SOURCE}
FROM priored
"""

IMPUTE_NORMALIZED_SCORE = f"""
WITH {SCORED_CTE}, {with_priors(_SCORE)}
SELECT record_id, n_eligible, n_voted, normalized_turnout,
       IF(n_eligible < 6, (p.m * p.k + n_eligible * {_SCORE}) / (p.k + n_eligible), {_SCORE})
           AS imputed_score,
       {_SOURCE}
FROM priored
"""

PARTY_TURNOUT_PRIORS = f"""
WITH {SCORED_CTE}, {with_priors(_RATE)}
SELECT party, count(*) FILTER (n_eligible >= 6) AS established,
       count(*) FILTER (n_eligible < 6) AS recent,
       any_value(p.m * p.k) AS alpha, any_value((1 - p.m) * p.k) AS beta,
       any_value(p.origin) AS prior_source
FROM priored GROUP BY party
"""
