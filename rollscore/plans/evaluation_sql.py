"""DuckDB reference queries for the jobs in ``evaluation``."""

from rollscore.elections import Calendar
from rollscore.plans.estimates_sql import with_priors
from rollscore.plans.shared_sql import BAND, SCORED_CTE, is_vote, scoring
from rollscore.sources.warehouse import ROLL

_BACKTEST_CTE = f"""{scoring(calendar=Calendar(ROLL.calendar[:-1]))},
tested AS (
    SELECT *, {is_vote("gen_20241022")} AS positive
    FROM scored WHERE registered_on <= DATE '2024-10-22')"""
_SCORE = "coalesce(normalized_turnout, 0)"
_AUC_SQL = """
ranked AS (
    SELECT *, rank() OVER (PARTITION BY predictor ORDER BY x)
              + (count(*) OVER (PARTITION BY predictor, x) - 1) / 2 AS mid_rank
    FROM predictions)
SELECT predictor, count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY predictor"""

ELECTION_SENSITIVITY = f"WITH {SCORED_CTE} " + " UNION ALL ".join(f"""(
WITH {scoring("reduced", calendar=Calendar(set(ROLL.calendar) - {election}))}
SELECT '{election.name}' AS election, count(change) AS compared,
       avg(change) AS mean_change, max(change) AS max_change, count(*) FILTER (lost) AS scores_lost
FROM (SELECT abs(reduced.normalized_turnout - scored.normalized_turnout) AS change,
             reduced.normalized_turnout IS NULL AND scored.normalized_turnout IS NOT NULL AS lost
      FROM scored JOIN reduced USING (id)))""" for election in ROLL.calendar)

BACKTEST_SCORE_BANDS = f"""
WITH {_BACKTEST_CTE}
SELECT {BAND} AS band, count(*) AS records, count(*) FILTER (positive) AS positives,
       avg(normalized_turnout) AS mean_score, positives / records AS actual_rate
FROM tested GROUP BY band
"""

BACKTEST_SCORE_RANKING = f"""
WITH {_BACKTEST_CTE},
predictions AS (
    SELECT 'normalized_turnout' AS predictor, coalesce(normalized_turnout, 0) AS x, positive
    FROM tested
    UNION ALL SELECT 'weighted_turnout', weighted_turnout, positive FROM tested
    UNION ALL SELECT 'n_voted', n_voted, positive FROM tested),
{_AUC_SQL}
"""

BACKTEST_IMPUTATION = f"""
WITH {_BACKTEST_CTE}, {with_priors(_SCORE)},
recent AS (
    SELECT {_SCORE} AS own, (p.m * p.k + n_eligible * own) / (p.k + n_eligible) AS imputed, positive
    FROM tested JOIN (SELECT id, p FROM priored) USING (id) WHERE n_eligible < 6),
predictions AS (
    SELECT 'normalized_turnout' AS predictor, own AS x, positive FROM recent
    UNION ALL SELECT 'imputed_score', coalesce(imputed, 0), positive FROM recent),
{_AUC_SQL}
"""

BACKTEST_HISTORY_LENGTH = f"""
WITH {_BACKTEST_CTE}, {with_priors("n_voted / n_eligible")}
SELECT n_eligible, count(*) AS records,
       avg(pow(n_voted / nullif(n_eligible, 0) - positive::INT, 2)) AS own_error,
       avg(pow(p.m - positive::INT, 2)) AS prior_error,
       avg(pow((p.m * p.k + n_voted) / (p.k + n_eligible) - positive::INT, 2)) AS blended_error
FROM tested JOIN (SELECT id, p FROM priored) USING (id) GROUP BY n_eligible
"""
