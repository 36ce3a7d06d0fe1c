"""DuckDB SQL for the expected output of the ``scores`` streams once all input is processed."""

from rollscore.plans.shared_sql import LATEST_UPDATES_CTE, SCORED_CTE, scoring
from rollscore.plans.turnout_sql import COHORT_MAXIMA, ELECTION_RATES_AND_WEIGHTS

STREAM_ELECTION_RATES = f"""
SELECT election, eligible, voted, rate, weight
FROM ({ELECTION_RATES_AND_WEIGHTS}) WHERE eligible > 0
"""

STREAM_COHORT_MAXIMA = f"""
SELECT effective_reg_date, records, max_weighted_turnout FROM ({COHORT_MAXIMA})
"""

STREAM_SCORE_UPDATES = f"""
WITH {SCORED_CTE},
registrations AS (SELECT DISTINCT * FROM roll_updates WHERE change_type <> 'remove'),
{scoring("arrived", "registrations", key="update_id")},
maxima AS (SELECT effective_reg_date, max(weighted_turnout) AS highest FROM scored GROUP BY ALL),
sums AS (
    SELECT update_id, voter_id, effective_reg_date,
           coalesce(sum(cleaned * weight ORDER BY held_on, election), 0)::FLOAT AS weighted_turnout
    FROM arrived_votes LEFT JOIN scored_weights USING (election) GROUP BY ALL)
SELECT sums.*, weighted_turnout::DOUBLE / nullif(highest, 0)::DOUBLE AS normalized_turnout
FROM sums LEFT JOIN maxima USING (effective_reg_date)
"""

STREAM_LATEST_REGISTRATIONS = f"""
WITH {LATEST_UPDATES_CTE}
SELECT voter_id, update_id, changed_at, change_type = 'remove' AS removed,
       county_id, party, reg_date
FROM last_updates
"""
