"""DuckDB reference queries for the jobs in ``targeting``."""

from rollscore.plans.shared_sql import (
    LATEST_RECORDS_CTE,
    SCORED_CTE,
    TODAY,
    is_vote,
    scoring,
    parse_us_date_sql,
)
from rollscore.sources.warehouse import ROLL

SCORE_ROLLUP_BY_AREA = f"""
WITH {SCORED_CTE}
SELECT CASE grouping(state, county_id, precinct)
           WHEN 0 THEN 'precinct' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'all' END AS level,
       state, county_id, precinct, count(*) AS records,
       count(normalized_turnout) AS scored, avg(normalized_turnout) AS mean_score
FROM (SELECT * FROM scored LEFT JOIN counties USING (county_id))
GROUP BY ROLLUP (state, county_id, precinct) HAVING count(*) > 0
"""

_LATEST_GENERAL = ROLL.calendar[-1]
_DECILE = """IF(normalized_turnout IS NULL, NULL,
    10 * (2 * rank() OVER (ORDER BY normalized_turnout NULLS LAST) - 2
          + count(*) OVER (PARTITION BY normalized_turnout))
    // (2 * count(normalized_turnout) OVER ())) AS tenth"""

FORECAST_PRECINCT_TURNOUT = f"""
WITH {LATEST_RECORDS_CTE},
voters AS (FROM newest_records UNION ALL FROM voter_file WHERE voter_id IS NULL),
voters_then AS (FROM voters WHERE {parse_us_date_sql("reg_date")} <= DATE '{_LATEST_GENERAL.held_on}'),
voters_now AS (FROM voters WHERE {parse_us_date_sql("reg_date")} <= {TODAY}),
{scoring("earlier", "voters_then", calendar=ROLL.calendar.before(_LATEST_GENERAL.held_on))},
{scoring("later", "voters_now")},
outcomes AS (SELECT {_DECILE}, {is_vote(_LATEST_GENERAL.name)}::INT AS voted FROM earlier),
rates AS (SELECT tenth, avg(voted) AS rate FROM outcomes GROUP BY tenth),
chances AS (
    SELECT county_id, precinct, coalesce(rate, (SELECT avg(voted) FROM outcomes)) AS chance
    FROM (SELECT *, {_DECILE} FROM later) ranked
    LEFT JOIN rates ON rates.tenth IS NOT DISTINCT FROM ranked.tenth)
SELECT county_id, precinct, count(*) AS registered, sum(chance) AS expected_votes,
       sqrt(sum(chance * (1 - chance))) AS standard_deviation
FROM chances GROUP BY ALL
"""

TOP_VOTERS_PER_PRECINCT = f"""
WITH {SCORED_CTE}
SELECT county_id, precinct,
       (row_number() OVER (
           PARTITION BY county_id, precinct
           ORDER BY normalized_turnout DESC, weighted_turnout DESC, record_id))::INT AS position,
       record_id, voter_id, weighted_turnout, normalized_turnout
FROM scored
WHERE county_id IS NOT NULL AND precinct IS NOT NULL AND normalized_turnout IS NOT NULL
QUALIFY position <= 25
"""

SCORE_PERCENTILES = f"""
WITH {SCORED_CTE}
SELECT record_id, county_id, normalized_turnout,
       cume_dist() OVER (ORDER BY normalized_turnout) AS overall_percentile,
       cume_dist() OVER (PARTITION BY county_id ORDER BY normalized_turnout) AS county_percentile
FROM scored WHERE normalized_turnout IS NOT NULL
"""

APPROX_SCORE_QUANTILES = f"""
WITH {SCORED_CTE},
parties AS (
    SELECT party, list(normalized_turnout ORDER BY normalized_turnout) AS scores
    FROM scored WHERE normalized_turnout IS NOT NULL GROUP BY party)
SELECT party, pct, len(scores) AS scored, scores[(pct * len(scores) + 99) // 100] AS cut_score
FROM (SELECT *, unnest([10, 25, 50, 75, 90]) AS pct FROM parties)
"""

HOUSEHOLD_SCORES = f"""
WITH {SCORED_CTE}
SELECT county_id, precinct, regexp_replace(trim(lower(address), ' '), ' +', ' ', 'g') AS household,
       count(*) AS records, avg(normalized_turnout) AS mean_score,
       max(normalized_turnout) AS max_score,
       first(record_id ORDER BY normalized_turnout DESC, record_id)
           FILTER (normalized_turnout IS NOT NULL) AS best_record_id
FROM scored WHERE household NOT IN ('', 'null') GROUP BY ALL
"""

BALLOT_CHASE_LIST = f"""
WITH {SCORED_CTE},
ballots AS (
    SELECT voter_id, ballot_id, vote_code FROM ballot_records
    WHERE election = 'mun_20250513' AND received_at < TIMESTAMPTZ '2025-05-13 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY received_at DESC, ballot_id DESC) = 1)
SELECT record_id, voter_id, county_id, normalized_turnout,
       IF(ballot_id IS NULL, 'none', 'not_counted') AS ballot_status
FROM scored LEFT JOIN ballots USING (voter_id)
WHERE normalized_turnout >= 0.2 AND normalized_turnout < 0.8 AND NOT {is_vote("vote_code")}
"""
