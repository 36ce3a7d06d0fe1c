"""DuckDB SQL equivalents of the jobs in ``feeds``."""

from rollscore.plans.estimates_sql import with_priors
from rollscore.plans.persons_sql import RESOLVE_LINKED_VOTER_IDS
from rollscore.plans.shared_sql import (
    ELECTION_COLUMNS,
    LATEST_BALLOTS_CTE,
    LATEST_UPDATES_CTE,
    LATEST_RECORDS_CTE,
    SCORED_CTE,
    is_vote,
    scoring,
    build_scoring_ctes,
    parse_us_date_sql,
)
from rollscore.sources.warehouse import BALLOT_ELECTIONS

_ROLL_COLUMNS = f"voter_id, county_id, party, dob, reg_date, {ELECTION_COLUMNS}"
_PIVOTED_VOTE_CODES = ", ".join(
    f"max(vote_code) FILTER (election = '{e}') AS {e}" for e in BALLOT_ELECTIONS
)

MERGE_ROLL_UPDATES = f"""
WITH {LATEST_RECORDS_CTE}, {LATEST_UPDATES_CTE}
SELECT {_ROLL_COLUMNS}, update_id FROM last_updates WHERE change_type <> 'remove'
UNION ALL
SELECT {_ROLL_COLUMNS}, NULL FROM newest_records ANTI JOIN last_updates USING (voter_id)
"""

RESCORE_UPDATED_ROLL = f"""
WITH {LATEST_RECORDS_CTE}, merged AS ({MERGE_ROLL_UPDATES}),
{scoring("earlier", "newest_records", key="voter_id")}, {scoring("later", "merged", key="voter_id")}
SELECT voter_id,
       CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
            ELSE 'kept' END AS status,
       earlier.normalized_turnout AS old_score, later.normalized_turnout AS new_score
FROM earlier FULL JOIN later USING (voter_id)
"""

WIDEN_BALLOT_HISTORY = f"""
WITH {LATEST_BALLOTS_CTE}
SELECT voter_id, {_PIVOTED_VOTE_CODES} FROM last_ballots WHERE election IN {BALLOT_ELECTIONS} GROUP BY voter_id
"""

RESCORE_AFTER_NEW_ELECTIONS = f"""
WITH {SCORED_CTE}, {LATEST_BALLOTS_CTE},
longer_rows AS (SELECT * FROM scored_rows),
longer_cells AS (
    SELECT * FROM scored_cells
    UNION ALL
    SELECT id, election, election_date, vote_code, {is_vote("vote_code")}
    FROM scored_rows JOIN elections ON election_date > DATE '2024-10-22'
    LEFT JOIN last_ballots USING (voter_id, election)),
{build_scoring_ctes("longer")}
SELECT record_id, longer.effective_reg_date, longer.weighted_turnout, longer.normalized_turnout,
       scored.normalized_turnout AS previous_score
FROM longer JOIN scored USING (record_id)
"""

REFRESH_CURRENT_SCORES = f"""
WITH {LATEST_BALLOTS_CTE},
owned AS (
    SELECT merged.*, coalesce(person_id, voter_id) AS id, {parse_us_date_sql("reg_date")} AS since
    FROM ({MERGE_ROLL_UPDATES}) merged LEFT JOIN ({RESOLVE_LINKED_VOTER_IDS}) USING (voter_id)),
scored_rows AS (
    SELECT id, 0 AS pool, voter_id, county_id, party, count(*) OVER person AS registrations,
           min(since) OVER person AS registered_on
    FROM owned WINDOW person AS (PARTITION BY id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY since DESC NULLS LAST, voter_id DESC) = 1),
owned_cells AS (
    SELECT id, election, strptime(election[5:], '%Y%m%d')::DATE AS held_on, cell
    FROM owned UNPIVOT INCLUDE NULLS (cell FOR election IN ({ELECTION_COLUMNS}))
    UNION ALL
    SELECT id, election, election_date, vote_code
    FROM owned JOIN elections ON election_date > DATE '2024-10-22'
    LEFT JOIN last_ballots USING (voter_id, election)),
scored_cells AS (
    SELECT id, election, held_on, max(nullif(cell, 'null')) AS cell,
           bool_or({is_vote("cell")}) AS is_vote
    FROM owned_cells GROUP BY id, election, held_on),
{build_scoring_ctes("scored")}, {with_priors("n_voted / n_eligible")}
SELECT id AS person_id, voter_id, county_id, party, registrations, n_eligible, n_voted,
       normalized_turnout,
       IF(n_eligible < 6, (p.m * p.k + n_voted) / (p.k + n_eligible), n_voted / n_eligible)
           AS imputed_turnout_rate,
       IF(n_eligible < 6, 'imputed', 'observed') AS score_source
FROM priored
"""

REBUILD_ELECTION_DAY_ROLLS = f"""
WITH {LATEST_RECORDS_CTE}, {LATEST_BALLOTS_CTE},
days AS (SELECT * FROM elections WHERE election_date > DATE '2024-12-31'),
updated AS (
    SELECT election, voter_id, county_id, party, change_type
    FROM roll_updates JOIN days ON changed_at::DATE <= election_date
    QUALIFY row_number() OVER (
        PARTITION BY election, voter_id ORDER BY changed_at DESC, update_id DESC) = 1),
registered AS (
    SELECT election, voter_id, county_id, party FROM updated WHERE change_type <> 'remove'
    UNION ALL
    SELECT election, voter_id, county_id, party
    FROM (FROM newest_records, days) ANTI JOIN updated USING (election, voter_id)),
votes AS (
    SELECT election, voter_id FROM last_ballots JOIN days USING (election)
    WHERE {is_vote("vote_code")})
SELECT election, voter_id, registered.voter_id IS NOT NULL AS on_roll,
       votes.voter_id IS NOT NULL AS voted, county_id, party
FROM registered FULL JOIN votes USING (election, voter_id)
"""

SCORE_LONG_HISTORY = f"""
WITH {LATEST_RECORDS_CTE}, {LATEST_BALLOTS_CTE},
scored_rows AS (
    SELECT voter_id, voter_id AS id, 0 AS pool, {parse_us_date_sql("reg_date")} AS registered_on
    FROM newest_records),
scored_cells AS (
    SELECT id, election, election_date AS held_on, vote_code AS cell,
           {is_vote("vote_code")} AS is_vote
    FROM scored_rows JOIN elections ON election IN (SELECT election FROM ballot_records)
    LEFT JOIN last_ballots USING (voter_id, election)),
{build_scoring_ctes("scored")}
SELECT voter_id, effective_reg_date, n_eligible, n_voted, weighted_turnout, normalized_turnout
FROM scored
"""

RECONCILE_HISTORY_WITH_BALLOTS = f"""
WITH {SCORED_CTE}, {LATEST_BALLOTS_CTE},
in_file AS (
    SELECT voter_id, election, bool_or(is_vote) AS file_vote
    FROM scored_votes WHERE voter_id IS NOT NULL GROUP BY ALL)
SELECT voter_id, election,
       CASE WHEN file_vote THEN 'file_only' WHEN file_vote IS NULL THEN 'not_on_roll'
            ELSE 'feed_only' END AS finding,
       vote_code AS feed_code
FROM in_file FULL JOIN last_ballots USING (voter_id, election)
WHERE election IN ('pri_20240416', 'gen_20241022')
  AND coalesce(file_vote, false) <> {is_vote("vote_code")}
"""
