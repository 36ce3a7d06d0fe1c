"""DuckDB SQL equivalents of the jobs in ``quality``."""

from rollscore.plans.shared_sql import (
    BIRTH_YEAR,
    SCORED_CTE,
    SCORED_COLUMNS,
    TODAY,
    is_vote,
    parse_us_date_sql,
)
from rollscore.sources.warehouse import ROLL

_CONFLICTING_COLUMNS = ", ".join(
    f"IF(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in sorted(["party", "dob", "reg_date", *ROLL.calendar.names])
)
_DATE_COUNTS = ", ".join(
    f"""count(*) FILTER (coalesce({name}, 'null') = 'null') AS {name}_missing,
        count(*) FILTER ({name} <> 'null' AND {parse_us_date_sql(name)} IS NULL) AS {name}_invalid,
        count(*) FILTER ({parse_us_date_sql(name)} > {TODAY}) AS {name}_future"""
    for name in ("dob", "reg_date")
)
_VOTE_COUNT = " + ".join(f"{is_vote(name)}::INT" for name in ROLL.calendar.names)

AUDIT_VOTER_FILE = f"""
WITH {SCORED_CTE},
best AS (SELECT election, held_on, max(cleaned) AS vote FROM scored_votes GROUP BY ALL)
SELECT count(*) AS rows_read, count(*) AS rows_kept,
       count(*) - count(DISTINCT [{SCORED_COLUMNS}]) AS surplus_copies,
       count(*) FILTER ({BIRTH_YEAR} IS NULL) AS bad_dobs,
       (SELECT coalesce(string_agg(election, ',' ORDER BY held_on, election), '')
        FROM best WHERE vote IS NULL) AS no_eligible_voter,
       (SELECT coalesce(string_agg(election, ',' ORDER BY held_on, election), '')
        FROM best WHERE vote = 0) AS zero_turnout
FROM voter_file
"""

DUPLICATE_VOTER_ROWS = f"""
SELECT min(record_id) AS first_record_id, max(record_id) AS last_record_id, voter_id, party,
       count(*) AS copies
FROM voter_file GROUP BY {SCORED_COLUMNS} HAVING copies > 1
"""

CONFLICTING_VOTER_IDS = f"""
SELECT voter_id, count(*) AS records, count(DISTINCT [{SCORED_COLUMNS}]) AS versions,
       max(record_id) AS newest_record_id, concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
FROM voter_file WHERE voter_id IS NOT NULL GROUP BY voter_id HAVING versions > 1
"""

PARTY_FILTER_REPORT = f"""
SELECT party, count(*) AS records, count(*) / (SELECT count(*) FROM voter_file) AS share,
       count(*) - count(DISTINCT [{SCORED_COLUMNS}]) AS surplus_copies,
       count(*) FILTER ({BIRTH_YEAR} IS NULL) AS bad_dobs,
       surplus_copies = 0 AND bad_dobs = 0 AS passes
FROM voter_file GROUP BY party
"""

DATE_QUALITY_BY_COUNTY = f"""
SELECT county_id, count(*) AS records, {_DATE_COUNTS},
       sum(IF({parse_us_date_sql("reg_date")} IS NULL, {_VOTE_COUNT}, 0))::BIGINT AS votes_lost
FROM voter_file GROUP BY county_id
"""

VOTE_CODE_PROFILE = f"""
WITH {SCORED_CTE}
SELECT election, cell AS code, count(*) AS records,
       CASE WHEN is_vote THEN 'vote' WHEN cell <> 'null' THEN 'other_record' ELSE 'missing' END
           AS meaning
FROM scored_cells GROUP BY ALL
"""

COUNTY_ZERO_TURNOUT = f"""
WITH {SCORED_CTE},
by_county AS (
    SELECT county_id, election, count(*) AS eligible, sum(cleaned) AS voted,
           count(*) FILTER (cell <> 'null') AS recorded
    FROM scored_votes WHERE cleaned IS NOT NULL GROUP BY ALL)
SELECT county_id, election, eligible, recorded,
       (SELECT sum(voted) / sum(eligible) FROM by_county other
        WHERE other.election = own.election AND other.county_id IS DISTINCT FROM own.county_id)
           AS rate_elsewhere
FROM by_county own WHERE voted = 0
"""

HISTORY_BEFORE_REGISTRATION = f"""
WITH {SCORED_CTE}
SELECT record_id, voter_id, registered_on, effective_reg_date,
       (registered_on - effective_reg_date)::INT AS days_earlier, count(*)::INT AS elections_gained
FROM scored_votes WHERE effective_reg_date <= held_on AND held_on < registered_on GROUP BY ALL
"""

APPROX_PLACEHOLDER_DATES = f"""
WITH dates AS (
    SELECT 'dob' AS field, {parse_us_date_sql("dob")} AS frequent_date FROM voter_file
    UNION ALL SELECT 'reg_date', {parse_us_date_sql("reg_date")} FROM voter_file)
SELECT field, frequent_date, count(*) AS records,
       (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS valid_records
FROM dates WHERE frequent_date IS NOT NULL GROUP BY field, frequent_date
QUALIFY 200 * records >= valid_records
"""
