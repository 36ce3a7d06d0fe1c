"""DuckDB reference queries for the jobs in ``scores``."""

from datetime import date

from rollscore.plans.shared_sql import BIRTH_YEAR, SCORED_CTE, SCORED_COLUMNS, scoring
from rollscore.sources.warehouse import ROLL

_FORMATTED_REG_DATE = "strftime(effective_reg_date, '%m/%d/%Y') AS effective_reg_date"
_VOTERS_WITH_BIRTH_YEAR = f"(SELECT *, {BIRTH_YEAR} AS year_of_birth FROM voter_file)"
_INTERMEDIATE_COLUMNS = ", ".join(
    f"max({expr}) FILTER (election = '{name}') AS {name}_{suffix}"
    for suffix, expr in (("cleaned", "cleaned"), ("weighted", "cleaned * weight"))
    for name in ROLL.calendar.names
)
_CUTOFFS = (
    date(2018, 10, 16),
    date(2020, 10, 20),
    date(2022, 10, 18),
    date(2024, 10, 22),
)

SCORE_VOTER_FILE = f"""
WITH {scoring(source=_VOTERS_WITH_BIRTH_YEAR)},
steps AS (SELECT id, {_INTERMEDIATE_COLUMNS} FROM scored_votes JOIN scored_weights USING (election) GROUP BY id)
SELECT record_id, {SCORED_COLUMNS}, year_of_birth, {_FORMATTED_REG_DATE}, steps.* EXCLUDE (id),
       weighted_turnout, normalized_turnout
FROM scored JOIN steps USING (id)
"""

PREPARE_VOTER_FILE = f"""
SELECT record_id, {SCORED_COLUMNS}, year_of_birth,
       CASE WHEN record_id > min(record_id) OVER (PARTITION BY {SCORED_COLUMNS}) THEN 'duplicate'
            WHEN year_of_birth IS NULL THEN 'bad_dob' END AS problem
FROM {_VOTERS_WITH_BIRTH_YEAR} WHERE party IN ('AMBER', 'COBALT')
"""

SCORE_SELECTED_PARTIES = f"""
WITH kept AS (SELECT * FROM ({PREPARE_VOTER_FILE}) WHERE problem IS NULL), {scoring(source="kept")}
SELECT record_id, voter_id, party, year_of_birth, {_FORMATTED_REG_DATE},
       weighted_turnout, normalized_turnout
FROM scored
"""

WEIGHTED_VOTES_LONG = f"""
WITH {SCORED_CTE}
SELECT record_id, election, cell AS vote, cleaned, cleaned * weight AS weighted
FROM scored_votes JOIN scored_weights USING (election) WHERE cleaned IS NOT NULL
"""

SCORE_BY_BIRTH_YEAR = f"""
WITH {scoring(source=_VOTERS_WITH_BIRTH_YEAR, cohort="year_of_birth")}
SELECT record_id, year_of_birth, weighted_turnout, normalized_turnout FROM scored
"""

SCORE_BY_REGISTRATION_DATE = f"""
WITH {scoring(cohort="registered_on")}
SELECT record_id, registered_on, count(*) OVER (PARTITION BY registered_on) AS cohort_size,
       weighted_turnout, normalized_turnout
FROM scored
"""

SCORE_WITHIN_COUNTIES = f"""
WITH {scoring(pool="coalesce(county_id::VARCHAR, 'none')")}
SELECT record_id, county_id, effective_reg_date, weighted_turnout, normalized_turnout FROM scored
"""

SCORE_BY_ELECTION_KIND = f"""
WITH {scoring("generals", calendar=ROLL.calendar.of_kind("gen_"))},
{scoring("primaries", calendar=ROLL.calendar.of_kind("pri_"))}
SELECT record_id, generals.normalized_turnout AS general_score,
       primaries.normalized_turnout AS primary_score
FROM generals JOIN primaries USING (record_id)
"""

SCORE_AS_OF_EACH_GENERAL = " UNION ALL ".join(f"""(
WITH {scoring(calendar=ROLL.calendar.before(cutoff))}
SELECT record_id, DATE '{cutoff}' AS cutoff, n_eligible, weighted_turnout, normalized_turnout
FROM scored)""" for cutoff in _CUTOFFS)

PUBLISH_STATE_SCORES = f"""
WITH located AS (SELECT * FROM voter_file LEFT JOIN counties USING (county_id)),
{scoring(source="located", pool="coalesce(state, 'unknown')")}
SELECT record_id, pool AS state, effective_reg_date, weighted_turnout, normalized_turnout
FROM scored
"""
