"""DuckDB SQL fragments shared by the ``*_sql`` modules.

This reference implementation favors simplicity, using one row per voter and election and window
functions. It shares no logic with the Spark jobs that are validated against it.
"""

from rollscore.elections import Calendar
from rollscore.sources.warehouse import ROLL

ELECTION_COLUMNS = ", ".join(ROLL.calendar.names)
SCORED_COLUMNS = f"dob, voter_id, party, reg_date, {ELECTION_COLUMNS}"
TODAY = "DATE '2025-07-01'"
BAND = (
    "IF(normalized_turnout IS NULL, -1, least(floor(10 * normalized_turnout), 9))::INT"
)


def is_vote(column: str) -> str:
    """Return a SQL predicate that checks whether ``column`` records a vote; it is never null."""
    return f"coalesce({column} IN ('Y', 'A', 'E'), false)"


def parse_date_sql(column: str, pattern: str, date_format: str) -> str:
    """Return SQL that parses a date only if it fully matches ``pattern`` and its year is not 0."""
    is_valid = (
        f"regexp_full_match({column}, '{pattern}') AND NOT contains({column}, '0000')"
    )
    return (
        f"CASE WHEN {is_valid} THEN try_strptime({column}, '{date_format}')::DATE END"
    )


def parse_us_date_sql(column: str) -> str:
    """Return SQL that parses a date in M/D/YYYY format."""
    return parse_date_sql(column, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")


def parse_iso_date_sql(column: str) -> str:
    """Return SQL that parses a date in YYYY-M-D format."""
    return parse_date_sql(column, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d")


BIRTH_YEAR = f"IF(coalesce(dob, 'null') = 'null', 2007, year({parse_us_date_sql('dob')}))::VARCHAR"


def build_scoring_ctes(name: str, cohort: str = "effective_reg_date") -> str:
    """Build the CTEs ``<name>_votes``, ``<name>_weights`` and ``<name>`` (the scored rows).

    They read from ``<name>_rows`` (id, pool, registered_on and any passthrough columns) and
    ``<name>_cells`` (id, election, held_on, cell, is_vote). Each pool is scored independently.
    """
    return f"""
{name}_dated AS (
    SELECT r.*, coalesce(
        (SELECT min(held_on) FROM {name}_cells c WHERE c.id = r.id AND cell <> 'null'), {TODAY}
    ) AS effective_reg_date
    FROM {name}_rows r),
{name}_votes AS (
    SELECT *, CASE WHEN registered_on IS NOT NULL
                    AND least(registered_on, effective_reg_date) <= held_on
                   THEN is_vote::INT END AS cleaned
    FROM {name}_dated JOIN {name}_cells USING (id)),
{name}_weights AS (
    SELECT pool, election, 1 - sum(cleaned) / count(cleaned) AS weight
    FROM {name}_votes GROUP BY ALL),
{name}_sums AS (
    SELECT id, count(cleaned)::INT AS n_eligible, coalesce(sum(cleaned), 0)::INT AS n_voted,
           coalesce(sum(cleaned * weight ORDER BY held_on, election), 0)::FLOAT AS weighted_turnout
    FROM {name}_rows
    LEFT JOIN {name}_votes USING (id, pool) LEFT JOIN {name}_weights USING (pool, election)
    GROUP BY id),
{name} AS (
    SELECT *, weighted_turnout::DOUBLE / nullif(
        max(weighted_turnout) OVER (PARTITION BY pool, {cohort}), 0)::DOUBLE AS normalized_turnout
    FROM {name}_dated JOIN {name}_sums USING (id))"""


def scoring(
    name: str = "scored",
    source: str = "voter_file",
    key: str = "record_id",
    calendar: Calendar = ROLL.calendar,
    pool: str = "0",
    cohort: str = "effective_reg_date",
    registered_on: str = parse_us_date_sql("reg_date"),
) -> str:
    """Like ``build_scoring_ctes``, but for a wide ``source`` table with a unique ``key``."""
    unpivot_sql = " UNION ALL ".join(
        f"SELECT id, '{e.name}' AS election, DATE '{e.held_on}' AS held_on, {e.name} AS cell "
        f"FROM {name}_rows"
        for e in calendar
    )
    return f"""
{name}_rows AS (
    SELECT *, {key} AS id, {pool} AS pool, {registered_on} AS registered_on FROM {source}),
{name}_cells AS (SELECT *, {is_vote("cell")} AS is_vote FROM ({unpivot_sql})),
{build_scoring_ctes(name, cohort)}"""


SCORED_CTE = scoring()

LATEST_BALLOTS_CTE = """
last_ballots AS (
    SELECT * FROM ballot_records WHERE voter_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY voter_id, election ORDER BY received_at DESC, ballot_id DESC) = 1)"""

LATEST_UPDATES_CTE = """
last_updates AS (
    SELECT * FROM roll_updates
    QUALIFY row_number() OVER (
        PARTITION BY voter_id ORDER BY changed_at DESC, update_id DESC) = 1)"""

LATEST_RECORDS_CTE = """
newest_records AS (
    SELECT * FROM voter_file WHERE voter_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY voter_id))"""
