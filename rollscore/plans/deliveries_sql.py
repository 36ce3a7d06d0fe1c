"""DuckDB reference queries for the jobs in ``deliveries``."""

from rollscore.plans.shared_sql import (
    parse_iso_date_sql,
    parse_date_sql,
    parse_us_date_sql,
)

# Defines the ``headers`` and ``data_lines`` CTEs for the intake bucket. An odd number of quote
# characters in a line indicates an unclosed quote.
INTAKE_LINES_CTE = """
split_lines AS (
    SELECT file_key, line_no, (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS is_open,
           [nullif(IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
    FROM voter_csv_lines WHERE bucket_name = 'rolls-intake'),
headers AS (SELECT file_key, fields AS names FROM split_lines WHERE line_no = 1),
data_lines AS (
    SELECT *, is_open OR len(fields) <> len(names) AS broken,
           regexp_extract(file_key, '^([^/]*)/[^/]*[.]csv$', 1) AS sender
    FROM split_lines JOIN headers USING (file_key) WHERE line_no > 1)"""


def field(name: str) -> str:
    """Return the SQL that selects a field from a ``data_lines`` row by header name."""
    return f"fields[list_position(names, '{name}')]"


def _case_by_sender(birch: str, cedar: str, default: str) -> str:
    return f"CASE sender WHEN 'birch' THEN {birch} WHEN 'cedar' THEN {cedar} ELSE {default} END"


_SHORT_BIRTH_DATE = parse_date_sql("dob", "[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}", "%d-%b-%y")
_YEAR_ONLY_REG_DATE = parse_date_sql("reg", "[0-9]{4}", "%Y")

STANDARDIZE_DELIVERY_DATES = f"""
WITH {INTAKE_LINES_CTE},
texts AS (
    SELECT sender,
           {_case_by_sender(field("voter.id"), field("id"), field("VoterID"))} AS voter_id,
           {_case_by_sender(field("birth.date"), field("born"), field("BirthDate"))} AS dob,
           {_case_by_sender(field("reg.date"), field("voter since"), field("RegDate"))} AS reg
    FROM data_lines WHERE NOT broken AND sender IN ('alder', 'birch', 'cedar', 'damson'))
SELECT sender, voter_id,
       {_case_by_sender(parse_iso_date_sql("dob"), _SHORT_BIRTH_DATE, parse_us_date_sql("dob"))} AS born_on,
       {_case_by_sender(parse_iso_date_sql("reg"), _YEAR_ONLY_REG_DATE, parse_us_date_sql("reg"))} AS registered_on,
       IF(coalesce(dob, 'null') = 'null', 2007, year(born_on))::VARCHAR AS year_of_birth
FROM texts
"""
