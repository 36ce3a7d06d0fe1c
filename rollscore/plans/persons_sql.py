"""DuckDB SQL equivalents of the jobs in ``persons``."""

from rollscore.plans.shared_sql import is_vote, scoring, parse_us_date_sql
from rollscore.sources.warehouse import ROLL

_MERGED_VOTE_CODES = ", ".join(
    f"coalesce(max({name}) FILTER ({is_vote(name)}), max(nullif({name}, 'null'))) AS {name}"
    for name in ROLL.calendar.names
)

RESOLVE_LINKED_VOTER_IDS = """
WITH RECURSIVE
edges AS (
    SELECT old_voter_id AS a, new_voter_id AS b FROM voter_id_links
    UNION SELECT new_voter_id, old_voter_id FROM voter_id_links),
reach AS (
    SELECT a AS voter_id, a AS other FROM edges WHERE a IS NOT NULL
    UNION SELECT voter_id, b FROM reach JOIN edges ON a = other WHERE b IS NOT NULL)
SELECT voter_id, min(other) AS person_id, count(*) AS id_count FROM reach GROUP BY voter_id
"""

SCORE_LINKED_PERSONS = f"""
WITH linked AS ({RESOLVE_LINKED_VOTER_IDS}),
persons AS (
    SELECT coalesce(linked.person_id, voter_id) AS person, count(*) AS records,
           min({parse_us_date_sql("reg_date")}) AS earliest, {_MERGED_VOTE_CODES}
    FROM voter_file LEFT JOIN linked USING (voter_id) WHERE voter_id IS NOT NULL GROUP BY person),
{scoring(source="persons", key="person", registered_on="earliest")}
SELECT person AS person_id, records, effective_reg_date, weighted_turnout, normalized_turnout
FROM scored
"""

# DuckDB's levenshtein counts bytes, so check edit distance <= 1 on characters explicitly: at some
# position the prefixes match, as do the suffixes after skipping a character in one or both names.
MATCH_DUPLICATE_PERSONS = f"""
WITH people AS (
    SELECT record_id, voter_id, county_id, {parse_us_date_sql("dob")} AS born_on,
           trim(lower(first_name), ' ') AS given, trim(lower(last_name), ' ') AS surname
    FROM voter_file WHERE given <> '' AND surname <> '' AND born_on <> DATE '1900-01-01')
SELECT a.record_id AS record_id_a, b.record_id AS record_id_b,
       (a.surname <> b.surname)::INT AS name_edits,
       coalesce(a.county_id = b.county_id, false) AS same_county
FROM people a JOIN people b USING (born_on, given)
WHERE a.record_id < b.record_id AND a.voter_id <> b.voter_id
  AND list_bool_or([
      left(a.surname, i) = left(b.surname, i)
      AND (substr(a.surname, i + 2) IN (substr(b.surname, i + 1), substr(b.surname, i + 2))
           OR substr(a.surname, i + 1) = substr(b.surname, i + 2))
      FOR i IN range(length(a.surname) + 1)])
"""
