"""Column expressions for voter attributes derived from a single row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnull,
    least,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
    year,
)

from rollscore.elections import Calendar, ElectionSqlBuilder
from rollscore.functions.cells import is_missing, is_recorded
from rollscore.functions.sql_text import date_literal, first_match, text_literal
from rollscore.spec import ScoringSpec

# Voters with a missing birth date are assumed to have just reached this age.
VOTING_AGE = 18
# Number of equal-width score bands. Null scores are assigned to band -1.
SCORE_BANDS = 10


def year_of_birth(spec: ScoringSpec) -> Column:
    """Return the birth year as a string: imputed via ``VOTING_AGE`` if missing, null if invalid."""
    birth_date = spec.dob_format.parse(spec.dob_column)
    return year_of_birth_from_parsed(spec.dob_column, birth_date, spec.today)


def year_of_birth_from_parsed(
    raw_column: str, birth_date: Column, today: date
) -> Column:
    """Like ``year_of_birth``, but for an already parsed birth date."""
    imputed_year = when(expr(is_missing(raw_column)), today.year - VOTING_AGE)
    return imputed_year.otherwise(year(birth_date)).cast("string")


def has_invalid_dob(spec: ScoringSpec) -> Column:
    """Test whether the birth date is present but cannot be parsed."""
    return (
        expr(is_recorded(spec.dob_column))
        & spec.dob_format.parse(spec.dob_column).isNull()
    )


def registration_date(spec: ScoringSpec) -> Column:
    """Return the registration date, or null if it cannot be parsed.

    A missing date defaults to today's ISO date string, parsed with the file's format. In an ISO
    file such a voter can still become eligible through their vote history; in other formats they
    cannot. Registration times after midnight round up to the next day.
    """
    parsed = spec.reg_date_format.first_whole_day(spec.reg_date_column)
    default_date = spec.reg_date_format.read(spec.today.isoformat())
    if default_date is None:
        return parsed
    return when(expr(is_missing(spec.reg_date_column)), default_date).otherwise(parsed)


def effective_date(spec: ScoringSpec, has_record: ElectionSqlBuilder) -> Column:
    """Return the date of the first election where ``has_record`` is true, defaulting to today.

    The result is truncated to the precision of the registration dates it is compared with.
    """
    truncate = spec.reg_date_format.coarsen
    branches = (
        (has_record(e), date_literal(truncate(e.held_on))) for e in spec.calendar
    )
    return expr(first_match(branches, date_literal(truncate(spec.today))))


def format_effective_date(spec: ScoringSpec) -> Column:
    """Format the ``effective_reg_date`` column using the file's registration date format."""
    date_format = spec.reg_date_format
    formatted = {
        date_format.coarsen(e.held_on): date_format.write(e.held_on)
        for e in spec.calendar
    }
    branches = (
        (f"effective_reg_date <=> {date_literal(day)}", text_literal(text))
        for day, text in formatted.items()
    )
    return expr(first_match(branches, text_literal(date_format.write(spec.today))))


def count_elections_since(column: str, calendar: Calendar) -> Column:
    """Count the elections held on or after the date in ``column``, returning 0 for a null date."""
    branches = (
        (f"{column} <= {date_literal(day)}", str(len(calendar) - index))
        for index, day in enumerate(calendar.dates)
    )
    return expr(first_match(branches, "0"))


def score_band(score: str = "normalized_turnout") -> Column:
    """Bucket a score into a band from 0 to 9, or -1 if the score is null."""
    band = least(floor(col(score) * SCORE_BANDS), lit(SCORE_BANDS - 1))
    return when(isnull(score), -1).otherwise(band).cast("int")


def normalize_name(column: str) -> Column:
    """Trim and lowercase a name, preserving accents."""
    return lower(trim(column))


def normalize_address(column: str) -> Column:
    """Trim and lowercase an address, and collapse repeated spaces."""
    return regexp_replace(normalize_name(column), " {2,}", " ")
