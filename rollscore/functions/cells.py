"""Null-safe SQL predicates for voter file string columns. They never evaluate to null."""

from __future__ import annotations

from collections.abc import Collection

from rollscore.functions.sql_text import quote, text_literal

# Sentinel that exports use for a missing value. The strings "NULL" and "" are real values.
MISSING_TEXT = "null"


def is_one_of(column: str, values: Collection[str | None]) -> str:
    """Test whether a cell exactly matches one of ``values``; a ``None`` entry matches null."""
    cell = f"CAST({quote(column)} AS STRING)"
    literals = ", ".join(text_literal(value) for value in values if value is not None)
    in_predicate = f"{cell} IN ({literals})" if literals else "false"
    if None in values:
        return f"({cell} IS NULL OR {in_predicate})"
    return f"({cell} IS NOT NULL AND {in_predicate})"


def is_missing(column: str) -> str:
    """Test whether a cell is null or the ``MISSING_TEXT`` sentinel."""
    return is_one_of(column, (None, MISSING_TEXT))


def is_recorded(column: str) -> str:
    """Test whether a cell has a non-missing value, even one that does not count as a vote."""
    return f"(NOT {is_missing(column)})"
