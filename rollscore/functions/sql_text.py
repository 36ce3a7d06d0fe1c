"""Helpers for quoting and building SQL expressions.

Per-election expressions are built as SQL strings, which take a single JVM call, whereas a
``Column`` tree takes several per node. All identifiers and literals in those strings are escaped
through this module.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

# ``$`` is escaped because Spark substitutes ``${variable}`` before it parses an expression.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(column: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + column.replace("`", "``") + "`"


def quote_all(columns: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(column) for column in columns]


def text_literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.translate(_STRING_ESCAPES) + "'"


def date_literal(day: date | None) -> str:
    """Return a SQL date literal, or a typed null for ``None``."""
    return "CAST(NULL AS DATE)" if day is None else f"DATE '{day.isoformat()}'"


def first_match(branches: Iterable[tuple[str, str]], otherwise: str) -> str:
    """Build a SQL CASE expression from ``(condition, value)`` branches, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def total(terms: Iterable[str]) -> str:
    """Build a SQL expression that sums ``terms`` from left to right, or 0 if there are none."""
    return "(" + (" + ".join(terms) or "0") + ")"


def array_sql(elements: Iterable[str], element_type: str | None = None) -> str:
    """Build a SQL array expression. Pass ``element_type`` if the array may be empty."""
    array = f"array({', '.join(elements)})"
    return f"CAST({array} AS ARRAY<{element_type}>)" if element_type else array


def struct_sql(**fields: str) -> str:
    """Build a SQL struct expression with the given fields."""
    members = (f"{text_literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(members)})"
