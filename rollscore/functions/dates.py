"""Strict date parsing for ``strptime`` formats, using native Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    date_add,
    date_from_unix_date,
    dayofyear,
    floor,
    left,
    lit,
    lower,
    regexp_replace,
    replace,
    try_to_date,
    unix_seconds,
    when,
)

from rollscore.functions.sql_text import quote

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Regex for each directive, using only syntax supported by both Java and Python.
_DIRECTIVE_PATTERNS = {
    "%Y": "(?!0000)[0-9]{4}",
    "%y": "[0-9]{2}",
    "%m": "1[0-2]|0?[1-9]",
    "%b": "|".join(month[:3] for month in _MONTHS),
    "%B": "|".join(_MONTHS),
    "%d": "3[01]|[12][0-9]|0?[1-9]",
    "%e": "3[01]|[12][0-9]|[ 0]?[1-9]",
    "%j": "36[0-6]|3[0-5][0-9]|[12][0-9]{2}|0?[1-9][0-9]|0{0,2}[1-9]",
    "%U": "5[0-3]|[0-4]?[0-9]",
    "%W": "5[0-3]|[0-4]?[0-9]",
    "%w": "[0-6]",
    "%u": "[1-7]",
    "%a": "|".join(weekday[:3] for weekday in _WEEKDAYS),
    "%A": "|".join(_WEEKDAYS),
    "%H": "2[0-3]|[01]?[0-9]",
    "%I": "1[0-2]|0?[1-9]",
    "%M": "[0-5]?[0-9]",
    "%S": "[0-5]?[0-9]",
    "%f": "[0-9]{1,6}",
    "%p": "AM|PM",
    "%%": "%",
}
# Expansions of the locale-dependent directives in the C locale.
_LOCALE_FORMATS = {"%x": "%m/%d/%y", "%X": "%H:%M:%S", "%c": "%a %b %e %H:%M:%S %Y"}
# The date field that each directive specifies.
_DIRECTIVE_FIELDS = {
    **dict.fromkeys(["%Y", "%y"], "year"),
    **dict.fromkeys(["%m", "%b", "%B"], "month"),
    **dict.fromkeys(["%d", "%e"], "day"),
    **dict.fromkeys(["%U", "%W"], "week"),
    **dict.fromkeys(["%w", "%u", "%a", "%A"], "weekday"),
    "%j": "day_of_year",
}
# Regexes that restrict the time directives to midnight.
_MIDNIGHT_PATTERNS = {
    "%H": "0?0",
    "%I": "12",
    "%M": "0?0",
    "%S": "0?0",
    "%f": "0{1,6}",
    "%p": "AM",
}
# Two-digit years 69-99 map to 1969-1999.
_TWO_DIGIT_YEAR_CUTOFF = 2069

Number = TypeVar("Number", int, Column)


@dataclass(frozen=True)
class DateFormat:
    """A date format such as ``%m/%d/%Y``.

    A string is valid if it fully matches the format and is a real calendar date. Months and days
    may be unpadded, names are case-insensitive, and a missing month or day defaults to 1. Dates
    may also use day of year, or week and weekday. A weekday is ignored when a month is given.
    """

    pattern: str

    def __post_init__(self) -> None:
        if unknown := [
            t
            for t in self._tokens
            if t.startswith("%") and t not in _DIRECTIVE_PATTERNS
        ]:
            raise ValueError(
                f"date format {self.pattern!r} has unsupported directives {unknown}"
            )
        parts = set(self._parts)
        num_notations = bool(parts & {"month", "day"}) + len(
            parts & {"week", "day_of_year"}
        )
        if len(parts) < len(self._parts) or num_notations > 1:
            raise ValueError(
                f"date format {self.pattern!r} gives a part of the date twice"
            )
        if "week" in parts and "weekday" not in parts:
            raise ValueError(
                f"date format {self.pattern!r} gives a week but no weekday"
            )

    def parse(self, column: str) -> Column:
        """Parse a string column as a date, returning null for null or invalid values.

        A single regex validates the string and reorders it to year-month-day. Spark's datetime
        patterns are slower and accept other inputs, such as signed years and year 0.
        """
        group_refs = {
            part: f"${index}" for index, part in enumerate(self._parts, start=1)
        }

        def rewrite(template: str) -> Column:
            return regexp_replace(
                quote(column), rf"(?is)\A(?:{self._regex()}\z|.*)", template
            )

        century = "20" if "%y" in self._tokens else ""
        year = century + group_refs.get("year", "1900")
        reordered = rewrite(
            f"{year}-{group_refs.get('month', '1')}-{group_refs.get('day', '1')}"
        )
        if "%e" in self._tokens:
            reordered = replace(reordered, lit(" "))
        if "%b" in self._tokens:
            parsed = try_to_date(reordered, "yyyy-MMM-d")
        elif "%B" in self._tokens:
            parsed = try_to_date(reordered, "yyyy-MMMM-d")
        else:
            parsed = reordered.try_cast("date")
        if century:
            is_previous_century = F.year(parsed) >= _TWO_DIGIT_YEAR_CUTOFF
            parsed = add_months(
                parsed, when(is_previous_century, -12 * 100).otherwise(0)
            )

        if "day_of_year" in group_refs:
            offset = rewrite(group_refs["day_of_year"]).try_cast("int") - 1
        elif "week" in group_refs:
            weekday_token = lower(left(rewrite(group_refs["weekday"]), lit(3)))
            weekday = array_position(lit(self._weekdays), weekday_token).cast("int") - 1
            offset = self._days_to(
                rewrite(group_refs["week"]).try_cast("int"), weekday, F.weekday(parsed)
            )
        else:
            return parsed
        resolved = date_add(parsed, offset)
        return when(dayofyear(resolved) == offset + 1, resolved)

    def first_whole_day(self, column: str) -> Column:
        """Like ``parse``, but round times after midnight up to the next day."""
        if _MIDNIGHT_PATTERNS.keys().isdisjoint(self._tokens):
            return self.parse(column)
        is_midnight = col(quote(column)).rlike(
            rf"(?is)\A{self._regex(_MIDNIGHT_PATTERNS)}\z"
        )
        return date_add(self.parse(column), (~is_midnight).cast("int"))

    def read(self, text: str) -> date | None:
        """Parse a Python string as a date, returning ``None`` if it is invalid."""
        match = re.fullmatch(self._regex(), text, re.IGNORECASE | re.ASCII)
        if not match:
            return None
        captures = dict(
            zip(
                (token for token in self._tokens if token in _DIRECTIVE_FIELDS),
                match.groups(),
            )
        )
        ymd = {
            t: value
            for t, value in captures.items()
            if _DIRECTIVE_FIELDS[t] in ("year", "month", "day")
        }
        parts = dict(zip(self._parts, match.groups()))
        try:
            pattern = "/".join(ymd).replace("%e", "%d")
            parsed = datetime.strptime("/".join(ymd.values()), pattern).date()
            offset = int(parts.get("day_of_year", 1)) - 1
            if "week" in parts:
                weekday = self._weekdays.index(parts["weekday"][:3].lower())
                offset = self._days_to(int(parts["week"]), weekday, parsed.weekday())
            resolved = parsed + timedelta(offset)
        except (ValueError, OverflowError):
            return None
        return resolved if resolved.year == parsed.year else None

    def write(self, day: date) -> str:
        """Format a Python date as a zero-padded string."""
        return day.strftime(
            "".join(f"{day.year:04d}" if t == "%Y" else t for t in self._tokens)
        )

    def coarsen(self, day: date) -> date | None:
        """Truncate ``day`` to this format's precision, e.g. to 1 January for ``%Y``."""
        return self.read(self.write(day))

    @property
    def _tokens(self) -> list[str]:
        expanded = re.sub(
            "%.", lambda match: _LOCALE_FORMATS.get(match[0], match[0]), self.pattern
        )
        return re.findall(r"%.?|[^%]+", expanded, re.DOTALL)

    @property
    def _parts(self) -> list[str]:
        return [
            _DIRECTIVE_FIELDS[token]
            for token in self._tokens
            if token in _DIRECTIVE_FIELDS
        ]

    @property
    def _weekdays(self) -> list[str]:
        """This format's weekday digits or lowercase abbreviations, starting with Monday."""
        if "%w" in self._tokens or "%u" in self._tokens:
            return list("1234560" if "%w" in self._tokens else "1234567")
        return [weekday[:3].lower() for weekday in _WEEKDAYS]

    def _days_to(self, week: Number, weekday: Number, jan1_weekday: Number) -> Number:
        """Return the offset in days from 1 January.

        Week 1 starts on the year's first Sunday (``%U``) or Monday (``%W``).
        """
        shift = int("%U" in self._tokens)
        return (7 - (jan1_weekday + shift)) % 7 + 7 * (week - 1) + (weekday + shift) % 7

    def _regex(self, overrides: Mapping[str, str] | None = None) -> str:
        patterns = {**_DIRECTIVE_PATTERNS, **(overrides or {})}
        return "".join(
            (
                f"({'' if t in _DIRECTIVE_FIELDS else '?:'}{patterns[t]})"
                if t in patterns
                else re.escape(t)
            )
            for t in self._tokens
        )


US_DATE = DateFormat("%m/%d/%Y")
ISO_DATE = DateFormat("%Y-%m-%d")


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
