"""Elections and the chronologically ordered election calendar."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True, order=True)
class Election:
    """A single election. ``name`` is also its vote history column in the voter file."""

    held_on: date
    name: str

    @property
    def cleaned(self) -> str:
        """The cleaned vote column name (1 for a vote, 0 for an eligible non-voter, else null)."""
        return f"{self.name}_cleaned"

    @property
    def weighted(self) -> str:
        """The weighted vote column name (the cleaned vote times the election weight)."""
        return f"{self.name}_weighted"


# Builds a SQL expression for a given election.
ElectionSqlBuilder = Callable[[Election], str]


class Calendar(tuple[Election, ...]):
    """Elections sorted by ascending date, with ties broken by name."""

    def __new__(cls, elections: Iterable[Election] = ()) -> Calendar:
        calendar = super().__new__(cls, sorted(elections))
        if len(set(calendar.names)) < len(calendar):
            raise ValueError(f"the calendar names an election twice: {calendar.names}")
        return calendar

    @classmethod
    def from_dates(cls, dates: Mapping[str, date]) -> Calendar:
        """Build a calendar from a mapping of election names to dates."""
        return cls(Election(held_on, name) for name, held_on in dates.items())

    @classmethod
    def from_names(cls, names: Iterable[str]) -> Calendar:
        """Build a calendar from election names that contain a YYYYMMDD date."""
        return cls(Election(_parse_date_from_name(name), name) for name in names)

    @property
    def names(self) -> list[str]:
        """The raw vote history columns, in calendar order."""
        return [election.name for election in self]

    @property
    def dates(self) -> list[date]:
        """The election dates, in calendar order, including duplicates for same-day elections."""
        return [election.held_on for election in self]

    @property
    def cleaned(self) -> list[str]:
        """The cleaned vote columns, in calendar order."""
        return [election.cleaned for election in self]

    @property
    def weighted(self) -> list[str]:
        """The weighted vote columns, in calendar order."""
        return [election.weighted for election in self]

    def before(self, cutoff: date) -> Calendar:
        """Return the elections held strictly before ``cutoff``."""
        return Calendar(election for election in self if election.held_on < cutoff)

    def since(self, cutoff: date) -> Calendar:
        """Return the elections held on or after ``cutoff``."""
        return Calendar(election for election in self if election.held_on >= cutoff)

    def of_kind(self, prefix: str) -> Calendar:
        """Return the elections whose name starts with ``prefix``, such as ``gen_``."""
        return Calendar(
            election for election in self if election.name.startswith(prefix)
        )


def _parse_date_from_name(name: str) -> date:
    match = re.search(r"([0-9]{4})([0-9]{2})([0-9]{2})", name)
    if match is None:
        raise ValueError(f"election name {name!r} contains no YYYYMMDD date")
    return date(*map(int, match.groups()))
