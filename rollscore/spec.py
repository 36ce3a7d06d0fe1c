"""Scoring configuration."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date

from rollscore.elections import Calendar
from rollscore.functions.dates import US_DATE, DateFormat

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringSpec:
    """Configuration for a wide voter file with one row per voter and a string column per election.

    Attributes:
        calendar: The elections used for scoring.
        voted_values: The values that count as a vote, matched exactly. ``None`` matches null.
        today: The run date, used as the fallback for unknown dates. It is a parameter so that
            runs are reproducible.
        parties: The parties to keep, matched exactly; ``None`` or an empty list keeps every row.
            A null party never matches, even if the list contains ``None``.
        min_eligible: Voters eligible for fewer elections than this are recent registrants,
            whose history is too short to be reliable.
    """

    calendar: Calendar
    voted_values: tuple[str | None, ...]
    today: date
    id_column: str = "voter_id"
    party_column: str = "party"
    dob_column: str = "dob"
    reg_date_column: str = "reg_date"
    dob_format: DateFormat = US_DATE
    reg_date_format: DateFormat = US_DATE
    parties: tuple[str | None, ...] | None = None
    min_eligible: int = 6

    def __post_init__(self) -> None:
        if isinstance(self.voted_values, str) or isinstance(self.parties, str):
            raise TypeError(
                "voted_values and parties take several values, not a single text"
            )
        if self.min_eligible < 1:
            raise ValueError("min_eligible must be at least 1")
        if self.parties is not None and not self.parties:
            log.warning(
                "the party list is empty, so the voters of all parties are kept"
            )
            object.__setattr__(self, "parties", None)

    @property
    def role_columns(self) -> list[str]:
        """The birth date, ID, party and registration date columns."""
        return [
            self.dob_column,
            self.id_column,
            self.party_column,
            self.reg_date_column,
        ]

    @property
    def columns(self) -> list[str]:
        """The distinct input columns for scoring: role columns, then election columns."""
        return list(dict.fromkeys([*self.role_columns, *self.calendar.names]))

    def with_calendar(self, calendar: Calendar) -> ScoringSpec:
        """Return the same spec for other elections."""
        return replace(self, calendar=calendar)

    def before(self, cutoff: date) -> ScoringSpec:
        """Return a copy of this spec limited to elections held strictly before ``cutoff``."""
        return self.with_calendar(self.calendar.before(cutoff))
