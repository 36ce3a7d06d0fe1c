"""Validation errors and non-fatal warnings for scoring runs."""

from typing import NamedTuple


class RunWarning(NamedTuple):
    """A non-fatal issue that silently affects a run: its type, subject and affected row count."""

    warning: str
    subject: str
    affected: int | None = None

    def __str__(self) -> str:
        count_suffix = "" if self.affected is None else f", {self.affected} affected"
        return f"{self.warning} ({self.subject}{count_suffix})"


class RunRefused(ValueError):
    """A run failed validation. ``verdict`` is the error code; the message says what to fix."""

    verdict: str


class InvalidConfigError(RunRefused):
    """The config is incomplete or malformed."""

    verdict = "bad_config"


class NoMatchingFilesError(RunRefused):
    """No input file matches the key pattern."""

    verdict = "no_files"


class MissingColumnsError(RunRefused):
    """The voter file is missing a configured voter attribute or election column."""

    verdict = "missing_column"


class EmptyInputError(RunRefused):
    """The voter file is empty, or no rows pass the party filter."""

    verdict = "no_rows"


class DuplicateRowsError(RunRefused):
    """Some rows are duplicates across all scoring input columns and would be double-counted."""

    verdict = "duplicates"


class InvalidBirthDatesError(RunRefused):
    """Some birth dates are present but do not match the configured format."""

    verdict = "bad_dob"


class NoEligibleVotersError(RunRefused):
    """An election has no eligible voters, so its turnout rate is undefined."""

    verdict = "no_eligible_voter"
