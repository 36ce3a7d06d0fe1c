"""Parsing and validation of the JSON config for a scoring run."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from rollscore.elections import Calendar
from rollscore.errors import InvalidConfigError, RunWarning
from rollscore.functions.dates import DateFormat
from rollscore.spec import ScoringSpec

# Config sections with string values, and the exact keys each one requires.
STRING_SECTIONS = {
    "voter_file": ("bucket", "key_pattern"),
    "column_names": ("dob_field", "id_field", "party_field", "reg_date_field"),
    "formats": ("dob", "reg_date"),
}
# All top-level keys that a run reads.
KNOWN_KEYS = (*STRING_SECTIONS, "vote_histories", "voted_values", "parties_included")
# Format of election dates in a config.
ELECTION_DATE_FORMAT = DateFormat("%m-%d-%Y")


@dataclass(frozen=True)
class RunConfig:
    """A run's input file location, scoring spec and config ``warnings``."""

    bucket: str
    key_pattern: str
    spec: ScoringSpec
    warnings: tuple[RunWarning, ...] = ()

    @classmethod
    def parse(cls, config: str | Mapping[str, Any], today: date) -> RunConfig:
        """Parse and validate a config from a JSON string or a mapping, without any file I/O.

        Unknown top-level keys produce warnings. Their values may be credentials and are
        discarded; storage access is configured through Spark's Hadoop settings.

        Raises:
            InvalidConfigError: If the config is invalid. The message names the offending key.
        """
        document = _parse_document(config) if isinstance(config, str) else config
        location = _parse_string_section(document, "voter_file")
        column_names = _parse_string_section(document, "column_names")
        formats = _parse_string_section(document, "formats")
        spec = ScoringSpec(
            calendar=_parse_calendar(document),
            voted_values=_parse_voted_values(document),
            today=today,
            id_column=column_names["id_field"],
            party_column=column_names["party_field"],
            dob_column=column_names["dob_field"],
            reg_date_column=column_names["reg_date_field"],
            dob_format=_parse_date_format(formats, "dob"),
            reg_date_format=_parse_date_format(formats, "reg_date"),
            parties=_parse_parties(document),
        )
        return cls(
            location["bucket"],
            location["key_pattern"],
            spec,
            _collect_warnings(document),
        )


def _parse_document(text: str) -> Mapping[str, Any]:
    try:
        document = json.loads(text)
    except json.JSONDecodeError as error:
        raise InvalidConfigError(f"the config is not JSON: {error}") from error
    if not isinstance(document, Mapping):
        raise InvalidConfigError("the config must be a JSON object")
    return document


def _get_required(document: Mapping[str, Any], key: str, expected_type: type) -> Any:
    if key not in document:
        raise InvalidConfigError(f"{key} is absent")
    if not isinstance(document[key], expected_type):
        raise InvalidConfigError(
            f"{key} must be {'a list' if expected_type is list else 'an object'}"
        )
    return document[key]


def _parse_string_section(document: Mapping[str, Any], name: str) -> Mapping[str, str]:
    section = _get_required(document, name, Mapping)
    keys = STRING_SECTIONS[name]
    errors = [f"{name}.{key} is not a known key" for key in section if key not in keys]
    errors += [
        f"{name}.{key} needs a text"
        for key in keys
        if type(section.get(key)) is not str
    ]
    if errors:
        raise InvalidConfigError("; ".join(errors))
    return section


def _parse_date_format(formats: Mapping[str, str], key: str) -> DateFormat:
    try:
        return DateFormat(formats[key])
    except ValueError as error:
        raise InvalidConfigError(f"formats.{key}: {error}") from error


def _parse_calendar(document: Mapping[str, Any]) -> Calendar:
    dates = {
        name: ELECTION_DATE_FORMAT.read(text) if isinstance(text, str) else None
        for name, text in _get_required(document, "vote_histories", Mapping).items()
    }
    if undated := [name for name, held_on in dates.items() if held_on is None]:
        raise InvalidConfigError(
            f"vote_histories has no {ELECTION_DATE_FORMAT.pattern} date for {undated}"
        )
    return Calendar.from_dates(dates)


def _parse_voted_values(document: Mapping[str, Any]) -> tuple[str | None, ...]:
    """Return the string and null entries of ``voted_values``; no other type can match a cell."""
    values = _get_required(document, "voted_values", list)
    return tuple(value for value in values if value is None or isinstance(value, str))


def _parse_parties(document: Mapping[str, Any]) -> tuple[str | None, ...] | None:
    """Return the party filter, or ``None`` (no filter) if the list is missing, null or empty.

    A non-empty list with no strings matches no party.
    """
    if document.get("parties_included") in (None, []):
        return None
    parties = _get_required(document, "parties_included", list)
    return tuple(party for party in parties if isinstance(party, str)) or (None,)


def _collect_warnings(document: Mapping[str, Any]) -> tuple[RunWarning, ...]:
    warnings = [
        RunWarning("unused_key", key) for key in document if key not in KNOWN_KEYS
    ]
    if not (parties := document.get("parties_included")):
        warning_type = "no_party_list" if parties is None else "empty_party_list"
        warnings.append(RunWarning(warning_type, "parties_included"))
    return tuple(warnings)
