"""Tests for config, spec and calendar validation, which runs before any file is read."""

import json
from dataclasses import replace
from datetime import date

import pytest

from rollscore import Calendar, Election, RunConfig
from rollscore.errors import InvalidConfigError
from rollscore.sources.warehouse import ROLL
from tests.made_up import config


def test_config_parses_identically_from_json_and_mapping():
    from_mapping = RunConfig.parse(config(comment="other keys are ignored"), ROLL.today)
    from_json = RunConfig.parse(json.dumps(config()), ROLL.today)
    assert from_mapping == replace(
        from_json, warnings=(("unused_key", "comment", None), *from_json.warnings)
    )
    assert (from_mapping.bucket, from_mapping.key_pattern) == (
        "rolls-intake",
        "a/*.csv",
    )
    assert from_mapping.spec.columns == [
        "born",
        "id",
        "party",
        "since",
        "first",
        "second",
    ]


@pytest.mark.parametrize(
    ("listed", "parties"),
    [(None, None), ([], None), (["A", None, 1], ("A",)), ([None], (None,))],
)
def test_party_filter_applies_only_for_non_empty_list(listed, parties):
    assert (
        RunConfig.parse(config(parties_included=listed), ROLL.today).spec.parties
        == parties
    )


@pytest.mark.parametrize(
    ("unsound", "culprit"),
    [
        ('{"voter_file": ', "not JSON"),
        ("[]", "JSON object"),
        ({}, "voter_file is absent"),
        (config(voted_values=None), "voted_values"),
        (config(voted_values="Y"), "voted_values"),
        (config(parties_included="AMBER"), "parties_included"),
        (config(parties_included=False), "parties_included"),
        (config(voter_file={"bucket": "b"}), "voter_file.key_pattern"),
        (config(voter_file={"bucket": 1, "key_pattern": "k"}), "voter_file.bucket"),
        (config(formats={"dob": "%Y", "reg_date": "%Y", "more": "%Y"}), "formats.more"),
        (config(formats={"dob": "%Q", "reg_date": "%Y"}), "formats.dob"),
        (config(vote_histories=["first"]), "vote_histories"),
        (config(vote_histories={"first": "2020-11-03"}), "first"),
        (config(vote_histories={"first": "02-30-2020"}), "first"),
        (config(vote_histories={"first": None}), "first"),
    ],
)
def test_invalid_config_error_reports_offending_key(unsound, culprit):
    with pytest.raises(InvalidConfigError, match=culprit):
        RunConfig.parse(unsound, ROLL.today)


def test_elections_are_ordered_by_date_and_then_by_name():
    calendar = Calendar.from_names(["a_20240101", "c_20200101", "b_20200101"])
    assert calendar.names == ["b_20200101", "c_20200101", "a_20240101"]
    assert (
        calendar.before(date(2024, 1, 1)) + calendar.since(date(2024, 1, 1)) == calendar
    )


def test_calendar_rejects_undated_and_duplicate_names():
    with pytest.raises(ValueError, match="no YYYYMMDD"):
        Calendar.from_names(["GEN2024"])
    with pytest.raises(ValueError, match="twice"):
        Calendar([Election(date(2020, 1, 1), "a"), Election(date(2022, 1, 1), "a")])


def test_spec_rejects_string_in_place_of_sequence():
    with pytest.raises(TypeError):
        replace(ROLL, parties="AMBER")
