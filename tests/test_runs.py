"""End-to-end tests for validating and scoring configured runs."""

import csv
from collections import defaultdict
from fnmatch import fnmatchcase

import pytest

from rollscore import (
    PublishedTable,
    RunConfig,
    RunRefused,
)
from rollscore.plans import runs
from rollscore.sources.warehouse import ROLL, read_table
from tests import brute_force, made_up
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.made_up import config

HEADER = "id,party,born,since,first,second"
FILES = {
    "a/1.csv": [
        HEADER,
        "1,GOOD,1/2/1980,1/1/2000,Y,Y",
        "1,GOOD,null,1/1/2000,N,Y",
        "2,TWICE,2/30/1980,1/1/2000,,",
        "3,UNBORN,2/30/1980,1/1/2024,,",
        "4,LATE,,1/1/2021,,Y",
        "5,,,1/1/2021,,Y",
        "a line that is made up to be broken",
    ],
    "a/2.csv": [
        "second,first,since,born,party,id,note",
        '"",,1/1/2000,2/30/1980,TWICE,2,other',
    ],
    "b/1.csv": [HEADER],
    "b/2.csv": ["ID,party,born,since,first"],
}
VALIDATION_CASES = [
    (config(parties_included=["GOOD"]), "ok", 7, 2),
    (config(voted_values="Y"), "bad_config", None, None),
    (config("c/*.csv"), "no_files", None, None),
    (config("b/*.csv"), "missing_column", None, None),
    (config("b/1.csv"), "no_rows", 0, 0),
    (config(parties_included=[None, "good"]), "no_rows", 7, 0),
    (config(), "duplicates", 7, 7),
    (config(parties_included=["UNBORN"]), "bad_dob", 7, 1),
    (config(parties_included=["LATE"]), "no_eligible_voter", 7, 1),
    (config(parties_included=["LATE"], vote_histories={}), "ok", 7, 1),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return made_up.warehouse(
        tmp_path_factory.mktemp("runs"),
        voter_csv_lines=made_up.make_csv_lines(FILES),
        run_configs=made_up.make_run_configs(case[0] for case in VALIDATION_CASES),
    )


def test_each_run_gets_first_applicable_verdict(spark, data_dir, output):
    expected = [
        (run_id, *case[1:]) for run_id, case in enumerate(VALIDATION_CASES, start=1)
    ]
    assert (
        sorted(collect_sorted_tuples(runs.run_verdicts(spark, data_dir, output=output)))
        == expected
    )
    reasons = dict(
        collect_sorted_tuples(PublishedTable(spark, output).read(), "verdict", "reason")
    )
    assert reasons["ok"] is None
    assert reasons["bad_config"] == "voted_values must be a list"
    assert reasons["missing_column"] == "b/2.csv lacks id; b/2.csv lacks second"
    assert reasons["no_eligible_voter"] == "nobody is eligible for first"


def test_missing_columns_are_listed_by_run_and_file(spark, data_dir):
    missing_df = runs.missing_columns_by_run(spark, data_dir)
    assert collect_sorted_tuples(missing_df) == [
        (4, "b/2.csv", "id", False),
        (4, "b/2.csv", "second", True),
    ]


def test_rejected_runs_write_no_output_and_do_not_block_valid_runs(
    spark, data_dir, tmp_path
):
    scored_df = runs.score_configured_runs(spark, data_dir, output=str(tmp_path))
    assert collect_sorted_tuples(scored_df) == [
        (1, "1", "GOOD", "1980", "11/03/2020", 0.5, 1.0),
        (1, "1", "GOOD", "2007", "11/03/2020", 0.0, 0.0),
        (10, "4", "LATE", "2007", "07/01/2025", 0.0, None),
    ]
    assert sorted(run_dir.name for run_dir in tmp_path.iterdir()) == ["run=1", "run=10"]


def test_data_warnings_require_valid_run_but_config_warnings_do_not(
    spark, tmp_path, output
):
    lines = [
        HEADER,
        "1,A,,1/1/2000,Y,N",
        "2,A,,null,Y,Y",
        "3,A,,soon,,",
        "4,B,,1/1/2000,Y,Y",
        "5",
    ]
    configs = [
        config(parties_included=["A"], Formats={}),
        config(parties_included=[]),
        config("c/*.csv"),
        config(voted_values="Y", extra=1),
    ]
    data_dir = made_up.warehouse(
        tmp_path,
        voter_csv_lines=made_up.make_csv_lines({"a/1.csv": lines}),
        run_configs=made_up.make_run_configs(configs),
    )
    assert collect_sorted_tuples(runs.run_warnings(spark, data_dir, output=output)) == [
        (1, "broken_lines", "a/1.csv", 1),
        (1, "unreadable_reg_date", "since", 2),
        (1, "unused_key", "Formats", None),
        (1, "zero_turnout", "second", 1),
        (2, "broken_lines", "a/1.csv", 1),
        (2, "empty_party_list", "parties_included", None),
        (2, "unreadable_reg_date", "since", 2),
        (3, "no_party_list", "parties_included", None),
    ]
    quarantine_df = (
        PublishedTable(spark, output).child("run=1").child("quarantine").read()
    )
    assert collect_sorted_tuples(quarantine_df) == [("a/1.csv", "5")]


def test_verdicts_are_independent_of_batch_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr(runs, "RUNS_PER_BATCH", 4)
    expected = [
        (run_id, *case[1:]) for run_id, case in enumerate(VALIDATION_CASES, start=1)
    ]
    assert sorted(collect_sorted_tuples(runs.run_verdicts(spark, data_dir))) == expected


def test_sample_run_scores_match_brute_force(spark, sample_dir):
    expected = []
    for config_row in brute_force.read_table_rows(sample_dir, "run_configs"):
        scores = brute_force_run(sample_dir, config_row["config"])
        expected += [{"run_id": config_row["run_id"], **row} for row in scores]
    assert len({row["run_id"] for row in expected}) > 1
    assert_same_rows(
        collect_dicts(runs.score_configured_runs(spark, sample_dir)), expected
    )


def test_sample_run_imputation_matches_brute_force(spark, sample_dir):
    expected = []
    for config_row in brute_force.read_table_rows(sample_dir, "run_configs"):
        rows = brute_force_run(
            sample_dir, config_row["config"], "n_eligible", "n_voted"
        )
        max_turnout_by_year = defaultdict(float)
        for row in rows:
            year = row["year_of_birth"]
            max_turnout_by_year[year] = max(
                max_turnout_by_year[year], row["weighted_turnout"]
            )
        for row in brute_force.impute(rows):
            del row["effective_reg_date"]
            max_turnout = max_turnout_by_year[row["year_of_birth"]]
            row["normalized_turnout"] = (
                row["weighted_turnout"] / max_turnout if max_turnout else None
            )
            expected.append({"run_id": config_row["run_id"], **row})
    assert_same_rows(
        collect_dicts(runs.impute_configured_runs(spark, sample_dir)), expected
    )


def brute_force_run(data_dir, config_text, *extra_columns):
    """Return a run's reference scores with ``extra_columns``, or an empty list if validation fails."""
    try:
        run_config = RunConfig.parse(config_text, ROLL.today)
    except RunRefused:
        return []
    spec, rows = run_config.spec, []
    for header, *lines in read_run_files(data_dir, run_config):
        if not set(spec.columns) <= set(header):
            return []
        records = (
            dict(zip(header, line)) for line in lines if len(line) == len(header)
        )
        rows += [{name: row[name] or None for name in spec.columns} for row in records]
    rows = [
        row
        for row in rows
        if spec.parties is None or row[spec.party_column] in spec.parties
    ]
    scored_rows = brute_force.score(rows, spec)
    birth_years = [
        parse_birth_year(row[spec.dob_column], spec.dob_format.pattern) for row in rows
    ]
    rows_are_unique = len({tuple(row.values()) for row in rows}) == len(rows)
    has_fully_eligible_voter = any(
        row["n_eligible"] == len(spec.calendar) for row in scored_rows
    )
    if not rows_are_unique or not has_fully_eligible_voter or None in birth_years:
        return []
    return [
        {
            "voter_id": row[spec.id_column],
            "party": row[spec.party_column],
            "year_of_birth": year,
            "effective_reg_date": row["cohort"],
            "weighted_turnout": row["weighted_turnout"],
            "normalized_turnout": row["normalized_turnout"],
            **{name: row[name] for name in extra_columns},
        }
        for row, year in zip(scored_rows, birth_years)
    ]


def read_run_files(data_dir, run_config):
    rows_by_file = defaultdict(list)
    lines = brute_force.read_table_rows(data_dir, "voter_csv_lines")
    for row in sorted(lines, key=lambda row: row["line_no"]):
        matches_source = row["bucket_name"] == run_config.bucket and fnmatchcase(
            row["file_key"], run_config.key_pattern
        )
        if matches_source and row["line"].count('"') % 2 == 0:
            rows_by_file[row["file_key"]].append(next(csv.reader([row["line"]])))
    return rows_by_file.values()


def parse_birth_year(text, pattern):
    if text in brute_force.MISSING:
        return "2007"
    birth_date = brute_force.parse_date(text, pattern)
    return birth_date and str(birth_date.year)
