"""Tests for the command-line interface."""

import json

import pytest

from rollscore import PublishedTable, cli
from tests import made_up
from tests.compare import collect_sorted_tuples

FILES = {
    "a/1.csv": [
        "id,party,born,since,first,second",
        "1,A,,1/1/2000,Y,",
        "2,A,,1/1/2000,N,",
    ]
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "_session", lambda: spark)


def run_score_command(root_dir, output, config, *options):
    made_up.write_files(root_dir / "rolls-intake", FILES)
    (root_dir / "run.json").write_text(json.dumps(config))
    path_args = [
        str(root_dir / "run.json"),
        "--root",
        str(root_dir),
        "--output",
        output,
    ]
    return cli.main(["score", *path_args, "--today", "2030-01-01", *options])


def test_score_writes_table_and_prints_path(spark, tmp_path, output, capsys):
    assert run_score_command(tmp_path, output, made_up.config()) == 0
    scored_df = spark.read.parquet(capsys.readouterr().out.strip())
    rows = collect_sorted_tuples(scored_df, "id", "year_of_birth", "normalized_turnout")
    assert rows == [("1", "2012", 1.0), ("2", "2012", 0.0)]


def test_score_accepts_cohort_and_impute_options(spark, tmp_path, output, caplog):
    options = ["--cohort", "year_of_birth", "--impute", "--num-valid", "3"]
    assert run_score_command(tmp_path, output, made_up.config(), *options) == 0
    scored_df = PublishedTable(spark, output).read()
    assert (
        collect_sorted_tuples(scored_df, "imputed_turnout_rate", "score_source")
        == [(None, "imputed")] * 2
    )
    assert "rolls-intake/a/*.csv: the records with 3 or more" in caplog.text


def test_rejected_run_returns_dedicated_exit_code(tmp_path, output, caplog):
    assert run_score_command(tmp_path, output, made_up.config("b/*.csv")) == cli.REFUSED
    assert "refused as no_files" in caplog.text


def test_run_passes_options_to_job_and_publishes_result(spark, tmp_path, output):
    voters = [made_up.voter(1), made_up.voter(2, party="OLIVE")]
    data_dir = made_up.warehouse(tmp_path, voter_file=voters)
    cli.main(
        ["run", "audit_voter_file", data_dir, "--output", output, "--parties", "OLIVE"]
    )
    assert collect_sorted_tuples(
        PublishedTable(spark, output).read(), "rows_read", "rows_kept"
    ) == [(2, 1)]


def test_watch_ingests_available_files_and_prints_ledger(tmp_path, output, capsys):
    made_up.write_files(tmp_path / "intake", FILES)
    assert cli.main(["watch", str(tmp_path / "intake"), "--output", output]) == 0
    assert "|a/1.csv|6|2|0|" in capsys.readouterr().out.replace(" ", "")


def test_jobs_lists_names_and_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    assert "score_voter_file\n    Score every record" in capsys.readouterr().out
