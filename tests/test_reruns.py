"""Verify that batch jobs that write tables can be interrupted and rerun safely."""

from datetime import date

import pytest

from rollscore import PublishedTable
from rollscore.plans import feeds, scores, scores_sql, targeting
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.made_up import make_ballot, update, voter, warehouse


def count_versions_by_table(output_dir):
    return {
        table_dir.name: len(list(table_dir.glob("*/_SUCCESS")))
        for table_dir in output_dir.iterdir()
    }


def test_resumed_run_recomputes_only_unfinished_states(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_publish = PublishedTable.publish
    output = str(tmp_path)

    def publish_or_fail_on_north(table, df):
        if table.path.endswith("North"):
            raise InterruptedError
        return original_publish(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PublishedTable, "publish", publish_or_fail_on_north)
        scores.publish_state_scores(spark, odd_dir, output=output)
    completed_version_counts = {"state=South%2FEast": 1, "state=unknown": 1}
    assert count_versions_by_table(tmp_path) == completed_version_counts

    resumed_df = scores.publish_state_scores(spark, odd_dir, output=output)
    assert_matches_sql(resumed_df, scores_sql.PUBLISH_STATE_SCORES, odd_dir)
    scores.publish_state_scores(spark, odd_dir, output=output, redo=["North"])
    assert count_versions_by_table(tmp_path) == {
        **completed_version_counts,
        "state=North": 2,
    }


def test_backfill_republishes_only_selected_cutoffs(spark, odd_dir, tmp_path):
    cutoffs = [date(2018, 10, 16), date(2020, 10, 20)]
    for selected_cutoffs in (cutoffs, cutoffs[:1]):
        scores.score_as_of_each_general(
            spark, odd_dir, output=str(tmp_path), cutoffs=selected_cutoffs
        )
    assert count_versions_by_table(tmp_path) == {
        "cutoff=2018-10-16": 2,
        "cutoff=2020-10-20": 1,
    }


def test_merge_ignores_stale_updates(spark, tmp_path, output):
    voters = [
        voter(1, voter_id="gone"),
        voter(2, voter_id="moved"),
        voter(3, voter_id="same"),
    ]
    newer_updates = [
        update(1, "gone", "remove", hour=5),
        update(2, "moved", hour=5, party="NEW"),
    ]
    older_updates = [
        update(3, "gone"),
        update(4, "moved", party="OLD"),
        update(5, "added", "add"),
    ]
    for name, updates in (
        ("newer", newer_updates),
        ("older", older_updates),
        ("again", older_updates),
    ):
        data_dir = warehouse(tmp_path / name, voter_file=voters, roll_updates=updates)
        roll_df = feeds.merge_roll_updates(spark, data_dir, output=output)
    assert collect_sorted_tuples(roll_df, "voter_id", "party", "update_id") == [
        ("added", None, 5),
        ("moved", "NEW", 2),
        ("same", "AMBER", None),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (feeds.rescore_updated_roll, ""),
        (feeds.rescore_after_new_elections, "voter_file"),
    ],
)
def test_rescoring_is_idempotent(spark, odd_dir, output, job, table):
    def run_job():
        returned_rows = collect_sorted_tuples(job(spark, odd_dir, output=output))
        return returned_rows, collect_sorted_tuples(
            PublishedTable(spark, output).child(table).read()
        )

    assert run_job() == run_job()


def test_invalid_voter_rows_are_quarantined_with_reason(spark, tmp_path, output):
    voters = [
        voter(1, voter_id="1"),
        voter(2, voter_id="1"),
        voter(3, dob="?"),
        voter(4, party=""),
    ]
    data_dir = warehouse(tmp_path, voter_file=voters)
    scored_df = scores.score_selected_parties(spark, data_dir, output=output)
    quarantine_df = PublishedTable(spark, output).child("quarantine").read()
    assert collect_sorted_tuples(scored_df, "record_id") == [(1,)]
    assert collect_sorted_tuples(quarantine_df, "record_id", "problem") == [
        (2, "duplicate"),
        (3, "bad_dob"),
    ]


def test_invalid_ballots_are_quarantined_with_reason(spark, tmp_path, output):
    ballots = [
        make_ballot(1, "1"),
        make_ballot(2, None),
        make_ballot(3, "1", election=None),
    ]
    feeds.widen_ballot_history(
        spark, warehouse(tmp_path, ballot_records=ballots), output=output
    )
    quarantine_df = PublishedTable(spark, output).child("quarantine").read()
    problems = collect_sorted_tuples(quarantine_df, "ballot_id", "problem")
    assert problems == [(2, "no_voter_id"), (3, "unknown_election")]


def test_chase_list_is_written_as_csv_partitioned_by_county(spark, odd_dir, tmp_path):
    chase_list_df = targeting.ballot_chase_list(spark, odd_dir, output=str(tmp_path))
    (csv_path,) = tmp_path.glob("*/county_id=1/*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header == "record_id,voter_id,normalized_turnout,ballot_status"
    assert len(lines) == chase_list_df.where("county_id = 1").count() > 0
