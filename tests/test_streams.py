"""Verify that streaming results are independent of micro-batch boundaries and restarts."""

import os
import random
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from rollscore.sources.warehouse import ROLL
from rollscore.streaming import ballots, ballots_sql, scores, scores_sql
from rollscore.streaming.batches import Pace
from tests import made_up
from tests.compare import assert_matches_sql, collect_sorted_tuples

OLD_FILE_MTIME = 1_000_000_000
STREAMS = [
    (scores.stream_election_rates, "voter_file", scores_sql),
    (scores.stream_cohort_maxima, "voter_file", scores_sql),
    (scores.stream_score_updates, "roll_updates", scores_sql),
    (scores.stream_latest_registrations, "roll_updates", scores_sql),
    (ballots.stream_voter_history, "ballot_records", ballots_sql),
    (ballots.stream_daily_ballot_returns, "ballot_records", ballots_sql),
    (ballots.stream_returns_by_score_band, "ballot_records", ballots_sql),
]


@contextmanager
def crash_after_storing(doomed_batch):
    """Fail a stream after the given batch is written but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == doomed_batch:
                raise InterruptedError("made-up crash")

        return original_foreach_batch(writer, write_and_crash)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield


@pytest.mark.parametrize(
    ("job", "feed", "sql"), STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_results_are_independent_of_order_batching_and_crashes(
    spark, tmp_path, output, settings, job, feed, sql
):
    settings({"spark.sql.shuffle.partitions": "2"})
    tables = made_up.make_edge_case_tables()
    rows = random.Random(1).sample(tables[feed], len(tables[feed]))
    data_dir = made_up.warehouse(tmp_path, **{**tables, feed: rows[0::3]})
    made_up.warehouse(tmp_path, **{feed: rows[1::3]})
    with crash_after_storing(1):
        job(spark, data_dir, output=output, pace=Pace(files_per_batch=1))

    made_up.warehouse(tmp_path, **{feed: rows[2::3]})
    resumed_df = job(spark, data_dir, output=output)
    assert_matches_sql(resumed_df, getattr(sql, job.__name__.upper()), data_dir)


def test_updates_are_scored_with_saved_model_until_refit(spark, tmp_path, output):
    def ingest_and_score(update_id, new_voters, **options):
        updates = [made_up.update(update_id, "1", gen_20241022="Y")]
        data_dir = made_up.warehouse(
            tmp_path, voter_file=new_voters, roll_updates=updates
        )
        return scores.stream_score_updates(spark, data_dir, output=output, **options)

    ingest_and_score(1, [made_up.voter(1, gen_20241022="Y"), made_up.voter(2)])
    ingest_and_score(2, [made_up.voter(3), made_up.voter(4)])
    scored_df = ingest_and_score(3, [], refit=True)
    assert collect_sorted_tuples(scored_df, "update_id", "weighted_turnout") == [
        (1, 0.5),
        (2, 0.5),
        (3, 0.75),
    ]
    with pytest.raises(ValueError, match="other elections"):
        ingest_and_score(4, [], spec=ROLL.before(ROLL.calendar.dates[-1]))


@pytest.mark.parametrize("roll_size", [10, 20_000])
def test_incremental_returns_batch_cost_is_independent_of_roll_size(
    spark, tmp_path, output, monkeypatch, roll_size
):
    voters = [made_up.voter(record_id) for record_id in range(roll_size)]
    initial_ballots = [
        made_up.make_ballot(n, voters[n]["voter_id"]) for n in range(roll_size // 2)
    ]
    data_dir = made_up.warehouse(
        tmp_path, voter_file=voters, ballot_records=initial_ballots
    )
    ballots.stream_returns_by_score_band(spark, data_dir, output=output)

    progress, original_stop = [], StreamingQuery.stop

    def stop_spy(query):
        progress.extend(query.recentProgress)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", stop_spy)
    correction = made_up.make_ballot(-1, voters[0]["voter_id"], "R", hour=1)
    made_up.warehouse(tmp_path, ballot_records=[correction])
    totals_df = ballots.stream_returns_by_score_band(spark, data_dir, output=output)
    assert collect_sorted_tuples(totals_df, "voters", "returned") == [
        (roll_size, roll_size // 2 - 1)
    ]
    assert [(p.numInputRows, p.stateOperators[0].numRowsUpdated) for p in progress] == [
        (1, 1)
    ]


def test_stream_inherits_conf_without_modifying_shared_session(
    spark, odd_dir, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "3"})
    original_conf = spark.conf.getAll
    captured_confs = []
    original_start = DataStreamWriter.start

    def start_spy(writer):
        captured_confs.append(
            (spark.conf.getAll, writer._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return original_start(writer)

    monkeypatch.setattr(DataStreamWriter, "start", start_spy)
    scores.stream_latest_registrations(spark, odd_dir)
    assert captured_confs == [(original_conf, "3")]
