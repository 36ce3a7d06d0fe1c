"""Streaming jobs that consume the ballot feed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, unix_micros

from rollscore.elections import Election
from rollscore.functions.cells import is_one_of, is_recorded
from rollscore.functions.dates import to_utc_date
from rollscore.functions.sql_text import array_sql, date_literal
from rollscore.functions.voters import score_band
from rollscore.operators import roll
from rollscore.operators.relational import latest
from rollscore.operators.scoring import score
from rollscore.sources.published import get_output_table
from rollscore.sources.warehouse import (
    BALLOT_SCHEMA,
    CURRENT_ELECTION,
    ROLL,
    build_calendar,
    read_table,
    read_voters,
    stream_table,
)
from rollscore.spec import ScoringSpec
from rollscore.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    run_micro_batches,
)
from rollscore.streaming.sinks import UpsertTable, add_to_totals, newest
from rollscore.streaming.standings import BAND_TOTALS_SCHEMA, compute_band_deltas

_DAILY_RETURNS = "election string, county_id bigint, cast_on date, records bigint, votes bigint, late bigint"


def stream_voter_history(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each voter's first recorded election and vote count, applying corrections.

    State is kept per voter and calendar election, so a batch updates only the voters it contains.
    Records for elections missing from the calendar are skipped, so restart with a new ``output``
    after the calendar changes.
    """
    output_table = get_output_table(spark, output, "voter-history")
    calendar = build_calendar(read_table(spark, data_dir, "elections"))
    pivoted = roll.pivot_ballots(
        _read_ballot_stream(spark, data_dir, pace), calendar.names
    )

    def dates_sql(condition: Callable[[str], str]) -> str:
        dates = (
            f"IF({condition(e.name)}, {date_literal(e.held_on)}, NULL)"
            for e in calendar
        )
        return f"array_compact({array_sql(dates)})"

    is_vote = partial(is_one_of, values=spec.voted_values)
    history = pivoted.selectExpr(
        "voter_id",
        f"{dates_sql(is_recorded)} AS recorded",
        f"{dates_sql(is_vote)} AS voted",
    ).selectExpr(
        "voter_id",
        "size(recorded) AS n_recorded",
        f"coalesce(array_min(recorded), {date_literal(spec.today)}) AS effective_reg_date",
        "size(voted) AS n_voted",
        "array_max(voted) AS last_voted_on",
    )
    sink = UpsertTable(output_table, history.schema, ["voter_id"])
    run_micro_batches(history, "update", sink.upsert, output_table, pace)
    return sink.read()


def stream_daily_ballot_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    late_after: timedelta = timedelta(hours=48),
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count deduplicated ballot records by election, county and UTC cast date."""
    table = get_output_table(spark, output, "daily-returns", pace.keep_versions)
    election_names = build_calendar(read_table(spark, data_dir, "elections")).names
    ballots = _read_ballot_stream(spark, data_dir, pace).where(
        is_one_of("election", election_names)
    )
    delay = unix_micros("received_at") - unix_micros("cast_at")
    counts = ballots.where("cast_at IS NOT NULL").select(
        "ballot_id",
        "election",
        "county_id",
        to_utc_date("cast_at").alias("cast_on"),
        lit(1).alias("records"),
        expr(is_one_of("vote_code", spec.voted_values)).cast("int").alias("votes"),
        (delay > late_after // timedelta(microseconds=1)).cast("int").alias("late"),
    )
    write_batch = partial(
        add_to_totals, table, keys=["election", "county_id", "cast_on"]
    )
    run_micro_batches(
        deduplicate_stream(counts).drop("ballot_id"), "update", write_batch, table, pace
    )
    return newest(table, _DAILY_RETURNS)


def stream_returns_by_score_band(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    election: Election = CURRENT_ELECTION,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track how many voters in each score band have voted in an election.

    Bands are saved on the first run and loaded into streaming state with the first batch. Later
    batches read only their own rows and apply the resulting deltas to the totals.
    """
    totals = get_output_table(spark, output, "band-returns", pace.keep_versions)
    bands = totals.child("bands")
    if not bands.versions:
        bands.publish(_compute_latest_bands(read_voters(spark, data_dir, spec), spec))
    ballots = _read_ballot_stream(spark, data_dir, pace).where(
        roll.valid_ballot_condition([election.name])
    )
    votes = ballots.withColumn("voted", expr(is_one_of("vote_code", spec.voted_values)))
    write_batch = partial(add_to_totals, totals, keys=["band"])
    run_micro_batches(
        compute_band_deltas(votes, bands), "update", write_batch, totals, pace
    )
    return newest(totals, BAND_TOTALS_SCHEMA).selectExpr(
        "*", "returned / voters AS return_rate"
    )


def _compute_latest_bands(records: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Score all records and return the ``band`` of the latest record for each ``voter_id``."""
    banded = score(records, spec).select(
        "voter_id", "record_id", score_band().alias("band")
    )
    per_voter = latest(
        banded.where("voter_id IS NOT NULL"), ["voter_id"], ["record_id"]
    )
    return per_voter.drop("record_id")


def _read_ballot_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return stream_table(
        spark, data_dir, "ballot_records", BALLOT_SCHEMA, pace.files_per_batch
    )
