"""Jobs that process the two feeds that keep the roll current: registration updates and ballots.

These jobs maintain the entire roll, so they ignore the spec's party filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from rollscore.elections import Calendar
from rollscore.functions.cells import is_one_of
from rollscore.functions.sql_text import quote
from rollscore.operators import imputation, roll
from rollscore.operators.condensed import (
    condense,
    score_condensed,
    with_condensed_history,
    with_scores,
)
from rollscore.operators.history import unpivot_elections
from rollscore.operators.linking import merge_by_person, resolve_persons
from rollscore.operators.long_history import score_ballots
from rollscore.operators.relational import salted_join, with_join_hint
from rollscore.operators.scoring import SCORE_COLUMNS
from rollscore.sources.folders import materialize
from rollscore.sources.parameters import create_local_df
from rollscore.sources.published import get_output_table
from rollscore.sources.warehouse import (
    BALLOT_ELECTIONS,
    EXPORTED_ON,
    ROLL,
    build_calendar,
    read_roll,
    read_table,
)
from rollscore.spec import ScoringSpec

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8%, lower for small groups.
SKETCH_BITS = 14

_DAY_ROLL = (
    "election string, voter_id string, on_roll boolean, voted boolean, county_id bigint, "
    "party string"
)


def merge_roll_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
) -> DataFrame:
    """Merge registration inserts, updates and deletes into the stored roll; return active rows.

    The first run initializes the roll with each voter's latest record. The merge is idempotent
    and order-independent, whether the feed is applied in full or in batches.
    """
    columns = ["county_id", "party", "dob", "reg_date", *spec.calendar.names]
    table = get_output_table(spark, output, "roll")
    if not table.versions:
        table.publish(
            roll.initialize_roll(
                read_roll(spark, data_dir, "voter_file", spec), columns
            )
        )
    updates = roll.updates_to_roll_rows(
        read_roll(spark, data_dir, "roll_updates", spec), columns
    )
    merged = table.publish(roll.apply_updates(table.read(), updates))
    return merged.where("NOT removed").select(
        "voter_id", *map(quote, columns), "update_id"
    )


def rescore_updated_roll(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored scores after roll updates, and return each voter's old and new score.

    Version 0 of the table holds the scores of the exported roll. Any update can change the weights
    and cohort maxima, so a refresh rewrites every active voter, not only those in the feed.
    """
    columns = [spec.reg_date_column, *spec.calendar.names]
    snapshot = roll.initialize_roll(
        read_roll(spark, data_dir, "voter_file", spec), columns
    )
    updates = roll.updates_to_roll_rows(
        read_roll(spark, data_dir, "roll_updates", spec), columns
    )
    old_roll = materialize(condense(snapshot, spec, roll.CDC_COLUMNS))
    condensed_updates = condense(updates, spec, roll.CDC_COLUMNS)

    table = get_output_table(spark, output, "roll-scores")
    if not table.versions:
        table.publish(
            score_condensed(old_roll, spec).select("voter_id", *SCORE_COLUMNS)
        )
    new_roll = materialize(
        roll.apply_updates(old_roll, condensed_updates).where("NOT removed")
    )
    table.publish(score_condensed(new_roll, spec).select("voter_id", *SCORE_COLUMNS))

    old_scores = table.read(0).selectExpr(
        "voter_id", "true AS before", "normalized_turnout AS old_score"
    )
    new_scores = table.read().selectExpr(
        "voter_id", "true AS after", "normalized_turnout AS new_score"
    )
    status_sql = "CASE WHEN before AND after THEN 'kept' WHEN after THEN 'added' ELSE 'removed' END"
    comparison = old_scores.join(new_scores, "voter_id", "full")
    return comparison.selectExpr(
        "voter_id", f"{status_sql} AS status", "old_score", "new_score"
    )


def widen_ballot_history(
    spark: SparkSession,
    data_dir: str,
    *,
    elections: Sequence[str] = BALLOT_ELECTIONS,
    output: str | None = None,
) -> DataFrame:
    """Pivot the ballot feed into the ``history`` table: one row per voter, one column per election.

    Records with a null voter ID or an unknown election go to ``quarantine`` with the reason.
    """
    ballots = read_table(spark, data_dir, "ballot_records")
    tables = get_output_table(spark, output, "ballot-history")
    reason_sql = "IF(voter_id IS NULL, 'no_voter_id', 'unknown_election') AS problem"
    invalid_ballots = ballots.where(f"NOT {roll.valid_ballot_condition(elections)}")
    tables.child("quarantine").publish(invalid_ballots.selectExpr("*", reason_sql))
    return tables.child("history").publish(roll.pivot_ballots(ballots, elections))


def rescore_after_new_elections(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
) -> DataFrame:
    """Add elections held since the export from the ballot feed, and rescore all voters.

    Publishes the extended ``voter_file`` and ``scores`` tables. Both are rebuilt from the export,
    so reruns do not duplicate columns or rows.
    """
    snapshot = read_roll(spark, data_dir, "voter_file", spec)
    new_elections = _read_elections_after(spark, data_dir, spec.calendar[-1].held_on)
    extended_roll = snapshot.drop(*new_elections.names)
    if new_elections:
        new_votes = roll.pivot_ballots(
            read_table(spark, data_dir, "ballot_records"), new_elections.names
        )
        extended_roll = salted_join(
            extended_roll, new_votes, ["voter_id"], spread_by=["record_id"]
        )

    tables = get_output_table(spark, output, "new-elections")
    voters = tables.child("voter_file").publish(extended_roll)
    extended_spec = spec.with_calendar(Calendar([*spec.calendar, *new_elections]))
    condensed = materialize(condense(voters, extended_spec, ["record_id"]))
    scored = with_scores(
        condensed,
        extended_spec,
        previous_score=spec.calendar,
        normalized_turnout=extended_spec.calendar,
    )
    scores = scored.select("record_id", *SCORE_COLUMNS, "previous_score")
    return tables.child("scores").publish(scores)


def refresh_current_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
) -> DataFrame:
    """Score and impute rates for every currently registered person, from the export and all feeds.

    Applies roll updates, adds new elections and merges linked registrations into one row per
    person, with the attributes of their latest registration. Each run is a full refresh that
    starts from the export.
    """
    voter_columns = ["voter_id", "county_id", "party"]
    columns = [*voter_columns[1:], spec.reg_date_column, *spec.calendar.names]
    snapshot = roll.initialize_roll(
        read_roll(spark, data_dir, "voter_file", spec), columns
    )
    updates = roll.updates_to_roll_rows(
        read_roll(spark, data_dir, "roll_updates", spec), columns
    )
    current_roll = roll.apply_updates(snapshot, updates).where("NOT removed")
    if new_elections := _read_elections_after(
        spark, data_dir, spec.calendar[-1].held_on
    ):
        new_votes = roll.pivot_ballots(
            read_table(spark, data_dir, "ballot_records"), new_elections.names
        )
        current_roll = current_roll.join(new_votes, "voter_id", "left")

    extended_spec = replace(
        spec, calendar=Calendar([*spec.calendar, *new_elections]), party_column="party"
    )
    person_ids = resolve_persons(read_table(spark, data_dir, "voter_id_links"))
    registrations = condense(current_roll, extended_spec, voter_columns).join(
        person_ids, "voter_id", "left"
    )
    persons = materialize(merge_by_person(registrations, extended_spec, voter_columns))
    history = with_condensed_history(
        persons.withColumnRenamed("records", "registrations"), extended_spec
    )
    imputed, _ = imputation.impute_history(history, extended_spec)
    scores = imputed.select(
        "person_id",
        *voter_columns,
        "registrations",
        "n_eligible",
        "n_voted",
        "normalized_turnout",
        "imputed_turnout_rate",
        "score_source",
    )
    return get_output_table(spark, output, "current-scores").publish(scores)


def rebuild_election_day_rolls(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    exported_on: date = EXPORTED_ON,
    output: str | None = None,
) -> DataFrame:
    """Publish a point-in-time roll for each election since the export, flagging who voted.

    This gives accurate turnout denominators and exposes votes from IDs that were not on the roll.
    An update applies from its effective date in UTC, even if it arrived late.
    """
    calendar = _read_elections_after(spark, data_dir, exported_on)
    if not calendar:
        return create_local_df(spark, [], _DAY_ROLL)
    rolls = roll.election_day_rolls(
        read_roll(spark, data_dir, "voter_file", spec),
        read_roll(spark, data_dir, "roll_updates", spec),
        read_table(spark, data_dir, "ballot_records"),
        spec.with_calendar(calendar),
    )
    table = get_output_table(spark, output, "election-day-rolls")
    return table.publish(rolls, folder_by=["election"]).select(*rolls.columns)


def score_long_history(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Score voters using only votes from the ballot feed, over all known elections it contains."""
    ballots = read_table(spark, data_dir, "ballot_records")
    feed_elections = ballots.select("election").distinct()
    calendar = build_calendar(
        read_table(spark, data_dir, "elections").join(
            feed_elections, "election", "semi"
        )
    )
    records = read_roll(spark, data_dir, "voter_file", spec)
    voters = roll.newest_records(records, [spec.reg_date_column])
    return score_ballots(voters, ballots, spec.with_calendar(calendar)).select(
        "voter_id",
        "effective_reg_date",
        "n_eligible",
        "n_voted",
        "weighted_turnout",
        "normalized_turnout",
    )


def reconcile_history_with_ballots(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    elections: Sequence[str] = BALLOT_ELECTIONS,
) -> DataFrame:
    """Find vote mismatches between the voter file and the ballot feed in elections both cover."""
    common_elections = Calendar(
        election for election in spec.calendar if election.name in elections
    )
    records = read_roll(spark, data_dir, "voter_file", spec).where(
        "voter_id IS NOT NULL"
    )
    file_votes = records.groupBy("voter_id").agg(
        *(
            expr(f"any({is_one_of(name, spec.voted_values)})").alias(name)
            for name in common_elections.names
        )
    )
    feed_votes = roll.pivot_ballots(
        read_table(spark, data_dir, "ballot_records"), common_elections.names
    )
    comparison = unpivot_elections(
        file_votes.alias("file").join(feed_votes.alias("feed"), "voter_id", "full"),
        common_elections,
        keep=["voter_id"],
        file_vote=lambda election: f"file.{quote(election.name)}",
        feed_code=lambda election: f"feed.{quote(election.name)}",
    )
    mismatch_sql = f"(file_vote IS TRUE) != {is_one_of('feed_code', spec.voted_values)}"
    finding_sql = """
        CASE WHEN file_vote THEN 'file_only'
             WHEN NOT file_vote THEN 'feed_only'
             ELSE 'not_on_roll' END"""
    return comparison.where(mismatch_sql).selectExpr(
        "voter_id", "election", f"{finding_sql} AS finding", "feed_code"
    )


def approx_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct voter counts in the ballot feed per election and county, and in total.

    One HyperLogLog sketch is built per election and county; the totals merge those sketches.
    """
    ballots = read_table(spark, data_dir, "ballot_records").where(
        "voter_id IS NOT NULL"
    )
    valid_ballots = ballots.join(
        with_join_hint(read_table(spark, data_dir, "elections")), "election", "semi"
    )
    # Hash the ID first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("voter_id"), SKETCH_BITS)
    level_sql = """
        CASE WHEN grouping(election) = 0 AND grouping(county_id) = 0 THEN 'election_county'
             WHEN grouping(election) = 0 THEN 'election'
             WHEN grouping(county_id) = 0 THEN 'county'
             ELSE 'all' END"""
    return (
        valid_ballots.groupBy("election", "county_id")
        .agg(count("*").alias("records"), sketch.alias("sketch"))
        .cube("election", "county_id")
        .agg(
            expr(level_sql).alias("level"),
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("voters"),
        )
        .select("level", "election", "county_id", "records", "voters")
    )


def _read_elections_after(spark: SparkSession, data_dir: str, day: date) -> Calendar:
    all_elections = build_calendar(read_table(spark, data_dir, "elections"))
    return Calendar(election for election in all_elections if election.held_on > day)
