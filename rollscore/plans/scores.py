"""Jobs that score the voter file."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from urllib.parse import quote as url_quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from rollscore.functions.election_sets import VoteBitset
from rollscore.functions.sql_text import quote
from rollscore.functions.voters import format_effective_date, year_of_birth
from rollscore.operators import checks
from rollscore.operators.condensed import condense, score_condensed, with_scores
from rollscore.operators.history import unpivot_elections, profile_columns, with_history
from rollscore.operators.relational import with_join_hint, union_all
from rollscore.operators.scoring import (
    BIRTH_YEAR,
    REGISTRATION_DAY,
    SCORE_COLUMNS,
    Grouping,
    ScoreModel,
    score,
    score_sheet,
)
from rollscore.runtime import run_concurrently
from rollscore.sources.folders import materialize
from rollscore.sources.parameters import collect_parameter_rows
from rollscore.sources.published import PublishedTable, get_output_table
from rollscore.sources.warehouse import GENERAL, PRIMARY, ROLL, read_table, read_voters
from rollscore.spec import ScoringSpec

log = logging.getLogger(__name__)

MAJOR_PARTY_ROLL = replace(ROLL, parties=("AMBER", "COBALT"))
UNKNOWN_STATE = "unknown"


def score_voter_file(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
) -> DataFrame:
    """Score every record and publish its cleaned votes, weighted votes, weighted sum and score.

    Duplicate rows, invalid birth dates and elections without voters are logged, not rejected.
    """
    voters = read_table(spark, data_dir, "voter_file")
    audit, model = checks.audit_and_fit(voters, spec)
    audit.report("voter_file")
    scored = score_sheet(voters, spec, keep=["record_id"], model=model)
    return get_output_table(spark, output, "scores").publish(scored)


def prepare_voter_file(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = MAJOR_PARTY_ROLL,
    output: str | None = None,
) -> DataFrame:
    """Publish the staging table for scoring, flagging invalid rows in the ``problem`` column."""
    voters = read_table(spark, data_dir, "voter_file")
    table = get_output_table(spark, output, "prepared")
    return checks.stage_voters(voters, spec, table.publish, "voter_file")


def score_selected_parties(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = MAJOR_PARTY_ROLL,
    output: str | None = None,
) -> DataFrame:
    """Score the voters of the selected parties as a single population.

    Duplicates and rows with invalid birth dates are written to ``quarantine`` with the rejection
    reason. Valid rows are scored and written to ``scores``.
    """
    output_root = get_output_table(spark, output, "party-scores")
    voters = read_table(spark, data_dir, "voter_file")
    staged = checks.stage_voters(voters, spec, materialize, "voter_file")
    output_root.child("quarantine").publish(staged.where("problem IS NOT NULL"))
    scored = score(staged.where("problem IS NULL"), spec)
    formatted = scored.withColumn("effective_reg_date", format_effective_date(spec))
    voter_columns = map(
        quote, ["record_id", spec.id_column, spec.party_column, "year_of_birth"]
    )
    return output_root.child("scores").publish(
        formatted.select(*voter_columns, *SCORE_COLUMNS)
    )


def weighted_votes_long(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Return weighted votes in long format, with one row per record and eligible election."""
    history = with_history(read_voters(spark, data_dir, spec), spec)
    model = ScoreModel.fit(history, spec.calendar)
    votes = unpivot_elections(
        model.weigh(history),
        spec.calendar,
        keep=["record_id"],
        vote=lambda election: quote(election.name),
        cleaned=VoteBitset(spec.calendar).cleaned,
        weighted=model.weighted_vote,
    )
    return votes.where("cleaned IS NOT NULL")


def score_by_birth_year(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Score voters, normalizing by birth year instead of by registration cohort."""
    voters = read_voters(spark, data_dir, spec)
    scored = score(
        voters.withColumn("year_of_birth", year_of_birth(spec)), spec, cohort=BIRTH_YEAR
    )
    return scored.select(
        "record_id", "year_of_birth", "weighted_turnout", "normalized_turnout"
    )


def score_by_registration_date(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Score voters against others who registered on the same day."""
    voters = read_voters(spark, data_dir, spec)
    return score(voters, spec, cohort=REGISTRATION_DAY).select(
        "record_id",
        "registered_on",
        "cohort_size",
        "weighted_turnout",
        "normalized_turnout",
    )


def score_within_counties(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Score each county independently, so that a missing upload does not lower any voter's rank."""
    scored = score(
        read_voters(spark, data_dir, spec), spec, within=Grouping("county_id")
    )
    return scored.select("record_id", "county_id", *SCORE_COLUMNS)


def score_by_election_kind(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Compute separate general-election and primary-election scores for each record."""
    scored = with_scores(
        _load_condensed_voters(spark, data_dir, spec),
        spec,
        general_score=spec.calendar.of_kind(GENERAL),
        primary_score=spec.calendar.of_kind(PRIMARY),
    )
    return scored.select("record_id", "general_score", "primary_score")


def score_as_of_each_general(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill point-in-time scores as of the day before each general election except the first.

    Each cutoff is published as a separate table, so passing ``cutoffs`` recomputes only those.
    """
    voters = _load_condensed_voters(spark, data_dir, spec)
    output_root = get_output_table(spark, output, "score-history")

    def backfill(cutoff: date) -> DataFrame:
        scored = score_condensed(voters, spec, spec.calendar.before(cutoff))
        snapshot = scored.withColumn("cutoff", lit(cutoff)).select(
            "record_id",
            "cutoff",
            "n_eligible",
            "weighted_turnout",
            "normalized_turnout",
        )
        return output_root.child(f"cutoff={cutoff}").publish(snapshot)

    cutoffs = cutoffs or spec.calendar.of_kind(GENERAL).dates[1:]
    return union_all(run_concurrently(spark, backfill, sorted(set(cutoffs))))


def publish_state_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ScoringSpec = ROLL,
    output: str | None = None,
    redo: Collection[str] = (),
) -> DataFrame:
    """Score each state independently and publish one table per state.

    States already published to ``output`` are skipped unless listed in ``redo``, so an interrupted
    run can resume. Records without a known county are assigned to the state ``unknown``.
    """
    counties = read_table(spark, data_dir, "counties").select("county_id", "state")
    states = {
        UNKNOWN_STATE,
        *(row.state for row in collect_parameter_rows(counties[["state"]].distinct())),
    }
    output_root = get_output_table(spark, output, "state-scores")
    tables = {
        state: output_root.child(f"state={url_quote(state, safe='')}")
        for state in sorted(states)
    }
    if pending := {
        s: table for s, table in tables.items() if s in redo or not table.versions
    }:
        log.info("scoring the states %s", ", ".join(pending))
        voters = read_voters(spark, data_dir, spec).join(
            with_join_hint(counties), "county_id", "left"
        )
        _score_states(voters.fillna({"state": UNKNOWN_STATE}), spec, pending)
    return union_all(table.read() for table in tables.values())


def _score_states(
    voters: DataFrame, spec: ScoringSpec, tables: dict[str, PublishedTable]
) -> None:
    """Partition histories by state in one scan, then score and publish each state's partition."""
    states = list(tables)
    history = with_history(voters.where(col("state").isin(states)), spec)
    indexed = history.withColumn("number", array_position(lit(states), col("state")))
    partitioned = materialize(
        indexed.select("record_id", "state", *profile_columns(spec.calendar), "number"),
        folder_by=["number"],
    )

    def publish_state(state: str) -> None:
        state_history = partitioned.where(col("number") == states.index(state) + 1)
        scored = ScoreModel.fit(state_history, spec.calendar).score(state_history)
        tables[state].publish(scored.select("record_id", "state", *SCORE_COLUMNS))

    run_concurrently(voters.sparkSession, publish_state, states)


def _load_condensed_voters(
    spark: SparkSession, data_dir: str, spec: ScoringSpec
) -> DataFrame:
    return materialize(
        condense(read_voters(spark, data_dir, spec), spec, ["record_id"])
    )
