"""Build the voter roll (one row per voter) and maintain it from update and ballot feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct

from rollscore.elections import Election
from rollscore.functions.cells import is_one_of
from rollscore.functions.dates import to_utc_date
from rollscore.functions.sql_text import date_literal, quote, quote_all, text_literal
from rollscore.operators.history import per_election_totals
from rollscore.operators.relational import (
    aggregate_with_scaled_partitions,
    latest,
    latest_of_wide,
)
from rollscore.spec import ScoringSpec

# Sort keys for keeping the latest update per voter and the latest ballot per voter and election.
UPDATE_ORDER = ("changed_at", "update_id")
BALLOT_ORDER = ("received_at", "ballot_id")
IS_REMOVAL = "change_type = 'remove'"
# Key and CDC metadata columns present in every roll, alongside the voter attributes.
CDC_COLUMNS = ("voter_id", "update_id", "changed_at", "removed")


def newest_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``voter_id`` and ``columns`` from the latest record for each voter."""
    valid_records = records.where("voter_id IS NOT NULL")
    projected = valid_records.select("voter_id", "record_id", *quote_all(columns))
    return latest_of_wide(projected, ["voter_id"], ["record_id"]).drop("record_id")


def initialize_roll(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the initial roll snapshot, before any updates are applied."""
    return newest_records(records, columns).selectExpr(
        "voter_id",
        "bigint(NULL) AS update_id",
        "CAST(NULL AS TIMESTAMP) AS changed_at",
        "false AS removed",
        *quote_all(columns),
    )


def updates_to_roll_rows(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert updates to the roll schema."""
    return updates.selectExpr(
        "voter_id",
        "update_id",
        "changed_at",
        f"{IS_REMOVAL} AS removed",
        *quote_all(columns),
    )


def get_latest_updates(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest update for each voter in the roll schema. Supports streaming."""
    return latest(updates_to_roll_rows(updates, columns), ["voter_id"], UPDATE_ORDER)


def apply_updates(roll: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``updates_to_roll_rows`` output into a roll, keeping the latest row per voter.

    Runs as a single aggregation. Removed voters are kept as tombstones flagged ``removed``, so a
    late-arriving older update cannot reinsert them.
    """
    return latest_of_wide(roll.unionByName(changes), ["voter_id"], UPDATE_ORDER)


def election_day_rolls(
    records: DataFrame, updates: DataFrame, ballots: DataFrame, spec: ScoringSpec
) -> DataFrame:
    """Return the voters who were ``on_roll`` on election day or ``voted``, for each election.

    The inputs are unioned and aggregated once by voter, keeping the point-in-time roll entry and
    the latest ballot for each election in ``spec``.
    """
    voter_cols = ["voter_id", "county_id", "party"]
    entries = records.selectExpr(
        *voter_cols, "true AS on_roll", "record_id AS update_id"
    ).unionByName(
        updates.selectExpr(*voter_cols, f"NOT {IS_REMOVAL} AS on_roll", *UPDATE_ORDER),
        allowMissingColumns=True,
    )
    votes = ballots.where(valid_ballot_condition(spec.calendar.names)).selectExpr(
        "voter_id",
        "election",
        f"{is_one_of('vote_code', spec.voted_values)} voted",
        *BALLOT_ORDER,
    )

    def entry_as_of_sql(election: Election) -> str:
        is_effective = f"on_roll IS NOT NULL AND nvl(day <= {date_literal(election.held_on)}, true)"
        value = "IF(on_roll, struct(county_id, party), NULL)"
        return f"max_by({value}, IF({is_effective}, struct({', '.join(UPDATE_ORDER)}), NULL))"

    events = entries.withColumn("day", to_utc_date("changed_at")).unionByName(
        votes, True
    )
    aggregate_by_voter = partial(
        per_election_totals,
        calendar=spec.calendar,
        by=["voter_id"],
        entry=entry_as_of_sql,
        voted=lambda election: f"nvl({_latest_ballot_sql('voted', election.name)}, false)",
    )
    valid_events = events.where("voter_id IS NOT NULL")
    snapshots = aggregate_with_scaled_partitions(
        valid_events, "voter_id", aggregate_by_voter
    )
    return snapshots.where("entry IS NOT NULL OR voted").selectExpr(
        "election", "voter_id", "entry IS NOT NULL AS on_roll", "voted", "entry.*"
    )


def valid_ballot_condition(elections: Sequence[str]) -> str:
    """Return a SQL predicate for ballots with a non-null ``voter_id`` in one of ``elections``."""
    return f"(voter_id IS NOT NULL AND {is_one_of('election', elections)})"


def get_latest_ballots(ballots: DataFrame, elections: Sequence[str]) -> DataFrame:
    """Return the latest ``vote_code`` for each ``voter_id`` and ``election``."""
    valid_ballots = ballots.where(valid_ballot_condition(elections))
    latest_code = max_by("vote_code", struct(*BALLOT_ORDER))
    return valid_ballots.groupBy("voter_id", "election").agg(
        latest_code.alias("vote_code")
    )


def pivot_ballots(ballots: DataFrame, elections: Sequence[str]) -> DataFrame:
    """Pivot ballots to one row per voter, with each election's latest vote code as a column.

    Corrections are resolved within the pivot, so only one shuffle is needed.
    """
    agg_exprs = [
        f"{_latest_ballot_sql('vote_code', name)} AS {quote(name)}"
        for name in elections
    ]
    return (
        ballots.where(valid_ballot_condition(elections))
        .groupBy("voter_id")
        .agg(*map(expr, agg_exprs))
    )


def _latest_ballot_sql(column: str, election: str) -> str:
    """Return a SQL aggregate that selects ``column`` from the latest ballot in ``election``."""
    sort_key = f"struct({', '.join(BALLOT_ORDER)})"
    return (
        f"max_by({column}, IF(election = {text_literal(election)}, {sort_key}, NULL))"
    )
