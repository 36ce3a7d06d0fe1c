"""Turnout reports by election, cohort, voter group and voting pattern."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, floor

from rollscore.functions.election_sets import VoteBitset
from rollscore.functions.sql_text import date_literal
from rollscore.functions.voters import year_of_birth
from rollscore.operators.history import (
    unpivot_elections,
    per_election_totals,
    profiles,
    compute_turnout,
    with_history,
)
from rollscore.operators.relational import with_join_hint
from rollscore.operators.scoring import score_profiles
from rollscore.sources.parameters import create_local_df
from rollscore.sources.warehouse import ROLL, read_voters
from rollscore.spec import ScoringSpec


def election_rates_and_weights(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Compute each election's turnout and weight, flagging zero turnout or no eligible voters."""
    election_turnout = compute_turnout(
        _load_history(spark, data_dir, spec),
        spec.calendar,
        election_date=lambda election: date_literal(election.held_on),
        position=lambda election: str(spec.calendar.index(election) + 1),
    )
    warning_expr = """
        CASE WHEN eligible = 0 THEN 'no_eligible_voter'
             WHEN voted = 0 THEN 'zero_turnout' END"""
    return election_turnout.selectExpr(
        "election",
        "election_date",
        "position",
        "eligible",
        "voted",
        "rate",
        "1 - rate AS weight",
        f"{warning_expr} AS warning",
    )


def cohort_maxima(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Compute each cohort's size and the maximum weighted turnout used to normalize its scores."""
    at_max = "weighted_turnout = max_weighted_turnout"
    return (
        _compute_profile_scores(spark, data_dir, spec)
        .groupBy("effective_reg_date")
        .agg(
            expr("sum(records) AS records"),
            expr("max(weighted_turnout) AS max_weighted_turnout"),
            expr(f"sum(IF({at_max}, records, 0)) AS records_at_max"),
            expr("sum(normalized_turnout * records) / sum(records) AS mean_score"),
        )
    )


def vote_pattern_profiles(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Return the distinct voting patterns, with the record count and score of each."""
    return _compute_profile_scores(spark, data_dir, spec).select(
        "effective_reg_date",
        expr(VoteBitset(spec.calendar).pattern()).alias("pattern"),
        "records",
        "weighted_turnout",
        "normalized_turnout",
    )


def turnout_by_party_and_birth_decade(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Compute each election's turnout among eligible voters by party and birth decade."""
    decade = floor(year_of_birth(spec).cast("int") / 10).cast("int") * 10
    history = _load_history(spark, data_dir, spec).withColumn("birth_decade", decade)
    turnout = compute_turnout(
        history, spec.calendar, by=["party", "birth_decade"]
    ).where("eligible > 0")
    return turnout.select(
        "election", "party", "birth_decade", "eligible", "voted", "rate"
    )


def cohort_turnout_by_election(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Compute each cohort's turnout and retention from its effective registration date onward.

    ``still_active`` counts the voters who voted on or after the election's date.
    """
    votes = VoteBitset(spec.calendar)
    cohort_turnout = compute_turnout(
        _load_history(spark, data_dir, spec),
        spec.calendar,
        by=["effective_reg_date"],
        held_on=lambda e: date_literal(e.held_on),
        still_active=lambda e: f"count_if({votes.size(spec.calendar.since(e.held_on))} > 0)",
    )
    return cohort_turnout.where(
        "held_on >= effective_reg_date AND eligible > 0"
    ).select(
        "effective_reg_date", "election", "eligible", "voted", "rate", "still_active"
    )


def election_pair_transitions(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Count turnout transitions for each pair of elections, among voters eligible for both."""
    calendar = spec.calendar
    votes = VoteBitset(spec.calendar)
    pair_keys = ["first_election", "second_election"]
    first_votes = unpivot_elections(
        profiles(_load_history(spark, data_dir, spec), calendar),
        calendar,
        keep=["records", "n_eligible", *votes.columns],
        first_vote=votes.cleaned,
    ).withColumnRenamed("election", "first_election")
    second_totals = per_election_totals(
        first_votes.where("first_vote IS NOT NULL"),
        calendar,
        by=["first_election", "first_vote"],
        voted=lambda election: f"sum(records * {votes.cleaned(election)})",
        stayed=lambda election: f"sum(records * (1 - {votes.cleaned(election)}))",
    ).withColumnRenamed("election", "second_election")

    pairs = create_local_df(
        spark,
        combinations(calendar.names, 2),
        "first_election string, second_election string",
    )
    counts = (
        pairs.join(
            with_join_hint(second_totals, at_most=2 * len(calendar) ** 2),
            pair_keys,
            "left",
        )
        .groupBy(*pair_keys)
        .agg(
            expr("sum(IF(first_vote = 1, voted, 0)) AS voted_both"),
            expr("sum(IF(first_vote = 1, stayed, 0)) AS first_only"),
            expr("sum(IF(first_vote = 0, voted, 0)) AS second_only"),
            expr("sum(IF(first_vote = 0, stayed, 0)) AS voted_neither"),
        )
    )
    return counts.selectExpr(
        "*", "try_divide(voted_both, voted_both + first_only) AS return_rate"
    )


def _load_history(spark: SparkSession, data_dir: str, spec: ScoringSpec) -> DataFrame:
    return with_history(read_voters(spark, data_dir, spec), spec)


def _compute_profile_scores(
    spark: SparkSession, data_dir: str, spec: ScoringSpec
) -> DataFrame:
    return score_profiles(
        profiles(_load_history(spark, data_dir, spec), spec.calendar), spec.calendar
    )
