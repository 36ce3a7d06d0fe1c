"""Scoring from long-format ballots, with a plan whose width is independent of the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, size

from rollscore.elections import Calendar
from rollscore.functions.cells import is_one_of, is_recorded
from rollscore.functions.sql_text import array_sql, date_literal, text_literal
from rollscore.functions.voters import registration_date
from rollscore.operators.history import with_eligibility
from rollscore.operators.roll import get_latest_ballots
from rollscore.operators.scoring import (
    compute_cohort_maxima,
    normalize,
    registration_cohort,
)
from rollscore.sources.folders import materialize
from rollscore.spec import ScoringSpec


def score_ballots(roll: DataFrame, ballots: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Score a roll (one row per ``voter_id``) from ballot records.

    A voter is eligible for every election from some calendar index onward, so the cost scales
    with the number of ballots cast and no rows are generated for skipped elections.
    """
    history = materialize(_history(roll, ballots, spec))
    weights = array_sql(f"{weight!r}D" for weight in _weights(history, spec.calendar))
    points_sql = (
        f"aggregate(votes, 0D, (points, position) -> points + {weights}[position])"
    )
    scored = history.selectExpr(
        "*", f"float({points_sql}) AS weighted_turnout", "1 AS records"
    )
    cohort = [registration_cohort(spec.calendar)]
    return normalize(scored, compute_cohort_maxima(scored, cohort), cohort).drop(
        "votes", "records"
    )


def _history(roll: DataFrame, ballots: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Return each voter's counts and ``votes``, the calendar indices of elections they voted in."""
    calendar = spec.calendar
    truncate_date = spec.reg_date_format.coarsen
    election_names = array_sql(map(text_literal, calendar.names), "STRING")
    cohorts = array_sql(
        date_literal(truncate_date(day)) for day in [*calendar.dates, spec.today]
    )

    indexed_ballots = get_latest_ballots(ballots, calendar.names).selectExpr(
        "*", f"int(array_position({election_names}, election)) - 1 AS position"
    )
    # Ballots are deduplicated per voter and election, so the calendar length bounds each list.
    voted = is_one_of("vote_code", spec.voted_values)
    by_voter = indexed_ballots.groupBy("voter_id").agg(
        expr(
            f"min(position) FILTER (WHERE {is_recorded('vote_code')}) AS first_record"
        ),
        expr(
            f"sort_array(collect_list(position) FILTER (WHERE {voted})) AS cast_votes"
        ),
    )
    registrations = roll.select(
        "voter_id", registration_date(spec).alias("registered_on")
    )
    joined = registrations.join(by_voter, "voter_id", "left").withColumn(
        "effective_reg_date",
        expr(f"{cohorts}[coalesce(first_record, {len(calendar)})]"),
    )
    eligible_votes = (
        f"filter(cast_votes, position -> position >= {len(calendar)} - n_eligible)"
    )
    return (
        with_eligibility(joined, calendar)
        .withColumn("votes", expr(f"coalesce({eligible_votes}, array())"))
        .withColumn("n_voted", size("votes"))
        .select("voter_id", "effective_reg_date", "n_eligible", "n_voted", "votes")
    )


def _weights(history: DataFrame, calendar: Calendar) -> list[float]:
    """Compute election weights by collecting two aggregates of about one row per election each."""
    vote_counts = dict(
        history.select(explode("votes").alias("at")).groupBy("at").count().collect()
    )
    voters_by_n_eligible = dict(history.groupBy("n_eligible").count().collect())
    weights, eligible_count = [], 0
    for position in range(len(calendar)):
        eligible_count += voters_by_n_eligible.get(len(calendar) - position, 0)
        weights.append(
            1 - vote_counts.get(position, 0) / eligible_count if eligible_count else 0.0
        )
    return weights
