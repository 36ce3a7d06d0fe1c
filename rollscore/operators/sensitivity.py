"""Leave-one-out analysis of how sensitive scores are to each election."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rollscore.functions.sql_text import date_literal, first_match
from rollscore.operators.condensed import (
    bitset_columns,
    condense,
    with_condensed_history,
)
from rollscore.operators.history import profile_columns
from rollscore.operators.scoring import Grouping, ScoreModel, score_profiles
from rollscore.sources.folders import materialize
from rollscore.spec import ScoringSpec


def compute_leave_one_out_scores(voters: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Rescore the roll with each election excluded in turn; ``left_out`` is its calendar index.

    Each row represents ``records`` voters and holds their ``full_score`` and ``reduced_score``.
    The roll is scanned once; all variants are computed from the aggregated counts.
    """
    calendar = spec.calendar
    pattern_counts = materialize(_count_by_vote_pattern(voters, spec))
    full_scores = score_profiles(with_condensed_history(pattern_counts, spec), calendar)
    exploded = full_scores.selectExpr(
        *pattern_counts.columns,
        "normalized_turnout AS full_score",
        f"explode(sequence(0, {len(calendar) - 1})) AS left_out",
    )
    # An election with no vote records adds nothing to any sum, so masking it is the same as
    # removing it from the calendar.
    masked_history = with_condensed_history(
        exploded,
        spec,
        counts=lambda election: f"left_out != {calendar.index(election)}",
    )
    grouped = masked_history.groupBy(
        "left_out", "full_score", *profile_columns(calendar)
    )
    variants = materialize(grouped.agg(F.sum("records").alias("records")))
    model = ScoreModel.fit_profiles(
        variants, calendar, within=Grouping("left_out", len(calendar))
    )
    return model.score(variants).selectExpr(
        "left_out", "records", "full_score", "normalized_turnout AS reduced_score"
    )


def _count_by_vote_pattern(voters: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Count voters by vote pattern and the first election date on or after their registration."""
    date_literals = map(date_literal, [*spec.calendar.dates, date.max])
    first_date_sql = first_match(
        ((f"registered_on <= {day}", day) for day in date_literals), "NULL"
    )
    return (
        condense(voters, spec)
        .withColumn("registered_on", expr(first_date_sql))
        .groupBy("registered_on", *bitset_columns(spec))
        .agg(count("*").alias("records"))
    )
