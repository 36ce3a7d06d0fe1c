"""Turnout score computation.

An election's weight is the share of eligible voters who did not vote in it. A voter's
``weighted_turnout`` is the sum of the weights of the elections they voted in, and their
``normalized_turnout`` is that sum divided by the maximum in their cohort.

Weights and cohort maxima are small aggregates that are joined back to the voters. The voters are
shuffled only if there are too many groups to broadcast, in which case large groups are salted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, try_divide

from rollscore.elections import Calendar, Election
from rollscore.functions.election_sets import VoteBitset
from rollscore.functions.sql_text import array_sql, quote, quote_all, total
from rollscore.functions.voters import format_effective_date, year_of_birth
from rollscore.operators.history import profiles, with_history
from rollscore.operators.relational import evaluate_once, left_join_groups
from rollscore.operators.selection import validate_and_filter_voters
from rollscore.sources.folders import materialize
from rollscore.sources.parameters import create_local_df
from rollscore.spec import ScoringSpec

SCORE_COLUMNS = ("effective_reg_date", "weighted_turnout", "normalized_turnout")
# Above this many possible profiles, pre-aggregating by profile could shuffle about as many rows as
# there are voters. Fitting then skips that step and scans the voters twice instead of once.
MAX_PROFILES = 2**27


@dataclass(frozen=True)
class Grouping:
    """A grouping key for voters. Null values form their own group.

    ``at_most`` is an optional, data-independent upper bound on the column's cardinality. If set,
    fitting stays lazy. Otherwise the per-group table is materialized and counted to choose a
    join strategy.
    """

    column: str
    at_most: int | None = None


# Years 1 to 9999, plus null.
BIRTH_YEAR = Grouping("year_of_birth", at_most=10_000)
REGISTRATION_DAY = Grouping("registered_on")


def registration_cohort(calendar: Calendar) -> Grouping:
    """Group by effective registration date, which is the date of an election or today."""
    return Grouping("effective_reg_date", at_most=len(calendar) + 1)


@dataclass(frozen=True)
class ScoreModel:
    """Election weights and cohort maxima used to score any vote history.

    Attributes:
        weights: One row per ``within`` group, or a single row, with ``_weights`` in calendar
            order. An election with no eligible voters has weight 0.
        maxima: One row per cohort (and group), with ``cohort_size`` and ``max_weighted_turnout``.
        cohort: The grouping within which scores are normalized.
        within: An optional grouping whose groups are scored independently of each other.
    """

    calendar: Calendar
    weights: DataFrame
    maxima: DataFrame
    cohort: Grouping
    within: Grouping | None = None

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        calendar: Calendar,
        cohort: Grouping | None = None,
        within: Grouping | None = None,
    ) -> ScoreModel:
        """Fit a model to a history with one row per voter."""
        groupings = _groupings(cohort or registration_cohort(calendar), within)
        max_groups = _max_group_count(groupings)
        if (
            max_groups is not None
            and max_groups * 2 ** (len(calendar) + 1) <= MAX_PROFILES
        ):
            extra_keys = [
                g.column for g in groupings if g.column != "effective_reg_date"
            ]
            profile_counts = profiles(history, calendar, *quote_all(extra_keys))
        else:
            profile_counts = history.withColumn("records", lit(1))
        return cls.fit_profiles(profile_counts, calendar, cohort, within)

    @classmethod
    def fit_profiles(
        cls,
        profile_counts: DataFrame,
        calendar: Calendar,
        cohort: Grouping | None = None,
        within: Grouping | None = None,
    ) -> ScoreModel:
        """Fit a model to pre-aggregated histories, each representing ``records`` voters."""
        cohort = cohort or registration_cohort(calendar)
        groupings = _groupings(cohort, within)
        weights = _compute_election_weights(profile_counts, calendar, within)
        if within is not None and within.at_most is None:
            weights = materialize(weights)
        weighted_history = _with_weighted_turnout(
            profile_counts, calendar, weights, within
        )
        maxima = compute_cohort_maxima(weighted_history, groupings)
        if _max_group_count(groupings) is None:
            maxima = materialize(maxima)
        return cls(calendar, weights, maxima, cohort, within)

    @classmethod
    def fit_maxima(
        cls,
        profile_counts: DataFrame,
        calendar: Calendar,
        weights: Sequence[float],
        cohort: Grouping | None = None,
    ) -> ScoreModel:
        """Like ``fit_profiles``, but with precomputed election ``weights``."""
        cohort = cohort or registration_cohort(calendar)
        weights_df = create_weights_df(profile_counts.sparkSession, weights)
        maxima = compute_cohort_maxima(
            _with_weighted_turnout(profile_counts, calendar, weights_df, None), [cohort]
        )
        return cls(
            calendar,
            weights_df,
            maxima if cohort.at_most else materialize(maxima),
            cohort,
        )

    def weight(self, election: Election) -> str:
        """Return the SQL for an election's weight, valid on ``weights`` or ``weigh`` output."""
        return _weight_sql(self.calendar, election)

    def weighted_vote(self, election: Election) -> str:
        """Return the SQL for a cleaned vote times its weight, valid on ``weigh`` output."""
        return (
            f"{VoteBitset(self.calendar).cleaned(election)} * {self.weight(election)}"
        )

    def weigh(self, history: DataFrame) -> DataFrame:
        """Add ``weighted_turnout``, the weighted sum of each row's votes."""
        return _with_weighted_turnout(history, self.calendar, self.weights, self.within)

    def score(self, history: DataFrame) -> DataFrame:
        """Add ``weighted_turnout``, ``normalized_turnout`` and the cohort's size and maximum."""
        return normalize(
            self.weigh(history), self.maxima, _groupings(self.cohort, self.within)
        )


def score(
    voters: DataFrame,
    spec: ScoringSpec,
    cohort: Grouping | None = None,
    within: Grouping | None = None,
) -> DataFrame:
    """Score voters in the spec's parties relative to each other, preserving all input columns.

    Adds ``registered_on``, ``effective_reg_date``, ``n_eligible``, ``n_voted``,
    ``weighted_turnout``, ``cohort_size``, ``max_weighted_turnout`` and ``normalized_turnout``.
    """
    history = with_history(validate_and_filter_voters(voters, spec), spec)
    scored = ScoreModel.fit(history, spec.calendar, cohort, within).score(history)
    return drop_internal_columns(scored, spec.calendar)


def drop_internal_columns(scored: DataFrame, calendar: Calendar) -> DataFrame:
    """Drop the internal weight and vote bitset columns from scored rows."""
    return scored.drop("_weights", *VoteBitset(calendar).columns)


def score_profiles(profile_counts: DataFrame, calendar: Calendar) -> DataFrame:
    """Score pre-aggregated profiles. All records with the same profile share one score."""
    return ScoreModel.fit_profiles(profile_counts, calendar).score(profile_counts)


def score_sheet(
    voters: DataFrame,
    spec: ScoringSpec,
    keep: Sequence[str] = (),
    model: ScoreModel | None = None,
    counts: bool = False,
) -> DataFrame:
    """Like ``score``, but output every intermediate column after the ``keep`` and spec columns.

    If ``model`` is omitted, one is fitted to these voters. If ``counts`` is true, ``n_eligible``
    and ``n_voted`` are appended.
    """
    voters = validate_and_filter_voters(voters, spec)
    calendar = spec.calendar
    votes = VoteBitset(spec.calendar)
    # Copy the input columns to temporary aliases to avoid name collisions with history columns.
    input_aliases = {
        f"_input_{i}": quote(name) for i, name in enumerate([*keep, *spec.columns])
    }
    aliased_voters = voters.selectExpr(
        "*", *(f"{name} AS {alias}" for alias, name in input_aliases.items())
    )
    history = with_history(
        evaluate_once(aliased_voters, year_of_birth=year_of_birth(spec)), spec
    )
    model = model or ScoreModel.fit(with_history(voters, spec), calendar)
    scored = model.score(history).withColumn(
        "effective_reg_date", format_effective_date(spec)
    )
    return scored.selectExpr(
        *(f"{alias} AS {name}" for alias, name in input_aliases.items()),
        "year_of_birth",
        "effective_reg_date",
        *(f"{votes.cleaned(e)} AS {quote(e.cleaned)}" for e in calendar),
        *(f"{model.weighted_vote(e)} AS {quote(e.weighted)}" for e in calendar),
        "weighted_turnout",
        "normalized_turnout",
        *(("n_eligible", "n_voted") if counts else ()),
    )


def derived_columns(calendar: Calendar) -> list[str]:
    """Return the columns that follow the input columns in a score sheet, in order."""
    return [
        "year_of_birth",
        "effective_reg_date",
        *calendar.cleaned,
        *calendar.weighted,
        "weighted_turnout",
        "normalized_turnout",
    ]


def create_weights_df(spark: SparkSession, weights: Sequence[float]) -> DataFrame:
    """Create a single-row ``ScoreModel.weights`` DataFrame from weights in calendar order."""
    return create_local_df(spark, [[list(weights)]], "_weights array<double>")


def compute_cohort_maxima(
    weighted_history: DataFrame, groupings: Sequence[Grouping]
) -> DataFrame:
    """Return each cohort's size (the sum of ``records``) and maximum ``weighted_turnout``."""
    return weighted_history.groupBy(
        *(quote(grouping.column) for grouping in groupings)
    ).agg(
        F.sum("records").alias("cohort_size"),
        F.max("weighted_turnout").alias("max_weighted_turnout"),
    )


def normalize(
    weighted_history: DataFrame, maxima: DataFrame, groupings: Sequence[Grouping]
) -> DataFrame:
    """Divide ``weighted_turnout`` by the cohort maximum; null if the maximum is 0 or missing."""
    join_keys = [grouping.column for grouping in groupings]
    history = weighted_history.drop("cohort_size", "max_weighted_turnout")
    return left_join_groups(
        history, maxima, join_keys, _max_group_count(groupings)
    ).withColumn(
        "normalized_turnout", try_divide("weighted_turnout", "max_weighted_turnout")
    )


def _compute_election_weights(
    profile_counts: DataFrame, calendar: Calendar, within: Grouping | None
) -> DataFrame:
    weight_exprs = (
        f"coalesce(1 - {rate}, 0)"
        for rate in map(VoteBitset(calendar).turnout_rate, calendar)
    )
    grouped = (
        profile_counts.groupBy(quote(within.column))
        if within
        else profile_counts.groupBy()
    )
    return grouped.agg(expr(array_sql(weight_exprs, "DOUBLE")).alias("_weights"))


def _with_weighted_turnout(
    history: DataFrame, calendar: Calendar, weights: DataFrame, within: Grouping | None
) -> DataFrame:
    if within is None:
        history_with_weights = history.withColumn("_weights", weights.scalar())
    else:
        history_with_weights = left_join_groups(
            history, weights, [within.column], within.at_most
        )
    votes = VoteBitset(calendar)
    sum_sql = total(f"{votes.bit(e)} * {_weight_sql(calendar, e)}" for e in calendar)
    return evaluate_once(
        history_with_weights, weighted_turnout=expr(f"float({sum_sql})")
    )


def _weight_sql(calendar: Calendar, election: Election) -> str:
    return f"get(_weights, {calendar.index(election)})"


def _groupings(cohort: Grouping, within: Grouping | None) -> list[Grouping]:
    return [within, cohort] if within else [cohort]


def _max_group_count(groupings: Sequence[Grouping]) -> int | None:
    bounds = [grouping.at_most for grouping in groupings]
    return None if None in bounds else math.prod(bounds)
