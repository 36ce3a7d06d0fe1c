"""Vote histories: which elections a voter could take part in, and in which they did.

A history is a table with ``effective_reg_date``, ``n_eligible``, ``n_voted`` and the columns of
``Votes``. Everything that scores or counts voters starts from one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, inline, try_divide

from rollscore.elections import Calendar, ElectionSqlBuilder
from rollscore.functions.cells import is_one_of, is_recorded
from rollscore.functions.election_sets import VoteBitset
from rollscore.functions.sql_text import array_sql, quote_all, struct_sql, text_literal
from rollscore.functions.voters import (
    effective_date,
    format_effective_date,
    count_elections_since,
    registration_date,
)
from rollscore.operators.relational import evaluate_once
from rollscore.spec import ScoringSpec

# The earlier of the two dates, and null if either is; ``least`` would skip a null.
_ELIGIBLE_FROM_SQL = """
    CASE WHEN registered_on <= effective_reg_date THEN registered_on
         WHEN registered_on > effective_reg_date THEN effective_reg_date END"""


def with_history(voters: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Add ``registered_on`` and the history to a wide voter file. Works on streams as well."""
    return with_history_from(
        voters,
        spec,
        registered_on=registration_date(spec),
        recorded=lambda election: is_recorded(election.name),
        voted=lambda election: is_one_of(election.name, spec.voted_values),
    )


def with_history_from(
    rows: DataFrame,
    spec: ScoringSpec,
    registered_on: Column,
    recorded: ElectionSqlBuilder,
    voted: ElectionSqlBuilder,
) -> DataFrame:
    """Like ``with_history``, for rows that hold their dates and votes in some other form."""
    votes = VoteBitset(spec.calendar)
    dates = {
        "registered_on": registered_on,
        "effective_reg_date": effective_date(spec, recorded),
    }
    eligible = with_eligibility(
        rows.withColumns({**dates, **votes.where(voted)}), spec.calendar
    )
    history = evaluate_once(
        eligible, *dates, "n_eligible", **votes.within_last("n_eligible")
    )
    return history.withColumn("n_voted", expr(votes.size()))


def with_eligibility(dated: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``n_eligible`` to rows with ``registered_on`` and ``effective_reg_date``.

    Registration dates are often reset when a voter moves, so a voter also counts as eligible from
    their first recorded election.
    """
    return (
        dated.withColumn("_eligible_from", expr(_ELIGIBLE_FROM_SQL))
        .withColumn("n_eligible", count_elections_since("_eligible_from", calendar))
        .drop("_eligible_from")
    )


def compute_eligibility(
    voters: DataFrame, spec: ScoringSpec, keep: Sequence[str]
) -> DataFrame:
    """Return ``keep``, the ``effective_reg_date`` in the file's own format, and ``n_eligible``."""
    written = format_effective_date(spec).alias("effective_reg_date")
    return with_history(voters, spec).select(*quote_all(keep), written, "n_eligible")


def profile_columns(calendar: Calendar) -> list[str]:
    """Return the columns of a history on which a score depends: the voter's profile."""
    return [
        "effective_reg_date",
        "n_eligible",
        "n_voted",
        *VoteBitset(calendar).columns,
    ]


def profiles(history: DataFrame, calendar: Calendar, *by: str | Column) -> DataFrame:
    """Count the ``records`` of each profile, separately for each value of ``by``.

    Profiles are bounded by the calendar and not by the roll, so whatever is derived from them
    costs one scan and a shuffle of next to nothing.
    """
    grouped = history.groupBy(*by, *profile_columns(calendar))
    # The filter drops nothing. It keeps the count from being pruned out of some uses of this
    # table, after which they would no longer share one scan.
    return grouped.agg(count("*").alias("records")).where("records > 0")


def unpivot_elections(
    rows: DataFrame,
    calendar: Calendar,
    keep: Sequence[str],
    **fields: ElectionSqlBuilder,
) -> DataFrame:
    """Turn each wide row into a row per ``election`` with the columns ``keep`` and ``fields``."""
    return rows.select(*quote_all(keep), inline(_election_structs(calendar, fields)))


def per_election_totals(
    rows: DataFrame,
    calendar: Calendar,
    by: Sequence[str],
    **measures: ElectionSqlBuilder,
) -> DataFrame:
    """Give the aggregates ``measures`` for each group and ``election``. Works on streams as well.

    All elections are counted in one aggregate, and only its result becomes a row per election.
    """
    wide = rows.groupBy(*quote_all(by)).agg(
        _election_structs(calendar, measures).alias("_totals")
    )
    return wide.select(*quote_all(by), inline("_totals"))


def compute_turnout(
    history: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = (),
    **measures: ElectionSqlBuilder,
) -> DataFrame:
    """Give ``eligible``, ``voted``, their ``rate`` and further ``measures`` per election."""
    votes = VoteBitset(calendar)
    totals = per_election_totals(
        history,
        calendar,
        by,
        eligible=lambda election: f"count_if({votes.eligible(election)})",
        voted=lambda election: f"count_if({votes.has(election)})",
        **measures,
    )
    return totals.withColumn("rate", try_divide("voted", "eligible"))


def _election_structs(
    calendar: Calendar, fields: dict[str, ElectionSqlBuilder]
) -> Column:
    structs = (
        struct_sql(
            election=text_literal(election.name),
            **{name: field(election) for name, field in fields.items()},
        )
        for election in calendar
    )
    return expr(array_sql(structs))
