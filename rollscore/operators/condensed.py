"""Condensed voter files: each row's scoring inputs as a registration date and two election bitsets.

The history for any subset of the calendar can be derived from these, so jobs that score a roll
several times, or shuffle it first, read and parse the raw text only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollscore.elections import Calendar, ElectionSqlBuilder
from rollscore.functions.cells import is_one_of, is_recorded
from rollscore.functions.election_sets import ElectionBitset
from rollscore.functions.sql_text import quote_all
from rollscore.functions.voters import registration_date
from rollscore.operators.history import with_history_from
from rollscore.operators.scoring import ScoreModel
from rollscore.spec import ScoringSpec


def condense(
    voters: DataFrame, spec: ScoringSpec, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Reduce a wide voter file to ``keep_columns``, ``registered_on`` and the ``bitset_columns``."""
    recorded, voted = _cell_bitsets(spec)
    columns = {
        "registered_on": registration_date(spec),
        **recorded.where(lambda election: is_recorded(election.name)),
        **voted.where(lambda election: is_one_of(election.name, spec.voted_values)),
    }
    return voters.select(
        *quote_all(keep_columns), *(expr.alias(name) for name, expr in columns.items())
    )


def bitset_columns(spec: ScoringSpec) -> list[str]:
    """Return the bitset columns that encode the votes. Two rows can be merged with a bitwise OR."""
    recorded, voted = _cell_bitsets(spec)
    return [*recorded.columns, *voted.columns]


def with_condensed_history(
    condensed: DataFrame,
    spec: ScoringSpec,
    calendar: Calendar | None = None,
    counts: ElectionSqlBuilder = lambda election: "true",
) -> DataFrame:
    """Add the voting history for ``calendar``, a subset of the spec's calendar (default: all of it).

    An election's value is treated as missing in rows where the ``counts`` predicate does not hold.
    """
    recorded, voted = _cell_bitsets(spec)
    return with_history_from(
        condensed,
        spec if calendar is None else spec.with_calendar(calendar),
        registered_on=col("registered_on"),
        recorded=lambda election: f"{counts(election)} AND {recorded.has(election)}",
        voted=lambda election: f"{counts(election)} AND {voted.has(election)}",
    )


def score_condensed(
    condensed: DataFrame, spec: ScoringSpec, calendar: Calendar | None = None
) -> DataFrame:
    """Fit a model to all rows and score them, using the spec's calendar or the subset ``calendar``."""
    history = with_condensed_history(condensed, spec, calendar)
    return ScoreModel.fit(
        history, spec.calendar if calendar is None else calendar
    ).score(history)


def with_scores(
    condensed: DataFrame, spec: ScoringSpec, **calendars: Calendar
) -> DataFrame:
    """Add one normalized score column per calendar, named by its keyword, without a row-level join.

    The other columns that scoring adds come from the last calendar.
    """
    result = condensed
    for name, calendar in calendars.items():
        model = ScoreModel.fit(
            with_condensed_history(condensed, spec, calendar), calendar
        )
        scored = model.score(with_condensed_history(result, spec, calendar))
        result = scored.withColumn(name, col("normalized_turnout"))
    return result


def _cell_bitsets(spec: ScoringSpec) -> tuple[ElectionBitset, ElectionBitset]:
    return ElectionBitset(spec.calendar, "recorded"), ElectionBitset(
        spec.calendar, "voted"
    )
