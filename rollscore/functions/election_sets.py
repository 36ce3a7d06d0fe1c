"""Per-row sets of elections, encoded as bitsets.

Using one or two integers instead of a column per election keeps rows narrow in shuffles and stored
tables, makes grouping cheap, and keeps Spark's generated code small enough for JIT compilation.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rollscore.elections import Calendar, Election, ElectionSqlBuilder
from rollscore.functions.sql_text import total

# Bits in a bigint, excluding the sign bit. Longer calendars span multiple columns.
BITS_PER_COLUMN = 63


@dataclass(frozen=True)
class ElectionBitset:
    """SQL builder for encoding and querying the bitset ``name``, with one bit per election."""

    calendar: Calendar
    name: str

    @property
    def columns(self) -> list[str]:
        """The names of the bigint columns that store the bitset."""
        return list(self._parts)

    def where(self, condition: ElectionSqlBuilder) -> dict[str, Column]:
        """Return bitset columns with a bit set for each election where ``condition`` is true."""
        return {
            column: expr(
                " | ".join(
                    f"IF({condition(e)}, {1 << i}L, 0L)"
                    for i, e in enumerate(elections)
                )
            )
            for column, elections in self._parts.items()
        }

    def within_last(self, count: str) -> dict[str, Column]:
        """Return the bitset columns masked to the last ``count`` elections."""
        masked_columns = {}
        for column_index, column in enumerate(self.columns):
            bits_to_clear = (
                f"{len(self.calendar) - column_index * BITS_PER_COLUMN} - {count}"
            )
            mask = f"shiftleft(-1L, least(greatest({bits_to_clear}, 0), {BITS_PER_COLUMN}))"
            masked_columns[column] = expr(f"{column} & {mask}")
        return masked_columns

    def bit(self, election: Election) -> str:
        """Return SQL that evaluates to 1 if the election is in the set, else 0."""
        column_index, bit_index = divmod(self.calendar.index(election), BITS_PER_COLUMN)
        return f"bit_get({self.columns[column_index]}, {bit_index})"

    def has(self, election: Election) -> str:
        """Return a SQL predicate testing whether the election is in the set."""
        return f"({self.bit(election)} = 1)"

    def size(self, among: Collection[Election] | None = None) -> str:
        """Return SQL that counts the elections in the set, optionally restricted to ``among``."""
        included = set(self.calendar if among is None else among)
        masks = {
            column: sum(
                1 << i for i, election in enumerate(elections) if election in included
            )
            for column, elections in self._parts.items()
        }
        return total(f"bit_count({column} & {mask}L)" for column, mask in masks.items())

    @property
    def _parts(self) -> dict[str, tuple[Election, ...]]:
        starts = range(0, len(self.calendar), BITS_PER_COLUMN)
        return {
            f"_{self.name}_{column_index}": self.calendar[
                start : start + BITS_PER_COLUMN
            ]
            for column_index, start in enumerate(starts)
        }


@dataclass(frozen=True)
class VoteBitset(ElectionBitset):
    """A history row's bitset of elections in which the voter was eligible and voted.

    Once eligible, a voter stays eligible through the last election, so per-election eligibility
    can be derived from the row's ``n_eligible``.
    """

    name: str = "votes"

    def eligible(self, election: Election) -> str:
        """Return a SQL predicate testing whether the voter was eligible for the election."""
        return f"(n_eligible >= {len(self.calendar) - self.calendar.index(election)})"

    def cleaned(self, election: Election) -> str:
        """Return SQL that evaluates to 1 for a vote, 0 for an eligible non-voter, else null."""
        return f"IF({self.eligible(election)}, int({self.bit(election)}), NULL)"

    def turnout_rate(self, election: Election) -> str:
        """Return the SQL aggregate for turnout rate, weighted by the voter count in ``records``."""
        eligible_count = f"sum(IF({self.eligible(election)}, records, 0))"
        return f"try_divide(sum({self.bit(election)} * records), {eligible_count})"

    def pattern(self) -> str:
        """Return SQL that concatenates each election's cleaned vote, using ``-`` for null."""
        vote_chars = (
            f"coalesce(string({self.cleaned(e)}), '-')" for e in self.calendar
        )
        return f"concat({', '.join(vote_chars)})"
