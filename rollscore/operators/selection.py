"""Column validation and party filtering for voter files."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from rollscore.errors import MissingColumnsError
from rollscore.functions.cells import is_one_of
from rollscore.spec import ScoringSpec


def require_columns(available: Collection[str], required: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` listing any missing required columns (case-sensitive)."""
    if missing := [name for name in required if name not in available]:
        raise MissingColumnsError(f"the voter file lacks the columns {missing}")


def party_filter_condition(spec: ScoringSpec) -> str:
    """Return the SQL predicate for the spec's parties. A null party never matches a party list."""
    if spec.parties is None:
        return "true"
    return is_one_of(
        spec.party_column, [party for party in spec.parties if party is not None]
    )


def filter_parties(voters: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Filter voters to the spec's parties. Also supports streaming DataFrames."""
    return (
        voters if spec.parties is None else voters.where(party_filter_condition(spec))
    )


def validate_and_filter_voters(voters: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Validate that a voter file has the spec's columns, then filter to the spec's parties."""
    require_columns(voters.columns, spec.columns)
    return filter_parties(voters, spec)
