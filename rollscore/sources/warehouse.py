"""Readers for the warehouse, a directory of Parquet tables for the national roll and its feeds."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollscore.elections import Calendar, Election
from rollscore.functions.sql_text import quote
from rollscore.operators.selection import validate_and_filter_voters
from rollscore.sources.folders import create_file_stream_reader, escape_glob
from rollscore.sources.parameters import collect_parameter_rows
from rollscore.spec import ScoringSpec

# Spec for the voter_file table. Vote codes: Y = at the polls, A = absentee, E = early.
ROLL = ScoringSpec(
    calendar=Calendar.from_names(
        [
            "gen_20161018",
            "pri_20180515",
            "gen_20181016",
            "spe_20181016",
            "pri_20200414",
            "gen_20201020",
            "mun_20210511",
            "pri_20220517",
            "gen_20221018",
            "spe_20230314",
            "pri_20240416",
            "gen_20241022",
        ]
    ),
    voted_values=("Y", "A", "E"),
    today=date(2025, 7, 1),
)
# The voter_file export date, and the role column names used in reports, in ScoringSpec order.
EXPORTED_ON = date(2024, 12, 31)
STANDARD_ROLES = ("dob", "voter_id", "party", "reg_date")
# Name prefixes of general and primary elections.
GENERAL, PRIMARY = "gen_", "pri_"
# The elections that the ballot feed covers, and the one whose returns are being tracked.
BALLOT_ELECTIONS = (
    "pri_20240416",
    "gen_20241022",
    "spe_20250121",
    "spe_20250311",
    "mun_20250513",
    "run_20250610",
)
CURRENT_ELECTION = Election(date(2025, 5, 13), "mun_20250513")

BALLOT_SCHEMA = (
    "ballot_id bigint, voter_id string, county_id bigint, election string, vote_code string, "
    "cast_at timestamp, received_at timestamp"
)


def voter_schema(spec: ScoringSpec) -> str:
    """Return the DDL schema of the voter_file columns that streaming jobs read."""
    return f"record_id bigint, {_string_columns_ddl(spec)}"


def update_schema(spec: ScoringSpec) -> str:
    """Return the DDL schema of roll_updates."""
    return (
        "update_id bigint, change_type string, changed_at timestamp, received_at timestamp, "
        f"county_id bigint, {_string_columns_ddl(spec)}"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(posixpath.join(escape_glob(data_dir), f"{name}.parquet"))


def read_voters(spark: SparkSession, data_dir: str, spec: ScoringSpec) -> DataFrame:
    """Read voter_file, filtered to the spec's parties."""
    return with_standard_roles(
        validate_and_filter_voters(read_table(spark, data_dir, "voter_file"), spec),
        spec,
    )


def read_roll(
    spark: SparkSession, data_dir: str, name: str, spec: ScoringSpec
) -> DataFrame:
    """Read voter_file or roll_updates without applying the spec's party filter."""
    return with_standard_roles(read_table(spark, data_dir, name), spec)


def with_standard_roles(voters: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Add aliases for the spec's role columns under the standard names used in job output."""
    roles = zip(STANDARD_ROLES, spec.role_columns, strict=True)
    aliases = {
        name: col(quote(source)) for name, source in roles if name not in spec.columns
    }
    return voters.withColumns(aliases) if aliases else voters


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # The braces make the path a glob, which the file source needs to also accept a single file.
    path = posixpath.join(escape_glob(data_dir), f"{{{name}}}.parquet")
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


def build_calendar(elections: DataFrame) -> Calendar:
    """Build a calendar from a DataFrame with ``election`` and ``election_date`` columns."""
    rows = collect_parameter_rows(elections.select("election_date", "election"))
    return Calendar(Election(row.election_date, row.election) for row in rows)


def _string_columns_ddl(spec: ScoringSpec) -> str:
    return ", ".join(f"{quote(column)} string" for column in spec.columns)
