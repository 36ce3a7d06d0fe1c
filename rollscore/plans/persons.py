"""Entity resolution jobs that link voter ids belonging to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollscore.operators.condensed import score_condensed
from rollscore.operators.linking import merge_persons, resolve_persons
from rollscore.operators.matching import find_similar_registrations
from rollscore.operators.scoring import SCORE_COLUMNS
from rollscore.sources.folders import materialize
from rollscore.sources.warehouse import ROLL, read_table, read_voters
from rollscore.spec import ScoringSpec


def resolve_linked_voter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one person id to each connected component of linked voter ids."""
    return resolve_persons(read_table(spark, data_dir, "voter_id_links"))


def score_linked_persons(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Merge vote histories across linked voter ids (e.g. after a move) and score each person."""
    records = read_voters(spark, data_dir, spec)
    merged = merge_persons(records, resolve_linked_voter_ids(spark, data_dir), spec)
    scored = score_condensed(materialize(merged), spec)
    return scored.select("person_id", "records", *SCORE_COLUMNS)


def match_duplicate_persons(
    spark: SparkSession, data_dir: str, *, spec: ScoringSpec = ROLL
) -> DataFrame:
    """Find likely duplicate registrations that split a person's history across voter ids."""
    return find_similar_registrations(
        read_voters(spark, data_dir, spec), spec.dob_format
    )
