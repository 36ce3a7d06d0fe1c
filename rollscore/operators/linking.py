"""Entity resolution: group directly or transitively linked voter ids into persons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, count, max_by, struct

from rollscore.operators.components import EDGES_PER_CHUNK, find_connected_components
from rollscore.operators.condensed import bitset_columns, condense
from rollscore.operators.relational import broadcast_or_salted_join, salted_join
from rollscore.sources.folders import materialize
from rollscore.spec import ScoringSpec


def resolve_persons(
    links: DataFrame, links_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each linked ``voter_id`` to its component's ``person_id`` (min id) and ``id_count``."""
    edges = links.selectExpr(
        "coalesce(old_voter_id, new_voter_id) AS a",
        "coalesce(new_voter_id, old_voter_id) AS b",
    ).where("a IS NOT NULL")
    components = find_connected_components(edges, links_per_chunk)
    persons = components.groupBy("leader").agg(
        F.min("id").alias("person_id"), count("*").alias("id_count")
    )
    resolved = salted_join(components, persons, ["leader"], spread_by=["id"])
    return resolved.selectExpr("id AS voter_id", "person_id", "id_count")


def merge_persons(
    records: DataFrame, persons: DataFrame, spec: ScoringSpec
) -> DataFrame:
    """Look up each record's ``person_id`` and merge by person. Allows duplicate voter ids."""
    condensed = condense(
        records.where("voter_id IS NOT NULL"), spec, ["voter_id", "record_id"]
    )
    lookup = materialize(persons.select("voter_id", "person_id"))
    joined = broadcast_or_salted_join(
        condensed, lookup, ["voter_id"], spread_by=["record_id"], how="left"
    )
    return merge_by_person(joined, spec)


def merge_by_person(
    df: DataFrame, spec: ScoringSpec, attribute_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge condensed rows by ``person_id`` (``voter_id`` if null) and count ``records``.

    Each person gets the earliest registration date and the union of votes across their ids.
    Values for ``attribute_cols`` come from their latest registration.
    """
    latest = max_by(struct(*attribute_cols), struct("registered_on", "voter_id"))
    return df.groupBy(coalesce("person_id", "voter_id").alias("person_id")).agg(
        count("*").alias("records"),
        F.min("registered_on").alias("registered_on"),
        *(bit_or(column).alias(column) for column in bitset_columns(spec)),
        *(latest[column].alias(column) for column in attribute_cols),
    )
