"""Fuzzy matching of likely duplicate registrations: one person with two voter ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline_outer,
    levenshtein,
    pmod,
    rank,
    row_number,
    struct,
    when,
)

from rollscore.functions.dates import DateFormat
from rollscore.functions.sql_text import array_sql
from rollscore.functions.voters import normalize_name
from rollscore.operators.relational import (
    SALTS,
    join_lookup,
    evaluate_once,
    hot_key_salt,
    with_join_hint,
)
from rollscore.sources.folders import materialize

# Sentinel value that clerks enter for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
# Maximum block size (records sharing a birth date and first name) for pairwise comparison.
SMALL_BLOCK = 100

# Blocking key: records can match only if these columns are equal.
_BLOCK = ["born_on", "first"]
# Hashes of a last name with a wildcard substituted or inserted at each position.
# Two distinct names share a wildcard pattern if and only if their edit distance is 1.
_WILDCARD_KEYS = """
    concat(
        transform(sequence(1, length(last)), i -> xxhash64(i, overlay(last, '', i, 1))),
        transform(sequence(1, length(last) + 1), i -> xxhash64(i, last)))"""


def find_similar_registrations(records: DataFrame, dob_format: DateFormat) -> DataFrame:
    """Pair records with different ids, the same birth date and first name, and similar last names.

    Last names are similar if their edit distance is at most 1. One shuffle co-locates each block,
    and small blocks are compared pairwise within the partition. Large blocks use equi-joins
    instead, so the cost scales only with the input size and the number of true matches. Common
    first names and heavily duplicated records do not make it quadratic.
    """
    prepared = _prepare_match_records(records, dob_format)
    compared = materialize(_compare_small_blocks(prepared))
    key_matches = _match_by_keys(compared.where("crowded").select(*prepared.columns))
    matches = compared.where("NOT crowded").unionByName(
        key_matches, allowMissingColumns=True
    )
    return matches.selectExpr(
        "least(record_id_a, record_id) AS record_id_a",
        "greatest(record_id_a, record_id) AS record_id_b",
        "name_edits",
        "coalesce(county_id_a = county_id, false) AS same_county",
    )


def _prepare_match_records(records: DataFrame, dob_format: DateFormat) -> DataFrame:
    valid = records.where(
        "voter_id IS NOT NULL AND trim(first_name) > '' AND trim(last_name) > ''"
    )
    parsed = evaluate_once(valid, born_on=dob_format.parse("dob"))
    return parsed.where(col("born_on") != PLACEHOLDER_BIRTH_DATE).select(
        "record_id",
        "voter_id",
        "county_id",
        "born_on",
        normalize_name("first_name").alias("first"),
        normalize_name("last_name").alias("last"),
        pmod(F.hash("record_id"), SALTS).alias("salt"),
    )


def _compare_small_blocks(records: DataFrame) -> DataFrame:
    """Return one row per match in small blocks, and one per record in large (``crowded``) blocks.

    Blocks with hot keys are salted across tasks and flagged as ``crowded`` in every task.
    """
    record_cols = ["record_id", "voter_id", "county_id", "last"]
    ordered_window = Window.partitionBy(*_BLOCK, "part").orderBy(*record_cols)
    block_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_counts = records.withColumn(
        "part", hot_key_salt(records, _BLOCK, ["record_id"])
    ).select(
        "*",
        count("*").over(block_window).alias("records"),
        (row_number().over(ordered_window) > rank().over(ordered_window)).alias(
            "repeated"
        ),
    )
    member = when(
        ~col("crowded"), struct(*(col(c).alias(f"{c}_a") for c in record_cols))
    )
    # Deduplicate symmetric pairs by ordering on last name, then voter id.
    is_pair = "IF(last_a = last, voter_id_a < voter_id, last_a < last AND voter_id_a != voter_id)"
    return (
        with_counts.withColumn(
            "crowded", expr(f"records > {SMALL_BLOCK} OR part IS NOT NULL")
        )
        .where("NOT repeated AND (crowded OR records > 1)")
        .withColumn("members", collect_list(member).over(block_window))
        .select(*records.columns, "crowded", inline_outer("members"))
        .withColumn("name_edits", levenshtein("last_a", "last", 1))
        .where(f"crowded OR ({is_pair} AND name_edits >= 0)")
    )


def _match_by_keys(large_blocks: DataFrame) -> DataFrame:
    """Return one row per match, using equi-joins to match names first and then their records.

    The ``salt`` column distributes records with the same name or id across tasks.
    """
    candidates = materialize(_filter_match_candidates(large_blocks))
    side_a = candidates.selectExpr(
        *_BLOCK, *(f"{c} AS {c}_a" for c in candidates.drop(*_BLOCK).columns)
    )
    keys_a = [*_BLOCK, "last_a", "voter_id_a"]
    # Aggregate side A per id until same-id pairs are filtered out, so duplicates never cross join.
    return (
        side_a.groupBy(*keys_a)
        .agg(collect_set("salt_a").alias("salts_a"))
        .join(_find_similar_names(candidates), [*_BLOCK, "last_a"])
        .join(candidates.hint("merge"), [*_BLOCK, "last", "salt"])
        .where("IF(name_edits = 0, voter_id_a < voter_id, voter_id_a != voter_id)")
        .withColumn("salt_a", explode("salts_a"))
        .join(side_a.hint("merge"), [*keys_a, "salt_a"])
    )


def _filter_match_candidates(records: DataFrame) -> DataFrame:
    """Prefilter to records that share half of their last name with another record in the block.

    A single edit leaves either the first or second half of the longer name unchanged. A name can
    be the longer or shorter of a pair, so both halves are hashed for each of the two lengths.
    """
    half_hashes = [
        f"xxhash64({', '.join(_BLOCK)}, {max_len}, {half})"
        for max_len in ("length(last)", "(length(last) + 1)")
        for half in (
            f"1, left(last, {max_len} div 2)",
            f"2, right(last, ({max_len} + 1) div 2)",
        )
    ]
    keyed = records.withColumn("half", explode(expr(array_sql(half_hashes))))
    shared_keys = materialize(
        keyed.groupBy("half").count().where("count > 1").drop("count")
    )
    return (
        join_lookup(keyed, with_join_hint(shared_keys), ["half"], "semi")
        .drop("half")
        .distinct()
    )


def _find_similar_names(records: DataFrame) -> DataFrame:
    """Return pairs of similar last names, with one row per ``salt`` of the second name's records.

    A name is paired with itself only if multiple voter ids share it.
    """
    names = materialize(
        records.groupBy(*_BLOCK, "last").agg(
            collect_set("salt").alias("salts"),
            expr("min(voter_id) < max(voter_id) AS several_ids"),
        )
    )
    exact_matches = names.where("several_ids").selectExpr(
        *_BLOCK, "last AS last_a", "last", "salts", "0 AS name_edits"
    )
    pairs = exact_matches.unionByName(_find_single_edit_pairs(names))
    return with_join_hint(
        materialize(pairs.withColumn("salt", explode("salts")).drop("salts"))
    )


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    keyed = names.withColumn("key", explode(expr(_WILDCARD_KEYS)))
    return (
        keyed.selectExpr(*_BLOCK, "key", "last AS last_a")
        .join(keyed.hint("merge"), [*_BLOCK, "key"])
        .where("last_a < last AND levenshtein(last_a, last, 1) = 1")
        .dropDuplicates([*_BLOCK, "last_a", "last"])
        .selectExpr(*_BLOCK, "last_a", "last", "salts", "1 AS name_edits")
    )
