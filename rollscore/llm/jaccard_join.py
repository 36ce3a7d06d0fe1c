"""Exact Jaccard similarity self-join on word shingles, using recursive Voronoi partitioning.

Identical shingle sets collapse to one point. Points start in the candidate groups built by
``islands``. A region too large for one task is split around pivots level by level (see
``voronoi``), and each task continues splitting locally. A region that no pivot can split is a group
of near-duplicates. Its core is linked using only the triangle inequality, and the rest is compared
block by block. Tasks never emit matching pairs, only link counts and a spanning forest.

Shingles are materialized once, and regions hold only set ids. Replication of sets outside their
home region is capped, and block pairs are compared in waves whose shuffle files are released in
turn, so disk usage stays proportional to the input.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rollscore.functions.sql_text import array_sql
from rollscore.llm import voronoi
from rollscore.llm.batches import to_list_array, sizes_to_offsets, make_text_udf
from rollscore.llm.corpus import DOC_KEY_COLUMNS, with_document_key
from rollscore.llm.islands import find_candidate_groups, count_shared_shingles
from rollscore.llm.shingles import ShingleSets
from rollscore.operators.components import (
    find_connected_components,
    min_component_labels,
)
from rollscore.operators.relational import (
    join_lookup,
    broadcast_or_salted_join,
    salted_join,
    with_join_hint,
    union_all,
)
from rollscore.runtime import short_lived_shuffles
from rollscore.sources.folders import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Target number of shingles per block. A task holds at most two blocks.
BLOCK_SHINGLES = 250_000
# A region is not split if replication would grow its candidate group by more than this factor.
MAX_SPREAD = 3
# Shuffle budget per wave: the larger of WAVE_SHARE times all shingles and WAVE_BLOCKS blocks.
WAVE_SHARE = 2
WAVE_BLOCKS = 100

# Small sets are given a minimum weight to bound the number of pairs within a block.
_LOAD = "greatest(size(shingles), 400)"
# Bit flags: 1 for replicas, 2 for core members. Blocks that share a flag need not be compared.
_KIND = "int(NOT home) + 2 * int(core)"
_KINDS = 4
_SUMMARY = "struct<set_id: long, n_shingles: long, counted: int>"
_LINK = "set_id long, hub long, linked long"
_PLACED = (
    "region long, set_id long, copies long, weight int, home boolean, spread double, load long, "
    "places array<struct<part: long, home: boolean, core: boolean>>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILAR_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Two rows are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``threshold_pct`` percent. ASCII case is ignored, and a text shorter than ``width`` words
    is a single shingle. ``component_id`` is the smallest id in the row's connected component.
    Shingles and sets are identified by 64-bit hashes.

    Texts that are null or have no words are never linked. Duplicate rows are linked like any other
    identical texts. ``component_id`` is null only if every id in the component is null.
    """
    clusters = _assign_clusters(docs, width, threshold_pct, block_shingles)
    return clusters.selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILAR_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one row, with the smallest id, per component of ``cluster_near_duplicates``."""
    linked = _assign_clusters(docs, width, threshold_pct, block_shingles).where(
        "n_links > 0"
    )
    is_first = expr("bool_and(id = first.id AND digest = first.digest) AS is_first")
    key_stats = linked.groupBy(*DOC_KEY_COLUMNS).agg(is_first, count("*").alias("rows"))
    duplicate_keys = materialize(
        key_stats.where("NOT is_first OR rows > 1").drop("rows")
    )
    rows = with_document_key(docs)
    deduped_representatives = join_lookup(
        rows, with_join_hint(duplicate_keys.where("is_first")), DOC_KEY_COLUMNS, "semi"
    ).dropDuplicates(DOC_KEY_COLUMNS)
    return (
        join_lookup(rows, with_join_hint(duplicate_keys), DOC_KEY_COLUMNS, "anti")
        .unionByName(deduped_representatives)
        .select("row.*")
    )


def _assign_clusters(
    docs: DataFrame, width: int, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_shingles``, ``n_links`` and its cluster's ``first``."""
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    rows = with_document_key(docs).select(*DOC_KEY_COLUMNS, "row.doc_id", "row.text")
    summary = make_text_udf(partial(_summarize_shingle_sets, width), _SUMMARY)("text")
    doc_ref = struct(*DOC_KEY_COLUMNS, "doc_id")
    with short_lived_shuffles(docs.sparkSession):
        summarized = rows.withColumn("summary", summary)
        documents = materialize(
            summarized.select(*DOC_KEY_COLUMNS, "doc_id", "summary.*")
        )
        sets = materialize(
            documents.where("n_shingles > 0")
            .groupBy("set_id", "n_shingles", "counted")
            .agg(count("*").alias("copies"), F.min(doc_ref).alias("first"))
        )
        links = _similarity_join(
            _build_candidate_sets(rows, sets, width, threshold_pct),
            threshold_pct,
            block_shingles,
        )

    edges = links.selectExpr("set_id AS a", "hub AS b")
    components = find_connected_components(edges).withColumnRenamed("id", "set_id")
    representatives = (
        sets.join(components, "set_id")
        .groupBy("leader")
        .agg(F.min("first").alias("earliest"))
    )
    link_counts = links.groupBy("set_id").agg(F.sum("linked").alias("linked"))
    labelled_sets = salted_join(components, representatives, ["leader"], ["set_id"])
    clusters = sets.join(
        labelled_sets.join(link_counts, "set_id"), "set_id", "left"
    ).selectExpr(
        "set_id",
        "nvl(earliest, first) AS first",
        "copies - 1 + nvl(linked, 0) AS n_links",
    )
    singleton_defaults = {
        "first": coalesce("first", doc_ref),
        "n_links": expr("nvl(n_links, 0)"),
    }
    clustered = salted_join(
        documents, clusters.where("n_links > 0"), ["set_id"], DOC_KEY_COLUMNS
    )
    return clustered.withColumns(singleton_defaults)


def _build_candidate_sets(
    rows: DataFrame, sets: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Materialize ``shingles`` for the distinct sets with enough shared shingles to match."""
    (total_counted,) = sets.selectExpr("nvl(sum(counted * copies), 0)").first()
    # Sort so that a task retried after executor loss produces the same slices.
    shared_counts = count_shared_shingles(
        rows.sortWithinPartitions(*DOC_KEY_COLUMNS).select("text"), width, total_counted
    )
    candidates = join_lookup(sets, shared_counts, ["set_id"]).where(
        f"100 * (n_shingles - counted + nvl(shared, 0)) >= {threshold_pct:d} * n_shingles"
    )
    set_columns = ["set_id", "copies", "counted"]
    candidate_keys = with_join_hint(
        materialize(candidates.select("first.id", "first.digest", *set_columns))
    )
    texts = join_lookup(rows, candidate_keys, DOC_KEY_COLUMNS, "inner").dropDuplicates(
        ["set_id"]
    )
    shingles = make_text_udf(partial(_compute_shingles, width), "array<long>")("text")
    return materialize(texts.select(*set_columns, shingles.alias("shingles")))


def _summarize_shingle_sets(width: int, texts: list[bytes]) -> pa.Array:
    sets = ShingleSets.of_texts(texts, width)
    columns = [sets.ids(), sets.sizes, sets.sums(sets.values < 0).astype(np.int32)]
    return pa.StructArray.from_arrays(columns, ["set_id", "n_shingles", "counted"])


def _compute_shingles(width: int, texts: list[bytes]) -> pa.Array:
    sets = ShingleSets.of_texts(texts, width)
    return to_list_array(sets.values, sets.offsets)


def _similarity_join(
    points: DataFrame, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Return edges from ``set_id`` to a connected ``hub``, each with a partial ``linked`` count.

    Summing ``linked`` per set gives the number of documents in the sets that match it.
    """
    set_weights = points.selectExpr("set_id", "copies", f"{_LOAD} AS weight")
    candidate_groups = find_candidate_groups(points, threshold_pct).selectExpr(
        "island AS region", "set_id", "true AS home", "false AS core"
    )
    root_columns = {"parent_load": lit(None).cast("long"), "spread": lit(1.0)}
    members = materialize(
        candidate_groups.join(set_weights, "set_id").withColumns(root_columns)
    )
    leaves = []
    while True:
        regions = materialize(_compute_region_sizes(members, block_shingles))
        oversized = regions.where("crowded")
        leaves.append(
            broadcast_or_salted_join(
                members, regions.where("NOT crowded"), ["region"], ["set_id"]
            )
        )
        if oversized.isEmpty():
            return _join_leaf_regions(
                materialize(union_all(leaves)), points, threshold_pct, block_shingles
            )
        assignments = materialize(
            _split_regions(members, oversized, points, threshold_pct)
        )
        members = materialize(_assign_subregions(assignments))


def _with_shingles(members: DataFrame, points: DataFrame) -> DataFrame:
    return points.select("set_id", "copies", "shingles").join(
        with_join_hint(members), "set_id"
    )


def _compute_region_sizes(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the size of each region that could contain a match, and whether to split it."""
    loads = (f"sum(if({_KIND} = {kind}, weight, 0))" for kind in range(_KINDS))
    block_counts = (f"ceil({load} / {block_shingles:d})" for load in loads)
    totals = members.groupBy("region").agg(
        expr("count(*) > 1 AND bool_or(home) AS alive"),
        expr("sum(weight) AS load"),
        expr("max(parent_load) AS before"),
        expr(f"{array_sql(block_counts)} AS blocks"),
        expr("sum(if(core, copies, 0)) AS core_copies"),
        expr("min(if(core, set_id, NULL)) AS core_hub"),
    )
    should_split = f"load > {block_shingles:d} AND nvl(load <= {voronoi.SHRINK_FACTOR} * before, true)"
    return (
        totals.where("alive")
        .withColumn("crowded", expr(should_split))
        .drop("alive", "before")
    )


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("set_id", "region"), n_blocks)


def _split_regions(
    members: DataFrame, regions: DataFrame, points: DataFrame, threshold_pct: int
) -> DataFrame:
    """Assign members to subregions (``places``), using one pivot sample for all of a region's blocks."""
    sizes = regions.selectExpr(
        "region", "load", "aggregate(blocks, 0L, (a, b) -> a + b) AS blocks"
    )
    members_to_split = broadcast_or_salted_join(members, sizes, ["region"], ["set_id"])
    member_sets = _with_shingles(
        members_to_split.drop("copies", "core", "parent_load"), points
    )
    sample = (
        member_sets.where("home")
        .groupBy(
            "region",
            "blocks",
            _assign_block(lit(voronoi.PIVOT_SAMPLE_SIZE)).alias("slot"),
        )
        .agg(min_by("shingles", "set_id").alias("shingles"))
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    )
    return (
        member_sets.withColumn("block", _assign_block("blocks"))
        .unionByName(sample, allowMissingColumns=True)
        .groupBy("region", "block")
        .applyInArrow(lambda block: _split_block(block, threshold_pct), _PLACED)
    )


def _split_block(block: pa.Table, threshold_pct: int) -> pa.Table:
    members = block.filter(pc.is_null(block["slot"]))
    if not members.num_rows:
        return pa.table({})
    sample = block.filter(pc.is_valid(block["slot"])).sort_by("slot")
    pivots = voronoi.choose_pivots(ShingleSets.of_column(sample["shingles"]))
    sets = ShingleSets.of_column(members["shingles"])
    is_home = members["home"].to_numpy()
    part_ids, rows, home_masks, core_masks = zip(
        *voronoi.split(sets, is_home, pivots, threshold_pct), strict=True
    )
    fields = [
        np.repeat(part_ids, list(map(len, rows))),
        *map(np.concatenate, (home_masks, core_masks)),
    ]
    assignments = pa.StructArray.from_arrays(fields, ["part", "home", "core"])
    member_idx = np.hstack(rows)
    offsets = sizes_to_offsets(np.bincount(member_idx, minlength=len(sets)))
    passthrough = members.select(
        ["region", "set_id", "copies", "weight", "home", "spread", "load"]
    )
    return passthrough.append_column(
        "places", to_list_array(assignments.take(np.argsort(member_idx)), offsets)
    )


def _assign_subregions(assignments: DataFrame) -> DataFrame:
    """Return the next level's members, leaving a region unsplit if its parts overlap too much.

    ``spread`` is the cumulative replication factor of a region and its ancestors. An unsplit
    region uses the largest core among its subregions as its own core.
    """
    subregions = (
        assignments.selectExpr(
            "region", "weight", "spread / load AS unit", "inline(places)"
        )
        .groupBy("region", "unit", "part")
        .agg(
            *map(
                expr,
                ["sum(weight) load", "count_if(core) cores", "bool_or(home) alive"],
            )
        )
        .where("alive")
    )
    splits = subregions.groupBy("region").agg(
        expr("sum(load) * max(unit) AS spread"),
        expr("collect_list(part) AS parts"),
        expr("max_by(part, struct(cores, part)) AS tightest"),
    )
    assignment_sql = f"""inline(if(spread <= {MAX_SPREAD},
        filter(places, p -> array_contains(parts, p.part)),
        array(struct(0L AS part, home, exists(places, p -> p.part = tightest AND p.core) core))))"""
    return (
        broadcast_or_salted_join(
            assignments.drop("spread"), materialize(splits), ["region"], ["set_id"]
        )
        .selectExpr(
            "region",
            "set_id",
            "copies",
            "weight",
            "load AS parent_load",
            "spread",
            assignment_sql,
        )
        .withColumn("region", xxhash64("region", "part"))
        .drop("part")
    )


def _join_leaf_regions(
    leaf_members: DataFrame, points: DataFrame, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Self-join the members of each leaf region, one block pair at a time.

    A set is shuffled once per block it is compared with, so block pairs are processed in waves.
    """
    core_links = leaf_members.where("core AND core_copies > copies").selectExpr(
        "set_id", "core_hub AS hub", "if(home, core_copies - copies, 0) AS linked"
    )
    block = _KINDS * _assign_block(expr("blocks[kind]")) + col("kind")
    candidate_blocks_sql = f"""flatten(transform(blocks, (n, other) -> if(
        n > 0 AND (other & kind) = 0, sequence(other, {_KINDS} * n - 1, {_KINDS}), array())))"""
    members = leaf_members.withColumn("kind", expr(_KIND)).withColumn(
        "to_meet", expr(candidate_blocks_sql)
    )
    wave_load = f"greatest({WAVE_SHARE} * sum(weight * int(home)), {WAVE_BLOCKS * block_shingles})"
    total_load = "nvl(sum(bigint(weight) * size(to_meet)), 0)"
    (n_waves,) = members.selectExpr(f"ceil({total_load} / {wave_load})").first()
    comparisons = members.select(
        "region",
        "set_id",
        "home",
        block.alias("block"),
        explode("to_meet").alias("met"),
    )
    pair_key = {"low": least("block", "met"), "high": greatest("block", "met")}
    wave = pmod(xxhash64("region", *pair_key.values()), lit(n_waves))
    links = [core_links]
    for wave_idx in range(n_waves):
        wave_links = (
            _with_shingles(comparisons.where(wave == wave_idx), points)
            .withColumns(pair_key)
            .groupBy("region", "low", "high")
            .applyInArrow(lambda pair: _join_blocks(pair, threshold_pct), _LINK)
        )
        links.append(materialize(wave_links))
    return union_all(links)


def _join_blocks(members: pa.Table, threshold_pct: int) -> pa.Table:
    """Run the similarity join within one block or between two blocks."""
    members = members.sort_by("set_id")
    sets = ShingleSets.of_column(members["shingles"])
    is_home = members["home"].to_numpy()
    in_low = members["block"].to_numpy() == members["low"].to_numpy()
    if members["low"][0] == members["high"][0]:
        src, dst = voronoi.join_region(sets, is_home, threshold_pct)
    elif in_low.any() and not in_low.all():
        low_idx, high_idx = voronoi.find_similar_pairs(
            sets, *map(np.flatnonzero, (in_low, ~in_low)), threshold_pct
        )
        src = np.append(low_idx, high_idx)
        dst = np.append(high_idx, low_idx)
    else:
        return pa.table({})
    edge_mask = is_home[src] & (src != dst)
    src, dst = src[edge_mask], dst[edge_mask]
    link_counts = np.bincount(src, members["copies"].to_numpy()[dst], len(sets)).astype(
        np.int64
    )
    ids = members["set_id"].to_numpy()
    rows = np.union1d(src, dst)
    labels = min_component_labels(src, dst, len(sets))
    return pa.table(
        {"set_id": ids[rows], "hub": ids[labels[rows]], "linked": link_counts[rows]}
    )
