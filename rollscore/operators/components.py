"""Connected components of a graph of any size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, min_by, pmod, struct, when, xxhash64

from rollscore.operators.relational import salted_join, hot_keys
from rollscore.runtime import register_pickle_by_value
from rollscore.sources.folders import materialize

# Bounds the number of edges a task holds in memory, regardless of partition size.
EDGES_PER_CHUNK = 1_000_000

register_pickle_by_value(__name__)


def find_connected_components(
    edges: DataFrame, links_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return a materialized table mapping each ``id`` in the edges (``a``, ``b``) to its ``leader``.

    The leader is the component's representative node. Ids may have any type but must not be null.

    The graph is contracted iteratively. At each level, every task labels the components of its own
    edges with a local root (``hub``). An id with several local roots connects them, and the edges
    between roots form the much smaller graph of the next level. Roots are chosen by hash, so the
    number of levels for a path is logarithmic in its length. To handle skew, a hot id's edges are
    spread across chunks that each emit one row for it, and the joins between levels are salted.
    """
    levels = []
    while not levels or not edges.isEmpty():
        assignments = materialize(_contract_edges(edges, links_per_chunk))
        levels.append(assignments.where("hub = leader").select("id", "leader"))
        edges = assignments.where("hub != leader").selectExpr("hub AS a", "leader AS b")

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.selectExpr("id AS leader", "leader AS top")
        joined = salted_join(level, parent_labels, ["leader"], spread_by=["id"])
        labels = materialize(joined.selectExpr("id", "nvl(top, leader) AS leader"))
    return labels


def min_component_labels(src: np.ndarray, dst: np.ndarray, nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``src`` to ``dst``."""
    root = np.arange(nodes)
    while not np.array_equal(root[src], root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _contract_edges(edges: DataFrame, links_per_chunk: int) -> DataFrame:
    """Return each ``id`` with its local roots (``hub``) and the lowest-hash one as ``leader``."""
    num_chunks = edges.count() // links_per_chunk + 1
    is_hot_key = xxhash64("b").isin(
        list(hot_keys(edges, "b")) if num_chunks > 1 else []
    )
    salt = when(is_hot_key, pmod(xxhash64("a"), lit(num_chunks)))
    # Full chunks contract more than scattered edges do, so fewer levels are needed.
    partitioned = (
        edges.withColumn("salt", salt)
        .hint("rebalance", "b", "salt")
        .coalesce(num_chunks)
    )
    # Sort so that a task retried after executor loss produces the same chunks.
    ordered = partitioned.sortWithinPartitions("b", "a")
    ranked = ordered.selectExpr(
        "a", "b", "xxhash64(a) AS a_rank", "xxhash64(b) AS b_rank"
    )
    id_type = edges.schema["a"].dataType.simpleString()
    find_roots = partial(_find_local_roots, links_per_chunk=links_per_chunk)
    assignments = ranked.mapInArrow(find_roots, f"id {id_type}, hub {id_type}")
    min_root = min_by("hub", struct(xxhash64("hub"), "hub")).over(
        Window.partitionBy("id")
    )
    return assignments.withColumn("leader", min_root).distinct()


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], links_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    chunk, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, links_per_chunk):
            chunk.append(batch.slice(start, links_per_chunk))
            size += chunk[-1].num_rows
            if size >= links_per_chunk:
                yield _find_chunk_roots(chunk)
                chunk, size = [], 0
    if chunk:
        yield _find_chunk_roots(chunk)


def _find_chunk_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([batch[side] for side in "ab" for batch in chunk])
    ranks = np.concatenate([batch[f"{side}_rank"] for side in "ab" for batch in chunk])
    # Encode the ids in rank order, so that the smallest index in a component is its root.
    rank_order = np.argsort(ranks)
    encoded = endpoints.take(rank_order).dictionary_encode()
    node_indices = np.empty(len(endpoints), dtype=np.int64)
    node_indices[rank_order] = encoded.indices.to_numpy()
    ids = encoded.dictionary
    roots = min_component_labels(*np.split(node_indices, 2), nodes=len(ids))
    return pa.record_batch({"id": ids, "hub": ids.take(roots)})
