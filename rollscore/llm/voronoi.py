"""Voronoi partitioning for the Jaccard similarity join, on sets that fit in a single task.

Jaccard distance (one minus the similarity) is a metric. Two sets match if they are within
``radius`` of each other. If the nearest pivot of one is ``p``, then by the triangle inequality the
other is at most two radii further from ``p`` than from its own nearest pivot. Replicating the sets
within this margin into a region therefore gives it every match of the sets assigned to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rollscore.llm.shingles import ShingleSets

# Number of sets sampled from a region to choose its pivots.
PIVOT_SAMPLE_SIZE = 64
# A region is split again only if its size is at most this fraction of its parent's.
SHRINK_FACTOR = 0.9

# Sets further than this from every pivot are assigned to a single outlier region.
_CLUSTER_RADIUS = 0.5
# Sets this close to a cluster's centre get no pivot, as it would replicate the same sets again.
_PIVOT_EXCLUSION_RADIUS = 0.75
_LEAF_SIZE = 16
# Tolerance added to the radius so that rounding errors cannot drop a match.
_EPSILON = 1e-9


class Region(NamedTuple):
    """The ``rows`` of a pivot's region, with masks for its ``home`` (non-replica) and ``core`` rows.

    Core sets lie within half a radius of the pivot, so any two of them match.
    """

    number: int
    rows: np.ndarray
    home: np.ndarray
    core: np.ndarray


def choose_pivots(sample: ShingleSets) -> ShingleSets:
    """Cluster a sample and return each cluster's majority shingles as a pivot, largest cluster first."""
    intersection, union = sample.compare(sample)
    is_neighbor = intersection >= (1 - _CLUSTER_RADIUS) * union
    pivots = []
    unassigned = np.ones(len(sample), dtype=bool)
    while unassigned.any():
        center = (unassigned * is_neighbor[unassigned].sum(axis=0)).argmax()
        cluster = np.flatnonzero(unassigned & is_neighbor[center])
        shingles, counts = np.unique(sample.take(cluster).values, return_counts=True)
        pivots.append(shingles[2 * counts > counts.max()])
        unassigned &= (
            intersection[center] < (1 - _PIVOT_EXCLUSION_RADIUS) * union[center]
        )
    return ShingleSets.of_arrays(pivots)


def split(
    sets: ShingleSets, is_home: np.ndarray, pivots: ShingleSets, threshold_pct: int
) -> Iterator[Region]:
    """Partition sets into one region per pivot plus the outlier region. Replicas remain replicas."""
    radius = 1 - threshold_pct / 100 + _EPSILON
    intersection, union = pivots.compare(sets)
    distances = 1 - intersection / union
    min_distance = distances.min(axis=0)
    home_region = np.where(
        min_distance <= _CLUSTER_RADIUS, distances.argmin(axis=0), len(pivots)
    )
    region_masks = distances <= np.minimum(
        min_distance + 2 * radius, _CLUSTER_RADIUS + radius
    )
    core_masks = 200 * (union - intersection) <= (100 - threshold_pct) * union
    outliers = (
        min_distance >= _CLUSTER_RADIUS - radius,
        np.zeros(len(sets), dtype=bool),
    )
    for region_id, (in_region, in_core) in enumerate(
        [*zip(region_masks, core_masks, strict=True), outliers]
    ):
        rows = np.flatnonzero(in_region)
        yield Region(
            region_id,
            rows,
            is_home[rows] & (home_region[rows] == region_id),
            in_core[rows],
        )


def join_region(
    sets: ShingleSets, is_home: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices pairing each home set with its matches, including itself."""
    home_rows = np.flatnonzero(is_home)
    regions = [Region(0, np.arange(len(sets)), is_home, is_home)]
    if len(home_rows) > _LEAF_SIZE:
        pivots = choose_pivots(sets.take(home_rows[::4][:PIVOT_SAMPLE_SIZE]))
        regions = split(sets, is_home, pivots, threshold_pct)
    pairs = [(home_rows[:0], home_rows[:0])]
    for _, rows, is_region_home, _ in regions:
        if not is_region_home.any():
            continue
        if len(rows) <= SHRINK_FACTOR * len(sets):
            left, right = join_region(sets.take(rows), is_region_home, threshold_pct)
            pairs.append((rows[left], rows[right]))
        else:
            pairs.append(
                find_similar_pairs(sets, rows[is_region_home], rows, threshold_pct)
            )
    left, right = zip(*pairs, strict=True)
    return np.concatenate(left), np.concatenate(right)


def find_similar_pairs(
    sets: ShingleSets, left_rows: np.ndarray, right_rows: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right rows of pairs that meet the threshold, using integer arithmetic."""
    intersection, union = sets.take(left_rows).compare(sets.take(right_rows))
    left_idx, right_idx = np.nonzero(100 * intersection >= threshold_pct * union)
    return left_rows[left_idx], right_rows[right_idx]
