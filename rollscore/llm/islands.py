"""Initial partitioning for the Jaccard join: groups (islands) with no matches between them.

Unrelated texts share no shingles, so nearly all pairs are at distance 1, and a pivot at distance 1
from two sets gives no bound on their distance. Pivots only help among related sets, which are found
by two lossless filters. The count filter drops sets with too many unique shingles to have a match,
and the prefix filter requires matching sets to share one of their rarest shingles. Both need
frequencies for only a sample of each set: the "counted" shingles, those with a negative hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, log2, sequence

from rollscore.llm.batches import (
    to_list_array,
    mark_run_starts,
    iter_slices,
    to_utf8_bytes,
)
from rollscore.llm.shingles import ShingleSets
from rollscore.operators.components import find_connected_components
from rollscore.operators.relational import salted_join
from rollscore.sources.folders import materialize

# Target number of shingles that a task counts at a time.
SHINGLES_PER_BUCKET = 500_000

_MIN_BUCKETS = 64
_BANDS_PER_DOUBLING = 3
# Placeholder for any shingle that a task has already seen in two sets.
_SHARED_SENTINEL = 0


def count_shared_shingles(
    texts: DataFrame, width: int, total_sampled: int
) -> DataFrame:
    """Return an upper bound on the number of ``shared`` sampled shingles for each ``set_id``.

    Shingles are truncated to 32 bits within their bucket for the shuffle. A shingle found in two
    sets of a slice is resolved map-side and sent once, so frequent shingles do not cause skew.
    """
    buckets = max(total_sampled // SHINGLES_PER_BUCKET, _MIN_BUCKETS)
    bucket_schema = "bucket long, shingles array<int>, holders array<long>"
    return (
        texts.mapInArrow(partial(_partition_shingles, width, buckets), bucket_schema)
        .groupBy("bucket")
        .applyInArrow(_count_shared, "set_id long, shared long")
        .groupBy("set_id")
        .agg(F.sum("shared").alias("shared"))
    )


def find_candidate_groups(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the ``set_id`` and ``island`` of each set of ``shingles`` that may have a match.

    Uses prefix filtering. Sampled shingles are ordered by ascending frequency, followed by the rest
    in hash order. Matching sets differ in a bounded number of shingles, so their first common
    shingle lies within a short prefix of both. A blocking key combines a size band with the minimum
    and maximum ids of the sets containing a shingle. Each set has edges to the keys of its prefix,
    in every band from that of its smallest possible match to its own, and the islands are the
    connected components. Banding stops a short text from merging the groups of long texts that
    quote it.
    """
    prefix_length_sql = f"int(size * {100 - threshold_percent:d}L DIV 100) + 1"
    postings = shingle_sets.withColumn("size", F.size("shingles")).selectExpr(
        "set_id",
        "size",
        f"explode(slice(shingles, 1, greatest(counted, {prefix_length_sql}))) AS shingle",
    )
    shingle_stats = postings.groupBy("shingle").agg(
        expr("count(*) AS holders"), expr("xxhash64(min(set_id), max(set_id)) AS ends")
    )
    frequency_window = Window.partitionBy("set_id").orderBy("holders", "ends")
    min_match_size = expr(f"size + 1 - ({prefix_length_sql})")
    edges = materialize(
        salted_join(
            postings, shingle_stats.where("holders > 1"), ["shingle"], ["set_id"]
        )
        .groupBy("set_id", "size", "holders", "ends")
        .count()
        .withColumn("rarer", F.sum("count").over(frequency_window) - col("count"))
        .where(f"rarer < {prefix_length_sql} AND ends IS NOT NULL")
        .select("set_id", "size", "ends")
        .distinct()
        .withColumn(
            "band", explode(sequence(_size_band(min_match_size), _size_band("size")))
        )
        .selectExpr("set_id AS a", "xxhash64(ends, band) AS b")
    )
    components = find_connected_components(edges).join(
        edges.selectExpr("a AS id").distinct(), "id", "semi"
    )
    return components.selectExpr("id AS set_id", "leader AS island")


def _size_band(size: Column | str) -> Column:
    return floor(_BANDS_PER_DOUBLING * log2(size))


def _partition_shingles(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        shingle_sets = ShingleSets.of_texts(to_utf8_bytes(texts), width)
        is_sampled = shingle_sets.values < 0
        if not is_sampled.any():
            continue
        keys = shingle_sets.values[is_sampled] % (buckets << 32)
        set_ids = np.repeat(shingle_sets.ids(), shingle_sets.sizes)[is_sampled]
        is_first, is_shared = _mark_first_and_shared(keys, set_ids)
        # Entries already known to be shared only need counting, so they can go to any bucket.
        sentinel_keys = np.full(
            is_shared.sum(), (keys.sum() % buckets) << 32 | _SHARED_SENTINEL
        )
        keys = np.append(keys[is_first], sentinel_keys)
        set_ids = np.append(set_ids[is_first], set_ids[is_shared])
        bucket_ids = keys >> 32
        # A stable sort keeps each set's shingles contiguous, which improves shuffle compression.
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
        offsets = np.append(starts, len(order))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]],
                "shingles": to_list_array(keys[order].astype(np.int32), offsets),
                "holders": to_list_array(set_ids[order], offsets),
            }
        )


def _count_shared(bucket: pa.Table) -> pa.Table:
    shingles, set_ids = (
        ShingleSets.of_column(bucket[name]).values for name in ("shingles", "holders")
    )
    _, is_shared = _mark_first_and_shared(shingles, set_ids)
    unique_ids, counts = np.unique(
        set_ids[is_shared | (shingles == _SHARED_SENTINEL)], return_counts=True
    )
    return pa.table({"set_id": unique_ids, "shared": counts})


def _mark_first_and_shared(
    shingles: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each shingle's first entry and all entries of shingles in multiple sets."""
    codes, unique_shingles = pd.factorize(shingles)
    is_first = mark_run_starts(np.maximum.accumulate(codes))
    is_shared = np.zeros(len(unique_shingles), dtype=bool)
    is_shared[codes[set_ids != set_ids[is_first][codes]]] = True
    return is_first, is_shared[codes]
