"""Document keys and global row ranking for corpus-wide operators."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
    struct,
    xxhash64,
)

from rollscore.sources.folders import materialize

# Composite key that identifies a document and defines the document sort order.
DOC_KEY_COLUMNS = ["id", "digest"]

_NULL_ID_SENTINEL = 2**63 - 1
# monotonically_increasing_id() stores the partition ID above this many row number bits.
_ROW_BITS = 33


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and a ``row`` struct containing the full input row.

    A null ``doc_id`` sorts last, and a hash of the text breaks ties between equal IDs. Rows with
    the same ID and hash are treated as one document. Nesting the input columns in ``row`` prevents
    name collisions with intermediate columns.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("digest"),
        struct("*").alias("row"),
    )


def ranked(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Add a zero-based global ``rank`` column. Rows must be unique on ``sort_keys``.

    Rows are range-partitioned, sorted and materialized. Only the row count of each partition is
    collected to the driver.
    """
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    materialized_df = materialize(
        sorted_df.withColumn("rank", monotonically_increasing_id())
    )
    partition_id = shiftright("rank", _ROW_BITS).cast("int")
    counts = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
    )
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")[
        partition_id
    ]
    return materialized_df.withColumn("rank", offset + col("rank") % (1 << _ROW_BITS))
