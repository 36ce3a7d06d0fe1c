"""General-purpose relational operators that tolerate data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    is_valid_utf8,
    lit,
    max_by,
    nullif,
    pmod,
    split,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from rollscore.functions.sql_text import quote, quote_all, total

# Broadcast thresholds: maximum row count and maximum total size of the values in bytes.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 << 20
# Maximum number of hot keys to salt, and salts per shuffle partition that a key would fill.
HOT_KEYS = 100
SALTS_PER_PARTITION = 32
# Number of salt buckets (maximum tasks per key) when every key is salted.
SALTS = 1024
# Target number of narrow rows per task in a sort-based aggregation.
ROWS_PER_TASK = 500_000

_PLAIN_TYPES = (NumericType, StringType, DateType)
# Delimiter and null sentinel used to pack string columns into one string for a shuffle.
_SEPARATOR, _NULL_MARK = "\t", "~"


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the broadcast row and byte thresholds.

    Scans the data because Spark's own estimate, based on compressed size, can be very inaccurate.
    """
    column_sizes = [
        (
            f"nvl(octet_length(CAST({quote(field.name)} AS STRING)), 0L)"
            if isinstance(
                field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
            )
            else "8"
        )
        for field in df.schema
    ]
    row_count, size_bytes = df.selectExpr(
        "count(*)", f"nvl(sum({total(column_sizes)}), 0)"
    ).first()
    return row_count <= BROADCAST_ROWS and size_bytes <= BROADCAST_BYTES


def with_join_hint(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, and a sort-merge hint otherwise.

    ``at_most`` is an upper bound on the row count. It must hold for any input and assumes short
    values. If omitted, the DataFrame is scanned to measure its size, so it should be materialized.
    """
    small = is_broadcastable(df) if at_most is None else at_most <= BROADCAST_ROWS
    return df.hint("broadcast" if small else "merge")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with unique ``keys``, using null-safe equality.

    In a shuffle join, adaptive query execution splits skewed partitions. This works even when
    ``lookup`` is aggregated on the same keys, because null-safe keys force a separate shuffle on
    each side.
    """
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = rows.join(lookup.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())


def hot_keys(rows: DataFrame, *keys: str) -> dict[int, int]:
    """Map key hash to salt count for the null and most frequent keys that need salting.

    Scans the key columns once, so the input should be materialized.
    """
    key_hash = _key_hash_sql(keys)
    null_count_sql = f"struct(xxhash64(NULL), count_if({key_hash} = xxhash64(NULL)))"
    top_k_sql = f"approx_top_k({key_hash}, {HOT_KEYS}, {10 * HOT_KEYS})"
    top_k, nulls, row_count = rows.selectExpr(
        top_k_sql, null_count_sql, "greatest(count(*), 1)"
    ).first()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_row = SALTS_PER_PARTITION * num_partitions / row_count
    salt_counts = {
        value: math.ceil(salts_per_row * count) for value, count in [*top_k, nulls]
    }
    return {value: count for value, count in salt_counts.items() if count > 1}


def hot_key_salt(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> Column:
    """Return a salt hashed from the ``spread_by`` columns for ``hot_keys``, and null otherwise.

    Partitioning a window by the keys and this salt splits hot keys and leaves other keys intact.
    """
    map_entries = ", ".join(f"{value}L, {SALTS}" for value in hot_keys(rows, *keys))
    num_salts = expr(
        f"CAST(map({map_entries}) AS MAP<BIGINT, INT>)[{_key_hash_sql(keys)}]"
    )
    return pmod(F.hash(*quote_all(spread_by)), num_salts)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Like ``join_lookup``, for a lookup that grows with the input and is likely to be shuffled.

    Hot keys are salted by hashing the ``spread_by`` columns, and their ``lookup`` rows are
    replicated once per salt. ``hot`` defaults to the ``hot_keys`` of ``rows``.
    """
    hot = hot_keys(rows, *keys) if hot is None else hot
    map_entries = ", ".join(f"{value}L, {count}" for value, count in hot.items())
    num_salts = expr(
        f"nvl(CAST(map({map_entries}) AS MAP<BIGINT, INT>)[{_key_hash_sql(keys)}], 1)"
    )
    salted = rows.withColumn("_salt", pmod(F.hash(*quote_all(spread_by)), num_salts))
    with_salt_count = lookup.withColumn("_salt", num_salts)
    replicated = with_salt_count.withColumn(
        "_salt", expr("explode(sequence(0, _salt - 1))")
    )
    return join_lookup(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is ``small``, and a salted join otherwise.

    If ``small`` is None, the lookup is scanned to measure its size, so it should be materialized.
    """
    if is_broadcastable(lookup) if small is None else small:
        return join_lookup(rows, broadcast(lookup), keys, how)
    return salted_join(rows, lookup.hint("merge"), keys, spread_by, how)


def left_join_groups(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Left-join a per-group lookup table, salting hot keys if it is too large to broadcast.

    Size is checked as in ``with_join_hint``. No row id is required: the salt is hashed from all
    numeric, string and date columns.
    """
    small = None if at_most is None else at_most <= BROADCAST_ROWS
    salt_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, _PLAIN_TYPES)
    ]
    return broadcast_or_salted_join(
        rows, lookup, keys, salt_cols or keys, "left", small
    )


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row by ``order``. Supports streaming.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    latest_row = max_by(struct(*quote_all(value_cols)), struct(*quote_all(order)))
    deduped = rows.groupBy(*quote_all(keys)).agg(latest_row.alias("_last"))
    return deduped.select(*quote_all(keys), "_last.*")


def latest_of_wide(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like ``latest``, but pack many short string columns into one for the sort and shuffle.

    Even a single character takes 16 bytes as a separate column. Rows that would not round-trip
    through the delimited format fall back to an array, so any string value is safe.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    string_cols = [
        quote(name)
        for name, dtype in rows.dtypes
        if dtype == "string" and name in value_cols
    ]
    if len(string_cols) < 2:
        return latest(rows, keys, order)

    null_mark = lit(_NULL_MARK)
    content = concat_ws(" ", *string_cols)
    can_pack = (
        is_valid_utf8(content)
        & ~content.contains(_SEPARATOR)
        & ~content.contains(null_mark)
    )
    delimited = concat_ws(
        _SEPARATOR, *(coalesce(column, null_mark) for column in string_cols)
    )
    packed = rows.select(
        *(column for column in quote_all(rows.columns) if column not in string_cols),
        when(can_pack, delimited).alias("_line"),
        when(~can_pack, array(*string_cols)).alias("_apart"),
    )
    deduped = latest(packed, keys, order).withColumn(
        "_fields", split("_line", _SEPARATOR)
    )
    unpacked = {
        column: coalesce(col("_apart")[index], nullif(col("_fields")[index], null_mark))
        for index, column in enumerate(string_cols)
    }
    values = (
        unpacked.get(quote(name), col(quote(name))).alias(name) for name in value_cols
    )
    return deduped.select(*quote_all(keys), *values)


def aggregate_with_scaled_partitions(
    rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate materialized rows by ``key``, scaling the partition count with the row count.

    Intended for wide aggregations over small groups. Their partial results are larger than the
    input but compress well, so Spark would give each task far more than it can sort in memory.
    This shuffles the raw rows instead, and pre-aggregates only ``hot_keys``.
    """
    num_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_hot_key = expr(_key_hash_sql([key])).isin(list(hot_keys(rows, key)))
    repartitioned = rows.where(~is_hot_key).repartition(
        max(num_partitions, parallelism), quote(key)
    )
    return aggregate(repartitioned).unionByName(aggregate(rows.where(is_hot_key)))


def evaluate_once(
    rows: DataFrame, *existing_cols: str, **new_cols: Column
) -> DataFrame:
    """Force expensive columns, existing or new, to be evaluated only once per row.

    Spark inlines a projected expression into a downstream filter at every reference. It does not
    inline across a generator, so a single-row generator acts as an optimization barrier.
    """
    extended = rows.withColumns(new_cols)
    expensive_cols = quote_all([*existing_cols, *new_cols])
    other_cols = (
        column for column in quote_all(extended.columns) if column not in expensive_cols
    )
    return extended.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(expensive_cols)})))"
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(quote_all(keys))})"
