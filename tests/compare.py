"""Helpers for comparing job output with expected rows or reference SQL."""

import math
import uuid
from pathlib import Path

import duckdb


def collect_dicts(df):
    """Return a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (by default all) as row tuples in a deterministic order."""
    rows = collect_dicts(df)
    return sorted(
        (tuple(row[name] for name in columns or row) for row in rows), key=repr
    )


def collect_by_key(df, key):
    """Return a DataFrame's rows in a dictionary keyed by a unique column."""
    rows = collect_dicts(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame matches the result of DuckDB SQL over the same warehouse."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, column types and rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match in any order, with a 1e-9 relative float tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert left.keys() == right.keys()
        assert all(
            _values_equal(left[name], right[name]) for name in left
        ), f"{left} != {right}"


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row):
    return [
        f"{value:.6f}" if isinstance(value, float) else repr(value)
        for _, value in sorted(row.items())
    ]


def count_spark_jobs(spark, func):
    """Return the number of Spark jobs triggered by calling ``func``."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
