"""Compare corpus jobs that can be expressed in SQL with their DuckDB reference queries."""

import pytest

from rollscore.llm import queries, queries_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
    ],
    ids=["contamination", "near_duplicates", "repeated_lines"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)
