"""Skew tests: a hot key with a third of all rows is spread across tasks, even without AQE."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from rollscore.llm.html_extraction import extract_main_text
from rollscore.llm.jaccard_join import cluster_near_duplicates
from rollscore.llm.suffix_array import SuffixArray
from rollscore.operators import relational
from tests.compare import collect_sorted_tuples

NUM_ROWS = 3000


@pytest.fixture
def rows(spark, settings, monkeypatch):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(relational, "BROADCAST_ROWS", -1)
    return spark.range(NUM_ROWS).selectExpr("id", "IF(id % 3 = 0, 0, id) AS value")


def assert_no_skew_and_count(df, column):
    """Assert that each partition has under a fifth of the rows; return the column's value counts."""
    partition_ids, column_values = zip(
        *collect_sorted_tuples(df.select(spark_partition_id(), column))
    )
    assert max(Counter(partition_ids).values()) < NUM_ROWS / 5
    return Counter(column_values)


def test_duplicate_documents_do_not_cause_skew(rows):
    clusters = cluster_near_duplicates(
        rows.selectExpr("id AS doc_id", "'text ' || value AS text")
    )
    assert assert_no_skew_and_count(clusters, "n_links") == {0: 2000, 999: 1000}


def test_duplicate_lines_do_not_cause_skew(rows):
    symbols = rows.selectExpr("id", "0L AS digest", "0 AS position", "value AS symbol")
    repeats = SuffixArray.build(symbols).earlier_repeats()
    assert assert_no_skew_and_count(repeats, "repeat") == {0: 2001, 1: 999}


def test_hot_host_does_not_cause_skew(rows):
    pages = rows.selectExpr(
        "id AS page_id",
        "'http://' || value % 100 || '.example/' AS url",
        "'<p>the same words on every page<p>' || id AS html",
    )
    texts = extract_main_text(pages, shard_pages=16)
    assert assert_no_skew_and_count(texts, "n_template_blocks") == {1: NUM_ROWS}
