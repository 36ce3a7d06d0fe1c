"""Tests for mixing sources to target weights."""

from collections import Counter
from itertools import cycle

import pytest

from rollscore.llm import queries
from rollscore.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.llm import brute_force
from tests.llm.made_up import (
    sort_null_safe,
    preserves_input_columns,
    make_edge_case_rows,
    table,
    values,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["big", "big", "big", "big", "Z", "é", "😀", None]
ROWS = [
    *((n, "w " * (n * n % 97), SOURCES[n % 8]) for n in range(400)),
    *((*row, "big") for row in make_edge_case_rows("a b c")),
    (500, None, "wordless"),
]


def assert_meets_targets(plan):
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.allocate_word_targets(
        sizes, dict(zip(sorted_sources, cycle((3, 1, 2))))
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1
    for source, target in targets.items():
        max_doc_size = max(row.size for row in plan if row.source == source)
        assert abs(sampled_words[source] - target) <= max_doc_size / 2 + 1e-6


def test_plan_meets_targets_and_ignores_row_order_and_partitioning(spark):
    docs = table(spark, ROWS, SOURCE_DOCUMENT_SCHEMA)
    reversed_docs = table(spark, ROWS[::-1], SOURCE_DOCUMENT_SCHEMA, partitions=1)
    weights = assign_round_robin_weights(docs, (3, 1, 2))
    plan = plan_mix(docs, weights, fan_in=6).collect()
    assert len(plan) == len(ROWS)
    assert_meets_targets(plan)
    assert sort_null_safe(
        plan_mix(reversed_docs, weights, fan_in=6).collect()
    ) == sort_null_safe(plan)


def test_sampling_is_not_biased_by_document_length(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id",
        "repeat('w ', if(id % 2 = 0, 1, 40)) AS text",
        "'only' AS source",
    )
    plan = plan_mix(docs, assign_round_robin_weights(docs, [1]), scale=1.3)
    mean_copies = dict(plan.groupBy("size").avg("copies").collect())
    assert mean_copies == pytest.approx({1: 1.3, 40: 1.3}, abs=0.025)


def test_mix_contains_planned_copies_of_each_row(spark):
    docs = table(spark, ROWS, SOURCE_DOCUMENT_SCHEMA)
    weight_rows = [
        ("big", 2.0),
        ("big", 1.0),
        (None, 1.0),
        ("Z", None),
        ("absent", 5.0),
    ]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    mixed_df = mix_sources(docs, weights, scale=1)
    plan = plan_mix(docs, weights, scale=1).collect()
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert values(mixed_df, "doc_id", "source") == sort_null_safe(expected)
    assert {source for _, source in expected} == {"big", None}
    assert preserves_input_columns(mixed_df, docs)


def test_handles_empty_input(spark):
    docs = table(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert plan_mix(docs, assign_round_robin_weights(docs, (3, 1, 2))).collect() == []


def test_sample_corpus_meets_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir)
    assert_meets_targets(plan.collect())
    source_totals = plan.groupBy("source", "target").sum("taken")
    assert (
        source_totals.selectExpr("median(abs(`sum(taken)` / target - 1))").first()[0]
        < 0.01
    )
