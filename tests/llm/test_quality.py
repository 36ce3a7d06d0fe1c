"""Tests for text quality metrics and learned filtering rules."""

import numpy as np

from rollscore.llm import queries
from rollscore.llm.decision_list import Condition, DecisionList
from rollscore.llm.quality import apply_quality_rules, learn_rules
from rollscore.sources.warehouse import read_table
from tests.llm import brute_force
from tests.llm.made_up import (
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
    table,
    values,
)

LABEL_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_brute_force(spark):
    texts = [
        generate_text(n, 10 * n, vocabulary=4).replace("w0 ", "\n") for n in range(30)
    ]
    texts += [
        "a\n\n \na\n \na ",
        "<b> #1 | 5% & $*",
        "a b c d e A b c d e",
        generate_text(0, 100_000),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(generate_text(1, 20))]
    actual = values(
        apply_quality_rules(table(spark, rows), DecisionList()),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert actual == sort_null_safe(
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text in rows
    )


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    x, y, z = rng.random((3, 6000))
    true_labels = (x > 0.7) & (y <= 0.4) | (z > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = DecisionList.fit(
        {"x": x[:4000], "y": y[:4000], "z": z[:4000]}, noisy_labels[:4000]
    )
    holdout_rows = list(zip(x.tolist(), y.tolist(), z.tolist(), true_labels.tolist()))[
        4000:
    ]
    holdout_df = spark.createDataFrame(
        holdout_rows, "x double, y double, z double, truth boolean"
    )
    misclassified_df = holdout_df.where(
        rules.first_match().isNotNull() != holdout_df.truth
    )
    assert len(rules.rules) <= 6 and misclassified_df.count() < 40


def test_reports_first_matching_rule(spark):
    too_long = Condition("n_words", True, 15)
    too_many_symbols = Condition("symbol_share", True, 0.1)
    docs_df = table(
        spark,
        [
            (1, generate_text(1, 12)),
            (2, generate_text(1, 12) + "#" * 50),
            (3, "#" + generate_text(1, 30)),
        ],
    )
    result_df = apply_quality_rules(
        docs_df, DecisionList(((too_many_symbols,), (too_long,)))
    )
    expected = [
        (1, True, None),
        (2, False, "symbol_share > 0.1"),
        (3, False, "n_words > 15"),
    ]
    assert values(result_df, "doc_id", "kept", "rule") == expected


def test_handles_edge_case_labels_and_empty_tables(spark):
    rows = [
        (n, generate_text(n, 30) + "#" * 99 * (n % 2)) for n in range(20)
    ] + make_edge_case_rows(generate_text(0, 30))
    label_rows = [(n, 1 - n % 2) for n in range(20)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (9004, 1),
        (77, 0),
    ]
    docs_df = table(spark, rows)
    labels_df = table(spark, label_rows, LABEL_SCHEMA)
    accepted_df = apply_quality_rules(docs_df, learn_rules(docs_df, labels_df)).where(
        "kept AND doc_id < 20"
    )
    assert values(accepted_df, "doc_id") == sort_null_safe(
        (n,) for n in range(0, 20, 2)
    )
    assert learn_rules(docs_df, labels_df.limit(0)) == DecisionList()
    assert learn_rules(docs_df, labels_df.where("quality = 0")) == DecisionList()
    assert (
        apply_quality_rules(
            docs_df.limit(0), learn_rules(docs_df.limit(0), labels_df)
        ).collect()
        == []
    )


def test_rules_from_capped_sample_generalize_to_holdout(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_rules(docs_df, labels_df.where("doc_id % 3 > 0"), max_examples=250)
    holdout_df = apply_quality_rules(docs_df, rules).join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    assert holdout_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.93


def test_sample_corpus_metrics_match_brute_force(spark, sample_dir, sample_rows):
    actual = values(
        queries.quality_verdicts(spark, sample_dir), "doc_id", *METRIC_COLUMNS
    )
    assert actual == sort_null_safe(
        (doc_id, *brute_force.compute_text_metrics(text))
        for doc_id, text in sample_rows
    )
