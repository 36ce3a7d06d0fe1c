"""Tests for passage-level deduplication."""

import pytest

from rollscore.llm import queries
from rollscore.llm.passage_dedup import SUFFIXES_PER_PARTITION, dedup_passages
from tests.llm import brute_force
from tests.llm.made_up import (
    mutate_text,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
    table,
    values,
)

PASSAGE = generate_text("passage", 120)


def collect_tokenized_rows(df):
    rows = values(df, "doc_id", "n_words", "n_removed", "text")
    return sort_null_safe(
        (*counts, brute_force.WORD.findall(text or "")) for *counts, text in rows
    )


@pytest.mark.parametrize(
    ("width", "part"), [(50, SUFFIXES_PER_PARTITION), (50, 4), (9, 16), (2, 1000)]
)
def test_removed_words_match_brute_force_for_any_partition_size(spark, width, part):
    words = PASSAGE.split()
    texts = [
        *(
            f"{generate_text(n, n)} {' '.join(words[n : n + 45 + n])} {generate_text(-n, 9)}"
            for n in range(30)
        ),
        *(mutate_text(PASSAGE, 1, seed) for seed in range(20)),
        *(generate_text(seed, 150, vocabulary=2) for seed in range(5)),
        "the " * 500,
        "tick tock " * 100,
        f"{generate_text('long', 20_000)} {PASSAGE}",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(generate_text("odd", 70))]
    result_df = dedup_passages(table(spark, rows), width, part)
    assert collect_tokenized_rows(result_df) == sort_null_safe(
        brute_force.deduplicate_passages(rows, width)
    )


def test_preserves_remaining_whitespace_and_nulls(spark):
    rows = [(1, PASSAGE), (2, f"é  b\n{PASSAGE}\n\nc\td "), (3, None)]
    result_df = dedup_passages(table(spark, rows))
    assert values(result_df, "doc_id", "spans.start", "spans.end", "text") == [
        (1, [], [], PASSAGE),
        (2, [2], [122], "é  b\nc\td "),
        (3, [], [], None),
    ]


def test_handles_empty_input(spark):
    assert dedup_passages(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force_with_single_scan(
    spark, sample_dir, sample_rows, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = queries.repeated_passages(spark, sample_dir)
    assert collect_tokenized_rows(result_df) == sort_null_safe(
        brute_force.deduplicate_passages(sample_rows, 50)
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("documents.parquet") == 1
