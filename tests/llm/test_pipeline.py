"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from rollscore.sources.folders import glob_exists, materialize
from rollscore.sources.warehouse import read_table
from tests.llm import brute_force
from tests.llm.made_up import (
    preserves_input_columns,
    make_edge_case_rows,
    table,
    values,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
        assert preserves_input_columns(results[-1], docs)
    return results


def test_each_stage_processes_full_output_of_previous_stage(spark, sample_dir):
    rows = values(read_table(spark, sample_dir, "documents").where("doc_id < 300"), "*")
    items = values(read_table(spark, sample_dir, "benchmark"), "item_id", "text")
    # Derived from the sample: a near-duplicate with no shared lines and a copy of a benchmark item.
    reversed_text = " ".join(max((row[1] for row in rows), key=len).split()[::-1])
    injected_rows = [
        (8001, reversed_text),
        (8002, reversed_text + " the"),
        (8003, f"{items[0][1]} the"),
    ]
    rows += [
        (*row, None, None, None)
        for row in injected_rows + make_edge_case_rows(rows[0][1])
    ]
    results = run_stages(spark, table(spark, rows, DOCUMENT_SCHEMA), sample_dir)
    identified, line_deduped, doc_deduped, clean, mixed = (
        values(df, "doc_id", "text") for df in results
    )

    assert len(identified) > 0.95 * len(rows) and all(
        text and text.strip() for _, text in identified
    )
    expected = brute_force.deduplicate_lines(identified)
    assert Counter(line_deduped) == Counter(
        (n, text) for n, _, text in expected if text.strip()
    )
    assert results[1].where("n_chars != length(text)").isEmpty()
    canonical_ids = {
        min_id for _, _, min_id, _ in brute_force.find_similarity_clusters(line_deduped)
    }
    assert doc_deduped == [row for row in line_deduped if row[0] in canonical_ids]
    assert 8002 in dict(line_deduped) and 8002 not in canonical_ids
    flags = (report[3] for report in brute_force.contamination(doc_deduped, items))
    assert clean == [
        row for row, contaminated in zip(doc_deduped, flags) if not contaminated
    ]
    assert 8003 in dict(doc_deduped) and 8003 not in dict(clean)
    assert set(mixed) < set(clean) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(text.split()) for _, text in docs) for docs in (clean, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)


def test_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_and_cleans_up_intermediate_tables(
    spark, sample_dir, output, monkeypatch
):
    input_counts, intermediate_files = [], []

    def halve_rows(spark, docs, data_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        halved_df = materialize(docs.orderBy("doc_id").limit(input_counts[-1] // 2))
        intermediate_files.extend(halved_df.inputFiles())
        return halved_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_rows), ("second", halve_rows)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sample_dir, output)
    assert (
        corpus_pipeline.run(spark, sample_dir, output).count() == input_counts[0] // 4
    )
    assert input_counts[1:] == [input_counts[0] // 2] * 2
    assert intermediate_files and not any(
        glob_exists(spark, path) for path in intermediate_files
    )
