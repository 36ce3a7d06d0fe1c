"""Tests for benchmark decontamination."""

import hashlib

import pytest

from rollscore.llm import decontamination, queries
from rollscore.llm.corpus import DOC_KEY_COLUMNS
from rollscore.llm.decontamination import (
    SHARD_BYTES,
    WuManber,
    decontaminate,
    find_contamination,
)
from rollscore.llm.words import ALPHANUMERIC_TABLE, WordBatch
from rollscore.sources.folders import materialize
from rollscore.sources.warehouse import read_table
from tests.llm import brute_force
from tests.llm.made_up import (
    sort_null_safe,
    preserves_input_columns,
    make_edge_case_rows,
    generate_text,
    table,
    values,
)

ITEM_SCHEMA = "item_id long, text string"
REPORT_COLUMNS = ["doc_id", "n_words", "n_hit", "contaminated", "items"]
QUESTION = generate_text("question", 30)
ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, " ".join(QUESTION.split()[10:]) + " " + generate_text("more", 5)),
    (11, "One!"),
    (12, None),
    (13, "?!"),
    (None, "çödé 😀"),
    *(
        (20 + length, generate_text(length, length, vocabulary=2))
        for length in range(4, 20)
    ),
]
ROWS = [
    (
        1,
        f"{generate_text(1, 200)} {QUESTION.upper().replace(' ', ', ')}. {generate_text('more', 5)}",
    ),
    (2, " ".join(QUESTION.split()[:12])),
    (3, " ".join(QUESTION.split()[12:24])),
    (4, f"{generate_text(4, 50_000)} {QUESTION}"),
    *((doc_id, generate_text(doc_id, 400, vocabulary=2)) for doc_id in range(100, 110)),
    *make_edge_case_rows(QUESTION),
]


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 400])
def test_contamination_matches_brute_force_for_any_shard_size(spark, shard_bytes):
    docs = table(spark, ROWS)
    benchmark = table(spark, ITEMS, ITEM_SCHEMA)
    result_df = find_contamination(docs, benchmark, shard_bytes=shard_bytes)
    assert values(result_df, *REPORT_COLUMNS) == sort_null_safe(
        brute_force.contamination(ROWS, ITEMS)
    )


def test_materializes_only_matches_between_shards(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    docs = table(spark, ROWS)
    benchmark = table(spark, ITEMS, ITEM_SCHEMA)
    clean_df = decontaminate(docs, benchmark, shard_bytes=400)
    assert values(clean_df, "*") == values(decontaminate(docs, benchmark), "*")
    assert materialized and all(
        set(hits.columns) == {*DOC_KEY_COLUMNS, "spans", "items"}
        for hits in materialized
    )
    assert all(hits.where("size(spans) = 0").isEmpty() for hits in materialized)


def test_reports_all_items_sharing_a_prompt(spark):
    items = [(item_id, f"{QUESTION} answer{item_id}") for item_id in range(3000)]
    docs = table(spark, [(1, " ".join([QUESTION] * 500))])
    result_df = find_contamination(docs, table(spark, items, ITEM_SCHEMA))
    assert values(result_df, "n_hit", "items") == [
        (15_000, sorted(map(str, range(3000))))
    ]


def test_decontaminate_evaluates_search_udf_once(spark, capsys):
    decontaminate(table(spark, ROWS), table(spark, ITEMS, ITEM_SCHEMA)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_shift_table_skips_most_positions_in_clean_text():
    item, text = (
        WordBatch([text.encode()], ALPHANUMERIC_TABLE)
        for text in (QUESTION, generate_text(0, 10_000))
    )
    assert len(WuManber(item.hashes(), item.windows(13), 13).stops(text.hashes())) < 10


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (1, f"{QUESTION} {generate_text(1, 570)}"),
        (2, f"{QUESTION} {generate_text(1, 571)}"),
        (3, None),
    ]
    docs = table(spark, rows)
    clean_df = decontaminate(docs, table(spark, ITEMS[:1], ITEM_SCHEMA))
    assert values(clean_df, "doc_id", "text") == rows[1:]
    assert preserves_input_columns(clean_df, docs)


def test_handles_empty_inputs(spark):
    assert decontaminate(
        table(spark, ROWS), table(spark, [], ITEM_SCHEMA)
    ).count() == len(ROWS)
    assert (
        find_contamination(table(spark, []), table(spark, ITEMS, ITEM_SCHEMA)).collect()
        == []
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    items = values(read_table(spark, sample_dir, "benchmark"), "item_id", "text")
    expected = sort_null_safe(
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, contaminated, ids in brute_force.contamination(sample_rows, items)
    )
    assert values(queries.benchmark_contamination(spark, sample_dir), "*") == expected
