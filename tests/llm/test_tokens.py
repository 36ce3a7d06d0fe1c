"""Tests for chunked tokenization and token counts."""

import os
import random

import pytest

from rollscore.llm import queries
from rollscore.llm.tokens import ChunkedEncoder, count_tokens
from tests.llm.made_up import (
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
    table,
    values,
)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def count_tokens_unchunked(encoder, rows):
    counts = (
        (doc_id, text or "", len(encoder.model.encode(text or "")))
        for doc_id, text in rows
    )
    return sort_null_safe(
        (doc_id, len(text.encode()), n, n > 4096) for doc_id, text, n in counts
    )


def make_chunk_boundary_texts(seed):
    """Return synthetic texts with long repeated runs that often misalign at chunk boundaries."""
    rng = random.Random(seed)
    pieces = ["the", "inter", "national", "<s>", "12", *" \na=▁🧿語é\0"]
    texts = ["", "a" * 3001, " " * 999, "ab" * 700, "-" * 1000 + " end", "🧿" * 200]
    for _ in range(150):
        texts.append(
            "".join(p * rng.choice([1, 1, 2, 37]) for p in rng.choices(pieces, k=40))
        )
    return texts


@pytest.mark.parametrize(("chunk", "overlap"), [(1, 1), (7, 2), (50, 8), (300, 64)])
def test_chunked_encoding_matches_unchunked(model_file, chunk, overlap):
    encoder = ChunkedEncoder(model_file, chunk, overlap)
    for text in make_chunk_boundary_texts(chunk):
        assert encoder.encode(text).tolist() == encoder.model.encode(text)


@pytest.mark.parametrize(("section", "overlap"), [(5, 1), (97, 16)])
def test_splitting_documents_across_tasks_preserves_counts(
    spark, model_file, section, overlap
):
    encoder = ChunkedEncoder(model_file, overlap_chars=overlap)
    rows = [
        *enumerate(make_chunk_boundary_texts(section)),
        *make_edge_case_rows(generate_text(1, 300)),
    ]
    counts_df = count_tokens(table(spark, rows), encoder, section_size=section)
    assert values(counts_df, "*") == count_tokens_unchunked(encoder, rows)


def test_handles_edge_case_rows_and_empty_table(spark, model_file):
    encoder = ChunkedEncoder(model_file)
    rows = [(1, generate_text(1, 100_000)), *make_edge_case_rows("<s> </s>")]
    assert values(
        count_tokens(table(spark, rows), encoder), "*"
    ) == count_tokens_unchunked(encoder, rows)
    assert count_tokens(table(spark, []), encoder).collect() == []


def test_sample_corpus_counts_match_unchunked(
    spark, sample_dir, sample_rows, model_file
):
    expected = count_tokens_unchunked(ChunkedEncoder(model_file), sample_rows)
    assert values(queries.token_counts(spark, sample_dir), "*") == expected
