"""Tests for the distributed suffix array and line-level deduplication."""

import random

import pytest

from rollscore.llm import queries
from rollscore.llm.line_dedup import dedup_lines, find_repeated_lines
from rollscore.llm.suffix_array import SuffixArray
from tests.llm import brute_force
from tests.llm.made_up import (
    sort_null_safe,
    preserves_input_columns,
    make_edge_case_rows,
    generate_text,
    table,
    values,
)

LONG = generate_text(1, 8)
OTHER = generate_text(2, 8)


@pytest.mark.parametrize("doublings", [1, 2])
def test_ranks_common_prefixes_and_repeats_match_brute_force(spark, doublings):
    rng = random.Random(doublings)
    sequences = [
        [rng.randrange(-1, 2) for _ in range(rng.randrange(1, 14))] for _ in range(150)
    ]
    sequences += [sequences[0], [1] * 14]
    rows = [
        (n, 0, pos, symbol)
        for n, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    symbols = spark.createDataFrame(
        rows, "id long, digest long, position int, symbol long"
    )
    suffix_array = SuffixArray.build(symbols, doublings)

    sorted_suffixes = sorted({tuple(sequences[n][pos:]) for n, _, pos, _ in rows})
    ranks = [
        (n, pos, sorted_suffixes.index(tuple(sequences[n][pos:])))
        for n, _, pos, _ in rows
    ]
    assert values(suffix_array.suffixes, "id", "position", "rank") == sort_null_safe(
        ranks
    )
    lcps = map(brute_force.common_prefix, [(), *sorted_suffixes], sorted_suffixes)
    assert values(suffix_array.common_prefixes(), "rank", "lcp") == sort_null_safe(
        enumerate(lcps)
    )
    repeats = brute_force.earlier_repeats(sequences)
    actual = values(
        suffix_array.earlier_repeats(block_suffixes=7), "id", "position", "repeat"
    )
    assert actual == sort_null_safe((n, pos, repeats[n][pos]) for n, _, pos, _ in rows)


def test_only_suffixes_of_long_repeats_reach_deeper_levels(spark):
    short_seqs = [[1000 + n // 2, 2000, 3000 + n // 2] for n in range(600)]
    long_seqs = [
        list(range(70)),
        [2000, *range(70)],
        [*range(40), 2000, *range(41, 70)],
    ]
    sequences = short_seqs + long_seqs
    rows = [
        (n, 0, pos, symbol)
        for n, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    symbols = spark.createDataFrame(
        rows, "id long, digest long, position int, symbol long"
    )
    suffix_array = SuffixArray.build(symbols)

    first_count, *deeper_counts = (level.count() for level in suffix_array.levels)
    assert (
        first_count > 900
        and len(deeper_counts) == 3
        and max(deeper_counts) <= sum(map(len, long_seqs))
    )
    repeats = brute_force.earlier_repeats(sequences)
    actual = values(suffix_array.earlier_repeats(), "id", "position", "repeat")
    assert actual == sort_null_safe((n, pos, repeats[n][pos]) for n, _, pos, _ in rows)


def test_deleted_lines_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = ["", "}", "short one", "end.", LONG, OTHER]
    texts = [
        "\n".join(rng.choices([*line_pool, generate_text(n + 9, 6)], k=n % 12))
        for n in range(60)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(f"{generate_text(3, 8)}\n{LONG}")]
    actual = values(
        find_repeated_lines(table(spark, rows)), "doc_id", "deleted", "text"
    )
    assert actual == sort_null_safe(brute_force.deduplicate_lines(rows))


def test_removes_short_lines_only_in_duplicate_runs_and_drops_emptied_rows(spark):
    docs = table(
        spark,
        [
            (1, f"{LONG}\n}}\nyes"),
            (2, f"{LONG}\n}}\n{OTHER}\nyes"),
            (3, f"{LONG}\n}}\nyes"),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = dedup_lines(docs)
    expected = [(1, f"{LONG}\n}}\nyes"), (2, f"{OTHER}\nyes"), (4, None), (5, "")]
    assert values(deduped_df, "doc_id", "text") == expected
    assert preserves_input_columns(deduped_df, docs)


def test_keeps_first_occurrence_of_line_repeated_within_document(spark):
    result_df = find_repeated_lines(
        table(spark, [(1, "\n".join([LONG] * 1000))]), min_lines=3
    )
    assert values(result_df, "n_lines", "text") == [(1000, LONG)]


def test_handles_empty_input(spark):
    assert find_repeated_lines(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    expected = brute_force.deduplicate_lines(sample_rows)
    actual = values(
        queries.repeated_lines(spark, sample_dir), "doc_id", "n_removed", "text"
    )
    assert actual == sort_null_safe(
        (doc_id, len(deleted), text) for doc_id, deleted, text in expected
    )
