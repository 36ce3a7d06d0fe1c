"""Tests for the Jaccard similarity join."""

import numpy as np
import pytest

from rollscore.llm import queries, voronoi
from rollscore.llm.islands import find_candidate_groups
from rollscore.llm.jaccard_join import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from rollscore.llm.shingles import ShingleSets
from tests.llm import brute_force
from tests.llm.made_up import (
    mutate_text,
    sort_null_safe,
    preserves_input_columns,
    make_edge_case_rows,
    generate_text,
    table,
    values,
)


def make_similar_texts():
    """Build tight and loose clusters, a long chain, a shared passage and pairs at the threshold."""
    chain = generate_text("chain", 1500).split()
    return [
        *(mutate_text(generate_text("tight", 150), 1, seed) for seed in range(40)),
        *(
            mutate_text(generate_text("loose", 150), seed % 5, seed)
            for seed in range(60)
        ),
        *(" ".join(chain[start : start + 104]) for start in range(0, 1300, 11)),
        *(
            f"{generate_text('passage', 80)} {generate_text(seed, seed)}"
            for seed in range(40)
        ),
        *(generate_text("nested", n_words) for n_words in (83, 84, 104, 129, 130)),
        *(generate_text(seed, 60) for seed in range(100, 120)),
        "a b c",
        "A  B\nC",
        "a b c d",
    ]


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_join_region_returns_each_similar_pair_exactly_once(percent):
    shingle_sets = ShingleSets.of_texts(
        [text.encode() for text in make_similar_texts()], 5
    )
    indices = np.arange(len(shingle_sets))
    home_mask = indices % 7 > 0
    expected = zip(
        *voronoi.find_similar_pairs(shingle_sets, indices[home_mask], indices, percent)
    )
    assert sorted(
        zip(*voronoi.join_region(shingle_sets, home_mask, percent))
    ) == sorted(expected)


def test_tight_cluster_forms_single_core_without_comparisons():
    texts = [
        mutate_text(generate_text("tight", 150), 1, seed).encode()
        for seed in range(500)
    ]
    shingle_sets = ShingleSets.of_texts(texts, 5)
    pivots = voronoi.choose_pivots(
        shingle_sets.take(np.arange(voronoi.PIVOT_SAMPLE_SIZE))
    )
    inner, outer = voronoi.split(shingle_sets, np.ones(500, dtype=bool), pivots, 80)
    assert inner.core.sum() == 500 and len(outer.rows) == 0


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 8000])
def test_clusters_and_links_match_brute_force_for_any_block_size(spark, block_shingles):
    long_text = generate_text("long", 30_000)
    rows = [
        *enumerate([*make_similar_texts(), long_text, long_text + " end"]),
        *make_edge_case_rows(generate_text(0, 9)),
    ]
    result_df = cluster_near_duplicates(
        table(spark, rows), block_shingles=block_shingles
    )
    assert values(result_df, "*") == sort_null_safe(
        brute_force.find_similarity_clusters(rows)
    )


@pytest.mark.parametrize(("width", "percent"), [(1, 80), (2, 50)])
def test_filters_preserve_links_between_small_sets(spark, width, percent):
    rows = [
        (n, generate_text(n, 1 + n % 14, vocabulary=12 // width**2 + n % 3))
        for n in range(400)
    ]
    result_df = cluster_near_duplicates(table(spark, rows), width, percent)
    assert values(result_df, "*") == sort_null_safe(
        brute_force.find_similarity_clusters(rows, width, percent)
    )


def test_short_quotes_do_not_merge_unrelated_candidate_groups(spark):
    originals = [generate_text(seed, 300) for seed in range(30)]
    quotes = [
        f"{generate_text(seed, 20)} {generate_text(seed + 1, 20)}" for seed in range(29)
    ]
    texts = [*originals, *(text.split(" ", 20)[-1] for text in originals), *quotes]
    shingle_sets = [ShingleSets.of_texts([text.encode()], 5).values for text in texts]
    rows = [
        (n, int((shingles < 0).sum()), shingles.tolist())
        for n, shingles in enumerate(shingle_sets)
    ]
    shingles_df = spark.createDataFrame(
        rows, "set_id long, counted int, shingles array<long>"
    )
    group_ids = dict(find_candidate_groups(shingles_df, 50).collect())
    assert all(group_ids[n] == group_ids[n + 30] for n in range(30))
    assert len({group_ids[n] for n in range(30)}) == 30


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other = generate_text(2, 200)
    rows = [
        (5, text),
        (3, mutate_text(text, 1, 0)),
        (None, text),
        (7, other),
        (7, other),
        (8, None),
    ]
    docs = table(spark, [*rows, (9, None), (10, "")])
    deduped_df = drop_near_duplicates(docs)
    assert values(deduped_df, "doc_id") == sort_null_safe(
        [(3,), (7,), (8,), (9,), (10,)]
    )
    assert preserves_input_columns(deduped_df, docs)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    result_df = queries.near_duplicate_classes(spark, sample_dir)
    assert values(result_df, "*") == sort_null_safe(
        brute_force.find_similarity_clusters(sample_rows)
    )
