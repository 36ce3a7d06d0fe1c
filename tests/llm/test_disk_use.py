"""Tests that near-duplicate detection's disk usage scales with input size, not cluster size."""

import time
from pathlib import Path

import pytest

from rollscore.llm import jaccard_join
from rollscore.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from rollscore.sources.folders import materialize
from tests.llm import brute_force
from tests.llm.made_up import mutate_text, sort_null_safe, generate_text, table, values
from tests.test_query_plans import collect_executed_operators, count_shuffled_rows

# Variants of one text, too dissimilar to form a core but too similar to be split.
LOOSE_CLUSTER_ROWS = [
    (n, mutate_text(generate_text("loose", 150), n % 12, n)) for n in range(240)
]


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for root in disk_manager.localDirsString()
        for file in Path(root).glob("*/shuffle_*.data")
    }


def wait_for_deletion(files):
    """Return whether the files are deleted within 10 seconds; Spark removes them asynchronously."""
    deadline = time.monotonic() + 10
    while any(file.exists() for file in files) and time.monotonic() < deadline:
        time.sleep(0.05)
    return not any(file.exists() for file in files)


def test_loose_cluster_is_materialized_once_and_compared_in_batches(spark, monkeypatch):
    materialized_counts, shuffled_counts = [], []

    def materialize_spy(df):
        operators = collect_executed_operators(df.select("*"))
        shuffled_counts.append(
            count_shuffled_rows(
                n for n in operators if "shingles" in n.schema().toDDL()
            )
        )
        result_df = materialize(df)
        materialized_counts.append(result_df.count() if "shingles" in df.columns else 0)
        return result_df

    monkeypatch.setattr(jaccard_join, "materialize", materialize_spy)
    deduped_df = drop_near_duplicates(
        table(spark, LOOSE_CLUSTER_ROWS), block_shingles=4000
    )
    canonical_ids = {
        (min_id,)
        for _, _, min_id, _ in brute_force.find_similarity_clusters(LOOSE_CLUSTER_ROWS)
    }
    assert values(deduped_df, "doc_id") == sort_null_safe(canonical_ids)
    assert max(shuffled_counts) <= 10 * len(LOOSE_CLUSTER_ROWS)
    assert sum(materialized_counts) <= len(LOOSE_CLUSTER_ROWS)


@pytest.mark.parametrize("spread", [0, 1.3])
def test_unsplit_regions_count_each_link_exactly_once(spark, monkeypatch, spread):
    monkeypatch.setattr(jaccard_join, "MAX_SPREAD", spread)
    result_df = cluster_near_duplicates(
        table(spark, LOOSE_CLUSTER_ROWS), block_shingles=6000
    )
    assert values(result_df, "*") == sort_null_safe(
        brute_force.find_similarity_clusters(LOOSE_CLUSTER_ROWS)
    )


def test_shuffle_files_are_deleted_between_steps(spark, monkeypatch):
    def materialize_and_check_cleanup(df):
        existing_files = list_shuffle_files(spark)
        result_df = materialize(df)
        assert wait_for_deletion(list_shuffle_files(spark) - existing_files)
        return result_df

    monkeypatch.setattr(jaccard_join, "materialize", materialize_and_check_cleanup)
    original_conf = spark.conf.getAll
    cluster_near_duplicates(table(spark, LOOSE_CLUSTER_ROWS[:20]))
    assert spark.conf.getAll == original_conf
