"""Verify that Spark's physical plans scale to large voter rolls."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence, spark_partition_id

from rollscore import Grouping, PublishedTable, impute_scores, score, score_sheet
from rollscore.operators import checks, matching, relational, roll
from rollscore.operators.components import find_connected_components
from rollscore.operators.relational import (
    join_lookup,
    broadcast_or_salted_join,
    salted_join,
    hot_keys,
    latest,
    with_join_hint,
)
from rollscore.plans import feeds, quality, scores, targeting
from rollscore.sources.folders import materialize
from rollscore.sources.warehouse import ROLL, read_table
from tests.compare import collect_sorted_tuples
from tests.made_up import ELECTION_COLUMNS, update, voter, warehouse

SHUFFLE_ONLY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def collect_executed_operators(df):
    """Run a DataFrame and return its physical operators, including subqueries but not reused nodes."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        elif not node.nodeName().startswith("Reused"):
            yield node
            for subplans in (node.children(), node.subqueries()):
                for i in range(subplans.size()):
                    yield from walk(subplans.apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def describe_operators(operators):
    return "\n".join(node.verboseStringWithOperatorId() for node in operators)


def count_shuffled_rows(operators):
    exchanges = (node for node in operators if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def max_partition_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(
        collect_sorted_tuples(df.withColumn("task", spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def replicate_rows(df, num_copies):
    return df.withColumn("copy", explode(sequence(lit(1), lit(num_copies))))


def test_scoring_is_lazy(spark, odd_dir):
    voters_df = read_table(spark, odd_dir, "voter_file")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "build a plan")
    score_sheet(voters_df, ROLL)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    voters_df.count()
    assert tracker.getJobIdsForGroup("planning") == []


def test_scoring_uses_two_pruned_scans_and_no_sort(spark, odd_dir):
    voters_df = read_table(spark, odd_dir, "voter_file")
    operators = collect_executed_operators(
        score_sheet(voters_df, scores.MAJOR_PARTY_ROLL)
    )
    scans = [node for node in operators if node.nodeName().startswith("Scan parquet")]
    assert len(scans) == 2
    assert describe_operators(scans).count("In(party, [AMBER,COBALT])") == 2
    assert "address" not in describe_operators(scans)
    assert not re.search(
        "Sort|Window|Python", " ".join(node.nodeName() for node in operators)
    )


def test_scoring_shuffle_size_is_independent_of_roll_size(spark, odd_dir):
    voters_df = read_table(spark, odd_dir, "voter_file")
    small_operators, large_operators = (
        collect_executed_operators(
            score(replicate_rows(voters_df, num_copies), ROLL).select(
                "normalized_turnout"
            )
        )
        for num_copies in (1, 50)
    )
    assert count_shuffled_rows(small_operators) == count_shuffled_rows(large_operators)


def test_scoring_codegen_stays_below_jit_method_size_limit(spark, odd_dir, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    scored_df = score_sheet(read_table(spark, odd_dir, "voter_file"), ROLL)
    stages = (
        scored_df.where("normalized_turnout > 0.5")
        ._jdf.queryExecution()
        .debug()
        .codegenToSeq()
    )
    assert (
        0
        < max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        < 8000
    )


@pytest.mark.parametrize(
    ("rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_respects_row_limit(spark, monkeypatch, rows, join):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 10)
    joined_df = join_lookup(
        spark.range(100),
        with_join_hint(spark.range(rows).selectExpr("id", "-id")),
        ["id"],
    )
    assert join in describe_operators(collect_executed_operators(joined_df))


def test_latest_shuffles_one_row_per_partition_for_hot_key(spark):
    df = spark.range(0, 10_000, numPartitions=4).selectExpr(
        "'hot' || id % 1 AS key", "id"
    )
    assert (
        count_shuffled_rows(collect_executed_operators(latest(df, ["key"], ["id"])))
        == 4
    )


def test_non_broadcast_lookup_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 9 = 0, id, 0) AS key", "id"
    )
    lookup_df = spark.range(100).groupBy(col("id").alias("key")).count()
    assert "skew=true" in describe_operators(
        collect_executed_operators(join_lookup(df, lookup_df, ["key"]))
    )


def test_salted_join_balances_hot_keys_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END key", "id"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(df, lookup_df, ["key"], spread_by=["id"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", "left")
    )
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task"), "value")
        .groupBy("task")
        .count()
    )
    assert max(collect_sorted_tuples(partition_counts_df, "count")) < (30_000 / 6,)


def test_top_voters_uses_partial_window_group_limit(spark, odd_dir):
    operators = collect_executed_operators(
        targeting.top_voters_per_precinct(spark, odd_dir)
    )
    assert "Partial" in describe_operators(
        n for n in operators if n.nodeName() == "WindowGroupLimit"
    )


def test_broadcast_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 1000)
    assert relational.is_broadcastable(spark.range(5).selectExpr("repeat('x', 100)"))
    assert not relational.is_broadcastable(
        spark.range(5).selectExpr("array(repeat('x', 300))")
    )


def test_rare_null_keys_are_salted_at_high_partition_counts(spark, settings):
    settings({"spark.sql.shuffle.partitions": "50000"})
    df = spark.range(50_000).selectExpr("IF(id < 10, NULL, id) AS key")
    assert max(hot_keys(df, "key").values()) == 10 * relational.SALTS_PER_PARTITION


def test_large_lookup_join_on_composite_key_is_salted(spark, settings):
    settings(SHUFFLE_ONLY_CONF)
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS a", "'x' AS b", "id")
    lookup_df = spark.range(30_000).selectExpr("id AS a", "'x' AS b")
    assert (
        max_partition_share(
            broadcast_or_salted_join(df, lookup_df, ["a", "b"], ["id"], small=False)
        )
        < 1 / 6
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda df: score(df, ROLL, cohort=Grouping("party")),
        lambda df: score(df, ROLL, within=Grouping("party")),
        lambda df: impute_scores(df, ROLL)[0],
    ],
    ids=["maxima", "weights", "priors"],
)
def test_skewed_group_is_salted_when_groups_exceed_broadcast_limit(
    spark, odd_dir, settings, monkeypatch, job
):
    replicated_df = replicate_rows(read_table(spark, odd_dir, "voter_file"), 10)
    voters_df = replicated_df.withColumn(
        "party", expr("IF(copy > 5, 'AMBER', 'P' || record_id % 97)")
    )
    columns = ["record_id", "copy", "cohort_size", "normalized_turnout"]
    expected = collect_sorted_tuples(job(voters_df), *columns)
    settings(SHUFFLE_ONLY_CONF)
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 20)
    shuffled_df = job(voters_df)
    assert collect_sorted_tuples(shuffled_df, *columns) == expected
    partition_sizes = Counter(
        row[0] for row in shuffled_df.select(spark_partition_id(), "*").collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_staging_scans_twice_shuffles_full_rows_once_and_avoids_skew(
    spark, odd_dir, settings
):
    settings(SHUFFLE_ONLY_CONF)
    voters_df = read_table(spark, odd_dir, "voter_file")
    duplicated_df = voters_df.withColumn(
        "n", explode(expr("sequence(0, IF(record_id = 1, 999, 0))"))
    )
    renumbered_df = duplicated_df.withColumn("record_id", expr("1000 * record_id + n"))
    operators = []

    def capture_operators(df):
        operators.extend(collect_executed_operators(df))
        return df

    assert (
        max_partition_share(
            checks.stage_voters(renumbered_df, ROLL, capture_operators, "copies")
        )
        < 1 / 5
    )
    assert sum(node.nodeName().startswith("Scan parquet") for node in operators) == 2
    exchange_widths = [
        node.schema().size() for node in operators if node.nodeName() == "Exchange"
    ]
    assert sum(num_columns > 5 for num_columns in exchange_widths) == 1


def test_connected_components_avoids_skew_on_star_graph(spark, settings):
    settings(SHUFFLE_ONLY_CONF)
    components_df = find_connected_components(
        spark.range(1, 8000).selectExpr("id AS a", "0L AS b"), links_per_chunk=200
    )
    assert collect_sorted_tuples(components_df.groupBy("leader").count(), "count") == [
        (8000,)
    ]
    file_counts_df = components_df.groupBy("_metadata.file_path").count()
    assert max(collect_sorted_tuples(file_counts_df, "count")) < (8000 / 5,)


@pytest.mark.parametrize("voters", [4000, 20_000])
def test_election_day_rolls_partition_size_is_bounded(spark, monkeypatch, voters):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 1000, raising=False)
    election = ROLL.calendar[-1].name
    records_df = spark.range(voters).selectExpr(
        "id AS record_id",
        "string(id) AS voter_id",
        "1L AS county_id",
        "'AMBER' AS party",
    )
    removals_df = records_df.where("record_id % 4 = 1").selectExpr(
        "*",
        "record_id AS update_id",
        "'remove' AS change_type",
        "timestamp(0) AS changed_at",
    )
    ballots_df = spark.range(voters).selectExpr(
        "id AS ballot_id",
        "IF(id % 2 = 0, string(id), 'placeholder') AS voter_id",
        f"'{election}' AS election",
        "'Y' AS vote_code",
        "timestamp(id) AS received_at",
    )
    rolls_df = roll.election_day_rolls(records_df, removals_df, ballots_df, ROLL)
    election_df = rolls_df.where(col("election") == election).withColumn(
        "task", spark_partition_id()
    )
    shuffled_row_count = count_shuffled_rows(collect_executed_operators(election_df))
    rows = election_df.collect()
    assert Counter((row.on_roll, row.voted) for row in rows) == {
        (True, True): voters / 2,
        (True, False): voters / 4,
        (False, True): 1,
    }
    assert max(Counter(row.task for row in rows).values()) < 500
    assert shuffled_row_count < 2 * voters


@pytest.mark.parametrize("copies", [1, 2])
def test_non_conflicting_ids_are_shuffled_once_and_not_broadcast(
    spark, tmp_path, copies
):
    voters = [voter(i, voter_id=str(i // copies)) for i in range(4000)]
    voters.append(voter(4000, voter_id="7", party="OLIVE"))
    conflicts_df = quality.conflicting_voter_ids(
        spark, warehouse(tmp_path, voter_file=voters)
    )
    operators = collect_executed_operators(conflicts_df)
    assert collect_sorted_tuples(conflicts_df) == [("7", copies + 1, 2, 4000, "party")]
    assert count_shuffled_rows(operators) < 1.1 * len(voters)
    assert "Broadcast" not in describe_operators(operators)


def test_conflict_detection_avoids_skew_on_hot_voter_id(spark, settings):
    settings(SHUFFLE_ONLY_CONF)
    records_df = spark.range(30_000).selectExpr(
        "id AS record_id",
        "IF(id % 5 = 0, 'hot', string(id)) AS voter_id",
        "id = 5 AS party",
    )
    candidates_df = checks.find_conflict_candidates(records_df, ["party"])
    assert Counter(collect_sorted_tuples(candidates_df, "voter_id")) == {("hot",): 6000}
    assert max_partition_share(candidates_df) < 1 / 5


def test_merge_shuffles_fewer_bytes_than_separate_string_columns(
    spark, tmp_path, monkeypatch
):
    votes = dict.fromkeys(ELECTION_COLUMNS, "Y")
    voters = [voter(i, **votes) for i in range(500)]
    updates = [update(i, f"{i:010d}", **votes) for i in range(450, 550)]
    original_publish = PublishedTable.publish
    operators = []

    def publish_spy(table, df):
        operators.extend(collect_executed_operators(df))
        return original_publish(table, df)

    monkeypatch.setattr(PublishedTable, "publish", publish_spy)
    feeds.merge_roll_updates(
        spark, warehouse(tmp_path, voter_file=voters, roll_updates=updates)
    )
    exchanges = [node for node in operators if node.nodeName() == "Exchange"]
    assert len(exchanges) == 2
    for node in exchanges:
        bytes_per_row = node.metrics().apply("dataSize").value() / count_shuffled_rows(
            [node]
        )
        assert bytes_per_row < 16 * len(ROLL.columns)
    assert not re.search(
        "Broadcast|InMemory", " ".join(node.nodeName() for node in operators)
    )


def make_same_name_voters(spark, num_rows, first_name_expr, last_name_expr):
    return spark.range(num_rows).selectExpr(
        "id AS record_id",
        "string(id) AS voter_id",
        "1L AS county_id",
        "'3/4/1970' AS dob",
        f"{first_name_expr} AS first_name",
        f"{last_name_expr} AS last_name",
    )


@pytest.fixture
def matching_steps(monkeypatch):
    """Capture the intermediate DataFrames that matching materializes, in call order."""
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(matching, "materialize", materialize_spy)
    return materialized_dfs


def test_matching_shuffles_small_blocks_once(spark, matching_steps):
    records_df = make_same_name_voters(
        spark, 4000, "string(id div 2)", "IF(id % 2 = 0, 'Meyer', 'Meier')"
    )
    pairs_df = matching.find_similar_registrations(records_df, ROLL.dob_format)
    assert pairs_df.count() == 2000
    assert (
        sum(
            count_shuffled_rows(collect_executed_operators(df))
            for df in [*matching_steps, pairs_df]
        )
        == 4000
    )


def test_matching_avoids_skew_and_all_pairs_comparison_on_hot_block(
    spark, settings, matching_steps
):
    settings(SHUFFLE_ONLY_CONF)
    first_name_expr = "IF(id < 2000, 'Unknown', string(id))"
    records_df = make_same_name_voters(
        spark, 10_000, first_name_expr, "left(md5(string(id div 2)), 12)"
    )
    assert (
        matching.find_similar_registrations(records_df, ROLL.dob_format).count() == 1000
    )
    assert max_partition_share(matching_steps[0]) < 1 / 5
    generate_nodes = (
        node
        for node in collect_executed_operators(matching_steps[0])
        if node.nodeName() == "Generate"
    )
    assert (
        max(node.metrics().apply("numOutputRows").value() for node in generate_nodes)
        <= 10_000
    )
