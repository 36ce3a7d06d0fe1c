"""Verify that building the roll and merging updates preserve values exactly."""

from itertools import product

from rollscore.operators.relational import latest, latest_of_wide
from rollscore.plans.feeds import merge_roll_updates
from rollscore.plans.feeds_sql import MERGE_ROLL_UPDATES
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.made_up import ELECTION_COLUMNS, update, voter, warehouse

# Synthetic malformed field values.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "~",
    "a~",
    "\t",
    "Y\tA",
    "a\nb",
    '",\\',
    "\0",
    "é𝔸",
]


def test_merge_preserves_edge_case_strings(spark, tmp_path):
    edge_cases = [
        {"party": party, ELECTION_COLUMNS[-1]: vote}
        for party, vote in product(EDGE_CASE_STRINGS, repeat=2)
    ]
    edge_cases += [
        dict.fromkeys(["party", "dob", "reg_date", *ELECTION_COLUMNS], text)
        for text in EDGE_CASE_STRINGS
    ]
    voters = [voter(i, **values) for i, values in enumerate(edge_cases)]
    voters += [
        voter(-i, voter_id=voter_id, dob=str(i))
        for i, voter_id in enumerate([None, "", ""], 1)
    ]
    updates = [
        update(i, f"new {i}", "add", **values) for i, values in enumerate(edge_cases)
    ]
    updates += [
        update(-1, "0000000000", "remove"),
        update(-2, "0000000004"),
        *updates[:20],
    ]
    data_dir = warehouse(tmp_path, voter_file=voters, roll_updates=updates)
    assert_matches_sql(
        merge_roll_updates(spark, data_dir), MERGE_ROLL_UPDATES, data_dir
    )


def test_merge_of_empty_inputs_returns_empty_roll(spark, empty_dir):
    assert_matches_sql(
        merge_roll_updates(spark, empty_dir), MERGE_ROLL_UPDATES, empty_dir
    )


def test_latest_of_wide_preserves_null_keys_special_column_names_and_invalid_utf8(
    spark,
):
    # Synthetic invalid UTF-8: one two-byte character (C3 A9) split across two columns.
    df = spark.range(8).selectExpr(
        "IF(id % 2 = 0, string(X'C3'), 'Y') AS `a.b`",
        "nullif(string(id % 4), '0') AS key",
        "id",
        "IF(id % 2 = 0, string(X'A9'), NULL) AS `c d`",
    )
    actual_df, expected_df = (
        deduplicate(df, ["key"], ["id"]) for deduplicate in (latest_of_wide, latest)
    )
    select_exprs = ["key", "id", "hex(`a.b`) AS a", "hex(`c d`) AS c"]
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_tuples(
        actual_df.selectExpr(*select_exprs)
    ) == collect_sorted_tuples(expected_df.selectExpr(*select_exprs))
