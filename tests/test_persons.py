"""Tests for resolving linked voter IDs into persons and matching duplicate registrations."""

import random
from itertools import product

import pytest

from rollscore.operators import matching, relational
from rollscore.operators.linking import EDGES_PER_CHUNK, resolve_persons
from rollscore.plans.persons import match_duplicate_persons
from rollscore.plans.persons_sql import MATCH_DUPLICATE_PERSONS
from rollscore.sources.parameters import create_local_df
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.made_up import voter, warehouse


def resolve_persons_brute_force(links):
    components = {}
    for link in links:
        merged = set().union(
            *(components.get(node, {node}) for node in link if node is not None)
        )
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            (node, min(component), len(component))
            for node, component in components.items()
        ),
        key=repr,
    )


@pytest.mark.parametrize("links_per_chunk", [EDGES_PER_CHUNK, 50])
def test_resolves_chains_stars_and_cycles_regardless_of_chunk_size(
    spark, links_per_chunk
):
    rng = random.Random(3)
    links = [(f"chain{i}", f"chain{i + 1}") for i in range(600)]
    links += [("centre", f"ray{i}") for i in range(400)]
    links += [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(200)]
    links += [
        ("a", "b"),
        ("b", "a"),
        ("self", "self"),
        (None, "alone"),
        (None, "a"),
        ("", "é"),
    ]
    rng.shuffle(links)
    links_df = create_local_df(spark, links, "old_voter_id string, new_voter_id string")
    assert collect_sorted_tuples(
        resolve_persons(links_df, links_per_chunk)
    ) == resolve_persons_brute_force(links)


@pytest.fixture(params=["by size", "none hot", "all crowded"])
def any_block_size(request, monkeypatch):
    """Run a test once per block matching strategy."""
    if request.param == "none hot":
        monkeypatch.setattr(relational, "hot_keys", lambda df, *keys: {})
    if request.param == "all crowded":
        monkeypatch.setattr(matching, "SMALL_BLOCK", 1, raising=False)


@pytest.mark.usefixtures("any_block_size")
def test_matches_last_names_within_one_edit_and_skips_same_voter_id(spark, tmp_path):
    names = ["Meyer", " MEYER ", "Meier", "Meyers", "eyer", "Myeer", "Maier"]
    voters = [
        voter(i, first_name="Ann", last_name=name) for i, name in enumerate(names)
    ]
    voters += [
        voter(i, voter_id="1", first_name="Bo", last_name="Li")
        for i in range(100, 3000)
    ]
    pairs_df = match_duplicate_persons(spark, warehouse(tmp_path, voter_file=voters))
    assert collect_sorted_tuples(
        pairs_df, "record_id_a", "record_id_b", "name_edits"
    ) == [
        (0, 1, 0),
        *((a, b, 1) for a in (0, 1) for b in (2, 3, 4)),
        (2, 6, 1),
    ]


@pytest.mark.usefixtures("any_block_size")
def test_finds_all_short_name_matches_in_two_record_blocks(spark, tmp_path):
    names = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("a𝔸", repeat=size)
    ]
    voters = [
        voter(2 * block + side, first_name=f"block {block}", last_name=name)
        for block, pair in enumerate(product(names, repeat=2))
        for side, name in enumerate(pair)
    ]
    data_dir = warehouse(tmp_path, voter_file=voters)
    assert_matches_sql(
        match_duplicate_persons(spark, data_dir), MATCH_DUPLICATE_PERSONS, data_dir
    )


@pytest.mark.usefixtures("any_block_size")
def test_matching_skips_incomplete_records_and_deduplicates_rows(spark, tmp_path):
    name_fields = {"first_name": "Ann", "last_name": "Lee"}
    matching_pair = [
        voter(1, **name_fields),
        voter(2, first_name=" ANN", last_name="Le", dob="03/04/1970"),
    ]
    same_id_row = voter(
        3, **name_fields, voter_id=matching_pair[0]["voter_id"], county_id=None
    )
    invalid_overrides = [
        {"voter_id": None},
        *({field: text} for field in name_fields for text in (None, "", " ")),
        *({"dob": dob} for dob in (None, "", "2/30/1970", "1/1/1900")),
    ]
    invalid_rows = [
        voter(i, **name_fields | overrides)
        for i, overrides in enumerate(invalid_overrides * 2, start=4)
    ]
    data_dir = warehouse(
        tmp_path,
        voter_file=[*matching_pair, same_id_row, *invalid_rows, *matching_pair],
    )
    assert collect_sorted_tuples(match_duplicate_persons(spark, data_dir)) == [
        (1, 2, 1, True),
        (2, 3, 1, False),
    ]


def test_empty_voter_file_has_no_matches(spark, empty_dir):
    pairs_df = match_duplicate_persons(spark, empty_dir)
    assert_matches_sql(pairs_df, MATCH_DUPLICATE_PERSONS, empty_dir)
