"""Tests for word splitting and hashing."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rollscore.llm.words import (
    ALPHANUMERIC_TABLE,
    CASE_SENSITIVE_TABLE,
    WordBatch,
    merge_spans,
)
from tests.llm import brute_force


def split(texts, translation_table):
    batch = WordBatch([text.encode() for text in texts], translation_table)
    words = [
        batch.data[start:end].decode() for start, end in zip(batch.starts, batch.ends)
    ]
    return [words[start:end] for start, end in zip(batch.offsets, batch.offsets[1:])]


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_word_splitting_matches_reference_regexes(texts):
    assert split(texts, CASE_SENSITIVE_TABLE) == [
        brute_force.WORD.findall(text) for text in texts
    ]
    lowercased = map(brute_force.lowered, texts)
    assert split(texts, ALPHANUMERIC_TABLE) == list(
        map(brute_force.ALPHANUMERIC.findall, lowercased)
    )


def test_word_hash_depends_on_every_byte_and_ignores_context():
    words = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    words += [b"a", b"a\x00", b"\x00"]
    hashes = WordBatch([b" ".join(words)], CASE_SENSITIVE_TABLE).hashes().tolist()
    assert len(set(hashes)) == len(words)
    assert (
        WordBatch(words[::-1], CASE_SENSITIVE_TABLE).hashes().tolist() == hashes[::-1]
    )


def test_merges_adjacent_and_nested_spans():
    assert merge_spans([(7, 9), (0, 4), (1, 2), (4, 5)]) == [(0, 5), (7, 9)]
