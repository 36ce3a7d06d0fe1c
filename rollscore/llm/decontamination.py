"""Benchmark decontamination using word-level Wu-Manber multi-pattern search.

Benchmark patterns are broadcast in size-bounded shards, and the corpus is scanned once per shard.
Only the matches are materialized between passes, and a single shard requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_sort, col, collect_set, expr, flatten

from rollscore.llm.batches import mark_run_starts, make_text_udf
from rollscore.llm.corpus import DOC_KEY_COLUMNS, with_document_key
from rollscore.llm.words import (
    ALPHANUMERIC_TABLE,
    WordBatch,
    merge_spans,
    hash_sequences,
    hash_windows,
)
from rollscore.operators.relational import (
    join_lookup,
    evaluate_once,
    with_join_hint,
    union_all,
)
from rollscore.sources.folders import materialize

WINDOW_WORDS = 13
# A document is contaminated if matches cover at least this percentage of its words.
CONTAMINATED_PERCENT = 5
# Bytes of benchmark text per pass. The search tables take roughly 12x this much memory.
SHARD_BYTES = 8 << 20

_BLOCK_WORDS = 3
# The scan is vectorized over lanes of this many words, with one cursor per lane.
_LANE_WORDS = 128
_FOUND = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark items (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. A pattern is any ``window_size`` consecutive words
    of an item, or the whole item if it is shorter. Returns ``doc_id``, ``n_words``, ``n_hit``
    (words covered by a match), ``contaminated``, ``spans`` (half-open word ranges, which may
    overlap) and ``items`` (sorted ids of the matched items, as strings).

    Rows are evaluated independently, regardless of id. Null text has no words, and an item with no
    words never matches. Item ids are deduplicated; an item with a null id matches but is unlisted.
    """
    matches = _find_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, window_size, shard_bytes
    )
    return matches.select(
        "row.doc_id",
        "found.n_words",
        "n_hit",
        _is_contaminated(threshold_percent).alias("contaminated"),
        "found.spans",
        array_sort("found.items").alias("items"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    matches = _find_benchmark_matches(docs, benchmark, window_size, shard_bytes)
    return matches.where(~_is_contaminated(threshold_percent)).select("row.*")


class WuManber:
    """Wu-Manber shift table and hash buckets for fixed-length patterns.

    A block is a short word n-gram. ``shift`` maps the suffix block of the current window to the
    distance the cursor can advance without missing a match. When the shift is 0, the block's bucket
    holds the patterns with that suffix, sorted by the hash of their prefix block.
    """

    def __init__(
        self, hashes: np.ndarray, pattern_starts: np.ndarray, length: int
    ) -> None:
        self.length = length
        self.block = min(_BLOCK_WORDS, (length + 1) // 2)
        table_size = 1 << max(16, (8 * len(pattern_starts)).bit_length())
        max_shift = length - self.block + 1
        self.shift = np.full(table_size, max_shift, dtype=np.min_scalar_type(max_shift))
        for distance in reversed(range(max_shift)):
            self.shift[self._slots(hashes, pattern_starts - distance)] = distance
        keys = self._bucket_keys(hashes, pattern_starts)
        self.numbers = np.argsort(keys)
        self.keys = keys[self.numbers]

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the start position and pattern id of each candidate match."""
        starts = self.stops(hashes)
        keys = self._bucket_keys(hashes, starts)
        lower, upper = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        for i in np.flatnonzero(lower < upper):
            for pattern_id in self.numbers[lower[i] : upper[i]].tolist():
                yield int(starts[i]), pattern_id

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the window start positions where the scan finds a zero shift."""
        num_windows = len(hashes) - self.length + 1
        cursors = np.arange(0, num_windows, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, num_windows)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shift[self._slots(hashes, cursors)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_starts)

    def _block_hashes(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return hash_sequences([hashes[starts + offset] for offset in range(self.block)])

    def _slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = self._block_hashes(hashes, starts + self.length - self.block)
        return suffix_hashes & np.uint64(len(self.shift) - 1)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        bits = np.uint64(32)
        return (
            self._slots(hashes, starts) << bits
            | self._block_hashes(hashes, starts) >> bits
        )


class _PatternIndex:
    """Fixed-length patterns, deduplicated so a prompt shared by many items is compared once."""

    def __init__(
        self, hashes: np.ndarray, word_ids: np.ndarray, starts: np.ndarray, length: int
    ) -> None:
        self._firsts = starts[np.argsort(hash_windows(hashes, length)[starts])].astype(
            np.int32
        )
        is_new = np.zeros(len(starts), dtype=bool)
        for offset in range(length):
            is_new |= mark_run_starts(word_ids[self._firsts + offset])
        self._bounds = np.append(np.flatnonzero(is_new), len(starts)).astype(np.int32)
        self.table = WuManber(hashes, self._firsts[is_new], length)

    def places(self, pattern_id: int) -> np.ndarray:
        """Return the start position of every occurrence of a pattern in the benchmark items."""
        return self._firsts[self._bounds[pattern_id] : self._bounds[pattern_id + 1]]


class _BenchmarkShard:
    """A shard of benchmark items, with one search index per pattern length."""

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], window_size: int
    ) -> None:
        self.ids = np.array([item_id for item_id, _ in items], dtype=object)
        self.words = words = WordBatch([text for _, text in items], ALPHANUMERIC_TABLE)
        tokens = pc.split_pattern_regex(pa.array([words.data.strip()]), " +").flatten()
        hashes = words.hashes()
        word_ids = tokens.dictionary_encode().indices.to_numpy()
        self.patterns = []
        for length in range(1, window_size + 1):
            item_starts = words.offsets[:-1][words.counts == length]
            starts = (
                words.windows(window_size) if length == window_size else item_starts
            )
            if len(starts):
                self.patterns.append(_PatternIndex(hashes, word_ids, starts, length))

    def search(self, texts: list[bytes]) -> list[tuple]:
        words = WordBatch(texts, ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        spans = [set() for _ in texts]
        matches = [set() for _ in texts]
        for pattern_index in self.patterns:
            length = pattern_index.table.length
            for pos, pattern_id in pattern_index.table.candidates(hashes):
                doc_idx = words.owner[pos]
                pattern_pos = pattern_index.places(pattern_id)[0]
                is_match = words.spelled(pos, length) == self.words.spelled(
                    pattern_pos, length
                )
                if is_match and pos + length <= words.offsets[doc_idx + 1]:
                    start = pos - int(words.offsets[doc_idx])
                    spans[doc_idx].add((start, start + length))
                    matches[doc_idx].add((pattern_index, pattern_id))
        return [
            (
                count,
                merge_spans(doc_spans),
                self._items_with(doc_matches) if doc_matches else [],
            )
            for count, doc_spans, doc_matches in zip(
                words.counts.tolist(), spans, matches, strict=True
            )
        ]

    def _items_with(self, matches: set[tuple[_PatternIndex, int]]) -> list[str]:
        positions = np.concatenate(
            [index.places(pattern_id) for index, pattern_id in matches]
        )
        return list(set(self.ids[np.unique(self.words.owner[positions])]) - {None})


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return each input ``row`` with its matches across all shards (``found``) and ``n_hit``."""
    result = with_document_key(docs)
    previous_hits = []
    for shard_idx, items in enumerate(_iter_shards(benchmark, shard_bytes)):
        if shard_idx:
            # Materialize the previous pass so that no task loads two shards at once.
            hits = result.select(*DOC_KEY_COLUMNS, "found.spans", "found.items")
            previous_hits.append(
                materialize(evaluate_once(hits, "spans").where("size(spans) > 0"))
            )
        search_udf = make_text_udf(_BenchmarkShard(items, window_size).search, _FOUND)
        result = with_document_key(docs).withColumn("found", search_udf("row.text"))
    if previous_hits:
        result = _merge_hits(result, union_all(previous_hits))
    hit_count_sql = """aggregate(found.spans, named_struct('hit', 0L, 'end', 0L),
        (seen, span) -> named_struct(
            'hit', seen.hit + greatest(span.end - greatest(span.start, seen.end), 0L),
            'end', greatest(span.end, seen.end)),
        seen -> seen.hit)"""
    return result.withColumn("n_hit", expr(hit_count_sql))


def _merge_hits(df: DataFrame, previous_hits: DataFrame) -> DataFrame:
    """Merge the ``spans`` and ``items`` from previous passes into each row's ``found`` struct."""
    agg_exprs = (flatten(collect_set(name)).alias(name) for name in ("spans", "items"))
    hits_by_doc = materialize(previous_hits.groupBy(*DOC_KEY_COLUMNS).agg(*agg_exprs))
    merge_sql = """struct(found.n_words,
        array_sort(concat(found.spans, nvl(spans, array()))) AS spans,
        array_union(found.items, nvl(items, array())) AS items)"""
    return join_lookup(df, with_join_hint(hits_by_doc), DOC_KEY_COLUMNS).withColumn(
        "found", expr(merge_sql)
    )


def _iter_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield shards of at most ``shard_bytes``; an oversized item gets its own shard.

    Always yields at least one shard, which may be empty.
    """
    items = benchmark.where("text IS NOT NULL").selectExpr(
        "string(item_id)", "binary(text)"
    )
    shard, size = [], 0
    for item_id, text in items.toLocalIterator():
        if shard and size + len(text) > shard_bytes:
            yield shard
            shard, size = [], 0
        shard.append((item_id, bytes(text)))
        size += len(text) + 1
    yield shard


def _is_contaminated(threshold_percent: int) -> Column:
    return (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_percent * col("found.n_words")
    )
