"""Deduplicate long passages across a corpus, using a sparse suffix array.

Each passage contributes only its minimizer: the suffix whose leading words (its seed) have the
smallest hash. That choice depends only on the passage, so all occurrences select the same suffix.
Suffixes with a repeated seed are sorted, adjacent ones are compared, and matches are extended in
both directions. Words are compared by 32-bit hashes and seeds by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    isnotnull,
    pmod,
    rank,
    struct,
    when,
    xxhash64,
)

from rollscore.llm.batches import (
    mark_run_starts,
    iter_slices,
    make_text_udf,
    to_utf8_bytes,
)
from rollscore.llm.corpus import DOC_KEY_COLUMNS, with_document_key
from rollscore.llm.words import (
    CASE_SENSITIVE_TABLE,
    WordBatch,
    merge_spans,
    hash_sequences,
    hash_windows,
)
from rollscore.operators.relational import join_lookup, salted_join
from rollscore.sources.folders import materialize

MIN_WORDS = 50
# Suffixes that share a seed are sorted in partitions of roughly this size.
SUFFIXES_PER_PARTITION = 32_768

_DOC_KEY_SCHEMA = "id long, digest long"
_DEDUP_RESULT_SCHEMA = """struct<
    n_words: long, n_removed: long, spans: array<struct<start: long, end: long>>, text: string>"""

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _PassageSpec:
    """A passage length in ``words``, split into a seed and ``reach`` context words around it."""

    words: int

    @property
    def seed(self) -> int:
        return max(2 * self.words // 5, 1)

    @property
    def reach(self) -> int:
        return self.words - self.seed


def dedup_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    part_suffixes: int = SUFFIXES_PER_PARTITION,
) -> DataFrame:
    """Remove every word in a run of ``min_words`` words that also starts earlier in the corpus.

    The corpus is ordered by document id, then by position. Words are split on ASCII whitespace and
    are case-sensitive. Returns ``doc_id``, ``n_words``, the removed word count ``n_removed``, the
    removed half-open word ranges ``spans``, and the deduplicated ``text``.

    Null ids sort last. Rows with the same id and text are treated as one document and get the same
    result. A null text has no words and stays null.
    """
    if min_words < 2:
        raise ValueError("a passage needs at least two words")
    shape = _PassageSpec(min_words)
    # Both joins below use the same projection so that they reuse one shuffle of the texts.
    rows = with_document_key(docs).select(*DOC_KEY_COLUMNS, "row.doc_id", "row.text")
    suffix_schema = f"{_DOC_KEY_SCHEMA}, seed long, position int"
    suffixes = materialize(
        rows.mapInArrow(partial(_sample_suffixes, shape), suffix_schema)
    )
    repeated_seeds = suffixes.groupBy("seed").count().where("count > 1")
    n_partitions = ceil(col("count") / part_suffixes).cast("int").alias("parts")
    candidates = (
        salted_join(
            suffixes,
            repeated_seeds.select("seed", n_partitions),
            ["seed"],
            DOC_KEY_COLUMNS,
            "inner",
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set(struct("position", "parts")).alias("suffixes"))
    )
    contexts = join_lookup(rows, candidates, DOC_KEY_COLUMNS, "inner").mapInArrow(
        partial(_add_seed_context, shape),
        f"{suffix_schema}, parts int, before binary, after binary",
    )
    salt = pmod(F.hash(*DOC_KEY_COLUMNS, "position"), "parts")
    matches = (
        contexts.withColumn("part", xxhash64("seed", salt))
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            partial(_find_duplicates, shape, part_suffixes),
            f"{_DOC_KEY_SCHEMA}, start long, end long, passage long",
        )
    )
    # When a seed is salted across partitions, each emits its own first occurrence of every passage.
    position_key = [*DOC_KEY_COLUMNS, "start"]
    passage_window = Window.partitionBy(
        coalesce("passage", xxhash64(*position_key))
    ).orderBy(*position_key)
    duplicates = matches.withColumn("copy", rank().over(passage_window)).where(
        "passage IS NULL OR copy > 1"
    )
    spans = duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set(array("start", "end")).alias("spans")
    )
    dedup_result = make_text_udf(_remove_spans, _DEDUP_RESULT_SCHEMA)("text", "spans")
    deduped = join_lookup(rows, spans, DOC_KEY_COLUMNS).withColumn("cut", dedup_result)
    text = when(isnotnull("text"), col("cut.text")).alias("text")
    return deduped.select("doc_id", "cut.n_words", "cut.n_removed", "cut.spans", text)


def _sample_suffixes(shape: _PassageSpec, batches: _Batches) -> _Batches:
    """Yield the minimizer of every passage-length window, taking the leftmost on ties."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        words = WordBatch(to_utf8_bytes(rows["text"]), CASE_SENSITIVE_TABLE)
        seeds = hash_windows(words.hashes(), shape.seed)
        shift = np.uint64(32)
        minima = seeds >> shift << shift | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        while width <= shape.reach:
            step = min(width, shape.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        minimizer_idx = minima[words.windows(shape.words)].astype(np.uint32)
        minimizer_idx = minimizer_idx[mark_run_starts(minimizer_idx)]
        doc_idx = words.owner[minimizer_idx]
        position = (minimizer_idx - words.offsets[doc_idx]).astype(np.int32)
        doc_keys = {name: rows[name].take(doc_idx) for name in DOC_KEY_COLUMNS}
        seed = seeds[minimizer_idx].view(np.int64)
        yield pa.record_batch({**doc_keys, "seed": seed, "position": position})


def _add_seed_context(shape: _PassageSpec, batches: _Batches) -> _Batches:
    """Add the word hashes on both sides of each candidate seed, nearest first and zero-padded."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        words = WordBatch(to_utf8_bytes(rows["text"]), CASE_SENSITIVE_TABLE)
        hashes = words.hashes()
        padded = np.zeros(
            len(hashes) + shape.reach * (rows.num_rows + 1), dtype=np.uint32
        )
        padded_idx = np.arange(len(hashes)) + shape.reach * (words.owner + 1)
        padded[padded_idx] = np.maximum(hashes.astype(np.uint32), 1)
        windows = sliding_window_view(padded, shape.reach)

        candidates = pa.RecordBatch.from_struct_array(rows["suffixes"].flatten())
        parent_idx = rows["suffixes"].value_parent_indices().to_numpy()
        # Emit in chunks, since every suffix is a candidate in a text of one repeated word.
        for offset in range(0, len(candidates), SUFFIXES_PER_PARTITION):
            chunk, doc_idx = (
                values[offset : offset + SUFFIXES_PER_PARTITION]
                for values in (candidates, parent_idx)
            )
            seed_starts = words.offsets[doc_idx] + chunk["position"].to_numpy()
            seeds = hash_sequences([hashes[seed_starts + i] for i in range(shape.seed)])
            yield pa.record_batch(
                {
                    **{name: rows[name].take(doc_idx) for name in DOC_KEY_COLUMNS},
                    "seed": seeds.view(np.int64),
                    "position": chunk["position"],
                    "parts": chunk["parts"],
                    "before": _pack_rows(
                        windows[padded_idx[seed_starts] - shape.reach, ::-1]
                    ),
                    "after": _pack_rows(windows[padded_idx[seed_starts] + shape.seed]),
                }
            )


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.cast(pa.binary())


def _find_duplicates(
    shape: _PassageSpec, part_suffixes: int, batches: _Batches
) -> _Batches:
    """Buffer batches and compare their suffixes, a few complete ``part`` groups at a time."""
    buffered = []
    for batch in batches:
        last_part_start = int(
            np.flatnonzero(mark_run_starts(batch["part"].to_numpy()))[-1]
        )
        if last_part_start and sum(map(len, buffered)) >= part_suffixes:
            yield from _compare_suffixes(
                shape, pa.Table.from_batches([*buffered, batch[:last_part_start]])
            )
            buffered, batch = [], batch[last_part_start:]
        buffered.append(batch)
    if buffered:
        yield from _compare_suffixes(shape, pa.Table.from_batches(buffered))


def _compare_suffixes(shape: _PassageSpec, suffixes: pa.Table) -> _Batches:
    """Yield duplicate spans and, for salted seeds, first occurrences with a ``passage`` hash."""
    position_key = [*DOC_KEY_COLUMNS, "position"]
    sorted_keys = (
        suffixes.select(position_key)
        .to_pandas()
        .drop_duplicates()
        .sort_values(position_key)
    )
    suffixes = suffixes.take(sorted_keys.index.to_numpy())
    seed = suffixes["seed"].to_numpy()
    position = sorted_keys["position"].to_numpy(np.int64)
    before, after = (
        _ContextIndex(seed, suffixes[name], shape.reach) for name in ("before", "after")
    )
    is_salted = suffixes["parts"].to_numpy() > 1

    def build_span_batch(
        rows: np.ndarray, start: np.ndarray, end: np.ndarray, passage_hash: pa.Array
    ) -> pa.RecordBatch:
        doc_keys = {
            name: sorted_keys[name].to_numpy()[rows] for name in DOC_KEY_COLUMNS
        }
        return pa.record_batch(
            {**doc_keys, "start": start, "end": end, "passage": passage_hash}
        )

    start, end = position.copy(), position.copy()
    for left in range(shape.reach + 1):
        right = shape.reach - left
        in_bounds = (before.lengths >= left) & (after.lengths >= right)
        match_key = before.intervals(left) * len(seed) + after.intervals(right)
        is_duplicate = in_bounds & pd.Series(match_key).duplicated().to_numpy()
        start[is_duplicate] = position[is_duplicate] - left
        end[is_duplicate] = np.maximum(
            end[is_duplicate], start[is_duplicate] + shape.words
        )
        if len(first_idx := np.flatnonzero(is_salted & in_bounds & ~is_duplicate)):
            context = np.hstack(
                [before.words[first_idx, :left], after.words[first_idx, :right]]
            )
            passage_hash = hash_sequences(
                [seed[first_idx].view(np.uint64) + np.uint64(left), *context.T]
            )
            passage_starts = position[first_idx] - left
            yield build_span_batch(
                first_idx,
                passage_starts,
                passage_starts + shape.words,
                pa.array(passage_hash.view(np.int64)),
            )
    duplicate_idx = np.flatnonzero(end > start)
    yield build_span_batch(
        duplicate_idx,
        start[duplicate_idx],
        end[duplicate_idx],
        pa.nulls(len(duplicate_idx), pa.int64()),
    )


class _ContextIndex:
    """Suffixes sorted by seed and one side's context, with a longest common prefix (LCP) array."""

    def __init__(
        self, seed: np.ndarray, packed: pa.ChunkedArray, context_len: int
    ) -> None:
        self.words = np.frombuffer(
            b"".join(packed.to_numpy()), dtype=np.uint32
        ).reshape(-1, context_len)
        self.lengths = np.count_nonzero(self.words, axis=1)
        keys = np.hstack([seed.view(np.uint32).reshape(-1, 2), self.words])
        order = np.argsort(keys.view(f"V{keys.strides[0]}").ravel(), kind="stable")
        self.rank = np.argsort(order)
        prefix_matches = np.logical_and.accumulate(
            np.diff(keys[order], axis=0) == 0, axis=1
        )
        # The seed occupies the first two key columns, so different seeds give a negative LCP.
        self.lcp = prefix_matches.sum(axis=1) - 2

    def intervals(self, length: int) -> np.ndarray:
        """Return LCP interval ids, equal for suffixes sharing a seed and ``length`` context words."""
        return np.append(0, np.cumsum(self.lcp < length))[self.rank]


def _remove_spans(
    texts: list[bytes], spans: list[list[list[int]] | None]
) -> list[tuple]:
    words = WordBatch(texts, CASE_SENSITIVE_TABLE)
    results = []
    for doc_idx, text in enumerate(texts):
        offset = words.offsets[doc_idx]
        n_words = int(words.counts[doc_idx])
        removed = merge_spans(map(tuple, spans[doc_idx] or ()))
        if removed:
            starts = words.starts[offset : offset + n_words] - words.origins[doc_idx]
            bounds = [0, *np.append(starts, len(text))[np.ravel(removed)], len(text)]
            text = b"".join(
                text[a:b] for a, b in zip(bounds[0::2], bounds[1::2], strict=True)
            )
        n_removed = sum(end - start for start, end in removed)
        results.append((n_words, n_removed, removed, text.decode(errors="replace")))
    return results
