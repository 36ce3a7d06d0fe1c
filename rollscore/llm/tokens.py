"""Exact token counts for texts of any length, by encoding and splicing overlapping chunks.

Splicing is exact because a token sequence is the byte-pair encoding of its text if and only if
every adjacent token pair is the encoding of its own text. If two encodings have the same token at
the same offsets, joining them at that token only produces adjacent pairs that occur in one of the
two. The result is therefore the encoding of the combined text.

Splicing happens at two levels. Within a task, small chunks bound the tokenizer's memory. Oversized
texts are first split into sections across tasks, which Spark splices using only their overlaps.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lead, lit, posexplode, sequence
from sentencepiece import SentencePieceProcessor

from rollscore.llm.batches import make_text_udf
from rollscore.llm.corpus import DOC_KEY_COLUMNS, with_document_key
from rollscore.operators.relational import join_lookup, with_join_hint, union_all
from rollscore.sources.folders import materialize

CONTEXT_TOKENS = 4096
CHUNK_CHARS = 8192
OVERLAP_CHARS = 64
# Texts larger than this many bytes are split across tasks, in sections of this many characters.
SECTION_SIZE = 1 << 18

# If adjacent sections share no token, the text is split again with the overlap scaled by this factor.
_OVERLAP_GROWTH_FACTOR = 32
_SECTION_SCHEMA = "struct<tokens: long, head: array<long>, tail: array<long>>"


class ChunkedEncoder:
    """SentencePiece wrapper that encodes long texts in chunks.

    Requires a BPE model with byte fallback and no text normalization.
    """

    def __init__(
        self,
        model_file: str,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> None:
        if min(chunk_chars, overlap_chars) < 1:
            raise ValueError("chunks and overlaps need at least one character")
        self.model = SentencePieceProcessor(model_file=model_file)
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        self.widths = np.array(
            [self._width(token_id) for token_id in range(self.model.vocab_size())]
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``, excluding BOS and EOS tokens."""
        return len(
            self.model.encode(text)
            if len(text) <= self.chunk_chars
            else self.encode(text)
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` in chunks, returning the same token ids as encoding it in one pass."""
        capacity = len(text.encode()) + 1
        ids = np.empty(capacity, dtype=np.int32)
        ends = np.empty(capacity, dtype=np.int64)
        n_tokens = offset = 0
        overlap = self.overlap_chars
        while offset < len(text):
            start = max(offset - overlap, 0)
            # Advance by at least the widened overlap to keep the work linear if chunks never align.
            end = min(offset + max(self.chunk_chars, overlap), len(text))
            new_ids, new_ends = self._encode_chunk(text, start, end)
            splice_point = (
                self._seam(ids[:n_tokens], ends[:n_tokens], new_ids, new_ends)
                if start
                else (0, 0)
            )
            if splice_point is None:
                overlap *= 2
                continue
            n_kept, n_skipped = splice_point
            n_tokens = n_kept + len(new_ids) - n_skipped
            ids[n_kept:n_tokens], ends[n_kept:n_tokens] = (
                new_ids[n_skipped:],
                new_ends[n_skipped:],
            )
            offset, overlap = end, self.overlap_chars
        return ids[:n_tokens]

    def _encode_chunk(
        self, text: str, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's token ids and their end offsets in the full text."""
        ids = np.array(self.model.encode(text[start:end]), dtype=np.int32)
        widths = self.widths[ids]
        dummy_prefix_length = widths.sum() - (end - start)
        if dummy_prefix_length not in (0, 1):
            raise ValueError(
                "the tokenizer rewrites text, so its tokens cannot be located"
            )
        return ids, start - dummy_prefix_length + np.cumsum(widths)

    def _seam(
        self,
        ids: np.ndarray,
        ends: np.ndarray,
        new_ids: np.ndarray,
        new_ends: np.ndarray,
    ) -> tuple[int, int] | None:
        """Return the splice point as a shared token's index in each encoding, or None if not found."""
        # Skip the chunk's first token, which may include a dummy prefix space added by the model.
        tail_start = int(np.searchsorted(ends, new_ends[0], "right"))
        head_end = int(np.searchsorted(new_ends, ends[-1], "right"))
        head_tokens = zip(
            new_ends[:head_end].tolist(), new_ids[:head_end].tolist(), strict=True
        )
        head_indices = {
            token: i for i, token in enumerate(head_tokens) if self.widths[token[1]]
        }
        tail_tokens = zip(
            ends[tail_start:].tolist(), ids[tail_start:].tolist(), strict=True
        )
        matches = (
            (i, head_indices[token])
            for i, token in enumerate(tail_tokens, tail_start)
            if token in head_indices
        )
        return next(matches, None)

    def _width(self, token_id: int) -> int:
        """Return a token's length in characters. UTF-8 continuation bytes have length 0."""
        piece = self.model.id_to_piece(token_id)
        if self.model.is_byte(token_id):
            return int(int(piece[1:-1], 16) & 0xC0 != 0x80)
        return len(piece)


def count_tokens(
    docs: DataFrame,
    encoder: ChunkedEncoder,
    limit: int = CONTEXT_TOKENS,
    section_size: int = SECTION_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row.

    Only texts larger than ``section_size`` bytes are shuffled; this setting does not affect counts.
    Rows are counted independently, regardless of their ids or any duplicates. Null text is treated
    as empty, and special-token strings are encoded as ordinary text.
    """
    n_bytes = "bigint(nvl(octet_length(row.text), 0)) AS n_bytes"
    keyed_docs = with_document_key(docs).selectExpr(
        *DOC_KEY_COLUMNS, "row.doc_id", n_bytes, "row.text"
    )
    is_oversized = col("n_bytes") > section_size
    n_tokens = make_text_udf(partial(_count_batch_tokens, encoder), "long")(
        "text"
    ).alias("n_tokens")
    regular_counts = keyed_docs.where(~is_oversized).select(
        "doc_id", "n_bytes", n_tokens
    )
    oversized_counts = _count_in_sections(
        keyed_docs.where(is_oversized), encoder, section_size
    )
    counts = regular_counts.unionByName(
        oversized_counts.select(*regular_counts.columns)
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def _count_batch_tokens(encoder: ChunkedEncoder, texts: list[bytes]) -> list[int]:
    return [encoder.count(text.decode(errors="replace")) for text in texts]


def _count_in_sections(
    docs: DataFrame, encoder: ChunkedEncoder, section_size: int
) -> DataFrame:
    """Compute ``n_tokens`` per row, retrying with a wider overlap when sections fail to align."""
    aligned_dfs, overlap = [], encoder.overlap_chars
    while True:
        # The stride is at least the overlap, so a section's two splice points cannot cross.
        sections = _encode_sections(docs, encoder, max(section_size, overlap), overlap)
        counts = materialize(_merge_section_counts(sections))
        aligned_dfs.append(counts.where("aligned"))
        unaligned_keys = counts.where("NOT aligned").select(*DOC_KEY_COLUMNS)
        if unaligned_keys.isEmpty():
            return union_all(aligned_dfs).withColumn(
                "copy", explode(sequence(lit(1), "copies"))
            )
        docs = materialize(
            join_lookup(docs, with_join_hint(unaligned_keys), DOC_KEY_COLUMNS, "semi")
        )
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _encode_sections(
    docs: DataFrame, encoder: ChunkedEncoder, stride: int, overlap: int
) -> DataFrame:
    """Distribute each text's sections across tasks and return their ``tokens``, ``head`` and ``tail``."""
    section_array = make_text_udf(
        partial(_split_into_sections, stride, overlap), "array<string>"
    )("text")
    sections = docs.select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "n_bytes",
        posexplode(section_array).alias("number", "section"),
    )
    distinct_sections = sections.groupBy(*sections.columns).agg(
        F.count("*").alias("copies")
    )
    encoded_section = make_text_udf(
        partial(_encode_with_overlaps, encoder, stride, overlap), _SECTION_SCHEMA
    )("section")
    return (
        distinct_sections.withColumn("section", encoded_section)
        .select("*", "section.*")
        .drop("section")
    )


def _split_into_sections(
    stride: int, overlap: int, texts: list[bytes]
) -> list[list[str]]:
    return [
        [
            text[start : start + stride + overlap]
            for start in range(0, max(len(text) - overlap, 1), stride)
        ]
        for text in (data.decode(errors="replace") for data in texts)
    ]


def _encode_with_overlaps(
    encoder: ChunkedEncoder, stride: int, overlap: int, sections: list[bytes]
) -> list[tuple]:
    """Return each section's token count and the keys of the tokens in its two overlaps.

    A key combines the token id with its end offset within the overlap.
    """
    results, vocab_size = [], len(encoder.widths)
    for section in map(bytes.decode, sections):
        ids = encoder.encode(section)
        widths = encoder.widths[ids]
        ends = np.cumsum(widths) - (widths.sum() - len(section))
        token_keys = ends * vocab_size + ids
        # Never splice at the first token, which has the dummy prefix space, or inside a character.
        head = np.where((widths > 0) & (ends > ends[0]), token_keys, -1)[
            ends <= overlap
        ]
        tail = token_keys[ends > stride] - stride * vocab_size
        results.append((len(ids), head.tolist(), tail.tolist()))
    return results


def _merge_section_counts(sections: DataFrame) -> DataFrame:
    """Sum token counts per text without double-counting overlaps.

    ``aligned`` is true if every pair of adjacent sections has a splice point.
    """
    next_head = lead("head").over(
        Window.partitionBy(*DOC_KEY_COLUMNS, "doc_id").orderBy("number")
    )
    overcount_expr = (
        "size(tail) - array_position(tail, seam) + array_position(following, seam)"
    )
    return (
        sections.withColumn("following", next_head)
        .withColumn("seam", expr("get(array_intersect(tail, following), 0)"))
        .groupBy(*DOC_KEY_COLUMNS, "doc_id", "n_bytes", "copies")
        .agg(
            expr(f"sum(tokens - nvl({overcount_expr}, 0)) AS n_tokens"),
            expr("bool_and(following IS NULL OR seam IS NOT NULL) AS aligned"),
        )
    )
