"""Batch tokenization into flat arrays, and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

from rollscore.llm.batches import sizes_to_offsets

# The multipliers of the SplitMix64 finalizer, and the golden ratio as a 64-bit fraction.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
# Words longer than this are hashed individually instead of in the vectorized path.
_LONG_WORD_BYTES = 32


def _build_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    separator_set = set(separators)
    table = bytes(ord(" ") if byte in separator_set else byte for byte in range(256))
    return table.lower() if fold_case else table


WHITESPACE = b" \t\n\v\f\r"
# Tokenization modes: split on whitespace, either preserving case or lowercasing A-Z; or take runs
# of lowercased ASCII letters, digits and non-ASCII characters.
CASE_SENSITIVE_TABLE = _build_translation_table(WHITESPACE, fold_case=False)
LOWERCASE_TABLE = _build_translation_table(WHITESPACE, fold_case=True)
ALPHANUMERIC_TABLE = _build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


class WordBatch:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` begins at
    byte ``origins[t]`` and has ``counts[t]`` words, starting at word ``offsets[t]``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, dtype=np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.offsets)
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def spelled(self, start: int, count: int) -> list[bytes]:
        """Return ``count`` consecutive words, beginning at word index ``start``."""
        return self.data[self.starts[start] : self.ends[start + count - 1]].split()

    def hashes(self) -> np.ndarray:
        """Return a hash of every word, computed eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within one text."""
        end_text_ids = self.owner[width - 1 :]
        return np.flatnonzero(end_text_ids == self.owner[: len(end_text_ids)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_sequences(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash sequences of hashes, given as one array per position in the sequence."""
    combined = np.full(len(columns[0]), len(columns), dtype=np.uint64)
    for column in columns:
        combined *= _GOLDEN_RATIO_64
        combined += column
    return mix64(combined)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values."""
    num_windows = max(len(hashes) - width + 1, 0)
    return hash_sequences(
        [hashes[offset : offset + num_windows] for offset in range(width)]
    )


def coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the windows of ``width`` that begin at ``starts``."""
    mask = np.zeros(size, dtype=bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
