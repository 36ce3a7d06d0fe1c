"""Represent texts as sets of word shingles, each hashed to 64 bits."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from rollscore.llm.batches import sizes_to_offsets, mark_run_starts
from rollscore.llm.words import LOWERCASE_TABLE, WordBatch, hash_sequences, hash_windows


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored in a flat array: set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: list[bytes], width: int) -> ShingleSets:
        """Build each text's set of ``width``-word shingles.

        A text with fewer words yields one shingle of all its words, or none if it has no words.
        Each set's hashes are sorted in ascending order.
        """
        words = WordBatch(texts, LOWERCASE_TABLE)
        word_hashes = words.hashes()
        window_hashes = hash_windows(word_hashes, width).view(np.int64)
        shingles = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= width:
                sorted_hashes = np.sort(window_hashes[start : end - width + 1])
                shingles.append(sorted_hashes[mark_run_starts(sorted_hashes)])
            elif end > start:
                shingles.append(
                    hash_sequences(word_hashes[start:end, None]).view(np.int64)
                )
            else:
                shingles.append(window_hashes[:0])
        return cls.of_arrays(shingles)

    @classmethod
    def of_arrays(cls, arrays: list[np.ndarray]) -> ShingleSets:
        """Build from a non-empty list of arrays, one per set."""
        return cls(
            np.concatenate(arrays), sizes_to_offsets([len(array) for array in arrays])
        )

    @classmethod
    def of_column(cls, column: pa.ChunkedArray) -> ShingleSets:
        """Build from an Arrow list column."""
        lists = column.combine_chunks()
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def ids(self) -> np.ndarray:
        """Return a 64-bit fingerprint of each set."""
        return self.sums(self.values)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per set, modulo 2**64. ``terms`` must be aligned with ``values``."""
        return np.diff(sizes_to_offsets(terms)[self.offsets])

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at ``indices``, which must be non-empty."""
        bounds = zip(self.offsets[indices], self.offsets[indices + 1], strict=True)
        return ShingleSets.of_arrays([self.values[start:end] for start, end in bounds])

    def compare(self, other: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return matrices of pairwise intersection and union sizes. All sets must be non-empty."""
        codes, uniques = pd.factorize(np.concatenate([self.values, other.values]))
        other_codes = codes[len(self.values) :]
        membership = np.zeros(len(uniques), dtype=np.int32)
        # Only values present on both sides affect the intersections. Also keep each set's first
        # value so that no reduceat segment is empty.
        keep_mask = other_codes <= codes[: len(self.values)].max()
        keep_mask[other.offsets[:-1]] = True
        other_codes = other_codes[keep_mask]
        starts = sizes_to_offsets(keep_mask)[other.offsets[:-1]]
        intersection_sizes = np.empty((len(self), len(other)), dtype=np.int64)
        for row, (start, end) in enumerate(pairwise(self.offsets.tolist())):
            membership[codes[start:end]] = 1
            intersection_sizes[row] = np.add.reduceat(
                membership[other_codes], starts, dtype=np.int32
            )
            membership[codes[start:end]] = 0
        return (
            intersection_sizes,
            self.sizes[:, None] + other.sizes - intersection_sizes,
        )
