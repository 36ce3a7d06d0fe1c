"""Helpers for processing Arrow batches in slices to limit Python worker memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target bytes of text per slice. A single string is never split, even if it is larger.
SLICE_BYTES = 2 << 20


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string array into consecutive slices of about ``target_bytes`` each."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        mark_run_starts(np.cumsum(lengths, dtype=np.int64) // target_bytes)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each string to UTF-8 bytes, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def make_text_udf(
    func: Callable[..., list | pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a list of UTF-8 byte strings to results.

    ``func`` must return one result per input. Additional columns are also passed to it as lists.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = [
            func(
                to_utf8_bytes(texts[chunk]),
                *(col[chunk].to_pylist() for col in extra_columns),
            )
            for chunk in iter_slices(texts)
        ]
        return pa.concat_arrays(
            [pa.array(result, arrow_type) for result in results or [[]]]
        )

    return arrow_udf(apply, return_type)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their list offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values))
