"""Distributed suffix array construction and repeat detection over symbol sequences.

Prefix doubling ranks suffixes by progressively longer prefixes, deriving each prefix's rank from
the ranks of its parts. To handle skew, only distinct prefixes are sorted and joins are salted, so
even a suffix shared by a third of the corpus is a single row in the sort.

A suffix is resolved once no longer prefix can change its sort order. Only segments that still
contain a tied suffix advance to the next level, so one very long repeat adds no work for the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    expr,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from rollscore.functions.sql_text import first_match
from rollscore.llm.corpus import DOC_KEY_COLUMNS, ranked
from rollscore.operators.relational import salted_join, hot_keys, union_all
from rollscore.sources.folders import materialize

# Number of times the prefix length doubles between sorts. With two, a prefix has four parts.
DOUBLINGS_PER_SORT = 2
# Number of adjacent suffixes scanned per task, and number of blocks merged at a time afterwards.
SUFFIXES_PER_BLOCK = 4096
_BLOCK_FAN_IN = 256

SUFFIX_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "position"]


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array with the intermediate prefix ranks used to build it.

    ``suffixes`` holds each suffix's ``SUFFIX_KEY_COLUMNS``, ``length`` and ``rank``; equal suffixes
    share a rank. ``levels`` holds the ranks of each prefix's ``parts``, shortest prefixes first.
    ``hot_ranks`` holds each level's hot keys, the ranks referenced most by the next level.
    ``paths`` maps each final ``rank`` to its ``path``: its rank at every level until resolved.
    """

    suffixes: DataFrame
    paths: DataFrame
    levels: list[DataFrame]
    hot_ranks: list[dict[int, int]]
    parts: list[str]

    @classmethod
    def build(
        cls, symbols: DataFrame, doublings: int = DOUBLINGS_PER_SORT
    ) -> SuffixArray:
        """Rank the suffixes of a table with one ``symbol`` per ``SUFFIX_KEY_COLUMNS`` key.

        A suffix extends to the end of its document or to the first gap in ``position``.
        """
        part_cols = [f"part_{i}" for i in range(2**doublings)]
        suffixes = _init_suffixes(symbols)
        prefix_length = 1
        levels = []
        hot_ranks = []
        candidate_dfs = []
        resolved_dfs = []
        while True:
            prefixes = materialize(_with_part_ranks(suffixes, part_cols, prefix_length))
            if levels:
                hot_ranks.append(hot_keys(prefixes, part_cols[0]))
            prefix_length *= len(part_cols)
            is_tied = (count("*") > 1) & (F.max("length") > prefix_length)
            level = ranked(
                prefixes.groupBy("path", *part_cols).agg(is_tied.alias("tied")),
                *part_cols,
            )
            level = level.withColumn("path", array_append("path", col("rank")))
            prefix_key = [lit(len(levels)).alias("depth"), *part_cols]
            candidate_dfs.append(
                prefixes.where("path IS NOT NULL").select(
                    *prefix_key, *SUFFIX_KEY_COLUMNS, "length"
                )
            )
            resolved_dfs.append(
                level.where("path IS NOT NULL AND NOT tied").select(*prefix_key, "path")
            )
            levels.append(level)
            if level.where("tied").isEmpty():
                break
            suffixes = _filter_unresolved_suffixes(
                salted_join(prefixes.drop("path"), level, part_cols, SUFFIX_KEY_COLUMNS)
            )
        # Spark sorts numbers faster than arrays, and the first rank almost always determines the order.
        paths = ranked(union_all(resolved_dfs), col("path")[0], "path")
        ranked_suffixes = salted_join(
            union_all(candidate_dfs),
            paths,
            ["depth", *part_cols],
            SUFFIX_KEY_COLUMNS,
            "inner",
        )
        suffixes = materialize(
            ranked_suffixes.select(*SUFFIX_KEY_COLUMNS, "length", "rank")
        )
        return cls(
            suffixes, paths.select("rank", "path"), levels, [*hot_ranks, {}], part_cols
        )

    def common_prefixes(self) -> DataFrame:
        """Return each ``rank`` and its ``lcp``, the longest common prefix length with the previous rank.

        Descends from the level at which the two suffixes diverge. Matching leading parts add their
        full length, and the first mismatched part is compared at the next level down.
        """
        neighbours = materialize(self._neighbours())
        mismatch_cases = [
            (f"NOT a_parts[{i}] <=> b_parts[{i}]", str(i))
            for i in range(len(self.parts))
        ]
        pairs = neighbours.drop("depth").limit(0)
        for depth, level in reversed(list(enumerate(self.levels))):
            pairs = pairs.unionByName(
                neighbours.where(col("depth") == depth).drop("depth")
            )
            for side in "ab":
                part_ranks = level.select("rank", F.array(*self.parts)).toDF(
                    side, f"{side}_parts"
                )
                pairs = salted_join(
                    pairs, part_ranks, [side], ["rank"], hot=self.hot_ranks[depth]
                )
            # An exhausted suffix gets a unique negative sentinel rank that matches nothing in any level.
            pairs = pairs.withColumn(
                "equal", expr(first_match(mismatch_cases, "0"))
            ).selectExpr(
                "rank",
                "nvl(a_parts[equal], -1 - rank) AS a",
                "nvl(b_parts[equal], -1 - rank) AS b",
                f"lcp + equal * {len(self.parts) ** depth}L AS lcp",
            )
        return pairs.select("rank", "lcp")

    def earlier_repeats(self, block_suffixes: int = SUFFIXES_PER_BLOCK) -> DataFrame:
        """Return each suffix key with ``repeat``, the length of its longest previous factor.

        This is the longest prefix of the suffix that also starts earlier, i.e. the depth of the
        deepest LCP interval in which the suffix is not the earliest. Blocks of the array are
        scanned independently, and the few suffixes whose interval may cross a block boundary are
        rescanned in progressively larger blocks.
        """
        first_occurrences = self.suffixes.groupBy("rank").agg(
            F.min(struct(*SUFFIX_KEY_COLUMNS)).alias("first")
        )
        pending = first_occurrences.join(self.common_prefixes(), "rank").selectExpr(
            "rank", "first.*", "lcp", "0L AS repeat", "true AS open"
        )
        resolved_dfs = []
        block_size = block_suffixes
        n_ranks = self.paths.count()
        while True:
            blocks = pending.withColumn(
                "block", expr(f"rank DIV {block_size}")
            ).groupBy("block")
            scanned = materialize(
                blocks.applyInArrow(_scan_block, pending.schema.toNullable())
            )
            if block_size >= n_ranks:
                break
            resolved_dfs.append(scanned.where("NOT open"))
            pending = scanned.where("open")
            block_size = block_size * _BLOCK_FAN_IN
        distinct_suffixes = union_all([*resolved_dfs, scanned])
        repeats_by_rank = distinct_suffixes.select(
            "rank", struct(*SUFFIX_KEY_COLUMNS).alias("first"), "repeat"
        )
        is_first = struct(*SUFFIX_KEY_COLUMNS) == col("first")
        repeat_length = when(is_first, col("repeat")).otherwise(col("length"))
        joined = salted_join(
            self.suffixes, repeats_by_rank, ["rank"], SUFFIX_KEY_COLUMNS
        )
        return joined.select(*SUFFIX_KEY_COLUMNS, repeat_length.alias("repeat"))

    def _neighbours(self) -> DataFrame:
        """Return the ``depth`` at which adjacent suffixes diverge, and both ranks at that depth."""
        previous_paths = self.paths.selectExpr("rank + 1 AS rank", "path AS before")
        depth_expr = "nvl(array_position(zip_with(before, path, (a, b) -> a <=> b), false) - 1, 0)"
        return (
            self.paths.join(previous_paths, "rank", "left")
            .withColumn("depth", expr(depth_expr))
            .selectExpr(
                "depth", "rank", "path[depth] - 1 AS a", "path[depth] AS b", "0L AS lcp"
            )
        )


def _document_window() -> WindowSpec:
    return Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("position")


def _init_suffixes(symbols: DataFrame) -> DataFrame:
    """Initialize each suffix with its ``length``, first symbol as ``rank``, and an empty ``path``."""
    segment_id = col("position") - row_number().over(_document_window())
    last_position = F.max("position").over(
        Window.partitionBy(*DOC_KEY_COLUMNS, "stretch")
    )
    return symbols.withColumn("stretch", segment_id).select(
        *SUFFIX_KEY_COLUMNS,
        (last_position - col("position") + 1).alias("length"),
        col("symbol").alias("rank"),
        F.array().cast("array<long>").alias("path"),
    )


def _with_part_ranks(
    suffixes: DataFrame, part_cols: list[str], part_length: int
) -> DataFrame:
    """Replace ``rank`` with the ranks of each suffix's leading parts of ``part_length`` symbols."""
    part_ranks = {
        name: when(
            col("length") > i * part_length,
            lead("rank", i * part_length).over(_document_window()),
        )
        for i, name in enumerate(part_cols)
    }
    return suffixes.withColumns(part_ranks).drop("rank")


def _filter_unresolved_suffixes(suffixes: DataFrame) -> DataFrame:
    """Keep tied suffixes and the resolved suffixes within them; the latter get a null ``path``."""
    tied_until = expr("max(if(tied, position + length, 0))").over(_document_window())
    required_suffixes = suffixes.withColumn("tied_until", tied_until).where(
        "position < tied_until"
    )
    return required_suffixes.selectExpr(
        *SUFFIX_KEY_COLUMNS, "length", "rank", "if(tied, path, NULL) AS path"
    )


def _scan_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("rank")
    corpus_order = np.argsort(
        np.lexsort([block[name].to_numpy() for name in reversed(SUFFIX_KEY_COLUMNS)])
    )
    lcp = block["lcp"].to_numpy().copy()
    # The last suffix's LCP with the next block is unknown here, so treat it as unbounded.
    next_lcp = np.append(lcp[1:], np.iinfo(np.int64).max)
    left_lcp, unresolved_left = _lcp_with_nearest_earlier(corpus_order, lcp)
    right_lcp, unresolved_right = (
        array[::-1]
        for array in _lcp_with_nearest_earlier(corpus_order[::-1], next_lcp[::-1])
    )
    is_unresolved = unresolved_left | unresolved_right
    unresolved_indices = np.flatnonzero(is_unresolved)
    lcp[unresolved_indices] = np.minimum.reduceat(
        lcp, np.append(0, unresolved_indices[:-1] + 1)
    )
    repeat_lengths = np.maximum.reduce(
        [block["repeat"].to_numpy(), left_lcp, right_lcp]
    )
    passthrough_cols = {name: block[name] for name in ["rank", *SUFFIX_KEY_COLUMNS]}
    return pa.table(
        {
            **passthrough_cols,
            "lcp": lcp,
            "repeat": repeat_lengths,
            "open": is_unresolved,
        }
    )


def _lcp_with_nearest_earlier(
    corpus_order: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP with the nearest preceding row that starts earlier in the corpus.

    Also flag suffixes that have no such row in the block but may share a prefix with rows before it.
    """
    nearest_lcp = np.zeros(len(corpus_order), dtype=np.int64)
    is_unresolved = np.zeros(len(corpus_order), dtype=bool)
    stack = []
    for row, (position, min_lcp) in enumerate(
        zip(corpus_order.tolist(), lcp.tolist(), strict=True)
    ):
        while stack and stack[-1][0] > position:
            min_lcp = min(min_lcp, stack.pop()[1])
        if stack:
            nearest_lcp[row] = min_lcp
        else:
            is_unresolved[row] = min_lcp > 0
        stack.append((position, min_lcp))
    return nearest_lcp, is_unresolved
