"""Extract the main text of web pages by removing boilerplate repeated across each host.

The tokens of a host's pages are concatenated, and a suffix array finds long substrings that occur
on many distinct pages. Blocks covered by these form the host's template. Markup heuristics then
remove non-repeating boilerplate, such as comments, and are the fallback for hosts with few pages.

Large hosts are split into shards, each with its own suffix array. A substring that occurs on a
given fraction of a host's pages reaches that fraction in at least one shard. Each shard therefore
generates candidates and then counts the candidates from all shards, which gives the same result as
a single suffix array for the whole host.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    xxhash64,
)

from rollscore.llm.batches import (
    sizes_to_offsets,
    mark_run_starts,
    make_text_udf,
    to_utf8_bytes,
)
from rollscore.llm.html_blocks import Page, parse_pages
from rollscore.llm.words import (
    CASE_SENSITIVE_TABLE,
    WordBatch,
    coverage_mask,
    hash_windows,
)
from rollscore.operators.relational import broadcast_or_salted_join
from rollscore.sources.folders import materialize

# Target number of pages per host shard. Each shard builds one suffix array.
PAGES_PER_SHARD = 128

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
_PAGE_SCHEMA = """struct<
    blocks: array<string>, allowed: array<boolean>, nearness: array<int>, marked: boolean>"""
# Wraps a block in start and end sentinel tokens. These bytes never occur in valid UTF-8.
_BLOCK_FORMAT = b"\xfe %b \xff"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for detecting a host's template.

    A template substring is ``tokens`` tokens long (words and block boundaries) and occurs on at
    least ``pages`` pages and a ``share`` of the host's pages. Inside an explicitly marked article,
    the higher ``site_share`` threshold applies, to preserve quoted passages. A block is removed if
    template substrings cover at least ``coverage`` of its words.
    """

    tokens: int = 5
    pages: int = 3
    share: float = 0.4
    site_share: float = 0.9
    coverage: float = 0.7


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    shard_pages: int = PAGES_PER_SHARD,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_blocks`` and ``n_template_blocks`` for every row.

    Retained blocks are joined with single spaces. A null ``html`` yields empty text. Rows with the
    same id and URL count as one page, and a page whose URL has no host is filtered by markup alone.
    If template removal would empty a page, as with duplicates of one article, it falls back to the
    next higher threshold, or is skipped for an explicitly marked article.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    pages_with_host = pages.select(
        "page_id",
        "url",
        "html",
        host.alias("host"),
        xxhash64("page_id", "url").alias("page"),
    )
    host_sizes = pages_with_host.groupBy("host").agg(
        count_distinct("page").alias("host_pages")
    )
    large_hosts = materialize(host_sizes.where(col("host_pages") > shard_pages))
    num_shards = coalesce(ceil(col("host_pages") / shard_pages), lit(1))
    pages_by_shard = (
        broadcast_or_salted_join(
            pages_with_host, large_hosts, ["host"], ["page"], "left"
        )
        .withColumn("shard", pmod("page", num_shards))
        .withColumn("parsed", make_text_udf(_parse_html_batch, _PAGE_SCHEMA)("html"))
        .select("page_id", "url", "host", "host_pages", "shard", "page", "parsed.*")
        .groupBy("host", "shard")
    )

    def cogroup_with_shards(substrings: DataFrame) -> PandasCogroupedOps:
        replicated = substrings.withColumn(
            "shard", explode(sequence(lit(0), num_shards - 1))
        )
        return pages_by_shard.cogroup(replicated.groupBy("host", "shard"))

    candidate_schema = "host string, host_pages long, substring long"
    count_schema = f"{candidate_schema}, pages long"
    candidates = pages_by_shard.applyInArrow(
        lambda shard: _find_template_candidates(shard, rule), candidate_schema
    ).distinct()
    template = (
        cogroup_with_shards(candidates)
        .applyInArrow(
            lambda shard, substrings: _count_candidate_pages(shard, substrings, rule),
            count_schema,
        )
        .groupBy("host", "host_pages", "substring")
        .agg(F.sum("pages").alias("pages"))
        .where(
            col("pages") >= greatest(lit(rule.pages), rule.share * col("host_pages"))
        )
    )
    page_id_type = pages.schema["page_id"].dataType.simpleString()
    return cogroup_with_shards(template).applyInArrow(
        lambda shard, substrings: _remove_template_blocks(shard, substrings, rule),
        f"page_id {page_id_type}, url string, text string, n_blocks long, n_template_blocks long",
    )


class _TokenStream:
    """The concatenated tokens of all pages in a shard."""

    def __init__(self, shard: pa.Table) -> None:
        blocks = shard["blocks"].combine_chunks()
        self.words = WordBatch(
            [_BLOCK_FORMAT % block for block in to_utf8_bytes(blocks.flatten())],
            CASE_SENSITIVE_TABLE,
        )
        self.tokens = self.words.hashes()
        self.row = blocks.value_parent_indices().to_numpy()[self.words.owner]
        self.page, self.distinct_pages = pd.factorize(shard["page"].to_numpy())

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of positions where a window of ``width`` tokens stays within one page."""
        end_rows = self.row[width - 1 :]
        return end_rows == self.row[: len(end_rows)]

    def find(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of matching substrings and their indices in ``hashes``."""
        indices = pd.Index(hashes).get_indexer(
            hash_windows(self.tokens, width).view(np.int64)
        )
        starts = np.flatnonzero((indices >= 0) & self.fits(width))
        return starts, indices[starts]

    def pages_of(
        self, starts: np.ndarray, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Count the distinct pages in each group of start positions."""
        num_pages = len(self.distinct_pages)
        pairs = np.sort(group_ids * num_pages + self.page[self.row[starts]])
        return np.bincount(
            pairs[mark_run_starts(pairs)] // num_pages, minlength=num_groups
        )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted to ``depth`` tokens and each entry's LCP interval id.

    Uses prefix doubling. Suffixes in an interval share a prefix of at least ``depth`` tokens.
    Sorting deeper adds no coverage, since a longer repeat is a chain of repeats of this length.
    """
    keys, prefix_length = tokens, 1
    while True:
        suffixes = np.argsort(keys)
        intervals = np.cumsum(mark_run_starts(keys[suffixes]))
        if prefix_length >= depth:
            return suffixes, intervals
        ranks = np.empty_like(intervals)
        ranks[suffixes] = intervals
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (len(ranks) + 1)
        prefix_length = prefix_length + step
        keys[:-step] += ranks[step:]


def _parse_html_batch(pages: list[bytes]) -> list[tuple]:
    return parse_pages(html.decode(errors="replace") for html in pages)


def _find_template_candidates(shard: pa.Table, rule: TemplateRule) -> pa.Table:
    """Return the substrings that meet the host's page threshold, scaled to this shard's size."""
    host = shard["host"][0].as_py()
    shard_pages = len(shard["page"].unique())
    host_pages = shard["host_pages"][0].as_py() or shard_pages
    if host is None or host_pages < rule.pages:
        return pa.table({})
    stream = _TokenStream(shard)
    suffixes, intervals = build_suffix_array(stream.tokens, rule.tokens)
    within_page = np.append(
        stream.fits(rule.tokens), np.zeros(rule.tokens, dtype=bool)
    )[suffixes]
    suffixes = suffixes[within_page]
    intervals = intervals[within_page]
    page_counts = stream.pages_of(suffixes, intervals, len(stream.tokens) + 1)[
        intervals
    ]
    min_pages = int(max(rule.pages, rule.share * host_pages))
    starts = suffixes[
        mark_run_starts(intervals)
        & (page_counts * host_pages >= min_pages * shard_pages)
    ]
    return pa.table(
        {
            "host": pa.repeat(host, len(starts)),
            "host_pages": pa.repeat(host_pages, len(starts)),
            "substring": hash_windows(stream.tokens, rule.tokens)[starts].view(
                np.int64
            ),
        }
    )


def _count_candidate_pages(
    shard: pa.Table, candidates: pa.Table, rule: TemplateRule
) -> pa.Table:
    if not shard.num_rows or not candidates.num_rows:
        return pa.table({})
    stream = _TokenStream(shard)
    starts, candidate_indices = stream.find(
        candidates["substring"].to_numpy(), rule.tokens
    )
    page_counts = stream.pages_of(starts, candidate_indices, candidates.num_rows)
    return candidates.drop_columns("shard").append_column(
        "pages", pa.array(page_counts)
    )


def _remove_template_blocks(
    shard: pa.Table, template: pa.Table, rule: TemplateRule
) -> pa.Table:
    if not shard.num_rows:
        return pa.table({})
    blocks, allowed, proximity, marked = (
        shard[name].to_pylist() for name in Page._fields
    )
    offsets = sizes_to_offsets([len(page_blocks) for page_blocks in blocks])
    empty_mask = common_mask = site_mask = np.zeros(offsets[-1], dtype=bool)
    if template.num_rows:
        stream = _TokenStream(shard)
        starts, indices = stream.find(template["substring"].to_numpy(), rule.tokens)
        # Add one to the denominator so a few matching pages on a small host aren't site-wide.
        shares = template["pages"].to_numpy() / (template["host_pages"].to_numpy() + 1)
        common_mask = _mark_template_blocks(stream, starts, rule)
        site_mask = _mark_template_blocks(
            stream, starts[shares[indices] >= rule.site_share], rule
        )
    texts, removed_counts = [], []
    for row, page_blocks in enumerate(blocks):
        is_candidate = np.array(allowed[row], dtype=bool)
        for template_mask in (
            (site_mask, empty_mask) if marked[row] else (common_mask, site_mask)
        ):
            is_template = template_mask[offsets[row] : offsets[row + 1]]
            if (is_candidate & ~is_template).any():
                break
        content_blocks = compress(
            zip(page_blocks, proximity[row], strict=True), is_candidate & ~is_template
        )
        texts.append(" ".join(_select_article_blocks(list(content_blocks))))
        removed_counts.append(int(is_template.sum()))
    counts = {"n_blocks": np.diff(offsets), "n_template_blocks": removed_counts}
    return pa.table(
        {"page_id": shard["page_id"], "url": shard["url"], "text": texts, **counts}
    )


def _select_article_blocks(blocks: list[tuple[str, int]]) -> list[str]:
    """Return the blocks of the smallest element containing the title and most of the other text."""
    body_blocks = sorted(blocks, key=lambda block: -block[1])[1:]
    remaining_chars, min_proximity = sum(len(text) for text, _ in body_blocks) / 2, 0
    for text, min_proximity in body_blocks:
        remaining_chars -= len(text)
        if remaining_chars < 0:
            break
    return [text for text, proximity in blocks if proximity >= min_proximity]


def _mark_template_blocks(
    stream: _TokenStream, starts: np.ndarray, rule: TemplateRule
) -> np.ndarray:
    is_covered = coverage_mask(starts, rule.tokens, len(stream.tokens))
    offsets = stream.words.offsets
    word_counts = stream.words.counts - 2
    is_covered[offsets[:-1]] = is_covered[offsets[1:] - 1] = False
    return (
        np.bincount(stream.words.owner[is_covered], minlength=len(word_counts))
        >= rule.coverage * word_counts
    )
