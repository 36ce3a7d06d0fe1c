"""Deduplicate runs of consecutive lines across a corpus, using a suffix array of line hashes.

Size thresholds apply to the whole run, so a short line such as ``}`` is removed only as part of a
longer duplicate. Lines are identified by a 64-bit hash. Only lines that occur more than once are
added to the suffix array, since a duplicate run cannot contain a unique line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    size,
    split,
    struct,
    xxhash64,
)

from rollscore.llm.corpus import DOC_KEY_COLUMNS, with_document_key
from rollscore.llm.suffix_array import SUFFIX_KEY_COLUMNS, SuffixArray
from rollscore.operators.relational import join_lookup, salted_join, evaluate_once
from rollscore.sources.folders import materialize

# Minimum number of lines and characters a duplicate run must have to be removed.
MIN_LINES = 1
MIN_CHARS = 20


def find_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, zero-based ``deleted`` line indices and the new ``text``.

    Lines are split on line feeds and compared exactly. A run is a duplicate if it also starts in a
    document with a smaller id or earlier in the same document, so the first occurrence of every
    line is kept. Null ids sort last. Rows with the same id and text are treated as one document
    and get the same result. A null text has no lines and stays null.
    """
    deduped = _remove_repeated_lines(
        docs.select("doc_id", "text"), min_lines, min_chars
    )
    return deduped.select("row.doc_id", "n_lines", "deleted", "text")


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove the lines flagged by ``find_repeated_lines`` and drop rows that become blank."""
    deduped = evaluate_once(
        _remove_repeated_lines(docs, min_lines, min_chars), "text", "deleted"
    )
    retained = deduped.where((size("deleted") == 0) | col("text").rlike(r"\S"))
    return retained.withColumn("row", col("row").withField("text", col("text"))).select(
        "row.*"
    )


def _remove_repeated_lines(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    rows = with_document_key(docs)
    joined = join_lookup(rows, _find_duplicate_runs(rows, min_lines), DOC_KEY_COLUMNS)
    deleted_sql = f"""nvl(sort_array(array_distinct(flatten(transform(
        filter(runs, run -> length(array_join(slice(lines, run.position + 1, run.repeat), ''))
            >= {min_chars:d}),
        run -> sequence(run.position, run.position + run.repeat - 1))))), array())"""
    text_sql = r"""if(size(deleted) = 0, row.text, array_join(
        transform(array_except(sequence(0, size(lines) - 1), deleted), n -> lines[n]), '\n'))"""
    return (
        evaluate_once(joined, lines=split("row.text", "\n"))
        .withColumn("deleted", expr(deleted_sql))
        .selectExpr(
            "row",
            "nvl(array_size(lines), 0) AS n_lines",
            "deleted",
            f"{text_sql} AS text",
        )
    )


def _find_duplicate_runs(rows: DataFrame, min_lines: int) -> DataFrame:
    """Return each document's maximal ``runs`` of lines that also occur earlier in the corpus."""
    lines = rows.select(
        *DOC_KEY_COLUMNS, posexplode(split("row.text", "\n")).alias("position", "line")
    )
    line_hashes = materialize(
        lines.select(*SUFFIX_KEY_COLUMNS, xxhash64("line").alias("symbol"))
    )
    duplicate_hashes = (
        line_hashes.groupBy("symbol").count().where("count > 1").drop("count")
    )
    duplicate_lines = salted_join(
        line_hashes, duplicate_hashes, ["symbol"], SUFFIX_KEY_COLUMNS, "semi"
    )
    suffix_array = SuffixArray.build(
        duplicate_lines.repartition(*DOC_KEY_COLUMNS).distinct()
    )
    # Among runs that end on the same line, the one that starts first contains all the others.
    return (
        suffix_array.earlier_repeats()
        .where(col("repeat") >= max(min_lines, 1))
        .repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS, col("position") + col("repeat"))
        .agg(
            F.min("position").alias("position"),
            F.max("repeat").cast("int").alias("repeat"),
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_list(struct("position", "repeat")).alias("runs"))
    )
