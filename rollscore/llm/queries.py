"""Queries that run each operator with default settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from rollscore.llm.decontamination import find_contamination
from rollscore.llm.html_extraction import extract_main_text
from rollscore.llm.jaccard_join import cluster_near_duplicates
from rollscore.llm.language import LanguageModel, identify_languages
from rollscore.llm.line_dedup import find_repeated_lines
from rollscore.llm.mixing import assign_round_robin_weights, plan_mix
from rollscore.llm.passage_dedup import dedup_passages
from rollscore.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, find_pii
from rollscore.llm.quality import apply_quality_rules, learn_rules
from rollscore.llm.tokens import ChunkedEncoder, count_tokens
from rollscore.sources.warehouse import read_table

# Mixing weights, assigned round-robin to the corpus sources.
WEIGHT_CYCLE = (3, 1, 2)
TOKENIZER_FILE = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language ID training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus, keeping the first occurrence."""
    deduped_docs = find_repeated_lines(_read_documents(spark, data_dir))
    count_exprs = ["bigint(n_lines) AS n_lines", "bigint(size(deleted)) AS n_removed"]
    return deduped_docs.selectExpr("doc_id", *count_exprs, "text")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    count_exprs = ["bigint(length(text)) AS n_chars", "n_blocks", "n_template_blocks"]
    return texts.selectExpr("page_id", "url", "text", *count_exprs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    docs = _read_documents(spark, data_dir)
    plan = plan_mix(docs, assign_round_robin_weights(docs, WEIGHT_CYCLE))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long passages across the corpus, keeping the first occurrence."""
    spans_expr = "array_join(transform(spans, span -> concat_ws(':', span.start, span.end)), ',')"
    return dedup_passages(_read_documents(spark, data_dir)).withColumn(
        "spans", expr(spans_expr)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the high-confidence kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]
    return find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and report which documents pass."""
    docs = _read_documents(spark, data_dir)
    evaluated_docs = apply_quality_rules(
        docs, learn_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_docs.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens, using the model in ``$TOKENIZER_DIR`` by default."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(_read_documents(spark, data_dir), ChunkedEncoder(model_file))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model on 80% of the documents and predict every document's language."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, LanguageModel.fit(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
