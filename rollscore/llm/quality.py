"""Quality filtering using fixed thresholds and a decision list learned from labelled documents."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct, xxhash64

from rollscore.llm.batches import make_text_udf
from rollscore.llm.decision_list import DecisionList
from rollscore.llm.words import (
    CASE_SENSITIVE_TABLE,
    WHITESPACE,
    WordBatch,
    coverage_mask,
    mix64,
    hash_windows,
)

# Maximum number of labelled documents used for training.
MAX_EXAMPLES = 50_000
# Documents that are too short or too repetitive fail regardless of the learned rules.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# ASCII character classes to count, keyed by output column.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_UNCOUNTED_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = [
    "n_words",
    "n_repeat_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
]
# Ratio features available to the rules, as (numerator, denominator) column pairs.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}
FEATURE_COLUMNS = ["n_words", *_RATIOS]


def compute_text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols``, and counts and ratios over each full text.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once
    in the text. Null text is treated as empty, and a ratio with a zero denominator is 0.
    """
    fields = ", ".join(f"{name}: long" for name in _COUNT_COLUMNS)
    counts = make_text_udf(_compute_text_counts, f"struct<{fields}>")("text").alias(
        "counts"
    )
    ratios = (
        f"{numerator} / greatest({denominator}, 1) AS {name}"
        for name, (numerator, denominator) in _RATIOS.items()
    )
    counts_df = docs.select("doc_id", *passthrough_cols, counts).select(
        "doc_id", *passthrough_cols, "counts.*"
    )
    return counts_df.selectExpr("*", *ratios)


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that flag low-quality documents (``quality`` is 0 in ``labels``).

    Samples at most ``max_examples`` labelled ids by hash. Null ids and labels are ignored, an id
    with multiple labels uses the lowest, and an id with multiple texts contributes one example.
    No rules are learned unless both classes are present.
    """
    hash_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("poor"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        compute_text_statistics(labelled_docs, "poor")
        .groupBy(xxhash64("doc_id").alias("place"))
        .agg(F.min(struct("poor", *FEATURE_COLUMNS)).alias("example"))
        .select("place", "example.*")
        .toArrow()
        .sort_by("place")
    )
    features = {
        name: examples[name].to_numpy().astype(float) for name in FEATURE_COLUMNS
    }
    return DecisionList.fit(features, examples["poor"].to_numpy().astype(bool))


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the ``compute_text_statistics`` columns plus ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` flags rows that violate a fixed threshold, including null or empty text.
    ``rule`` is the first matching rule. A row is kept if it passes the thresholds and matches no
    rule. Rows are evaluated independently, regardless of their ids.
    """
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    checks = {"base_failed": expr(failure_condition), "rule": rules.first_match()}
    evaluated_docs = compute_text_statistics(docs).withColumns(checks)
    return evaluated_docs.withColumn("kept", expr("NOT base_failed AND rule IS NULL"))


def _compute_text_counts(texts: list[bytes]) -> list[tuple[int, ...]]:
    words = WordBatch(texts, CASE_SENSITIVE_TABLE)
    word_counts = zip(
        words.counts.tolist(), _count_repeated_words(words).tolist(), strict=True
    )
    return [
        (*counts, *_count_chars_and_lines(text))
        for counts, text in zip(word_counts, texts, strict=True)
    ]


def _count_chars_and_lines(text: bytes) -> tuple[int, ...]:
    word_chars = text.translate(None, _UNCOUNTED_BYTES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    non_lowercase = word_chars.translate(None, string.ascii_lowercase.encode())
    class_counts = (
        len(non_lowercase) - len(non_lowercase.translate(None, chars))
        for chars in _CHARACTER_CLASSES.values()
    )
    return len(word_chars), len(lines), len(lines) - len(set(lines)), *class_counts


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    starts = words.windows(REPEAT_WINDOW)
    doc_salts = mix64(words.owner[starts].astype(np.uint64))
    hashes = hash_windows(words.hashes(), REPEAT_WINDOW)[starts] ^ doc_salts
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = coverage_mask(repeat_starts, REPEAT_WINDOW, len(words.owner))
    return np.bincount(words.owner[is_repeated], minlength=len(words.counts))
