"""PII detection and redaction using only Spark built-in functions.

A regex finds candidate spans, a validator checks them, and context words raise or lower their
score. The patterns never backtrack over a run of characters, so matching takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

MIN_SCORE = 0.5
# Context words within this many characters of a span boost or penalize its score.
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
# Words indicating that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

_CUMSUM_BLOCK_SIZE = 128
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly."""
    return transform(array(value), body)[0]


def passes_luhn(text: Column) -> Column:
    """Check whether the digits in ``text`` pass the Luhn checksum."""
    digits = regexp_extract_all(reverse(text), lit("[0-9]"), 0).cast("array<int>")
    terms = transform(digits, lambda digit, i: digit * (i % 2 + 1))
    digit_sums = transform(terms, lambda term: when(term > 9, term - 9).otherwise(term))
    return aggregate(digit_sums, lit(0), lambda acc, term: (acc + term) % 10) == 0


def passes_mod97(text: Column) -> Column:
    """Check whether an IBAN passes the mod-97 checksum."""
    rotated = concat(substr(text, lit(5)), left(text, lit(4)))
    chars = regexp_extract_all(rotated, lit("[0-9A-Z]"), 0)
    values = transform(chars, lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(values, lit(0), update_remainder) == 1


def _has_digit_count_between(text: Column, min_digits: int, max_digits: int) -> Column:
    return length(_extract_digits(text)).between(min_digits, max_digits)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. ``score`` is a validated span's base score, before context."""

    kind: str
    pattern: str
    score: float
    supports: tuple[str, ...]
    confirms: Callable[[Column], Column] = isnotnull


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# These score high enough to pass the default threshold even with negative context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        ("address", "host", "ip", "server"),
        lambda text: text.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        0.8,
        _CARD_CONTEXT_WORDS,
        lambda text: _has_digit_count_between(text, 16, 19) & passes_luhn(text),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        lambda text: _has_digit_count_between(text, 8, 15),
    ),
)
# These depend on context: all except IBAN need a nearby context word to pass the default threshold.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2} ?[A-Z0-9]{4}"
        r"(?:[A-Z0-9]{7,26}|(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: [A-Z]?[0-9]{1,3})?)\b",
        0.65,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
        passes_mod97,
    ),
    Recognizer(
        "short_card",
        r"[3-6](?<![0-9+].)(?<![0-9][ -].)(?:[ -]?[0-9]){12,}+",
        0.4,
        _CARD_CONTEXT_WORDS,
        lambda text: _has_digit_count_between(text, 13, 15) & passes_luhn(text),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9)][ .-].)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}\b",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("social security", "ssn", "taxpayer"),
        lambda text: ~text.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Recognizer(
        "secret",
        r"(?<=[=:\"']|[=:] )[\w+/-]{20,}+={0,2}",
        0.3,
        ("apikey", "key", "passwd", "password", "secret", "token"),
        lambda text: text.rlike("[0-9]") & text.rlike("[A-Za-z]"),
    ),
)
RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, applying ``find_pii_spans`` to each row independently."""
    return docs.select(
        "doc_id", find_pii_spans("text", recognizers, min_score).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<email>``. Nulls are preserved.

    Overlapping spans are merged into one placeholder, which uses the kind of the first span.
    """

    def replace_spans(spans: Column, ends: Column, characters: Column) -> Column:
        # Starts and ends are sorted independently, so span i overlaps no earlier span if i spans
        # have ended by its start.
        def build_segment(span: Column, i: Column) -> Column:
            preceding_text = array_join(
                F.slice(characters, ends[i] + 1, span["start"] - ends[i]), ""
            )
            segment = concat(preceding_text, lit("<"), span["kind"], lit(">"))
            return when(span["start"] >= ends[i], segment)

        trailing_chars = F.slice(characters, array_max(ends) + 1, size(characters))
        return array_join(concat(transform(spans, build_segment), trailing_chars), "")

    def redact_text(spans: Column) -> Column:
        inputs = struct(
            array_sort(spans, lambda a, b: a["start"] - b["start"]).alias("spans"),
            sort_array(array_append(spans["end"], 0)).alias("ends"),
            split("text", "").alias("characters"),
        )
        redacted = _let(
            inputs,
            lambda args: replace_spans(args["spans"], args["ends"], args["characters"]),
        )
        return when(size(spans) > 0, redacted).otherwise(col("text"))

    return docs.withColumn(
        "text", _let(find_pii_spans("text", recognizers, min_score), redact_text)
    )


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``(kind, start, end, score)`` structs, ordered by recognizer, then start.

    Offsets are zero-based code points and ``end`` is exclusive. Each recognizer yields its
    leftmost non-overlapping matches; if a match fails validation, its substrings are not retried.
    Spans of different kinds may overlap. Null text yields an empty array.
    """
    non_null_text = coalesce(text, lit(""))
    spans = concat(
        *(
            _find_validated_spans(non_null_text, recognizer)
            for recognizer in recognizers
        )
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return scored spans for the matches that pass the recognizer's validator.

    Spark does not expose match offsets, so they are derived from the lengths of matches and gaps.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_chars = lit(CONTEXT_CHARS)
            context = concat_ws(
                " ", right(gaps[i], context_chars), left(gaps[i + 1], context_chars)
            )
            span = struct(
                lit(recognizer.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                _score_span(context, recognizer).alias("score"),
            )
            return when(recognizer.confirms(matches[i]), span)

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return F.filter(
            transform(_let(offset_deltas, _running_totals), build_span), isnotnull
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, recognizer.pattern))
        return _let(gaps, lambda gaps: build_spans(matches, gaps))

    return _let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _score_span(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        return context.rlike(pattern).cast("int") if words else lit(0)

    score = (
        recognizer.score
        + CONTEXT_BOOST * contains_any(recognizer.supports)
        - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(score, lit(1.0)), 2)


def _running_totals(values: Column) -> Column:
    """Return an array's cumulative sums, computed in blocks because each append copies the array."""

    def accumulate(block: Column, initial: Column) -> Column:
        def append_sum(sums: Column, value: Column) -> Column:
            return concat(sums, array(element_at(sums, -1) + value))

        return F.slice(
            aggregate(block, array(initial), append_sum), 2, _CUMSUM_BLOCK_SIZE
        )

    def append_block(acc: Column, block_start: Column) -> Column:
        initial = coalesce(try_element_at(element_at(acc, -1), lit(-1)), lit(0))
        return concat(
            acc,
            array(
                accumulate(
                    F.slice(values, block_start + 1, _CUMSUM_BLOCK_SIZE), initial
                )
            ),
        )

    block_starts = sequence(lit(0), size(values), lit(_CUMSUM_BLOCK_SIZE))
    return flatten(
        aggregate(block_starts, array(array().cast("array<int>")), append_block)
    )
