"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import hashlib
import random

from rollscore.llm import queries
from rollscore.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, find_pii, redact_pii
from tests.llm import brute_force
from tests.llm.made_up import (
    sort_null_safe,
    preserves_input_columns,
    make_edge_case_rows,
    table,
    values,
)

CARD = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    CARD,
    "a@b.example",
    "10.0.0.1",
    "256",
    "007",
    "+1 (555) 010-0199",
    " order ",
    "😀",
]


def test_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, *"@.+- _%\n1x"], k=12))
        for _ in range(1500)
    ]
    texts += [
        "1" * 50_000,
        "1 " * 30_000,
        "a.b@c.example, " * 5000,
        "a@" + "b." * 20_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(CARD)]
    results = find_pii(table(spark, rows), HIGH_CONFIDENCE_RECOGNIZERS).collect()
    spans = sort_null_safe(
        (doc_id, [span[:3] for span in spans]) for doc_id, spans in results
    )
    assert spans == sort_null_safe(
        (n, brute_force.find_pii_spans(text or "")) for n, text in rows
    )


def test_redaction_depends_on_checksums_and_context(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 now": "to <iban> now",
        "to DE89370400440532013000.": "to <iban>.",
        "to DE88370400440532013000.": "to DE88370400440532013000.",
        "tracking DE89370400440532013000": "tracking DE89370400440532013000",
        "Amex 378282246310005": "Amex <short_card>",
        "Amex 378282246310006": "Amex 378282246310006",
        "item 378282246310005": "item 378282246310005",
        "Call (555) 010-0199": "Call <local_phone>",
        "sum 555 010 0199": "sum 555 010 0199",
        "123-45-6789 is my SSN": "<ssn> is my SSN",
        "SSN 000-45-6789": "SSN 000-45-6789",
        'api_token = "0123456789abcdef0123456789"': 'api_token = "<secret>"',
        'commit = "0123456789abcdef0123456789"': 'commit = "0123456789abcdef0123456789"',
        f"😀 order {CARD}, é a@1.2.3.4 end": "😀 order <card>, é <email> end",
        None: None,
    }
    docs = table(spark, list(enumerate(cases)))
    redacted_df = redact_pii(docs)
    assert values(redacted_df, "doc_id", "text") == sort_null_safe(
        enumerate(cases.values())
    )
    assert preserves_input_columns(redacted_df, docs)


def test_context_adjusts_confidence_score(spark):
    docs = table(spark, [(1, f"invoice {CARD}"), (2, CARD), (3, f"{CARD} (Visa)")])
    scores = values(find_pii(docs), "doc_id", "spans.score")
    assert scores == [(1, [0.6]), (2, [0.8]), (3, [1.0])]


def test_handles_empty_input(spark):
    assert find_pii(table(spark, [])).collect() == []


def test_sample_corpus_needs_no_python_udf_or_shuffle(spark, sample_dir, sample_rows):
    expected = []
    for doc_id, text in sample_rows:
        spans = brute_force.find_pii_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_PATTERNS
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    result_df = queries.personal_data(spark, sample_dir)
    assert values(result_df.drop("spans"), "*") == sort_null_safe(expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
