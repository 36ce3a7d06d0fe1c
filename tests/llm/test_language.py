"""Tests for language identification. The unit tests use synthetic languages."""

import random

import pytest

from rollscore.llm import queries
from rollscore.llm.language import LanguageModel, drop_unidentified, identify_languages
from rollscore.sources.warehouse import read_table
from tests.llm.made_up import (
    preserves_input_columns,
    make_edge_case_rows,
    table,
    values,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": "ka lo mi tu ne".split(), "bb": "str ich ung ber ö".split()}


def generate_language_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


ROWS = [
    (n, generate_language_text(lang, 100, n), lang)
    for n in range(1, 40)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "cc"), (2, "123", "cc"), (3, "words", None)]
    return LanguageModel.fit(table(spark, ROWS + invalid_rows, LABELLED_SCHEMA))


def test_training_sample_is_bounded_and_ignores_ids_order_and_duplicates(spark, model):
    reordered_df = table(
        spark, [(None, *row[1:]) for row in ROWS[::-1] + ROWS[:9]], LABELLED_SCHEMA
    )
    assert LanguageModel.fit(reordered_df) == model
    small_model = LanguageModel.fit(reordered_df, excerpts=4, excerpt_chars=50)
    assert all(
        len(content.decode()) <= 4 * 51 for content in small_model.dictionaries.values()
    )


def test_predictions_use_full_text_and_reject_low_margins(spark, model):
    texts = [
        generate_language_text("aa", 8).upper(),
        f"{generate_language_text('aa', 2000)} {generate_language_text('bb', 30_000)}",
        "语言 不明 的 文字",
        "12 + 34 …",
        "",
        None,
    ]
    docs = table(spark, list(enumerate(texts)))
    assert values(
        identify_languages(docs, model), "doc_id", "lang_pred", "rejected"
    ) == [
        (0, "aa", False),
        (1, "bb", False),
        (2, "aa", True),
        *((doc_id, "und", True) for doc_id in (3, 4, 5)),
    ]
    identified_df = drop_unidentified(docs, model)
    assert values(identified_df, "doc_id") == [(0,), (1,)] and preserves_input_columns(
        identified_df, docs
    )


def test_handles_edge_case_rows_and_single_language_or_empty_models(spark, model):
    docs = table(spark, make_edge_case_rows(generate_language_text("aa", 30)))
    scores = identify_languages(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    single_lang_df = identify_languages(
        docs, LanguageModel({"aa": model.dictionaries["aa"]})
    )
    assert values(single_lang_df.where("score > 0.2"), "doc_id") == [
        (9004,),
        (9004,),
        (None,),
    ]
    empty_model = LanguageModel.fit(table(spark, [], LABELLED_SCHEMA))
    assert set(values(identify_languages(docs, empty_model), "lang_pred")) == {("und",)}
    assert identify_languages(table(spark, []), model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.languages(spark, sample_dir).where("held_out").join(docs, "doc_id")
    )
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang_pred = lang))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.02
