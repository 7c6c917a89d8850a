"""Tests for language identification. The small corpora use synthetic languages."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import documents, generate_text, table, with_conflicting_columns
from tests.support import to_multiset, collect_rows
from tillmart.llm import language, queries
from tillmart.llm.tables import read_table

ALPHABETS = {"aa": "etaoin", "bb": "eäüsch", "cc": "жыдлоа"}


def corpus(spark, rows):
    return with_conflicting_columns(table(spark, "lang string, text string", rows))


def reference_profile(text, dimensions):
    def encode_char(char):
        return 1 - 2.0 * np.unpackbits(language.letter_bits(ord(char), 0, dimensions))

    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(word[n : n + 3] for word in words for n in range(len(word) - 2))
    return sum(
        round(count**0.5)
        * np.roll(encode_char(a), 2)
        * np.roll(encode_char(b), 1)
        * encode_char(c)
        for (a, b, c), count in counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(80, n, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(9)
    ]
    return language.fit_language_model(
        corpus(spark, [*rows, (None, "x"), ("dd", None), ("ee", "12")])
    )


def test_prototypes_and_scores_match_numpy_reference(spark, at_scale):
    texts = [generate_text(400, n) + " Ünï-code 42" for n in range(6)]
    fitted_model = language.fit_language_model(
        corpus(spark, [("aa", text) for text in texts]), 256
    )
    prototype = reference_profile(" ".join(texts), 256)
    profile = reference_profile(texts[0], 256)
    assert np.array_equal(fitted_model.prototypes, [prototype])
    cosine = prototype @ profile / np.linalg.norm(prototype) / np.linalg.norm(profile)
    actual = collect_rows(fitted_model.predict(documents(spark, [(1, texts[0])])))
    assert actual == [(1, "aa", pytest.approx(cosine))]


def test_chunking_preserves_trigram_counts(monkeypatch):
    expected = language.trigram_counts(generate_text(500))
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 7)
    assert np.array_equal(language.trigram_counts(generate_text(500)), expected)


def test_predicts_language_only_for_texts_containing_letters(spark, model):
    assert model.languages == tuple(ALPHABETS)
    mixed_text = (
        generate_text(300, 0, ALPHABETS["aa"])
        + " "
        + generate_text(100_000, 1, ALPHABETS["cc"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ 😀 _"),
        (4, mixed_text),
        (None, "SCHÄÜ"),
        (None, "SCHÄÜ"),
    ]
    predictions_df = model.predict(documents(spark, rows))
    assert to_multiset(predictions_df.withColumn("score", col("score") > 0)) == {
        **{(doc_id, "und", False): 1 for doc_id in (1, 2, 3)},
        (4, "cc", True): 1,
        (None, "bb", True): 2,
    }
    ((lang, score),) = collect_rows(
        model.predict(documents(spark, [(1, "中")])), "lang_pred", "score"
    )
    assert lang in ALPHABETS and 0 <= score < 0.1


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = language.fit_language_model(
        corpus(spark, [("zz", "same"), ("aa", "same")])
    )
    assert collect_rows(
        tied_model.predict(documents(spark, [(1, "same")])), "lang_pred"
    ) == [("aa",)]


def test_empty_tables(spark, model):
    empty_model = language.fit_language_model(corpus(spark, []))
    assert collect_rows(empty_model.predict(documents(spark, [(1, "text")]))) == [
        (1, "und", 0.0)
    ]
    assert model.predict(documents(spark, [])).isEmpty()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        language.fit_language_model(corpus(spark, ALPHABETS.items()), 64)


def test_held_out_accuracy_on_sample_corpus(spark, medium_history):
    predictions_df = queries.language_predictions(spark, medium_history).filter(
        "held_out"
    )
    eval_df = predictions_df.join(
        read_table(spark, medium_history, "documents"), "doc_id"
    )
    assert eval_df.filter("lang_pred = lang").count() >= 0.98 * eval_df.count() > 0
