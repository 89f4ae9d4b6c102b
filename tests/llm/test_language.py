"""Test language identification with synthetic languages."""

import numpy as np
import pytest

from fleetwatt.llm.language import (
    bundle_trigrams,
    identify_languages,
    train_language_profiles,
)
from tests.llm.support import SYLLABLES, collect_by_doc_id, documents, prose

# The first two languages share an alphabet and differ only in character order.
LANGUAGES = {
    "ba": SYLLABLES,
    "ab": [syllable[::-1] for syllable in SYLLABLES],
    "el": ["κα", "λι", "μο", "σε"],
}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, prose(seed, 200, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(10)
    ]
    return spark.createDataFrame(
        [*rows, (None, "zzz"), ("digits", "123"), ("ba", None)],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def profiles(examples):
    return train_language_profiles(examples)


def test_classifies_held_out_texts_by_character_order(spark, profiles):
    labels = list(LANGUAGES) * 30
    docs = documents(
        spark,
        [
            prose(f"new {n}", 12, LANGUAGES[lang]).upper()
            for n, lang in enumerate(labels)
        ],
    )
    assert profiles.languages == ("ab", "ba", "el")
    assert collect_by_doc_id(identify_languages(docs, profiles), "lang_pred") == dict(
        enumerate(labels)
    )


def test_prediction_uses_full_text_and_is_independent_of_other_rows(spark, profiles):
    text = prose(1, 2000) + " " + prose(2, 60_000, LANGUAGES["el"])
    predictions = identify_languages(
        documents(spark, [prose(3), prose(4), text]).coalesce(1), profiles
    ).collect()
    assert predictions[2].lang_pred == "el"
    assert (
        predictions[0]
        == identify_languages(documents(spark, [prose(3)]), profiles).first()
    )


def test_text_without_letters_is_undetermined(spark, profiles):
    predictions = identify_languages(
        documents(spark, [None, "", "12 + 3 🔑", "\u0301"]), profiles
    )
    assert {(row.lang_pred, row.score) for row in predictions.collect()} == {
        ("und", 0.0)
    }


def test_trigram_vectors_are_nearly_orthogonal_even_for_anagrams():
    trigrams = np.array(
        [a << 42 | b << 21 | c for a in b"abc" for b in b"abc" for c in b"abc"]
    )
    vectors = np.sign(bundle_trigrams(trigrams, np.arange(27), 27, 2048))
    assert np.abs(vectors @ vectors.T / 2048 - np.eye(27)).max() < 0.12


def test_raises_when_max_languages_is_exceeded(examples):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_profiles(examples, max_languages=2)
