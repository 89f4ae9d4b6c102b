"""Test the label model on simulated labelling functions, and the classifier on synthetic low-quality and toxic text."""

import numpy as np
import pytest

from fleetwatt.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from fleetwatt.llm.quality_classifier import (
    classify_quality,
    drop_low_quality,
    train_quality_model,
)
from tests.llm.support import collect_by_doc_id, documents, prose, words

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:10] for _ in range(10)),
    lambda text: f"You stupid idiot. {text}",
]


def make_english_text(seed: int) -> str:
    return " ".join(
        f"{word} the" if index % 4 == 0 else word
        for index, word in enumerate(prose(seed).split())
    )


def test_expectation_maximisation_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(10)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.55])
    y_true = np.where(rng.random(20_000) < 0.3, BAD, GOOD)
    votes = (
        y_true[:, None]
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, np.full(len(counts), ABSTAIN), counts)
    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert [*model.accuracy_on_bad, *model.accuracy_on_good] == pytest.approx(
        [*accuracies, *accuracies], abs=0.04
    )
    model_accuracy = (
        (model.posterior(votes, np.full(20_000, ABSTAIN)) > 0.5) == (y_true == BAD)
    ).mean()
    assert model_accuracy > ((votes.sum(axis=1) > 0) == (y_true == BAD)).mean() + 0.05


def test_model_trained_without_labels_drops_only_low_quality_and_toxic_held_out_texts(
    spark,
):
    docs = documents(
        spark,
        [
            (
                TEXT_CORRUPTIONS[n % 16](make_english_text(n))
                if n % 16 < 4
                else make_english_text(n)
            )
            for n in range(480)
        ],
    )
    model = train_quality_model(docs.filter("doc_id < 320"), max_texts=250)
    held_out = docs.filter("doc_id >= 320")
    assert collect_by_doc_id(classify_quality(held_out, model), "kept") == {
        n: n % 16 >= 4 for n in range(320, 480)
    }
    assert set(collect_by_doc_id(drop_low_quality(held_out, model), "text")) == {
        n for n in range(320, 480) if n % 16 >= 4
    }


def test_model_trained_with_labels_detects_toxic_term_missed_by_labelling_functions(
    spark,
):
    docs = documents(
        spark,
        [
            f"{prose(n)} zorgl{words(n, 1)[0]}" if n % 8 == 0 else prose(n)
            for n in range(400)
        ],
    )
    labels = [(n, None, int(n % 8 == 0)) for n in range(200)]
    model = train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )
    assert collect_by_doc_id(classify_quality(docs, model), "toxic") == {
        n: n % 8 == 0 for n in range(400)
    }
