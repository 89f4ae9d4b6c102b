"""Test the attention model with gradient checks, brute force and synthetic texts of known structure."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetwatt.llm.attention import AttentionModel, ModelConfig, Windows
from fleetwatt.llm.lm_scoring import score_documents
from fleetwatt.llm.queries import language_model_scores
from fleetwatt.llm.subwords import Subwords
from fleetwatt.llm.text import lengths_to_offsets
from tests.llm.support import documents, prose
from tests.support import assert_same_rows

N_IDS = 14
END = N_IDS - 1


def random_model(stride: int) -> AttentionModel:
    model = AttentionModel(
        np.arange(N_IDS) ** 2,
        ModelConfig(width=4, window=6, stride=stride, fan_out=3, embedded=10),
    )
    model.vector = model.vector + np.random.default_rng(1).normal(
        0, 0.5, len(model.vector)
    )
    return model


def stream(*texts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the texts into token IDs and offsets, appending a final text that contains only ``END``."""
    return np.array(
        [*(token for text in texts for token in text), END]
    ), lengths_to_offsets([*map(len, texts), 1])


@pytest.mark.parametrize("stride", [1, 4, 6])
def test_windows_predict_every_token_exactly_once(stride):
    offsets = lengths_to_offsets(range(1, 30))
    windows = Windows.covering(offsets, 6, stride)
    predicted = [
        start + step
        for _, start, skipped, length in zip(*windows)
        for step in range(skipped, min(length, 6))
    ]
    assert predicted == list(range(offsets[-1]))


@pytest.mark.parametrize("length", [1, 5, 6, 9, 10])
def test_continuation_probabilities_sum_to_prefix_probability(length):
    model = random_model(stride=4)
    prefix = [n % END for n in range(length)]
    probabilities = [
        10 ** model.log10_probabilities(*stream([*prefix, token]))[0]
        for token in range(N_IDS)
    ]
    assert sum(probabilities) == pytest.approx(
        10 ** model.log10_probabilities(*stream(prefix))[0], rel=1e-9, abs=0
    )


def test_score_is_independent_of_other_texts_in_batch():
    model = random_model(stride=4)
    rng = random.Random(2)
    texts = [[*rng.choices(range(END), k=length), END] for length in (0, 3, 40, 5, 17)]
    unbatched = [model.log10_probabilities(*stream(text))[0] for text in texts]
    assert model.log10_probabilities(*stream(*texts), batch_windows=3)[
        :-1
    ] == pytest.approx(unbatched)


def test_gradient_matches_finite_differences():
    model = random_model(stride=6)
    ids, offsets = stream([*random.Random(3).choices(range(END), k=20), END], [2, END])
    gradient = model.gradient(ids, Windows.covering(offsets, 6, 6))
    for index in range(len(model.vector)):
        losses = []
        for epsilon in (1e-6, -1e-6):
            model.vector[index] += epsilon
            losses.append(
                -model.log10_probabilities(ids, offsets).sum() * math.log(10) / len(ids)
            )
            model.vector[index] -= epsilon
        assert gradient[index] == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, abs=1e-6
        )


def test_tokenization_is_independent_of_other_words_in_batch():
    tokenizer = Subwords.load()
    edge_cases = [
        "it's",
        "\u00a0",
        "a\u00a0",
        "<|endoftext|>",
        "日本語",
        "🔑",
        "x" * 5000,
        "'s",
    ]
    unbatched = [
        tokenizer.spell(pa.array([word])).to_pylist()[0] for word in edge_cases
    ]
    assert tokenizer.spell(pa.array(edge_cases)).to_pylist() == unbatched


def test_training_learns_dependencies_beyond_previous_token(spark):
    def make_copy_task(seed: int, repeat_colour: bool) -> str:
        rng = random.Random(seed)
        colours = ["red", "green", "blue", "black", "white", "brown"]
        sampled = rng.choices(colours, k=300)
        return " ".join(
            f"say {colour} then {colour if repeat_colour else rng.choice(colours)}"
            for colour in sampled
        )

    docs = documents(
        spark,
        [
            make_copy_task(0, True),
            make_copy_task(0, False),
            *(make_copy_task(seed, True) for seed in range(1, 200)),
        ],
    )
    scored = score_documents(docs.repartition(2), F.col("doc_id") < 2, Subwords.load())
    clean, corrupted = scored.filter("held_out").orderBy("doc_id").collect()
    assert clean.base_score == pytest.approx(corrupted.base_score, rel=0.01)
    # A bigram model would incur a loss of log10(6) on each of the 600 colours.
    assert clean.score > -450 * math.log10(6) > corrupted.score


def test_model_beats_unigram_baseline_on_large_sample_holdout(spark):
    held_out = language_model_scores(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score


def test_rare_word_join_matches_in_task_common_word_lookup(spark, as_if_large):
    docs = documents(spark, [*map(prose, range(12)), "A a\tÄ\x0bä \u00a0 ", None])
    scored = [
        score_documents(docs, F.col("doc_id") < 3, Subwords.load(), common_words=n)
        for n in (5, 10_000)
    ]
    assert_same_rows(*(df.drop("score") for df in scored))
