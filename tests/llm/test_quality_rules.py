"""Test text statistics against a brute-force reference, and learned rules against the rules behind the labels."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetwatt.llm.quality_rules import (
    apply_quality_rules,
    learn_decision_list,
    compute_text_statistics,
)
from tests.llm.support import collect_by_doc_id, documents, prose
from tests.support import assert_same_rows


def counted(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(spark):
    rng, tokens = random.Random(6), [
        "a ",
        "a ",
        "b ",
        "A ",
        "a",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\u00a0",
        "🔑",
        "#",
        "<",
    ]
    texts = [
        "".join(rng.choices(tokens, k=length)) for length in [*range(200), 100_000]
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual_df = compute_text_statistics(documents(spark, texts)).select(columns)
    assert_same_rows(
        actual_df, [(doc_id, *counted(text)) for doc_id, text in enumerate(texts)]
    )


def test_decision_list_recovers_conjunction_and_single_threshold_from_noisy_labels(
    spark,
):
    rng = random.Random(7)
    samples = [
        (n, rng.random(), rng.random(), rng.random(), rng.random() < 0.02)
        for n in range(4000)
    ]
    true_label = F.expr("x >= 0.7 AND y < 0.4 OR z >= 0.9")
    df = spark.createDataFrame(samples, ["doc_id", "x", "y", "z", "flipped"])
    df = df.withColumn("bad", true_label != F.col("flipped"))
    model = learn_decision_list(
        df.filter("doc_id < 3000"), ["x", "y", "z"], max_conditions=3
    )
    features = [
        sorted({condition.feature for condition in rule}) for rule in model.rules
    ]
    assert sorted(features[:2]) == [["x", "y"], ["z"]]
    assert (
        df.filter("doc_id >= 3000")
        .filter(model.first_match().isNotNull() != true_label)
        .count()
        < 20
    )


def test_learned_rules_reject_unlabelled_low_quality_docs_and_only_fixed_rules_apply_without_labels(
    spark,
):
    docs = documents(
        spark,
        [prose(n) if n % 3 else prose(n).upper() for n in range(90)] + ["too short"],
    )
    labels = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(60)] + [(61, None)],
        "doc_id long, quality int",
    )
    assert collect_by_doc_id(apply_quality_rules(docs, labels), "kept") == {
        n: n % 3 > 0 for n in range(91)
    }
    assert collect_by_doc_id(apply_quality_rules(docs, labels.limit(0)), "kept") == {
        n: n < 90 for n in range(91)
    }
