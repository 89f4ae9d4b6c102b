"""Test near-duplicate clustering against brute-force pairwise alignment."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from fleetwatt.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from fleetwatt.llm.order_minhash import OrderMinHash, can_match
from tests.llm.support import collect_by_doc_id, documents, words


def longest_common_subsequence(first: list, second: list) -> int:
    row = [0] * (len(second) + 1)
    for element in first:
        prev_row, row = row, [0]
        for column, other in enumerate(second):
            row.append(
                prev_row[column] + 1
                if element == other
                else max(row[column], prev_row[column + 1])
            )
    return row[-1]


def brute_force_classes(texts: list[list[str]]) -> dict[int, int]:
    kmers = [list(zip(*(text[shift:] for shift in range(5)))) for text in texts]
    class_ids = list(range(len(texts)))
    for (a, first), (b, second) in itertools.combinations(enumerate(kmers), 2):
        lcs_length = (
            longest_common_subsequence(first, second) if set(first) & set(second) else 0
        )
        if lcs_length / (len(first) + len(second) - lcs_length) >= 0.8:
            merged = {class_ids[a], class_ids[b]}
            class_ids = [
                min(merged) if class_id in merged else class_id
                for class_id in class_ids
            ]
    return dict(enumerate(class_ids))


def test_banded_alignment_is_exact():
    rng = random.Random(8)
    for _ in range(200):
        first = rng.choices(range(rng.choice([2, 10, 200])), k=rng.randrange(120))
        split_index = rng.randrange(len(first) + 1)
        shifted = first[split_index:] + first[: rng.choice([0, split_index])]
        second = [
            rng.randrange(3) if rng.random() < 0.1 else token for token in shifted
        ]
        lcs_length = longest_common_subsequence(first, second)
        assert can_match(np.array(first, int), np.array(second, int), lcs_length)
        assert not can_match(
            np.array(first, int), np.array(second, int), lcs_length + 1
        )


def test_sketch_collision_rate_reflects_content_order_and_repetition():
    def get_collision_rate(first: list[str], second: list[str]) -> float:
        minhash = OrderMinHash(kmer_words=1, n_sketches=3000, sketch_kmers=2)
        sketches = minhash.sketches(
            minhash.kmers(pa.array([" ".join(first), " ".join(second)]))
        )
        return (sketches[0] == sketches[1]).mean()

    text = [f"w{i}" for i in range(200)]
    assert get_collision_rate(text, text[:160]) == pytest.approx(0.8**2, abs=0.04)
    assert get_collision_rate(text, text[100:] + text[:100]) == pytest.approx(
        0.5, abs=0.04
    )
    assert get_collision_rate(text, text[::-1]) == 0
    assert get_collision_rate(["ha"] * 200, ["ha"] * 100) == pytest.approx(
        0.25, abs=0.04
    )


def test_clusters_match_brute_force_with_edit_chains_and_shared_passages(
    spark, as_if_large
):
    rng = random.Random(9)
    texts = [words(seed, 100) for seed in range(4)]
    for i in range(110):
        text = list(rng.choice(texts))
        for position in rng.sample(range(len(text) - 4), rng.choice([0, 1, 2, 3, 4])):
            text[position : position + 1] = [f"edit{i}"] * rng.randrange(3)
        texts.append(text)
    texts += [words("passage", 60) + words(seed, 10) for seed in range(10, 40)]
    texts.append(texts[0][30:] + texts[0][:30])
    rng.shuffle(texts)
    expected = brute_force_classes(texts)
    assert 40 < len(set(expected.values())) < 100
    assert (
        collect_by_doc_id(
            cluster_near_duplicates(documents(spark, map(" ".join, texts))), "class_id"
        )
        == expected
    )


def test_links_near_duplicates_when_first_document_in_their_only_bucket_is_dissimilar(
    spark,
):
    minhash = OrderMinHash(n_sketches=1, sketch_kmers=1)
    for seed in itertools.count():
        prefix, suffix = words(seed, 30), words("rest", 60)
        texts = [
            " ".join(prefix + tail)
            for tail in (words("stranger", 60), suffix, suffix[:-1])
        ]
        if len(np.unique(minhash.sketches(minhash.kmers(pa.array(texts))))) == 1:
            break
    assert collect_by_doc_id(
        cluster_near_duplicates(documents(spark, texts), minhash), "class_id"
    ) == {0: 0, 1: 1, 2: 1}


def test_deduplicates_large_cluster_and_repeated_rows(spark):
    base = " ".join(words("base", 80))
    rows = [(n, f"{base} {n % 700}") for n in range(5, 1500)] + [
        (0, "Hi  there"),
        (1, "hi there"),
        (0, "Hi  there"),
    ]
    docs = spark.createDataFrame(
        [*rows, (2, ""), (3, ""), (4, None)], "doc_id long, text string"
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [
        0,
        2,
        3,
        4,
        5,
    ]
