"""Test water-filling targets against hand-computed values, and the properties of pivotal rounding."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetwatt.llm.mixing import mix_documents, plan_mix
from tests.support import assert_same_rows, collect_tuples


def corpus(spark, sizes: dict[str | None, list[int]]):
    texts = [(source, "word " * size) for source in sizes for size in sizes[source]]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(texts)],
        "doc_id long, source string, text string",
    )


def test_assigns_weights_in_code_point_order_and_redistributes_excess_over_cap(spark):
    # The weights are 1, 2, 3 and 1. "a" reaches its cap only after the excess from "é" is redistributed.
    docs = corpus(spark, {"B": [200], "a": [80], "é": [10], None: [410]})
    targets = dict(collect_tuples(plan_mix(docs, [1, 2, 3]), "source", "target"))
    assert targets == pytest.approx({"B": 215, "a": 240, "é": 30, None: 215})


def test_mix_is_deterministic_and_within_half_a_document_of_each_target(
    spark, as_if_large
):
    rng = random.Random(1)
    counts = {"a": 500, "b": 200, "c": 3}
    docs = corpus(
        spark,
        {name: [rng.randrange(60) for _ in range(n)] for name, n in counts.items()},
    )
    plan = plan_mix(docs, [1, 2, 3], fan_in=8).collect()
    for source in "abc":
        rows = [row for row in plan if row.source == source]
        sampling_rate = rows[0].target / rows[0].source_size
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 30
        assert {row.copies for row in rows if row.size} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
    mixed = mix_documents(docs.repartition(3), [1, 2, 3], fan_in=8)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {
        row.doc_id: row.copies for row in plan if row.copies
    }


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = corpus(spark, {"a": [1, 5, 40] * 2000, "b": [46] * 2000})
    sampling_rates = (
        plan_mix(docs, [3, 17])
        .filter("source = 'a'")
        .groupBy("size")
        .agg(F.avg("copies"))
    )
    assert dict(collect_tuples(sampling_rates)) == pytest.approx(
        {1: 0.3, 5: 0.3, 40: 0.3}, abs=0.03
    )


def test_small_documents_offset_rounding_error_of_large_document_without_bias(spark):
    # Each source has a sampling rate of 0.5 or 1.5, and its largest document is a third of its total size.
    docs = corpus(
        spark, {f"{source_id:03}": [200] + [10] * 40 for source_id in range(300)}
    )
    plan = plan_mix(docs, [1, 3], fan_in=8).collect()
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source] += row.taken
    assert max(abs(sampled_sizes[row.source] - row.target) for row in plan) <= 5
    rounding_errors = [
        row.copies - row.target / row.source_size for row in plan if row.size == 200
    ]
    assert set(rounding_errors) == {-0.5, 0.5}
    assert sum(rounding_errors) / len(rounding_errors) == pytest.approx(0, abs=0.09)


def test_accepts_weights_dataframe_and_skips_sources_without_weight(spark):
    weights = spark.createDataFrame(
        [("a", 1.0), (None, 2.0), ("c", None)], "source string, weight double"
    )
    plan = plan_mix(corpus(spark, {"a": [10], None: [10], "b": [5], "c": [5]}), weights)
    assert_same_rows(
        plan.select("source", "taken"), [("a", 10), (None, 20), ("b", 0), ("c", 0)]
    )
