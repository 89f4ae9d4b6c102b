"""Test the operators for hot keys and large groups: results are correct and no task processes a whole group."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwatt.functions.membership import bloom_might_contain
from fleetwatt.operators.joins import (
    fits_broadcast,
    lookup_join,
    lookup_join_with_counts,
)
from fleetwatt.operators.ordering import (
    exact_median,
    in_order,
    with_row_number,
    with_rank,
)
from fleetwatt.operators.pools import connected_components
from fleetwatt.session import using_settings
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would merge these small partitions and hide partition boundary bugs."""
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (about 50% hot key, 20% null key) with tied and null values."""
    rng = random.Random(5)
    groups = ["hot"] * 5 + [None] * 2 + ["a", "b", "c"]
    rows = [
        (n, rng.choice(groups), rng.choice([None, 1.0, rng.randrange(80) / 4]))
        for n in range(600)
    ]
    return spark.createDataFrame(
        [*rows, (600, "single", 3.0)], "id int, grp string, x double"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("unused", 3), (None, 4)], "grp string, code int"
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["grp"], how),
        skewed.join(lookup_df, ["grp"], how),
    )


def test_salted_lookup_joins_int_and_bigint_keys(spark, no_broadcast):
    df = spark.range(100).selectExpr("int(7) AS key", "id")
    assert lookup_join(df, spark.range(10).toDF("key"), ["key"]).count() == 100


@pytest.mark.parametrize(
    "payload", ["id", "0"], ids=["distinct rows", "identical copies"]
)
def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, no_broadcast, payload
):
    df = spark.range(60_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", f"{payload} AS payload"
    )
    joined = lookup_join(df, spark.range(60_000).toDF("key"), ["key"])
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 0.25 * 60_000


def test_lookup_join_with_counts_matches_plain_join(skewed, no_broadcast):
    counts = skewed.groupBy("grp").count()
    assert_same_rows(
        lookup_join_with_counts(skewed, counts, ["grp"], "count"),
        skewed.join(counts, "grp"),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = spark.range(100_000).filter(
        bloom_might_contain(spark.range(10_000), ["id"])
    )
    assert filtered.filter("id < 10000").count() == 10_000
    assert filtered.filter("id >= 10000").count() < 1800


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["id"], "full")


@pytest.mark.parametrize("group", [[], ["grp"]])
def test_in_order_matches_window_functions(skewed, group):
    order_by = [F.desc("x"), "id"]
    window = Window.partitionBy(*group).orderBy(*order_by)
    result = in_order(
        skewed,
        group,
        order_by,
        running={"position": F.lit(1), "ids": F.col("id")},
        previous={"before": F.col("x")},
        following={"after": F.col("x")},
    )
    expected_exprs = (F.row_number(), F.sum("id"), F.lag("x"), F.lead("x"))
    assert_same_rows(
        result, skewed.select("*", *(expr.over(window) for expr in expected_exprs))
    )


@pytest.mark.parametrize("group", [[], ["grp"]])
def test_with_row_number_matches_window_row_number(skewed, group):
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("x"), "id"))
    )
    assert_same_rows(with_row_number(skewed, group, [F.desc("x"), "id"], "n"), expected)


def test_with_rank_matches_window_rank(skewed):
    bucket = F.coalesce(F.floor(F.col("x") / 3), F.lit(-1))
    expected = skewed.withColumn(
        "rank", F.rank().over(Window.partitionBy("grp").orderBy("x"))
    )
    assert_same_rows(with_rank(skewed, ["grp"], "x", bucket, "rank"), expected)


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(8)
    groups = {
        "hot": [rng.random() for _ in range(400)],
        None: [rng.random() for _ in range(101)],
        "tied": [1.0] * 30 + [2.0] * 30,
        "mostly tied": [1.0] * 30 + [2.0, 3.0],
        "single": [7.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("blank", None)]
    medians = exact_median(
        spark.createDataFrame(rows, "grp string, x double"), ["grp"], "x", "m"
    )
    assert_same_rows(
        medians, [(key, statistics.median(values)) for key, values in groups.items()]
    )


@pytest.mark.parametrize("edges_at_once", [1000, 40])
def test_connected_components_of_long_chain_star_and_disjoint_pairs(
    spark, monkeypatch, edges_at_once
):
    monkeypatch.setattr("fleetwatt.operators.pools.EDGES_AT_ONCE", edges_at_once)
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    pairs = [(2000, 2001), (2001, 2000), (2002, 2003), (2004, 2004)]
    members = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(spark.createDataFrame(chain + star + pairs, ["x", "y"]))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(301)),
        set(range(1000, 1200)),
        {2000, 2001},
        {2002, 2003},
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(spark.range(3).selectExpr("id", "id AS same")).isEmpty()
