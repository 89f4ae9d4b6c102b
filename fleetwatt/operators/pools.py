"""Group assets into service pools connected by shared technicians."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.operators.joins import lookup_join, with_asset_columns
from fleetwatt.sources.scratch import materialize, release

# Approximate number of edges a task contracts per batch. Larger batches use more memory; smaller ones need more passes.
EDGES_AT_ONCE = 250_000


def service_pools(assets: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each registered asset with its pool id (the pool's smallest asset id) and asset and technician counts.

    Two assets share a pool if they are transitively connected through technicians. Each asset is first
    contracted into one of its technicians, so connected components runs on a much smaller technician graph.
    """
    links = materialize(
        with_asset_columns(
            logs.select("asset_id", "technician").dropna().distinct(), assets
        )
    )
    anchors = materialize(
        links.groupBy("asset_id").agg(F.min("technician").alias("anchor"))
    )
    anchored_links = lookup_join(links, anchors, ["asset_id"])
    teams = connected_components(
        anchored_links.select("technician", "anchor").distinct()
    ).toDF("technician", "team")

    members = lookup_join(anchored_links, teams, ["technician"], "left").withColumn(
        "team", F.coalesce("team", "technician")
    )
    is_anchor = F.col("technician") == F.col("anchor")
    pools = members.groupBy("team").agg(
        F.min("asset_id").alias("pool_id"),
        F.count_if(is_anchor).alias("pool_assets"),
        F.count_distinct("technician").alias("pool_technicians"),
    )
    asset_pools = lookup_join(
        members.where(is_anchor).select("asset_id", "team"),
        materialize(pools),
        ["team"],
    )
    return assets.join(asset_pools, "asset_id", "left").select(
        "asset_id",
        F.coalesce("pool_id", "asset_id").alias("pool_id"),
        F.coalesce("pool_assets", F.lit(1)).alias("pool_assets"),
        F.coalesce("pool_technicians", F.lit(0)).alias("pool_technicians"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a representative of its ``component``.

    ``edges`` must have two non-null columns. Uses randomised contraction (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020): each node is merged into the node with the lowest hash
    that it is known to be connected to. The graph shrinks by a constant factor per pass regardless of its
    topology, and faster once a batch of edges covers more than a node's direct neighbours.
    """
    edges = materialize(edges.toDF("a", "b").where(F.col("a") != F.col("b")))
    mappings = []
    while (n_batches := math.ceil(edges.count() / EDGES_AT_ONCE)) > 1:
        mapping = materialize(
            _find_representatives(edges.coalesce(n_batches), seed=len(mappings))
        )
        contracted = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
        release(edges)
        edges = contracted
        mappings.append(mapping)

    # The remaining edges fit in a single batch, so this pass contracts all of them.
    labels = materialize(_find_representatives(edges.coalesce(1), seed=len(mappings)))
    release(edges)

    # Compose the mappings in reverse so each lookup table is smaller than the DataFrame it relabels.
    while mappings:
        mapping, later_labels = mappings.pop(), labels
        labels = materialize(_relabel_nodes(mapping, "component", later_labels))
        release(mapping, later_labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash that it is connected to within any single batch of edges."""

    def rebatch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= EDGES_AT_ONCE:
                yield pd.concat(buffer)
                buffer = []
        if buffer:
            yield pd.concat(buffer)

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in rebatch(batches):
            endpoints = pd.DataFrame(
                {
                    "node": np.r_[batch.a, batch.b],
                    "hash": np.r_[batch.a_hash, batch.b_hash],
                }
            )
            nodes = endpoints.drop_duplicates("node").sort_values(
                ["hash", "node"], ignore_index=True
            )
            a, b = np.split(pd.Index(nodes.node).get_indexer(endpoints.node), 2)
            parent = np.arange(len(nodes))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                parent = parent[parent]
            yield nodes.assign(
                hash=nodes.hash.to_numpy()[parent], leader=nodes.node.to_numpy()[parent]
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns(
            {f"{endpoint}_hash": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
        )
        .mapInPandas(
            find_local_components, f"node {node_type}, hash bigint, leader {node_type}"
        )
        .groupBy("node")
        .agg(F.min(F.struct("hash", "leader"))["leader"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = lookup_join(df, labels.toDF(column, "label"), [column], "left")
    return labelled.withColumn(column, F.coalesce("label", column)).select(*df.columns)
