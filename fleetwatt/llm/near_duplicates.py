"""Cluster near-duplicate documents using Order MinHash buckets and banded alignment.

This produces the same clusters as aligning every pair of texts that share a sketch, at a fraction of the cost:

1. Exact duplicates are collapsed into one node before any pairs are generated.
2. Each bucket member is aligned only with the most central member. This resolves a near-duplicate group of any size.
3. In buckets that still span several clusters, each text's k-mers that also occur in another cluster are counted and
   XORed into a parity signature (Sandes, Teodoro and Melo, "Bitmap filter", 2017). Both give an upper bound on an
   alignment's matches, which prunes texts that only share a passage and nearly all pairs just below the threshold.
4. Each remaining text is aligned with its best candidate in each cluster that passes the bounds, falling back to the
   other candidates only if that alignment fails.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.llm.corpus import KEY_SCHEMA, document_key, pack_rows_with_key
from fleetwatt.llm.order_minhash import OrderMinHash
from fleetwatt.llm.tasks import map_blocks
from fleetwatt.llm.text import offsets_to_segment_ids
from fleetwatt.operators.joins import (
    lookup_join,
    lookup_join_all,
    lookup_join_with_counts,
)
from fleetwatt.operators.pools import connected_components
from fleetwatt.sources.scratch import materialize, release

# Large buckets are split into chunks of about this many members.
MEMBERS_PER_CHUNK = 256

# Column names of the 1,024-bit parity signature.
_PARITIES = [f"parity{word}" for word in range(16)]


def cluster_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``), cluster row count (``class_size``) and ``kept`` flag.

    A cluster is a connected component of near-duplicate pairs. Its first document provides the cluster id and is the
    one kept. Texts that differ only in case and whitespace are duplicates. Null texts and texts without words match
    nothing. Long texts are not truncated. Duplicate rows get the same result, and null ids sort first.
    Other columns are ignored, and empty input returns no rows.
    """
    sketches, assignments = _assign_components(docs, minhash or OrderMinHash())
    assignments = materialize(assignments)
    clusters = assignments.groupBy("component").agg(
        F.min("key").alias("first"), F.sum("n_rows").alias("class_size")
    )
    duplicates = lookup_join(
        assignments.select("digest", "component"),
        clusters.filter("class_size > 1"),
        ["component"],
    )
    canonical_key = F.coalesce("first", "key")
    return lookup_join(
        sketches.select("key", "digest"), duplicates, ["digest"], "left"
    ).select(
        "key.doc_id",
        canonical_key["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("key") == canonical_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash | None = None
) -> DataFrame:
    """Deduplicate ``docs`` to one row per cluster from ``cluster_near_duplicates``, even if that row is repeated."""
    sketches, assignments = _assign_components(docs, minhash or OrderMinHash())
    key_counts = sketches.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.max("n_kmers").alias("n_kmers")
    )
    canonical_keys = key_counts.join(
        assignments.groupBy("component").agg(F.min("key").alias("key")), "key", "left"
    )
    canonical_keys = materialize(
        canonical_keys.filter("component IS NOT NULL OR n_kmers = 0").select(
            "key", "n_rows"
        )
    )
    deduplicated = pack_rows_with_key(docs).join(
        canonical_keys.filter("n_rows = 1"), "key", "left_semi"
    )
    if not (duplicate_keys := canonical_keys.filter("n_rows > 1")).isEmpty():
        deduplicated = deduplicated.union(
            pack_rows_with_key(docs)
            .dropDuplicates(["key"])
            .join(duplicate_keys, "key")
            .select(deduplicated.columns)
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, minhash: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return per-row sketches, and the first ``key``, ``n_rows`` and ``component`` of each distinct text with words."""
    texts = docs.select(document_key(), "text")
    sketches = materialize(_compute_sketches(texts, minhash))
    nodes = materialize(
        sketches.filter("n_kmers > 0")
        .groupBy("digest", "n_kmers", "buckets")
        .agg(F.min("key").alias("key"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize(_find_bucket_members(nodes))
    candidate_nodes = nodes.join(members, "node", "left_semi").select("key", "node")
    node_texts = materialize(
        texts.join(candidate_nodes, "key")
        .dropDuplicates(["key"])
        .select("node", "text")
    )

    non_leaders = members.filter(F.col("node") != F.col("leader"))
    initial_components = connected_components(
        _verify_candidate_pairs(
            non_leaders.selectExpr("node", "leader AS partner"), node_texts, minhash
        )
    )
    edges = _find_cross_component_edges(
        _with_component(non_leaders.drop("leader"), initial_components),
        node_texts,
        minhash,
    )
    components = (
        connected_components(initial_components.union(edges))
        if not edges.isEmpty()
        else initial_components
    )
    release(members, node_texts)
    return sketches, _with_component(
        nodes.select("node", "digest", "key", "n_rows"), components
    )


def _compute_sketches(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        kmers = minhash.kmers(batch["text"])
        digests = [
            xxhash.xxh3_128_digest(sequence.tobytes()) for sequence in kmers.by_text()
        ]
        return {
            "digest": digests,
            "n_kmers": np.diff(kmers.offsets),
            "buckets": list(minhash.sketches(kmers)),
        }

    return map_blocks(
        texts,
        sketch_batch,
        f"{KEY_SCHEMA}, digest binary, n_kmers long, buckets array<long>",
    )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another node, along with each bucket's ``leader``.

    A group's most central text falls in its largest buckets, so the leader is the node with the highest total bucket size.
    """
    node_buckets = nodes.select("node", "n_kmers", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        lookup_join_with_counts(
            node_buckets, shared_buckets, ["bucket"], "count"
        ).withColumn("company", total_bucket_size)
    )
    leaders = materialize(
        members.groupBy("bucket", "count").agg(
            F.max_by("node", "company").alias("leader")
        )
    )
    return lookup_join_with_counts(
        members.drop("count", "company"), leaders, ["bucket"], "count"
    ).drop("count")


def _find_cross_component_edges(
    members: DataFrame, node_texts: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Find enough edges to connect all components that are linked by a near-duplicate pair within a bucket."""
    members = _prune_candidates(materialize(members), node_texts, minhash)
    # Every cross-component pair has a member outside the bucket's largest component.
    minority_members = members.filter(F.col("component") != F.col("largest"))

    def generate_candidates(probes: DataFrame) -> DataFrame:
        left = probes.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        ).alias("a")
        right = members.withColumn(
            "piece", F.pmod(F.xxhash64("node"), F.col("pieces"))
        ).alias("b")
        # Each differing signature bit implies a k-mer that occurs in only one of the two texts.
        hamming_distance_sql = " + ".join(
            f"bit_count(a.{column} ^ b.{column})" for column in _PARITIES
        )
        max_matches = F.expr(
            f"least(a.shared, b.shared, (a.shared + b.shared - ({hamming_distance_sql})) DIV 2)"
        )
        margin = _match_margin(
            max_matches, F.col("a.n_kmers") + F.col("b.n_kmers"), minhash
        )
        pairs = (
            left.join(right, ["bucket", "piece"])
            .filter("a.component != b.component")
            .filter(margin >= 0)
        )
        return pairs.select(
            "a.node",
            "b.component",
            F.col("b.node").alias("partner"),
            margin.alias("slack"),
        )

    best_pairs = (
        generate_candidates(minority_members)
        .groupBy("node", "component")
        .agg(F.max_by("partner", "slack").alias("partner"))
    )
    checked_pairs = _with_similarity_flag(best_pairs, node_texts, minhash)
    edges = checked_pairs.filter("similar").select("node", "partner")
    rejected = checked_pairs.filter("NOT similar")
    if rejected.isEmpty():
        return edges
    fallback_pairs = generate_candidates(
        minority_members.join(rejected, "node", "left_semi")
    ).join(rejected, ["node", "component"], "left_semi")
    return edges.union(
        _verify_candidate_pairs(
            fallback_pairs.select("node", "partner"), node_texts, minhash
        )
    )


def _match_margin(
    matches: Column, total_kmers: Column, minhash: OrderMinHash
) -> Column:
    """Return a margin that is negative if ``matches`` is below the threshold for a pair with ``total_kmers`` k-mers."""
    return (
        matches * minhash.matches_per_kmer.denominator
        - total_kmers * minhash.matches_per_kmer.numerator
    )


def _prune_candidates(
    members: DataFrame, node_texts: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Keep members that could match across components, adding their bucket's ``largest`` component and ``pieces``."""
    n_shared = F.col("shared")
    n_kmers = F.col("n_kmers")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    members = materialize(
        lookup_join(members, materialize(mixed_buckets), ["bucket"], "left_semi")
    )
    components = members.select("node", "component").dropDuplicates(["node"])
    signatures = _filter_by_shared_kmers(node_texts.join(components, "node"), minhash)
    members = materialize(members.join(signatures, "node"))

    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.min(n_kmers).alias("shortest")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", "n").alias("largest"),
        F.min("shortest").alias("shortest"),
        F.ceil(F.sum("n") / MEMBERS_PER_CHUNK).alias("pieces"),
    )
    members = lookup_join(members, materialize(bucket_stats), ["bucket"])
    return materialize(
        members.filter(
            _match_margin(n_shared, n_kmers + F.col("shortest"), minhash) >= 0
        )
    )


def _filter_by_shared_kmers(node_texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return nodes with enough k-mers ``shared`` with other components to match, and those k-mers' parity signature."""

    def explode_kmers(batch: pa.RecordBatch) -> dict:
        kmers = minhash.kmers(batch["text"])
        parent_rows = batch.select(["node", "component"]).take(
            offsets_to_segment_ids(kmers.offsets)
        )
        return {
            "node": parent_rows["node"],
            "component": parent_rows["component"],
            "kmer": kmers.labelled.view(np.int64),
        }

    kmers = materialize(
        map_blocks(node_texts, explode_kmers, "node long, component long, kmer long")
    )
    shared_kmers = (
        kmers.groupBy("kmer")
        .agg((F.min("component") != F.max("component")).alias("spread"))
        .filter("spread")
    )
    flagged_kmers = lookup_join(
        kmers.select("node", "kmer"), shared_kmers, ["kmer"], "left"
    )
    parity_index_sql = f"pmod(shiftright(kmer, 6), {len(_PARITIES)})"
    parity_aggs = [
        F.expr(
            f"bit_xor(if(spread AND {parity_index_sql} = {index}, shiftleft(1L, int(kmer & 63)), 0L)) AS {name}"
        )
        for index, name in enumerate(_PARITIES)
    ]
    count_aggs = [F.count("*").alias("n_kmers"), F.count("spread").alias("shared")]
    has_enough_shared = (
        _match_margin(F.col("shared"), F.col("n_kmers") + F.col("shared"), minhash) >= 0
    )
    signatures = materialize(
        flagged_kmers.groupBy("node")
        .agg(*count_aggs, *parity_aggs)
        .filter(has_enough_shared)
        .drop("n_kmers")
    )
    release(kmers)
    return signatures


def _verify_candidate_pairs(
    pairs: DataFrame, node_texts: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the distinct (``node``, ``partner``) pairs whose texts are near duplicates."""
    return (
        _with_similarity_flag(pairs.distinct(), node_texts, minhash)
        .filter("similar")
        .select("node", "partner")
    )


def _with_similarity_flag(
    pairs: DataFrame, node_texts: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Add a ``similar`` flag to each row of ids, true if the ``node`` and ``partner`` texts are near duplicates."""

    def align_batch(batch: pa.RecordBatch) -> dict:
        texts = pa.concat_arrays(
            [batch["node_text"], batch["partner_text"]]
        ).dictionary_encode()
        sequences = minhash.kmers(texts.dictionary).by_text()
        pair_indices = texts.indices.to_numpy().reshape(2, -1)
        return {
            "similar": [
                minhash.align(sequences[a], sequences[b]) for a, b in pair_indices.T
            ]
        }

    pairs = materialize(pairs)
    joined = lookup_join_all(
        pairs,
        [
            (node_texts.toDF(side, f"{side}_text"), [side])
            for side in ("node", "partner")
        ],
        "inner",
    )
    id_schema = ", ".join(f"{name} long" for name in pairs.columns)
    checked_pairs = materialize(
        map_blocks(joined, align_batch, f"{id_schema}, similar boolean")
    )
    release(pairs)
    return checked_pairs


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
