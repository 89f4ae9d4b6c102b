"""URL classification against allow/block rules and a blocklist, using a sorted digest array for lookups."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.llm.digest_array import NOT_FOUND, DigestArray
from fleetwatt.llm.tasks import map_blocks
from fleetwatt.operators.joins import lookup_join
from fleetwatt.sources.scratch import materialize

# Entry types in ascending order of precedence. For duplicate keys, the highest value is kept.
LISTED, ALLOWED, BLOCKED = range(3)

# Above this size, join the entries to the pages instead of copying the array to every executor's disk.
MAX_ARRAY_BYTES = 8 << 30

_PAGE_COLUMNS = ["page_id", "host", "path"]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    max_array_bytes: int = MAX_ARRAY_BYTES,
) -> DataFrame:
    """Return the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest matching rule applies, and ties resolve to block. A URL with no
    matching rule is allowed unless its host is a ``blocklist`` ``host`` or a subdomain of one. ``listed`` holds the
    blocklisted host even when a rule determines the verdict.

    Host matching is ASCII case-insensitive. A null URL, or one without ``://``, gets an empty host and path and is allowed.
    Entries without a host or a valid verdict are ignored, and a rule with a null path matches every path.
    Duplicate rows and rows with null ids are each classified, and URL length is unlimited.
    Other columns are ignored, and empty input returns no rows.
    """
    entries = materialize(_build_rule_entries(rules, blocklist))
    n_bytes, max_labels, path_lengths = entries.agg(
        F.sum(F.octet_length("key") + 24),
        F.max("n_labels"),
        F.collect_set("path_length"),
    ).first()
    keys = _candidate_keys(
        F.col("host"), F.col("path"), max_labels or 1, sorted({0, *path_lengths})
    )
    keyed_pages = parse_urls(pages).withColumn("keys", keys)
    probed = (
        _probe_array(keyed_pages, entries)
        if (n_bytes or 0) <= max_array_bytes
        else _probe_by_join(keyed_pages, entries)
    )

    def longest_match(is_rule: bool) -> Column:
        matches = F.filter("hits", lambda hit: (hit["value"] != LISTED) == is_rule)
        return F.array_max(
            F.transform(
                matches, lambda hit: F.struct(F.length(hit["key"]), hit.alias("hit"))
            )
        )["hit"]

    rule = longest_match(is_rule=True)
    listed = longest_match(is_rule=False)
    blocked = F.coalesce(rule["value"] == BLOCKED, listed.isNotNull())
    verdict = F.when(blocked, "block").otherwise("allow")
    return probed.select(
        *_PAGE_COLUMNS,
        rule["key"].alias("rule"),
        verdict.alias("verdict"),
        listed["key"].alias("listed")
    )


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return each ``page_id`` with its ``host`` (after the first ``://``) and ``path`` (without query or fragment)."""
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return pages.select(
        F.col("page_id").cast("long"),
        _lowercase_host(host).alias("host"),
        path.alias("path"),
    )


def _build_rule_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    value = F.when(F.col("verdict") == "allow", ALLOWED).when(
        F.col("verdict") == "block", BLOCKED
    )
    entries = rules.select(
        "host", F.coalesce("path", F.lit("")).alias("path"), value.alias("value")
    )
    if blocklist is not None:
        entries = entries.union(blocklist.select("host", F.lit(""), F.lit(LISTED)))
    # Only hosts and paths of this form can match a URL, and their concatenated key is unambiguous.
    valid_entries = entries.dropna().filter(
        F.col("host").rlike("^[^/]+$") & F.col("path").rlike(r"^(/|\z)")
    )
    return (
        valid_entries.groupBy(_lowercase_host(F.col("host")).alias("host"), "path")
        .agg(F.max("value").alias("value"))
        .select(
            F.concat("host", "path").alias("key"),
            F.xxhash64(F.concat("host", "path")).alias("digest"),
            F.col("value").cast("long"),
            _count_host_labels(F.col("host")).alias("n_labels"),
            F.length("path").alias("path_length"),
        )
    )


def _candidate_keys(
    host: Column, path: Column, max_labels: int, path_lengths: list[int]
) -> Column:
    """Build lookup keys by combining the host and its parent domains with each path prefix of a given length."""

    def keys_at_depth(n_labels: Column) -> Column:
        host_suffix = F.call_function("substring_index", host, F.lit("."), -n_labels)
        return F.transform(
            F.lit(path_lengths),
            lambda length: F.concat(host_suffix, F.left(path, length)),
        )

    depths = F.sequence(F.lit(1), F.least(_count_host_labels(host), F.lit(max_labels)))
    return F.array_distinct(F.flatten(F.transform(depths, keys_at_depth)))


def _probe_array(keyed_pages: DataFrame, entries: DataFrame) -> DataFrame:
    array = DigestArray.build(entries.select("key", "digest", "value"))

    def probe(batch: pa.RecordBatch) -> dict:
        keys = batch["keys"].flatten()
        offsets = batch["keys"].offsets.to_numpy()
        values = array.probe(keys, batch["digests"].flatten().to_numpy())
        hit_indices = np.flatnonzero(values != NOT_FOUND)
        hits = pa.StructArray.from_arrays(
            [values[hit_indices], keys.take(hit_indices)], ["value", "key"]
        )
        return {
            "hits": pa.ListArray.from_arrays(
                np.searchsorted(hit_indices, offsets - offsets[0]), hits
            )
        }

    with_digests = keyed_pages.withColumn(
        "digests", F.transform("keys", lambda key: F.xxhash64(key))
    )
    schema = "page_id long, host string, path string, hits array<struct<value: long, key: string>>"
    return map_blocks(with_digests, probe, schema)


def _probe_by_join(keyed_pages: DataFrame, entries: DataFrame) -> DataFrame:
    with_row_ids = materialize(
        keyed_pages.withColumn("row", F.monotonically_increasing_id())
    )
    exploded = with_row_ids.select(
        "row", *_PAGE_COLUMNS, F.explode("keys").alias("key")
    )
    joined = lookup_join(exploded, entries.select("key", "value"), ["key"], "left")
    hit = F.when(F.col("value").isNotNull(), F.struct("value", "key"))
    return joined.groupBy("row", *_PAGE_COLUMNS).agg(F.collect_list(hit).alias("hits"))


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
