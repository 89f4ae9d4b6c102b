"""A distributed suffix array over integer sequences, with repeat detection based on LCP intervals.

Suffixes do not cross sequence boundaries. They are ranked by prefix doubling (Manber and Myers, "Suffix arrays: a new
method for on-line string searches", 1993), and each round sorts only those that are still tied. Only distinct keys are
sorted, which avoids skew: a prefix shared by a third of all suffixes is still a single row.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.llm.tasks import prepare_workers
from fleetwatt.operators.joins import lookup_join
from fleetwatt.operators.ordering import with_row_number
from fleetwatt.sources.scratch import materialize, release

# The first round sorts directly on a prefix of this length, which skips the three most expensive doubling rounds.
INITIAL_PREFIX_LENGTH = 8

_INTERVAL_COLUMNS = ["place", "lcp", "sequence", "offset", "source"]


def assign_ordered_ids(df: DataFrame, order_col: str, id_col: str) -> DataFrame:
    """Materialize ``df`` with ids that increase with the distinct values of ``order_col``. Ids may have gaps."""
    return materialize(
        df.orderBy(order_col).withColumn(id_col, F.monotonically_increasing_id())
    )


def build_suffix_array(
    sequences: DataFrame, head: int = INITIAL_PREFIX_LENGTH
) -> DataFrame:
    """Sort all suffixes of the ``ids`` arrays, breaking ties by ``sequence`` number.

    Returns each suffix's ``place`` (1-based sort position), ``lcp`` (length of the longest common prefix with the
    previous suffix), ``sequence`` and 0-based ``offset``.
    """
    ranked, n_rounds = _rank_suffixes(sequences, head)
    ordered = materialize(with_row_number(ranked, [], ["ranks", "sequence"], "place"))
    start = F.struct("sequence", "offset")
    key = F.struct("head", "ranks")
    previous = ordered.select(
        (F.col("place") + 1).alias("place"),
        start.alias("other_start"),
        key.alias("other"),
    )
    current = ordered.select(
        "place",
        "length",
        start.alias("own_start"),
        key.alias("own"),
        F.lit(0).alias("lcp"),
    )
    pairs = materialize(current.join(previous, "place", "left"))

    # For adjacent suffixes that differ only after the head, extend the LCP by each power of two where ranks match.
    differs_after_head = F.col("own.head").eqNullSafe(F.col("other.head")) & (
        F.col("own.ranks") != F.col("other.ranks")
    )
    extended = pairs.filter(differs_after_head)
    for level in reversed(range(n_rounds - 1)):
        ranks_match = F.slice("own.ranks", 1, level + 1) == F.slice(
            "other.ranks", 1, level + 1
        )
        extended = extended.withColumn(
            "lcp", F.col("lcp") + F.when(ranks_match, head << level).otherwise(0)
        )
        for side in ("own", "other"):
            cursor = F.struct(
                f"{side}_start.sequence",
                (F.col(f"{side}_start.offset") + F.col("lcp")).alias("offset"),
            )
            keys = ordered.select(start.alias("reached"), key.alias(side))
            extended = (
                extended.drop(side)
                .withColumn("reached", cursor)
                .join(keys, "reached", "left")
                .drop("reached")
            )

    total_lcp = F.least(
        F.col("lcp") + _common_prefix_length(F.col("own.head"), F.col("other.head")),
        F.col("length"),
    )
    lcp = F.when(F.col("own.ranks") == F.col("other.ranks"), F.col("length")).otherwise(
        total_lcp
    )
    return (
        pairs.filter(~differs_after_head)
        .unionByName(extended)
        .select("place", lcp.alias("lcp"), "own_start.*")
    )


def find_longest_previous_matches(suffixes: DataFrame, fan_in: int = 1024) -> DataFrame:
    """For each suffix from ``build_suffix_array``, find its longest prefix that also occurs at an earlier position.

    Returns ``sequence``, ``offset``, ``length`` and the ``source`` sequence of an earlier occurrence; zero-length
    matches are omitted. Each block of the array resolves the LCP intervals it fully contains, and passes the earliest
    suffix of each open interval to the next level, where blocks are ``fan_in`` times larger.
    """
    prepare_workers(suffixes.sparkSession)
    pending = materialize(suffixes)
    n_suffixes = pending.count()
    width = 1
    matches = []
    schema = ", ".join(f"{name} long" for name in _INTERVAL_COLUMNS)
    while width <= n_suffixes or not matches:
        width *= fan_in
        blocks = pending.withColumn(
            "is_whole_array", F.lit(width > n_suffixes)
        ).groupBy(F.expr(f"place DIV {width}"))
        merged = materialize(blocks.applyInArrow(_merge_lcp_intervals, schema))
        matches.append(merged.filter(F.col("source").isNotNull()))
        pending = merged.filter(F.col("source").isNull())
    return reduce(DataFrame.union, matches).select(
        "sequence", "offset", F.col("lcp").alias("length"), "source"
    )


def _rank_suffixes(sequences: DataFrame, head: int) -> tuple[DataFrame, int]:
    """Return the suffixes with their ``ranks`` (one per round until no longer tied) and the number of rounds.

    Round ``r`` ranks by the first ``head * 2**r`` elements, so sorting by ``ranks`` gives suffix order.
    """
    heads = F.transform("ids", lambda _, offset: F.slice("ids", offset + 1, head))
    tied = sequences.select(
        "sequence",
        F.size("ids").alias("length"),
        F.posexplode(heads).alias("offset", "head"),
    )
    tied = tied.withColumns(
        {
            "length": F.col("length") - F.col("offset"),
            "ranks": F.array().cast("array<long>"),
            "prefix": F.col("head"),
        }
    )
    resolved = []
    while True:
        prefixes = tied.groupBy("prefix").agg(
            ((F.count("*") > 1) & (F.max("length") > head << len(resolved))).alias(
                "tied"
            )
        )
        prefixes = assign_ordered_ids(prefixes, "prefix", "rank")
        ranked = lookup_join(tied, prefixes, ["prefix"]).withColumn(
            "ranks", F.array_append("ranks", F.col("rank"))
        )
        ranked = materialize(ranked.drop("prefix", "rank"))
        release(tied, prefixes)
        resolved.append(ranked.filter("NOT tied").drop("tied"))
        tied = ranked.filter("tied").drop("tied")
        suffixes = reduce(DataFrame.unionByName, resolved[:-1], ranked.drop("tied"))
        if tied.isEmpty():
            return suffixes, len(resolved)
        shift = head << (len(resolved) - 1)
        shifted = suffixes.select(
            "sequence",
            (F.col("offset") - shift).alias("offset"),
            F.col("ranks").alias("ahead"),
        )
        doubled = F.concat(F.slice("ranks", -1, 1), F.coalesce("ahead", F.array()))
        tied = materialize(
            tied.join(shifted, ["sequence", "offset"], "left")
            .withColumn("prefix", doubled)
            .drop("ahead")
        )


def _merge_lcp_intervals(block: pa.Table) -> pa.Table:
    """Merge adjacent suffixes at each local LCP maximum, emitting a match for the later and keeping the earlier."""
    suffixes = sorted(
        zip(*(block[name].to_pylist() for name in _INTERVAL_COLUMNS[:-1]), strict=True)
    )
    stack, matches = [], []

    def close_intervals(next_lcp: int) -> None:
        while len(stack) > 1 and stack[-1][1] >= max(stack[-2][1], next_lcp):
            (_, lcp, *right), (position, outer_lcp, *left) = stack.pop(), stack.pop()
            earlier, later = sorted([left, right])
            if lcp:
                matches.append((position, lcp, *later, earlier[0]))
            stack.append((position, outer_lcp, *earlier))

    for suffix in suffixes:
        close_intervals(suffix[1])
        stack.append(suffix)
    if block["is_whole_array"][0].as_py():
        close_intervals(0)
    columns = zip(*matches, *((*suffix, None) for suffix in stack), strict=True)
    return pa.table(
        [pa.array(column, pa.int64()) for column in columns], _INTERVAL_COLUMNS
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    mismatches = F.zip_with(left, right, lambda x, y: ~x.eqNullSafe(y))
    return F.coalesce(
        F.array_position(F.array_append(mismatches, True), True) - 1, F.lit(0)
    )
