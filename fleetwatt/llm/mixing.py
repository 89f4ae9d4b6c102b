"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame functions.

Every document in a source has the same expected copy count, such as 1.4. Rounding each one independently would miss
the source's target by an error that grows with its size. The pivotal method (Deville and Tillé, "Unequal probability
sampling without replacement through a splitting method", 1998) pairs two documents with fractional copy counts and
randomly transfers expected words between them until one count is an integer. This preserves the pair's total word count
and each document's expectation, so only the last remaining document of each source has to be rounded.

That residual document tends to be the longest, since pairing with short documents barely changes its count. To avoid
this, a source's few heavy documents are paired first, with each other and then with a single pool of all the light
documents, which leaves a light document as the residual.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.llm.corpus import WORD, document_key, pack_rows_with_key, text_or_empty
from fleetwatt.operators.joins import lookup_join
from fleetwatt.operators.ordering import in_order, with_row_number
from fleetwatt.sources.scratch import materialize

Weights = DataFrame | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute each row's copy count for a mix the same size as the corpus. ``docs`` must have a ``source`` column.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a sequence cycled over the sources in code point order,
    nulls last. The corpus's word count is allocated to sources by weight. Each target is capped at ``max_copies`` times
    the source's size and the excess is redistributed. Each source ends within half a document of its target. That
    document is at most ``1 / fan_in`` of the source, unless there are too few light documents to offset a heavy one.
    The result is deterministic.

    Returns doc_id, size, source_size, target, taken, source and copies; sizes are in words. A null source is treated
    as a regular source. Sources without a positive weight and texts without words get zero copies. Duplicate rows
    all count towards the sizes and are rounded together, and a null id is treated as a regular id.
    Other columns are ignored, and empty input returns no rows.
    """
    copy_counts = _sample_copy_counts(docs, weights, max_copies, seed, fan_in)
    return copy_counts.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "origin.source",
        "copies",
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Build the mix by repeating each row of ``docs`` according to its copy count from ``plan_mix``."""
    copy_counts = materialize(
        _sample_copy_counts(docs, weights, max_copies, seed, fan_in).select(
            "key", "origin", "copies"
        )
    )
    rows = (
        pack_rows_with_key(docs)
        .withColumn("origin", F.struct("row.source"))
        .join(copy_counts, ["key", "origin"])
    )
    return rows.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _sample_copy_counts(
    docs: DataFrame, weights: Weights, max_copies: int, seed: int, fan_in: int
) -> DataFrame:
    if max_copies < 1 or fan_in < 2:
        raise ValueError("max_copies must be at least 1 and fan_in at least 2")
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    doc_sizes = docs.select(
        document_key(), F.struct("source").alias("origin"), word_count.alias("size")
    )
    units = materialize(
        doc_sizes.groupBy("key", "origin", "size").agg(F.count("*").alias("n_rows"))
    )
    unit_words = F.col("size") * F.col("n_rows")
    sources = materialize(
        units.groupBy("origin").agg(
            F.sum(unit_words).alias("source_size"), F.count("*").alias("n_units")
        )
    )
    total_words, max_units = sources.agg(F.sum("source_size"), F.max("n_units")).first()
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = _with_targets(
        _with_weights(sources, weights), total_words or 0, max_copies
    )
    targets = materialize(
        targets.withColumns(
            {
                "sure": F.floor(expected_copies),
                "fraction": expected_copies - F.floor(expected_copies),
            }
        )
    )

    entries = _sample_heavy_entries(units, targets, seed, fan_in)
    extra_copy = (F.col("entry.mass") * 2 > F.col("entry.room")).cast("long")
    return _tree_reduce(entries, max_units or 0, fan_in).select(
        "origin",
        "entry.unit.*",
        (F.col("entry.unit.sure") + extra_copy).alias("copies"),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
            F.max("weight").alias("weight")
        )
        weighted = sources.join(source_weights, "origin", "left")
    else:
        numbered = with_row_number(
            sources, [], [F.asc_nulls_last("origin.source")], "weight"
        )
        weighted = numbered.withColumn(
            "weight", F.lit(list(weights))[(F.col("weight") - 1) % len(weights)]
        )
    return weighted.withColumn(
        "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    )


def _with_targets(sources: DataFrame, total_words: int, max_copies: int) -> DataFrame:
    """Add targets by water-filling: sort sources by cap per weight and use the highest level over all prefixes."""
    cap = (F.col("source_size") * max_copies).cast("double")
    weight = F.col("weight")
    running_totals = {"caps": cap, "weights": weight}
    cumulative = in_order(
        sources.filter(weight > 0), [], [cap / weight, "origin"], running=running_totals
    )
    total_weight = sources.agg(F.sum(weight)).first()[0] or 0
    level = cumulative.agg(
        F.max(
            (total_words - F.col("caps") + cap)
            / (total_weight - F.col("weights") + weight)
        )
    ).first()[0]
    return sources.withColumn("target", F.least(cap, weight * (level or 0)))


def _build_sampling_entries(
    units: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Build each document's ``entry``: ``room`` is the words in one extra copy, ``mass`` the expected extra words."""
    unit_words = (F.col("size") * F.col("n_rows")).cast("double")
    base_copies = F.when(unit_words > 0, F.col("sure")).otherwise(0).alias("sure")
    unit = F.struct("key", "size", "n_rows", "source_size", "target", base_copies)
    entry = _make_entry(F.xxhash64("key", F.lit(seed)), unit, unit_words)
    return lookup_join(units, targets, ["origin"]).select(
        "origin", "n_units", entry.alias("entry")
    )


def _make_entry(sampling_key: Column, unit: Column, capacity: Column) -> Column:
    return F.struct(
        sampling_key.alias("lot"),
        unit.alias("unit"),
        capacity.alias("room"),
        (capacity * F.col("fraction")).alias("mass"),
    )


def _sample_heavy_entries(
    units: DataFrame, targets: DataFrame, seed: int, fan_in: int
) -> DataFrame:
    """Sample the heavy entries, of which each source has fewer than ``fan_in``, and return them with the light ones."""
    is_heavy = F.col("entry.room") * fan_in > F.col("entry.unit.source_size")
    heavy_by_source = (
        _build_sampling_entries(units, targets, seed).filter(is_heavy).groupBy("origin")
    )
    heavy_by_source = heavy_by_source.agg(
        F.sort_array(F.collect_list("entry")).alias("heavy"),
        F.sum("entry.room").alias("heavy_words"),
    )
    light_pool = _make_entry(
        F.xxhash64("origin", F.lit(seed)),
        F.lit(None),
        F.col("source_size") - F.col("heavy_words"),
    )
    sampled_entries = _run_pivotal_sampling(
        F.concat("heavy", F.array(light_pool))
    ).alias("entries")
    sampled_sources = materialize(
        targets.join(heavy_by_source, "origin", "left").select(
            *targets.columns, sampled_entries
        )
    )

    # The pool is the entry with a null unit. Its change in mass is spread over the light documents by word count.
    sampled_pool = F.filter("entries", lambda entry: entry["unit"].isNull())[0]
    fraction = F.coalesce(
        F.try_divide(sampled_pool["mass"], sampled_pool["room"]), "fraction"
    )
    light_entries = _build_sampling_entries(
        units, sampled_sources.withColumn("fraction", fraction).drop("entries"), seed
    ).filter(~is_heavy)
    exploded = sampled_sources.select(
        "origin", "n_units", F.explode("entries").alias("entry")
    )
    return light_entries.unionByName(exploded.filter(F.col("entry.unit").isNotNull()))


def _tree_reduce(entries: DataFrame, max_units: int, fan_in: int) -> DataFrame:
    """Sample each source's entries in groups of about ``fan_in``, passing one residual per group to the next level."""
    is_fractional = (F.col("entry.mass") > 0) & (
        F.col("entry.mass") < F.col("entry.room")
    )
    resolved, subtree_size = [], 1
    while subtree_size < max_units:
        subtree_size *= fan_in
        resolved.append(entries.filter(~is_fractional))
        group_id = F.pmod(
            F.xxhash64("entry.lot", F.lit(subtree_size)),
            F.ceil(F.col("n_units") / subtree_size),
        )
        groups = entries.filter(is_fractional).groupBy("origin", "n_units", group_id)
        sorted_entries = groups.agg(
            F.sort_array(F.collect_list("entry")).alias("entries")
        )
        entries = materialize(
            sorted_entries.select(
                "origin",
                "n_units",
                F.explode(_run_pivotal_sampling(F.col("entries"))).alias("entry"),
            )
        )
    return reduce(DataFrame.unionByName, resolved, entries)


def _run_pivotal_sampling(entries: Column) -> Column:
    """Pair each entry in turn with the remaining fractional entry, which is kept at the head of the accumulator."""

    def pivotal_step(acc: Column, second: Column) -> Column:
        first = acc[0]
        total_mass = first["mass"] + second["mass"]
        # Move the first entry's mass to its upper or lower bound, with probabilities that preserve its expectation.
        low = F.greatest(total_mass - second["room"], F.lit(0.0))
        high = F.least(total_mass, first["room"])
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64(first["lot"], second["lot"]), 11
        ) / float(1 << 53)
        first_gains = uniform_draw * (high - low) < first["mass"] - low
        pair = F.when(first_gains, _transfer_mass(second, first, total_mass)).otherwise(
            _transfer_mass(first, second, total_mass)
        )
        return F.concat(pair, F.slice(acc, 2, F.size(acc)))

    return F.aggregate(
        F.slice(entries, 2, F.size(entries)), F.slice(entries, 1, 1), pivotal_step
    )


def _transfer_mass(donor: Column, recipient: Column, total_mass: Column) -> Column:
    """Transfer mass until the donor is empty or the recipient is full. Return both, the fractional entry first."""

    def with_mass(entry: Column, mass: Column) -> Column:
        return entry.withField("mass", mass)

    overflow_pair = F.array(
        with_mass(donor, total_mass - recipient["room"]),
        with_mass(recipient, recipient["room"]),
    )
    return F.when(total_mass >= recipient["room"], overflow_pair).otherwise(
        F.array(with_mass(recipient, total_mass), with_mass(donor, F.lit(0.0)))
    )
