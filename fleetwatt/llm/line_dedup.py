"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

A unique line cannot be part of a repeated run, so documents are first split into spans at unique lines. Identical
spans are deduplicated before building the suffix array, so neither unique text nor exact duplicates increase its size
or depth.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.llm.corpus import WORD, document_key, pack_rows_with_key
from fleetwatt.llm.suffix_array import (
    find_longest_previous_matches,
    assign_ordered_ids,
    build_suffix_array,
)
from fleetwatt.operators.joins import lookup_join
from fleetwatt.sources.scratch import materialize, release

# Shorter runs, such as a lone bracket or "Yes.", repeat by chance and are kept.
MIN_RUN_CHARS = 20


def find_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Find every maximal run of lines with at least ``min_chars`` characters that also starts earlier in the corpus.

    Occurrences are ordered by document id, then line number. Lines are split on line feeds and trimmed before
    comparison. Blank lines are ignored and do not break a run. Returns ``doc_id``, ``first_line`` and ``last_line``
    (zero-based, inclusive) and the ``source_doc_id`` of an earlier occurrence.
    """
    return _find_duplicate_runs(docs, min_chars).select(
        "key.doc_id", "first_line", "last_line", "source_doc_id"
    )


def deduplicate_text_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS
) -> DataFrame:
    """Remove the lines found by ``find_repeated_runs``, returning ``doc_id``, ``text`` and ``n_removed_lines`` per row.

    The first occurrence of every line is kept. Null texts stay null, and fully duplicated texts become empty.
    Texts and runs may have any length. Duplicate rows count as one document rather than copies of each other, and null
    ids sort first. Other columns are ignored, and empty input returns no rows.
    """
    return _strip_repeated_runs(docs.select("doc_id", "text"), min_chars).select(
        "row.*", "n_removed_lines"
    )


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Return ``docs`` with deduplicated text, dropping rows that had lines removed and have no words left."""
    deduplicated = _strip_repeated_runs(docs, min_chars)
    return deduplicated.filter(
        (F.col("n_removed_lines") == 0) | F.col("row.text").rlike(WORD)
    ).select("row.*")


def _strip_repeated_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    duplicate_lines = _find_duplicate_runs(docs, min_chars).select(
        "key", F.explode(F.sequence("first_line", "last_line")).alias("line")
    )
    lines_to_remove = materialize(
        duplicate_lines.groupBy("key").agg(F.collect_set("line").alias("cut"))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "cut"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    # Pass the lines as a lambda argument so the text is split once rather than once per retained line.
    deduplicated_text = F.transform(F.array(F.split("row.text", "\n")), rebuild_text)[0]
    text = F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(deduplicated_text)
    return (
        pack_rows_with_key(docs)
        .join(lines_to_remove, "key", "left")
        .select(
            F.col("row").withField("text", text).alias("row"),
            F.coalesce(F.array_size("cut"), F.lit(0))
            .cast("long")
            .alias("n_removed_lines"),
        )
    )


def _find_duplicate_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    spans = _find_repeated_line_spans(docs, min_chars)
    unique_spans = spans.groupBy("ids", "lengths").agg(
        F.min(F.struct("key", "lines")).alias("first")
    )
    unique_spans = assign_ordered_ids(unique_spans, "first", "sequence")

    bounds = [
        F.array_min("lines").alias("first_line"),
        F.array_max("lines").alias("last_line"),
    ]
    duplicates = lookup_join(
        spans.select("key", "ids", *bounds),
        unique_spans.select(
            "ids",
            F.col("first.key").alias("source"),
            F.array_min("first.lines").alias("source_line"),
        ),
        ["ids"],
    )
    duplicates = duplicates.filter(
        (F.col("key") != F.col("source"))
        | (F.col("first_line") != F.col("source_line"))
    )

    # A match with the same end as the previous match is a suffix of it, so it is not maximal.
    end = F.col("offset") + F.col("length")
    is_suffix = (
        F.lag(end)
        .over(Window.partitionBy("sequence").orderBy("offset"))
        .eqNullSafe(end)
    )
    matches = find_longest_previous_matches(
        build_suffix_array(unique_spans.select("sequence", "ids"))
    )
    partial_duplicates = (
        matches.withColumn("is_tail", is_suffix)
        .filter("NOT is_tail")
        .join(unique_spans, "sequence")
        .filter(
            _sum_lengths(
                F.slice(
                    "lengths",
                    (F.col("offset") + 1).cast("int"),
                    F.col("length").cast("int"),
                )
            )
            >= min_chars
        )
        .select(
            "first.key",
            F.col("first.lines")[F.col("offset")],
            F.col("first.lines")[end - 1],
            "source",
        )
        .toDF("key", "first_line", "last_line", "source")
    )
    sources = unique_spans.select(
        F.col("sequence").alias("source"),
        F.col("first.key.doc_id").alias("source_doc_id"),
    )
    columns = ["key", "first_line", "last_line", "source_doc_id"]
    return (
        lookup_join(partial_duplicates, sources, ["source"], keys_like=matches)
        .select(columns)
        .union(
            duplicates.withColumn("source_doc_id", F.col("source.doc_id")).select(
                columns
            )
        )
    )


def _find_repeated_line_spans(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document ``key``, ``lines``, ``ids`` and ``lengths`` of each contiguous span of repeated lines."""

    def build_line_struct(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("line"),
            F.unhex(F.md5(line)).alias("digest"),
            F.length(line).alias("length"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r"))
    )
    non_blank = F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line["length"] > 0
    )
    lines = docs.select(document_key(), non_blank.alias("filled")).select(
        "key", F.posexplode_outer("filled")
    )
    lines = materialize(
        lines.filter(F.col("pos").isNotNull()).select("key", "pos", "col.*")
    )
    repeated_digests = lines.groupBy("digest").count().filter("count > 1")
    repeated_digests = materialize(
        repeated_digests.select("digest", F.monotonically_increasing_id().alias("id"))
    )

    span_id = F.col("pos") - F.row_number().over(
        Window.partitionBy("key").orderBy("pos")
    )
    spans = materialize(
        lookup_join(lines, repeated_digests, ["digest"])
        .drop("digest")
        .distinct()
        .withColumn("stretch", span_id)
        .groupBy("key", "stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("line", "id", "length"))).alias(
                "in_order"
            )
        )
        .select("key", "in_order.line", "in_order.id", "in_order.length")
        .toDF("key", "lines", "ids", "lengths")
        .filter(_sum_lengths(F.col("lengths")) >= min_chars)
    )
    release(lines, repeated_digests)
    return spans


def _sum_lengths(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)
