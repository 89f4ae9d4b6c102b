"""Helpers for combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames like ``union_by_name``, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(summaries)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def row_counts(
    dfs: Mapping[str, DataFrame], source_column: str, count_column: str = "n_rows"
) -> DataFrame:
    """Return one row per DataFrame with its name and row count."""
    counts = {
        name: df.agg(F.count("*").alias(count_column)) for name, df in dfs.items()
    }
    return union_with_source(counts, source_column)
