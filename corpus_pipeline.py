"""Build a training mix from raw documents in five stages, each processing the full output of the previous one.

``data_dir`` contains the tables ``documents``, ``labels`` and ``benchmark``. Every stage returns the columns of
``documents``; the last emits one row for each time a document is sampled.

The first stage drops null, empty and blank texts, and the third removes duplicate rows. If passed directly to a later
stage, such texts are retained until the mixing stage drops them. Null ids and sources are treated as ordinary values,
long texts are not truncated, extra columns pass through regardless of name, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatt.llm.corpus import read_table
from fleetwatt.llm.decontamination import drop_contaminated
from fleetwatt.llm.line_dedup import remove_repeated_lines
from fleetwatt.llm.mixing import mix_documents
from fleetwatt.llm.near_duplicates import drop_near_duplicates
from fleetwatt.llm.quality_classifier import drop_low_quality, train_quality_model
from fleetwatt.llm.queries import SOURCE_WEIGHTS
from fleetwatt.session import build_session
from fleetwatt.sources.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are low quality, abusive or contain no words."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep only the first occurrence of each repeated line sequence, and drop documents left empty."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix. Each stage is materialized as Parquet and released once the next is written."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
