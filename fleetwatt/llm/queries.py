"""Queries that run the corpus operators with default parameters on the tables in a data directory.

The directory contains ``documents`` and, for some queries, ``labels`` or ``benchmark``, each as ``<name>.parquet``.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.llm.corpus import in_fold, read_table
from fleetwatt.llm.decontamination import find_contamination
from fleetwatt.llm.language import identify_languages, train_language_profiles
from fleetwatt.llm.line_dedup import deduplicate_text_lines
from fleetwatt.llm.lm_scoring import score_documents
from fleetwatt.llm.mixing import plan_mix
from fleetwatt.llm.near_duplicates import cluster_near_duplicates
from fleetwatt.llm.pseudonyms import pseudonymise
from fleetwatt.llm.quality_classifier import classify_quality, train_quality_model
from fleetwatt.llm.quality_rules import apply_quality_rules
from fleetwatt.llm.subwords import Subwords

# Mixing weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (1, 2, 3)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.fleetwatt.pseudonym.secret"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on an 80% split of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), in_fold(1), Subwords.load()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a weighted mix of the sources."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with pseudonyms, keyed by the session's ``SECRET_CONFIG_KEY`` value."""
    if not (secret := spark.conf.get(SECRET_CONFIG_KEY, None)):
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    return pseudonymise(
        read_table(spark, data_dir, "documents"), secret or "for trials only"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules learned from the labels."""
    return apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained on an 80% split of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction from a classifier trained on weak labels."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each text by removing runs of lines that appear earlier in the corpus."""
    return deduplicate_text_lines(read_table(spark, data_dir, "documents"))
