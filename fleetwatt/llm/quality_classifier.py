"""A document quality classifier trained with weak supervision.

Heuristic labelling functions vote on every document. Expectation-maximisation over the vote pattern counts estimates
each function's accuracy. The resulting posterior labels train a linear scorer on hashed features, which also scores
texts on which every labelling function abstains. The two defect types, junk and toxicity, are each learned separately
in this way.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, LinearScorer
from fleetwatt.llm.quality_signals import TOXICITY, JUNK, DefectType, TextSignals
from fleetwatt.llm.tasks import filter_by_text, map_blocks
from fleetwatt.sources.scratch import materialize, release

DEFECT_TYPES = (JUNK, TOXICITY)

# Each scorer is fitted on a random sample of distinct labelled texts, subject to both of these limits.
MAX_TRAINING_TEXTS = 20_000
MAX_TRAINING_TERMS = 5_000_000


@dataclass(frozen=True)
class QualityModel:
    """Label models and scorers, keyed by defect type name."""

    label_models: dict[str, LabelModel]
    scorers: dict[str, LinearScorer]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_terms: int = MAX_TRAINING_TERMS,
) -> QualityModel:
    """Fit the label models on all of ``docs`` and the scorers on a bounded sample.

    ``labels`` may provide ``quality`` and ``toxic``, each 0, 1 or null, for any ``doc_id``. These anchor the label models
    and cover cases the labelling functions miss, such as insults in other languages. If labels conflict, the bad label
    takes precedence. Without training data, the model predicts no defects.
    """
    votes_df = materialize(_with_known_labels(_apply_labelling_functions(docs), labels))
    label_models = {
        defect.name: _fit_label_model(votes_df, defect) for defect in DEFECT_TYPES
    }
    samples = {
        defect.name: _sample_training_rows(votes_df, defect, max_texts, max_terms)
        for defect in DEFECT_TYPES
    }
    release(votes_df)

    # Safe to broadcast: the two samples hold at most 2 * max_texts hashes in total.
    sampling_keys = pa.concat_tables(
        sample.select(["lot"]) for sample in samples.values()
    )
    training_texts = docs.select(_lot(), "text").join(
        F.broadcast(docs.sparkSession.createDataFrame(sampling_keys)),
        "lot",
        "left_semi",
    )
    training_texts = materialize(
        training_texts.distinct().repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
    )
    scorers = {
        defect.name: _fit_scorer(
            training_texts, samples[defect.name], label_models[defect.name], defect
        )
        for defect in DEFECT_TYPES
    }
    release(training_texts)
    return QualityModel(label_models, scorers)


def classify_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, its ``score`` from 0 (bad) to 1, and the ``kept``, ``junk`` and ``toxic`` flags.

    The score is one minus the highest defect probability, and texts scoring at least 0.5 are kept. Null texts and texts
    without words are junk with a score of 0. Long texts are not truncated, and duplicate rows and null ids each get a
    result. Other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id long, score double, kept boolean, junk boolean, toxic boolean"
    return map_blocks(
        docs.select("doc_id", "text"),
        lambda batch: _classify_texts(batch["text"], model),
        schema,
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter ``docs`` to the rows that ``classify_quality`` keeps, without a shuffle."""
    return filter_by_text(docs, lambda texts: _classify_texts(texts, model)["kept"])


def _classify_texts(texts: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    signals, defect_probs = TextSignals(texts), {}
    for defect in DEFECT_TYPES:
        scorer = model.scorers[defect.name]
        defect_probs[defect.name] = scorer.probabilities(
            *defect.feature_matrix(signals, scorer.hashes), len(texts)
        )
    defect_probs[JUNK.name][signals.n_words == 0] = 1
    score = 1 - np.max(list(defect_probs.values()), axis=0)
    return {
        "score": score,
        "kept": score >= 0.5,
        **{name: probs > 0.5 for name, probs in defect_probs.items()},
    }


def _lot() -> Column:
    """Hash the text into a pseudorandom sampling key. Duplicates share a key, so each text is sampled at most once."""
    return F.xxhash64("text").alias("lot")


def _apply_labelling_functions(docs: DataFrame) -> DataFrame:
    def label_batch(batch: pa.RecordBatch) -> dict:
        signals = TextSignals(batch["text"])
        votes = {
            f"{defect.name}_votes": list(defect.vote_matrix(signals))
            for defect in DEFECT_TYPES
        }
        return {
            "n_terms": np.maximum(np.diff(signals.terms.offsets), signals.n_words),
            **votes,
        }

    votes_schema = ", ".join(
        f"{defect.name}_votes array<long>" for defect in DEFECT_TYPES
    )
    return map_blocks(
        docs.select("doc_id", _lot(), "text"),
        label_batch,
        f"doc_id long, lot long, n_terms long, {votes_schema}",
    )


def _with_known_labels(votes_df: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return votes_df.withColumns(
            {defect.name: F.lit(ABSTAIN) for defect in DEFECT_TYPES}
        )
    is_bad = {JUNK.name: F.min("quality") == 0, TOXICITY.name: F.max("toxic") == 1}
    label_aggs = [
        F.when(condition, BAD).when(~condition, GOOD).alias(name)
        for name, condition in is_bad.items()
    ]
    return votes_df.join(
        labels.groupBy("doc_id").agg(*label_aggs), "doc_id", "left"
    ).fillna(ABSTAIN, list(is_bad))


def _extract_votes_and_labels(
    table: pa.Table, defect: DefectType
) -> tuple[np.ndarray, np.ndarray]:
    n_labelling_functions = len(defect.votes(TextSignals(pa.array([""]))))
    return (
        np.array(table[f"{defect.name}_votes"].to_pylist()).reshape(
            -1, n_labelling_functions
        ),
        table[defect.name].to_numpy(),
    )


def _fit_label_model(votes_df: DataFrame, defect: DefectType) -> LabelModel:
    """Fit a label model on vote pattern counts. Few patterns are possible, so collecting them is safe at any scale."""
    pattern_counts = (
        votes_df.groupBy(f"{defect.name}_votes", defect.name).count().toArrow()
    )
    return LabelModel.fit(
        *_extract_votes_and_labels(pattern_counts, defect),
        pattern_counts["count"].to_numpy(),
    )


def _sample_training_rows(
    votes_df: DataFrame, defect: DefectType, max_texts: int, max_terms: int
) -> pa.Table:
    votes_col = f"{defect.name}_votes"
    labelled = votes_df.filter(
        (F.col(defect.name) != ABSTAIN)
        | F.exists(votes_col, lambda vote: vote != ABSTAIN)
    )
    grouped_by_text = labelled.filter(F.col("n_terms").between(1, max_terms)).groupBy(
        "lot", "n_terms", votes_col
    )
    sample = (
        grouped_by_text.agg(F.max(defect.name).alias(defect.name))
        .orderBy("lot")
        .limit(max_texts)
        .toArrow()
    )
    return sample.filter(pa.array(np.cumsum(sample["n_terms"].to_numpy()) <= max_terms))


def _fit_scorer(
    training_texts: DataFrame,
    sample: pa.Table,
    label_model: LabelModel,
    defect: DefectType,
) -> LinearScorer:
    sampling_keys = sample["lot"].to_numpy()

    def extract_features(batch: pa.RecordBatch) -> dict:
        batch = batch.filter(pa.array(np.isin(batch["lot"], sampling_keys)))
        row_indices, hashes, values = defect.feature_matrix(TextSignals(batch["text"]))
        group_by_row = partial(
            pa.ListArray.from_arrays,
            np.searchsorted(row_indices, np.arange(batch.num_rows + 1)),
        )
        return {
            "lot": batch["lot"],
            "hashes": group_by_row(hashes),
            "values": group_by_row(values),
        }

    examples = (
        map_blocks(
            training_texts,
            extract_features,
            "lot long, hashes array<int>, values array<float>",
        )
        .toArrow()
        .sort_by("lot")
    )
    targets = label_model.posterior(*_extract_votes_and_labels(sample, defect))[
        np.searchsorted(sampling_keys, examples["lot"])
    ]
    hashes, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("hashes", "values")
    )
    row_indices = np.repeat(
        np.arange(len(targets), dtype=np.int32),
        pc.list_value_length(examples["hashes"]),
    )
    return LinearScorer.fit(row_indices, hashes, values, targets)
