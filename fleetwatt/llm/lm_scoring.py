"""Score documents with a self-attention language model trained on the corpus itself.

Texts are read twice: once to count words and once to store their subword ids. Training runs for one epoch, split into
a few rounds. In each round, every task trains a local copy of the model and the parameter updates are averaged.
"""

from collections.abc import Iterator
from copy import deepcopy
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.llm.attention import AttentionModel, ModelConfig, Windows
from fleetwatt.llm.subwords import Subwords
from fleetwatt.llm.tasks import split_into_blocks, map_blocks, sum_partition_vectors
from fleetwatt.llm.text import lengths_to_offsets, offsets_to_segment_ids
from fleetwatt.operators.joins import lookup_join
from fleetwatt.sources.scratch import materialize

# Maximum number of frequent words whose counts each task holds in memory. Counts for rarer words come from a join.
MAX_COMMON_WORDS = 1 << 18

# Documents are hashed into buckets, and each round trains on the next bucket range. Early rounds are shorter because
# the local models change fastest at the start of training.
ROUND_BOUNDS = (0, 1, 4, 16)

LEARNING_RATE = 0.03

# Initial and maximum batch size per task, in windows. Increasing the batch size replaces learning rate decay.
BATCH_WINDOWS = (16, 1024)

_BLOCK_BYTES = 1 << 22


def score_documents(
    docs: DataFrame,
    held_out: Column,
    subwords: Subwords,
    config: ModelConfig | None = None,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Score every row using models trained on the rows where ``held_out`` is false or null.

    Texts are tokenised into ASCII-lowercased words followed by an end token. Null and empty texts have only the end
    token. Long texts are not truncated. Duplicate rows are counted each time, and null ids are passed through.
    Other columns are ignored, and empty input returns no rows. Returns:

    * ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training) and ``train_tokens``;
    * ``base_score``: the log10 probability under a token unigram model with additive smoothing of 0.5;
    * ``score``: the log10 probability of the text's ``n_subwords`` under the attention model. It varies slightly with
      input partitioning. Without training rows, all subwords are equally likely.
    """
    texts = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    train_texts = texts.filter("NOT held_out").select("text")
    vocabulary = materialize(count_words(train_texts))
    n_words, n_distinct = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    n_end_tokens = train_texts.count()

    common_vocab = _get_most_frequent_words(vocabulary, common_words)
    encoded = materialize(
        _encode(texts, common_vocab, subwords).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    model = train_attention(
        encoded.filter("NOT held_out"), subwords.end + 1, config or ModelConfig()
    )

    def score_block(block: pa.RecordBatch) -> dict:
        ids, offsets = _unpack_token_ids(block)
        return {
            "score": model.log10_probabilities(ids, offsets),
            "n_subwords": np.diff(offsets),
        }

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_common long, common_lift double"
    scored = map_blocks(
        encoded.drop("rare_words"),
        score_block,
        f"{schema}, score double, n_subwords long",
        1 << 20,
    )
    rare_stats = lookup_join(
        encoded.select("row", F.explode("rare_words").alias("word")),
        vocabulary,
        ["word"],
    )
    rare_stats = rare_stats.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(2 * F.col("n") + 1)).alias("rare_lift"),
    )

    # A token with count c has probability (2c + 1) / (2N + V + 1): the unseen-token probability times a lift of 2c + 1.
    unseen_log_prob = -np.log10(
        2.0 * (n_words + n_end_tokens) + n_distinct + bool(n_end_tokens) + 1
    )
    log_lift = (
        F.col("common_lift")
        + F.coalesce("rare_lift", F.lit(0))
        + float(np.log10(2 * n_end_tokens + 1))
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (
            F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(bool(n_end_tokens))
        ).alias("n_known"),
        F.lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
        (log_lift + F.col("n_tokens") * float(unseen_log_prob)).alias("base_score"),
        "score",
        "n_subwords",
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct lowercased ``word`` and its count ``n``."""

    def count_block_words(block: pa.RecordBatch) -> dict:
        word_counts = pc.value_counts(_tokenize_words(block["text"])[0])
        return {"word": word_counts.field("values"), "n": word_counts.field("counts")}

    counts = map_blocks(
        texts, count_block_words, "word string, n long", block_bytes=2 * _BLOCK_BYTES
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def train_attention(
    encoded: DataFrame, vocab_size: int, config: ModelConfig
) -> AttentionModel:
    """Train on each row's ``ids``: 16-bit subword ids below ``vocab_size``, terminated by the end token."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        id_arrays = (
            _unpack_token_ids(block)[0]
            for block in split_into_blocks(batches, _BLOCK_BYTES)
        )
        return sum(
            (np.bincount(ids, minlength=vocab_size) for ids in id_arrays),
            np.zeros(vocab_size),
        )

    model = AttentionModel(
        sum_partition_vectors(encoded.select("ids"), count_ids, vocab_size), config
    )
    bucket = F.pmod(F.xxhash64("ids"), F.lit(ROUND_BOUNDS[-1]))
    for start, end in pairwise(ROUND_BOUNDS):
        round_docs = encoded.select("ids").filter(bucket.between(start, end - 1))
        update_sum = sum_partition_vectors(
            round_docs, partial(_train_partition, model), len(model.vector) + 1
        )
        model.vector += update_sum[:-1] / max(update_sum[-1], 1)
    return model


def _train_partition(
    start: AttentionModel, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Run Adam over a partition. Return the parameter delta weighted by the subword count, followed by that count."""
    model = deepcopy(start)
    rng = np.random.default_rng(0)
    first_moment, second_moment = np.zeros((2, len(model.vector)), np.float32)
    step = n_subwords = 0
    for block in split_into_blocks(batches, _BLOCK_BYTES):
        ids, offsets = _unpack_token_ids(block)
        windows = Windows.covering(offsets, model.shape.window, model.shape.window)
        remaining = rng.permutation(len(windows.starts))
        n_subwords += len(ids)
        while len(remaining):
            batch, remaining = np.split(
                remaining, [min(BATCH_WINDOWS[0] + 4 * step, BATCH_WINDOWS[1])]
            )
            gradient = model.gradient(ids, windows.pick(batch))
            step += 1
            # The small constant keeps the moments of unused embeddings from decaying into slow subnormal floats.
            first_moment += 0.1 * (gradient + 1e-20 - first_moment)
            second_moment += 0.01 * (gradient * gradient + 1e-20 - second_moment)
            step_size = LEARNING_RATE * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            model.vector -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return np.append((model.vector - start.vector).astype(np.float64), 1) * n_subwords


def _get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` most frequent words of at most 64 characters, using a count histogram to avoid a sort."""
    words = vocabulary.filter(F.length("word") <= 64).withColumn(
        "band", F.floor(8 * F.log2("n"))
    )
    histogram = sorted(words.groupBy("band").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in histogram)
    cutoff_band = next(
        (
            band
            for (band, _), size in zip(histogram, cumulative_sizes, strict=True)
            if size > limit
        ),
        -1,
    )
    return words.filter(F.col("band") > cutoff_band).select("word", "n").toArrow()


def _encode(texts: DataFrame, common_vocab: pa.Table, subwords: Subwords) -> DataFrame:
    """Return each text's subword ids, its common words' contribution to the unigram score, and its rare words."""
    common_words = common_vocab["word"].combine_chunks()
    common_encodings = subwords.spell(common_words)
    log_lifts = np.append(np.log10(2 * common_vocab["n"].to_numpy() + 1), 0)

    def encode_block(block: pa.RecordBatch) -> dict:
        words, offsets = _tokenize_words(block["text"])
        word_ids = (
            pc.index_in(words, value_set=common_words).fill_null(-1).to_numpy().copy()
        )
        common_lift = np.bincount(
            offsets_to_segment_ids(offsets), log_lifts[word_ids], block.num_rows
        )
        rare_indices = np.flatnonzero(word_ids < 0)
        rare_words = words.take(rare_indices)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        rare_dict_array = rare_words.dictionary_encode()
        word_ids[rare_indices] = len(common_words) + rare_dict_array.indices.to_numpy()
        encoded_words = pa.concat_arrays(
            [common_encodings, subwords.spell(rare_dict_array.dictionary)]
        ).take(word_ids)
        id_offsets = encoded_words.offsets.to_numpy()[offsets]
        ids = np.insert(
            encoded_words.flatten().to_numpy(), id_offsets[1:], subwords.end
        )
        return {
            "n_tokens": np.diff(offsets) + 1,
            "n_common": np.diff(offsets - rare_offsets),
            "common_lift": common_lift,
            "rare_words": pa.ListArray.from_arrays(rare_offsets, rare_words),
            "ids": [
                ids[start:end].tobytes()
                for start, end in pairwise(id_offsets + np.arange(len(offsets)))
            ],
        }

    schema = "doc_id long, held_out boolean, n_tokens long, n_common long, common_lift double"
    return map_blocks(
        texts,
        encode_block,
        f"{schema}, rare_words array<string>, ids binary",
        block_bytes=_BLOCK_BYTES,
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and each text's offset into it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_empty = pc.equal(tokens.values, "")
    offsets = tokens.offsets.to_numpy()
    return tokens.values.filter(pc.invert(is_empty)), offsets - np.searchsorted(
        np.flatnonzero(is_empty), offsets
    )


def _unpack_token_ids(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    packed = block["ids"].to_pylist()
    return np.frombuffer(b"".join(packed), np.uint16), lengths_to_offsets(
        [len(ids) // 2 for ids in packed]
    )
