"""A one-layer causal self-attention model of subword sequences, in NumPy.

A full-vocabulary softmax would cost a hundred times as much as the rest of the model, so it uses a hierarchical
softmax: P(group) * P(class | group) * P(subword | class) (Goodman, "Classes for fast maximum entropy training", 2001).
The first two factors depend on the context; the last comes from the training counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fleetwatt.llm.text import lengths_to_offsets, offsets_to_segment_ids, concat_ranges

# Logits are clipped to this magnitude to keep their exponentials within float32 range.
_LOGIT_LIMIT = 30

# Attention runs over this many windows at a time, so that its arrays fit in the CPU cache.
_TILE_WINDOWS = 128


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters.

    Scoring uses sliding windows of ``window`` subwords with step ``stride``, so all but a text's first subwords have
    more than ``window - stride`` subwords of context. There are ``fan_out`` groups of ``fan_out`` classes each. The
    ``embedded`` most frequent subwords have their own embedding, and the rest share one.
    """

    width: int = 16
    window: int = 16
    stride: int = 12
    fan_out: int = 32
    embedded: int = 8192

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("the stride must be from 1 to the length of the window")


class Parameters(NamedTuple):
    """Named views into the flat parameter vector.

    With a single head the key projection folds into ``query``. The last column of ``output`` holds the biases.
    """

    embeddings: np.ndarray
    positions: np.ndarray
    query: np.ndarray
    value: np.ndarray
    output: np.ndarray


class Windows(NamedTuple):
    """Sliding windows over a stream of token ids: each window's text index, start offset and predicted range."""

    texts: np.ndarray
    starts: np.ndarray
    skipped: np.ndarray
    lengths: np.ndarray

    @classmethod
    def covering(cls, offsets: np.ndarray, window: int, stride: int) -> "Windows":
        """Build windows that predict each token exactly once, without using context from another text."""
        counts = 1 + (np.maximum(np.diff(offsets) - window, 0) + stride - 1) // stride
        text_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
        window_indices = concat_ranges(np.zeros_like(counts), counts)
        starts = offsets[text_ids] + window_indices * stride
        return cls(
            text_ids,
            starts,
            np.where(window_indices > 0, window - stride, 0),
            offsets[text_ids + 1] - starts,
        )

    def pick(self, indices: np.ndarray | slice) -> "Windows":
        return Windows(*(field[indices] for field in self))


class AttentionModel:
    """A language model initialized to the unigram distribution of ``counts``. The last id is both EOS and BOS."""

    def __init__(self, counts: np.ndarray, config: ModelConfig, seed: int = 0):
        self.shape = config
        fan_out = config.fan_out
        order = np.argsort(-counts, kind="stable")
        ranks = np.argsort(order)
        unigram_probs = (counts + 0.5) / (counts + 0.5).sum()
        cumulative_probs = (np.cumsum(unigram_probs[order]) - unigram_probs[order])[
            ranks
        ]
        classes = np.minimum(ranks, (cumulative_probs * fan_out**2).astype(int)).clip(
            max=fan_out**2 - 1
        )
        class_probs = np.bincount(classes, unigram_probs, fan_out**2) + math.exp(
            -_LOGIT_LIMIT
        )
        self._rows = np.minimum(ranks, config.embedded)
        self._groups, self._members = np.divmod(classes.astype(np.uint16), fan_out)
        self._log_in_class = np.log(unigram_probs / class_probs[classes])

        self._layout = [
            (config.embedded + 1, config.width),
            (config.window, config.width),
            (config.width, config.width),
            (config.width, config.width),
            (fan_out + 1, fan_out, config.width + 1),
        ]
        self._bounds = lengths_to_offsets(
            [math.prod(dims) for dims in self._layout]
        ).tolist()
        self.vector = (
            np.random.default_rng(seed)
            .normal(0, config.width**-0.5, self._bounds[-1])
            .astype(np.float32)
        )
        weights = self._views(self.vector)
        grouped_probs = class_probs.reshape(fan_out, fan_out)
        weights.output[:] = 0
        weights.output[..., -1] = np.log(
            [
                *(grouped_probs / grouped_probs.sum(axis=1, keepdims=True)),
                grouped_probs.sum(axis=1),
            ]
        )

    def log10_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray, batch_windows: int = 1024
    ) -> np.ndarray:
        """Return the log10 probability of each text in a token stream, using overlapping windows."""
        windows = Windows.covering(offsets, self.shape.window, self.shape.stride)
        log_probs = np.zeros(len(offsets) - 1)
        weights = self._views(self.vector)
        for start in range(0, len(windows.starts), batch_windows):
            batch = windows.pick(slice(start, start + batch_windows))
            outputs = [
                _Attention(weights, tile).outputs()
                for tile in _split_into_tiles(self._input_rows(ids, batch))
            ]
            predictions = _Predictions(self, ids, batch, outputs)
            log_probs += np.bincount(
                batch.texts[predictions.places // self.shape.window],
                predictions.log_probabilities(),
                len(log_probs),
            )
        return log_probs / math.log(10)

    def gradient(self, ids: np.ndarray, windows: Windows) -> np.ndarray:
        """Return the gradient of the target tokens' mean negative log-likelihood, in the layout of ``vector``."""
        flat_grad = np.zeros_like(self.vector)
        embedding_ids = self._input_rows(ids, windows)
        weights = self._views(self.vector)
        grads = self._views(flat_grad)
        tiles = [_Attention(weights, tile) for tile in _split_into_tiles(embedding_ids)]
        predictions = _Predictions(
            self, ids, windows, [tile.outputs() for tile in tiles]
        )
        for tile, grad_outputs in zip(
            tiles, _split_into_tiles(predictions.backward(grads)), strict=True
        ):
            tile.backward(grad_outputs, grads)
        return flat_grad / len(predictions.places)

    def _input_rows(self, ids: np.ndarray, windows: Windows) -> np.ndarray:
        """Return the embedding index of each position's previous token. The stream's start wraps to its final EOS."""
        return self._rows.take(
            ids.take(
                windows.starts[:, None] + np.arange(-1, self.shape.window - 1),
                mode="wrap",
            )
        )

    def _views(self, vector: np.ndarray) -> Parameters:
        segments = zip(pairwise(self._bounds), self._layout, strict=True)
        return Parameters(
            *(vector[start:end].reshape(dims) for (start, end), dims in segments)
        )


class _Attention:
    """Masked self-attention over a tile of windows, caching activations for the backward pass."""

    def __init__(self, weights: Parameters, embedding_ids: np.ndarray):
        window, width = weights.positions.shape
        self.weights, self.rows = weights, embedding_ids
        self.inputs = weights.embeddings.take(embedding_ids, axis=0)
        self.inputs += weights.positions
        # Without this scaling, attention collapses onto one position before the rest of the model can use it.
        self.query = weights.query / width
        self.queries = _flat_matmul(self.inputs, self.query)
        self.keys = np.ascontiguousarray(self.inputs.swapaxes(1, 2))
        self.attention = _clipped_exp(self.queries @ self.keys)
        self.attention *= _causal_mask(window)
        self.attention /= _row_sums(self.attention, window)
        self.context = self.attention @ self.inputs
        self.update = _flat_matmul(self.context, weights.value).clip(0, np.inf)

    def outputs(self) -> np.ndarray:
        return _flatten_leading_dims(self.inputs + self.update)

    def backward(self, grad_outputs: np.ndarray, grads: Parameters) -> None:
        """Accumulate this tile's gradients into ``grads``."""
        window, width = self.weights.positions.shape
        grad_update = grad_outputs * (self.update > 0)
        grads.value[:] += _flatten_leading_dims(self.context).T @ _flatten_leading_dims(
            grad_update
        )
        grad_context = _flat_matmul(grad_update, self.weights.value.T)
        grad_scores = grad_context @ self.keys
        grad_scores -= _row_sums(grad_context * self.context, window)
        grad_scores *= self.attention
        grad_queries = grad_scores @ self.inputs
        grads.query[:] += (
            _flatten_leading_dims(self.inputs).T
            @ _flatten_leading_dims(grad_queries)
            / width
        )
        grad_inputs = _flat_matmul(grad_queries, self.query.T)
        grad_inputs += grad_outputs
        grad_inputs += self.attention.swapaxes(1, 2) @ grad_context
        grad_inputs += grad_scores.swapaxes(1, 2) @ self.queries
        grads.positions[:] += grad_inputs.sum(axis=0)
        flat_indices = _flat_indices(*grads.embeddings.shape).take(self.rows, axis=0)
        np.add.at(grads.embeddings.ravel(), flat_indices.ravel(), grad_inputs.ravel())


class _Predictions:
    """The group and class softmaxes at each predicted position in a batch of windows, given its tiles' ``outputs``.

    Positions are sorted by target group, so that both softmaxes for a group need only one matrix multiplication.
    """

    def __init__(
        self,
        model: AttentionModel,
        ids: np.ndarray,
        windows: Windows,
        outputs: list[np.ndarray],
    ):
        self.model = model
        fan_out = model.shape.fan_out
        steps = np.arange(model.shape.window)
        self.predicted = (steps >= windows.skipped[:, None]) & (
            steps < windows.lengths[:, None]
        )
        positions = np.flatnonzero(self.predicted)
        targets = ids.take((windows.starts[:, None] + steps).take(positions)).astype(
            np.intp
        )
        order = np.argsort(model._groups.take(targets), kind="stable")
        self.places = positions.take(order)
        self.targets = targets.take(order)
        groups = model._groups.take(self.targets)
        bounds = np.searchsorted(groups, np.arange(fan_out + 1, dtype=groups.dtype))
        self.parts = [slice(start, end) for start, end in pairwise(bounds.tolist())]
        self.hidden = np.ones(
            (len(positions), model.shape.width + 1), model.vector.dtype
        )
        self.hidden[:, :-1] = np.concatenate(outputs).take(self.places, axis=0)

        # Each position has logits for all groups, followed by logits for the classes in its target's group.
        output_weights = model._views(model.vector).output
        self.matrices = np.concatenate(
            np.broadcast_arrays(output_weights[-1:], output_weights[:-1]), axis=1
        )
        self.halves = np.eye(2, dtype=output_weights.dtype).repeat(fan_out, axis=0)
        row_offsets = (np.arange(len(positions)) - bounds.take(groups)) * (2 * fan_out)
        self.chosen = np.column_stack(
            [
                row_offsets + groups,
                row_offsets + fan_out + model._members.take(self.targets),
            ]
        )

    def log_probabilities(self) -> np.ndarray:
        log_probs = np.log(
            np.concatenate(
                [
                    exp_logits.take(self.chosen[rows]) / sums
                    for rows, exp_logits, sums in self._softmaxes()
                ]
            )
        )
        return (
            log_probs[:, 0]
            + log_probs[:, 1]
            + self.model._log_in_class.take(self.targets)
        )

    def backward(self, grads: Parameters) -> np.ndarray:
        """Populate ``grads.output`` and return the gradient with respect to the attention outputs."""
        config = self.model.shape
        grad_matrices = np.empty_like(self.matrices)
        broadcast_matrix = self.halves.T.copy()
        grad_hidden = np.zeros((len(self.places) + 1, config.width), self.hidden.dtype)
        for group, (rows, grad_logits, sums) in enumerate(self._softmaxes()):
            grad_logits *= (1 / sums) @ broadcast_matrix
            grad_logits.ravel()[self.chosen[rows]] -= 1
            np.matmul(grad_logits.T, self.hidden[rows], out=grad_matrices[group])
            np.matmul(grad_logits, self.matrices[group, :, :-1], out=grad_hidden[rows])
        grads.output[-1] = grad_matrices[:, : config.fan_out].sum(axis=0)
        grads.output[:-1] = grad_matrices[:, config.fan_out :]

        # Masked positions get a zero gradient from the padding row.
        gather_indices = np.full(self.predicted.size, len(self.places))
        gather_indices[self.places] = np.arange(len(self.places))
        return grad_hidden.take(gather_indices.reshape(self.predicted.shape), axis=0)

    def _softmaxes(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each group's row slice, exponentiated logits, and group and class softmax denominators."""
        for rows, matrix in zip(
            self.parts, np.ascontiguousarray(self.matrices.swapaxes(1, 2)), strict=True
        ):
            exp_logits = _clipped_exp(self.hidden[rows] @ matrix)
            yield rows, exp_logits, exp_logits @ self.halves


def _split_into_tiles(windows: np.ndarray) -> list[np.ndarray]:
    return [
        windows[start : start + _TILE_WINDOWS]
        for start in range(0, len(windows), _TILE_WINDOWS)
    ]


@cache
def _causal_mask(window: int) -> np.ndarray:
    return np.tri(window, dtype=np.float32)


@cache
def _flat_indices(n_rows: int, width: int) -> np.ndarray:
    return np.arange(n_rows * width).reshape(n_rows, width)


def _flatten_leading_dims(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _flat_matmul(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``values @ matrix`` as one large matrix multiplication instead of one per window."""
    return (_flatten_leading_dims(values) @ np.ascontiguousarray(matrix)).reshape(
        *values.shape[:-1], -1
    )


def _row_sums(values: np.ndarray, repeats: int) -> np.ndarray:
    """Return each row's sum ``repeats`` times. A matmul with ones is faster than broadcasting along short rows."""
    return _flat_matmul(values, np.ones((values.shape[-1], repeats), values.dtype))


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)
