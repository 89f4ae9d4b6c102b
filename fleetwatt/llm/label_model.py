"""Weak supervision: a label model for noisy labellers that may abstain, and a scorer trained on its soft labels."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

GOOD, ABSTAIN, BAD = -1, 0, 1


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a bad document and each labeller's per-class accuracy, excluding abstentions.

    Votes are assumed independent given the true label (Dawid and Skene, "Maximum likelihood estimation of observer
    error-rates using the EM algorithm", 1979).
    """

    prior: float
    accuracy_on_bad: np.ndarray
    accuracy_on_good: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        iterations: int = 200,
    ) -> "LabelModel":
        """Expectation-maximisation over distinct rows of votes, each with its count and its ``known`` label, if any."""
        voted_bad = votes == BAD
        voted_good = votes == GOOD
        posterior = np.where(
            labels == ABSTAIN, 1 - 0.5 ** voted_bad.sum(axis=1), labels == BAD
        )
        for _ in range(iterations):
            bad_counts = counts * posterior
            good_counts = counts * (1 - posterior)
            # Pseudocounts encode a prior that labellers are better than chance and have a low false positive rate.
            model = cls(
                (bad_counts.sum() + 1) / (counts.sum() + 4),
                (bad_counts @ voted_bad + 1.5)
                / (bad_counts @ (voted_bad | voted_good) + 2),
                (good_counts @ voted_good + 9.5)
                / (good_counts @ (voted_bad | voted_good) + 10),
            )
            posterior = model.posterior(votes, labels)
        return model

    def posterior(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the probability that each document is bad. Known ``labels`` override the votes."""
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        good_vote_weights = np.log((1 - self.accuracy_on_bad) / self.accuracy_on_good)
        log_ratio = (votes == BAD) @ bad_vote_weights + (
            votes == GOOD
        ) @ good_vote_weights
        return np.where(
            labels == ABSTAIN,
            _sigmoid(log_ratio + np.log(self.prior / (1 - self.prior))),
            labels == BAD,
        )


@dataclass(frozen=True)
class LinearScorer:
    """Logistic regression on hashed features. Only features with a nonzero weight are stored."""

    hashes: pd.Index
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        hashes: np.ndarray,
        values: np.ndarray,
        targets: np.ndarray,
        max_features: int = 2000,
        penalty: float = 0.5,
        steps: int = 300,
    ) -> "LinearScorer":
        """Select the features most correlated with the soft ``targets`` and fit them with an L1 ``penalty``.

        The examples form a sparse matrix in coordinate format: ``rows`` and ``hashes`` locate each of the ``values``.
        """
        base_rate = (targets.sum() + 0.1) / (len(targets) + 1)
        columns, unique_hashes = pd.factorize(hashes)
        sum_sq_dev = np.bincount(columns, values * values) - np.bincount(
            columns, values
        ) ** 2 / (len(targets) + 1)
        correlation = np.bincount(
            columns, values * (targets - base_rate)[rows]
        ) / np.sqrt(sum_sq_dev + 4)
        top_features = np.lexsort((unique_hashes, -np.abs(correlation).round(9)))[
            :max_features
        ]
        columns = pd.Index(top_features).get_indexer(columns)
        rows, columns, values = (
            entries[columns >= 0] for entries in (rows, columns, values)
        )

        # Proximal gradient descent with Nesterov momentum and per-weight AdaGrad step sizes.
        weights, velocity, sum_sq_grad = np.zeros((3, len(top_features) + 1))
        weights[-1] = np.log(base_rate / (1 - base_rate))
        for _ in range(steps):
            lookahead = weights + 0.9 * velocity
            errors = (
                _sigmoid(
                    np.bincount(rows, values * lookahead[columns], len(targets))
                    + lookahead[-1]
                )
                - targets
            )
            gradient = np.append(
                np.bincount(columns, values * errors[rows], len(top_features)),
                errors.sum(),
            )
            sum_sq_grad += gradient * gradient
            step_size = 0.3 / np.sqrt(sum_sq_grad + 1)
            new_weights = lookahead - step_size * gradient
            new_weights[:-1] -= new_weights[:-1].clip(
                -step_size[:-1] * penalty, step_size[:-1] * penalty
            )
            weights, velocity = new_weights, new_weights - weights
        nonzero = np.flatnonzero(weights[:-1])
        return cls(
            pd.Index(unique_hashes[top_features[nonzero]]),
            weights[nonzero],
            weights[-1],
        )

    def probabilities(
        self, rows: np.ndarray, hashes: np.ndarray, values: np.ndarray, n_rows: int
    ) -> np.ndarray:
        weights = np.append(self.weights, 0)[self.hashes.get_indexer(hashes)]
        return _sigmoid(np.bincount(rows, values * weights, n_rows) + self.bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
