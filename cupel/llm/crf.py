"""A binary linear-chain conditional random field, vectorized over a batch of sequences.

Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with unary scores ``features @ weights`` for label 1, and ``transitions[a, b]`` for adjacent labels a, b.

    Sequences are concatenated: sequence ``c`` spans the rows of ``features`` from ``bounds[c]`` to ``bounds[c + 1]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        l2_penalty: float = 1.0,
        steps: int = 150,
    ) -> "ChainCrf":
        """Maximize the L2-regularized conditional log-likelihood of ``labels`` using Adam."""
        successor_indices = np.setdiff1d(np.arange(len(labels)), bounds)
        observed_pairs = np.bincount(
            2 * labels[successor_indices - 1] + labels[successor_indices], minlength=4
        )
        parameters = np.zeros(features.shape[1] + 4)
        momentum = np.zeros_like(parameters)
        variance = np.zeros_like(parameters)
        for step in range(1, steps + 1):
            model = cls(parameters[:-4], parameters[-4:].reshape(2, 2))
            unary, forward, backward = model._messages(features, bounds)
            errors = labels - _sigmoid(unary + forward + backward)
            pair_probs = model._pair_marginals(
                (unary + forward)[successor_indices - 1],
                (unary + backward)[successor_indices],
            )
            gradient = (
                np.append(errors @ features, observed_pairs - pair_probs.sum(axis=1))
                - l2_penalty * parameters
            )
            momentum = 0.9 * momentum + 0.1 * gradient
            variance = 0.9 * variance + 0.1 * gradient**2
            learning_rate = 0.1 * (1 - step / (steps + 1))
            parameters = parameters + learning_rate * momentum / (
                np.sqrt(variance * (1 - 0.9**step)) + 1e-9
            )
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given the whole sequence."""
        return _sigmoid(sum(self._messages(features, bounds)))

    def _messages(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run forward-backward and return the unary scores, forward messages and backward messages as log-odds."""
        unary = features @ self.weights
        forward = np.zeros(len(unary))
        backward = np.zeros(len(unary))
        starts, ends = bounds[:-1], bounds[1:] - 1
        for offset in range(1, np.diff(bounds).max(initial=0)):
            is_long_enough = ends - starts >= offset
            starts = starts[is_long_enough]
            ends = ends[is_long_enough]
            indices = starts + offset
            forward[indices] = _compute_message(
                unary[indices - 1] + forward[indices - 1], self.transitions
            )
            indices = ends - offset
            backward[indices] = _compute_message(
                unary[indices + 1] + backward[indices + 1], self.transitions.T
            )
        return unary, forward, backward

    def _pair_marginals(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the probabilities of adjacent labels 00, 01, 10 and 11, given the log-odds from each side."""
        scores = np.stack(
            [np.zeros_like(left), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        exp_scores = np.exp(scores - scores.max(axis=0))
        return exp_scores / exp_scores.sum(axis=0)


def _compute_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    score_0, score_1 = (
        np.logaddexp(transitions[0, label], transitions[1, label] + log_odds)
        for label in (0, 1)
    )
    return score_1 - score_0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
