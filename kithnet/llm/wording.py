"""Model the contribution of word choice to a text's score, beyond what its style explains.

Words are hashed into buckets, and bucket weights are fitted by minimising the pairwise logistic
loss between preferred and rejected texts. There are more buckets than texts, so the weights could
overfit any set of preferences. The L2 penalty is therefore selected on held-out texts, and if
words have no predictive value, every weight stays 0.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from kithnet.llm import arrays, texts
from kithnet.llm.logistic import sigmoid

NUM_BUCKETS = 2**16

_PENALTIES = (16, 4, 1, 1 / 4, 1 / 16)
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class WordFeatures:
    """Sparse features with one L2-normalised row per text, given by its distinct word ``buckets``."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> WordFeatures:
        """Hash each text's words: runs of ASCII letters (lowercased) and non-ASCII characters."""
        data, bounds = texts.newline_terminated_bytes(column)
        data = texts.ascii_lower(data)
        starts, ends = arrays.find_runs(
            (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
        )
        words = texts.Tokens(data, starts, ends, np.searchsorted(starts, bounds))
        keys = np.sort(
            arrays.parent_indices(words.bounds) * NUM_BUCKETS
            + words.hashes.astype(np.uint16)
        )
        keys = keys[arrays.changes(keys)]
        return cls(
            keys.astype(np.uint16),
            np.searchsorted(keys, NUM_BUCKETS * np.arange(len(bounds))),
        )

    def strengths(self, weights: np.ndarray) -> np.ndarray:
        return (
            arrays.sums(weights[self.buckets], self.bounds, np.float64) * self._scales
        )

    def combined(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows."""
        values = np.repeat(row_weights * self._scales, np.diff(self.bounds))
        return np.bincount(self.buckets, values, NUM_BUCKETS)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def _scales(self) -> np.ndarray:
        return 1 / np.sqrt(np.maximum(np.diff(self.bounds), 1))


@dataclass(frozen=True)
class PairwiseComparisons:
    """Winner and loser rows of ``wordings``, with baseline ``margins`` that exclude word features."""

    wordings: WordFeatures
    winner: np.ndarray
    loser: np.ndarray
    margins: np.ndarray

    def among(self, text_mask: np.ndarray) -> PairwiseComparisons:
        pair_mask = text_mask[self.winner] & text_mask[self.loser]
        return PairwiseComparisons(
            self.wordings,
            self.winner[pair_mask],
            self.loser[pair_mask],
            self.margins[pair_mask],
        )

    def loss(self, weights: np.ndarray, penalty: float = 0) -> tuple[float, np.ndarray]:
        """Return the logistic loss with an L2 ``penalty``, and its gradient."""
        scores = self.wordings.strengths(weights)
        margins = self.margins + scores[self.winner] - scores[self.loser]
        residuals = sigmoid(-margins)
        num_texts = len(scores)
        score_grad = np.bincount(self.loser, residuals, num_texts) - np.bincount(
            self.winner, residuals, num_texts
        )
        return (
            np.logaddexp(0, -margins).sum()
            + penalty * _deterministic_dot(weights, weights) / 2,
            self.wordings.combined(score_grad) + penalty * weights,
        )

    def fit(self, penalty: float, initial_weights: np.ndarray) -> np.ndarray:
        return _minimise_lbfgs(
            lambda weights: self.loss(weights, penalty), initial_weights
        )


def fit_word_weights(comparisons: PairwiseComparisons) -> np.ndarray:
    """Fit the bucket weights, selecting the L2 penalty on a held-out third of the texts.

    The penalty is lowered for as long as the validation log-likelihood improves by at least 1.
    """
    is_holdout = (
        arrays.mix64(np.arange(len(comparisons.wordings), dtype=np.uint64)) % 3 == 0
    )
    training = comparisons.among(~is_holdout)
    validation = comparisons.among(is_holdout)
    weights = np.zeros(NUM_BUCKETS)
    best_penalty = None
    for penalty in _PENALTIES:
        candidate_weights = training.fit(penalty, weights)
        if validation.loss(candidate_weights)[0] > validation.loss(weights)[0] - 1:
            break
        weights, best_penalty = candidate_weights, penalty
    return comparisons.fit(best_penalty, weights) if best_penalty else weights


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimise a strongly convex function by L-BFGS, to a gradient max norm of ``tolerance``."""
    (value, grad), history = objective(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while np.abs(grad).max() > tolerance:
        step, alphas = -grad, []
        for dx, dgrad in reversed(history):
            alphas.append(_deterministic_dot(dx, step) / _deterministic_dot(dx, dgrad))
            step = step - alphas[-1] * dgrad
        if history:
            dx, dgrad = history[-1]
            step = (
                step * _deterministic_dot(dx, dgrad) / _deterministic_dot(dgrad, dgrad)
            )
        for dx, dgrad in history:
            step = (
                step
                + (
                    alphas.pop()
                    - _deterministic_dot(dgrad, step) / _deterministic_dot(dx, dgrad)
                )
                * dx
            )

        while (trial := objective(x + step))[0] > value + 1e-4 * _deterministic_dot(
            grad, step
        ):
            step = step / 2
        if trial[0] >= value:
            break
        history.append((step, trial[1] - grad))
        x, (value, grad) = x + step, trial
    return x


def _deterministic_dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product with the same summation order on any machine, unlike a threaded ``@``."""
    return (left * right).sum()
