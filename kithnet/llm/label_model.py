"""Estimate the accuracy of noisy labelers from their votes alone.

A vote is 1 (positive), -1 (negative) or 0 (abstain). As in Dawid and Skene (1979), each labeler has
a sensitivity and a specificity, computed over its non-abstaining votes. Expectation-maximisation
finds the MAP estimates under a Beta prior, so a labeler with few votes stays near ``PRIOR_RATE``
and no rate needs clamping.

Examples are grouped, and each group has its own unknown class prior. With a single global prior,
a group of mostly positive examples would make its labelers appear to have low specificity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kithnet.llm.logistic import logit, sigmoid

# Prior value of each rate, and the strength of the prior as a pseudo-count of votes.
PRIOR_RATE, PRIOR_VOTES = 0.9, 20


@dataclass(frozen=True)
class LabelModel:
    """Per-labeler probability of a correct vote on positive and on negative examples."""

    sensitivity: np.ndarray
    specificity: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """Log-likelihood ratios of a positive and a negative vote, one row per labeler."""
        p_given_positive = np.column_stack([self.sensitivity, 1 - self.sensitivity])
        return np.log(
            p_given_positive / np.column_stack([1 - self.specificity, self.specificity])
        )

    def evidence(self, votes: np.ndarray) -> np.ndarray:
        """Return the contribution of each row of ``votes`` to the positive-class log odds."""
        positive_weights, negative_weights = self.weights.T
        return (votes > 0) @ positive_weights + (votes < 0) @ negative_weights


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    group_ids: np.ndarray,
    known_positive: np.ndarray,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit a label model to ``votes``, given each row's example count and group id.

    The class priors are first run to convergence with the labeler rates fixed at ``PRIOR_RATE``,
    which determines which latent class is the positive one.
    """

    def estimate_rate(class_counts: np.ndarray, correct_vote: int) -> np.ndarray:
        correct = class_counts @ (votes == correct_vote)
        total = class_counts @ (votes != 0)
        return (correct + PRIOR_RATE * PRIOR_VOTES) / (total + PRIOR_VOTES)

    model = LabelModel(*np.full((2, votes.shape[1]), PRIOR_RATE))
    posterior = np.full(len(votes), 0.5)
    for update_rates in (False, True):
        delta = np.inf
        while delta > tolerance:
            positives = counts * posterior
            priors = (np.bincount(group_ids, positives) + 1) / (
                np.bincount(group_ids, counts) + 2
            )
            if update_rates:
                model = LabelModel(
                    estimate_rate(positives, 1), estimate_rate(counts - positives, -1)
                )
            log_odds = logit(priors)[group_ids] + model.evidence(votes)
            previous = posterior
            posterior = np.where(known_positive, 1, sigmoid(log_odds))
            delta = np.abs(posterior - previous).max(initial=0)
    return model
