"""Estimate the accuracy of heuristic labelling functions from their agreement alone.

Each labelling function votes 1 (good), -1 (junk) or 0 (abstain). Each has its own accuracy when it
votes, and errors are assumed to be independent. Expectation-maximisation estimates the accuracies
(Ratner et al., "Data programming", 2016). It needs only the count of each vote pattern, and the
number of patterns is bounded by the number of labelling functions rather than the corpus size.
"""

from dataclasses import dataclass

import numpy as np

# The prior accuracy of each labelling function, and the weight of that prior as a pseudocount.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
MAX_STEPS, TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and the accuracy of each labelling function."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good, for each row of votes."""
        return sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model to vote patterns (one per row) and the number of texts with each."""
    model = LabelModel(0.5, np.full(votes.shape[1], PRIOR_ACCURACY))
    num_votes = counts @ (votes != 0)
    for _ in range(MAX_STEPS):
        good_counts = counts * model.posterior(votes)
        num_correct = good_counts @ (votes > 0) + (counts - good_counts) @ (votes < 0)
        # Floor accuracy at 0.5: a labelling function may be uninformative, but is never inverted.
        accuracies = np.maximum(
            (num_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (num_votes + PRIOR_VOTES),
            0.5,
        )
        previous = model
        model = LabelModel((good_counts.sum() + 1) / (counts.sum() + 2), accuracies)
        deltas = [
            *(model.accuracies - previous.accuracies),
            model.good_share - previous.good_share,
        ]
        if max(map(abs, deltas)) < TOLERANCE:
            break
    return model


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logit / 2)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
