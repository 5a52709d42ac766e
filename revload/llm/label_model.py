"""Estimate labeler reliability from agreement between labelers, without ground-truth labels.

This is the one-coin model of Dawid and Skene (1979), fitted by expectation-maximisation. A vote is
1 (positive), -1 (negative) or 0 (abstain). Each labeler has its own probability of being correct
when it votes.
"""

import numpy as np

from revload.llm.logistic import sigmoid

PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 50

# Assume labelers are better than random, which makes the classes identifiable, but never perfect.
RELIABILITY_RANGE = (0.55, 0.98)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy from vote patterns observed ``counts`` times.

    Single-vote patterns are excluded because they carry no information about agreement.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(1000):
        p_positive = posterior(votes, reliabilities)[:, None]
        n_correct = counts @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
        accuracy = (n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(accuracy, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities


def vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    return np.log(reliabilities / (1 - reliabilities))


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of each vote pattern, assuming a uniform prior."""
    return sigmoid(votes @ vote_weights(reliabilities))
