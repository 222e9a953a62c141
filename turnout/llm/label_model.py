"""Estimate the reliability of weak labelers from their agreement alone, using expectation-maximisation.

When it does not abstain, each labeler is correct with its own probability, independently of the others. This is the
one-coin variant of the Dawid and Skene (1979) model, as used for data programming by Ratner et al. (2016).
"""

import numpy as np

from turnout.errors import ConvergenceError
from turnout.llm.training import sigmoid

# Prior reliability of each labeler and its weight as a pseudo-count of votes. The prior dominates when data is sparse.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
# Clip estimates so that no labeler is treated as perfect or as worse than chance, which would invert its votes.
LEAST_RELIABILITY, MOST_RELIABILITY = 0.5, 0.995
TOLERANCE = 1e-7
MAX_STEPS = 1_000_000


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate each labeler's accuracy from the distinct rows of ``votes`` (1, -1 or 0) and their ``counts``.

    Rows with a single vote carry no agreement signal and are ignored. Otherwise they would be scored against the
    ``prior`` alone, penalising the very labelers that detect the rare true spans.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    total_votes = counts @ np.abs(votes) + PRIOR_VOTES
    for _ in range(MAX_STEPS):
        posterior = sigmoid(log_odds(prior) + votes @ log_odds(reliabilities))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimates = np.clip(
            (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / total_votes,
            LEAST_RELIABILITY,
            MOST_RELIABILITY,
        )
        if np.abs(estimates - reliabilities).max() < TOLERANCE:
            return estimates
        reliabilities = estimates
    raise ConvergenceError(
        f"the labelers' reliabilities did not settle in {MAX_STEPS} steps"
    )
