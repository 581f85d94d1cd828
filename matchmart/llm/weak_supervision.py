"""Weak supervision from labeling functions, without ground truth (Dawid and Skene; Ratner et al.).

Both training stages take the distinct combinations of votes and features, with a candidate count
for each. These counts are sufficient statistics for the models, and their table is bounded in size.
"""

import numpy as np

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
# Labeling functions are assumed to be better than random, but never perfect.
_RELIABILITY_BOUNDS = (0.6, 0.99)
# Probability that a candidate is positive when every labeling function abstains.
_NO_VOTE_PRIOR = 0.03
_MAX_STEPS, _TOLERANCE = 1000, 1e-9


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, by expectation-maximisation.

    Assumes independent errors and balanced classes among candidates with votes. A single vote
    carries no information about accuracy, so only patterns with multiple votes are used.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        posterior = _logistic(votes @ logit(reliabilities))[:, None]
        n_correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        estimates = (n_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ abs(votes) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimates.clip(*_RELIABILITY_BOUNDS)
        if abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def train_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft labels and return the intercept, vote and feature weights.

    An L2 penalty shrinks the weights towards those of the label model, which dominates when there
    are few candidates. With more data, the features generalise to candidates with few votes.
    """
    labels = np.where(
        votes.any(axis=1), _logistic(votes @ logit(reliabilities)), _NO_VOTE_PRIOR
    )
    inputs = np.hstack((np.ones((len(votes), 1)), votes, features))
    intercept = logit(_NO_VOTE_PRIOR)
    prior = np.concatenate(
        ([intercept], logit(reliabilities) - intercept, np.zeros(features.shape[1]))
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights
        cross_entropy = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return cross_entropy + ((weights - prior) ** 2).sum() / 2

    weights = prior
    for _ in range(_MAX_STEPS):
        predicted = _logistic(inputs @ weights)
        gradient = inputs.T @ (counts * (predicted - labels)) + weights - prior
        hessian = inputs.T * (counts * predicted * (1 - predicted)) @ inputs + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if abs(step).max() < _TOLERANCE:
            break
    return weights
