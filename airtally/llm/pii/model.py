"""Weak supervision for PII detection: fit a label model by EM and train a span classifier on its soft labels."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from airtally.llm.pii.kinds import PII_KINDS
from airtally.llm.pii.labelers import NUM_FEATURE_BUCKETS, LABELERS

# The log odds of a candidate on which every labeler abstains.
_PRIOR_LOG_ODDS = -1.2
# Prior labeler reliability, and the strength of that prior as a pseudo-count of votes.
_PRESUMED_RELIABILITY, _PRESUMED_VOTES = 0.9, 50
_RELIABILITY_RANGE = (0.5, 0.99)
_EM_STEPS = 100
_TRAINING_STEPS = 150
_L2_PENALTY = 1.0


class Evidence(NamedTuple):
    """Aggregated candidate votes and features. Each row represents ``counts`` equivalent candidates."""

    kinds: np.ndarray
    certain: np.ndarray
    votes: np.ndarray
    features: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over per-kind votes and hashed features, with the reliabilities used to train it."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def probabilities(
        self, kinds: np.ndarray, votes: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each candidate is PII."""
        columns, values = _build_design_matrix(kinds, votes, features)
        return _sigmoid(
            _PRIOR_LOG_ODDS / 2 + (self.weights[columns] * values).sum(axis=1)
        )


def estimate_reliabilities(evidence: Evidence) -> np.ndarray:
    """Estimate the probability that a vote is correct, per kind and labeler (Dawid and Skene, 1979).

    The E-step computes soft labels from the current reliabilities; the M-step scores each labeler
    against those labels. Candidates with only one vote are ignored unless their label is certain.
    """
    shape = (len(PII_KINDS), len(LABELERS))
    is_informative = (np.count_nonzero(evidence.votes, axis=1) > 1) | evidence.certain
    vote_counts = np.abs(evidence.votes) * (evidence.counts * is_informative)[:, None]
    total_votes = np.full(shape, float(_PRESUMED_VOTES))
    np.add.at(total_votes, evidence.kinds, vote_counts)
    reliabilities = np.full(shape, _PRESUMED_RELIABILITY)
    for _ in range(_EM_STEPS):
        labels = compute_soft_labels(evidence, reliabilities)[:, None]
        correct_votes = np.full(shape, _PRESUMED_RELIABILITY * _PRESUMED_VOTES)
        np.add.at(
            correct_votes,
            evidence.kinds,
            vote_counts * np.where(evidence.votes > 0, labels, 1 - labels),
        )
        reliabilities = np.clip(correct_votes / total_votes, *_RELIABILITY_RANGE)
    return reliabilities


def compute_soft_labels(evidence: Evidence, reliabilities: np.ndarray) -> np.ndarray:
    """Return each candidate's PII probability from its votes alone, or 1 if its label is certain."""
    log_odds = _PRIOR_LOG_ODDS + (
        evidence.votes * _log_odds(reliabilities)[evidence.kinds]
    ).sum(axis=1)
    return np.where(evidence.certain, 1.0, _sigmoid(log_odds))


def train_classifier(examples: Evidence, reliabilities: np.ndarray) -> SpanClassifier:
    """Train the span classifier on the soft labels using Adagrad.

    Weights are initialised to, and regularised towards, half the label model's weights. Kinds without
    examples therefore fall back to the label model's decisions, while features can contribute for the rest.
    """
    columns, values = _build_design_matrix(
        examples.kinds, examples.votes, examples.features
    )
    targets = compute_soft_labels(examples, reliabilities)
    sample_weights = 1 + np.log(examples.counts)
    prior_weights = np.concatenate(
        [np.zeros(NUM_FEATURE_BUCKETS), _log_odds(reliabilities).ravel() / 2]
    )
    weights = prior_weights.copy()
    squared_grad_sum = np.ones(len(prior_weights))
    for _ in range(_TRAINING_STEPS):
        errors = sample_weights * (
            _sigmoid(_PRIOR_LOG_ODDS / 2 + (weights[columns] * values).sum(axis=1))
            - targets
        )
        gradient = np.bincount(
            columns.ravel(), (errors[:, None] * values).ravel(), len(weights)
        )
        gradient = gradient + _L2_PENALTY * (weights - prior_weights)
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return SpanClassifier(reliabilities, weights)


def _build_design_matrix(
    kinds: np.ndarray, votes: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    vote_columns = (
        NUM_FEATURE_BUCKETS + kinds[:, None] * len(LABELERS) + np.arange(len(LABELERS))
    )
    return np.hstack([features, vote_columns]), np.hstack(
        [np.ones(features.shape), votes]
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
