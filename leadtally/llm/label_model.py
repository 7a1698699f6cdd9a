"""A generative label model over noisy voters (labelling functions), estimated from vote pattern frequencies.

Given the true label, a voter fires with a probability that may also depend on one other voter, its parent. These
dependencies form the forest that maximises conditional mutual information (Chow and Liu, 1968), so correlated voters
are not double-counted. Expectation-maximisation (EM) alternates between fitting the model and updating the posterior
labels. Any known labels stay fixed. Each step needs only one sum per pair of voters as its sufficient statistics.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

MAX_ITERATIONS = 300
MIN_CORRELATION = 0.2

# Prior firing rates for a voter on negative and positive documents, and the weight of each prior as a pseudo-count of
# documents.
PRIOR_RATES = np.array([0.002, 0.1])
PRIOR_DOCS = np.array([20.0, 2.0])

# Maps each row of 0/1 votes to the probability of label 1.
PosteriorFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``rates[label, voter, parent_vote]`` is the probability that a voter fires. Root voters have parent -1.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of 0/1 votes."""
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0)
        fire_probs = self.rates[:, np.arange(votes.shape[1]), parent_votes]
        log_lik_neg, log_lik_pos = np.log(
            np.where(votes, fire_probs, 1 - fire_probs)
        ).sum(axis=2)
        return np.exp(
            -np.logaddexp(
                0, log_lik_neg - log_lik_pos + np.log(1 / self.positive_share - 1)
            )
        )


def pair_counts(
    votes: np.ndarray,
    unlabelled: np.ndarray,
    negative: np.ndarray,
    positive: np.ndarray,
    belief: PosteriorFn | None,
) -> np.ndarray:
    """Count, per label, the documents on which each pair of voters both fire.

    An always-firing voter is appended to provide the marginal counts. Unlabelled documents are split between the
    labels using the posterior function ``belief``, or excluded if it is None.
    """
    doc_counts = np.stack([negative, positive]).astype(float)
    if belief:
        doc_counts += unlabelled * np.stack([1 - belief(votes), belief(votes)])
    augmented_votes = np.column_stack([votes, np.ones(len(votes))])
    return (augmented_votes.T * doc_counts[:, None]) @ augmented_votes


def fit_label_model(
    votes: np.ndarray,
    unlabelled: np.ndarray,
    negative: np.ndarray,
    positive: np.ndarray,
    count_extra_pairs: Callable[
        [PosteriorFn | None], np.ndarray | float
    ] = lambda belief: 0.0,
) -> LabelModel:
    """Fit the model from 0/1 vote patterns and each pattern's unlabelled, negative and positive document counts.

    ``count_extra_pairs`` returns the :func:`pair_counts` of any additional rows and may be expensive. It is called
    again each time the inner loop converges, until its result stops changing (incremental EM; Neal and Hinton, 1998).

    ``accuracies`` holds the probability that a document is positive given that a voter fires. ``correlations`` holds
    the pairwise voter correlations conditional on the label.
    """
    count_pairs = partial(pair_counts, votes, unlabelled, negative, positive)
    labelled_counts = count_pairs(None) + count_extra_pairs(None)
    posterior = (
        _m_step(labelled_counts).posterior
        if labelled_counts[:, -1, -1].all()
        else _initial_posterior
    )
    extra_counts = count_extra_pairs(posterior)
    for _ in range(MAX_ITERATIONS):
        for _ in range(MAX_ITERATIONS):
            model = _m_step(count_pairs(posterior) + extra_counts)
            previous_posterior = posterior
            posterior = model.posterior
            if np.allclose(previous_posterior(votes), posterior(votes), atol=1e-5):
                break
        previous_extra_counts = extra_counts
        extra_counts = count_extra_pairs(posterior)
        if np.allclose(previous_extra_counts, extra_counts, rtol=1e-3, atol=0.1):
            break
    return model


def _initial_posterior(votes: np.ndarray) -> np.ndarray:
    return 1 - 0.5 ** votes.sum(axis=1)


def _m_step(counts: np.ndarray) -> LabelModel:
    """Estimate the most probable model parameters from the given :func:`pair_counts`."""
    n_ij = counts[:, :-1, :-1]
    n_i = counts[:, :-1, -1:]
    n_j = counts[:, -1:, :-1]
    n_docs = counts[:, -1:, -1:]
    joint = np.moveaxis(
        np.array([[n_docs - n_i - n_j + n_ij, n_j - n_ij], [n_i - n_ij, n_ij]]), 2, 0
    ).clip(0)
    totals, n_fired = n_docs[:, 0, 0], n_i[:, :, 0]
    covariance = (
        joint[:, 1, 1]
        - n_fired[:, :, None] * n_fired[:, None] / totals.clip(1e-9)[:, None, None]
    ).sum(axis=0)
    std_dev = np.sqrt(covariance.diagonal().clip(1e-9))
    correlations = covariance / np.outer(std_dev, std_dev)
    parents = _fit_dependency_forest(joint, correlations >= MIN_CORRELATION)

    marginal_rates = (n_fired + (PRIOR_DOCS * PRIOR_RATES)[:, None]) / (
        totals + PRIOR_DOCS
    )[:, None]
    parent_joint = joint[..., np.arange(len(parents)), parents]
    conditional_rates = (parent_joint[:, 1] + marginal_rates[:, None]) / (
        parent_joint.sum(axis=1) + 1
    )
    rates = np.where(
        parents >= 0, conditional_rates, marginal_rates[:, None]
    ).transpose(0, 2, 1)

    class_priors = (totals + PRIOR_DOCS) / (totals + PRIOR_DOCS).sum()
    accuracies = class_priors[1] * marginal_rates[1] / (class_priors @ marginal_rates)
    return LabelModel(class_priors[1], parents, rates, accuracies, correlations)


def _fit_dependency_forest(joint: np.ndarray, allowed_edges: np.ndarray) -> np.ndarray:
    """Return each voter's parent, given the counts ``joint[label, vote_i, vote_j, voter_i, voter_j]``.

    An edge's log-likelihood gain must exceed the Bayesian information criterion penalty for its two parameters. It must
    also be in ``allowed_edges``, because weak edges could explain away the voter agreement that identifies the label.
    """
    joint = joint + 1e-9
    totals = joint.sum(axis=(1, 2), keepdims=True)
    expected = (
        joint.sum(axis=2, keepdims=True) * joint.sum(axis=1, keepdims=True) / totals
    )
    gain = (joint * np.log(joint / expected)).sum(axis=(0, 1, 2)) - np.log(
        totals[..., 0, 0].sum() + 2
    )

    parents = np.full(len(gain), -1)
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        voter = np.flatnonzero(unvisited)[best_gain[unvisited].argmax()]
        unvisited[voter] = False
        improved = unvisited & allowed_edges[voter] & (gain[voter] > best_gain)
        parents[improved], best_gain[improved] = voter, gain[voter, improved]
    return parents
