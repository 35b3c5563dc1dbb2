"""Generative label model for noisy, correlated voters (labelling functions) and few known labels.

A row is either negative or belongs to one of several latent positive classes. Abuse in one language
does not trigger the lexicons of another, so their missing votes must not count as negative
evidence. Given the class, each voter depends on at most one other. The dependency tree maximises
conditional mutual information (Chow and Liu, 1968), so correlated voters are not double-counted.

Expectation maximisation jointly fits the classes, the tree and the firing rates. It only needs the
count of each vote pattern, which Spark aggregates over the whole corpus. See Ratner et al., "Data
programming: creating large training sets, quickly", NeurIPS 2016.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 30


def _add_dummy_root(votes: np.ndarray) -> np.ndarray:
    """Append a dummy voter that never fires, to act as the parent of independent voters."""
    return np.pad(votes.astype(np.int8), ((0, 0), (0, 1)))


def _pairwise_contingency_tables(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Build a weighted contingency table for each class and pair of voters.

    ``result[c, i, j, a, b]`` is the weight in class c of rows where voter i votes a and voter j
    votes b. For smoothing, one pseudo-observation is split across the classes, with its voters
    firing independently at their marginal rates.
    """
    num_classes = len(weights)
    num_voters = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * num_voters)
        .astype(float)
    )
    marginals = (weights.sum(axis=0) @ one_hot + 0.5) / (weights.sum() + 1)
    counts = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
    counts += np.outer(marginals, marginals) / num_classes
    return counts.reshape(num_classes, num_voters, 2, num_voters, 2).transpose(
        0, 1, 3, 2, 4
    )


def _conditional_mutual_information(tables: np.ndarray) -> np.ndarray:
    """Return each voter pair's mutual information given the class, scaled by the row count."""
    totals = tables.sum(axis=(3, 4), keepdims=True)
    expected = (
        tables.sum(axis=4, keepdims=True) * tables.sum(axis=3, keepdims=True) / totals
    )
    return (tables * np.log(tables / expected)).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree rooted at the last voter."""
    root = len(edge_weights) - 1
    parents = np.full(root + 1, root)
    in_tree = np.arange(root + 1) == root
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Pairwise contingency tables per latent class, and each voter's parent in the dependency tree.

    Class 0 is the negative label, and all other classes are positive.
    """

    tables: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        unlabelled_counts: np.ndarray,
        negative_counts: np.ndarray,
        positive_counts: np.ndarray,
        trusted: Sequence[int] = (),
    ) -> LabelModel:
        """Fit the model to the vote patterns in the rows of ``votes`` and their counts per label.

        Each ``trusted`` voter initialises one positive class from the rows it fires on. If none are
        given, all voters are trusted. Labelled rows are optional. They anchor the classes to the
        true labels, so their total weight is scaled to at least that of the unlabelled rows.
        """
        trusted_votes = votes[:, list(trusted) or slice(None)].T
        posteriors = np.vstack([~trusted_votes.any(axis=0), trusted_votes]) + 1e-9
        label_weight = max(
            1.0,
            unlabelled_counts.sum()
            / max(negative_counts.sum() + positive_counts.sum(), 1),
        )
        votes_with_root = _add_dummy_root(votes)
        for _ in range(_ITERATIONS):
            weights = unlabelled_counts * posteriors / posteriors.sum(axis=0)
            weights[0] += label_weight * negative_counts
            weights[1:] += (
                label_weight
                * positive_counts
                * posteriors[1:]
                / posteriors[1:].sum(axis=0)
            )
            tables = _pairwise_contingency_tables(votes_with_root, weights)
            model = cls(
                tables, _maximum_spanning_tree(_conditional_mutual_information(tables))
            )
            posteriors = model.kinds(votes) + 1e-300
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability of a positive label given that it fires."""
        fire_counts = self.tables[:, :-1, -1, 1].sum(axis=2)
        return 1 - fire_counts[0] / fire_counts.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between voters, conditional on the label."""
        tables = np.stack([self.tables[0], self.tables[1:].sum(axis=0)])[:, :-1, :-1]
        covariance = (np.linalg.det(tables) / tables.sum(axis=(3, 4))).sum(axis=0)
        std = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
        return covariance / np.outer(std, std)

    def kinds(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each latent class, indexed by ``[class, row]``."""
        votes = _add_dummy_root(votes)
        log_joint = np.log(self.tables[:, -1, -1].sum(axis=(1, 2)))[:, None] + np.zeros(
            len(votes)
        )
        for voter, parent in enumerate(self.parents[:-1]):
            table = self.tables[:, voter, parent]
            conditional_probs = table / table.sum(axis=1, keepdims=True)
            log_joint += np.log(conditional_probs)[:, votes[:, voter], votes[:, parent]]
        return np.exp(log_joint - np.logaddexp.reduce(log_joint))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of votes."""
        return 1 - self.kinds(votes)[0]
