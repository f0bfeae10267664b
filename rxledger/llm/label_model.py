"""Generative label model for noisy, correlated labeling functions (LFs).

Every vote depends on the latent label, and each LF may also depend on one other LF. These
dependencies form the tree with maximum conditional mutual information (Chow and Liu, 1968), so
redundant LFs are not double-counted. Expectation-maximization (EM) jointly fits the tree and the
vote probabilities from the counts of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

from rxledger.llm.linear_models import sigmoid

# Pseudocount added to each contingency table cell to avoid zero probabilities.
_SMOOTHING = 0.05

# When both classes have labels, the total unlabeled weight is capped at this plus 10% of the labels.
_FREE_SAY = 50


@dataclass(frozen=True)
class LabelModel:
    """`together[label, i, j, a, b]` counts the documents where LF i votes a and LF j votes b."""

    together: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        unlabeled: np.ndarray,
        labeled: np.ndarray,
        n_iter: int = 50,
    ) -> "LabelModel":
        """Fit the model to `votes`, a 0/1 matrix of distinct vote patterns.

        For each pattern, `unlabeled` counts the documents without a label and `labeled` counts
        those labeled 0 and 1. Labels are optional, but the more there are, the lower the relative
        weight of the unlabeled documents, which on their own may cluster by a confounder such as
        language.

        Early in fitting, dependence between LFs looks the same as agreement due to the label. EM is
        therefore restarted with increasing edge limits, and the fit with the best penalized
        likelihood is returned.
        """
        if labeled.any(axis=0).all():
            unlabeled = unlabeled * min(
                1, (_FREE_SAY + labeled.sum() / 10) / max(unlabeled.sum(), 1)
            )

        def score_model(model: LabelModel) -> float:
            log_joint = model._log_joint(votes)
            log_likelihood = (
                unlabeled @ np.logaddexp(*log_joint) + (labeled.T * log_joint).sum()
            )
            n_edges = (model.parents != np.arange(len(model.parents))).sum()
            return log_likelihood - n_edges * _bic_edge_penalty(model.together)

        models = (
            cls._climb(votes, unlabeled, labeled, max_edges, n_iter)
            for max_edges in (0, 1, 2, 4, 8)
        )
        return max(models, key=score_model)

    @classmethod
    def _climb(
        cls,
        votes: np.ndarray,
        unlabeled: np.ndarray,
        labeled: np.ndarray,
        max_edges: int,
        n_iter: int,
    ) -> "LabelModel":
        """Run EM, allowing at most `max_edges` dependencies in the first half of the iterations."""
        n_lfs = votes.shape[1]
        # Initialize so that two positive votes put the probability of label 1 above 0.5.
        probs = (labeled[:, 1] + 1 - 0.6 ** votes.sum(axis=1)) / (
            labeled.sum(axis=1) + 1
        )
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_lfs)
        for step in range(n_iter):
            counts = labeled + unlabeled[:, None] * np.stack([1 - probs, probs], axis=1)
            tables = np.stack(
                [one_hot.T @ (one_hot * weight[:, None]) for weight in counts.T]
            )
            pair_counts = tables.reshape(2, n_lfs, 2, n_lfs, 2).swapaxes(2, 3)
            model = cls(
                pair_counts,
                _dependency_tree(pair_counts, max_edges if 2 * step < n_iter else None),
            )
            probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of `votes`."""
        log_negative, log_positive = self._log_joint(votes)
        return sigmoid(log_positive - log_negative)

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of `votes`."""
        lf_ids = np.arange(len(self.parents))
        tables = self.together[:, self.parents, lf_ids]
        is_root = self.parents == lf_ids
        tables[:, is_root] = tables[:, is_root].sum(axis=2, keepdims=True)
        prior = (self._class_sizes + 1) / (self._class_sizes.sum() + 2)
        # Smooth in proportion to the class prior so that an unseen vote carries no evidence.
        tables = tables + _SMOOTHING * prior[:, None, None, None]
        log_probs = np.log(tables / tables.sum(axis=3, keepdims=True))
        return np.log(prior)[:, None] + log_probs[
            :, lf_ids, votes[:, self.parents], votes
        ].sum(axis=2)

    @property
    def accuracies(self) -> np.ndarray:
        """Fraction of each LF's positive votes that are correct, or 0.5 if it never fires."""
        positives = np.diagonal(self.together[..., 1, 1], axis1=1, axis2=2) + _SMOOTHING
        return positives[1] / positives.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LFs after controlling for the label."""
        observed = self.together[..., 1, 1]
        positives = np.diagonal(observed, axis1=1, axis2=2)
        expected = (
            positives[:, :, None]
            * positives[:, None]
            / (self._class_sizes[:, None, None] + 1e-9)
        )
        covariance = (observed - expected).sum(axis=0)
        std = np.sqrt(np.maximum(np.diagonal(covariance), 1e-9))
        return covariance / np.outer(std, std)

    @property
    def _class_sizes(self) -> np.ndarray:
        return self.together[:, 0, 0].sum(axis=(1, 2))


def _bic_edge_penalty(pair_counts: np.ndarray) -> float:
    """Return the Bayesian information criterion (BIC) penalty for an edge's two parameters."""
    return np.log(2 + pair_counts[:, 0, 0].sum())


def _dependency_tree(pair_counts: np.ndarray, max_edges: int | None) -> np.ndarray:
    """Return each LF's parent in the Chow-Liu tree, or its own index if the edge is too weak."""
    observed = pair_counts + 1e-9
    expected = observed.sum(axis=3, keepdims=True) * observed.sum(axis=4, keepdims=True)
    expected /= observed.sum(axis=(3, 4), keepdims=True)
    gain = (observed * np.log(observed / expected)).sum(axis=(0, 3, 4))
    parents, edges = np.arange(len(gain)), []
    in_tree = parents == 0
    while not in_tree.all():
        candidate_gains = np.where(np.outer(in_tree, ~in_tree), gain, -np.inf)
        parent, child = np.unravel_index(
            candidate_gains.argmax(), candidate_gains.shape
        )
        in_tree[child] = True
        edges.append((gain[parent, child], parent, child))
    for edge_gain, parent, child in sorted(edges, reverse=True)[:max_edges]:
        if edge_gain > _bic_edge_penalty(pair_counts):
            parents[child] = parent
    return parents
