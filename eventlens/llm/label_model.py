"""A generative label model for weak supervision, fitted by expectation maximization (EM).

Each voter is a noisy labelling function that votes positive or abstains. Given the latent label, it
depends on at most one other voter. The dependency tree maximizes conditional mutual information
(Friedman, Geiger and Goldszmidt, "Bayesian Network Classifiers", 1997), so correlated voters are
not double-counted.
"""

from dataclasses import dataclass, field, replace

import numpy as np

# Prior probabilities of labels 0 and 1, over all rows and over rows where a voter fires, and the
# strength of those priors as a pseudocount of rows.
_CLASS_PRIORS = np.array([0.9, 0.1])
_VOTE_PRIORS = np.array([0.1, 0.9])
_PRIOR_PSEUDOCOUNT = 4.0

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model of the votes.

    `joint[label, i, j, a, b]` is P(voter i = a, voter j = b | label).
    """

    shares: np.ndarray
    joint: np.ndarray
    parents: np.ndarray  # the root of the tree is its own parent
    labelled: dict[tuple, list[int]] = field(
        default_factory=dict
    )  # label counts by vote pattern

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit to distinct rows of 0/1 `votes`, weighted by `counts`; unknown `labels` are NaN."""
        one_hot = np.stack((1 - votes, votes), axis=2).astype(float)
        coverage = (np.einsum("p,pi->i", counts, votes) + 0.01) / (counts.sum() + 1)
        prior_rates = np.minimum(np.outer(_VOTE_PRIORS / _CLASS_PRIORS, coverage), 0.9)
        prior = np.stack((1 - prior_rates, prior_rates), axis=2)
        prior_joint = _PRIOR_PSEUDOCOUNT * np.einsum("yia,yjb->yijab", prior, prior)
        posterior = np.where(votes.sum(axis=1) > 1, 0.99, 0.01)
        for _ in range(_MAX_ITERATIONS):
            soft_labels = np.where(np.isnan(labels), posterior, labels)
            weights = np.stack((1 - soft_labels, soft_labels)) * counts
            joint = np.einsum(
                "ypia,pjb->yijab", weights[:, :, None, None] * one_hot, one_hot
            )
            totals = weights.sum(axis=1)
            joint = (joint + prior_joint) / (totals + _PRIOR_PSEUDOCOUNT).reshape(
                2, 1, 1, 1, 1
            )
            class_probs = (totals + _PRIOR_PSEUDOCOUNT * _CLASS_PRIORS) / (
                totals.sum() + _PRIOR_PSEUDOCOUNT
            )
            model = cls(
                class_probs,
                joint,
                _maximum_spanning_tree(_mutual_information(class_probs, joint)),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if (
                np.abs(posterior - prev_posterior).max(initial=0)
                < _CONVERGENCE_TOLERANCE
            ):
                break
        labelled = {}
        for row in np.flatnonzero(~np.isnan(labels)):
            labelled.setdefault(tuple(votes[row].tolist()), [0, 0])[
                int(labels[row])
            ] += counts[row]
        return replace(model, labelled=labelled)

    @property
    def vote_rates(self) -> np.ndarray:
        """Vote probability by [label, voter]: false positive rate for 0, sensitivity for 1."""
        return np.einsum("yiib->yi", self.joint[:, :, :, 1])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of `votes`.

        A tree cannot capture every dependency, so its estimate is updated with the label counts
        observed for the same vote pattern.
        """
        log_odds = np.full(len(votes), np.log(self.shares[1] / self.shares[0]))
        for voter, parent in enumerate(self.parents):
            pair_joint = self.joint[:, voter, parent]
            if voter == parent:
                likelihoods = pair_joint.sum(axis=2)[:, votes[:, voter]]
            else:
                conditional = pair_joint / pair_joint.sum(axis=1, keepdims=True)
                likelihoods = conditional[:, votes[:, voter], votes[:, parent]]
            log_odds += np.log(likelihoods[1] / likelihoods[0])
        label_counts = [self.labelled.get(tuple(row), (0, 0)) for row in votes.tolist()]
        negatives, positives = np.reshape(label_counts, (-1, 2)).T
        return (_PRIOR_PSEUDOCOUNT * logistic(log_odds) + positives) / (
            _PRIOR_PSEUDOCOUNT + negatives + positives
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _mutual_information(class_probs: np.ndarray, joint: np.ndarray) -> np.ndarray:
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    return np.einsum(
        "y,yijab->ij", class_probs, joint * np.log(joint / marginal_product)
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree (Prim's algorithm from voter 0)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, voter = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[voter], in_tree[voter] = parent, True
    return parents
