"""Generative label model that combines noisy voters (labelling functions) into soft labels.

As in data programming (Ratner et al., 2016), the true label is latent and voter accuracies are
estimated from their agreement. Voters that are correlated beyond what the label explains would be
double-counted, so each may also depend on one other voter. These dependencies are learned as the
tree that maximises mutual information conditional on the label (Chow and Liu, 1968).
"""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 30
_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured model of the joint distribution of the label and the votes.

    ``joint[y, a, b, i, j]`` is the probability of label y, vote a by voter i and vote b by voter j.
    ``parents`` holds each voter's parent in the dependency tree; the first voter is the root. A
    voter either votes for its label in ``sides`` or abstains.
    """

    sides: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> "LabelModel":
        """Fit by expectation maximisation over the distinct vote patterns and their counts.

        Posteriors are initialised from the majority vote. Known ``labels`` (NaN elsewhere) are held
        fixed and upweighted to match all unlabelled rows, so a larger corpus cannot dominate them.
        """
        is_labelled = ~np.isnan(labels)
        labelled_weight = max(
            1, counts[~is_labelled].sum() / max(1, counts[is_labelled].sum())
        )
        weights = counts * np.where(is_labelled, labelled_weight, 1)
        posteriors = 0.5 + 0.5 * np.tanh(votes @ (2 * polarities - 1) - 1)
        for _ in range(_ITERATIONS):
            posteriors = np.where(is_labelled, labels, posteriors)
            joint = _joint_distribution(
                votes, np.stack([1 - posteriors, posteriors]) * weights
            )
            model = cls(
                polarities,
                joint,
                _maximum_spanning_tree(_conditional_mutual_information(joint)),
            )
            posteriors = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        voters = np.arange(len(self.parents))
        pair_probs = self.joint[:, votes, votes[:, self.parents], voters, self.parents]
        parent_probs = self.joint.sum(axis=1)[
            :, votes[:, self.parents], voters, self.parents
        ]
        log_probs = np.log(pair_probs / parent_probs)[:, :, 1:].sum(axis=2) + np.log(
            parent_probs[:, :, 0]
        )
        return 0.5 + 0.5 * np.tanh((log_probs[1] - log_probs[0]) / 2)

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each voter is correct when it does not abstain."""
        vote_probs = self.joint[:, 1].sum(axis=1).diagonal(axis1=1, axis2=2)
        return np.choose(self.sides, vote_probs) / vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between voters, controlling for the label."""
        vote_probs = self.joint[:, 1].sum(axis=1)
        expected = (
            vote_probs * vote_probs.transpose(0, 2, 1) / self.joint.sum(axis=(1, 2))
        )
        covariances = (self.joint[:, 1, 1] - expected).sum(axis=0)
        return covariances / np.sqrt(
            np.outer(covariances.diagonal(), covariances.diagonal())
        )


def _joint_distribution(votes: np.ndarray, weights_by_label: np.ndarray) -> np.ndarray:
    outcomes = np.stack([1 - votes, votes]).astype(float)
    counts = np.einsum(
        "yn,ani,bnj->yabij", weights_by_label, outcomes, outcomes, optimize=True
    )
    counts += _PSEUDO_COUNT
    return counts / counts.sum(axis=(0, 1, 2))


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    marginal_i, marginal_j, prior = (
        joint.sum(axis=axes, keepdims=True) for axes in (2, 1, (1, 2))
    )
    return (joint * np.log(joint * prior / (marginal_i * marginal_j))).sum(
        axis=(0, 1, 2)
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm from node 0."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, node = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[node], in_tree[node] = parent, True
    return parents
