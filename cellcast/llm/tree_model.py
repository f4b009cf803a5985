"""A tree-structured conditional random field that labels nodes as content or not, with exact sum-product inference.

Each node shares one pairwise potential with its parent. The log potential is 0 if neither is content, and otherwise
linear in the node's features, with one weight column for each of three transitions: *start* (only the node is content),
*leave* (only the parent is content) and *continue* (both are). A root is treated as the child of a non-content node.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cellcast.llm.descent import optimize_adam, sigmoid

_CERTAIN_LOG_ODDS = 100.0
_STEPS = 60
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as per-node arrays of parent index (-1 for a root), depth and features."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @cached_property
    def _levels(self) -> list[np.ndarray]:
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )

    def case_marginals(
        self, weights: np.ndarray, evidence: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return each node's start, leave and continue probabilities, given extra per-node log odds in ``evidence``.

        Messages are passed up from the deepest level and then back down, vectorized over the nodes of each level.
        """
        start_scores, leave_scores, continue_scores = (self.features @ weights).T
        subtree_log_odds = np.zeros(len(self.parents)) + evidence
        for level in reversed(self._levels[1:]):
            content_message = np.logaddexp(
                leave_scores[level], continue_scores[level] + subtree_log_odds[level]
            )
            np.add.at(
                subtree_log_odds,
                self.parents[level],
                content_message
                - np.logaddexp(0, start_scores[level] + subtree_log_odds[level]),
            )
        p_start = sigmoid(start_scores + subtree_log_odds)
        p_continue = sigmoid(continue_scores + subtree_log_odds - leave_scores)
        p_content = p_start.copy()
        p_parent = np.zeros(len(self.parents))
        for level in self._levels[1:]:
            p_parent[level] = p_content[self.parents[level]]
            p_content[level] += p_parent[level] * (p_continue[level] - p_start[level])
        return np.column_stack(
            [
                (1 - p_parent) * p_start,
                p_parent * (1 - p_continue),
                p_parent * p_continue,
            ]
        )

    def content_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each node is content."""
        return self.case_marginals(weights) @ [1.0, 0.0, 1.0]

    def likelihood_gradient(
        self, weights: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient. Labels are 1 (content), -1 (non-content) or 0 (marginalized out)."""
        return self.features.T @ (
            self.case_marginals(weights, _CERTAIN_LOG_ODDS * labels)
            - self.case_marginals(weights)
        )

    def fit(self, labels: np.ndarray, prior: np.ndarray, pull: float) -> np.ndarray:
        """Fit weights to maximize mean log likelihood per tree, with L2 penalty ``pull / 2 * |weights - prior|^2``."""
        weights = prior.copy()
        num_trees = len(self._levels[0])

        def compute_gradients() -> list[np.ndarray]:
            return [
                pull * (weights - prior)
                - self.likelihood_gradient(weights, labels) / num_trees
            ]

        optimize_adam([weights], compute_gradients, _STEPS, _LEARNING_RATE)
        return weights
