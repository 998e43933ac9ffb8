"""Batched sum-product inference and training for a tree-structured conditional random field."""

from dataclasses import dataclass

import numpy as np

from vitalsieve.llm.batches import lengths_to_offsets

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0
_NODE_WEIGHT = 0.3


class Forest:
    """A batch of trees with feature ids per node. A root has depth 0, and its parent is ignored."""

    def __init__(
        self, parents: list[int], depths: list[int], features: list[list[int]]
    ):
        self.parents = np.array(parents, np.int64)
        self.owners = np.repeat(
            np.arange(len(features)), [len(ids) for ids in features]
        )
        self.feature_ids = np.array(
            [feature_id for ids in features for feature_id in ids], np.int64
        )
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, lengths_to_offsets(np.bincount(depths))[1:-1]
        )


@dataclass(frozen=True)
class TreeModel:
    """The parameters of a tree CRF.

    ``weights[s, f]`` is the weight of feature ``f`` in state ``s``, and ``edges[a, b]`` is the
    transition score from parent state ``a`` to child state ``b``.
    """

    weights: np.ndarray
    edges: np.ndarray

    def node_scores(self, forest: Forest) -> np.ndarray:
        """Compute the unary score of each state at each node from the node's own features."""
        num_nodes = len(forest.parents)
        scores = [
            np.bincount(forest.owners, row[forest.feature_ids], num_nodes)
            for row in self.weights
        ]
        return np.stack(scores, axis=1).astype(float)

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the expected count of each parent-child state pair."""
        subtree_scores = self.node_scores(forest)

        # Upward pass: each node sends its parent the score of its subtree for each parent state.
        conditionals = []
        for nodes in reversed(forest.levels):
            conditional, message = _softmax(self.edges + subtree_scores[nodes, None, :])
            np.add.at(subtree_scores, forest.parents[nodes], message)
            conditionals.append(conditional)

        # Downward pass: parent marginals propagate the evidence from the rest of the tree.
        marginals = np.empty_like(subtree_scores)
        expected_pairs = np.zeros_like(self.edges)
        marginals[forest.roots] = _softmax(subtree_scores[forest.roots])[0]
        for nodes, conditional in zip(forest.levels, reversed(conditionals)):
            joint = marginals[forest.parents[nodes], :, None] * conditional
            marginals[nodes] = joint.sum(axis=1)
            expected_pairs += joint.sum(axis=0)
        return marginals, expected_pairs


def fit_tree_model(
    forest: Forest, labels: np.ndarray, num_features: int, edge_mask: np.ndarray
) -> TreeModel:
    """Fit a model by maximising the L2-regularised log-likelihood of ``labels`` with Adam.

    The objective includes an independent per-node likelihood term, and transition scores outside
    ``edge_mask`` are fixed at 0. Otherwise, a node that simply inherits its parent's label could
    slightly underweight its true state, and thousands of such nodes would flip an entire subtree.
    """
    num_states = len(edge_mask)
    observed = np.eye(num_states)[labels]
    children = np.delete(np.arange(len(labels)), forest.roots)
    observed_pairs = observed[forest.parents[children]].T @ observed[children]

    parameters = np.zeros((num_states, num_features + num_states))
    model = TreeModel(parameters[:, :num_features], parameters[:, num_features:])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        marginals, expected_pairs = model.infer(forest)
        unary_probs = _softmax(model.node_scores(forest))[0]
        feature_gradient = [
            np.bincount(forest.feature_ids, errors[forest.owners], num_features)
            for errors in (
                observed - marginals + _NODE_WEIGHT * (observed - unary_probs)
            ).T
        ]
        edge_gradient = (observed_pairs - expected_pairs) * edge_mask
        gradient = (
            np.hstack([feature_gradient, edge_gradient]) - _L2_PENALTY * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        parameters += (
            learning_rate * first_moment / np.sqrt(second_moment * (1 - 0.9**step) + 1)
        )
    return model


def _softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``scores`` along the last axis."""
    max_scores = scores.max(axis=-1, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    totals = exp_scores.sum(axis=-1, keepdims=True)
    return exp_scores / totals, (max_scores + np.log(totals))[..., 0]
