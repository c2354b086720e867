"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Nodes have features, and each edge type has its own potential table: chain edges connect adjacent
nodes and skip edges connect distant mentions of the same word. The resulting graph has cycles, so
marginals are estimated by loopy belief propagation. Node and edge arrays have one row per label.
"""

from typing import NamedTuple

import numpy as np

from salesmart.llm.adam import minimize
from salesmart.llm.arrays import softmax

# Loopy belief propagation is not guaranteed to converge, so cap the number of sweeps.
_MAX_SWEEPS = 100
_TRAINING_SWEEPS = 8
_CONVERGENCE_TOLERANCE = 0.01
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.1


class Graph(NamedTuple):
    """Feature indices by template and node, and a two-row array of endpoints per edge type.

    Within an edge type, a node appears at most once as the earlier endpoint and at most once as
    the later endpoint.
    """

    features: np.ndarray
    edges: tuple[np.ndarray, ...]


class Weights(NamedTuple):
    """Log potentials."""

    of_features: np.ndarray  # shape: (label, feature)
    of_edges: np.ndarray  # shape: (edge type, earlier label, later label)


def _propagate_beliefs(
    graph: Graph, weights: Weights, max_sweeps: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the node log beliefs and, for each edge type, the log messages in both directions.

    Only nodes whose incoming messages recently changed send new ones, so converged regions of the
    graph are skipped and disconnected components never affect each other.
    """
    beliefs = sum(weights.of_features[:, features] for features in graph.features)
    n_labels, n_nodes = beliefs.shape
    messages = [
        np.zeros((2, n_labels, endpoints.shape[1]), beliefs.dtype)
        for endpoints in graph.edges
    ]
    last_updated = np.full(n_nodes, -1)
    for sweep in range(max_sweeps):
        for endpoints, edge_messages, potential in zip(
            graph.edges, messages, np.exp(weights.of_edges)
        ):
            for direction, transition in enumerate((potential.T, potential)):
                active = np.flatnonzero(last_updated[endpoints[direction]] >= sweep - 1)
                senders = endpoints[direction, active]
                receivers = endpoints[1 - direction, active]
                message = np.log(
                    transition
                    @ softmax(
                        beliefs[:, senders] - edge_messages[1 - direction][:, active]
                    )
                )
                message -= message.max(axis=0)
                delta = message - edge_messages[direction][:, active]
                edge_messages[direction][:, active] = message
                beliefs[:, receivers] += delta
                last_updated[
                    receivers[np.abs(delta).max(axis=0) > _CONVERGENCE_TOLERANCE]
                ] = sweep
        if not (last_updated == sweep).any():
            break
    return beliefs, messages


def marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Return the marginal probability of each label at each node."""
    return softmax(_propagate_beliefs(graph, weights, _MAX_SWEEPS)[0])


def loss_gradients(graph: Graph, weights: Weights, labels: np.ndarray) -> Weights:
    """Return the negative log-likelihood gradient for ``labels``: expected minus observed counts."""
    beliefs, messages = _propagate_beliefs(graph, weights, _TRAINING_SWEEPS)
    errors = softmax(beliefs)
    errors[labels, np.arange(len(labels))] -= 1
    gradients = Weights(*map(np.zeros_like, weights))
    for gradient, error in zip(gradients.of_features, errors):
        tiled_error = np.tile(error, len(graph.features))
        gradient += np.bincount(graph.features.ravel(), tiled_error, len(gradient))
    for edge_type, (endpoints, edge_messages) in enumerate(zip(graph.edges, messages)):
        potential = np.exp(weights.of_edges[edge_type])
        earlier_probs, later_probs = (
            softmax(beliefs[:, endpoints[end]] - edge_messages[1 - end])
            for end in (0, 1)
        )
        normalizers = (earlier_probs * (potential @ later_probs)).sum(axis=0)
        gradients.of_edges[edge_type] = potential * (
            (earlier_probs / normalizers) @ later_probs.T
        )
        np.subtract.at(gradients.of_edges[edge_type], tuple(labels[endpoints]), 1)
    return gradients


def train_crf(
    graph: Graph, labels: np.ndarray, *, shape: tuple[int, int], steps: int
) -> Weights:
    """Fit weights by L2-regularized maximum likelihood. ``shape`` is (n_labels, n_features)."""
    edge_weights = np.zeros((len(graph.edges), shape[0], shape[0]), np.float32)
    weights = Weights(np.zeros(shape, np.float32), edge_weights)

    def compute_regularized_gradients() -> list[np.ndarray]:
        gradients = loss_gradients(graph, weights, labels)
        return [
            gradient + _WEIGHT_DECAY * weight
            for gradient, weight in zip(gradients, weights)
        ]

    minimize(weights, compute_regularized_gradients, steps=steps, rate=_LEARNING_RATE)
    return weights
