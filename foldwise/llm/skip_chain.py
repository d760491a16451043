"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Chain edges connect adjacent words, and skip edges connect distant, similar words. The resulting
graph has cycles, so both training and inference estimate marginals with loopy belief propagation.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from foldwise.llm.descent import Weights, optimise_with_adam

SKIP_FAMILIES = ("same", "similar")
EDGE_FAMILIES = ("spaced", "joined", *SKIP_FAMILIES)
# Initial penalty for differing labels on a skip edge. Agreement is never rewarded, because a
# frequently repeated word could then be assigned a label without any evidence.
DISAGREEMENT_PENALTY = 9.0
NO_FEATURE = 0
MAX_SWEEPS = 64
# A message has converged when it changes by less than this factor for every label.
CONVERGENCE_THRESHOLD = 1.1
# Minimum fraction of graphs a feature must appear in to get weights. Rarer features would overfit.
MIN_FEATURE_FRACTION = 0.45


class Edges(NamedTuple):
    """Edges that share the potential of a ``family``. Each node appears at most once per side."""

    family: str
    left: np.ndarray
    right: np.ndarray


class Graph(NamedTuple):
    """One row of hashed features per node, and the edges between nodes."""

    features: np.ndarray
    edges: list[Edges]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1)))


def propagate(
    scores: np.ndarray,
    edges: Sequence[Edges],
    potentials: Weights,
    settled: float = CONVERGENCE_THRESHOLD,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Run sum-product message passing, given log scores per node and label.

    A node resends only when an incoming message changes by more than a factor of ``settled``, so
    each document runs only as many sweeps as it needs. Returns the node marginals and, for each
    edge set, the cavity beliefs at both endpoints (beliefs excluding that edge's message).
    """
    beliefs = np.exp(scores - scores.max(axis=1, keepdims=True))
    messages_to_left, messages_to_right = (
        [np.ones((len(e.left), scores.shape[1])) for e in edges] for _ in range(2)
    )
    changed = np.ones(len(scores), bool)

    def send_messages(sources, incoming, potential, targets, outgoing) -> None:
        edge_ids = np.flatnonzero(active[sources])
        message = _normalise_rows(
            (beliefs[sources[edge_ids]] / incoming[edge_ids]) @ potential
        )
        ratio, outgoing[edge_ids] = message / outgoing[edge_ids], message
        beliefs[targets[edge_ids]] *= ratio
        changed[
            targets[edge_ids[((ratio > settled) | (ratio < 1 / settled)).any(axis=1)]]
        ] = True

    for _ in range(MAX_SWEEPS):
        active, changed = changed, np.zeros(len(scores), bool)
        for e, to_left, to_right in zip(
            edges, messages_to_left, messages_to_right, strict=True
        ):
            send_messages(e.left, to_left, potentials[e.family], e.right, to_right)
            send_messages(e.right, to_right, potentials[e.family].T, e.left, to_left)
        if not changed.any():
            break
    else:
        warnings.warn(
            f"some messages still change after {MAX_SWEEPS} sweeps", RuntimeWarning, 2
        )
    cavity_beliefs = [
        (beliefs[e.left] / to_left, beliefs[e.right] / to_right)
        for e, to_left, to_right in zip(
            edges, messages_to_left, messages_to_right, strict=True
        )
    ]
    return _normalise_rows(beliefs), cavity_beliefs


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with unary weights per known feature and pairwise weights per edge family."""

    known: pd.Index
    weights: Weights

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[Graph, np.ndarray]], n_labels: int, epochs: int
    ) -> Self:
        """Maximise the conditional likelihood of each graph's labels."""
        hashes = np.concatenate(
            [pd.unique(graph.features.ravel()) for graph, _ in examples]
        )
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        feature_index = pd.Index(
            unique_hashes[
                (counts >= MIN_FEATURE_FRACTION * len(examples))
                & (unique_hashes != NO_FEATURE)
            ]
        )
        skip_weights = DISAGREEMENT_PENALTY * (np.eye(n_labels) - 1)
        weights = {
            family: skip_weights * (family in SKIP_FAMILIES) for family in EDGE_FAMILIES
        }
        # Unknown features map to the last row, which stays zero.
        model = cls(
            feature_index,
            weights | {"features": np.zeros((len(feature_index) + 1, n_labels))},
        )
        batches = list(examples) * epochs
        optimise_with_adam(
            model.weights,
            lambda batch: model.gradient(*batch),
            batches,
            rate=0.12,
            penalty=5e-6,
        )
        return model

    def _infer(self, graph: Graph):
        feature_ids = self.known.get_indexer(graph.features.ravel()).reshape(
            graph.features.shape
        )
        scores = sum(
            self.weights["features"].take(column, axis=0) for column in feature_ids.T
        )
        potentials = {family: np.exp(self.weights[family]) for family in EDGE_FAMILIES}
        return feature_ids, potentials, *propagate(scores, graph.edges, potentials)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return self._infer(graph)[2]

    def gradient(self, graph: Graph, labels: np.ndarray) -> Weights:
        """Return the gradient of the negative log-likelihood.

        This is the expected minus the observed counts, averaged over the nodes.
        """
        feature_ids, potentials, marginals, cavity_beliefs = self._infer(graph)
        one_hot = np.eye(marginals.shape[1])[labels]
        gradients = {name: np.zeros_like(value) for name, value in self.weights.items()}
        node_ids, template_ids = np.nonzero(feature_ids >= 0)
        for label, residuals in enumerate((marginals - one_hot).T):
            feature_grad = np.bincount(
                feature_ids[node_ids, template_ids],
                residuals[node_ids],
                len(self.known) + 1,
            )
            gradients["features"][:, label] = feature_grad
        for e, (left, right) in zip(graph.edges, cavity_beliefs, strict=True):
            normaliser = ((left @ potentials[e.family]) * right).sum(
                axis=1, keepdims=True
            )
            expected_counts = (left / normaliser).T @ right * potentials[e.family]
            gradients[e.family] += (
                expected_counts - one_hot[e.left].T @ one_hot[e.right]
            )
        for family in SKIP_FAMILIES:
            np.fill_diagonal(gradients[family], 0)
        return {name: grad / max(len(labels), 1) for name, grad in gradients.items()}
