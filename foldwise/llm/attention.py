"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels are only available at document level. The model encodes each passage, pools the encodings
using learned attention weights, and scores the pooled vector.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from foldwise.llm.descent import Weights, optimise_with_adam
from foldwise.llm.passages import (
    PASSAGE_WORDS,
    N_STYLE_FEATURES,
    WORD_HASH_BUCKETS,
    PassageBags,
)

ENCODING_DIM = 16
GATE_DIM = 8
BATCH_DOCUMENTS = 64


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class AttentionOutput(NamedTuple):
    """Forward-pass outputs. ``pooled`` and ``scores`` are per document, the rest per passage."""

    style: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Gated-attention document classifier with a fixed size of about 2 MB."""

    weights: Weights
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> Self:
        """Create a randomly initialised model that scores every document 0.5."""
        rng = np.random.default_rng(seed)
        weights = {
            "style": rng.normal(0, 0.05, (N_STYLE_FEATURES, ENCODING_DIM)),
            "words": np.zeros((WORD_HASH_BUCKETS, ENCODING_DIM)),
            "offset": np.zeros(ENCODING_DIM),
            "content": rng.normal(0, 0.25, (ENCODING_DIM, GATE_DIM)),
            "gate": rng.normal(0, 0.25, (ENCODING_DIM, GATE_DIM)),
            "attention": rng.normal(0, 0.1, GATE_DIM),
            "score": np.zeros(ENCODING_DIM),
            "bias": np.zeros(1),
        }
        return cls(weights, np.zeros(N_STYLE_FEATURES), np.ones(N_STYLE_FEATURES))

    @classmethod
    def fit(cls, bags: PassageBags, labels: np.ndarray, steps: int, seed: int) -> Self:
        """Jointly train the encoder, attention and output layers on document-level log loss."""
        scale = bags.style.std(axis=0) + 0.05
        model = cls(cls.untrained(seed).weights, bags.style.mean(axis=0), scale)
        batches = np.random.default_rng(seed).integers(
            len(labels), size=(steps, BATCH_DOCUMENTS)
        )

        def compute_batch_gradient(doc_indices: np.ndarray) -> Weights:
            return model.gradient(bags.take(doc_indices), labels[doc_indices])

        optimise_with_adam(
            model.weights, compute_batch_gradient, batches, rate=0.02, penalty=1e-4
        )
        return model

    def read(self, bags: PassageBags) -> AttentionOutput:
        """Run the forward pass: encode passages, apply attention pooling and score documents."""
        w = self.weights
        style = (bags.style - self.centre) / self.scale
        embeddings = (
            sum(w["words"].take(column, axis=0) for column in bags.slots.T)
            / PASSAGE_WORDS
        )
        encoded = np.tanh(style @ w["style"] + embeddings + w["offset"])
        content = np.tanh(encoded @ w["content"])
        gate = _sigmoid(encoded @ w["gate"])
        exp_logits = np.exp((content * gate) @ w["attention"])
        attention = exp_logits / bags.spread(bags.sums(exp_logits))
        pooled = bags.sums(attention[:, None] * encoded)
        scores = _sigmoid(pooled @ w["score"] + w["bias"])
        return AttentionOutput(style, encoded, content, gate, attention, pooled, scores)

    def gradient(self, bags: PassageBags, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean log loss with respect to each weight."""
        w, out = self.weights, self.read(bags)
        d_logits = (out.scores - labels) / len(labels)
        d_passage_logits = bags.spread(d_logits) * out.attention
        d_attn_logits = d_passage_logits * (
            (out.encoded - bags.spread(out.pooled)) @ w["score"]
        )
        d_gated = np.outer(d_attn_logits, w["attention"]) * out.gate
        d_content = d_gated * (1 - out.content**2)
        d_gate = d_gated * out.content * (1 - out.gate)
        d_input = (1 - out.encoded**2) * (
            np.outer(d_passage_logits, w["score"])
            + d_content @ w["content"].T
            + d_gate @ w["gate"].T
        )
        passage_idx, word_idx = np.nonzero(bags.slots)
        buckets = bags.slots[passage_idx, word_idx].astype(np.intp)
        d_words = [
            np.bincount(buckets, column[passage_idx], WORD_HASH_BUCKETS)
            for column in d_input.T
        ]
        return {
            "style": out.style.T @ d_input,
            "words": np.column_stack(d_words) / PASSAGE_WORDS,
            "offset": d_input.sum(axis=0),
            "content": out.encoded.T @ d_content,
            "gate": out.encoded.T @ d_gate,
            "attention": (out.content * out.gate).T @ d_attn_logits,
            "score": out.pooled.T @ d_logits,
            "bias": d_logits.sum(keepdims=True),
        }
