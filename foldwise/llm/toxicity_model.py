"""A logistic regression toxicity classifier trained with counterfactual logit pairing.

A text's logit is a bias plus the weights of its distinct features (cues): words, their stems, and
bigrams within a sentence. Weights are non-negative and nothing is averaged, so padding a toxic text
with benign content cannot lower its score.

In labelled corpora, some identity terms appear mostly in abusive text, so a naive classifier learns
to treat the terms themselves as toxic. To counter this, training also penalises the squared change
in a sentence's logit when its identity terms are swapped (Garg, Perot, Limtiaco, Taly, Chi and
Beutel 2019).
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from foldwise.llm.counterfactuals import SENTENCE_TERMINATORS
from foldwise.llm.disguises import deobfuscate
from foldwise.llm.words import TokenizedTexts, hash_spans, hash_windows, translate

STEM_BYTES = 6
_PREFILTER_BITS = 20
_ENDS_SENTENCE = bytes(chr(byte) in SENTENCE_TERMINATORS for byte in range(256))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(values / 2)) / 2


class Cues(NamedTuple):
    """The cues in a batch of texts, each with its ``hash`` and the index of its first ``word``.

    ``text`` and ``sentence`` have one entry per word; sentence ids are unique across the batch.
    """

    hash: np.ndarray
    word: np.ndarray
    text: np.ndarray
    sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Extract cues from full texts, normalising case, punctuation and obfuscation."""
        words = TokenizedTexts.alphanumeric(deobfuscate(texts))
        hashes, text_idx = words.hashes(), words.owners()
        sentence_ends = np.flatnonzero(translate(words.data, _ENDS_SENTENCE).view(bool))
        sentence_idx = np.searchsorted(sentence_ends, words.starts) + text_idx
        stem_idx = np.flatnonzero(words.ends - words.starts >= STEM_BYTES)
        stems = ~hash_spans(
            words.data, words.starts[stem_idx], words.starts[stem_idx] + STEM_BYTES
        )
        bigram_idx = np.flatnonzero(sentence_idx[1:] == sentence_idx[:-1])
        cues = np.concatenate(
            [hashes, stems, hash_windows(hashes, 2)[bigram_idx]]
        ).view(np.int64)
        return cls(
            cues,
            np.concatenate([np.arange(len(hashes)), stem_idx, bigram_idx]),
            text_idx,
            sentence_idx,
        )

    def among(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up cues in the sorted ``known`` hashes.

        Return the word index and the index into ``known`` of each match.
        """
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        mask = (1 << _PREFILTER_BITS) - 1
        prefilter[known & mask] = True
        candidates = np.flatnonzero(prefilter[self.hash & mask])
        cue_idx = np.searchsorted(known, self.hash[candidates]).clip(max=len(known) - 1)
        is_known = known[cue_idx] == self.hash[candidates]
        return self.word[candidates[is_known]], cue_idx[is_known]


def distinct_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (key, value) pairs."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])
    return keys[is_first], values[is_first]


class SparseCueMatrix(NamedTuple):
    """A sparse matrix in COO format, with one column per cue and a ``weight`` per row."""

    row: np.ndarray
    cue: np.ndarray
    value: np.ndarray
    weight: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of cue weights."""
        return np.bincount(self.row, self.value * weights[self.cue], len(self.weight))

    def pull(self, row_values: np.ndarray, n_cues: int) -> np.ndarray:
        """Multiply the transposed matrix by ``row_values`` scaled by the row weights."""
        return np.bincount(
            self.cue, self.value * (self.weight * row_values)[self.row], n_cues
        )

    def curvature(self, n_cues: int) -> np.ndarray:
        """Return a diagonal upper bound on the weighted Gram matrix."""
        abs_matrix = self._replace(value=np.abs(self.value))
        return abs_matrix.pull(abs_matrix.times(np.ones(n_cues)), n_cues)


class Objective(NamedTuple):
    """Document log loss, plus half the squared logit differences of swaps, plus regularisation.

    Each weight w has an elastic net cost of its penalty times (w + w**2 / 2). The L1 term drops
    uninformative cues, and the L2 term spreads weight across co-occurring cues, since any of them
    may occur alone. The last cue is the bias, which is in every document and is not regularised.
    """

    documents: SparseCueMatrix
    labels: np.ndarray
    swaps: SparseCueMatrix
    penalties: np.ndarray

    def __call__(self, weights: np.ndarray) -> float:
        logits = self.documents.times(weights)
        log_loss = self.documents.weight @ (
            np.logaddexp(0, logits) - self.labels * logits
        )
        swap_loss = self.swaps.weight @ self.swaps.times(weights) ** 2 / 2
        return log_loss + swap_loss + self.penalties @ (weights + weights**2 / 2)

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Compute the gradient of the objective with respect to ``weights``."""
        residuals = sigmoid(self.documents.times(weights)) - self.labels
        n_cues = len(weights)
        swap_grad = self.swaps.pull(self.swaps.times(weights), n_cues)
        return (
            self.documents.pull(residuals, n_cues)
            + swap_grad
            + self.penalties * (1 + weights)
        )

    def minimum(self, max_steps: int) -> np.ndarray:
        """Find the optimal weights by accelerated projected descent with adaptive restart."""
        n_cues = len(self.penalties)
        curvature = self.documents.curvature(n_cues) / 4 + self.swaps.curvature(n_cues)
        curvature += self.penalties + 1e-9
        lower_bounds = np.append(np.zeros(n_cues - 1), -np.inf)
        weights = lookahead = np.zeros(n_cues)
        momentum_steps = 0
        for _ in range(max_steps):
            updated = np.maximum(
                lookahead - self.gradient(lookahead) / curvature, lower_bounds
            )
            scaled_step = curvature * (updated - lookahead)
            if np.abs(scaled_step).max() < 1e-3:
                return updated
            momentum_steps = (
                momentum_steps + 1 if scaled_step @ (updated - weights) > 0 else 0
            )
            weights, lookahead = updated, updated + momentum_steps / (
                momentum_steps + 3
            ) * (updated - weights)
        return weights


class ToxicityModel(NamedTuple):
    """A fitted model: the hashes of its ``cues``, ascending, and their positive ``weights``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def _evidence(
        self, group_idx: np.ndarray, cue_idx: np.ndarray, n_groups: int
    ) -> np.ndarray:
        group_idx, cue_idx = distinct_pairs(group_idx, cue_idx)
        return np.bincount(group_idx, self.weights[cue_idx], n_groups)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and the highest score of its sentences, each scored alone."""
        cues = Cues.of(texts)
        word_idx, cue_idx = cues.among(self.cues)
        text_idx = cues.text[word_idx]
        sentence_idx = cues.sentence[word_idx]
        max_sums = np.zeros(len(texts))
        np.maximum.at(
            max_sums, text_idx, self._evidence(sentence_idx, cue_idx, 0)[sentence_idx]
        )
        text_sums = self._evidence(text_idx, cue_idx, len(texts))
        return sigmoid(self.bias + text_sums), sigmoid(self.bias + max_sums)
