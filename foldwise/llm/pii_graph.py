"""Build a skip-chain graph for a batch of texts and convert between node labels and spans.

A plain lowercase word gets a node only if it is part of a pattern match, follows a cue, or repeats
a word already detected as PII. Other lowercase words carry no evidence for a label and are only
used as context features for their neighbours. This pruning keeps about a tenth of the words. Set
``every_word`` to disable it.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.pii_examples import CUE_WORDS
from foldwise.llm.pii_patterns import KINDS, Span, pattern_spans
from foldwise.llm.skip_chain import NO_FEATURE, Edges, Graph
from foldwise.llm.words import (
    HASH_BASE,
    TokenizedTexts,
    hash_spans,
    mix64,
    segment_indices,
    to_utf8_buffers,
)

# Label 0 means "not PII", and label n maps to KINDS[n - 1].
N_LABELS = len(KINDS) + 1
_SHAPE_TESTS = (pc.utf8_is_lower, pc.utf8_is_alpha, pc.utf8_is_title, pc.utf8_is_digit)
_LETTERS, _PLAIN_SHAPE = 0b0010, 0b0011
_JOINERS = np.frombuffer(b"-.'/_@", np.uint8)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffers(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _gather_within_text(
    values: np.ndarray, indices: np.ndarray, offsets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return ``values[indices]``, with 0 where an index falls outside the node's text."""
    in_bounds = (indices >= offsets[text_ids]) & (indices < offsets[text_ids + 1])
    return values.take(indices, mode="clip").astype(np.uint64) * in_bounds


def _compute_stem_keys(tokens: pa.Array, text_ids: np.ndarray) -> np.ndarray:
    """Return a key for each token, scoped to its text and ignoring case and a trailing "s"."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(tokens))
    starts, ends = offsets[:-1], offsets[1:]
    has_suffix = (data[ends - 1] == ord("s")) & (ends - starts > 2)
    return hash_spans(data, starts, ends - has_suffix) + text_ids.view(np.uint64)


def _follows_cue(lowercase_hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the two words after each cue, enough to cover a first and last name."""
    after_cue = np.zeros(len(lowercase_hashes), bool)
    cues = [_hash_strings(pa.array(cue)) for cue in CUE_WORDS]
    candidate_ends = np.flatnonzero(
        np.isin(lowercase_hashes, [cue[-1] for cue in cues])
    )
    for cue in cues:
        ends = candidate_ends[candidate_ends >= len(cue) - 1]
        for lag, word_hash in enumerate(cue[::-1]):
            ends = ends[
                (lowercase_hashes[ends - lag] == word_hash)
                & (text_ids[ends - lag] == text_ids[ends])
            ]
        for lead in (1, 2):
            ends = ends[ends + lead < len(lowercase_hashes)]
            after_cue[ends[text_ids[ends + lead] == text_ids[ends]] + lead] = True
    return after_cue


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    return pd.Index(values.ravel()).duplicated().reshape(values.shape)


def _build_skip_edges(group_keys: np.ndarray, token_hashes: np.ndarray) -> list[Edges]:
    """Connect the nodes of each group as a binary tree.

    This keeps the edge count linear rather than quadratic, and messages reach all nodes quickly.
    """
    order = np.argsort(group_keys, kind="stable")
    _, ranks = segment_indices(np.unique(group_keys, return_counts=True)[1])
    non_roots = np.flatnonzero(ranks)
    child = order[non_roots]
    parent = order[non_roots - ranks[non_roots] + (ranks[non_roots] - 1) // 2]
    is_exact_match = token_hashes[child] == token_hashes[parent]
    is_left_child = ranks[non_roots] % 2 == 1
    return [
        Edges(family, parent[family_mask & side_mask], child[family_mask & side_mask])
        for family, family_mask in (
            ("same", is_exact_match),
            ("similar", ~is_exact_match),
        )
        for side_mask in (is_left_child, ~is_left_child)
    ]


class WordGraph:
    """The skip-chain ``graph`` for a batch of texts, with per-text regex matches in ``patterns``.

    If ``detected_spans`` is given, lowercase repeats of the words in those spans also get nodes.
    The ``echoes`` mask marks these extra nodes.
    """

    def __init__(
        self,
        texts: pa.Array,
        detected_spans: Sequence[Sequence[Span]] = (),
        every_word: bool = False,
    ):
        self._words = words = TokenizedTexts.alphanumeric(texts)
        self.patterns = [pattern_spans(text) for text in texts.to_pylist()]
        # Byte and code point offsets differ by the number of preceding UTF-8 continuation bytes.
        self._continuations = np.flatnonzero(words.data >> 6 == 2)
        self._text_starts = self._to_points(words.byte_bounds)

        tokens = words.spellings()
        shapes = sum(
            np.asarray(predicate(tokens)) << bit
            for bit, predicate in enumerate(_SHAPE_TESTS)
        )
        pattern_labels = self._word_labels(self.patterns)
        lowercase_hashes = _hash_strings(pc.utf8_lower(tokens))
        text_ids = words.owners()
        is_candidate = (
            (shapes != _PLAIN_SHAPE)
            | (pattern_labels > 0)
            | _follows_cue(lowercase_hashes, text_ids)
            | every_word
        )
        is_repeat = np.zeros_like(is_candidate)
        if any(detected_spans):
            stems = _compute_stem_keys(tokens, text_ids)
            pii_stems = stems[
                (self._word_labels(detected_spans) > 0) & (pattern_labels == 0)
            ]
            is_repeat = (
                np.isin(stems, pii_stems)
                & ~is_candidate
                & (words.ends - words.starts > 1)
            )
        self._nodes = nodes = np.flatnonzero(is_candidate | is_repeat)
        self._text = text_ids[nodes]
        self._matched = pattern_labels[nodes]
        self.echoes = is_repeat[nodes]
        features = self._features(lowercase_hashes, shapes + 1)
        self._chains = self._chain_edges(
            np.where(shapes & _LETTERS, lowercase_hashes, 0)[nodes]
        )
        tokens = tokens.take(nodes)
        group_keys = self._groups(tokens, shapes[nodes])
        # Mentions of a word share evidence, so deduplicate features and chain edges per group.
        features[_flag_duplicates(features + group_keys[:, None])] = NO_FEATURE
        edges = _build_skip_edges(group_keys, _hash_strings(tokens))
        for family, left, right in self._chains:
            is_first = ~_flag_duplicates(
                group_keys[left] * HASH_BASE + group_keys[right]
            )
            edges.append(Edges(family, left[is_first], right[is_first]))
        self.graph = Graph(features, edges)

    def _to_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    def _word_labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        labels = np.zeros(len(self._words.starts), np.int64)
        continuation_char_offsets = self._continuations - np.arange(
            len(self._continuations)
        )
        for text_start, text_spans in zip(
            self._text_starts.tolist(), spans, strict=False
        ):
            for kind, start, end in text_spans:
                char_offsets = np.array([text_start + start, text_start + end])
                byte_offsets = char_offsets + np.searchsorted(
                    continuation_char_offsets, char_offsets, side="right"
                )
                labels[slice(*np.searchsorted(self._words.starts, byte_offsets))] = (
                    KINDS.index(kind) + 1
                )
        return labels

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert per-text spans to one label per node."""
        return self._word_labels(spans)[self._nodes]

    def _features(self, lowercase_hashes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        words = self._words
        nodes = self._nodes
        text_ids = self._text
        starts = words.starts[nodes]
        ends = words.ends[nodes]
        word = {
            d: _gather_within_text(lowercase_hashes, nodes + d, words.bounds, text_ids)
            for d in (-3, -2, -1, 0, 1)
        }
        shape = {
            d: _gather_within_text(shapes, nodes + d, words.bounds, text_ids)
            for d in (-1, 0, 1)
        }
        previous_end = _gather_within_text(
            words.ends, nodes - 1, words.bounds, text_ids
        ).view(np.int64)
        byte_before, byte_after_previous, byte_after = (
            _gather_within_text(words.data, indices, words.byte_bounds, text_ids)
            for indices in (
                starts - 1,
                np.where(previous_end > 0, previous_end, -1),
                ends,
            )
        )
        length_bucket = np.log2((ends - starts) ** 2).astype(np.uint64)
        templates = (
            (self._matched.astype(np.uint64), self.echoes.astype(np.uint64)),
            (shape[0], length_bucket),
            (word[0],),
            (word[-1],),
            (word[-1], shape[0]),
            (word[-1], byte_after_previous),
            (word[-2], word[-1]),
            (word[-2], shape[-1], shape[0]),
            (word[-3], word[-2], shape[-1]),
            (word[1],),
            (shape[0], byte_after_previous, byte_before),
            (shape[0], byte_after),
            (shape[-1], shape[0], shape[1]),
        )
        features = np.tile(
            np.arange(1, len(templates) + 1, dtype=np.uint64), (len(nodes), 1)
        )
        for column, parts in enumerate(templates):
            for part in parts:
                features[:, column] = mix64(features[:, column] * HASH_BASE + part)
        return features

    def _chain_edges(self, alpha_hashes: np.ndarray) -> list[Edges]:
        """Build edges between nodes separated by a single space or joiner character.

        Consecutive repeats of a word are excluded: they already share a skip edge, and a word must
        not count as evidence for itself.
        """
        starts = self._words.starts[self._nodes]
        ends = self._words.ends[self._nodes]
        is_adjacent = (starts[1:] == ends[:-1] + 1) & (
            self._text[1:] == self._text[:-1]
        )
        left = np.flatnonzero(
            is_adjacent
            & ((alpha_hashes[1:] != alpha_hashes[:-1]) | (alpha_hashes[1:] == 0))
        )
        separators = self._words.data[ends[left]]
        family_masks = {
            "spaced": separators == ord(" "),
            "joined": np.isin(separators, _JOINERS),
        }
        return [
            Edges(family, left[mask], left[mask] + 1)
            for family, mask in family_masks.items()
        ]

    def _groups(self, tokens: pa.Array, shapes: np.ndarray) -> np.ndarray:
        """Return a group key per node, shared by all mentions of a word within a text.

        Single letters and short numbers repeat by chance, so they get unique keys. Tokens inside a
        pattern match also get unique keys.
        """
        lengths = (self._words.ends - self._words.starts)[self._nodes]
        is_linkable = (lengths >= np.where(shapes & _LETTERS, 2, 4)) & (
            self._matched == 0
        )
        unique_keys = mix64(np.arange(1, len(shapes) + 1, dtype=np.uint64))
        return np.where(
            is_linkable, _compute_stem_keys(tokens, self._text), unique_keys
        )

    def added_spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Merge chained nodes with equal labels into per-text spans, excluding pattern matches."""
        labels = labels * (self._matched == 0)
        continues_span = np.zeros(len(labels) + 1, bool)
        for _, left, right in self._chains:
            continues_span[right] = labels[left] == labels[right]
        first_nodes = np.flatnonzero((labels > 0) & ~continues_span[:-1])
        last_nodes = np.flatnonzero((labels > 0) & ~continues_span[1:])
        text_ids = self._text[first_nodes]
        starts = (
            self._to_points(self._words.starts[self._nodes[first_nodes]])
            - self._text_starts[text_ids]
        )
        ends = (
            self._to_points(self._words.ends[self._nodes[last_nodes]])
            - self._text_starts[text_ids]
        )
        spans_by_text: list[list[Span]] = [[] for _ in self.patterns]
        for text_id, label, start, end in np.column_stack(
            [text_ids, labels[first_nodes], starts, ends]
        ).tolist():
            spans_by_text[text_id].append(Span(KINDS[label - 1], start, end))
        return spans_by_text
