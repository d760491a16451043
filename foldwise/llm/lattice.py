"""Subword lattice for a batch of short strings, with forward Viterbi and backward A* search."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.batches import to_list_array
from foldwise.llm.vocabulary import IMPOSSIBLE_SCORE, NO_CHARACTER, Vocabulary
from foldwise.llm.words import sizes_to_offsets, to_utf8_buffers


class Lattice:
    """A lattice over concatenated non-empty strings (units). An n-character unit has n + 1 nodes.

    For each unit, ``ids`` holds the best segmentation, ``scores`` its score, and ``regrets`` its
    margin over the second-best segmentation, or ``-IMPOSSIBLE_SCORE`` if there is none.
    """

    def __init__(self, vocabulary: Vocabulary, units: pa.Array):
        self._vocabulary = vocabulary
        lengths = pc.utf8_length(units).to_numpy()
        self._starts = sizes_to_offsets(lengths + 1)[:-1]
        self._ends = self._starts + lengths
        code_points = np.frombuffer(
            to_utf8_buffers(units)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self._next_character = np.insert(code_points, np.cumsum(lengths), NO_CHARACTER)
        self._arriving = self._match_pieces()
        self._best, backpointers, margins = self._forward(lengths)

        path = self._best_path(backpointers)
        unit_offsets = np.searchsorted(path, self._starts)
        self.ids = self._spell(path, backpointers[path], unit_offsets)
        self.scores = self._best[self._ends]
        self.regrets = np.minimum.reduceat(margins[path], unit_offsets)
        self.regrets[self.regrets > -IMPOSSIBLE_SCORE // 2] = -IMPOSSIBLE_SCORE

    def _match_pieces(self) -> np.ndarray:
        """Build a table mapping (node, k) to the piece of length k + 1 ending there, or -1."""
        vocabulary = self._vocabulary
        characters = self._next_character
        incoming = np.full((len(characters), vocabulary.longest), -1, np.int32)
        node = np.arange(len(characters))
        state = np.zeros(len(characters), np.int64)
        for k in range(vocabulary.longest):
            state = (
                vocabulary.steps.get_indexer(
                    state * (NO_CHARACTER + 1) + characters[node]
                )
                + 1
            )
            node = node[state > 0] + 1
            state = state[state > 0]
            incoming[node, k] = vocabulary.piece_of_state[state]
        incoming[incoming[:, 0] < 0, 0] = vocabulary.unknown
        return incoming

    def _forward(
        self, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each node's Viterbi score, last piece length and margin over the second best."""
        best_scores, backpointers, margins = (
            np.zeros(len(self._arriving), np.int64) for _ in range(3)
        )
        order = np.argsort(lengths)
        starts = self._starts[order]
        lengths = lengths[order]
        for step in range(1, lengths.max(initial=0) + 1):
            nodes = starts[np.searchsorted(lengths, step) :] + step
            piece_lengths = np.arange(1, min(step, self._vocabulary.longest) + 1)
            totals = self._vocabulary.scores[
                self._arriving[nodes, : len(piece_lengths)]
            ]
            totals += best_scores[nodes[:, None] - piece_lengths]
            best_index = np.arange(len(nodes)), totals.argmax(axis=1)
            best_scores[nodes], backpointers[nodes] = (
                totals[best_index],
                best_index[1] + 1,
            )
            totals[best_index] = IMPOSSIBLE_SCORE
            margins[nodes] = best_scores[nodes] - totals.max(axis=1)
        return best_scores, backpointers, margins

    def _best_path(self, backpointers: np.ndarray) -> np.ndarray:
        """Backtrack to find the end node of each piece in the best segmentations."""
        on_path = np.zeros(len(backpointers), bool)
        nodes = self._ends
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - backpointers[nodes]
            nodes = nodes[backpointers[nodes] > 0]
        return np.flatnonzero(on_path)

    def _spell(
        self, path: np.ndarray, lengths: np.ndarray, unit_offsets: np.ndarray
    ) -> pa.Array:
        pieces = self._arriving[path, lengths - 1]
        is_unknown = pieces == self._vocabulary.unknown
        fallback_ids = list(
            map(self._vocabulary.spell, self._next_character[path[is_unknown] - 1])
        )
        counts = np.ones(len(pieces), np.int64)
        counts[is_unknown] = list(map(len, fallback_ids))
        ids = np.repeat(pieces, counts)
        ids[np.repeat(is_unknown, counts)] = [
            i for char_ids in fallback_ids for i in char_ids
        ]
        return to_list_array(
            sizes_to_offsets(counts)[np.append(unit_offsets, len(path))], ids
        )

    def best_first(self, units: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (score, ids per unit) for each segmentation of a sequence of units, best first.

        A* searches backward from the end. A node's forward score is an exact heuristic for the
        remaining path, so complete paths are popped in score order. Ties go to the longest partial
        path, which avoids expanding many equally scored paths.
        """
        starts = self._starts[units].tolist()
        ends = self._ends[units].tolist()
        prefix_scores = [0, *accumulate(self.scores[units].tolist())]
        piece_score = self._vocabulary.scores.item
        forward_score = self._best.item
        tiebreaker = count()
        queue = [
            (-prefix_scores[-1], 0, next(tiebreaker), len(ends) - 1, ends[-1], 0, None)
        ]
        while queue:
            _, depth, _, unit, node, suffix_score, tail = heapq.heappop(queue)
            if node == starts[unit]:
                if unit == 0:
                    yield suffix_score, self._read_path(tail, len(ends))
                    continue
                unit, node = unit - 1, ends[unit - 1]
            for length, piece in enumerate(self._arriving[node].tolist(), 1):
                if piece >= 0:
                    total = suffix_score + piece_score(piece)
                    bound = total + forward_score(node - length) + prefix_scores[unit]
                    next_state = unit, node - length, total, (unit, node, piece, tail)
                    heapq.heappush(
                        queue, (-bound, depth - 1, next(tiebreaker), *next_state)
                    )

    def _read_path(self, tail: tuple | None, n_units: int) -> list[list[int]]:
        ids: list[list[int]] = [[] for _ in range(n_units)]
        while tail:
            unit, node, piece, tail = tail
            if piece == self._vocabulary.unknown:
                ids[unit] += self._vocabulary.spell(self._next_character[node - 1])
            else:
                ids[unit].append(piece)
        return ids
