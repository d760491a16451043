"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on hashed words."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from foldwise.llm.words import HASH_BASE

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


class Tile(NamedTuple):
    """A ``length``-word match at ``item_start`` in the item and ``doc_start`` in the document."""

    item_start: int
    doc_start: int
    length: int


class _HashedSequence:
    """A word sequence with a mask of marked (tiled) words and prefix sums for window hashing."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        powers = np.cumprod(np.full(len(words), HASH_BASE))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
        self._shifts = np.cumprod(np.full(len(words), _INVERSE_BASE))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and Karp-Rabin hash of each fully unmarked window."""
        marked_counts = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is unmarked.

        Existing tiles are at least as long as the window, so checking its endpoints is enough.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def _mark_matches(
    item: _HashedSequence, doc: _HashedSequence, length: int
) -> list[Tile]:
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.windows(
        length
    ), doc.windows(length)
    mask = np.isin(doc_hashes, item_hashes)
    doc_starts_by_hash = defaultdict(deque)
    for doc_start, key in zip(
        doc_starts[mask].tolist(), doc_hashes[mask].tolist(), strict=True
    ):
        doc_starts_by_hash[key].append(doc_start)

    tiles = []
    for item_start, key in zip(item_starts.tolist(), item_hashes.tolist(), strict=True):
        candidates = doc_starts_by_hash[key] if item.is_free(item_start, length) else ()
        while candidates and not doc.is_free(candidates[0], length):
            candidates.popleft()
        item_span = slice(item_start, item_start + length)
        for doc_start in candidates:
            doc_span = slice(doc_start, doc_start + length)
            if (
                doc.is_free(doc_start, length)
                and (item.words[item_span] == doc.words[doc_span]).all()
            ):
                item.marked[item_span] = doc.marked[doc_span] = True
                tiles.append(Tile(item_start, doc_start, length))
                break
    return tiles


def find_greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked words, down to ``min_match`` words.

    Ties go to the earliest position in the item, then in the document. The longest match length is
    found by binary search using window hashes, so repetitive texts cost no more than others.
    """
    item = _HashedSequence(item_words)
    doc = _HashedSequence(doc_words)

    def has_no_match(length: int) -> bool:
        return set(item.windows(length)[1].tolist()).isdisjoint(
            doc.windows(length)[1].tolist()
        )

    tiles: list[Tile] = []
    n_unmarked = max_len = min(len(item_words), len(doc_words))
    while max_len >= min_match:
        if has_no_match(max_len):
            max_len = (
                min_match
                - 1
                + bisect_left(range(min_match, max_len), True, key=has_no_match)
            )
        if max_len >= min_match:
            new_tiles = _mark_matches(item, doc, max_len)
            tiles += new_tiles
            n_unmarked -= max_len * len(new_tiles)
        max_len = min(max_len - 1, n_unmarked)
    return tiles
