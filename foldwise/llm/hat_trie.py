"""A HAT-trie that counts short phrases of word ids (Askitis and Sinha 2007).

Phrases are stored in hash buckets that fit in the CPU cache. A full bucket splits if it covers
several word ids. If it covers a single id, it bursts: a trie node consumes that id, and the phrase
suffixes move into child buckets. The trie is therefore only as deep as its frequent prefixes are
long, and traversing it while sorting one bucket at a time yields all phrases in order.

A phrase is packed into one integer, with word ids from the most significant bits down and zero
padding. Ids start at 1. All operations are vectorised over phrases to avoid per-word loops.
"""

from collections.abc import Iterator

import numpy as np

from foldwise.llm.words import HASH_BASE

CONTAINER_KEYS = 1 << 14

type Counted = tuple[np.ndarray, np.ndarray]


class HashBucket:
    """A linear-probing hash table that maps phrase suffixes to counts."""

    def __init__(self):
        self.size = 0
        self._keys = self._counts = np.zeros(0, np.int64)

    def items(self) -> Counted:
        """Return the keys in ascending order, with their counts."""
        occupied = np.flatnonzero(self._keys)
        occupied = occupied[self._keys[occupied].argsort()]
        return self._keys[occupied], self._counts[occupied]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for the given keys, which must be distinct and nonzero."""
        if 2 * (self.size + len(keys)) > len(self._keys):
            occupied = self._keys != 0
            n_slots = 2 << (self.size + len(keys)).bit_length()
            existing = self._keys[occupied], self._counts[occupied]
            self._keys, self._counts = np.zeros((2, n_slots), np.int64)
            self._insert(*existing)
        self._insert(keys, counts)
        self.size = int(np.count_nonzero(self._keys))

    def _insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        slot_mask = len(self._keys) - 1
        slots = (keys.view(np.uint64) * HASH_BASE >> 64 - slot_mask.bit_length()).view(
            np.int64
        )
        while len(keys):
            # When keys collide on a free slot, one is stored and the rest probe the next slot.
            is_free = self._keys[slots] == 0
            self._keys[slots[is_free]] = keys[is_free]
            is_match = self._keys[slots] == keys
            self._counts[slots[is_match]] += counts[is_match]
            pending = np.flatnonzero(~is_match)
            keys = keys[pending]
            counts = counts[pending]
            slots = slots[pending] + 1 & slot_mask


class TrieNode:
    """A subtree of phrases that share a prefix. The root holds all phrases.

    Child ``i`` holds phrases whose next word id is at least ``_firsts[i]`` and below the next
    child's lower bound. ``size`` is the number of distinct phrases.
    """

    def __init__(self, n_words: int, id_bits: int):
        self._n_words, self._id_bits = n_words, id_bits
        self._shift = (n_words - 1) * id_bits
        self._own_count = self.size = 0
        self._firsts: list[int] = [1]
        self._children: list[HashBucket | TrieNode] = [HashBucket()]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for distinct, ascending keys. Key 0 represents the node's own prefix."""
        offsets = [
            *np.searchsorted(keys >> self._shift, self._firsts).tolist(),
            len(keys),
        ]
        self._own_count += int(counts[: offsets[0]].sum())
        for index in reversed(range(len(self._children))):
            child, key_slice = self._children[index], slice(
                offsets[index], offsets[index + 1]
            )
            if key_slice.start == key_slice.stop:
                continue
            if isinstance(child, TrieNode):
                child.add(keys[key_slice] & (1 << self._shift) - 1, counts[key_slice])
            else:
                child.add(keys[key_slice], counts[key_slice])
                if child.size > CONTAINER_KEYS:
                    self._burst(index)
        self.size = bool(self._own_count) + sum(child.size for child in self._children)

    def _burst(self, place: int) -> None:
        """Split the bucket at index ``place`` into half-full buckets and a node per frequent id."""
        keys, counts = self._children[place].items()
        word_ids, starts, sizes = np.unique(
            keys >> self._shift, return_index=True, return_counts=True
        )
        frequent_ids = word_ids[sizes > CONTAINER_KEYS // 2]
        split_ids = word_ids[1:][np.diff(starts // (CONTAINER_KEYS // 2)) > 0]
        first_ids = np.unique(
            np.concatenate(
                [[self._firsts[place]], split_ids, frequent_ids, frequent_ids + 1]
            )
        )
        first_ids = first_ids[
            ~np.isin(first_ids, self._firsts[place + 1 : place + 2])
        ].tolist()
        offsets = [*np.searchsorted(keys >> self._shift, first_ids).tolist(), len(keys)]
        children = []
        for first_id, start, end in zip(first_ids, offsets, offsets[1:]):
            if first_id in frequent_ids:
                children.append(TrieNode(self._n_words - 1, self._id_bits))
                children[-1].add(
                    keys[start:end] & (1 << self._shift) - 1, counts[start:end]
                )
            else:
                children.append(HashBucket())
                children[-1].add(keys[start:end], counts[start:end])
        self._firsts[place : place + 1], self._children[place : place + 1] = (
            first_ids,
            children,
        )

    def _walk(self, prefix: int) -> Iterator[Counted]:
        if self._own_count:
            yield np.array([prefix]), np.array([self._own_count])
        for first_id, child in zip(self._firsts, self._children, strict=True):
            if isinstance(child, TrieNode):
                yield from child._walk(prefix | first_id << self._shift)
            else:
                keys, counts = child.items()
                yield keys | prefix, counts

    def items(self) -> Counted:
        """Return all phrases in ascending order, with their counts."""
        keys, counts = zip(*self._walk(0), strict=True)
        return np.concatenate(keys), np.concatenate(counts)

    def depth(self) -> int:
        """Return the number of nodes on the longest path to a bucket."""
        child_depths = (
            child.depth() for child in self._children if isinstance(child, TrieNode)
        )
        return 1 + max(child_depths, default=0)
