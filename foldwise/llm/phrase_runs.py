"""Sorted runs of phrase counts, serialised for the shuffle between count and merge tasks.

Word ids are local to a task, so runs store words as text. Runs are front coded: each phrase omits
the prefix it shares with the previous phrase, as in the trie.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.words import (
    HASH_BASE,
    hash_spans,
    mix64,
    from_utf8_buffers,
    to_utf8_buffers,
)

RUNS_SCHEMA = "lang string, part long, words string, marks binary"
# Each 32-bit entry in ``marks`` packs, high to low: count, shared prefix length, phrase length.
LENGTH_BITS = 3
MAX_COUNT = (1 << 32 - 2 * LENGTH_BITS) - 1
# Leading words used as the partition key, keeping subtrees whole. Two avoids common-word skew.
PREFIX_WORDS = 2


def sort_vocabulary(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words in byte order and an old-to-new map of 1-based ids; 0 stays 0."""
    order = pc.sort_indices(words).to_numpy()
    new_ids = np.zeros(len(words) + 1, np.int32)
    new_ids[order + 1] = np.arange(1, len(new_ids))
    return words.take(order), new_ids


def compute_sort_keys(ids: np.ndarray, vocab_size: int) -> np.ndarray:
    """Return one integer per phrase that sorts like its word ids, each at most ``vocab_size``."""
    keys = ids[0].astype(np.int64)
    id_bits = vocab_size.bit_length()
    for word_ids in ids[1:]:
        if int(keys.max(initial=0)).bit_length() + id_bits > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << id_bits | word_ids
    return keys


class PhraseCounts(NamedTuple):
    """Phrase counts. ``ids[j, i]`` is word j of phrase i, as a 1-based index into ``words``.

    Id 0 is padding. The words are distinct, sorted in byte order, and each has a trailing space.
    """

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def to_runs(self, lang: str, n_parts: int) -> pa.RecordBatch:
        """Serialise these distinct phrases as one sorted run per non-empty prefix partition."""
        data, offsets = to_utf8_buffers(self.words)
        hashes = np.concatenate(
            [[np.uint64(0)], hash_spans(data, offsets[:-1], offsets[1:])]
        )
        prefix_hashes = np.zeros(len(self.counts), np.uint64)
        for word_ids in self.ids[:PREFIX_WORDS]:
            prefix_hashes = prefix_hashes * HASH_BASE + hashes[word_ids]
        parts = (mix64(prefix_hashes) % n_parts).astype(np.min_scalar_type(n_parts))
        order = compute_sort_keys(self.ids, len(self.words)).argsort()
        order = order[parts[order].argsort(kind="stable")]
        ids = self.ids.take(order, axis=1)
        parts = parts[order].astype(np.int64)

        run_starts = np.flatnonzero(np.diff(parts, prepend=-1))
        is_shared = np.logical_and.accumulate(ids == np.roll(ids, 1, axis=1))
        is_shared[:, run_starts] = False
        n_shared = is_shared.sum(axis=0)
        lengths = np.count_nonzero(ids, axis=0)
        headers = (
            self.counts[order] << LENGTH_BITS | n_shared
        ) << LENGTH_BITS | lengths
        data, offsets = to_utf8_buffers(
            self.words.take(ids.T[((ids > 0) & ~is_shared).T] - 1)
        )
        run_offsets = np.append(run_starts, len(parts))
        word_offsets = np.concatenate([[0], np.cumsum(lengths - n_shared)])[run_offsets]
        columns = {
            "lang": pa.repeat(lang, len(run_starts)),
            "part": parts[run_starts],
            "words": from_utf8_buffers(data, offsets[word_offsets]).cast(pa.string()),
            "marks": from_utf8_buffers(
                headers.astype("<u4").view(np.uint8), 4 * run_offsets
            ).cast(pa.binary()),
        }
        return pa.record_batch(columns)

    @classmethod
    def of_runs(cls, runs: pa.Table) -> Self:
        """Deserialise runs and concatenate their phrases in input order."""
        headers = to_utf8_buffers(runs["marks"].combine_chunks().view(pa.string()))[
            0
        ].view("<u4")
        data = to_utf8_buffers(runs["words"].combine_chunks())[0]
        suffix_words = from_utf8_buffers(
            data, np.append(0, np.flatnonzero(data == ord(" ")) + 1)
        )
        encoded = pc.dictionary_encode(suffix_words)
        words, new_ids = sort_vocabulary(encoded.dictionary)
        suffix_ids = np.append(new_ids[encoded.indices.to_numpy() + 1], np.int32(0))

        lengths = (headers & (1 << LENGTH_BITS) - 1).astype(np.int32)
        n_shared = (headers >> LENGTH_BITS & (1 << LENGTH_BITS) - 1).astype(np.int32)
        base_offsets = np.cumsum(lengths - n_shared) - lengths
        ids = np.zeros((lengths.max(), len(headers)), np.int32)
        for position, word_ids in enumerate(ids):
            in_suffix = (n_shared <= position) & (position < lengths)
            source_indices = np.maximum.accumulate(
                (base_offsets + position) * in_suffix
            )
            word_ids[:] = suffix_ids[source_indices] * (position < lengths)
        return cls(words, ids, (headers >> 2 * LENGTH_BITS).astype(np.int64))

    def followed_by(self, other: Self) -> Self:
        """Concatenate with ``other``, remapping word ids to a shared vocabulary."""
        words, _ = sort_vocabulary(
            pc.unique(pa.concat_arrays([self.words, other.words]))
        )
        max_length = max(len(self.ids), len(other.ids))
        ids = []
        for phrases in (self, other):
            new_ids = np.append(
                np.int32(0), pc.index_in(phrases.words, words).to_numpy() + 1
            )
            ids.append(
                np.pad(
                    new_ids[phrases.ids], ((0, max_length - len(phrases.ids)), (0, 0))
                )
            )
        return type(self)(
            words, np.hstack(ids), np.concatenate([self.counts, other.counts])
        )

    def merged(self) -> Self:
        """Sum counts by phrase, in sorted order. The stable sort detects and merges sorted runs."""
        keys = compute_sort_keys(self.ids, len(self.words))
        order = keys.argsort(kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        counts = np.add.reduceat(self.counts[order], group_starts)
        return self._replace(
            ids=self.ids.take(order[group_starts], axis=1), counts=counts
        )

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Decode the phrases at ``indices`` to space-separated strings."""
        ids = self.ids.take(indices, axis=1).T
        data, offsets = to_utf8_buffers(self.words.take(ids[ids > 0] - 1))
        phrases = from_utf8_buffers(
            data, offsets[np.append(0, np.count_nonzero(ids, axis=1).cumsum())]
        )
        return pc.ascii_rtrim(phrases, " ").cast(pa.string())
