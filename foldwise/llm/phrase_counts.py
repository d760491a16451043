"""Exact per-language counts of all short phrases (word n-grams) in a corpus.

Each task counts phrases in HAT-tries. When the tries reach a size threshold, their subtrees are
spilled to the shuffle as sorted runs, one per prefix partition. Each partition's runs are then
merged and rare phrases are filtered out. Memory is bounded on both the map and reduce sides, a hot
phrase produces only one entry per spill, and no vocabulary is ever collected or broadcast.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import Batches, map_partitions
from foldwise.llm.frames import null_to_empty
from foldwise.llm.hat_trie import TrieNode
from foldwise.llm.phrase_runs import (
    MAX_COUNT,
    RUNS_SCHEMA,
    PhraseCounts,
    sort_vocabulary,
)
from foldwise.llm.words import from_utf8_buffers, translate, to_utf8_buffers
from foldwise.runtime import spread

MAX_WORDS = 5
UNKNOWN_LANGUAGE = "und"
COUNTS_SCHEMA = "lang string, phrase string, n_words long, count long"
# Approximate number of bytes of same-language text to buffer before counting.
CHUNK_BYTES = 1 << 20
# A task spills its tries once their total phrase count exceeds this threshold.
SPILL_PHRASES = 1 << 20
# Approximate number of bytes of runs to merge per step.
MERGE_BYTES = 1 << 22
PARTITIONS_PER_SPLIT = 64

# Both delimit words. STOPS also end a segment, and phrases cannot cross segment boundaries.
BLANKS, STOPS = b" \t", b".,;:!?\n\x0b\x0c\r"
_DELIMITERS_TO_SPACE = bytes.maketrans(BLANKS + STOPS, b" " * len(BLANKS + STOPS))
_IS_STOP = bytes(byte in STOPS for byte in range(256))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, each with a trailing space, and the segment id of each word."""
    data, _ = to_utf8_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts), ".", "")
    )
    normalised = translate(data, _DELIMITERS_TO_SPACE)
    in_word = normalised != ord(" ")
    prev_in_word = np.append(False, in_word[:-1])
    starts = np.flatnonzero(in_word & ~prev_in_word)
    packed = normalised[in_word | prev_in_word]
    words = from_utf8_buffers(
        packed, np.append(0, np.flatnonzero(packed == ord(" ")) + 1)
    )
    return words, np.searchsorted(
        np.flatnonzero(translate(data, _IS_STOP).view(bool)), starts
    )


class _PhraseCounter:
    """Phrase counts for one language, accumulated by a task since its last spill."""

    def __init__(self, max_words: int):
        self._max_words = max_words
        self._id_bits = min(63 // max_words, 21)
        self._words = pa.array([], pa.large_string())
        self._n_seen = 0
        self.trie = TrieNode(max_words, self._id_bits)

    @property
    def room(self) -> int:
        """Remaining capacity, in words, before an id or a count could overflow."""
        return min(
            (1 << self._id_bits) - 1 - len(self._words), MAX_COUNT - self._n_seen
        )

    def _ids(self, words: pa.Array) -> np.ndarray:
        encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        ids, self._words = (
            encoded.indices.to_numpy()[len(self._words) :],
            encoded.dictionary,
        )
        return ids.astype(np.int64) + 1

    def add(self, words: pa.Array, segment_ids: np.ndarray, n_starts: int) -> None:
        """Count the phrases that start within the first ``n_starts`` words."""
        ids = self._ids(words)
        starts = np.arange(n_starts)
        keys = 0
        phrase_keys = []
        segment_ids = np.append(segment_ids, -1)
        for position in range(self._max_words):
            if position:
                same_segment = segment_ids[starts + position] == segment_ids[starts]
                starts = starts[same_segment]
                keys = keys[same_segment]
            keys = (
                keys
                | ids[starts + position]
                << (self._max_words - 1 - position) * self._id_bits
            )
            phrase_keys.append(keys)
        self.trie.add(*np.unique(np.concatenate(phrase_keys), return_counts=True))
        self._n_seen += n_starts

    def phrases(self) -> PhraseCounts:
        """Return the accumulated phrase counts."""
        (keys, counts), (words, new_ids) = self.trie.items(), sort_vocabulary(
            self._words
        )
        shifts = range((self._max_words - 1) * self._id_bits, -1, -self._id_bits)
        ids = [new_ids[keys >> shift & (1 << self._id_bits) - 1] for shift in shifts]
        return PhraseCounts(words, np.array(ids), counts)


def _chunk_by_language(batches: Batches) -> Iterator[tuple[str, pa.Array]]:
    """Yield single-language chunks, flushing the largest buffer when over the total size limit."""
    buffers = defaultdict(list)
    sizes = defaultdict(int)
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            buffers[lang].append(batch["text"].filter(pc.equal(batch["lang"], lang)))
            sizes[lang] += buffers[lang][-1].nbytes
        while sum(sizes.values()) > 2 * CHUNK_BYTES:
            lang = max(sizes, key=sizes.get)
            del sizes[lang]
            yield lang, pa.concat_arrays(buffers.pop(lang))
    yield from ((lang, pa.concat_arrays(texts)) for lang, texts in buffers.items())


def count_into_runs(batches: Batches, max_words: int, n_parts: int) -> Batches:
    """Count phrases in rows of ``lang`` and ``text``, yielding sorted runs in ``RUNS_SCHEMA``."""
    counters = defaultdict(partial(_PhraseCounter, max_words))
    step = min(_PhraseCounter(max_words).room // 2, SPILL_PHRASES // max_words + 1)

    def spill(lang: str) -> pa.RecordBatch:
        return counters.pop(lang).phrases().to_runs(lang, n_parts)

    for lang, texts in _chunk_by_language(batches):
        words, segment_ids = split_words(texts)
        for start in range(0, len(words), step):
            window = slice(start, start + step + max_words - 1)
            if counters[lang].room < len(segment_ids[window]):
                yield spill(lang)
            counters[lang].add(
                words[window], segment_ids[window], min(step, len(words) - start)
            )
            while (
                sum(counter.trie.size for counter in counters.values()) > SPILL_PHRASES
            ):
                yield spill(
                    max(counters, key=lambda language: counters[language].trie.size)
                )
    yield from map(spill, list(counters))
    pa.default_memory_pool().release_unused()


def _iter_merge_steps(batches: Batches) -> Iterator[tuple[pa.Table, bool]]:
    """Yield sorted runs in single-language merge steps, each with an end-of-partition flag.

    A step combines many small partitions. A partition is split across steps only if it is too
    large for one.
    """
    buffer, n_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        langs = pc.dictionary_encode(batch["lang"]).indices.to_numpy()
        parts = batch["part"].to_numpy()
        boundaries = {0, len(batch), *(np.flatnonzero(np.diff(langs)) + 1).tolist()}
        boundaries.update((np.flatnonzero(np.diff(parts))[:1] + 1).tolist())
        boundaries = sorted(boundaries)
        for start, end in zip(boundaries, boundaries[1:]):
            lang = batch["lang"][start].as_py()
            is_new_part = (lang, parts[start]) != last_key
            if buffer and (
                lang != last_key[0]
                or n_bytes >= (1 if is_new_part else 2) * MERGE_BYTES
            ):
                yield pa.Table.from_batches(buffer), is_new_part
                buffer, n_bytes = [], 0
            buffer.append(batch[start:end])
            n_bytes = n_bytes + buffer[-1].nbytes
            last_key = (lang, parts[end - 1])
    if buffer:
        yield pa.Table.from_batches(buffer), True


def merge_runs(batches: Batches, min_count: int) -> Batches:
    """Merge ``RUNS_SCHEMA`` rows, sorted by language and partition, into ``COUNTS_SCHEMA`` rows."""
    partial_counts = None
    for runs, is_complete in _iter_merge_steps(batches):
        phrases = PhraseCounts.of_runs(runs)
        phrases = (
            partial_counts.followed_by(phrases) if partial_counts else phrases
        ).merged()
        partial_counts = None if is_complete else phrases
        if is_complete:
            lengths = np.count_nonzero(phrases.ids, axis=0)
            frequent = np.flatnonzero(phrases.counts >= min_count)
            columns = {
                "lang": pa.repeat(runs["lang"][0], len(frequent) + 1),
                "phrase": pa.concat_arrays([phrases.spelled(frequent), pa.array([""])]),
                "n_words": np.append(lengths[frequent], 0),
                "count": np.append(
                    phrases.counts[frequent], phrases.counts[lengths == 1].sum()
                ),
            }
            yield pa.record_batch(columns)
    pa.default_memory_pool().release_unused()


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 1) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words`` and ``count`` for phrases meeting ``min_count``.

    Texts are ASCII-lowercased, then split into segments at ``STOPS`` and words at ``BLANKS``. A
    phrase is up to ``max_words`` consecutive words in a segment; overlapping occurrences all count.
    Rows with ``n_words`` 0 sum to the language's total word count, including rare words.

    Input rows are not deduplicated. A null ``lang`` becomes 'und', and a null or empty text has no
    words. Very long texts are tokenised in full, then counted in bounded steps.
    Other columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= max_words <= MAX_WORDS:
        raise ValueError(f"phrases can have 1 to {MAX_WORDS} words")
    lang = F.coalesce(docs["lang"].cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    texts = spread(docs.select("doc_id", lang, null_to_empty("text")), "doc_id").drop(
        "doc_id"
    )
    n_splits = max(texts.rdd.getNumPartitions(), 1)
    count_fn = partial(
        count_into_runs, max_words=max_words, n_parts=n_splits * PARTITIONS_PER_SPLIT
    )
    runs = map_partitions(texts, count_fn, RUNS_SCHEMA).repartition(
        n_splits, "lang", "part"
    )
    merge_fn = partial(merge_runs, min_count=min_count)
    return map_partitions(
        runs.sortWithinPartitions("lang", "part"), merge_fn, COUNTS_SCHEMA
    )
