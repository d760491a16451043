"""Bag-of-passages document representation with style features and hashed word features."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.words import (
    HASH_BASE,
    TokenizedTexts,
    sizes_to_offsets,
    translate,
    segment_indices,
    to_utf8_buffers,
)

PASSAGE_WORDS = 64
WORD_HASH_BUCKETS = 1 << 14

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
    "".join(map(chr, range(128, 256))),
)
# Control characters map to an extra class after the last one listed.
_BYTE_TO_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
N_STYLE_FEATURES = len(_CHAR_CLASSES) + 7


def _count_adjacent_repeats(matrix: np.ndarray) -> np.ndarray:
    """Count the non-zero values in each row that equal the preceding value."""
    return ((matrix[:, 1:] == matrix[:, :-1]) & (matrix[:, 1:] != 0)).sum(axis=1)


def _char_class_ratios(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    n_classes = len(_CHAR_CLASSES) + 1
    cells = np.repeat(np.arange(len(sizes)) * n_classes, sizes) + translate(
        data, _BYTE_TO_CLASS
    )
    counts = np.bincount(cells, minlength=len(sizes) * n_classes).reshape(-1, n_classes)
    return counts / np.maximum(sizes, 1)[:, None]


@dataclass(frozen=True)
class PassageBags:
    """Per-passage rows of ``style`` features and word hash buckets (``slots``, 0 for padding).

    Document ``d`` spans passages ``bounds[d]:bounds[d + 1]`` and always has at least one.
    """

    style: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split full texts into evenly sized passages of at most ``PASSAGE_WORDS`` words."""
        words = TokenizedTexts.between_blanks(pc.ascii_lower(texts))
        n_words = np.diff(words.bounds)
        n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
        doc_idx, passage_idx = segment_indices(n_passages)
        first_word = (
            words.bounds[doc_idx]
            + passage_idx * n_words[doc_idx] // n_passages[doc_idx]
        )
        sizes = np.diff(first_word, append=len(words.starts))
        first_byte = words.byte_bounds[doc_idx]
        first_byte[passage_idx > 0] = words.starts[first_word[passage_idx > 0]]

        word_mask = np.arange(PASSAGE_WORDS) < sizes[:, None]
        hashes = np.zeros(word_mask.shape, np.uint64)
        lengths = np.zeros(word_mask.shape, np.int64)
        hashes[word_mask], lengths[word_mask] = (
            words.hashes(),
            words.ends - words.starts,
        )
        bigrams = (hashes[:, :-1] * HASH_BASE + hashes[:, 1:]) * word_mask[:, 1:]
        per_word = 1 / np.maximum(sizes, 1)
        style = [
            np.sqrt(
                _char_class_ratios(
                    to_utf8_buffers(texts)[0],
                    np.diff(first_byte, append=len(words.data)),
                )
            ),
            *(
                _count_adjacent_repeats(matrix) * per_word
                for matrix in (hashes, np.sort(hashes), np.sort(bigrams))
            ),
            np.log1p(lengths.sum(axis=1) * per_word) / 4,
            np.log1p(lengths.max(axis=1)) / 4,
            sizes / PASSAGE_WORDS,
        ]
        buckets = (
            (hashes >> 32).astype(np.uint32) % (WORD_HASH_BUCKETS - 1) + 1
        ) * word_mask
        return cls(
            np.column_stack(style),
            buckets.astype(np.int16),
            sizes_to_offsets(n_passages),
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select the bags at the given document indices."""
        sizes = np.diff(self.bounds)[indices]
        doc_idx, passage_idx = segment_indices(sizes)
        rows = self.bounds[indices[doc_idx]] + passage_idx
        return type(self)(self.style[rows], self.slots[rows], sizes_to_offsets(sizes))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-passage values by document."""
        return np.add.reduceat(values, self.bounds[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value for each of its passages."""
        return np.repeat(values, np.diff(self.bounds), axis=0)
