"""Shingling, one-permutation MinHash signatures, and exact set intersection sizes."""

import math
from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.words import TokenizedTexts, hash_windows, mix64

_OVERLAP_COLUMNS = 4096


def _firsts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each value in a sorted array."""
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return is_first


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_firsts(sorted_values)]


def _flatten_sets(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(sets)), list(map(len, sets))), np.concatenate(sets)


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_words`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words yields a
    single shingle containing all of them, and a text with no words yields an empty set.
    """
    words = TokenizedTexts.between_blanks(pc.ascii_lower(texts))
    hashes = words.hashes()
    return [
        _sorted_unique(
            hash_windows(hashes[start:end], min(shingle_words, max(end - start, 1)))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def compute_signatures(sets: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute one-permutation MinHash signatures with optimal densification (Shrivastava, 2017).

    The hash range is split into bins, each storing its minimum shingle hash. An empty bin follows
    its own pseudorandom probe sequence, identical across sets, and copies the first non-empty bin.
    The probability that two sets match in a bin then equals their Jaccard similarity. An empty
    set has an all-zero signature.
    """
    set_indices, shingles = _flatten_sets(sets)
    cells = set_indices * n_bins + _assign_bins(shingles, n_bins)
    is_min = _firsts(cells)
    values = np.zeros(len(sets) * n_bins, np.uint64)
    filled = np.zeros(len(sets) * n_bins, bool)
    values[cells[is_min]], filled[cells[is_min]] = shingles[is_min], True

    filled_by_set = filled.reshape(-1, n_bins)
    rows, empty_bins = np.nonzero(
        ~filled_by_set & filled_by_set.any(axis=1, keepdims=True)
    )
    for attempt in count(1):
        if not len(rows):
            return values.reshape(-1, n_bins)
        probes = _assign_bins(
            mix64(np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype="u8")),
            n_bins,
        )
        source_cells = rows * n_bins + probes[empty_bins]
        found = filled[source_cells]
        values[(rows * n_bins + empty_bins)[found]] = values[source_cells[found]]
        rows = rows[~found]
        empty_bins = empty_bins[~found]


def required_band_count(similarity: float, band_rows: int, miss_rate: float) -> int:
    """Return the number of LSH bands needed to meet ``miss_rate`` at the given similarity."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_rows)))


def compute_lsh_buckets(
    sets: Sequence[np.ndarray], n_bands: int, band_rows: int
) -> np.ndarray:
    """Return one LSH bucket per set and band, hashed from the band's position and bin values."""
    n_bins = n_bands * band_rows
    bin_hashes = mix64(
        compute_signatures(sets, n_bins) + np.arange(n_bins, dtype=np.uint64)
    )
    return bin_hashes.reshape(-1, n_bands, band_rows).sum(axis=2).view(np.int64)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    flattened = _flatten_sets(left), _flatten_sets(right)
    common = np.intersect1d(
        *(_sorted_unique(shingles) for _, shingles in flattened), assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _OVERLAP_COLUMNS):
        chunk = common[start : start + _OVERLAP_COLUMNS]
        indicators = [np.zeros((size, len(chunk)), np.float32) for size in counts.shape]
        for matrix, (set_indices, shingles) in zip(indicators, flattened, strict=True):
            in_range = np.flatnonzero((shingles >= chunk[0]) & (shingles <= chunk[-1]))
            columns = np.searchsorted(chunk, shingles[in_range])
            is_match = chunk[columns] == shingles[in_range]
            matrix[set_indices[in_range[is_match]], columns[is_match]] = 1
        counts += (indicators[0] @ indicators[1].T).astype(np.int64)
    return counts
