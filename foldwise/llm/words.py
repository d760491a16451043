"""Vectorised tokenization of text batches, using flat arrays to avoid per-token loops."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# Any large odd number serves as the base of a polynomial hash modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# UTF-8 lead byte and sequence length for the Latin-1 and general punctuation and symbol blocks.
_PUNCTUATION_BLOCKS = ((0xC2, 2), (0xE2, 3))
# UTF-8 lead byte range for kana and Chinese characters, which are written without spaces.
_UNSPACED_SCRIPTS = (0xE3, 0xE9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that contiguous segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data and byte offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 data and offsets; the inverse of ``to_utf8_buffers``."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    span_idx, chunk_idx = segment_indices(chunk_counts)
    offsets = starts[span_idx] + 8 * chunk_idx
    overrun = np.maximum(offsets + 8 - ends[span_idx], 0).view(np.uint64)
    hashes = mix64(
        mix64(chunks[offsets] << (overrun << 3))
        + (8 * chunk_idx + 1).view(np.uint64)
        + overrun
    )
    return np.diff(np.cumsum(hashes)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes. Shorter input returns an empty array."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows]
    for offset in range(1, window_size):
        window_hashes = window_hashes * HASH_BASE + hashes[offset : offset + n_windows]
    return mix64(window_hashes)


@dataclass(frozen=True)
class TokenizedTexts:
    """Token offsets for a batch of texts.

    Token ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans tokens ``bounds[t]:bounds[t + 1]``
    and bytes ``byte_bounds[t]:byte_bounds[t + 1]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Self:
        """Tokenize by splitting on ASCII whitespace."""
        data, byte_bounds = to_utf8_buffers(texts)
        return cls._runs(
            data, byte_bounds, translate(data, _NON_WHITESPACE).view(bool), byte_bounds
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Self:
        """Tokenize into alphanumeric runs, or single characters for scripts without spaces."""
        data, byte_bounds = to_utf8_buffers(texts)
        token_mask = translate(data, _ALPHANUMERIC).view(bool)
        for lead_byte, n_bytes in _PUNCTUATION_BLOCKS:
            token_mask[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)
            ] = False
        cjk_starts = np.flatnonzero(
            (data >= _UNSPACED_SCRIPTS[0]) & (data <= _UNSPACED_SCRIPTS[1])
        )
        return cls._runs(
            data,
            byte_bounds,
            token_mask,
            np.concatenate([byte_bounds, cjk_starts, cjk_starts + 3]),
        )

    @classmethod
    def _runs(cls, data, byte_bounds, token_mask, split_offsets) -> Self:
        continues_token = np.zeros(len(data) + 1, bool)
        continues_token[1:-1] = token_mask[1:] & token_mask[:-1]
        continues_token[split_offsets] = False
        starts = np.flatnonzero(token_mask & ~continues_token[:-1])
        ends = np.flatnonzero(token_mask & ~continues_token[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_spans(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of each token's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spellings(self) -> pa.Array:
        """Return the tokens as a string array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return from_utf8_buffers(self.data, offsets).take(
            np.arange(1, len(offsets) - 1, 2)
        )
