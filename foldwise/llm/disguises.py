"""Normalise text whose spelling has been obfuscated to evade a filter."""

from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.words import from_utf8_buffers, translate, to_utf8_buffers

# The soft hyphen and zero-width spaces, joiners and direction marks.
_INVISIBLE_CHARS = r"[\x{00AD}\x{200B}-\x{200F}\x{2060}\x{FEFF}]"
# Maps digits and symbols to the letters they resemble.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457$", b"oieasts")


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data >= ord("a")) & (data <= ord("z"))


def _get_adjacent_flags(
    flags: np.ndarray, has_prev: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next byte's flags. ``has_prev`` is false at text boundaries."""
    return np.roll(flags, 1) & has_prev[:-1], np.roll(flags, -1) & has_prev[1:]


def _decode_leetspeak(data: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
    decoded, (prev_is_letter, next_is_letter) = translate(
        data, _LEETSPEAK_TABLE
    ), _get_adjacent_flags(_is_letter(data), has_prev)
    leet_indices = np.flatnonzero(decoded != data)
    run_ids = np.cumsum(
        (np.diff(leet_indices, prepend=-1) > 1) | ~has_prev[leet_indices]
    )
    number_indices = leet_indices[
        np.bincount(
            run_ids, prev_is_letter[leet_indices] | next_is_letter[leet_indices]
        )[run_ids]
        == 0
    ]
    decoded[number_indices] = data[number_indices]
    decoded[prev_is_letter & next_is_letter & (data == ord("@"))] = ord("a")
    return decoded


def deobfuscate(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and undo common obfuscations. ``texts`` must not contain nulls.

    Full-width and stylised letters are NFKC-normalised, and invisible characters are removed.
    Leetspeak next to a letter from a to z is decoded; "@" only between two letters, as it also
    starts usernames. Runs of three or more of the same letter are collapsed to one.
    """
    # Arrow's own normalisation would leave accented letters decomposed.
    normalized = pa.array(
        [normalize("NFKC", text) for text in texts.to_pylist()], pa.large_string()
    )
    data, offsets = to_utf8_buffers(
        pc.utf8_lower(pc.replace_substring_regex(normalized, _INVISIBLE_CHARS, ""))
    )
    has_prev = np.ones(len(data) + 1, bool)
    has_prev[offsets] = False
    data = _decode_leetspeak(data, has_prev)
    is_repeat = _is_letter(data) & (data == np.roll(data, 1)) & has_prev[:-1]
    drop_indices = np.flatnonzero(
        is_repeat & np.logical_or(*_get_adjacent_flags(is_repeat, has_prev))
    )
    return from_utf8_buffers(
        np.delete(data, drop_indices), offsets - np.searchsorted(drop_indices, offsets)
    )
