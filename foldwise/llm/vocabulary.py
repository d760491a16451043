"""The pieces and scores of a SentencePiece model, as arrays that tasks can search."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# One more than the highest code point; it is in no piece.
NO_CHARACTER = 0x110000
# Scores are whole multiples of 1 / SCORE_UNIT, so that sums are exact and ties are real ties.
SCORE_SCALE = 1 << 20
IMPOSSIBLE_SCORE = -(1 << 60)
# How much worse than the rarest piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10
_NORMALISER_PROBE = " A  \N{LATIN SMALL LIGATURE FI}\t\n"


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Unigram models store log probabilities. BPE models only rank their pieces, in whole numbers,
    and the probability of each is then taken from its place by Zipf's law."""
    if (scores != scores.round()).any():
        return scores
    shares = 1 / np.arange(1, len(scores) + 1)
    return np.log(shares / shares.sum())


@dataclass(frozen=True)
class Vocabulary:
    """``scores`` has one entry per id, and a last one of ``NEVER`` for "no piece"."""

    model: bytes
    surfaces: pa.Array
    scores: np.ndarray
    unknown: int
    byte_ids: np.ndarray | None
    prefix: str
    keeps_text: bool
    longest: int
    # A trie. The position of (state * (NO_CHARACTER + 1) + character) is the next state, less one.
    steps: pd.Index
    piece_of_state: np.ndarray
    # For each pair of bytes, whether some piece or character has them side by side.
    bound_pairs: np.ndarray

    @classmethod
    def of(cls, model: bytes) -> Self:
        """Read the content of a ``.model`` file."""
        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        names = [source.id_to_piece(i).replace(SPACE_MARKER, " ") for i in ids]
        byte_ids = {int(names[i][1:-1], 16): i for i in ids if source.is_byte(i)}
        special = (
            source.is_byte,
            source.is_control,
            source.is_unknown,
            source.is_unused,
        )
        ordinary = [i for i in ids if not any(test(i) for test in special)]

        surfaces = [b""] * len(ids)
        surfaces[source.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
        for value, i in byte_ids.items():
            surfaces[i] = bytes([value])
        steps: dict[int, int] = {}
        ends, bound_pairs = {}, np.zeros((256, 256), bool)
        bound_pairs[:, 0x80:0xC0] = True
        for i in ordinary:
            surfaces[i], state = names[i].encode(), 0
            for character in names[i]:
                step = state * (NO_CHARACTER + 1) + ord(character)
                state = steps.setdefault(step, len(steps) + 1)
            ends[state] = i
            for pair in pairwise(surfaces[i]):
                bound_pairs[pair] = True

        scores = np.full(len(ids) + 1, IMPOSSIBLE_SCORE)
        known = _log_probabilities(np.array([source.get_score(i) for i in ordinary]))
        scores[ordinary] = (known * SCORE_SCALE).round()
        scores[source.unk_id()] = scores[ordinary].min() - UNKNOWN_PENALTY * SCORE_SCALE
        prefix = " " if source.normalize("a").startswith(SPACE_MARKER) else ""
        probed = source.normalize(_NORMALISER_PROBE).replace(SPACE_MARKER, " ")
        return cls(
            model=model,
            surfaces=pa.array(surfaces, pa.binary()),
            scores=scores,
            unknown=source.unk_id(),
            byte_ids=(
                np.array([byte_ids[value] for value in range(256)])
                if byte_ids
                else None
            ),
            prefix=prefix,
            keeps_text=probed == prefix + _NORMALISER_PROBE,
            longest=max(len(names[i]) for i in ordinary),
            steps=pd.Index(np.fromiter(steps, np.int64)),
            piece_of_state=np.array(
                [ends.get(s, -1) for s in range(len(steps) + 1)], np.int32
            ),
            bound_pairs=bound_pairs.ravel(),
        )

    def normalise(self, texts: list[str]) -> list[str]:
        """The texts as the model segments them. Spaces stay spaces."""
        if self.keeps_text:
            return [text and self.prefix + text for text in texts]
        source = SentencePieceProcessor(model_proto=self.model)
        return [source.normalize(text).replace(SPACE_MARKER, " ") for text in texts]

    def spell(self, character: int) -> list[int]:
        """The ids for a character that is no piece: its bytes, if the model has byte pieces."""
        if self.byte_ids is None:
            return [self.unknown]
        return self.byte_ids[list(chr(character).encode())].tolist()
