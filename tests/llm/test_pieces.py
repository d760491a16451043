"""Tests for n-best segmentation against brute force and SentencePiece, and for round trips."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx
from sentencepiece import SentencePieceProcessor

from foldwise.llm import pieces, vocabulary
from foldwise.llm.lattice import Lattice
from foldwise.llm.vocabulary import IMPOSSIBLE_SCORE, SCORE_SCALE, Vocabulary
from foldwise.runtime import create_small_dataframe
from tests.llm.support import documents, generate_prose, words

# Appending these bytes to a serialised model sets the model type in its trainer spec to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def shared(spark, model_file):
    return pieces.load_vocabulary(spark, str(model_file))


def test_n_best_segmentations_match_brute_force(spark, shared):
    vocab = shared.value
    valid_ids = np.flatnonzero(vocab.scores > IMPOSSIBLE_SCORE)
    piece_to_id = {
        vocab.surfaces[i].as_py().decode(): int(i)
        for i in valid_ids
        if i != vocab.unknown
    }

    def enumerate_paths(text):
        prefixes = (
            text[:n] for n in range(1, len(text) + 1) if text[:n] in piece_to_id
        )
        return [
            (piece_to_id[p], *rest)
            for p in prefixes
            for rest in enumerate_paths(text[len(p) :])
        ] or [()]

    texts = ["a", "1", "aaaaaaaa", "the  cat, it", "in on at it be", *words(0, 20)]
    encoded_df = pieces.encode(documents(spark, enumerate(texts)), shared, n_best=6)
    actual = sorted(pieces.explode_segmentations(encoded_df).collect())
    for doc_id, text in enumerate(texts):
        scores = {
            p: vocab.scores[list(p)].sum() / SCORE_SCALE
            for p in enumerate_paths(f" {text}")
        }
        rows = [row for row in actual if row.doc_id == doc_id]
        assert [row.score for row in rows] == sorted(scores.values(), reverse=True)[:6]
        assert [scores[tuple(row.ids)] for row in rows] == [row.score for row in rows]
        assert len({tuple(row.ids) for row in rows}) == len(rows)


def test_unigram_segmentation_matches_sentencepiece(model_file, monkeypatch):
    monkeypatch.setattr(vocabulary, "_log_probabilities", lambda scores: scores)
    model = model_file.read_bytes() + UNIGRAM_TRAINER_SPEC
    processor = SentencePieceProcessor(model_proto=model)
    texts = ["internationalisation", "remember"]
    lattice = Lattice(Vocabulary.of(model), pa.array([f" {text}" for text in texts]))
    assert lattice.ids.to_pylist() == processor.encode(texts)
    expected_n_best = processor.nbest_encode(" ".join(texts), nbest_size=10)
    for ids, (score, _) in zip(
        expected_n_best, lattice.best_first([0, 1]), strict=False
    ):
        assert score / SCORE_SCALE == approx(sum(map(processor.get_score, ids)))


def test_score_ties_prefer_shorter_trailing_pieces(spark, shared):
    # A repeated letter can be split into the same pieces in several orders, producing tied scores.
    docs_df = documents(spark, [(n, "1" + "a" * n) for n in range(3, 12)])
    actual = sorted(
        pieces.explode_segmentations(pieces.encode(docs_df, shared, n_best=6)).collect()
    )
    n_ties = 0
    for best in (row for row in actual if row.rank == 0):
        tied = [
            row.ids
            for row in actual
            if (row.doc_id, row.score) == (best.doc_id, best.score)
        ]
        lengths = [
            [len(shared.value.surfaces[i].as_py()) for i in reversed(ids)]
            for ids in tied
        ]
        assert lengths[0] == min(lengths)
        n_ties += len(tied) > 1
    assert n_ties > 2


def test_every_segmentation_round_trips(spark, shared, model_file):
    texts = [
        None,
        "",
        " ",
        "  a\t\r\n b  ",
        "<s><0x41>",
        "\x00𠜎😀 中",
        "a" * 5000,
        generate_prose(1, 50_000),
    ]
    rows = [*enumerate(texts), (None, "a\N{LOWER ONE EIGHTH BLOCK}b"), (2, " ")]
    encoded_df = pieces.encode(documents(spark, rows), shared, n_best=3)
    actual = (
        pieces.explode_segmentations(encoded_df)
        .withColumn("text", pieces.decode("ids", shared))
        .collect()
    )
    assert sum(row.rank == 0 for row in actual) == len(rows)
    processor = SentencePieceProcessor(model_file=str(model_file))
    for row in actual:
        assert row.text == processor.decode(row.ids) == (dict(rows)[row.doc_id] or "")


def test_one_best_has_no_alternatives_and_empty_input_returns_no_rows(spark, shared):
    docs_df = documents(spark, [(1, "hello there")])
    assert pieces.encode(docs_df, shared, n_best=1).first().alternatives == []
    assert pieces.encode(docs_df.limit(0), shared).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, shared):
    id_lists = [None, [], [1, None, 2], [0, -1, 32_000, 258]]
    ids_df = create_small_dataframe(spark, zip(id_lists, strict=True), "ids ARRAY<INT>")
    actual = [text for (text,) in ids_df.select(pieces.decode("ids", shared)).collect()]
    assert actual == [None, "", "", "\N{REPLACEMENT CHARACTER}" * 4]
