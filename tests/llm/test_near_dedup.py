"""Tests for near-duplicate components against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from foldwise.llm import frames, minhash, near_dedup
from foldwise.llm.components import components
from foldwise.llm.near_dedup import Similarity, find_near_duplicates, star_edges
from foldwise.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.support import documents, to_sorted_tuples, words


def apply_random_edits(base_words, seed, n_edits):
    rng = random.Random(seed)
    edited_words = list(base_words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(base_words))] = f"edit{rng.randrange(3)}"
    return " ".join(edited_words)


def make_edge_case_texts():
    """Build a near-threshold cluster, a long transitive chain, partial overlaps and edge cases."""
    base_words = words(0, 120)
    chain = words(1, 260)
    passage = words(2, 80)
    texts = [apply_random_edits(base_words, seed, 1 + seed % 5) for seed in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 160, 6)]
    texts += [" ".join(passage + words(10 + seed, 25)) for seed in range(40)]
    texts += [None, "", " \t", "", "one", "ONE ", "one two", "one\ntwo", "É", "é"]
    texts += [
        "a a a a a",
        "a a a",
        " ".join(words(3, 60_000)),
        " ".join(words(3, 59_000)),
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -5))


def test_near_duplicate_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 16)
    texts = make_edge_case_texts()
    reference = brute_force.near_duplicate_components(texts, 3, 85)
    rows = [*texts.items(), (0, texts[0]), (None, "one")]
    result_df = find_near_duplicates(documents(spark, rows), Similarity(3, 85)).drop(
        "text_sha256"
    )
    expected = [(i, *reference[i], reference[i][1] == i) for i, _ in rows[:-1]]
    expected.append((None, 1, None, True))
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_links_similar_members_that_do_not_match_star_centre(spark, monkeypatch):
    def build_single_star(sets_df):
        return sets_df.filter("node > 0").selectExpr("node", "0L AS centre", "size")

    monkeypatch.setattr(near_dedup, "star_edges", build_single_star)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 2)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    texts = {
        n: apply_random_edits(words(n and n % 3 + 1, 200), n, 1) for n in range(10)
    }
    result_df = find_near_duplicates(documents(spark, texts.items())).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == {n: n and (n - 1) % 3 + 1 for n in range(10)}


def test_star_edges_emits_one_edge_per_non_centre_bucket_member(spark):
    buckets_expr = "array(7L, 8 + id % 2, 100 + id) AS buckets"
    sets_df = spark.range(3000).selectExpr("id AS node", "1 AS size", buckets_expr)
    assert star_edges(sets_df).count() == 2999 + 1499


@pytest.mark.parametrize("n_words", [12, 120, 3000])
def test_minhash_signatures_estimate_jaccard_similarity(n_words):
    texts = []
    for pair_id in range(60):
        tokens = [f"{pair_id}w{n}" for n in range(n_words)]
        texts += [
            " ".join(tokens[: 5 * n_words // 6]),
            " ".join(tokens[n_words // 6 :]),
        ]
    signatures = minhash.compute_signatures(
        minhash.build_shingle_sets(pa.array(texts), 1), 180
    )
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == approx(2 / 3, abs=0.02)


def test_connected_components_match_brute_force_on_random_graph(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    expected = brute_force.connected_components(range(150), edges)
    actual = components(
        create_small_dataframe(spark, edges, "a BIGINT, b BIGINT")
    ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_empty_input_returns_no_rows(spark):
    result_df = find_near_duplicates(documents(spark, []), Similarity())
    assert result_df.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
        "text_sha256",
    ]
    assert result_df.collect() == []
