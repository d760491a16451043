"""Tests for phrase counts and collocations against a brute-force reference on synthetic text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import hat_trie, phrase_counts
from foldwise.llm.collocations import find_collocations, rank_collocations
from foldwise.llm.phrase_counts import (
    COUNTS_SCHEMA,
    count_into_runs,
    count_phrases,
    merge_runs,
)
from foldwise.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.support import with_clashing_columns, words

TEXTS = st.text("aAbé ÉZ\t.,\n\x0b\x00\x1f😀-", max_size=60)
ROWS = st.lists(st.tuples(st.sampled_from(["en", "de", ""]), TEXTS), max_size=8)


def documents(spark, rows):
    rows_with_ids = [
        (None if n % 5 == 0 else n // 2, *row) for n, row in enumerate(rows)
    ]
    df = create_small_dataframe(
        spark, rows_with_ids, "doc_id BIGINT, lang STRING, text STRING"
    )
    return with_clashing_columns(df).selectExpr(
        "*", "1 AS phrase", "2 AS words", "3 AS marks"
    )


def build_count_runs(rows, max_words, n_parts):
    batches = (pa.record_batch({"lang": [lang], "text": [text]}) for lang, text in rows)
    return list(count_into_runs(batches, max_words, n_parts))


def simulate_distributed_count(rows, max_words, n_parts):
    """Count phrases with two map tasks, a simulated shuffle and one reduce task."""
    runs = build_count_runs(rows[::2], max_words, n_parts) + build_count_runs(
        rows[1::2], max_words, n_parts
    )
    if not runs:
        return Counter()
    shuffled = pa.Table.from_batches(runs).sort_by(
        [("lang", "ascending"), ("part", "ascending")]
    )
    counts = Counter()
    for batch in merge_runs(iter(shuffled.to_batches(3)), 1):
        for lang, phrase, n_words, count in zip(
            *batch.to_pydict().values(), strict=True
        ):
            key = lang, tuple(phrase.split(" ")[:n_words])
            assert not n_words or key not in counts
            counts[key] += count
    return +counts


@settings(deadline=None, max_examples=150)
@given(
    ROWS,
    st.integers(1, 5),
    st.sampled_from([1, 3, 70_000]),
    st.sampled_from([4, 10**6]),
)
def test_counts_are_exact_regardless_of_burst_and_spill_thresholds(
    rows, max_words, n_parts, threshold
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hat_trie, "CONTAINER_KEYS", threshold)
        for name in ("CHUNK_BYTES", "SPILL_PHRASES", "MERGE_BYTES"):
            patch.setattr(phrase_counts, name, 5 * threshold)
        actual = simulate_distributed_count(rows, max_words, n_parts)
    assert actual == brute_force.phrase_counts(rows, max_words)


def test_trie_bursts_only_under_common_prefixes_and_iterates_in_order(monkeypatch):
    monkeypatch.setattr(hat_trie, "CONTAINER_KEYS", 64)
    rng = np.random.default_rng(0)
    trie = hat_trie.TrieNode(3, 21)
    expected = Counter()

    def add_keys(max_first_id, max_second_id):
        ids = [
            rng.integers(1, max_id + 1, 300)
            for max_id in (max_first_id, max_second_id, 2**21 - 1)
        ]
        keys = np.r_[ids[0] << 42 | ids[1] << 21 | ids[2], ids[0] << 42]
        expected.update(keys.tolist())
        trie.add(*np.unique(keys, return_counts=True))
        return trie.depth()

    assert [
        add_keys(2**21 - 1, 9999),
        add_keys(2, 9999),
        add_keys(2, 1),
        add_keys(2**21 - 1, 9),
    ] == [1, 2, 3, 3]
    assert list(zip(*trie.items(), strict=True)) == sorted(expected.items())
    assert trie.size == len(expected)


def test_counts_are_exact_when_vocabulary_exceeds_id_space():
    rows = [("en", " ".join(f"w{n % 9000}" for n in range(20_000)))]
    assert simulate_distributed_count(rows, 5, 4) == brute_force.phrase_counts(rows, 5)


def test_frequent_first_word_does_not_skew_partitions():
    (runs,) = build_count_runs(
        [("en", " ".join(f"the w{n}" for n in range(30_000)))], 3, 16
    )
    sizes = [len(marks) for marks in runs["marks"].to_pylist()]
    assert len(sizes) == 16 and max(sizes) < 1.2 * min(sizes)


@pytest.mark.parametrize("rules", [(3, 10, 50, 2000), (4, 3, 80, 25), (2, 1, 50, 5)])
def test_collocations_match_brute_force(spark, rules):
    rng = random.Random(1)
    fragments = [
        "New York",
        "new york City",
        "ad\thoc",
        "É a",
        "é a",
        "😀 ｚ",
        "x x x x",
        *"abc.,\n",
    ]
    rows = [
        (rng.choice(["en", None]), " ".join(rng.choices(fragments, k=40)))
        for _ in range(40)
    ]
    rows += [
        rows[0],
        rows[0],
        ("en", None),
        (None, ""),
        ("de", "only once"),
        ("fr", " . \t"),
    ]
    rows += [("und", "tie one. tie two. " * 12)]
    result_df = find_collocations(documents(spark, rows), *rules)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
    assert sorted(map(tuple, result_df.collect())) == brute_force.collocations(
        rows, *rules
    )


def test_long_text_is_counted_without_truncation(spark):
    rows = [("en", " ".join(words(0, 400_000)) + " the very end" * 30)]
    actual = (
        count_phrases(documents(spark, rows), min_count=30)
        .filter("n_words > 0")
        .collect()
    )
    expected = brute_force.phrase_counts(rows, 3)
    assert {row.phrase: row["count"] for row in actual} == {
        " ".join(phrase): count
        for (_, phrase), count in expected.items()
        if phrase and count >= 30
    }


def test_scores_are_exact_when_products_overflow_int64(spark):
    count = 333_333_333_333_333
    left = 999_999_999_999_999
    right = 444_444_444_444_445
    rows = [
        ("en", "p q", 2, count),
        ("en", "p", 1, left),
        ("en", "q", 1, right),
        ("en", "", 0, 2**62),
    ]
    (actual,) = rank_collocations(
        create_small_dataframe(spark, rows, COUNTS_SCHEMA)
    ).collect()
    assert actual == (
        "en",
        1,
        "p q",
        count,
        left,
        right,
        2**62,
        10**6 * count * count // (left * right),
    )
    assert actual.score == 249_999


def test_input_without_words_returns_no_rows(spark):
    for rows in ([], [("en", None), (None, "...")]):
        assert find_collocations(documents(spark, rows)).collect() == []
