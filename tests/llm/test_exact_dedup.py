"""Tests for tree-merge exact deduplication against a pure Python reference."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from foldwise.llm import exact_dedup, frames
from foldwise.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import documents, to_sorted_tuples

LONG_TEXT = "x" * 3_000_000
EDGE_CASE_ROWS = [
    (-(2**63), "a"),
    (2**63 - 1, "a"),
    (1, None),
    (2, ""),
    (3, " "),
    (4, "A"),
    (4, "A"),
]
EDGE_CASE_ROWS += [(5, LONG_TEXT), (6, LONG_TEXT), (7, LONG_TEXT + "y")]


@pytest.mark.parametrize(
    "keep, pick, fan_in", [("smallest", min, 2), ("largest", max, 3)]
)
def test_multilevel_merge_returns_correct_keep_id_and_group_size(
    spark, keep, pick, fan_in
):
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (n, rng.choice(["hot", str(rng.randrange(900))])) for n in range(10, 1500)
    ]
    ids_by_hash = {}
    for doc_id, text in rows:
        ids_by_hash.setdefault(
            hashlib.sha256((text or "").encode()).hexdigest(), []
        ).append(doc_id)
    expected = [
        (i, pick(ids), len(ids), i == pick(ids), sha)
        for sha, ids in ids_by_hash.items()
        for i in ids
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows), keep, fan_in=fan_in, node_entries=140
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, -1])
def test_drop_preserves_schema_and_deduplicates_identical_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [(1, None), (2, ""), (4, "A"), (4, "A"), (4, "B"), (None, "A"), (3, "B")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, None), (4, "A"), (3, "B"), (None, "A")]
    assert to_sorted_tuples(
        row[:2] for row in deduplicated_df.collect()
    ) == to_sorted_tuples(expected)


def test_digest_collision_is_detected_by_merge_and_text_comparison(spark, monkeypatch):
    docs_df = documents(spark, [(1, "ab"), (2, "cd")])
    monkeypatch.setattr(
        exact_dedup, "digest", lambda text: frames.digest(F.lit("the same"))
    )
    with pytest.raises(Exception, match="differ in their second hash"):
        find_exact_duplicates(docs_df, compare_texts=False)
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0))
    with pytest.raises(DigestCollisionError, match="differ in their bytes"):
        find_exact_duplicates(docs_df)


def test_empty_input_returns_no_rows(spark):
    result_df = find_exact_duplicates(documents(spark, []))
    assert result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    assert result_df.collect() == []
