"""Tests for greedy tiling against brute force, and for leak detection in synthetic documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import decontamination
from foldwise.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    get_template_items,
)
from foldwise.llm.tiling import find_greedy_tiles
from foldwise.llm.words import mix64
from foldwise.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.support import documents, with_clashing_columns, words

SEQUENCES = st.lists(st.integers(1, 3), max_size=30)


def benchmark(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "item_id BIGINT, text STRING")
    )


def linked(row, template_items):
    """Return the IDs of all benchmark items leaked into a document, directly or via a template."""
    return {leak.item_id for leak in row.leaks} | {
        item.item_id
        for leak in row.stock_leaks
        for item in template_items
        if item.template == leak.template
        and (leak.is_quoted or item.enough <= leak.covered)
    }


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (item, doc))
    assert find_greedy_tiles(*hashed, min_match) == brute_force.greedy_tiles(
        item, doc, min_match
    )


def test_detects_reordered_and_reformatted_items_without_false_positives(spark):
    item, noise = words(0, 40), " ".join(words(1, 50))
    item_text = " ".join(item)
    shuffled = f" {noise} ".join(
        " ".join(item[start : start + 8]) for start in (32, 8, 24, 0, 16)
    )
    rows = [
        (1, shuffled),
        (2, " ".join(words(2, 200_000)) + "\n“" + "!! ".join(item).upper()),
    ]
    rows += [
        (3, " ".join(item[:20])),
        (4, " ".join(item[:19] * 3)),
        (5, " ".join(item[::-1])),
    ]
    rows += [
        (6, None),
        (7, ""),
        (8, "too short"),
        (None, item_text),
        (9, item_text),
        (9, item_text),
    ]
    rows += [(10, " ".join(item[:12] * 3)), (11, " ".join(item[:10] + item[20:29]))]
    rows += [(12, " ".join(item[:10] + item[20:30]))]
    items = [
        (70, item_text),
        (70, item_text),
        (71, None),
        (72, "too short"),
        (None, "never seen at all"),
    ]
    actual = find_leaks(documents(spark, rows), benchmark(spark, items)).collect()
    assert len(actual) == len(rows) and {row.n_unchecked_items for row in actual} == {1}
    contaminated = {row.doc_id: row for row in actual if row.contaminated}
    expected_coverage = {1: 1, 2: 1, 3: 0.5, 4: 19 / 40, 9: 1, 12: 0.5, None: 1}
    assert {i: row.coverage for i, row in contaminated.items()} == expected_coverage
    assert contaminated[2].leaks == [(70, 1, [(0, 200_000, 40)])]
    assert [tile.doc_start for tile in contaminated[1].leaks[0].tiles] == [
        174,
        58,
        232,
        116,
        0,
    ]
    assert {row[2:4] for row in actual if not row.contaminated} == {(0, 0)}


def test_long_match_is_a_leak_regardless_of_item_length(spark):
    short_item = words(4, 59)
    long_item = words(5, 400)
    passage = words(6, 40)
    items = [short_item, long_item, *(passage + words(300 + n, 60) for n in range(10))]
    excerpts = [
        short_item[10:39],
        long_item[100:290],
        long_item[7:20],
        long_item[7:19],
        long_item[:12] + long_item[50:62],
    ]
    excerpts += [passage[start : start + 13] for start in (0, 5, 27)]
    tables = [
        [(n, " ".join(tokens)) for n, tokens in enumerate(corpus)]
        for corpus in (excerpts, items)
    ]
    docs_df = documents(spark, tables[0])
    benchmark_df = benchmark(spark, tables[1])
    actual = [row[2:4] for row in sorted(find_leaks(docs_df, benchmark_df).collect())]
    assert actual == [
        (1, 29 / 59),
        (1, 190 / 400),
        (1, 13 / 400),
        (0, 0),
        (0, 0),
        *[(10, 0.13)] * 3,
    ]
    assert {
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    } == {3, 4}


@pytest.mark.parametrize("long_match", [13, 100])
def test_no_false_negatives_with_boilerplate_and_saturated_prefilter(
    spark, monkeypatch, long_match
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", 512)
    boilerplate = words(3, 12)
    items = {n: boilerplate + words(100 + n, n) for n in range(24)}
    docs = {
        n: words(200 + n, 5) + boilerplate[n % 5 :] + items[n][12 : 12 + n // 3]
        for n in items
    }
    expected = {
        (doc_id, item_id)
        for doc_id, doc in docs.items()
        for item_id, item in items.items()
        if (lengths := [tile[2] for tile in brute_force.greedy_tiles(item, doc, 4)])
        if 2 * sum(lengths) >= len(item) or max(lengths) >= long_match
    }
    tables = [
        [(n, " ".join(tokens)) for n, tokens in corpus.items()]
        for corpus in (docs, items)
    ]
    input_dfs = documents(spark, tables[0]), benchmark(spark, tables[1])
    actual = find_leaks(*input_dfs, long_match=long_match).collect()
    template_items = get_template_items(input_dfs[1], long_match=long_match).collect()
    assert {
        (row.doc_id, item_id)
        for row in actual
        for item_id in linked(row, template_items)
    } == expected
    assert (
        all(row.n_items == len(linked(row, template_items)) for row in actual)
        and template_items
    )
    assert 24 < len(expected) < 24 * 24


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    result_df = find_leaks(documents(spark, [(1, "a b c d e")]), benchmark(spark, []))
    assert result_df.collect() == [(1, False, 0, 0, [], [], False, 0)]
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "a b c d e")])).collect()
        == []
    )


def test_output_size_is_linear_when_all_items_and_documents_share_an_instruction(spark):
    instruction, n = " ".join(words(7, 16)), 2000
    questions = [" ".join(f"q{i}w{j}" for j in range(20)) for i in range(n)]
    items = [(i, f"{instruction} {question}") for i, question in enumerate(questions)]
    docs = [(i, f"d{i} {instruction} then") for i in range(1, n)]
    input_dfs = documents(spark, [(0, items[5][1]), *docs]), benchmark(spark, items)
    first, *others = sorted(find_leaks(*input_dfs).collect())
    assert (first.n_items, first.coverage, first.stock_only) == (n, 1, False)
    assert [leak.item_id for leak in first.leaks] == [5]
    summaries = {
        (r.n_items, len(r.leaks), len(r.stock_leaks), r.stock_only) for r in others
    }
    assert len(others) == n - 1 and summaries == {(n, 0, 1, True)}
    assert linked(others[0], get_template_items(input_dfs[1]).collect()) == set(
        range(n)
    )


def test_lower_min_match_detects_short_items(spark):
    docs_df = documents(spark, [(1, "so too short"), (2, "short too")])
    input_dfs = docs_df, benchmark(spark, [(7, "too short")])
    result_df = find_leaks(*input_dfs, min_match=2).select(
        "doc_id", "contaminated", "n_unchecked_items"
    )
    assert sorted(result_df.collect()) == [(1, True, 0), (2, False, 0)]
