"""Test consistent-hash sharding against a row-by-row reference implementation."""

from bisect import bisect_left
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from foldwise.llm import queries
from foldwise.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
)
from tests.llm.support import documents
from tests.support import get_executed_plan, run_sql


@pytest.mark.parametrize("shards, slack", [(7, 0.0), (5, 0.25)])
def test_assigns_rows_to_first_clockwise_shard_with_capacity(spark, shards, slack):
    rows = [
        (n, None if n == 5 else "hot" if n % 3 == 0 else str(n)) for n in range(600)
    ]
    docs = documents(spark, [*rows, (1, "1"), (None, "x" * 2_000_000)])
    nodes = build_hash_ring(shards, 8)
    capacities = compute_shard_capacities(602, shards, slack)
    loads = Counter()
    expected = []
    for position, doc_id in (
        docs.select(F.xxhash64("text"), "doc_id").orderBy(1, 2).collect()
    ):
        start = bisect_left(nodes, (position,))
        clockwise = (nodes[step % len(nodes)][1] for step in count(start))
        shard = next(shard for shard in clockwise if loads[shard] < capacities[shard])
        expected.append(
            (shard, loads[shard], doc_id, nodes[start % len(nodes)][1], "rank")
        )
        loads[shard] += 1
    sharded_df = assign_shards(docs, "text", shards, virtual_nodes=8, slack=slack)
    actual_df = sharded_df.select("shard", "slot", "doc_id", "home_shard", "rank")
    assert sorted(actual_df.collect()) == sorted(expected)
    assert not any(
        keyword in get_executed_plan(actual_df)
        for keyword in ("Python", "Arrow", "RDD")
    )


def test_adding_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        assign_shards(df, "doc_id", n).select("doc_id", "shard") for n in (16, 17)
    )
    assert after.subtract(before).count() < 0.12 * 20_000


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), "text", 4).collect() == []


def test_written_shards_are_complete_and_balanced(spark, sample, output):
    rows = queries.document_shards(spark, sample, output).collect()
    sizes = run_sql(
        sample, "SELECT doc_id, strlen(coalesce(text, '')) + 1 FROM documents"
    )
    assert sorted(row[:2] for row in rows) == sorted(
        zip(*sizes.to_pydict().values(), strict=True)
    )
    loads = Counter(row.shard for row in rows)
    assert (
        sorted(loads) == list(range(16))
        and max(loads.values()) - min(loads.values()) <= 1
    )
    contiguous_slots = {
        (shard, slot) for shard in loads for slot in range(loads[shard])
    }
    assert {(row.shard, row.slot) for row in rows} == contiguous_slots
