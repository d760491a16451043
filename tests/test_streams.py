"""Streaming tests covering late and out-of-order data, mid-batch failures and recovery."""

import re
from contextlib import nullcontext
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from foldwise.plans.search.sql import LOG_LINES
from foldwise.runtime import create_small_dataframe
from foldwise.sources.tables import read_table
from foldwise.streaming import scoring, search, sinks, sql
from tests.made_up import TABLES, TRUE_COUNTS
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    rms,
    run_sql,
    stopped_at,
    to_pandas,
    write_rows,
)

PAGES_AND_CLICKS = ["search_pages", "search_clicks"]
BUCKETED_ENTROPY = partial(search.stream_click_entropy, n_buckets=3)
BUCKETED_RERANK = partial(search.stream_rerank_pages, n_buckets=3)


def delete_last_commit(output):
    """Delete each checkpoint's latest commit to simulate a crash just before the batch commits."""
    for commits_dir in Path(output).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_in_three_increments(
    spark, job, input_dir, tmp_path, streaming_tables, failing_table=None
):
    inputs = {name: f"{input_dir}/{name}.parquet" for name in TABLES}
    inputs |= {f"arriving_{name}": f"{tmp_path}/{name}" for name in streaming_tables}
    output = f"{tmp_path}/output"
    for increment in range(3):
        for name in streaming_tables:
            rows = TABLES[name][::-1][increment::3]
            write_rows(tmp_path / name / f"{increment}.parquet", name, rows)
        should_fail = increment == 1 and failing_table
        with stopped_at(f"output/{failing_table}", 1) if should_fail else nullcontext():
            result = job(spark, inputs, output)
        if increment == 0:
            delete_last_commit(output)
    return result


@pytest.mark.parametrize(
    "job, arriving, stopping_table, statement",
    [
        (search.stream_page_click_join, PAGES_AND_CLICKS, None, sql.MATCHED_CLICKS),
        (BUCKETED_ENTROPY, ["search_clicks"], "entropy", sql.CLICKED_QUERY_ENTROPY),
        (BUCKETED_RERANK, ["search_log"], "rankings", sql.ARRIVING_PAGE_RANKING),
        (
            scoring.stream_classifier_metrics,
            ["class_scores"],
            "metrics",
            sql.CLASSIFIER_METRICS,
        ),
    ],
    ids=["join", "entropy", "rerank", "metrics"],
)
def test_restarts_do_not_drop_or_duplicate_rows(
    spark, built, tmp_path, job, arriving, stopping_table, statement
):
    result = run_in_three_increments(
        spark, job, built, tmp_path, arriving, stopping_table
    )
    assert_same_rows(result, run_sql(built, statement))


def test_each_log_line_is_routed_to_exactly_one_table(spark, built, tmp_path, output):
    summary = run_in_three_increments(
        spark,
        search.stream_search_log_split,
        built,
        tmp_path,
        ["search_log"],
        "search_pages",
    )
    assert_same_rows(summary, run_sql(built, sql.SESSION_SUMMARIES))
    table_dirs = {
        kind: f"search_{kind}s.parquet" for kind in ("session", "page", "click")
    }
    for kind, table_dir in (table_dirs | {"rejected": "quarantine"}).items():
        expected = run_sql(
            built, f"SELECT line_no FROM ({LOG_LINES}) WHERE kind = '{kind}'"
        )
        assert_same_rows(
            spark.read.parquet(f"{output}/{table_dir}").select("line_no"), expected
        )


def test_interrupted_replay_counts_rows_exactly_once(spark, built, output):
    with stopped_at("replay/class_scores", 1):
        scoring.stream_classifier_metrics(spark, built, output)
    for _ in range(2):
        result = scoring.stream_classifier_metrics(spark, built, output)
        assert_same_rows(result, run_sql(built, sql.CLASSIFIER_METRICS))


def test_upserts_are_idempotent_and_survive_compaction(spark, output):
    schema, expected = "key INT, value INT", {}
    table = sinks.UpsertTable(spark, output, schema, ["key"])
    for batch_id, changes in enumerate(
        [{1: 1, 2: 2}, {2: None}, {}, {3: 3, 1: 4}, {3: 5}]
    ):
        table.upsert(create_small_dataframe(spark, changes.items(), schema), batch_id)
        table.upsert(create_small_dataframe(spark, [(9, 9)], schema), batch_id)
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert {Path(name).parts[-3] for name in table.read().inputFiles()} == {
        "step=3",
        "step=4",
    }


def test_read_scans_bounded_steps_and_prunes_buckets(spark, output):
    schema, expected = "key BIGINT, value BIGINT", {}
    table = sinks.UpsertTable(spark, output, schema, ["key"], n_buckets=8)
    for batch_id in range(23):
        changes = {(7 * batch_id + offset) % 40: batch_id for offset in range(5)}
        table.upsert(create_small_dataframe(spark, changes.items(), schema), batch_id)
        expected |= changes
        assert len({Path(name).parts[-3] for name in table.read().inputFiles()}) <= 4
    assert dict(table.read().collect()) == expected

    matched_df = table.read(touched_by=create_small_dataframe(spark, [(9, 0)], schema))
    assert matched_df.collect() == [(9, expected[9])]
    assert re.search(
        r"PartitionFilters: \[[^\]]*bucket#\d+ = \d", get_executed_plan(matched_df)
    )


def test_read_prunes_buckets_for_large_batch_of_recent_ids(spark, output):
    table = sinks.UpsertTable(
        spark, output, "id BIGINT, value BIGINT", ["id"], 16, key_span=1000
    )
    table.upsert(spark.range(50_000).selectExpr("id", "-id AS value"), 0)
    matched_df = table.read(touched_by=spark.range(49_100, 49_900))
    assert matched_df.count() == 800
    assert re.search(
        r"PartitionFilters: \[[^\]]*bucket#\d+ = \d", get_executed_plan(matched_df)
    )


def test_replay_to_same_output_rejects_changed_input(spark, built, empty, output):
    scoring.stream_classifier_metrics(spark, empty, output)
    with pytest.raises(ValueError, match="class_scores has changed"):
        scoring.stream_classifier_metrics(spark, built, output)


def test_out_of_order_log_line_retracts_ranking(spark, built, tmp_path, output):
    inputs = {name: f"{built}/{name}.parquet" for name in TABLES}
    inputs["arriving_search_log"] = f"{tmp_path}/log"
    increments = [
        ([(9, "1\t0\tT\t0\t7\t\t1,1\t2,1"), (8, "1\t0\tT\t1\t7\t\t3,1")], []),
        ([(7, "1\tM\t1\t55")], [1, 2, 3]),
        ([(2, "1\t0\tT\t0\t7\t\t4,1"), (1, "1\t0\tQ\t1\t7\t\t3,1")], [4]),
    ]
    for increment, (lines, expected_urls) in enumerate(increments):
        write_rows(tmp_path / f"log/{increment}.parquet", "search_log", lines)
        ranking = search.stream_rerank_pages(spark, inputs, output)
        assert sorted(row.url_id for row in ranking.collect()) == expected_urls


def test_streaming_issue_scores_match_batch_scores(spark, built, tmp_path, output):
    job = scoring.stream_issue_scoring
    result = run_in_three_increments(spark, job, built, tmp_path, ["issues"])
    assert_same_rows(
        result,
        scoring.score_issues(read_table(spark, built, "issues"), output).toArrow(),
    )
    test_pdf = to_pandas(result.where("is_test"), "issue_id")
    true_log_views = np.log1p([TRUE_COUNTS[issue_id][2] for issue_id in test_pdf.index])
    assert (
        rms(np.log1p(test_pdf.predicted_views) - true_log_views)
        < 0.3 * true_log_views.std()
    )
