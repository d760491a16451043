"""Test search jobs against hand-computed results, plus their file I/O and restart behaviour."""

import gzip
from collections import Counter
from pathlib import Path

import pytest
from pytest import approx

from foldwise.plans.search import history, ranking, raw_log, sql
from foldwise.sources.tables import SchemaMismatchError, read_table
from tests import made_up
from tests.support import (
    assert_same_rows,
    get_modification_times,
    configured,
    read_csv,
    run_sql,
    stopped_at,
    to_pandas,
    write_tables,
)

HEADER = ["SessionID", "URLID"]


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    """Write tables where query q returns URLs 10q to 10q + 9 and session 9 has no session row."""
    user_by_session = {1: 100, 2: 100, 3: 200, 4: 100, 5: 200, 6: 300}
    pages = [(1, 0, "Q", 7), (2, 0, "Q", 7), (3, 0, "Q", 7), (3, 1, "Q", 8)]
    pages += [(4, 0, "T", 7), (5, 0, "T", 8), (6, 0, "T", 7), (9, 0, "Q", 7)]
    clicks = [(1, 0, 72), (1, 0, 74), (2, 0, 72), (2, 0, 76), (3, 1, 83), (3, 5, 99)]
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        search_sessions=[
            (session, 1, user) for session, user in user_by_session.items()
        ],
        search_pages=[
            (
                session,
                0,
                kind,
                page,
                query,
                "",
                [(10 * query + n, n) for n in range(10)],
            )
            for session, page, kind, query in pages
        ],
        search_clicks=[(session, 0, page, url) for session, page, url in clicks],
    )


def read_output_urls(output, session_id):
    rows = read_csv(f"{output}/ranking", HEADER)
    return [
        int(url) for row_session_id, url in rows if int(row_session_id) == session_id
    ]


def test_entropy_and_scores(spark, tiny):
    entropy_pdf = to_pandas(history.search_click_entropy(spark, tiny), "query_id")
    assert list(entropy_pdf.entropy) == approx([1.834876, 0.5], abs=1e-6)
    assert list(entropy_pdf.shannon_entropy) == approx([1.5, 0])
    result_df = ranking.search_personal_scores(spark, tiny)
    scores = to_pandas(result_df, "session_id", "url_id").url_score
    expected = {(4, 72): 2 / 5.5, (4, 74): 1 / 5.5, (4, 76): 1 / 5.5, (5, 83): 0.4}
    assert scores[scores > 0].to_dict() == approx(expected)


def test_threshold_controls_reranking_and_rerun_overwrites_output(spark, tiny, output):
    ranking.search_gated_rerank(spark, tiny, output)
    assert read_output_urls(output, 4) == [72, 76, 74, 70, 71, 73, 75, 77, 78, 79]
    assert read_output_urls(output, 5) == list(range(80, 90))
    assert read_output_urls(output, 6) == list(range(70, 80))
    ranking.search_gated_rerank(spark, tiny, output, threshold=0.4)
    assert read_output_urls(output, 5) == [83, 80, 81, 82, *range(84, 90)]


def test_ranking_is_sorted_across_part_files(spark, sample, output):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = ranking.search_gated_rerank(spark, sample, output)
    sorted_urls = to_pandas(
        result_df.fillna(-1), "session_id", "serp_id", "new_rank"
    ).url_id
    assert len(list(Path(output, "ranking").glob("part-*"))) > 1
    csv_rows = [
        (int(s), int(url or -1)) for s, url in read_csv(f"{output}/ranking", HEADER)
    ]
    assert csv_rows == [(session, url) for (session, _, _), url in sorted_urls.items()]


def test_rejects_input_with_schema_mismatch(spark, tmp_path):
    invalid_df = spark.range(1).selectExpr("string(id) AS session_id", "id AS day_no")
    invalid_df.write.parquet(f"{tmp_path}/search_sessions.parquet")
    with pytest.raises(
        SchemaMismatchError, match="session_id should be bigint but is string; user_id"
    ):
        ranking.search_gated_rerank(spark, str(tmp_path))


def test_log_split_is_idempotent(spark, built, output):
    raw_log.search_log_split(spark, built, output)
    kinds = to_pandas(raw_log.search_log_split(spark, built, output), "line_no").kind
    for kind in ("session", "page", "click"):
        assert (
            read_table(spark, output, f"search_{kind}s").count()
            == (kinds == kind).sum()
        )
    rejected = {
        line_no: line for line_no, line in made_up.LOG if kinds[line_no] == "rejected"
    }
    assert dict(spark.read.parquet(f"{output}/quarantine").collect()) == rejected


def test_text_files_are_read_in_order_across_splits(spark, tmp_path, output):
    lines = [line for _, line in made_up.LOG if "\n" not in line]
    (tmp_path / "log").mkdir()
    (tmp_path / "log/a.gz").write_bytes(
        gzip.compress("\r\n".join(lines[:200]).encode())
    )
    (tmp_path / "log/b.txt").write_bytes("\n".join(lines[200:]).encode())
    inputs = {"log_files": f"{tmp_path}/log"}
    table_dir = write_tables(tmp_path / "table", search_log=enumerate(lines, start=1))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert_same_rows(
            raw_log.search_log_split(spark, inputs), run_sql(table_dir, sql.LOG_LINES)
        )
    ranked_df = raw_log.search_log_to_ranking(spark, inputs, output)
    assert_same_rows(ranked_df, run_sql(table_dir, sql.LOG_RANKING))


def test_ranking_reuses_intermediate_tables_only_for_same_log(
    spark, built, sample, output
):
    raw_log.search_log_to_ranking(spark, built, output)
    mtimes_before = get_modification_times(output, "search_*/part-*")
    raw_log.search_log_to_ranking(spark, built, output)
    assert get_modification_times(output, "search_*/part-*") == mtimes_before

    with stopped_at("splits", 3):
        raw_log.search_log_to_ranking(spark, sample, output)
    ranked_df = raw_log.search_log_to_ranking(spark, built, output)
    assert_same_rows(ranked_df, run_sql(built, sql.LOG_RANKING))


def test_batch_is_merged_exactly_once_across_interruptions_and_reruns(
    spark, built, output
):
    with stopped_at("click_counts", 1):
        raw_log.search_counts_merge(spark, built, output)
    log_only_inputs = {"search_log": f"{built}/search_log.parquet"}
    for _ in range(2):
        merged_df = raw_log.search_counts_merge(spark, log_only_inputs, output)
        assert_same_rows(merged_df, run_sql(built, sql.MERGED_CLICK_COUNTS))


def test_second_batch_is_merged_incrementally(spark, built, output, tmp_path):
    raw_log.search_counts_merge(spark, built, output)
    lines = ["1\tM\t1\t55", "1\t0\tQ\t0\t7\t3", "1\t1\tC\t0\t70", "1\t1\tC\t0\t70"]
    second_batch_dir = write_tables(tmp_path, search_log=enumerate(lines))
    merged_df = raw_log.search_counts_merge(spark, second_batch_dir, output)
    assert merged_df.where("user_id = 55").collect() == [(55, 7, 70, 0, 2, 2)]
    assert_same_rows(
        merged_df.where("user_id != 55"), run_sql(built, sql.MERGED_CLICK_COUNTS)
    )


def test_frequent_queries_count_duplicate_rows(spark, built):
    counts = Counter(page[4] for page in made_up.PAGES if page[4] is not None)
    top_queries = to_pandas(history.approx_frequent_queries(spark, built), "query_rank")
    assert list(top_queries.estimated_pages) == [n for _, n in counts.most_common(20)]
    assert list(top_queries.estimated_pages) == [
        counts[query] for query in top_queries.query_id
    ]
    assert set(top_queries.n_total) == {counts.total()}
