"""Streaming jobs for the search log, result pages and clicks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import clicks
from foldwise.operators.clicks import ENTROPY_THRESHOLD, PAGE_KEYS, USER_QUERY_URL_KEYS
from foldwise.operators.joins import lookup
from foldwise.plans.search.history import read_history
from foldwise.plans.search.ranking import preaggregate_facts
from foldwise.runtime import (
    cached,
    run_in_parallel,
    resolve_output_folder,
    ship_package,
)
from foldwise.sources import search_log
from foldwise.sources.journal import Journal
from foldwise.sources.schemas import RESULT_LIST_TYPE
from foldwise.sources.search_log import TABLE_BY_KIND, parse_log
from foldwise.sources.tables import Inputs, read_table, get_table_path
from foldwise.streaming.arrivals import StreamingInputs
from foldwise.streaming.sinks import (
    UpsertTable,
    append_to_parquet,
    foreach_update_batch,
)

PAGE_URL_KEY = [*PAGE_KEYS, "url_id"]
QUERY_URL_KEY = ["query_id", "url_id"]
PAGES_PER_BUCKET = 1_000_000
# Session IDs increase over time. This many consecutive IDs share a bucket.
SESSION_SPAN = 1 << 16

PAGE_KEY_SCHEMA = "session_id BIGINT, serp_id BIGINT"
GROUPED_CLICKS_SCHEMA = (
    f"{PAGE_KEY_SCHEMA}, url_id BIGINT, time_passed_list ARRAY<BIGINT>"
)
SESSION_SUMMARY_SCHEMA = (
    "session_id BIGINT, day_no BIGINT, user_id BIGINT, n_pages BIGINT, n_clicks BIGINT,"
    " n_lines BIGINT, last_time BIGINT"
)
ENTROPY_SCHEMA = "query_id BIGINT, n_rows BIGINT, n_clicks BIGINT, entropy DOUBLE"
PAGE_QUERIES_SCHEMA = f"{PAGE_KEY_SCHEMA}, query_id BIGINT"
FACT_COUNTS_SCHEMA = "query_id BIGINT, url_id BIGINT, n_rows BIGINT"
USER_CLICKS_SCHEMA = "user_id BIGINT, query_id BIGINT, url_id BIGINT, n_clicks BIGINT"
FIRST_LINES_SCHEMA = (
    f"{PAGE_KEY_SCHEMA}, user_id BIGINT, query_id BIGINT, results {RESULT_LIST_TYPE}"
)
RANKINGS_SCHEMA = f"{PAGE_KEY_SCHEMA}, ranking ARRAY<STRUCT<shown_rank: INT, url_id: BIGINT, new_rank: INT>>"


def _summarise_sessions(parsed_log: DataFrame) -> DataFrame:
    """Build a running summary per session, counting pages by deduplication instead of a set."""
    valid_lines = parsed_log.filter("kind != 'rejected'")
    distinct_pages = (
        valid_lines.filter("kind = 'page'").select(*PAGE_KEYS).dropDuplicates()
    )
    events = valid_lines.unionByName(distinct_pages, allowMissingColumns=True)
    session_line_no = "IF(kind = 'session', line_no, NULL)"
    return events.groupBy("session_id").agg(
        F.expr(f"min_by(day_no, {session_line_no}) AS day_no"),
        F.expr(f"min_by(user_id, {session_line_no}) AS user_id"),
        F.expr("count_if(kind IS NULL) AS n_pages"),
        F.expr("count_if(kind = 'click') AS n_clicks"),
        F.expr("count(kind) AS n_lines"),
        F.expr("max(time_passed) AS last_time"),
    )


def stream_search_log_split(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Split the incoming log into three typed tables and maintain a running summary per session."""
    folder = resolve_output_folder(spark, output)
    sources = StreamingInputs(spark, inputs, folder)
    parsed_log = parse_log(sources.stream("search_log"))
    summary_table = UpsertTable(
        spark, f"{folder}/session_summary", SESSION_SUMMARY_SCHEMA, ["session_id"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            dfs_by_path = {
                get_table_path(folder, table): search_log.filter_lines_by_kind(
                    batch_df, kind
                )
                for kind, table in TABLE_BY_KIND.items()
            }
            dfs_by_path[f"{folder}/quarantine"] = search_log.get_rejected_lines(
                batch_df
            )
            run_in_parallel(
                spark,
                lambda path: Journal(spark, path).commit(batch_id, dfs_by_path[path]),
                dfs_by_path,
            )

    sources.catch_up(
        {
            "tables": parsed_log.writeStream.foreachBatch(write_batch),
            "session_summary": foreach_update_batch(
                _summarise_sessions(parsed_log), summary_table.upsert
            ),
        }
    )
    return summary_table.read()


def _group_clicks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each Arrow batch by page and URL, collecting the click times into a list."""
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            PAGE_URL_KEY, use_threads=False
        )
        grouped_clicks = groups.aggregate([("time_passed", "list")])
        yield from grouped_clicks.select(
            [*PAGE_URL_KEY, "time_passed_list"]
        ).to_batches()


def stream_page_click_join(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Join the click and page streams, regardless of arrival order, and append the matches.

    Spark neither splits a hot key's state nor allows aggregation before a stream-stream join. Each
    task therefore pre-aggregates its clicks, and the joined rows are repartitioned before exploding.
    """
    folder = resolve_output_folder(spark, output)
    ship_package(spark)
    sources = StreamingInputs(spark, inputs, folder)
    # Two flat arrays use half as much state store space as one array of structs.
    pages = (
        sources.stream("search_pages")
        .selectExpr(
            *PAGE_KEYS, "query_id", "(results.url_id, results.domain_id) AS shown"
        )
        .dropDuplicates(PAGE_KEYS)
    )
    grouped_clicks = sources.stream("search_clicks").mapInArrow(
        _group_clicks, GROUPED_CLICKS_SCHEMA
    )
    detail_columns = ["url_id", "query_id", "shown_rank", "domain_id"]
    matches = (
        clicks.with_click_position(grouped_clicks.join(pages, PAGE_KEYS), "shown")
        .repartition(spark.sparkContext.defaultParallelism)
        .select(
            *PAGE_KEYS,
            F.explode("time_passed_list").alias("click_time"),
            *detail_columns,
        )
    )
    sources.catch_up(
        {"matched_clicks": append_to_parquet(matches, f"{folder}/matched_clicks")}
    )
    return spark.read.schema(matches.schema).parquet(f"{folder}/matched_clicks")


def _resolve_bucket_count(
    spark: SparkSession, inputs: Inputs, folder: str, requested_buckets: int | None
) -> int:
    """Return the bucket count for an output's tables, which is fixed on the first run."""
    layout_journal = Journal(spark, f"{folder}/layout")
    if 0 not in layout_journal:
        n_buckets = (
            requested_buckets
            or read_table(spark, inputs, "search_pages").count() // PAGES_PER_BUCKET
        )
        layout_journal.commit(0, n_buckets=max(n_buckets, 1), key_span=SESSION_SPAN)
    return layout_journal.note(0)["n_buckets"]


def _open_page_table(
    spark: SparkSession, folder: str, table_name: str, schema: str
) -> UpsertTable:
    """Open an upsert table keyed by page, using the bucket layout saved on the first run."""
    layout = Journal(spark, f"{folder}/layout").note(0)
    return UpsertTable(spark, f"{folder}/{table_name}", schema, PAGE_KEYS, **layout)


def _read_page_queries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the query ID of each page that belongs to a known session."""
    pages = (
        read_table(spark, inputs, "search_pages")
        .select(*PAGE_KEYS, "query_id")
        .dropna()
    )
    sessions = read_table(spark, inputs, "search_sessions").select("session_id")
    return lookup(pages.distinct(), sessions.distinct(), ["session_id"], "inner")


def stream_click_entropy(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    threshold: float = ENTROPY_THRESHOLD,
    n_buckets: int | None = None,
) -> DataFrame:
    """Incrementally update each query's click entropy as clicks arrive for the stored pages.

    Every page starts as one unclicked fact row. Each click adds a row for its URL, and a page's
    first click removes the unclicked row. The job stores the clicked pages and the fact counts per
    query and URL. Each micro-batch reads only the buckets of the affected sessions and queries.
    """
    folder = resolve_output_folder(spark, output)
    n_buckets = _resolve_bucket_count(spark, inputs, folder, n_buckets)
    pages_table = _open_page_table(spark, folder, "page_queries", PAGE_QUERIES_SCHEMA)
    clicked_table = _open_page_table(spark, folder, "clicked_pages", PAGE_KEY_SCHEMA)
    entropy_table = UpsertTable(
        spark, f"{folder}/entropy", ENTROPY_SCHEMA, ["query_id"], n_buckets
    )
    # Step 0 holds the initial unclicked counts, so batch N writes its counts to step N + 1.
    counts_table = UpsertTable(
        spark, f"{folder}/fact_counts", FACT_COUNTS_SCHEMA, QUERY_URL_KEY, n_buckets
    )
    if 0 not in counts_table:
        pages_table.upsert(_read_page_queries(spark, inputs), 0)
        unclicked = pages_table.read().groupBy(
            "query_id", F.expr("bigint(NULL) AS url_id")
        )
        counts_table.upsert(unclicked.agg(F.count("*").alias("n_rows")), 0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        url_counts = batch_df.groupBy(*PAGE_URL_KEY).agg(F.count("*").alias("n_rows"))
        already_clicked = clicked_table.read(batch_id, batch_df).withColumn(
            "was_clicked", F.lit(True)
        )
        new_clicks = lookup(
            lookup(
                url_counts, pages_table.read(touched_by=batch_df), PAGE_KEYS, "inner"
            ),
            already_clicked,
            PAGE_KEYS,
        )
        with cached(new_clicks):
            newly_clicked_pages = (
                new_clicks.filter("was_clicked IS NULL")
                .select(*PAGE_KEYS, "query_id")
                .distinct()
            )
            retractions = newly_clicked_pages.selectExpr("query_id", "NULL", "-1")
            deltas = new_clicks.select(*QUERY_URL_KEY, "n_rows").union(retractions)
            fact_counts = (
                counts_table.read(batch_id + 1, new_clicks)
                .unionByName(
                    deltas.withColumn("changed", F.lit(True)), allowMissingColumns=True
                )
                .groupBy(*QUERY_URL_KEY)
                .agg(
                    F.sum("n_rows").alias("n_rows"),
                    F.bool_or("changed").alias("changed"),
                )
            )
            with cached(fact_counts):
                entropy_df = clicks.query_entropy(fact_counts).filter("n_clicks > 0")
                updates = [
                    (clicked_table, newly_clicked_pages.select(*PAGE_KEYS), batch_id),
                    (
                        counts_table,
                        fact_counts.filter("changed").drop("changed"),
                        batch_id + 1,
                    ),
                    (entropy_table, entropy_df.drop("shannon_entropy"), batch_id),
                ]
                run_in_parallel(
                    spark, lambda update: UpsertTable.upsert(*update), updates
                )

    sources = StreamingInputs(spark, inputs, folder)
    click_stream = sources.stream("search_clicks")
    sources.catch_up({"entropy": click_stream.writeStream.foreachBatch(process_batch)})
    return entropy_table.read().withColumn(
        "personalise", clicks.should_personalise(threshold)
    )


def _materialise_gated_clicks(
    spark: SparkSession, inputs: Inputs, folder: str, threshold: float, n_buckets: int
) -> UpsertTable:
    """On the first run, save historical entropy and user click counts for personalised queries."""
    entropy_journal = Journal(spark, f"{folder}/history_entropy", ENTROPY_SCHEMA)
    user_clicks_table = UpsertTable(
        spark,
        f"{folder}/history_clicks",
        USER_CLICKS_SCHEMA,
        USER_QUERY_URL_KEYS,
        n_buckets,
    )
    if 0 not in user_clicks_table:
        facts = preaggregate_facts(read_history(spark, inputs))
        entropy_journal.commit(0, clicks.query_entropy(facts))
        click_counts = clicks.count_by(facts, USER_QUERY_URL_KEYS, "n_clicks")
        user_clicks_table.upsert(
            clicks.filter_clicks_by_entropy(
                click_counts, entropy_journal.read_last(), threshold
            ),
            0,
        )
    return user_clicks_table


def _get_first_lines(parsed_log: DataFrame) -> DataFrame:
    """Return the earliest line seen for each session and each page ever logged as a test page.

    Session lines have a null ``serp_id``. A page has results only if its first line is a test page.
    """
    payload = "(user_id, query_id, IF(record_type = 'T', results, NULL) AS results)"
    return (
        parsed_log.filter("kind IN ('session', 'page')")
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr(f"min_by({payload}, line_no) AS first"),
            F.expr("bool_or(record_type != 'Q') AS matters"),
        )
        .filter("matters")
        .select(*PAGE_KEYS, "first.*")
    )


def stream_rerank_pages(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    threshold: float = ENTROPY_THRESHOLD,
    n_buckets: int | None = None,
) -> DataFrame:
    """Re-rank test pages from the raw log stream using the stored click history.

    If a late-arriving line is the earliest for its session or page, that session's test pages are
    re-ranked and the new rankings are upserted. The history and threshold are fixed on the first
    run for a given output.
    """
    folder = resolve_output_folder(spark, output)
    n_buckets = _resolve_bucket_count(spark, inputs, folder, n_buckets)
    user_clicks_table = _materialise_gated_clicks(
        spark, inputs, folder, threshold, n_buckets
    )
    first_lines_table = _open_page_table(
        spark, folder, "first_lines", FIRST_LINES_SCHEMA
    )
    rankings_table = _open_page_table(spark, folder, "rankings", RANKINGS_SCHEMA)

    def process_batch(changed_lines: DataFrame, batch_id: int) -> None:
        with cached(changed_lines):
            first_lines_table.upsert(changed_lines, batch_id)
            rerank(first_lines_table.read(batch_id + 1, changed_lines), batch_id)

    def rerank(first_lines: DataFrame, batch_id: int) -> None:
        users = first_lines.filter("serp_id IS NULL").select("session_id", "user_id")
        pages = first_lines.filter("serp_id IS NOT NULL").drop("user_id")
        ranked_df = clicks.rerank_pages(
            lookup(pages, users, ["session_id"], "inner"),
            user_clicks_table.read(touched_by=users),
            keep_empty=True,
        )
        ranking_expr = (
            "collect_list(IF(shown_rank IS NULL, NULL, (shown_rank, url_id, new_rank)))"
        )
        rankings_table.upsert(
            ranked_df.groupBy(*PAGE_KEYS).agg(F.expr(f"{ranking_expr} AS ranking")),
            batch_id,
        )

    sources = StreamingInputs(spark, inputs, folder)
    parsed_log = parse_log(sources.stream("search_log"))
    sources.catch_up(
        {
            "quarantine": append_to_parquet(
                search_log.get_rejected_lines(parsed_log), f"{folder}/quarantine"
            ),
            "rankings": foreach_update_batch(
                _get_first_lines(parsed_log), process_batch
            ),
        }
    )
    return rankings_table.read().select(*PAGE_KEYS, F.inline("ranking"))
