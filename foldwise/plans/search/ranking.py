"""Personalised re-ranking of test pages, and a backtest to evaluate it."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators import clicks
from foldwise.operators.clicks import (
    ENTROPY_THRESHOLD,
    PAGE_KEYS,
    USER_QUERY_DOMAIN_KEYS,
    USER_QUERY_URL_KEYS,
    SearchHistory,
)
from foldwise.operators.joins import lookup
from foldwise.plans.search.history import read_history
from foldwise.runtime import materialise, resolve_output_folder
from foldwise.sources.sinks import write_csv
from foldwise.sources.tables import Inputs

RESULT_COLUMNS = [*PAGE_KEYS, "shown_rank", "url_id", "domain_id"]


def preaggregate_facts(
    history: SearchHistory, keys: Sequence[str] = USER_QUERY_URL_KEYS
) -> DataFrame:
    """Materialise fact row counts by key so that several metrics can reuse the expensive joins."""
    facts_df = history.facts().filter("query_id IS NOT NULL")
    return materialise(facts_df.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows")))


def write_gated_ranking(
    history: SearchHistory, folder: str, threshold: float
) -> DataFrame:
    """Re-rank the test pages in ``history`` and write their URLs, in rank order, to ``ranking``."""
    facts_df = preaggregate_facts(history)
    user_clicks_df = clicks.count_by(facts_df, USER_QUERY_URL_KEYS, "n_clicks")
    eligible_clicks_df = clicks.filter_clicks_by_entropy(
        user_clicks_df, clicks.query_entropy(facts_df), threshold
    )
    ranking_df = materialise(
        clicks.rerank_pages(history.known_pages("T"), eligible_clicks_df)
    )
    header = {"session_id": "SessionID", "url_id": "URLID"}
    write_csv(ranking_df.orderBy(*PAGE_KEYS, "new_rank"), folder, "ranking", header)
    return ranking_df


def search_gated_rerank(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    threshold: float = ENTROPY_THRESHOLD,
) -> DataFrame:
    """Promote the user's previously clicked results on each test page, and write the ranking.

    Only queries whose click entropy exceeds the threshold are personalised. When all users click
    the same result, the original order is already correct.
    """
    return write_gated_ranking(
        read_history(spark, inputs), resolve_output_folder(spark, output), threshold
    )


def search_personal_scores(
    spark: SparkSession, inputs: Inputs, *, smoothing: float = 0.5
) -> DataFrame:
    """Score each test page result by the user's clicks on its URL and on its domain."""
    history = read_history(spark, inputs)
    facts_df = preaggregate_facts(history, [*USER_QUERY_URL_KEYS, "domain_id"])
    scores_df = clicks.personal_scores(history.known_pages("T"), facts_df, smoothing)
    return scores_df.select(*RESULT_COLUMNS, "url_score", "domain_score")


def search_rerank_by_domain(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Re-rank each test page by the user's clicks on each result's domain for the same query."""
    history = read_history(spark, inputs)
    results_df = clicks.explode_results(history.known_pages("T"))
    domain_clicks_df = clicks.with_count(
        results_df, history.facts(), USER_QUERY_DOMAIN_KEYS, "domain_clicks"
    )
    return clicks.rerank(domain_clicks_df, "domain_clicks").select(
        *RESULT_COLUMNS, "domain_clicks", "new_rank"
    )


def _backtest_reranking(
    recent_history: SearchHistory, earlier_facts_df: DataFrame
) -> DataFrame:
    """Re-rank all recent pages and aggregate the effect on page order and click ranks per query."""
    results_df = clicks.explode_results(
        recent_history.known_pages("Q"), keep_empty=True
    )
    results_df = clicks.with_count(
        results_df, earlier_facts_df, USER_QUERY_URL_KEYS, "earlier_clicks"
    )
    results_df = lookup(
        results_df, recent_history.page_clicks(), [*PAGE_KEYS, "url_id"]
    )
    first_shown_rank = F.min("shown_rank").over(
        Window.partitionBy(*PAGE_KEYS, "url_id")
    )
    ranked_df = clicks.rerank(results_df, "earlier_clicks").withColumn(
        "n_clicks", F.when(F.col("shown_rank") == first_shown_rank, F.col("n_clicks"))
    )
    page_metrics_df = ranked_df.groupBy(*PAGE_KEYS, "query_id").agg(
        F.expr("max(int(new_rank != shown_rank)) AS n_reordered"),
        F.expr("sum(n_clicks) AS n_clicks"),
        F.expr("sum(n_clicks * shown_rank) AS shown_ranks"),
        F.expr("sum(n_clicks * new_rank) AS new_ranks"),
    )
    sum_cols = ("n_reordered", "n_clicks", "shown_ranks", "new_ranks")
    return page_metrics_df.groupBy("query_id").agg(
        F.count("*").alias("n_pages"), *(F.sum(name).alias(name) for name in sum_cols)
    )


def search_rerank_backtest(
    spark: SparkSession,
    inputs: Inputs,
    *,
    recent_days: int = 3,
    thresholds: Sequence[float] = (0, 0.5, 1, 2, 4),
) -> DataFrame:
    """Backtest re-ranking on recent days using earlier history, to tune the entropy threshold.

    A lower mean rank of the clicked results is better. Pages are re-ranked once; a threshold only
    determines whether each query uses the new or the original order.
    """
    history = read_history(spark, inputs)
    last_day = history.sessions.agg(F.max("day_no")).first()[0] or 0
    is_recent = F.col("day_no") > last_day - recent_days
    facts_df = preaggregate_facts(
        replace(history, sessions=history.sessions.filter(~is_recent))
    )
    query_metrics_df = _backtest_reranking(
        replace(history, sessions=history.sessions.filter(is_recent)), facts_df
    ).join(
        clicks.query_entropy(facts_df).select("query_id", "entropy"), "query_id", "left"
    )

    def build_metrics_struct(threshold: float):
        is_personalised = clicks.should_personalise(threshold)
        rank_sum = F.when(is_personalised, F.col("new_ranks")).otherwise(
            F.col("shown_ranks")
        )
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.expr("coalesce(sum(n_pages), 0) AS n_pages"),
            F.zeroifnull(F.sum(F.when(is_personalised, F.col("n_reordered")))).alias(
                "n_reordered"
            ),
            F.expr("coalesce(sum(n_clicks), 0) AS n_clicks"),
            F.expr("sum(shown_ranks) / sum(n_clicks) AS mean_shown_rank"),
            (F.sum(rank_sum) / F.sum("n_clicks")).alias("mean_new_rank"),
        )

    threshold_metrics_df = query_metrics_df.agg(
        F.array(*map(build_metrics_struct, thresholds)).alias("outcomes")
    )
    return threshold_metrics_df.select(F.inline("outcomes"))
