"""Click entropy, personalised click scores and re-ranking of search results.

The metrics follow Dou, Song and Wen, "A Large-scale Evaluation and Analysis of Personalized
Search Strategies" (WWW 2007). They are computed over fact rows: a page with a matching session
produces one fact row per click, or a single row if it has no clicks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.numeric import round_for_comparison, ratio
from foldwise.operators.joins import deduplicate_by_key, lookup

PAGE_KEYS = ["session_id", "serp_id"]
USER_QUERY_KEYS = ["user_id", "query_id"]
USER_QUERY_URL_KEYS = [*USER_QUERY_KEYS, "url_id"]
USER_QUERY_DOMAIN_KEYS = [*USER_QUERY_KEYS, "domain_id"]
ENTROPY_THRESHOLD = 1.0


def with_click_position(df: DataFrame, results_col: str = "results") -> DataFrame:
    """Add the ``shown_rank`` and ``domain_id`` of the first result that matches ``url_id``."""
    shown_rank = F.expr(f"nullif(int(array_position({results_col}.url_id, url_id)), 0)")
    return df.withColumn("shown_rank", shown_rank).withColumn(
        "domain_id", F.expr(f"get({results_col}.domain_id, shown_rank - 1)")
    )


def explode_results(
    pages: DataFrame, *extra_columns: str, keep_empty: bool = False
) -> DataFrame:
    """Explode each page's ``results`` into one row per result, with a 1-based ``shown_rank``.

    With ``keep_empty``, a page without results produces one row with a null rank.
    """
    page_cols = [*PAGE_KEYS, *USER_QUERY_KEYS, *extra_columns]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = pages.select(*page_cols, explode("results").alias("place", "result"))
    return exploded.selectExpr(*page_cols, "place + 1 AS shown_rank", "result.*")


@dataclass(frozen=True)
class SearchHistory:
    """Sessions, pages and clicks. Sessions and pages may be duplicated; every click row counts."""

    sessions: DataFrame
    pages: DataFrame
    clicks: DataFrame

    @classmethod
    def from_lines(cls, sessions: DataFrame, pages: DataFrame, clicks: DataFrame):
        """Build the history from a raw log, keeping the first line for each session and page."""
        return cls(
            deduplicate_by_key(sessions, ["session_id"], "line_no").drop("line_no"),
            deduplicate_by_key(pages, PAGE_KEYS, "line_no").drop("line_no"),
            clicks.drop("line_no"),
        )

    def _with_session(self, df: DataFrame) -> DataFrame:
        return lookup(
            df, self.sessions.dropDuplicates(["session_id"]), ["session_id"], "inner"
        )

    def known_pages(self, record_type: str) -> DataFrame:
        """Return deduplicated pages of one type, inner-joined to their session's user and day."""
        pages = self.pages.filter(F.col("record_type") == record_type)
        return self._with_session(pages.dropDuplicates(PAGE_KEYS))

    def page_clicks(self) -> DataFrame:
        """Count clicks per page and URL as ``n_clicks``."""
        return self.clicks.groupBy(*PAGE_KEYS, "url_id").agg(
            F.count("*").alias("n_clicks")
        )

    def facts(self) -> DataFrame:
        """Return user, query, clicked URL and domain, with the fact row count in ``n_rows``.

        Clicks are aggregated before the join to pages, so heavily clicked pages do not fan out.
        """
        joined = self.pages.dropDuplicates(PAGE_KEYS).join(
            self.page_clicks(), PAGE_KEYS, "left"
        )
        facts = with_click_position(joined).selectExpr(
            "session_id",
            "query_id",
            "url_id",
            "domain_id",
            "coalesce(n_clicks, 1) AS n_rows",
        )
        return self._with_session(facts).select(
            *USER_QUERY_URL_KEYS, "domain_id", "n_rows"
        )

    def events(self) -> DataFrame:
        """Return all clicks, with or without a page, and all unclicked pages in known sessions.

        This is a full outer join done in two parts, because Spark's skew join optimisation does
        not support full outer joins.
        """
        pages = self.pages.withColumnRenamed(
            "time_passed", "query_time"
        ).dropDuplicates(PAGE_KEYS)
        clicks = self.clicks.withColumnRenamed("time_passed", "click_time")
        clicked = with_click_position(lookup(clicks, pages, PAGE_KEYS)).withColumn(
            "clicked", F.lit(True)
        )
        unclicked = (
            pages.join(clicks.groupBy(*PAGE_KEYS).count(), PAGE_KEYS, "left")
            .filter("count IS NULL")
            .withColumn("clicked", F.lit(False))
        )
        events = clicked.unionByName(unclicked, allowMissingColumns=True)
        return self._with_session(events.drop("results", "terms", "count"))


def count_by(
    facts: DataFrame, keys: Sequence[str], output_col: str = "n_rows"
) -> DataFrame:
    """Count fact rows grouped by ``keys``, excluding rows where any key is null."""
    return (
        facts.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias(output_col))
    )


def query_entropy(facts: DataFrame) -> DataFrame:
    """Compute each query's click entropy over URLs.

    ``shannon_entropy`` is the entropy of the click distribution. ``entropy`` uses a URL's share of
    all the query's fact rows and counts its term once per click, so it grows with traffic. Since
    log(c / n) = log c - log n, both can be derived from sums over the URLs, which avoids joining
    the query total back to the per-URL rows.
    """
    per_url = (
        facts.filter("query_id IS NOT NULL")
        .groupBy("query_id", "url_id")
        .agg(F.sum("n_rows").alias("n_rows"))
        .selectExpr("query_id", "n_rows", "IF(url_id IS NULL, NULL, n_rows) AS c")
    )
    per_query = per_url.groupBy("query_id").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("coalesce(sum(c), 0) AS n_clicks"),
        F.expr("sum(c * log2(c)) AS logs"),
        F.expr("sum(double(c) * c) AS squares"),
        F.expr("sum(double(c) * c * log2(c)) AS square_logs"),
    )
    return per_query.selectExpr(
        "query_id",
        "n_rows",
        "n_clicks",
        "greatest((squares * log2(n_rows) - square_logs) / n_rows, 0D) AS entropy",
        "greatest(try_divide(n_clicks * log2(n_clicks) - logs, n_clicks), 0D) AS shannon_entropy",
    )


def should_personalise(threshold: float = ENTROPY_THRESHOLD) -> Column:
    """Check whether ``entropy`` exceeds the threshold, treating null (an unseen query) as 0."""
    return round_for_comparison(F.zeroifnull("entropy")) > threshold


def with_count(
    df: DataFrame, facts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of fact rows that match each row's keys, or 0 if there are none."""
    joined = lookup(df, count_by(facts, keys, output_col), keys)
    return joined.withColumn(output_col, F.zeroifnull(output_col))


def personal_scores(
    pages: DataFrame, facts: DataFrame, smoothing: float = 0.5
) -> DataFrame:
    """Score each result by its URL's and domain's smoothed share of the user-query fact rows."""
    pages_with_counts = with_count(pages, facts, USER_QUERY_KEYS, "n_searches")
    results = explode_results(pages_with_counts, "n_searches")
    results = with_count(results, facts, USER_QUERY_URL_KEYS, "url_clicks")
    results = with_count(results, facts, USER_QUERY_DOMAIN_KEYS, "domain_clicks")
    smoothed_searches = F.col("n_searches") + smoothing
    return results.withColumns(
        {
            "url_score": ratio("url_clicks", smoothed_searches),
            "domain_score": ratio("domain_clicks", smoothed_searches),
        }
    )


def rerank(results: DataFrame, clicks_col: str) -> DataFrame:
    """Add ``new_rank`` by descending click count, keeping unclicked results in original order.

    Ties between clicked results go to the one shown lower, as it received its clicks despite
    position bias. The window is partitioned by page.
    """
    window = Window.partitionBy(*PAGE_KEYS).orderBy(
        F.desc(F.zeroifnull(clicks_col)),
        F.expr(f"IF({clicks_col} > 0, -shown_rank, shown_rank)"),
    )
    return results.withColumn("new_rank", F.row_number().over(window))


def filter_clicks_by_entropy(
    user_clicks: DataFrame, entropy: DataFrame, threshold: float = ENTROPY_THRESHOLD
) -> DataFrame:
    """Filter clicks per user, query and URL to queries whose entropy exceeds the threshold."""
    eligible_queries = entropy.filter(should_personalise(threshold)).select("query_id")
    return lookup(user_clicks, eligible_queries, ["query_id"], "inner")


def rerank_pages(
    pages: DataFrame, user_clicks: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Re-rank each page's results by the user's ``n_clicks`` for the same query and URL."""
    results = lookup(
        explode_results(pages, keep_empty=keep_empty), user_clicks, USER_QUERY_URL_KEYS
    )
    return rerank(results, "n_clicks").select(
        *PAGE_KEYS, "shown_rank", "url_id", "new_rank"
    )
