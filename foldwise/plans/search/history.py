"""Query, user and URL statistics computed from the stored search history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.clicks import (
    ENTROPY_THRESHOLD,
    USER_QUERY_KEYS,
    USER_QUERY_DOMAIN_KEYS,
    USER_QUERY_URL_KEYS,
    SearchHistory,
    count_by,
    query_entropy,
    should_personalise,
)
from foldwise.operators.frequencies import frequent_values
from foldwise.operators.ordering import top_per_group
from foldwise.sources.search_log import TABLE_BY_KIND
from foldwise.sources.tables import Inputs, read_table

COUNT_LEVELS = {
    "query": ["query_id"],
    "query_url": ["query_id", "url_id"],
    "user_query": USER_QUERY_KEYS,
    "user_query_url": USER_QUERY_URL_KEYS,
    "user_query_domain": USER_QUERY_DOMAIN_KEYS,
}


def read_history(spark: SparkSession, inputs: Inputs) -> SearchHistory:
    """Read the stored session, page and click tables."""
    return SearchHistory(
        *(read_table(spark, inputs, name) for name in TABLE_BY_KIND.values())
    )


def search_fact_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join sessions, pages and clicks into one table, with the domain of each clicked result."""
    return (
        read_history(spark, inputs)
        .events()
        .selectExpr(
            "session_id",
            "try_cast(day_no AS INT) AS day_no",
            "user_id",
            "serp_id",
            "record_type",
            "query_id",
            "query_time",
            "clicked",
            "click_time",
            "url_id",
            "domain_id",
        )
    )


def search_count_tables(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count fact rows in one pass at the five grains used for entropy and personalised scores."""
    id_cols = [*USER_QUERY_URL_KEYS, "domain_id"]

    def build_level_expr(level: str, keys: list[str]) -> str:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        fields = ", ".join(
            key if key in keys else f"bigint(NULL) AS {key}" for key in id_cols
        )
        return f"IF({keys_not_null}, struct('{level}' AS count_level, {fields}), NULL)"

    level_exprs = ", ".join(
        build_level_expr(level, keys) for level, keys in COUNT_LEVELS.items()
    )
    return (
        read_history(spark, inputs)
        .facts()
        .selectExpr(f"inline(array({level_exprs}))", "n_rows")
        .filter("count_level IS NOT NULL")
        .groupBy("count_level", *id_cols)
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def search_clicked_url_lists(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the distinct URLs clicked for each query, with their click counts."""
    url_counts_df = (
        read_history(spark, inputs)
        .facts()
        .filter("query_id IS NOT NULL")
        .groupBy("query_id", "url_id")
        .agg(F.sum("n_rows").alias("repeats"))
    )
    return (
        url_counts_df.groupBy("query_id")
        .agg(
            F.expr(
                "sort_array(collect_list(IF(url_id IS NULL, NULL, (url_id, repeats)))) AS urls"
            ),
            F.expr("sum(IF(url_id IS NULL, 0, repeats)) AS n_clicks"),
        )
        .selectExpr(
            "query_id", "urls.url_id AS url_ids", "urls.repeats AS repeats", "n_clicks"
        )
    )


def search_click_entropy(
    spark: SparkSession, inputs: Inputs, *, threshold: float = ENTROPY_THRESHOLD
) -> DataFrame:
    """Compute click entropy per query and flag the queries to personalise."""
    entropy_df = query_entropy(read_history(spark, inputs).facts())
    return entropy_df.withColumn("personalise", should_personalise(threshold))


def search_top_urls(spark: SparkSession, inputs: Inputs, *, k: int = 10) -> DataFrame:
    """Return the ``k`` most clicked URLs per query, with their share of the query's clicks."""
    url_counts_df = count_by(
        read_history(spark, inputs).facts(), ["query_id", "url_id"], "n_clicks"
    )
    totals_df = url_counts_df.groupBy("query_id").agg(
        F.sum("n_clicks").alias("all_clicks")
    )
    top_urls_df = top_per_group(
        url_counts_df, ["query_id"], [F.desc("n_clicks"), "url_id"], k, "url_rank"
    )
    return top_urls_df.join(totals_df, "query_id").selectExpr(
        "query_id",
        "url_rank",
        "url_id",
        "n_clicks",
        "n_clicks / all_clicks AS click_share",
    )


def approx_frequent_queries(
    spark: SparkSession, inputs: Inputs, *, k: int = 20
) -> DataFrame:
    """Find the most frequent queries from a sketch, without shuffling the long tail."""
    top_queries_df = frequent_values(
        read_table(spark, inputs, "search_pages"), "query_id", k
    )
    return top_queries_df.toDF("query_rank", "query_id", "estimated_pages", "n_total")
