"""Jobs that ingest raw log lines from a table or from the text files given as ``log_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.clicks import (
    ENTROPY_THRESHOLD,
    USER_QUERY_URL_KEYS,
    SearchHistory,
    count_by,
)
from foldwise.plans.search.history import read_history
from foldwise.plans.search.ranking import write_gated_ranking
from foldwise.runtime import resolve_output_folder
from foldwise.sources import search_log
from foldwise.sources.journal import Journal, compute_fingerprint
from foldwise.sources.search_log import TABLE_BY_KIND, parse_log, read_log
from foldwise.sources.sinks import quarantine, materialise_table
from foldwise.sources.tables import Inputs, get_table_path
from foldwise.sources.text_files import list_files

CLICK_COUNTS_SCHEMA = "user_id BIGINT, query_id BIGINT, url_id BIGINT, history_clicks BIGINT, new_clicks BIGINT"


def _stage_parsed_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Parse the lines and stage them partitioned by kind, so that readers can prune partitions."""
    return materialise_table(parse_log(lines_df), folder, "parsed_lines", ["kind"])


def _split_log_into_tables(
    spark: SparkSession, inputs: Inputs, folder: str, log_fingerprint: str | None = None
) -> DataFrame:
    """Parse the log once, write its tables and record its fingerprint in the journal."""
    journal = Journal(spark, f"{folder}/splits")
    step = max(journal.steps(), default=-1) + 1
    # Invalidate the checkpoint until all tables are overwritten, so no run resumes from a
    # partial write.
    journal.commit(step, log=None)
    parsed_df = _stage_parsed_lines(read_log(spark, inputs), folder)
    search_log.write_log_tables(parsed_df, folder)
    journal.commit(step + 1, log=log_fingerprint)
    return parsed_df


def search_log_split(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Split the raw log into typed session, page and click tables, and quarantine malformed lines.

    Every line is kept, including duplicates, and a rerun overwrites the tables. The result has one
    row per line.
    """
    return _split_log_into_tables(
        spark, inputs, resolve_output_folder(spark, output)
    ).selectExpr(
        "* EXCEPT (results, url_id, rejected_line)",
        "results.url_id AS url_ids",
        "results.domain_id AS domain_ids",
        "url_id",
    )


def search_log_to_ranking(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    threshold: float = ENTROPY_THRESHOLD,
) -> DataFrame:
    """Build the ranking file from raw log lines, storing the intermediate typed tables.

    A rerun on unchanged log files resumes from the stored tables.
    """
    folder = resolve_output_folder(spark, output)
    log_fingerprint = compute_fingerprint(
        list_files(spark, search_log.get_log_path(inputs))
    )
    journal = Journal(spark, f"{folder}/splits")
    if not any(
        journal.note(step)["log"] == log_fingerprint for step in journal.steps()[-1:]
    ):
        _split_log_into_tables(spark, inputs, folder, log_fingerprint)
    tables = (
        spark.read.parquet(get_table_path(folder, name))
        for name in TABLE_BY_KIND.values()
    )
    return write_gated_ranking(SearchHistory.from_lines(*tables), folder, threshold)


def search_counts_merge(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Merge a log batch into the stored click counts per user, query and URL.

    Counts are initialised from the history only if the output has none yet. Each new batch creates
    a table version. Batches are identified by content fingerprint, so the merge is idempotent.
    """
    folder = resolve_output_folder(spark, output)
    journal = Journal(spark, f"{folder}/click_counts", CLICK_COUNTS_SCHEMA)
    zero_clicks = F.lit(0).cast("bigint")
    if 0 not in journal:
        history_counts_df = count_by(
            read_history(spark, inputs).facts(), USER_QUERY_URL_KEYS, "history_clicks"
        )
        journal.commit(
            0, history_counts_df.withColumn("new_clicks", zero_clicks), deliveries=[]
        )

    lines_df = read_log(spark, inputs)
    batch_fingerprint = compute_fingerprint(lines_df)
    version = journal.steps()[-1]
    merged_fingerprints = journal.note(version)["deliveries"]
    if batch_fingerprint not in merged_fingerprints:
        parsed_df = _stage_parsed_lines(lines_df, folder)
        quarantine(search_log.get_rejected_lines(parsed_df), folder, batch_fingerprint)
        tables = (
            search_log.filter_lines_by_kind(parsed_df, kind) for kind in TABLE_BY_KIND
        )
        facts_df = SearchHistory.from_lines(*tables).facts()
        batch_counts_df = count_by(facts_df, USER_QUERY_URL_KEYS, "new_clicks")
        merged_df = (
            journal.read_last()
            .unionByName(batch_counts_df.withColumn("history_clicks", zero_clicks))
            .groupBy(*USER_QUERY_URL_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in ("history_clicks", "new_clicks"))
            )
        )
        journal.commit(
            version + 1, merged_df, deliveries=[*merged_fingerprints, batch_fingerprint]
        )
    return journal.read_last().withColumn(
        "total_clicks", F.expr("history_clicks + new_clicks")
    )
