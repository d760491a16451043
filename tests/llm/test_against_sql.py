"""Compare the corpus queries that have a SQL equivalent with it, using realistic sample data."""

import pytest

from foldwise import cli
from foldwise.llm import queries, sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "job, statement",
    [
        ("exact_copies", sql.EXACT_DUPLICATES_SQL),
        ("near_copies", sql.NEAR_DUPLICATES_SQL),
        ("archived_pages", sql.ARCHIVED_PAGES_SQL),
        ("phrase_collocations", sql.PHRASE_COLLOCATIONS_SQL),
    ],
    ids=["exact", "near", "archive", "phrases"],
)
def test_job_matches_reference_sql(spark, sample, output, job, statement):
    cli.main([job, "--input", sample, "--output", output], queries.JOBS, queries.TABLES)
    assert_same_rows(spark.read.parquet(f"{output}/result"), run_sql(sample, statement))
