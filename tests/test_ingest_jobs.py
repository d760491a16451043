"""Tests for file ingestion jobs, their output tables and quarantined records."""

import gzip
import random
import re

import pytest

from foldwise.plans.issues import ingest as issues
from foldwise.plans.issues import sql as issue_sql
from foldwise.plans.loans.features import read_loans
from foldwise.plans.loans.ingest import loan_csv_type_inference
from foldwise.plans.passengers.ingest import passenger_csv_ingest
from foldwise.plans.vectors.ingest import vector_csv_ingest
from foldwise.sources import text_files
from foldwise.sources.journal import Journal
from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.tables import read_table
from tests.made_up import CSV_RECORDS, FEEDS
from tests.support import assert_same_rows, configured, run_sql, stopped_at

INGEST_CASES = [
    (passenger_csv_ingest, "passengers", "passengers"),
    (issues.issue_csv_ingest, "issues", "issues"),
    (vector_csv_ingest, "vectors", "dense_vectors"),
]


def write_feed(folder, feed, line_end="\n", zipped=False):
    content = "".join(record + line_end for record in FEEDS[feed]).encode()
    path = folder / (f"{feed}.csv.gz" if zipped else f"{feed}.csv")
    path.write_bytes(gzip.compress(content) if zipped else content)
    return {feed: str(path)}


def read_quarantined_records(spark, output):
    return sorted(
        row.record_text for row in spark.read.parquet(f"{output}/quarantine").collect()
    )


@pytest.mark.parametrize("job, feed, table", INGEST_CASES)
def test_stores_valid_records_and_quarantines_rejected_records(
    spark, built, output, job, feed, table
):
    statuses = dict(job(spark, built, output).select("record_id", "status").collect())
    assert (
        read_table(spark, output, table).count()
        == list(statuses.values()).count("ok")
        > 0
    )
    rejected = [
        text
        for record_id, _, text in CSV_RECORDS
        if statuses.get(record_id) == "rejected"
    ]
    assert read_quarantined_records(spark, output) == sorted(rejected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("job, feed, table", INGEST_CASES)
def test_file_and_table_inputs_produce_same_result(
    spark, built, tmp_path, job, feed, table, line_end
):
    files = write_feed(tmp_path, f"{feed}_train", line_end)
    files |= write_feed(tmp_path, f"{feed}_test", line_end, zipped=True)
    from_files = sorted(job(spark, files, f"{tmp_path}/a").collect())
    from_table = sorted(job(spark, built, f"{tmp_path}/b").collect())
    assert [row[1:] for row in from_files] == [row[1:] for row in from_table]
    assert read_quarantined_records(spark, f"{tmp_path}/a") == read_quarantined_records(
        spark, f"{tmp_path}/b"
    )


def split_records_sequentially(content):
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\n]*)'
    record_pattern = rf"(?:{field_pattern}(?:,{field_pattern})*\r?|[^\n]*)\n"
    return [
        record.removesuffix("\n").removesuffix("\r")
        for record in re.findall(record_pattern, content)
    ]


def test_multiline_csv_handles_arbitrary_quoting_across_splits(
    spark, tmp_path, monkeypatch
):
    rng, expected = random.Random(0), []
    for name in ("a.csv", "b.csv"):
        tokens = rng.choices(
            ['"', '"', ',"', '",', '""', ",", "x", "\n", "\n", "\r\n"], k=6000
        )
        (tmp_path / name).write_bytes(
            (content := '"\n' + "".join(tokens) + '\nx"x\n"\n').encode()
        )
        expected += split_records_sequentially(content)
    monkeypatch.setattr(text_files, "LINES_PER_SLICE", 7)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        actual = text_files.read_multiline_csv(spark, str(tmp_path)).collect()
    assert [text for _, text in sorted(actual)] == expected
    assert sum("\n" in text for text in expected) > 100


def test_read_loans_parses_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path, output
):
    malformed = [
        "2,1,7",
        "3,1,2,3,4",
        "4,abc,2,3",
        "x,1,2,3",
        "6,1e999,2,3",
        "7,1 2,2,3",
    ]
    lines = [
        "id,f1,f2,loss",
        "1,0.5,NA,3",
        *malformed,
        "id,f1,f2,loss",
        '"5", 1e1 ,"2",',
    ]
    (tmp_path / "loans.csv").write_text("\n".join(lines))
    loans_df = read_loans(spark, {"loans_train": f"{tmp_path}/loans.csv"}, output)
    assert sorted(loans_df.collect()) == [(1, 0.5, None, 3), (5, 10, 2, None)]
    assert read_quarantined_records(spark, output) == sorted(malformed)


def test_preserves_quotes_padding_and_backslashes(spark, built):
    accepted = sorted(
        passenger_csv_ingest(spark, built).filter("status = 'ok'").collect()
    )
    assert [row.passenger_id for row in accepted] == [1, 2, 12, 12]
    name = 'Roe, Mr. Al "Bo"'
    assert accepted[0][3:] == (
        1,
        0,
        3,
        name,
        "male",
        22,
        1,
        0,
        "A/5 \\",
        7.25,
        None,
        "S",
    )
    assert accepted[1][3:] == (2, 1, 1, " padded ", None, 5, 0, 0, '"', 5, "C85", None)


def test_loans_are_stored_with_the_inferred_types(spark, tmp_path, output):
    path = write_feed(tmp_path, "loans", zipped=True)["loans"]
    loan_csv_type_inference(
        spark, {"loans_csv": path, "loans": "the stored table"}, output
    )
    stored_df = spark.read.parquet(f"{output}/delivered_loans")
    assert stored_df.dtypes[1:6] == [
        ("whole", "bigint"),
        ("mixed", "double"),
        ("huge", "double"),
        ("word", "string"),
        ("none", "double"),
    ]
    assert sorted(stored_df.collect())[1] == (2, -7, 25, 1, "NaN", None, 2, 2)
    assert read_quarantined_records(spark, output) == ["4,too,few"]


def test_upsert_is_atomic_and_idempotent(spark, built, output):
    with stopped_at("issue_table", 1):
        issues.issue_delivery_upsert(spark, built, output)
    journal = Journal(spark, f"{output}/issue_table", SCHEMAS["issues"])
    assert_same_rows(journal.read_last(), run_sql(built, "FROM issues"))
    for _ in range(2):
        merged_df = issues.issue_delivery_upsert(spark, built, output)
        assert_same_rows(merged_df, run_sql(built, issue_sql.MERGED_ISSUES))
    assert journal.steps() == [0, 1]


def test_multiline_records_have_no_line_limit_by_default(spark, tmp_path):
    records = ['1,"' + "line\n" * 100_001 + 'end"', '2,"two\nlines"']
    (tmp_path / "long.csv").write_text("\n".join(records))
    actual = text_files.read_multiline_csv(spark, str(tmp_path)).collect()
    assert [text for _, text in sorted(actual)] == records
    assert text_files.read_multiline_csv(spark, str(tmp_path), 1000).count() == 100_003
