"""Test WARC archives against a reference parser and through chunked round trips."""

import base64
import gzip
import hashlib
import io
import re
import zlib

import pytest

from foldwise.llm import warc, warc_format
from foldwise.llm.warc_format import CorruptArchiveError
from foldwise.llm.arrow_files import ArrowFileSystemConfig
from tests.llm.support import to_sorted_tuples, pages, generate_prose

LARGE_TEXT = generate_prose(0, 100_000)
# A payload crafted to look like a WARC record boundary.
FORGED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
ROWS = [
    (1, "http://a.example/", LARGE_TEXT),
    (2, "http://a.example/b", LARGE_TEXT),
    (None, "x:y", LARGE_TEXT),
]
ROWS += [(3, "http://é.example/\r\nWARC-Type: x", FORGED_WARC_HEADER)] * 2 + [
    (4, None, None),
    (5, "x:z", ""),
]


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iter_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        remaining = decompressor.unused_data


def test_pages_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    archive_dir = tmp_path / "an archive"
    warc.write_archives(pages(spark, ROWS), str(archive_dir), chunk_bytes=5000)
    records = [
        record
        for path in archive_dir.glob("*.warc.gz")
        for record in iter_gzip_members(path)
    ]
    assert len(records) == len(ROWS)
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\nWARC-Type") == 1
        assert (
            block[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )

    chunks = warc.read_chunks(spark, str(archive_dir), chunk_bytes=30_001)
    payloads = {}
    for row in chunks.filter("record_type = 'response'").orderBy("chunk_no").collect():
        accumulated = payloads[row.page_id] = payloads.get(row.page_id, b"") + row.data
        assert len(row.data) <= 30_001
        assert (row.bytes_so_far, row.digest_so_far) == (
            len(accumulated),
            sha1(accumulated),
        )
    assert payloads == {2: LARGE_TEXT.encode(), 3: FORGED_WARC_HEADER.encode(), 5: b""}

    revisit_targets = [
        (1, 2),
        (2, None),
        (None, 2),
        (3, None),
        (3, 3),
        (4, 5),
        (5, None),
    ]
    payload_stats = {
        page_id: (len(payload), sha1(payload)) for page_id, payload in payloads.items()
    }
    expected = [
        (
            page_id,
            *payload_stats[original_id or page_id],
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, original_id in revisit_targets
    ]
    actual = warc.resolve_records(chunks).collect()
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)
    assert all(row.intact for row in actual) and len(
        {row.record_id for row in actual}
    ) == len(ROWS)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, ROWS), str(archive_dir))


@pytest.mark.parametrize("rows", [ROWS[-2:], []], ids=["small payloads", "no pages"])
def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, output, rows):
    warc.write_archives(pages(spark, rows), output, min_revisit_bytes=1)
    actual = warc.resolve_records(warc.read_chunks(spark, output)).collect()
    assert [row.record_type for row in actual] == ["response"] * len(rows)


def test_rejects_missing_chunks_and_corrupt_archives():
    record = {"record_id": "<urn:x>", "url": "x:y", "page_id": 1, "original_id": None}
    record |= {"payload_bytes": 6, "sha1": hashlib.sha1(b"abcdef").digest()}
    with pytest.raises(CorruptArchiveError):
        warc_format.write_record(io.BytesIO(), record, [b"abc"], "2020-01-01T00:00:00Z")
    warc_format.write_record(
        out := io.BytesIO(), record, [b"abc", b"def"], "2020-01-01T00:00:00Z"
    )
    record_bytes = gzip.decompress(out.getvalue())
    # These archives are deliberately corrupted.
    for corrupt_bytes in (
        record_bytes[:-6],
        record_bytes[:30],
        b"junk\n" + record_bytes,
    ):
        with pytest.raises(CorruptArchiveError):
            list(warc_format.read_chunks(io.BytesIO(corrupt_bytes), 4))


def test_hadoop_uris_and_config_propagate_to_arrow_filesystems(spark):
    # The endpoint and credentials are fake, and no network requests are made.
    settings = {
        "fs.s3a.endpoint.region": "us-west-1",
        "fs.s3a.bucket.crawl.endpoint.region": "eu-north-1",
        "fs.s3a.access.key": "made-up",
        "fs.s3a.secret.key": "made-up-too",
        "fs.azure.account.key.acct.blob.core.windows.net": "bWFkZS11cA==",
    }
    hadoop_conf = spark._jsc.hadoopConfiguration()
    try:
        for name, value in settings.items():
            hadoop_conf.set(name, value)
        uris = (
            "s3a://crawl/a%20b",
            "s3a://other/c",
            "wasbs://box@acct.blob.core.windows.net/d",
        )
        fs_configs = [ArrowFileSystemConfig.at(spark, uri) for uri in uris]
    finally:
        for name in settings:
            hadoop_conf.unset(name)
    filesystems, paths = zip(
        *map(ArrowFileSystemConfig.locate, fs_configs, uris), strict=True
    )
    assert paths == ("crawl/a b", "other/c", "box/d")
    assert [fs.type_name for fs in filesystems] == ["s3", "s3", "abfs"]
    assert [fs.region for fs in filesystems[:2]] == ["eu-north-1", "us-west-1"]
    assert fs_configs[2].options == {
        "account_name": "acct",
        "account_key": "bWFkZS11cA==",
    }
