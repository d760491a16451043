"""Write and read web archives (WARC) through a chunked record table.

Payloads are split into rows keyed by record id and chunk number, and digests are computed
incrementally, so no shuffle row, batch or buffer grows with record size. Tasks stream the archive
files directly through Arrow's file systems: local or mounted folders, HDFS and object stores.
"""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.files import HadoopDirectory
from foldwise.llm import warc_format
from foldwise.llm.arrow_files import ArrowFileSystemConfig
from foldwise.llm.batches import BATCH_BYTES, Batches, arrow_schema, map_partitions
from foldwise.llm.frames import MAX_BROADCAST_ROWS, null_to_empty, stage
from foldwise.operators.joins import lookup

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 256 << 20
_RECORD_OVERHEAD = 512
# Pattern and replacement that format a hex MD5 digest as a name-based UUID.
_UUID_PARTS = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
_UUID = "<urn:uuid:$1-$2-3$3-8$4-$5>"
_CHUNK_SCHEMA = (
    "archive string, record_id string, record_type string, url string, page_id long, "
    "original_id string, declared_digest string, chunk_no long, data binary, bytes_so_far long, "
    "digest_so_far string, is_last boolean"
)


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return each page's payload and digest, with a ``capture`` key hashed from the row's content."""
    rows = pages.select(pages["page_id"].cast("long"), "url", null_to_empty("html"))
    payloads = rows.selectExpr(
        "page_id", "url", "binary(html) payload", "unhex(sha1(html)) sha1"
    )
    return payloads.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "sha1")))
    )


def _build_record_headers(pages: DataFrame) -> DataFrame:
    """Build the record header fields for each row. Duplicate rows are numbered by ``copy``."""
    captures = _build_captures(pages).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    counts = captures.groupBy(
        "capture", "page_id", "url", "payload_bytes", "sha1"
    ).count()
    copies = counts.withColumn("copy", F.explode(F.sequence(F.lit(1), "count"))).drop(
        "count"
    )
    record_hash = F.md5(F.concat("capture", "copy"))
    return copies.withColumn(
        "record_id", F.regexp_replace(record_hash, _UUID_PARTS, _UUID)
    )


def _with_original_ids(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original_id``: the id of the response a revisit refers to, or null for a response."""
    is_small = F.col("payload_bytes") < min_revisit_bytes
    scoped = records.withColumn(
        "scope", F.when(is_small, F.col("capture")).otherwise("")
    )
    dedup_keys = ["sha1", "payload_bytes", "scope"]
    latest_id = F.max(F.struct("page_id", -F.col("copy"), "record_id"))["record_id"]
    originals = scoped.groupBy(*dedup_keys).agg(
        F.when(F.count("*") > 1, latest_id).alias("original_id")
    )
    joined = lookup(scoped, originals.filter("original_id IS NOT NULL"), dedup_keys)
    return joined.withColumn("original_id", F.nullif("original_id", "record_id"))


def _chunk_payloads(
    pages: DataFrame, records: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Split payloads into chunks, skipping most of those that no response record needs.

    The captures with the most redundant bytes are broadcast, up to a fixed limit. Of these,
    revisit-only captures are dropped and duplicate rows are deduplicated before the shuffle.
    """
    is_response = F.bool_or(F.isnull("original_id")).alias("is_response")
    dup_bytes = F.sum(F.when(F.isnotnull("original_id"), F.col("payload_bytes"))).alias(
        "waste"
    )
    duplicates = (
        records.groupBy("capture").agg(is_response, dup_bytes).filter("waste > 0")
    )
    top_duplicates = stage(
        duplicates.orderBy(F.desc("waste"), "capture").limit(MAX_BROADCAST_ROWS)
    )
    starts = F.sequence(F.lit(1), F.length("payload"), F.lit(chunk_bytes))
    chunk_array = F.transform(
        starts, lambda start: F.substring("payload", start, chunk_bytes)
    )
    non_empty = _build_captures(pages).filter("length(payload) > 0")
    flagged = non_empty.join(F.broadcast(top_duplicates), "capture", "left")

    def explode_chunks(captures: DataFrame) -> DataFrame:
        exploded = F.posexplode_outer("pieces").alias("chunk_no", "data")
        return captures.select("capture", chunk_array.alias("pieces")).select(
            "capture", exploded
        )

    unmatched_chunks = explode_chunks(flagged.filter("is_response IS NULL"))
    if top_duplicates.filter("is_response").isEmpty():
        return unmatched_chunks
    return unmatched_chunks.union(
        explode_chunks(flagged.filter("is_response")).distinct()
    )


def _write_archive(
    batches: Batches, store: ArrowFileSystemConfig, folder: str, date: str
) -> Batches:
    """Stream a sorted partition to a temporary file and rename it once it is complete."""
    task, (fs, path) = TaskContext.get(), store.locate(folder)
    name = f"part-{task.partitionId():06}.warc.gz"
    temp_name = f"_{task.taskAttemptId()}.draft"
    rows = (row for batch in batches for row in batch.to_pylist())
    n_records = 0
    with fs.open_output_stream(
        f"{path}/{temp_name}", None, buffer_size=BATCH_BYTES
    ) as out:
        for _, group in groupby(rows, itemgetter("capture")):
            for header in group:
                # Chunks follow the first copy's header, and duplicate rows may repeat them.
                chunk_groups = groupby(
                    group if header["chunk_no"] == -1 else (), itemgetter("chunk_no")
                )
                chunks = (next(duplicates)["data"] for _, duplicates in chunk_groups)
                warc_format.write_record(out, header["record"], chunks, date)
                n_records += 1
                if header["chunk_no"] == -1:
                    break
    fs.move(f"{path}/{temp_name}", f"{path}/{name}")
    yield pa.RecordBatch.from_pydict({"archive": [name], "records": [n_records]})


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to ``.warc.gz`` files in a new folder and return the file list.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    page id becomes the response and the rest become revisits. A retried task rewrites the same file.

    Null HTML becomes an empty payload, and null page ids sort lowest. A missing URL becomes
    "about:blank", and spaces and control characters in URLs are percent-encoded. A duplicate row
    is a revisit of its first copy. Other columns are ignored, a large page is held fully in memory
    only where it is read, and empty input produces archives with no records.
    """
    spark = pages.sparkSession
    output_dir = HadoopDirectory(spark, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.create_folder(".")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    records = stage(
        _with_original_ids(stage(_build_record_headers(pages)), min_revisit_bytes)
    )
    total_bytes = (
        records.select(F.sum(F.col("payload_bytes") + _RECORD_OVERHEAD)).first()[0] or 0
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // BATCH_BYTES
    )
    header = F.struct(
        "record_id", "page_id", "url", "payload_bytes", "sha1", "original_id"
    )
    headers = records.select(
        "capture", (-F.col("copy")).alias("chunk_no"), header.alias("record")
    )
    rows = headers.unionByName(
        _chunk_payloads(pages, records, chunk_bytes), allowMissingColumns=True
    )
    # Duplicates after the first copy need no chunks, so they can go to any archive.
    partition_keys = "capture", F.least("chunk_no", F.lit(-1))
    partitioned = rows.repartition(
        max(total_bytes // ARCHIVE_BYTES + 1, min_partitions), *partition_keys
    )
    uri = quote(output_dir.uri("."), ":/@")
    write = partial(
        _write_archive,
        store=ArrowFileSystemConfig.at(spark, uri),
        folder=uri,
        date=date,
    )
    sorted_rows = partitioned.sortWithinPartitions("capture", "chunk_no")
    return stage(map_partitions(sorted_rows, write, "archive string, records long"))


def _iter_archive_rows(
    store: ArrowFileSystemConfig, uri: str, chunk_bytes: int
) -> Iterator[tuple]:
    fs, path = store.locate(uri)
    with fs.open_input_stream(path) as stream:
        buffered = io.BufferedReader(stream, CHUNK_BYTES)
        for header, *chunk in warc_format.read_chunks(buffered, chunk_bytes):
            page_id = header.get("warc-page-id", "")
            yield (
                path.rpartition("/")[2],
                header.get("warc-record-id"),
                header.get("warc-type"),
                header.get("warc-target-uri"),
                int(page_id) if page_id.removeprefix("-").isdecimal() else None,
                header.get("warc-refers-to"),
                header.get("warc-payload-digest"),
                *chunk,
            )


def _read_archives(
    batches: Batches, store: ArrowFileSystemConfig, chunk_bytes: int, schema: pa.Schema
) -> Batches:
    data_idx = schema.names.index("data")
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        buffer, buffer_bytes = [], 0
        for row in _iter_archive_rows(store, uri, chunk_bytes):
            if buffer_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
                buffer, buffer_bytes = [], 0
            buffer.append(row)
            buffer_bytes += len(row[data_idx]) + _RECORD_OVERHEAD
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder into a chunked record table.

    Each row has its record's header fields, a zero-based ``chunk_no``, at most ``chunk_bytes`` of
    ``data``, and the payload's running size and SHA-1, which are final where ``is_last`` is true. A
    record with no payload has one empty chunk. A malformed or truncated archive raises an error.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    uris = files.filter("length > 0").select(F.col("_metadata.file_path").alias("uri"))
    store = ArrowFileSystemConfig.at(spark, HadoopDirectory(spark, folder).uri("."))
    schema = arrow_schema(_CHUNK_SCHEMA)
    read = partial(_read_archives, store=store, chunk_bytes=chunk_bytes, schema=schema)
    partitioned_uris = uris.repartitionByRange(max(uris.count(), 1), "uri")
    return map_partitions(partitioned_uris, read, _CHUNK_SCHEMA)


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with ``payload_bytes`` and ``payload_digest`` computed on read.

    A revisit takes both from its response, whose page id is ``refers_to``. ``intact`` is true if
    the payload was found and matches the SHA-1 declared in the record.
    """
    renames = {"bytes_so_far": "payload_bytes", "digest_so_far": "payload_digest"}
    records = stage(chunks.filter("is_last").drop("data").withColumnsRenamed(renames))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.filter(~is_revisit)
    payload_cols = list(renames.values())
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *payload_cols
    )
    revisits = (
        records.filter(is_revisit)
        .drop(*payload_cols)
        .join(originals, "original_id", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        *payload_cols,
        "record_type",
        "refers_to",
        "url",
        "record_id",
        "archive",
        F.expr(
            "coalesce(declared_digest = 'sha1:' || payload_digest, false) AS intact"
        ),
    )
