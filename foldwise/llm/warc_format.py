"""Read and write WARC 1.1 records as streams of chunks, without buffering whole payloads."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAYLOAD_TYPE = "text/html; charset=utf-8"
MAX_HEADER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated, malformed or inconsistent with its header."""


class PayloadChunk(NamedTuple):
    """A chunk of a record's payload, with the running size and SHA-1 including this chunk."""

    header: Mapping[str, str]
    chunk_no: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    is_last: bool


def encode_base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def _head(record: Mapping, date: str) -> bytes:
    """Serialise a record's WARC and HTTP headers. Revisit records also include the HTTP header."""
    is_revisit = record["original_id"] is not None
    size = record["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {PAYLOAD_TYPE}\r\nContent-Length: {size}\r\n\r\n"
    url = _UNSAFE_URL_CHARS.sub(
        lambda match: quote(match[0]), record["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(record['sha1'])}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["original_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if is_revisit else size),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def write_record(
    out: BinaryIO, record: Mapping, chunks: Iterable[bytes], date: str
) -> None:
    """Append a record as a separate gzip member, validating the chunks against its digest."""
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    digest = hashlib.sha1()
    out.write(compressor.compress(_head(record, date)))
    if record["original_id"] is None:
        for data in chunks:
            digest.update(data)
            out.write(compressor.compress(data))
        if digest.digest() != record["sha1"]:
            raise CorruptArchiveError(
                f"the chunks of {record['record_id']} do not make its payload"
            )
    out.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_header_lines(stream: BinaryIO, max_bytes: int) -> tuple[list[bytes], int]:
    """Read up to a blank line or ``max_bytes``; return the lines and the number of bytes read."""
    lines, bytes_read = [], 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line.isspace():
            break
        lines.append(line)
    return lines, bytes_read


def _read_payload_chunks(
    stream: BinaryIO, header: Mapping[str, str], chunk_bytes: int
) -> Iterator[PayloadChunk]:
    size = int(header["content-length"])
    if header.get("content-type", "").startswith("application/http"):
        size -= _read_header_lines(stream, min(size, MAX_HEADER_BYTES))[1]
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        if len(data := stream.read(end - start)) < end - start:
            raise CorruptArchiveError(f"{header.get('warc-record-id')} is cut short")
        digest.update(data)
        yield PayloadChunk(
            header, chunk_no, data, end, encode_base32(digest.digest()), end == size
        )


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[PayloadChunk]:
    """Yield the payload chunks of every record in an uncompressed stream.

    A record with no payload yields one empty chunk.
    """
    while version := stream.readline(MAX_HEADER_BYTES):
        if version.isspace():
            continue
        fields = (
            line.partition(b":")
            for line in _read_header_lines(stream, MAX_HEADER_BYTES)[0]
        )
        header = {
            name.decode(errors="replace")
            .lower(): value.strip()
            .decode(errors="replace")
            for name, _, value in fields
        }
        if (
            not version.startswith(b"WARC/")
            or not header.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"no record begins with {version[:40]!r}")
        yield from _read_payload_chunks(stream, header, chunk_bytes)
