"""Streaming reader and writer for WARC 1.1 (ISO 28500) records with chunked payloads."""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

from faunaflow.session import register_module_by_value

register_module_by_value(__name__)

GZIP_WINDOW = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 4
MAX_HEAD_BYTES = 16 * 2**20
BLANK_LINES = (b"\r\n", b"\n")
# Words that the WARC standard writes in uppercase in field names.
ACRONYMS = {"id", "ip", "uri", "warc"}


def format_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the ``sha1:<base32>`` format used in WARC headers."""
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}"


def encode_header_uri(url: str | None) -> str:
    """Percent-encode a URL for safe use in a header, defaulting to ``about:blank``."""
    return quote(url or "about:blank", safe=string.punctuation)


def canonical_field_name(lowercase_name: str) -> str:
    """Return a field name with its canonical capitalization, which some readers require."""
    words = lowercase_name.split("-")
    return "-".join(
        word.upper() if word in ACRONYMS else word.capitalize() for word in words
    )


def write_record(
    stream: BinaryIO, headers: Mapping[str, object], chunks: Iterable[bytes]
) -> None:
    """Append a record as a separate gzip member so that readers can seek to any record."""
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_WINDOW)
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    stream.write(compressor.compress("\r\n".join(lines).encode()))
    length = 0
    for chunk in chunks:
        stream.write(compressor.compress(chunk))
        length += len(chunk)
    if length != int(headers["Content-Length"]):
        raise ValueError(
            f"record {headers['WARC-Record-ID']} is not as long as its header says"
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield payload chunks from an uncompressed WARC stream, at least one per record."""
    while line := stream.readline(MAX_HEAD_BYTES):
        if line in BLANK_LINES:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record should begin at {line[:40]!r}")
        headers = _parse_fields(_read_head(stream, MAX_HEAD_BYTES))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"record {headers.get('warc-record-id')} states no length")
        length = int(headers["content-length"])
        http_head = b""
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head = _read_head(stream, min(length, MAX_HEAD_BYTES))
        record = {
            "record_id": headers.get("warc-record-id"),
            "headers": headers,
            "http_head": http_head.decode("latin-1"),
        }
        for chunk in _payload_chunks(stream, length - len(http_head), chunk_bytes):
            intact = (
                _verify_payload_digest(headers, chunk["digest"])
                if chunk["is_last"]
                else None
            )
            yield record | chunk | {"intact": intact}


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines through the first blank line, up to ``max_bytes``."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in BLANK_LINES:
            break
    return bytes(head)


def _parse_fields(head: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding continuation lines."""
    fields: dict[str, str] = {}
    name = None
    for line in head.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = (part.strip() for part in line.split(":", 1))
            name = name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _payload_chunks(
    stream: BinaryIO, length: int, chunk_bytes: int
) -> Iterator[dict[str, Any]]:
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise EOFError("the archive ends within a record")
        digest.update(data)
        yield {
            "chunk_no": chunk_no,
            "data": data,
            "end_offset": end,
            "digest": digest.hexdigest(),
            "is_last": end == length,
        }


def _verify_payload_digest(headers: Mapping[str, str], sha1_hex: str) -> bool | None:
    """Check the declared payload SHA-1. Return None if it is absent or the record is a revisit."""
    expected = headers.get("warc-payload-digest", "").lower()
    if headers.get("warc-type") == "revisit" or not expected.startswith("sha1:"):
        return None
    return expected in (format_digest(sha1_hex).lower(), f"sha1:{sha1_hex}")
