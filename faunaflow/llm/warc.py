"""Read and write WARC archives as a table of payload chunks, keyed by record id and chunk number.

Payloads are streamed chunk by chunk, and digests are computed incrementally. Neither reading nor
writing buffers a whole record, so a payload may be far larger than a task's memory.
"""

import gzip
import io
import itertools
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faunaflow.llm.batches import SLICE_BYTES, Batches
from faunaflow.llm.warc_format import (
    canonical_field_name,
    encode_header_uri,
    format_digest,
    read_chunks,
    write_record,
)
from faunaflow.operators.joins import join_summary
from faunaflow.session import register_module_by_value
from faunaflow.storage.files import to_arrow_uri
from faunaflow.storage.folder import Folder
from faunaflow.storage.scratch import materialize, materialized, scratch_scope

register_module_by_value(__name__)

Record = tuple[dict[str, object], Iterable[bytes]]
# The WARC header fields and raw HTTP header block that precede a payload.
Head = tuple[dict[str, object], bytes]
HeadBuilder = Callable[[dict[str, Any]], Head]

CHUNK_BYTES = 64 * 2**10
ARCHIVE_BYTES = 2**30
MIN_REVISIT_BYTES = 1000
HEADER_BYTES = 1024

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "end_offset": pa.int64(),
        "digest": pa.string(),
        "is_last": pa.bool_(),
        "intact": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
    }
)


@scratch_scope()
def write_pages(
    pages: DataFrame,
    folder: Folder,
    captured: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write (page_id, url, html) rows as WARC files in a new ``folder``; return the file count.

    The payload is the UTF-8 html, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes a response and the others become revisit
    records. A page with a null id is always a response, and a null url becomes ``about:blank``.
    Duplicate rows produce one record, extra columns are ignored, and empty input writes no files.
    Each file is moved to its final name once complete, and a retried task writes the same names.
    """
    uri = _prepare_output_folder(folder)
    date = _format_warc_date(captured)
    last_chunk_no_expr = f"greatest(payload_length - 1, 0) DIV {chunk_bytes}"
    chunk_expr = f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})"
    sorted_chunks = (
        _build_page_records(pages, min_revisit_bytes, date)
        .selectExpr("*", "length(payload) AS payload_length")
        .selectExpr("*", f"explode(sequence(0L, {last_chunk_no_expr})) AS chunk_no")
        .withColumn("data", F.expr(chunk_expr))
        .drop("payload", "payload_length")
        .sortWithinPartitions("page_id", "record_id", "chunk_no")
    )
    return _write_archives(
        sorted_chunks, partial(_build_page_head, date=date), uri, date, archive_bytes
    )


def write_chunks(
    chunks: DataFrame, folder: Folder, archive_bytes: int = ARCHIVE_BYTES
) -> int:
    """Write a chunk table as WARC files in a new ``folder``; return the file count.

    Use with ``read_archives`` to filter, merge or rebalance archives whose payloads are too large
    for a single row. Existing ``warcinfo`` records are dropped and each archive gets a new one.
    Chunks are deduplicated, a null ``data`` or ``http_head`` is treated as empty, and an incomplete
    payload raises an error naming the record id. Rows with a null record id, chunk number or record
    type are ignored, as are extra columns. Empty input writes no files.
    """
    sorted_chunks = (
        chunks.dropna(subset=["record_id", "chunk_no"])
        .where("headers['warc-type'] <> 'warcinfo'")
        .select("record_id", "chunk_no", "archive", "data", "headers", "http_head")
        .withColumn("data", F.expr("coalesce(data, X'')"))
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_no", "archive")
    )
    return _write_archives(
        sorted_chunks,
        _build_chunk_head,
        _prepare_output_folder(folder),
        _format_warc_date(),
        archive_bytes,
    )


def read_archives(folder: Folder, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into a chunk table with ``CHUNK_SCHEMA``.

    ``end_offset`` and ``digest`` are the length and hex SHA-1 of the payload up to the end of the
    chunk. A record's last chunk therefore describes the whole payload, and its ``intact`` flag says
    whether that matches the declared digest, if any. An empty payload yields one empty chunk. Header
    names are lowercased. A truncated or malformed archive raises an error naming the file.
    """
    uri = to_arrow_uri(folder)

    def read_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with fs.open_input_stream(f"{root}/{name}", None) as file:
                stream = (
                    gzip.open(file) if name.endswith(".gz") else io.BufferedReader(file)
                )
                try:
                    yield from _batch_chunks(read_chunks(stream, chunk_bytes), name)
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(
                        f"{name} is not a whole WARC file: {error}"
                    ) from error

    reader = folder.spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    file_names = reader.load(folder.path).select(
        F.substring_index("path", "/", -1).alias("name")
    )
    return file_names.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


@materialized
def list_pages(chunks: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to, url, intact) per record.

    A revisit record uses the size and digest computed for the response it ``refers_to``.
    """
    records = materialize(
        chunks.where(
            "is_last AND headers['warc-type'] IN ('response', 'revisit')"
        ).selectExpr(
            "try_cast(headers['page-id'] AS long) AS page_id",
            "headers['warc-type'] AS record_type",
            "headers['warc-target-uri'] AS url",
            "coalesce(headers['warc-refers-to'], record_id) AS response_id",
            "end_offset AS payload_bytes",
            "digest AS payload_digest",
            "intact",
        )
    )
    payload_columns = ["payload_bytes", "payload_digest", "intact"]
    responses = records.where("record_type = 'response'").selectExpr(
        "response_id", "page_id AS response_page", *payload_columns
    )
    return (
        records.drop(*payload_columns)
        .join(responses, "response_id", "left")
        .selectExpr(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "if(record_type = 'revisit', response_page, NULL) AS refers_to",
            "url",
            "intact",
        )
    )


def _build_page_records(
    pages: DataFrame, min_revisit_bytes: int, date: str
) -> DataFrame:
    """Compute each page's record id, digest, stored payload and, for revisits, ``original`` record.

    Duplicates are matched by hash only: the SHA-1 declared in the record, plus an xxHash to guard
    against known SHA-1 collisions. Payloads are shuffled by record id, so heavily duplicated
    content cannot cause partition skew.
    """
    hashed_pages = (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "make_valid_utf8(url) AS url",
            "binary(coalesce(html, '')) AS payload",
            "coalesce(octet_length(html), 0) AS payload_bytes",
        )
        .withColumn("payload_digest", F.sha1("payload"))
        .withColumn("content", F.concat("payload_digest", F.hex(F.xxhash64("payload"))))
        .withColumn("record_id", _record_id(F.lit(date), "page_id", "url", "content"))
    )
    dedup_candidates = materialize(
        hashed_pages.where(
            f"page_id IS NOT NULL AND payload_bytes >= {min_revisit_bytes}"
        ).select("content", "page_id", "record_id", "url")
    )
    original = F.max(F.struct("page_id", "record_id", "url")).alias("original")
    originals = (
        dedup_candidates.groupBy("content")
        .agg(original, F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = join_summary(dedup_candidates, originals, "content").where(
        "record_id <> original.record_id"
    )
    revisits = materialize(duplicates.select("record_id", "original").distinct())
    return (
        hashed_pages.repartition("record_id")
        .join(revisits, "record_id", "left")
        .withColumn("payload", F.expr("if(original IS NULL, payload, X'')"))
        .drop("content")
    )


def _record_id(*key_columns: Column | str) -> Column:
    """Build a deterministic name-based UUID, so a record keeps the same id across retries."""
    hex_digest = F.md5(F.to_json(F.struct(*key_columns)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _prepare_output_folder(folder: Folder) -> str:
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    return to_arrow_uri(folder.create())


def _format_warc_date(timestamp: datetime | None = None) -> str:
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _write_archives(
    sorted_chunks: DataFrame,
    build_head: HeadBuilder,
    uri: str,
    date: str,
    archive_bytes: int,
) -> int:
    """Stream each partition's sorted chunk rows into WARC files and return the file count."""

    def write_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        records = _iter_records(batches, build_head)
        for archive_index, first_record in enumerate(records):
            name = (
                f"part-{TaskContext.get().partitionId():05}-{archive_index:05}.warc.gz"
            )
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, None, buffer_size=2**20) as stream:
                write_record(stream, *_build_warcinfo_record(uri, name, date))
                for record in itertools.chain([first_record], records):
                    write_record(stream, *record)
                    if stream.tell() >= archive_bytes:
                        break
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"archive": [name]})

    return (
        sorted_chunks.mapInArrow(write_partition, "archive string")
        .agg(F.count("archive"))
        .first()[0]
    )


def _iter_records(batches: Batches, build_head: HeadBuilder) -> Iterator[Record]:
    """Yield (headers, lazy blocks) per record from sorted chunk rows, skipping duplicate chunks."""
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch.slice(start, 256).to_pylist()
    )
    for _, record_rows in itertools.groupby(rows, itemgetter("record_id")):
        chunks = (
            next(chunk_rows)
            for _, chunk_rows in itertools.groupby(record_rows, itemgetter("chunk_no"))
        )
        first_chunk = next(chunks)
        headers, http_head = build_head(first_chunk)
        yield headers, itertools.chain(
            [http_head, first_chunk["data"]], map(itemgetter("data"), chunks)
        )


def _build_chunk_head(chunk: dict[str, Any]) -> Head:
    headers = {canonical_field_name(name): value for name, value in chunk["headers"]}
    return headers, (chunk["http_head"] or "").encode("latin-1")


def _build_page_head(page: dict[str, Any], date: str) -> Head:
    original = page["original"]
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": encode_header_uri(page["url"]),
        "WARC-Payload-Digest": format_digest(page["payload_digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_head) + (0 if original else page["payload_bytes"]),
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": encode_header_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return headers, http_head


def _build_warcinfo_record(uri: str, name: str, date: str) -> Record:
    fields = b"software: faunaflow\r\nformat: WARC File Format 1.1\r\n"
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{uri}/{name}#{date}').urn}>",
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
        "Content-Length": len(fields),
    }
    return headers, [fields]


def _batch_chunks(chunks: Iterator[dict[str, Any]], archive_name: str) -> Batches:
    rows, batch_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk | {"archive": archive_name})
        batch_bytes += len(chunk["data"]) + HEADER_BYTES
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
