"""Tests for chunked reading and writing of WARC archives. All pages are synthetic test data."""

import gzip
import hashlib
import io
import tracemalloc
from itertools import repeat

import pytest
from pyspark.errors import PythonException

from faunaflow.llm import queries
from faunaflow.llm.equivalents import ARCHIVED_PAGES_SQL
from faunaflow.llm.warc import list_pages, read_archives, write_chunks, write_pages
from faunaflow.llm.warc_format import read_chunks, write_record
from tests.llm.corpora import (
    CORPUS_SCHEMAS,
    assert_matches_corpus_sql,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

# The second record's digest is intentionally incorrect.
THIRD_PARTY_ARCHIVE = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:a>\r\nNote: one\r\n two\r\n"
    b"WARC-Payload-Digest: sha1:a9993e364706816aba3e25717850c26c9cd0d89d\r\n"
    b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:b>\r\n"
    b"WARC-Payload-Digest: sha1:AA\r\n"
    b"Content-Type: application/http\r\nContent-Length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n"
)


def test_job_matches_reference_sql(spark, corpus):
    assert_matches_corpus_sql(
        queries.warc_round_trip(spark, corpus), ARCHIVED_PAGES_SQL, corpus
    )


def test_chunks_include_cumulative_digest(spark, folder):
    pages = [(n, None, f"é{make_random_text(n, 40 * n)}") for n in range(8)] + [
        (8, None, "x" * 200)
    ]
    output_folder = folder / "crawl 100%"
    pages_df = make_df(spark, pages, CORPUS_SCHEMAS["pages"])
    num_archives = write_pages(
        pages_df, output_folder, chunk_bytes=7, archive_bytes=2000
    )
    chunks = read_archives(output_folder, chunk_bytes=100).orderBy("chunk_no").collect()
    assert len({chunk.archive for chunk in chunks}) == num_archives > 2
    for page_id, _, html in pages:
        payload = html.encode()
        page_chunks = [
            chunk for chunk in chunks if chunk.headers.get("page-id") == str(page_id)
        ]
        expected_data = [
            payload[offset : offset + 100] for offset in range(0, len(payload), 100)
        ]
        assert [chunk.data for chunk in page_chunks] == expected_data
        assert all(
            chunk.digest == hashlib.sha1(payload[: chunk.end_offset]).hexdigest()
            for chunk in page_chunks
        )
        assert [chunk.intact for chunk in page_chunks] == [None] * (
            len(page_chunks) - 1
        ) + [True]


def test_write_pages_handles_duplicates_and_rejects_existing_output(spark, folder):
    long_text = make_random_text(1, 300)
    rows = [
        (1, "u", long_text),
        (2, "u", long_text),
        (None, "u", long_text),
        (3, "u", "a"),
        (3, "u", "b"),
    ] * 2
    pages_df = with_conflicting_columns(
        make_df(spark, rows, CORPUS_SCHEMAS["pages"]), "payload content original data"
    )
    write_pages(pages_df, folder, chunk_bytes=500)
    result_df = list_pages(read_archives(folder)).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert_rows_equal(
        result_df,
        [(1, 1799, 2), (2, 1799, None), (None, 1799, None), *[(3, 1, None)] * 2],
    )
    with pytest.raises(FileExistsError):
        write_pages(pages_df, folder)


def test_reads_third_party_archives_and_verifies_digests(folder, tmp_path):
    (tmp_path / "other.warc").write_bytes(THIRD_PARTY_ARCHIVE)
    chunks_df = read_archives(folder).selectExpr(
        "record_id", "string(data)", "intact", "headers.note"
    )
    assert_rows_equal(
        chunks_df, [("<urn:a>", "abc", True, "one two"), ("<urn:b>", "hi", False, None)]
    )


def test_write_chunks_merges_filtered_archives(spark, folder, tmp_path):
    pages = [
        (1, "u", make_random_text(1, 300)),
        (2, "u", make_random_text(1, 300)),
        (3, None, None),
        (4, "u", "gone"),
    ]
    write_pages(make_df(spark, pages, CORPUS_SCHEMAS["pages"]), folder / "old")
    for name in ("other.warc", "again.warc"):
        (tmp_path / "old" / name).write_bytes(THIRD_PARTY_ARCHIVE)
    filtered_df = read_archives(folder / "old", chunk_bytes=100).filter(
        "NOT headers['page-id'] <=> '4'"
    )
    null_row_df = spark.range(1).select().to(filtered_df.schema)
    assert (
        write_chunks(
            with_conflicting_columns(filtered_df.union(null_row_df), "original"),
            folder / "new",
        )
        == 1
    )

    def collect_chunks_by_key(chunks_df):
        rows = (
            chunks_df.filter("headers['warc-type'] <> 'warcinfo'")
            .drop("archive")
            .collect()
        )
        return {(row.record_id, row.chunk_no): row for row in rows}

    merged_df = read_archives(folder / "new", chunk_bytes=100)
    assert collect_chunks_by_key(merged_df) == collect_chunks_by_key(filtered_df)
    assert merged_df.filter("is_last").count() == 6
    (archive,) = (tmp_path / "new").iterdir()
    assert b"\r\nWARC-Record-ID: <urn:a>\r\n" in gzip.decompress(archive.read_bytes())
    assert write_chunks(filtered_df.limit(0), folder / "none") == 0


def test_missing_chunk_raises_with_record_id_and_commits_no_output(folder, tmp_path):
    (tmp_path / "other.warc").write_bytes(THIRD_PARTY_ARCHIVE)
    incomplete_df = read_archives(folder, chunk_bytes=1).filter("string(data) <> 'b'")
    with pytest.raises(PythonException, match="record <urn:a> is not as long"):
        write_chunks(incomplete_df, folder / "new")
    assert read_archives(folder / "new").isEmpty()


@pytest.mark.parametrize(
    "name, pack", [("cut.warc", bytes), ("cut.warc.gz", gzip.compress)]
)
def test_truncated_archive_raises_with_file_name(folder, tmp_path, name, pack):
    (tmp_path / name).write_bytes(pack(THIRD_PARTY_ARCHIVE)[:-5])
    with pytest.raises(PythonException, match=f"{name} is not a whole WARC file"):
        read_archives(folder).collect()


def test_streams_large_record_with_bounded_memory():
    archive = io.BytesIO()
    record_size = 64 * 2**20
    chunk = bytes(2**16)
    tracemalloc.start()
    try:
        write_record(
            archive,
            {"Content-Length": record_size},
            repeat(chunk, record_size // len(chunk)),
        )
        archive.seek(0)
        bytes_read = sum(
            len(row["data"]) for row in read_chunks(gzip.open(archive), len(chunk))
        )
        _, peak_memory = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert bytes_read == record_size and peak_memory < record_size / 2
