"""Tests for reading the catalogue and landing folders. All URLs are fake and are never requested."""

import json
import re
import time
from urllib.parse import parse_qsl, urlsplit

import pytest

from faunaflow.schemas import DATASET_SCHEMAS
from faunaflow.session import register_module_by_value
from faunaflow.sources.archive import unpack_archive
from faunaflow.sources.catalogue import fetch_documents, paged_listing
from faunaflow.sources.landing import scan_folder
from faunaflow.sources.records import parse_saved_records
from tests.catalogues import (
    EDGE_CASE_FOLDERS,
    START_TIME,
    make_document,
    make_source_tables,
    url,
)
from tests.support import assert_rows_equal, make_df

register_module_by_value(__name__)

TABLES = make_source_tables(
    [make_document(id, f"creature {id}") for id in range(1, 8)], generations=2
)


class FakeTransport:
    """A transport that simulates the source API using the rows in ``TABLES``."""

    def __init__(self, longest_page: int = 1000, down: str | None = None):
        self.listing = TABLES["api_listing"]
        self.bodies = dict(TABLES["api_documents"])
        self.longest_page = longest_page
        self.down = down

    def __call__(self, request_url: str) -> str | None:
        if self.down and re.search(self.down, request_url):
            raise OSError("service unavailable")
        url_parts = urlsplit(request_url)
        if not url_parts.query:
            return self.bodies.get(request_url)
        params = {name: int(value) for name, value in parse_qsl(url_parts.query)}
        entries = [
            {"name": row[2], "url": row[3]}
            for row in self.listing
            if f"/{row[1]}/" == url_parts.path
        ]
        page = entries[params["offset"] :][: min(params["limit"], self.longest_page)]
        return json.dumps({"count": len(entries), "results": page})


def test_missing_snapshot_returns_no_records(folder):
    assert parse_saved_records(
        scan_folder(folder / "absent"), "creature", ["id"]
    ).isEmpty()


def test_snapshot_includes_only_exact_filename_matches(folder, tmp_path):
    for path in (
        "day 1/creature.json",
        "old_creature.json",
        "Creature.JSON",
        "_drafts/creature.json",
    ):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text('[\n {"id": "4"},\n {}\n]')
    records_df = parse_saved_records(scan_folder(folder), "creature", ["id"])
    assert_rows_equal(
        records_df, [("day 1/creature.json", 0, 4), ("day 1/creature.json", 1, None)]
    )


def test_unpack_archive_preserves_edge_case_paths(spark, folder):
    paths = [*EDGE_CASE_FOLDERS, "x" * 199, "x" * 200, "x" * 201, "x" * 400]
    archive_df = make_df(
        spark,
        [(path, START_TIME, f"[{path}]") for path in paths],
        DATASET_SCHEMAS["landed_files"],
    )
    assert_rows_equal(
        unpack_archive(archive_df, folder).drop("landed_at"),
        archive_df.drop("landed_at"),
    )
