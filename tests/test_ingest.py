"""Tests for snapshot refresh and file staging. The malformed documents are synthetic."""

import json
import os

import pytest
from pyspark.errors import SparkRuntimeException

from faunaflow.ingest.drift import check_drift
from faunaflow.ingest.entries import validate_entries
from faunaflow.ingest.normalize import normalize_documents, normalize_types
from faunaflow.ingest.quarantine import RejectedEntriesError
from faunaflow.ingest.refresh import is_full_copy_requested
from faunaflow.ingest.staging import QUARANTINE_TABLE
from faunaflow.plans.ingestion.queries import compact_snapshots
from faunaflow.plans.streams.queries import auto_ingest
from faunaflow.schemas import DATASET_SCHEMAS, RESOURCES
from faunaflow.sources.mirror import MirrorSource
from faunaflow.sources.records import parse_saved_records
from tests.catalogues import (
    CREATURES,
    START_TIME,
    make_document,
    make_edge_case_tables,
    make_source_tables,
    url,
)
from tests.support import Stopped, assert_rows_equal, make_df

FULL_COPY_OPTIONS = {"copy": "True"}
NAMELESS_DOCUMENT = make_document(9, None)


class SpySource(MirrorSource):
    """Mirror source that records the URLs of requested documents."""

    def __init__(self, spark, creatures: list[int | dict], generations: int = 1):
        documents = [
            c if isinstance(c, dict) else make_document(c, f"creature {c}")
            for c in creatures
        ]
        tables = make_source_tables(documents, generations)
        super().__init__(
            *(
                make_df(spark, rows, DATASET_SCHEMAS[name])
                for name, rows in tables.items()
            )
        )
        self.requested = set()

    def documents(self, requests, rate_limit):
        self.requested |= {row.url for row in requests.collect()}
        return super().documents(requests, rate_limit)


def read_saved_ids(lake) -> list[int]:
    records_df = lake.snapshots.numbered(["id"], ["creature"])
    return [row.id for row in records_df.orderBy("pos").collect()]


def parse_landed_files() -> dict[str, tuple[str, object]]:
    """Map each parseable file's path in the edge-case dataset to its resource and parsed JSON."""
    parsed_files = {}
    for path, _, content in sorted(make_edge_case_tables()["landed_files"]):
        for resource in RESOURCES:
            if path.split("/")[-1] == f"{resource}.json":
                try:
                    parsed_files[path] = resource, json.loads(content)
                except (TypeError, ValueError):
                    continue
    return parsed_files


@pytest.mark.parametrize(
    "settings", [None, {}, {"copy": "true"}, {"copy": True}, {"copy": "True "}]
)
def test_full_copy_requires_exact_setting(settings):
    assert is_full_copy_requested(FULL_COPY_OPTIONS) and not is_full_copy_requested(
        settings
    )


def test_refresh_normalizes_documents_to_record_schema(spark, lake):
    document = make_document(
        2,
        "puff",
        "puff",
        CREATURES[1]["stats"],
        ["tackle", "sing"],
        ["fairy"],
        [(5, ["normal"])],
    )
    document["moves"][1:1] = [{"move": {}}, {}]
    lake.refresher(SpySource(spark, [document | {"height": 6}])).refresh()
    assert {
        row.resource: json.loads(row.content)
        for row in lake.snapshots.files().collect()
    } == {
        "creature": [json.loads(json.dumps(CREATURES[1]))],
        "generation": [{"id": 1, "creature_species": ["puff"]}],
        "type": [{"id": 1, "name": "normal"}],
    }


def test_offset_refresh_fetches_only_tail_and_full_copy_repairs_snapshot(spark, lake):
    lake.refresher(SpySource(spark, [1, 2, 100])).refresh()
    updated_source = SpySource(spark, [1, 2, 3, 100])
    assert lake.refresher(updated_source).refresh() == {
        "creature": 1,
        "generation": 0,
        "type": 0,
    }
    assert updated_source.requested == {url("creature", 100)}
    assert read_saved_ids(lake) == [1, 2, 100, 100]

    lake.refresher(updated_source).refresh(FULL_COPY_OPTIONS, ["creature"])
    assert read_saved_ids(lake) == [1, 2, 3, 100]
    assert lake.snapshots.counts() == {"creature": 4, "generation": 1, "type": 1}


def test_refresh_by_key_adds_inserted_entries_once(spark, lake):
    lake.refresher(SpySource(spark, [1, 2, 100])).refresh()
    updated_source = SpySource(spark, [1, NAMELESS_DOCUMENT, 3, 100])
    assert_rows_equal(lake.refresher(updated_source).refresh_by_key(), [(3, 20)])
    assert updated_source.requested == {url("creature", 3), url("creature", 9)}
    assert lake.refresher(updated_source).refresh_by_key().isEmpty()
    assert read_saved_ids(lake) == [1, 2, 100, 3]
    rejected_row = (
        10,
        "creature",
        url("creature", 9),
        "missing_field",
        "name",
        json.dumps(NAMELESS_DOCUMENT),
    )
    assert_rows_equal(lake.quarantine.read(), [rejected_row])


def test_interrupted_refresh_preserves_snapshot_and_can_be_retried(
    spark, lake, stop_at
):
    lake.refresher(SpySource(spark, [1])).refresh()
    refresher = lake.refresher(SpySource(spark, []))
    stop_at("delivery-")
    with pytest.raises(Stopped):
        refresher.refresh(FULL_COPY_OPTIONS)
    assert read_saved_ids(lake) == [1]
    refresher.refresh(FULL_COPY_OPTIONS)
    assert lake.snapshots.counts(["creature"]) == {"creature": 0}


def test_strict_mode_fails_only_the_resource_with_a_rejected_entry(spark, lake):
    source = SpySource(spark, [1, NAMELESS_DOCUMENT])
    with pytest.raises(RejectedEntriesError) as exc_info:
        lake.refresher(source, strict=True).refresh()
    assert exc_info.value.counts == {"creature": 1}
    assert lake.snapshots.counts() == {"generation": 1, "type": 1}
    with pytest.raises(RejectedEntriesError):
        validate_entries(
            source.listed(["creature"]), source, lake.quarantine, strict=True
        )
    assert lake.quarantine.read().count() == 1


def test_unknown_resources_are_rejected(spark, lake):
    with pytest.raises(ValueError, match="habitat"):
        lake.refresher(SpySource(spark, [])).refresh(resources=["creature", "habitat"])


def test_daily_check_refreshes_only_on_generation_drift(spark, lake):
    assert lake.refresher(SpySource(spark, [1])).daily_check().status == "missing"

    updated_source = SpySource(spark, [1, 2])
    deliveries = lake.snapshots.folder.names()
    assert lake.refresher(updated_source).daily_check().status == "current"
    assert not updated_source.requested and lake.snapshots.folder.names() == deliveries

    result = lake.refresher(SpySource(spark, [1, 2], generations=0)).daily_check()
    assert (result.status, result.added) == (
        "changed",
        {"creature": 1, "generation": 0, "type": 0},
    )


def test_compaction_preserves_all_records_in_order(spark, datasets):
    chunks = sorted(compact_snapshots(spark, datasets["odd"], chunk_size=7).collect())
    for resource in RESOURCES:
        arrays = [
            v
            for name, v in parse_landed_files().values()
            if name == resource and type(v) is list
        ]
        records = sum(arrays, [])
        expected = [records[start : start + 7] for start in range(0, len(records), 7)]
        resource_chunks = [chunk for chunk in chunks if chunk.resource == resource]
        assert [json.loads(chunk.json_text) for chunk in resource_chunks] == expected
        assert [chunk[1:3] for chunk in resource_chunks] == list(
            enumerate(map(len, expected))
        )


def test_compaction_preserves_raw_json_text(spark, lake):
    raw_records = [
        '{"id":7.0}',
        "1e999",
        "1" * 42,
        '"a\\"],\\ud800"',
        "null",
        '[ {"b" :\n-0.0} ]',
    ]
    landed_rows = [("a/type.json", START_TIME, f" [ {' , '.join(raw_records)}\n]")]
    lake.snapshots.inherited = make_df(
        spark, landed_rows, DATASET_SCHEMAS["landed_files"]
    )
    lake.snapshots.compact(9)
    assert_rows_equal(
        lake.snapshots.chunks(),
        [("type", 0, 6, None, None, f"[{','.join(raw_records)}]")],
    )


def make_file_with_name_length(spark, length: int):
    content_expr = """concat('[{"id": 1}, {"id": 2, "name": "', repeat('x', id), '"}]') AS content"""
    length_df = spark.range(length, length + 1, 1, 1)
    return length_df.selectExpr("'huge/type.json' AS file_path", content_expr)


def test_reads_very_long_string(spark, lake):
    files_df = make_file_with_name_length(spark, 21_000_000)
    records_df = parse_saved_records(files_df, "type", ["id", "name"]).selectExpr(
        "id", "length(name)"
    )
    assert_rows_equal(records_df, [(1, None), (2, 21_000_000)])
    drift_df = check_drift(files_df, make_df(spark, [], DATASET_SCHEMAS["api_listing"]))
    assert drift_df.filter("resource = 'type'").first().stored_count == 2
    lake.staging.stage(files_df)
    staged_df = lake.staging.inventory().select("filename", "record_count")
    assert_rows_equal(staged_df, [("huge/type.json", 2)])


def test_oversized_record_error_includes_file_path(spark):
    message = "huge/type.json holds a record that is too large"
    with pytest.raises(SparkRuntimeException, match=message):
        parse_saved_records(
            make_file_with_name_length(spark, 2**27), "type", ["id"]
        ).collect()


@pytest.mark.parametrize(
    "resource, body, fault",
    [
        ("creature", json.dumps(NAMELESS_DOCUMENT), ("missing_field", "name")),
        (
            "generation",
            '{"id": 9, "creature_species": [{}]}',
            ("bad_element", "creature_species"),
        ),
    ],
)
def test_incomplete_documents_are_quarantined(spark, lake, resource, body, fault):
    invalid_rows = [(url(resource, 8), "<html>"), (url(resource, 9), body)]
    api_rows = (
        make_source_tables([make_document(1, "puff")])["api_documents"] + invalid_rows
    )
    documents_df = make_df(spark, api_rows, DATASET_SCHEMAS["api_documents"])
    records_df = normalize_documents(documents_df, resource, lake.quarantine)
    assert_rows_equal(records_df.select("url"), [(url(resource, 1),)])
    assert_rows_equal(
        lake.quarantine.read().select("url", "body", "reason", "field"),
        [(*invalid_rows[0], "not_json", None), (*invalid_rows[1], *fault)],
    )


def test_types_without_an_id_are_quarantined(spark, lake):
    listing_rows = [
        (1, "type", "fairy", url("type", 4)),
        (2, "type", "odd", url("type", "x")),
    ]
    records_df = normalize_types(
        make_df(spark, listing_rows, DATASET_SCHEMAS["api_listing"]), lake.quarantine
    )
    assert_rows_equal(records_df, [(1, 4, "fairy")])
    assert_rows_equal(
        lake.quarantine.read(), [(2, "type", url("type", "x"), "no_id", None, None)]
    )


def test_chunks_report_their_first_and_last_ids(spark, lake):
    raw_records = ['{"id": "04"}', "null", '{"id": 1.5}', '{"id": 7}', '{"id": 8}']
    records = [("type", pos, text) for pos, text in enumerate(raw_records)]
    records_df = make_df(spark, records, "resource string, pos long, json string")
    lake.snapshots.deliver(records_df, RESOURCES, full=True, chunk_size=2)
    expected = [("type", 0, 2, 4, None), ("type", 1, 2, None, 7), ("type", 2, 1, 8, 8)]
    assert_rows_equal(lake.snapshots.chunks().drop("json_text"), expected)


def test_staging_is_idempotent_after_interruption(spark, lake, stop_at):
    contents = {
        "a/creature.json": "[1]",
        "b/creature.json": "[1]",
        "a/type.json": "{}",
        "b/type.json": "[",
    }
    files_df = make_df(
        spark,
        [(p, START_TIME, c) for p, c in contents.items()],
        DATASET_SCHEMAS["landed_files"],
    )
    stop_at("staging/type/")
    with pytest.raises(Stopped):
        lake.staging.stage(files_df)
    for _ in range(2):
        lake.staging.stage(files_df)
    staged_df = lake.staging.changes().filter(
        "amnd_user IS NOT NULL AND amnd_date IS NOT NULL"
    )
    assert_rows_equal(
        staged_df.select("filename", "json_data"), list(contents.items())[:3]
    )
    assert_rows_equal(
        lake.staging.tables[QUARANTINE_TABLE].read().select("filename"),
        [("b/type.json",)],
    )


def test_auto_ingest_stages_files_exactly_once_across_restarts(spark, datasets):
    staged_df = auto_ingest(spark, datasets["odd"]).dropna()
    assert_rows_equal(
        staged_df.select("filename", "resource", "record_count"),
        [
            (path, resource, len(v) if type(v) is list else 0)
            for path, (resource, v) in parse_landed_files().items()
        ],
    )


def test_streaming_ingest_quarantines_same_files_as_backfill(lake, folder, tmp_path):
    def write_inbox_file(name: str, content: str) -> None:
        (tmp_path / name).mkdir()
        (tmp_path / name / "type.json").write_text(content)

    for name, content in {"good": "[]", "cut": "[", "empty": ""}.items():
        write_inbox_file(name, content)
    lake.ingest(inbox=folder)
    write_inbox_file("alone", "")
    lake.ingest(inbox=folder)
    rejected_df = lake.staging.tables[QUARANTINE_TABLE].read().select("filename")
    assert_rows_equal(
        rejected_df, [(f"{name}/type.json",) for name in ("cut", "empty", "alone")]
    )
    assert_rows_equal(
        lake.staging.inventory().select("filename"), [("good/type.json",)]
    )


def test_only_complete_deliveries_are_staged(spark, lake, stop_at):
    stop_at("delivery-")
    with pytest.raises(Stopped):
        lake.refresher(SpySource(spark, [1])).refresh()
    lake.ingest()
    assert lake.staging.inventory().isEmpty()
    lake.refresher(SpySource(spark, [1, 2])).refresh()
    lake.ingest()
    staged_df = lake.staging.inventory().select("resource", "record_count")
    assert_rows_equal(staged_df, [("creature", 2), ("generation", 1), ("type", 1)])


def test_each_version_of_a_rewritten_file_is_staged_once(
    lake, folder, tmp_path, stop_at
):
    def overwrite_and_stage(content: str) -> list[tuple]:
        (tmp_path / "type.json").write_text(content)
        os.utime(tmp_path / "type.json", (1e9, 1e9))
        return (
            lake.staging.stage_versions(folder)
            .select("change_kind", "outcome")
            .collect()
        )

    (tmp_path / "creature.json").write_text("[]")
    stop_at("staging/type/")
    with pytest.raises(Stopped):
        overwrite_and_stage("[1]")
    assert overwrite_and_stage("[1]") == [("new", "staged")]
    assert overwrite_and_stage("[2]") == [("rewritten", "staged")]
    assert overwrite_and_stage("") == [("rewritten", "rejected")]
    assert overwrite_and_stage("") == []
    assert overwrite_and_stage("[2]") == [("rewritten", "staged")]
    assert_rows_equal(
        lake.staging.changes().select("json_data"), zip(["[]", "[1]", "[2]", "[2]"])
    )
    assert sorted(os.listdir(tmp_path)) == ["creature.json", "type.json"]
