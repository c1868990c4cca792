"""End-to-end tests of the pipeline and its command-line interface."""

import json
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from faunaflow.cli import main
from faunaflow.plans.workspace import create_lake
from faunaflow.schemas import CHANGE_SCHEMA, DATASET_SCHEMAS
from faunaflow.sources.dataset import Dataset
from faunaflow.warehouse.marts import (
    COUNT_BY_MOVE,
    COUNT_BY_TYPE,
    TOTAL_STATS,
    TYPE_BY_GENERATION,
)
from tests.catalogues import (
    START_TIME,
    make_change,
    make_document,
    make_record,
    make_source_tables,
    write_dataset,
)
from tests.support import Stopped, assert_rows_equal, make_df


@pytest.fixture
def mirror(tmp_path_factory) -> str:
    documents = [
        make_document(1, "puff", stats=[7] * 6, types=["normal"]),
        make_document(2, "stray", "missing"),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("mirror"), make_source_tables(documents)
    )


def test_cli_end_to_end(spark, tmp_path, mirror, capsys):
    def run_cli(*args: str, root: str = "live") -> str:
        main(
            ["--root", str(tmp_path / root), "--namespace", f"cli_{root}", *args], spark
        )
        return capsys.readouterr().out

    assert run_cli("daily-check", "--mirror", mirror).startswith(
        "missing {'creature': 2"
    )
    assert "'type': 1" in run_cli(
        "refresh", "--mirror", mirror, "--set", "copy=True", "--resources", "type"
    )
    run_cli("compact", "--records-per-file", "1")
    run_cli("ingest")
    load_output = run_cli("nightly-load")
    assert "'stats': 2, 'creatures': 1" in load_output
    assert run_cli("nightly-load") == ""
    assert "|1|puff|42|" in run_cli("report", TOTAL_STATS.name).replace(" ", "")
    assert "|2|species|missing|" in run_cli("pending").replace(" ", "")
    assert (
        run_cli("rebuild", str(tmp_path / "live" / "landing"), root="rebuilt")
        == load_output
    )
    assert "'stats': 1, 'creatures': 1" in run_cli("repair")
    (tmp_path / "outside").mkdir()
    (tmp_path / "outside" / "type.json").write_text('[{"id": 2, "name": "grass"}]')
    versions_output = run_cli("ingest-versions", f"{tmp_path}/outside")
    assert "|type.json|1|type|new|" in versions_output.replace(" ", "")
    assert "|grass|0|1|0|0|" in run_cli("daily-cycle", "--mirror", mirror).replace(
        " ", ""
    )
    type_report = run_cli("report", COUNT_BY_TYPE.name)
    assert "'types'" in run_cli("compact-tables", "--max-batches", "1")
    assert run_cli("report", COUNT_BY_TYPE.name) == type_report
    assert run_cli("nightly-load") == ""


def test_rebuild_applies_updated_record(spark, tmp_path, tmp_path_factory):
    for name in ("old", "new"):
        mirror_dir = write_dataset(
            tmp_path_factory.mktemp(name), make_source_tables([make_document(1, name)])
        )
        full_copy_args = ["refresh", "--mirror", mirror_dir, "--set", "copy=True"]
        main(["--root", f"{tmp_path}/live", *full_copy_args], spark)
    options = ["--root", f"{tmp_path}/rebuilt", "--namespace", "cli_edited"]
    main([*options, "rebuild", f"{tmp_path}/live/landing"], spark)
    assert_rows_equal(
        spark.table("cli_edited_storage.creatures").select("creature_name"), [("new",)]
    )


def test_daily_cycle_reports_same_changes_after_failure_in_any_layer(
    spark, mirror, stop_at
):
    landed_rows = [
        (
            "in/creature.json",
            START_TIME,
            json.dumps([make_record(5, "saved", "puff", [1] * 6, [], {})]),
        )
    ]
    first_record = make_record(5, "first", "puff", [2] * 6, ["sing"], {0: ["normal"]})
    staged_rows = [make_change(70, "creature", [first_record])]
    landed_df = make_df(spark, landed_rows, DATASET_SCHEMAS["landed_files"])
    lake = create_lake(
        spark, landed_df, staged=make_df(spark, staged_rows, CHANGE_SCHEMA)
    )
    run_cycle = partial(lake.daily_cycle, Dataset(spark, mirror).source())
    for layer in ("/landing/", "/staging/generation/", "/warehouse/type_history/"):
        stop_at(layer)
        with pytest.raises((Stopped, StreamingQueryException), match=layer):
            run_cycle(date(2024, 3, 9))
    expected_changes = [
        (TOTAL_STATS.name, "first", 0, 1, 0, 12),
        (COUNT_BY_MOVE.name, "sing", 0, 1, 0, 1),
        (COUNT_BY_TYPE.name, "normal", 0, 1, 0, 1),
        (TYPE_BY_GENERATION.name, "normal", 0, 1, 0, 1),
    ]
    assert_rows_equal(run_cycle(date(2024, 3, 9)), expected_changes)
    deliveries = lake.snapshots.folder.names()
    assert (
        run_cycle(date(2024, 3, 10)).isEmpty()
        and lake.snapshots.folder.names() == deliveries
    )


def test_pipeline_recovers_from_failure_in_any_layer(spark, lake, mirror, stop_at):
    source = Dataset(spark, mirror).source()
    for layer in ("/landing/", "/staging/generation/", "/warehouse/creatures/"):
        stop_at(layer)
        with pytest.raises((Stopped, StreamingQueryException), match=layer):
            lake.run_all(source)
    lake.run_all(source)
    assert_rows_equal(lake.catalog.read(TOTAL_STATS), [(1, "puff", 42)])


@pytest.mark.parametrize(
    "arguments", [["refresh"], ["refresh", "--url", "x", "--set", "copy"], []]
)
def test_incomplete_commands_are_rejected(arguments):
    with pytest.raises(SystemExit):
        main(["--root", "unused", *arguments])
