"""Tests for streaming jobs with replayed micro-batches and out-of-order data."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from faunaflow.operators.joins import join_summary
from faunaflow.plans.equivalents import load_equivalent_sql
from faunaflow.schemas import CHANGE_SCHEMA, DATASET_SCHEMAS
from faunaflow.sources.dataset import Dataset
from faunaflow.sources.landing import watch_folder
from faunaflow.storage.files import list_files
from faunaflow.streaming.counts import CountByMove, CountByType, TopTotalStats
from faunaflow.streaming.histories import LateArrivingSpecies, RecordVersions
from faunaflow.streaming.job import ROCKSDB_PROVIDER, StreamJob
from faunaflow.streaming.loading import (
    AutoIngest,
    ChangeConsumers,
    StagingLoad,
    WarehouseLoad,
)
from faunaflow.streaming.monitors import IngestRuns, NightlyVolume
from faunaflow.streaming.replay import replay_changes
from faunaflow.warehouse.loader import Loader
from tests.catalogues import (
    CREATURES,
    GENERATIONS,
    START_TIME,
    make_change,
    make_edge_case_tables,
    make_record,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    configured,
    get_final_plan,
    make_df,
    measured,
)


class FakeChangeFeed:
    """A file-based streaming source that tests write change records to."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.stream = spark.readStream.schema(CHANGE_SCHEMA).parquet(str(folder))

    def deliver(self, job, *changes: tuple) -> None:
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(changes, CHANGE_SCHEMA), self.folder / filename)
        job.catch_up(self.stream)


@pytest.fixture
def feed(spark, tmp_path_factory) -> FakeChangeFeed:
    return FakeChangeFeed(spark, tmp_path_factory.mktemp("feed"))


def fail_before_next_commit(job: StreamJob) -> None:
    """Fail the job after it writes its next batch but before Spark commits it to the checkpoint."""

    def write_and_fail(batch_df, batch_id) -> None:
        del job.write
        job.write(batch_df, batch_id)
        raise Stopped

    job.write = write_and_fail


def make_creature_change(
    change_id: int, creature_id: int, stat_value: int | None
) -> tuple:
    return make_change(
        change_id,
        "creature",
        [make_record(creature_id, "name", "owl", [stat_value] * 6, [], {})],
    )


@pytest.mark.parametrize(
    "name, kind",
    [
        ("stream_count_by_move", CountByMove),
        ("stream_count_by_type", CountByType),
        ("stream_top_total_stats", TopTotalStats),
        ("stream_late_species", LateArrivingSpecies),
        ("stream_record_versions", RecordVersions),
        ("stream_nightly_volume", NightlyVolume),
        ("stream_ingest_runs", IngestRuns),
    ],
)
def test_result_is_unaffected_by_arrival_order_or_batch_replay(
    spark, datasets, folder, feed, name, kind
):
    stored_dfs = (
        Dataset(spark, datasets["odd"]).stored("species")
        if kind is LateArrivingSpecies
        else []
    )
    job = kind(folder, *stored_dfs)
    changes = make_edge_case_tables()["staged_changes"]
    feed.deliver(job, *changes[::2])
    fail_before_next_commit(job)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        feed.deliver(job, *changes[1::4])
    restarted_job = kind(folder, *stored_dfs)
    feed.deliver(restarted_job, *changes[3::4])
    assert_matches_sql(
        restarted_job.result(), load_equivalent_sql()[name], datasets["odd"]
    )


def test_top_total_stats_updates_when_stats_increase_or_decrease(folder, feed):
    job = TopTotalStats(folder, size=2)

    def get_top_ids() -> list[int]:
        return [row.creature_id for row in job.result().collect()]

    feed.deliver(
        job,
        make_creature_change(1, 1, 10),
        make_creature_change(2, 2, 20),
        make_creature_change(3, 3, 30),
        make_creature_change(4, 4, 5),
    )
    assert get_top_ids() == [3, 2]
    feed.deliver(job, make_creature_change(5, 4, 40))
    assert get_top_ids() == [4, 3]
    feed.deliver(job, make_creature_change(6, 4, None), make_creature_change(7, 3, 1))
    assert get_top_ids() == [2, 1]


def test_uses_rocksdb_state_store_without_changing_session_config(spark, folder, feed):
    original_conf = spark.conf.getAll
    feed.deliver(NightlyVolume(folder), make_creature_change(1, 1, 10))
    assert ROCKSDB_PROVIDER in Path(folder.path, "checkpoint/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


def test_streaming_load_supports_skew_joins(spark, folder, feed):
    plans = []

    def capture_skew_join_plan(changes_df) -> None:
        skewed_df = changes_df.sparkSession.range(0, 9000, 1, 8).selectExpr(
            "id % 3 * id AS key", "id"
        )
        plans.append(
            get_final_plan(
                join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
            )
        )

    with configured(spark, LARGE_DATA_SETTINGS):
        feed.deliver(
            WarehouseLoad(folder, SimpleNamespace(apply=capture_skew_join_plan)),
            make_creature_change(1, 1, 10),
        )
    assert "skew=true" in plans[0]


def test_late_row_merges_adjacent_ingest_runs(folder, feed):
    job = IngestRuns(folder)
    feed.deliver(job, *(make_change(n, "type", [], minute=n) for n in (0, 60, 91)))
    assert job.result().count() == 3
    feed.deliver(job, make_change(100, "creature", [], minute=30))
    assert_rows_equal(
        job.result().select("row_count", "resource_count"), [(3, 2), (1, 1)]
    )


def test_late_arriving_species_updates_unmatched_creature(spark, folder, feed):
    job = LateArrivingSpecies(
        folder, make_df(spark, [], DATASET_SCHEMAS["stored_species"])
    )
    feed.deliver(job, make_creature_change(1, 4, 10))
    assert_rows_equal(job.result(), [(4, "owl", 1, None, "waiting")])
    feed.deliver(job, make_change(2, "generation", GENERATIONS))
    assert_rows_equal(job.result(), [(4, "owl", 1, 2, "late")])


def test_consumers_advance_independently_without_double_counting(folder, feed):
    group = ChangeConsumers(folder)
    moves_consumer = group.consumers["moves"]
    stats_consumer = group.consumers["stats"]
    feed.deliver(stats_consumer, make_change(1, "creature", CREATURES))
    fail_before_next_commit(moves_consumer)
    with pytest.raises(StreamingQueryException):
        feed.deliver(moves_consumer, make_change(2, "creature", [], action="DELETE"))
    for _ in range(2):
        moves_consumer.catch_up(feed.stream)
    assert moves_consumer.receipts.batches() == [1]
    assert_rows_equal(
        group.result().filter("rows_seen > 0"),
        [("moves", 2, 1, 7, 2), ("stats", 1, 1, 7, 1)],
    )


def test_batch_replay_inserts_no_duplicates_and_preserves_keys(lake, feed):
    job = WarehouseLoad(lake.root / "load", Loader(lake.warehouse, ["moves"]))
    fail_before_next_commit(job)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        feed.deliver(job, make_change(1, "creature", CREATURES[:1]))
    feed.deliver(job, make_change(2, "creature", CREATURES[:2]))
    assert_rows_equal(
        lake.warehouse.read("moves"), [(1, "tackle"), (2, "vine"), (3, "sing")]
    )


def test_running_stream_loads_staged_changes(spark, lake):
    job = StagingLoad(
        lake.root / "load", Loader(lake.warehouse, ["types"]), lake.staging
    )
    query = job.start(lake.staging.change_stream(), every="100 milliseconds")
    try:
        for id in (1, 2):
            files = [
                (
                    f"{id}/type.json",
                    START_TIME,
                    f'[{{"id": {id}, "name": "type {id}"}}]',
                )
            ]
            lake.staging.stage(make_df(spark, files, DATASET_SCHEMAS["landed_files"]))
            query.processAllAvailable()
    finally:
        query.stop()
    job.catch_up(lake.staging.change_stream())
    assert_rows_equal(lake.warehouse.read("types"), [(1, "type 1"), (2, "type 2")])


def test_file_backlog_is_ingested_in_bounded_batches(lake, folder, tmp_path):
    for index in range(6):
        (tmp_path / str(index)).mkdir()
        (tmp_path / str(index) / "type.json").write_text("[1, 2, 34]")
    AutoIngest(lake.root / "job", lake.staging, folder).catch_up(
        watch_folder(folder, max_bytes=25)
    )
    assert_rows_equal(
        lake.staging.changes().groupBy("change_id").count(), [(1, 2), (2, 2), (3, 2)]
    )


def test_empty_files_are_detected_with_one_listing_per_backlog(lake, folder, tmp_path):
    job = AutoIngest(lake.root / "job", lake.staging, folder)
    for backlog in ({"a": "[1]", "b": "[2]", "c": ""}, {"d": ""}):
        for name, content in backlog.items():
            (tmp_path / name).mkdir()
            (tmp_path / name / "type.json").write_text(content)
        with patch(
            "faunaflow.streaming.loading.list_files", wraps=list_files
        ) as list_files_spy:
            job.catch_up(watch_folder(folder, max_bytes=4))
        list_files_spy.assert_called_once()
    outcomes = {"a": "staged", "b": "staged", "c": "rejected", "d": "rejected"}
    expected = [(f"{name}/type.json", outcome) for name, outcome in outcomes.items()]
    assert_rows_equal(lake.staging.versions().select("filename", "outcome"), expected)
    assert lake.staging.tables["type"].last_batch() == 2


def test_change_backlog_is_replayed_in_bounded_batches(spark, folder):
    changes_df = make_df(
        spark, [make_change(n, "type", "[1, 2, 34]") for n in range(60)], CHANGE_SCHEMA
    )
    row_counts = []

    def record_row_count(_) -> None:
        row_counts.append(
            spark.read.option("recursiveFileLookup", True).parquet(folder.path).count()
        )

    replay_changes(changes_df, folder, record_row_count, max_bytes=120)
    assert row_counts == [12, 24, 36, 48, 60]


@pytest.mark.parametrize(
    "kind, columns",
    [
        (CountByType, "id AS creature_id; array('normal') AS types"),
        (
            RecordVersions,
            "id AS creature_id; 'a' AS creature_name; 'b' AS species_name; array(id) AS stats;"
            "timestamp_ntz'2024-03-09' AS amnd_date; id AS change_id; 'c' AS filename; 0 AS pos",
        ),
        (
            LateArrivingSpecies,
            "if(id % 2 = 0, id, NULL) AS creature_id;"
            "if(id % 2 = 0, hex(id), NULL) AS species_name;"
            "if(id % 2 = 1, hex(id - 1), NULL) AS listed_name; id AS seen_in",
        ),
    ],
)
def test_small_batch_avoids_full_history_scan(spark, folder, kind, columns):
    stored_dfs = (
        [make_df(spark, [], DATASET_SCHEMAS["stored_species"])]
        if kind is LateArrivingSpecies
        else []
    )
    job = kind(folder, *stored_dfs)
    job.write(spark.range(200_000).selectExpr(*columns.split(";")), 1)
    with measured(spark) as metrics:
        job.write(spark.range(77_776, 77_778).selectExpr(*columns.split(";")), 2)
    assert 0 < metrics["rows"] < 20_000
