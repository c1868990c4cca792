"""Streaming jobs that replay the dataset in batches, stopping and restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from faunaflow.plans.workspace import create_lake
from faunaflow.sources.archive import unescape_path
from faunaflow.sources.dataset import Dataset
from faunaflow.storage.scratch import new_workspace
from faunaflow.streaming.counts import CountByMove, CountByType, TopTotalStats
from faunaflow.streaming.histories import LateArrivingSpecies, RecordVersions
from faunaflow.streaming.loading import AutoIngest, ChangeConsumers, WarehouseLoad
from faunaflow.streaming.monitors import IngestRuns, NightlyVolume
from faunaflow.streaming.replay import StreamConsumer, replay_changes, replay_files
from faunaflow.warehouse.loader import Loader


def auto_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed files as they arrive in a directory and return one row per staged file."""
    lake = create_lake(spark)
    input_dir = lake.root / "arrivals"
    job = AutoIngest(lake.root / "auto_ingest", lake.staging, input_dir, unescape_path)
    replay_files(Dataset(spark, data_dir).read("landed_files"), input_dir, job.catch_up)
    return lake.staging.inventory()


def stream_change_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that each of the seven loads consumed through its own cursor."""
    consumers = ChangeConsumers(new_workspace(spark))
    _replay(spark, data_dir, consumers.catch_up)
    return consumers.result()


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty warehouse in micro-batches and return an overview of each creature."""
    lake = create_lake(spark)
    _replay(
        spark,
        data_dir,
        WarehouseLoad(lake.root / "load", Loader(lake.warehouse)).catch_up,
    )
    return lake.warehouse.creature_overview()


def stream_late_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each creature's species was available, arrived late or is still pending."""
    job = LateArrivingSpecies(
        new_workspace(spark), Dataset(spark, data_dir).read("stored_species")
    )
    _replay(spark, data_dir, job.catch_up)
    return job.result()


def stream_count_by_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct creatures ever staged with each move."""
    job = CountByMove(new_workspace(spark))
    _replay(spark, data_dir, job.catch_up)
    return job.result()


def stream_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatures per current type, using each creature's latest record."""
    job = CountByType(new_workspace(spark))
    _replay(spark, data_dir, job.catch_up)
    return job.result()


def stream_top_total_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top creatures by total stats, using each creature's latest record."""
    job = TopTotalStats(new_workspace(spark))
    _replay(spark, data_dir, job.catch_up)
    return job.result()


def stream_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each creature's name, species and stats, with validity ranges."""
    job = RecordVersions(new_workspace(spark))
    _replay(spark, data_dir, job.catch_up)
    return job.result()


def stream_nightly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input volume of each nightly load per resource."""
    job = NightlyVolume(new_workspace(spark))
    _replay(spark, data_dir, job.catch_up)
    return job.result()


def stream_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's staged files into ingest runs."""
    job = IngestRuns(new_workspace(spark))
    _replay(spark, data_dir, job.catch_up)
    return job.result()


def _replay(spark: SparkSession, data_dir: str, catch_up: StreamConsumer) -> None:
    replay_changes(
        Dataset(spark, data_dir).read("staged_changes"), new_workspace(spark), catch_up
    )
