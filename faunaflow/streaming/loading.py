"""Streaming jobs that ingest files into staging and load staged changes into the warehouse."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.json import array_length
from faunaflow.ingest.staging import StagingArea
from faunaflow.operators.joins import union_all
from faunaflow.schemas import LONG, struct_of
from faunaflow.session import run_concurrently
from faunaflow.sources.landing import scan_folder
from faunaflow.storage.files import list_files
from faunaflow.storage.folder import Folder
from faunaflow.storage.scratch import materialize
from faunaflow.storage.table import Table
from faunaflow.streaming.job import StreamJob
from faunaflow.warehouse.loader import LOAD_SPECS, Loader

RECEIPT_SCHEMA = struct_of(
    rows_seen=LONG, insert_rows=LONG, record_count=LONG, last_change_id=LONG
)


class AutoIngest(StreamJob):
    """Ingests new files from ``inbox`` into staging as ``watch_folder`` discovers them.

    Only paths are read from the stream, so each file is opened once, and only if it is not already
    staged. ``naming`` maps a file's location in the inbox to its staging path.

    Empty files trigger a micro-batch but produce no rows, so they are found by listing the folder.
    ``catch_up`` processes only the files present when it starts, so it needs just one listing.
    """

    def __init__(
        self,
        folder: Folder,
        staging: StagingArea,
        inbox: Folder,
        naming: Callable[[Column], Column] = lambda location: location,
    ):
        super().__init__(folder)
        self.staging = staging
        self.inbox = inbox
        self.naming = naming
        self._catching_up = self._backlog_listed = False

    def catch_up(self, stream_df: DataFrame) -> None:
        self._catching_up = True
        try:
            super().catch_up(stream_df)
        finally:
            self._catching_up = self._backlog_listed = False

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr("file_path AS location")

    def write(self, batch_df: DataFrame, batch: int) -> None:
        if not self._backlog_listed:
            batch_df = batch_df.union(
                list_files(self.inbox).filter("size = 0").select("location")
            )
            self._backlog_listed = self._catching_up
        files_df = batch_df.withColumn("file_path", self.naming(F.col("location")))
        self.staging.stage_from(self.inbox, materialize(files_df))


class DeliveryIngest(StreamJob):
    """Stages each delivery in ``landing`` in full once ``watch_deliveries`` reports it complete."""

    def __init__(self, folder: Folder, staging: StagingArea, landing: Folder):
        super().__init__(folder)
        self.staging = staging
        self.landing = landing

    def write(self, batch_df: DataFrame, batch: int) -> None:
        subfolders = [row.subfolder for row in batch_df.collect()]
        self.staging.stage(scan_folder(self.landing, "*.json", subfolders))


class WarehouseLoad(StreamJob):
    """Runs a loader on each micro-batch of a change stream, which must arrive in feed order."""

    def __init__(self, folder: Folder, loader: Loader):
        super().__init__(folder)
        self.loader = loader

    def write(self, batch_df: DataFrame, batch: int) -> None:
        self.loader.apply(batch_df)


class StagingLoad(StreamJob):
    """Runs a loader incrementally, driven by the ``change_stream`` of the staging tables.

    A size-limited micro-batch may split a batch of staged files, whose records must be loaded
    together to preserve ordering. The stream therefore only sets a high-water mark per resource.
    """

    def __init__(self, folder: Folder, loader: Loader, staging: StagingArea):
        super().__init__(folder)
        self.loader = loader
        self.staging = staging

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("resource", "change_id")

    def write(self, batch_df: DataFrame, batch: int) -> None:
        load_filter = F.lit(False)
        for resource, max_change_id in (
            batch_df.groupBy("resource").max("change_id").collect()
        ):
            load_filter |= (F.col("resource") == resource) & (
                F.col("change_id") <= max_change_id
            )
        self.loader.run(self.staging.changes().filter(load_filter))


class ChangeConsumer(StreamJob):
    """Tracks one load's offset in its staging table and records metrics per non-empty batch."""

    def __init__(self, folder: Folder, resource: str):
        super().__init__(folder)
        self.resource = resource
        self.receipts = Table(folder / "receipts", RECEIPT_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_insert = F.expr("change_action = 'INSERT'")
        return stream_df.filter(F.col("resource") == self.resource).select(
            "change_id",
            is_insert.alias("is_insert"),
            F.when(is_insert, array_length("json_data")).alias("records"),
        )

    def write(self, batch_df: DataFrame, batch: int) -> None:
        batch_metrics = batch_df.selectExpr(
            "count(*) AS rows_seen",
            "count_if(is_insert) AS insert_rows",
            "sum(records) AS record_count",
            "max(change_id) AS last_change_id",
        ).toArrow()
        if batch_metrics["rows_seen"][0].as_py():
            self.receipts.append(
                self.folder.spark.createDataFrame(batch_metrics), batch
            )


class ChangeConsumers:
    """Runs an independently checkpointed consumer for each of the seven loads."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.consumers = {
            name: ChangeConsumer(folder / name, spec.resource)
            for name, spec in LOAD_SPECS.items()
        }

    def catch_up(self, stream_df: DataFrame) -> None:
        jobs = [
            partial(consumer.catch_up, stream_df)
            for consumer in self.consumers.values()
        ]
        run_concurrently(self.spark, jobs)

    def result(self) -> DataFrame:
        """Return the cumulative counts and last consumed change ID for each consumer."""
        consumers_df = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(self.consumers))).alias("consumer")
        )
        metrics_df = union_all(
            consumer.receipts.read().withColumn("consumer", F.lit(name))
            for name, consumer in self.consumers.items()
        )
        sum_exprs = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in RECEIPT_SCHEMA.names[:-1]
        ]
        return (
            metrics_df.unionByName(consumers_df, allowMissingColumns=True)
            .groupBy("consumer")
            .agg(*sum_exprs, F.max("last_change_id").alias("last_change_id"))
        )
