"""Base classes for streaming jobs: session configuration, checkpointing and batch numbering."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faunaflow.session import apply_defaults
from faunaflow.storage.folder import Folder
from faunaflow.storage.scratch import scratch_scope

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Enough for a few hundred gigabytes of state. Set spark.sql.shuffle.partitions for more.
STATE_PARTITIONS = 16


@contextmanager
def stream_defaults(spark: SparkSession, own: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply streaming defaults and the job's ``own`` defaults to unset config keys."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        # State grows with the catalogue, so store it off-heap and checkpoint it incrementally.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Avoid launching one listing task per new file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    applied_keys = apply_defaults(spark, defaults | own)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A restartable streaming job that stores its checkpoint and tables in ``folder``.

    Spark replays a micro-batch if the job stopped before committing it. ``write`` receives the
    same batch number on replay, which keeps table writes idempotent.
    """

    output_mode = "append"
    defaults: Mapping[str, str] = {}

    def __init__(self, folder: Folder):
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful aggregation."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: int) -> None:
        """Write one micro-batch. Batches are numbered from 1."""

    def start(self, stream_df: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start a query with trigger interval ``every`` that runs until it is stopped."""
        with stream_defaults(stream_df.sparkSession, self.defaults):
            return self._writer(stream_df).trigger(processingTime=every).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process any data that has arrived since the last run, then stop."""
        with stream_defaults(stream_df.sparkSession, self.defaults):
            self._writer(stream_df).trigger(
                availableNow=True
            ).start().awaitTermination()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.write(batch_df, batch_id + 1)

        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(write_batch)
        )


class AggregatingJob(StreamJob):
    """A stateful aggregation job whose ``write`` receives only the groups updated in each batch.

    The number of state partitions cannot be changed after the first run.
    """

    output_mode = "update"
    defaults = {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
