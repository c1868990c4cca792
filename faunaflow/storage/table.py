"""Versioned Parquet tables that commit writes by renaming a fully written folder.

Data is stored in ``<table>/v<version>/batch=<number>/``. An append adds a batch and a replace
creates a version, so an interrupted write leaves the table unchanged and no file is overwritten.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from faunaflow.operators.joins import key_range_filter
from faunaflow.operators.keys import last_per_key
from faunaflow.schemas import LONG, struct_of
from faunaflow.session import tune_shuffle_partitions
from faunaflow.storage.folder import Folder, ScratchFolder

BATCH_COLUMN = "batch"
BASE_BATCH = 0
MAX_LOG_BATCHES = 32
SORTED_PAGE_ROWS = 1024
# Input size limit per file stream micro-batch. Remaining files are deferred to the next one.
MICRO_BATCH_BYTES = 16 * 2**30


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    return spark.range(0).select().limit(0).to(schema)


@dataclass
class Table:
    """A Parquet table in ``folder`` with an explicit schema.

    ``base`` is the path to existing Parquet files that seed the table. They are read in place
    as batch 0 until the table is first replaced. ``on_commit`` is called after every commit.
    ``sorted_by`` sorts each file and uses small pages, so filters on those columns can skip data.
    """

    folder: Folder
    schema: StructType
    base: str | None = None
    on_commit: Callable[[], None] | None = None
    sorted_by: Sequence[str] = ()

    @property
    def version(self) -> int:
        return max(self.folder.numbers("v"), default=0)

    @property
    def location(self) -> Folder:
        """The folder that holds the batches of the current version."""
        return self.folder / f"v{self.version}"

    def batches(self) -> list[int]:
        return self.location.numbers(f"{BATCH_COLUMN}=")

    def last_batch(self) -> int:
        return max(self.batches(), default=BASE_BATCH)

    def widened(self, **columns: DataType) -> "Table":
        """Return this table with extra columns, which readers of the original schema ignore."""
        return replace(self, schema=struct_of(self.schema, **columns))

    def read(self) -> DataFrame:
        return self.read_numbered().drop(BATCH_COLUMN)

    def read_numbered(self) -> DataFrame:
        """Read all rows, including the batch number column."""
        spark, location = self.folder.spark, self.location
        if location.exists():
            df = tune_shuffle_partitions(
                spark.read.schema(self._numbered_schema).parquet(location.path)
            )
        else:
            df = empty_dataframe(spark, self._numbered_schema)
        if self.base and self.version == 0:
            base_df = tune_shuffle_partitions(
                spark.read.schema(self.schema).parquet(self.base)
            )
            return df.unionByName(base_df.withColumn(BATCH_COLUMN, F.lit(BASE_BATCH)))
        return df

    def read_batch(self, batch: int) -> DataFrame:
        path = (self.location / f"{BATCH_COLUMN}={batch}").path
        return self.folder.spark.read.schema(self.schema).parquet(path)

    def read_stream(self, max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
        """Read appended rows as a stream, including the batch number column."""
        reader = self.folder.spark.readStream.schema(self._numbered_schema)
        return reader.option("maxBytesPerTrigger", max_bytes).parquet(
            self.location.create().path
        )

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append ``df``, resolving columns by name, and return the batch read back from storage.

        Passing ``batch`` makes the write idempotent: an already committed batch is skipped. Without
        it, empty input does not create a batch.
        """
        if batch is not None:
            return self._write(df, batch, self.commit_append)
        batch = self.commit_unless_empty(self.draft(df))
        return (
            self.read_batch(batch)
            if batch
            else empty_dataframe(self.folder.spark, self.schema)
        )

    def replace(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Like ``append``, but replace the table's contents with ``df``."""
        return self._write(df, batch, self.commit_replace)

    def compact(
        self, order_by: Sequence[str], max_batches: int = MAX_LOG_BATCHES
    ) -> bool:
        """Compact the appended batches into the last one if there are more than ``max_batches``.

        Returns whether compaction ran. The new version has evenly sized files, range-partitioned
        by ``order_by``. Base rows stay in batch 0. Existing streams do not follow the new version.
        """
        appended_batches = [batch for batch in self.batches() if batch != BASE_BATCH]
        if len(appended_batches) <= max(max_batches, 1):
            return False
        target_batch = F.when(F.col(BATCH_COLUMN) == BASE_BATCH, BASE_BATCH).otherwise(
            appended_batches[-1]
        )
        df = self.read_numbered().withColumn(BATCH_COLUMN, target_batch)
        version_folder = self.folder.new_draft()
        version_folder.write_parquet(df.orderBy(BATCH_COLUMN, *order_by), BATCH_COLUMN)
        # Create the last batch's partition even if it is empty, so its number is not reused.
        (version_folder / f"{BATCH_COLUMN}={appended_batches[-1]}").create()
        self._commit_version(version_folder)
        return True

    def draft(self, df: DataFrame) -> ScratchFolder:
        """Write ``df`` to a hidden temporary folder, to be published by a ``commit_*`` method."""
        draft_folder = self.folder.new_draft()
        conformed_df = df.select(*self.schema.names).to(self.schema)
        if self.sorted_by:
            page_options = {"parquet.page.row.count.limit": SORTED_PAGE_ROWS}
            draft_folder.write_parquet(
                conformed_df.sortWithinPartitions(*self.sorted_by), **page_options
            )
        else:
            draft_folder.write_parquet(conformed_df)
        return draft_folder

    def commit_unless_empty(self, draft_folder: ScratchFolder) -> int | None:
        if draft_folder.has_rows():
            return self.commit_append(draft_folder)
        draft_folder.remove()
        return None

    def commit_append(self, draft_folder: Folder, batch: int | None = None) -> int:
        batch = batch or self.last_batch() + 1
        draft_folder.publish_as(self.location / f"{BATCH_COLUMN}={batch}")
        self._committed()
        return batch

    def commit_replace(self, draft_folder: Folder, batch: int | None = None) -> int:
        batch = batch or self.last_batch() + 1
        version_folder = self.folder.new_draft()
        draft_folder.publish_as(version_folder / f"{BATCH_COLUMN}={batch}")
        self._commit_version(version_folder)
        return batch

    def _commit_version(self, version_folder: Folder) -> None:
        version_folder.publish_as(self.folder / f"v{self.version + 1}")
        self._committed()

    def _write(
        self,
        df: DataFrame,
        batch: int | None,
        commit_fn: Callable[[Folder, int | None], int],
    ) -> DataFrame:
        if batch is None or batch > self.last_batch():
            batch = commit_fn(self.draft(df), batch)
        else:
            # A replayed micro-batch must still be evaluated, or its state is never committed.
            df.write.format("noop").mode("append").save()
        return self.read_batch(batch)

    @property
    def _numbered_schema(self) -> StructType:
        return struct_of(self.schema, **{BATCH_COLUMN: LONG})

    def _committed(self) -> None:
        if self.on_commit:
            self.on_commit()


class KeyedTable:
    """A merge-on-read table with one row per key, backed by a log of changed rows.

    An upsert writes only the changed rows, regardless of table size. Reads return the latest row
    per key, and the log is compacted once it reaches ``max_batches`` batches. Files are sorted by
    ``sorted_by`` (the keys by default) so that point lookups read only a few Parquet pages.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        max_batches: int = MAX_LOG_BATCHES,
        sorted_by: Sequence[str] = (),
    ):
        self.log = Table(folder, schema, sorted_by=sorted_by or keys)
        self.keys = list(keys)
        self.max_batches = max_batches

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally using only batches earlier than ``before``.

        ``matching`` contains a subset of the key columns and restricts the read to those values.
        """
        log_df = self.log.read_numbered()
        if before is not None:
            log_df = log_df.filter(F.col(BATCH_COLUMN) < before)
        if matching is not None:
            pruned_df = log_df.filter(key_range_filter(matching, matching.columns[0]))
            log_df = pruned_df.join(matching, matching.columns, "left_semi")
        return last_per_key(log_df, self.keys, [BATCH_COLUMN]).select(
            *self.log.schema.names
        )

    def upsert(self, df: DataFrame, batch: int) -> DataFrame:
        """Idempotently upsert ``df`` as ``batch`` and return the batch read back from storage."""
        batches = self.log.batches()
        if len(batches) >= self.max_batches and batch > batches[-1]:
            self.log.commit_replace(self.log.draft(self.read()), batches[-1])
        return self.log.append(df, batch)
