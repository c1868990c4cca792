"""Reader for a folder of Parquet tables containing an export of every layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faunaflow.schemas import DATASET_SCHEMAS, WAREHOUSE_SCHEMAS
from faunaflow.session import apply_defaults, tune_shuffle_partitions
from faunaflow.sources.mirror import MirrorSource

JSON_TABLES = ("api_documents", "landed_files", "staged_changes")


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<name>.parquet`` tables with their declared schemas.

    Creating a dataset applies the library's session defaults, and reading a large table increases
    the shuffle partition count. Neither overrides user-configured settings.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = tune_shuffle_partitions(
            self.spark.read.schema(DATASET_SCHEMAS[name]).parquet(self.path(name))
        )
        if name in JSON_TABLES:
            # JSON compresses so well that a file too small to split can still be slow to parse.
            parallelism = self.spark.sparkContext.defaultParallelism
            if df.rdd.getNumPartitions() <= parallelism // 2:
                return df.repartition(parallelism, DATASET_SCHEMAS[name].names[0])
        return df

    def stored(self, *tables: str) -> list[DataFrame]:
        """Read the given warehouse tables."""
        return [self.read(f"stored_{table}") for table in tables]

    def warehouse(self) -> dict[str, DataFrame]:
        """Read all warehouse tables, keyed by name."""
        return dict(zip(WAREHOUSE_SCHEMAS, self.stored(*WAREHOUSE_SCHEMAS)))

    def stored_paths(self) -> dict[str, str]:
        """Return the Parquet path of each warehouse table."""
        return {table: self.path(f"stored_{table}") for table in WAREHOUSE_SCHEMAS}

    def source(self) -> MirrorSource:
        return MirrorSource(self.read("api_listing"), self.read("api_documents"))
