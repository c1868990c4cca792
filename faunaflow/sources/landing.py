"""Read landed files as (file_path, landed_at, content) rows from a folder or an archive table."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from faunaflow.functions.text import file_name, json_file_stem
from faunaflow.schemas import DATASET_SCHEMAS, RESOURCES, validate_resources
from faunaflow.session import tune_shuffle_partitions
from faunaflow.storage.deliveries import MARKER
from faunaflow.storage.folder import Folder
from faunaflow.storage.table import MICRO_BATCH_BYTES, empty_dataframe

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Together these allow up to 32 MB of small files per task.
SMALL_FILE_BYTES = 128 * 2**10
SMALL_FILES_PER_TASK = 256


def resource_from_path(
    path: Column | str, resources: Iterable[str] = RESOURCES
) -> Column:
    """Return the resource if the file name is exactly ``<resource>.json``, otherwise null."""
    stem = json_file_stem(path)
    return F.when(stem.isin(*validate_resources(resources)), stem)


def route_files(files: DataFrame, resources: Iterable[str] = RESOURCES) -> DataFrame:
    """Add a ``resource`` column and keep only the files that belong to ``resources``."""
    routed = files.withColumn("resource", resource_from_path("file_path", resources))
    return routed.filter("resource IS NOT NULL")


def scan_folder(
    folder: Folder, pattern: str = "*", within: Iterable[str] = ("",)
) -> DataFrame:
    """Recursively read non-empty files matching ``pattern`` under the ``within`` subfolders.

    Returns one row per file, with its path relative to ``folder``. A missing folder yields no rows.
    """
    paths = [(folder / name).path for name in within if (folder / name).exists()]
    if not paths:
        return empty_dataframe(folder.spark, DATASET_SCHEMAS["landed_files"])
    return _to_landed_files(
        tune_shuffle_partitions(
            _configure_file_reader(folder.spark.read, pattern).load(paths)
        ),
        folder,
    )


def coalesce_small_files(files: DataFrame) -> DataFrame:
    """Coalesce the small files from ``scan_folder`` into fewer partitions without a shuffle.

    Spark assumes an open cost of 4 MB per file, so each task gets only a few files however small
    they are, and scheduling overhead dominates. Larger files keep their default partitioning:
    Spark sorts files by size, so coalescing everything would put the largest in one task. The
    size filter uses file listing metadata, so each file is opened only once.
    """
    file_count = len(files._jdf.inputFiles())
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if file_count <= parallelism:
        return files
    is_small = files.metadataColumn("_metadata")["file_size"] <= SMALL_FILE_BYTES
    num_partitions = max(math.ceil(file_count / SMALL_FILES_PER_TASK), parallelism)
    return files.filter(~is_small).unionByName(
        files.filter(is_small).coalesce(num_partitions)
    )


def watch_folder(folder: Folder, max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Stream the rows of ``scan_folder`` in arrival order, ``max_bytes`` per micro-batch."""
    reader = _file_stream_reader(folder).option("maxBytesPerTrigger", max_bytes)
    return _to_landed_files(reader.load(folder.create().path), folder)


def watch_deliveries(folder: Folder) -> DataFrame:
    """Stream the ``subfolder`` of each committed delivery, one per micro-batch."""
    reader = _file_stream_reader(folder).option("maxFilesPerTrigger", 1)
    markers = _to_landed_files(
        reader.load(folder.create().matching(f"*/{MARKER}").path), folder
    )
    return markers.select(F.substring_index("file_path", "/", 1).alias("subfolder"))


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's name, resource and size, and flag the latest file per resource."""
    metadata = files.select(
        "file_path",
        file_name("file_path").alias("file_name"),
        resource_from_path("file_path").alias("resource"),
        "landed_at",
        F.coalesce(F.octet_length("content"), F.lit(0))
        .cast("long")
        .alias("size_bytes"),
    )
    latest = metadata.groupBy("resource").agg(
        F.max_by("file_path", F.struct("landed_at", "file_path")).alias("latest_path")
    )
    # Safe to broadcast: one row for each of the three resources and one for all other files.
    return metadata.join(F.broadcast(latest), "resource", "left").select(
        *metadata.columns, F.expr("file_path <=> latest_path").alias("is_latest")
    )


def _file_stream_reader(folder: Folder) -> DataStreamReader:
    # The default maxFileAge would skip files written more than a week before being moved here.
    return _configure_file_reader(folder.spark.readStream, "*").option(
        "maxFileAge", "36500d"
    )


def _configure_file_reader(
    reader: DataFrameReader | DataStreamReader, pattern: str
) -> DataFrameReader | DataStreamReader:
    reader = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return reader.options(recursiveFileLookup=True, pathGlobFilter=pattern)


def _to_landed_files(files: DataFrame, folder: Folder) -> DataFrame:
    return files.select(
        F.substr("path", F.lit(len(folder.qualified.rstrip("/")) + 2)).alias(
            "file_path"
        ),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("content").cast("string"),
    )
