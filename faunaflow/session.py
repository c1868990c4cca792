"""Spark session setup, tuning and concurrent job execution."""

import math
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A skewed move or species key can cover a third of all rows, which justifies an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed file sizes greatly underestimate a join side. Broadcast on file size only for
    # tiny inputs; otherwise let AQE decide from the runtime shuffle size.
    BROADCAST_THRESHOLD_KEY: "2MB",
    AQE_BROADCAST_THRESHOLD_KEY: "10MB",
    # Use a shuffled hash join to avoid a sort when runtime partition sizes are within this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}
# These take effect only when the session is created.
STARTUP_SETTINGS = {
    # One load generates more classes than the default 100, so each batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Spark regenerates the full plan description after every AQE stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Records the auto-tuned shuffle partition count to distinguish it from a user override.
AUTO_PARTITIONS_KEY = "spark.faunaflow.shuffle.partitions"
FILE_BYTES_PER_PARTITION = 64 * 2**20
MAX_PARTITIONS = 2**17

# A row of a few ids takes about 6 bytes in a file or a shuffle, but 100 in a hash table. With
# Spark's default sizes, a single task would process tens of millions of such rows.
NARROW_ROW_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8MB",
}
NARROW_BYTES_PER_PARTITION = 8 * 2**20
# The size Spark reports for a source without statistics.
UNKNOWN_SIZE = 2**63 - 1

_partitions_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with library defaults. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("faunaflow")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = DEFAULT_SETTINGS
) -> list[str]:
    """Apply defaults not already set by the user or cluster, and return the applied keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    if BROADCAST_THRESHOLD_KEY not in unset_keys:
        # Let a user-configured broadcast threshold apply to AQE as well.
        unset_keys = [key for key in unset_keys if key != AQE_BROADCAST_THRESHOLD_KEY]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def tune_shuffle_partitions(
    df: DataFrame, partition_bytes: int = FILE_BYTES_PER_PARTITION
) -> DataFrame:
    """Scale up the session's shuffle partitions for the file scan ``df`` and return it unchanged.

    AQE coalesces small partitions but cannot split those of an aggregation or a sort, so the
    default 200 partitions would each grow with the input. A user-configured count is preserved.
    """
    file_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    _increase_shuffle_partitions(
        df.sparkSession, math.ceil(file_bytes / partition_bytes)
    )
    return df


def tune_for_narrow_rows(*tables: DataFrame) -> None:
    """Limit task sizes for aggregations or joins on ``tables`` with only a few numeric columns.

    Scan partitions, coalesced partitions and skew splits get a fixed size, so a larger input
    produces more tasks rather than larger ones. User-configured settings are preserved.
    """
    for table in tables:
        apply_defaults(table.sparkSession, NARROW_ROW_SETTINGS)
        leaves = table._jdf.queryExecution().analyzed().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if (size := int(str(leaf.stats().sizeInBytes()))) < UNKNOWN_SIZE:
                _increase_shuffle_partitions(
                    table.sparkSession, math.ceil(size / NARROW_BYTES_PER_PARTITION)
                )


def estimate_partitions(
    spark: SparkSession, row_count: int, rows_per_partition: int
) -> int:
    """Estimate the partition count for ``row_count`` rows, with at least one per core."""
    num_partitions = min(math.ceil(row_count / rows_per_partition), MAX_PARTITIONS)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all jobs before returning or raising, so no write continues after a failed run.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module by value so its functions are serialized with the tasks that call them.

    Executors then do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _increase_shuffle_partitions(spark: SparkSession, num_partitions: int) -> None:
    conf = spark.conf
    num_partitions = min(num_partitions, MAX_PARTITIONS)
    with _partitions_lock:
        can_auto_tune = conf.get(SHUFFLE_PARTITIONS_KEY, None) in (
            None,
            conf.get(AUTO_PARTITIONS_KEY, None),
        )
        if can_auto_tune and num_partitions > int(conf.get(SHUFFLE_PARTITIONS_KEY)):
            for key in (AUTO_PARTITIONS_KEY, SHUFFLE_PARTITIONS_KEY):
                conf.set(key, str(num_partitions))
