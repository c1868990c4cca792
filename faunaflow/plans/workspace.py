"""Temporary output workspaces for jobs that run on a dataset folder."""

import atexit
from collections.abc import Iterable, Mapping
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from faunaflow.lake import Lake
from faunaflow.storage.folder import ScratchFolder
from faunaflow.storage.scratch import new_workspace
from faunaflow.warehouse.catalog import LAYERS


def create_lake(
    spark: SparkSession,
    landed: DataFrame | None = None,
    stored: Mapping[str, str] | None = None,
    staged: DataFrame | None = None,
) -> Lake:
    """Create a lake in a new workspace, with catalog names unique to this run.

    Any databases published under these names are dropped on process exit.
    """
    root = new_workspace(spark)
    atexit.register(_drop_databases, root)
    return Lake(root, root.name, landed, stored, staged)


def build_run_report(
    spark: SparkSession, rows: Iterable[Mapping[str, str | int]]
) -> DataFrame:
    """Build a small DataFrame from a job's summary counts."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def _drop_databases(root: ScratchFolder) -> None:
    """Drop the workspace's databases, ignoring errors, which occur only on a stopped session."""
    with suppress(Py4JError, PySparkException, ConnectionError):
        if (root / "catalog").exists():
            for layer in LAYERS:
                root.spark.sql(f"DROP DATABASE IF EXISTS {root.name}_{layer} CASCADE")
