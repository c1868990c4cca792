"""Materialize intermediate results in the shared checkpoint folder to survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import Context, ContextVar, copy_context
from functools import wraps

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from faunaflow.storage.folder import Folder, ScratchFolder

_scratch_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "written", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="faunaflow-")
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_workspace(spark: SparkSession) -> ScratchFolder:
    """Return a new scratch folder under the checkpoint folder."""
    return ScratchFolder.inside(get_checkpoint_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them as Parquet to the checkpoint folder and read them back.

    This truncates lineage like a checkpoint. It also enables column pruning on downstream reads
    and lets Spark choose join strategies from the actual size rather than an estimate. The files
    are deleted when the enclosing ``scratch_scope`` exits, or at process exit if there is none.
    """
    return _write_and_read(rows)[0]


def materialize_partitioned(
    rows: DataFrame, partition_column: str
) -> tuple[DataFrame, set[str]]:
    """Materialize ``rows`` by ``partition_column``; return the result and its partition values."""
    materialized_df, folder = _write_and_read(rows, partition_column)
    return materialized_df, {
        name.partition("=")[2] for name in folder.glob(f"{partition_column}=*")
    }


def materialize_unscoped(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` so that the result outlives the enclosing ``scratch_scope``."""
    return Context().run(materialize, rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files ``materialize`` wrote within the block or decorated function."""
    scoped_folders: list[ScratchFolder] = []
    token = _scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialized[**Arguments](
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialize its output and then delete its intermediate results."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, job(*args, **kwargs))

    return wrapper


def _write_and_read(rows: DataFrame, *partition_by: str) -> tuple[DataFrame, Folder]:
    folder = new_workspace(rows.sparkSession)
    if (scoped_folders := _scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    else:
        atexit.register(_remove_if_reachable, folder)
    folder.write_parquet(rows, *partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path), folder


def _remove_if_reachable(folder: ScratchFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()
