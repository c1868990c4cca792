"""Write, list and read files by exact path, which Spark's built-in data sources do not support."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from faunaflow.schemas import struct_of
from faunaflow.session import register_module_by_value
from faunaflow.storage.folder import Folder

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 16 * 2**20


def to_arrow_uri(folder: Folder) -> str:
    """Return the folder's path as a PyArrow file system URI, for use on executors."""
    return quote(re.sub(r"^s3[an]:", "s3:", folder.qualified), safe="/:@")


def write_files(
    files_df: DataFrame, folder: Folder, counted_by: str | None = None
) -> dict[str, int]:
    """Write each row's ``content`` to its ``file_path`` under ``folder``.

    Returns file counts grouped by the ``counted_by`` column, or the total under "files" if unset.
    Files are written in parallel to hidden temporary paths and renamed once complete, so a failed
    or retried task never exposes a partial file.
    """
    uri = to_arrow_uri(folder.create())

    def write_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                if ".." in path.split("/"):
                    raise ValueError(f"{path!r} leads out of the target folder")
                target_path = f"{root}/{path}"
                parent_dir = posixpath.dirname(target_path)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer() or b"")
                fs.move(temp_path, target_path)
            yield batch.select(["kind"])

    group_col = F.col(counted_by) if counted_by else F.lit("files")
    pending_df = files_df.select("file_path", "content", group_col.alias("kind"))
    return dict(
        pending_df.mapInArrow(write_partition, "kind string")
        .groupBy("kind")
        .count()
        .collect()
    )


def list_files(folder: Folder, within: Iterable[str] | None = None) -> DataFrame:
    """Recursively list files as (location, size), optionally only ``within`` the given subfolders.

    Subfolders are listed on the executors. Unlike Spark's readers, this includes empty files; like
    them, it skips names starting with a dot or an underscore. A missing folder yields no rows.
    """
    uri = to_arrow_uri(folder)
    if within is None:
        children = _open_filesystem(uri).get_file_info(
            FileSelector("", allow_not_found=True)
        )
        within = (child.path for child in children)

    def list_partition(batches: Batches) -> Batches:
        fs = _open_filesystem(uri)
        for batch in batches:
            for root in fs.get_file_info(batch["location"].to_pylist()):
                selector = FileSelector(root.path, allow_not_found=True, recursive=True)
                file_infos = [root] if root.is_file else fs.get_file_info(selector)
                if rows := [
                    {"location": f.path, "size": f.size}
                    for f in file_infos
                    if f.is_file
                ]:
                    yield pa.RecordBatch.from_pylist(rows)

    is_visible = ~F.col("location").rlike("(^|/)[._]")
    roots_df = folder.spark.createDataFrame(
        pa.table({"location": pa.array(within, pa.string())})
    )
    files_df = roots_df.filter(is_visible).mapInArrow(
        list_partition, "location string, size long"
    )
    return files_df.filter(is_visible)


def read_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Read the file at each row's ``location`` under ``folder`` into a string ``content`` column."""
    uri = to_arrow_uri(folder)

    def read_partition(batches: Batches) -> Batches:
        fs = _open_filesystem(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, location in enumerate(batch["location"].to_pylist(), start=1):
                with fs.open_input_stream(location, compression=None) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    chunk = batch[end - len(contents) : end]
                    yield chunk.append_column("content", pa.array(contents))
                    contents, buffered_bytes = [], 0

    # Paths are tiny compared to their files, so partition by a fixed count rather than by size.
    repartitioned_df = files_df.repartition(
        folder.spark.sparkContext.defaultParallelism, "location"
    )
    binary_df = repartitioned_df.mapInArrow(
        read_partition, struct_of(files_df.schema, content=BinaryType())
    )
    return binary_df.withColumn("content", F.col("content").cast("string"))


def _open_filesystem(uri: str) -> FileSystem:
    fs, root = FileSystem.from_uri(uri)
    return SubTreeFileSystem(root, fs)
