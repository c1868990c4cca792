"""Replay archived rows into a watched folder to backfill a new stream.

Rows are delivered in chunks of up to roughly ``max_bytes``; even small inputs are split. The job
processes each chunk and then stops, which limits the work lost on failure.
"""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.sources.archive import escape_path
from faunaflow.sources.landing import watch_folder
from faunaflow.storage.files import write_files
from faunaflow.storage.folder import LARGE_ROW_OPTIONS, Folder
from faunaflow.storage.table import MICRO_BATCH_BYTES

MIN_CHUNKS = 3
CHUNK_COLUMN = "instalment"

StreamConsumer = Callable[[DataFrame], None]


def replay_changes(
    changes: DataFrame,
    folder: Folder,
    consumer: StreamConsumer,
    max_bytes: int = MICRO_BATCH_BYTES,
) -> None:
    """Stream a table of changes to ``consumer`` in ``change_id`` order."""
    draft = folder.new_draft()
    chunk_number = _chunk_number(changes, F.col("change_id"), "json_data", max_bytes)
    draft.write_parquet(
        changes.withColumn(CHUNK_COLUMN, chunk_number),
        CHUNK_COLUMN,
        **LARGE_ROW_OPTIONS,
    )
    reader = folder.spark.readStream.schema(changes.schema)
    stream = reader.option("recursiveFileLookup", True).parquet(folder.path)
    for _ in _publish_chunks(draft, folder):
        consumer(stream)


def replay_files(
    archive: DataFrame,
    folder: Folder,
    consumer: StreamConsumer,
    max_bytes: int = MICRO_BATCH_BYTES,
) -> None:
    """Restore archived files to ``folder`` in arrival order and stream them to ``consumer``.

    Files are written under their escaped paths.
    """
    draft = folder.new_draft()
    landed_at = F.unix_micros(F.col("landed_at").cast("timestamp"))
    chunk_number = _chunk_number(archive, landed_at, "content", max_bytes)
    path = F.format_string(
        f"{CHUNK_COLUMN}=%d/%s", chunk_number, escape_path("file_path")
    )
    write_files(archive.withColumn("file_path", path), draft)
    stream = watch_folder(folder, max_bytes)
    for _ in _publish_chunks(draft, folder):
        consumer(stream)


def _chunk_number(
    df: DataFrame, order_by: Column, payload_col: str, max_bytes: int
) -> Column:
    """Return a column that buckets rows into chunks by approximate quantiles of ``order_by``."""
    total_bytes = df.agg(F.sum(F.octet_length(payload_col))).first()[0] or 0
    num_chunks = max(MIN_CHUNKS, math.ceil(total_bytes / max_bytes))
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    bounds = (
        df.agg(F.percentile_approx(order_by, quantiles, 300 * num_chunks)).first()[0]
        or []
    )
    return F.size(
        F.filter(F.lit(bounds).cast("array<long>"), lambda bound: order_by > bound)
    )


def _publish_chunks(draft: Folder, folder: Folder) -> Iterator[None]:
    for number in draft.numbers(f"{CHUNK_COLUMN}="):
        (draft / f"{CHUNK_COLUMN}={number}").publish_as(
            folder / f"{CHUNK_COLUMN}-{number}"
        )
        yield
