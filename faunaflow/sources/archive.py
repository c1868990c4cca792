"""Unpack an archive table of landed files into a folder for re-ingestion.

Archived paths are arbitrary input: they may be absolute, hidden, very long or contain ``..``.
Each file is therefore stored under an escaped form of its full path, which is unescaped on read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.sources.landing import scan_folder
from faunaflow.storage.files import write_files
from faunaflow.storage.folder import Folder

# Prefixes every segment of an escaped path and never appears inside a segment.
ESCAPE_MARKER = "~"
# File systems limit names to 255 bytes, so longer paths are split across subfolders.
MAX_SEGMENT_LENGTH = 200


def escape_path(path: Column | str) -> Column:
    """Encode ``path`` as a collision-free relative path that is safe on any file system."""
    escaped = F.replace(F.url_encode(path), F.lit("*"), F.lit("%2A"))
    return F.concat(
        F.lit(ESCAPE_MARKER),
        F.regexp_replace(
            escaped, f"(.{{{MAX_SEGMENT_LENGTH}}})", f"$1/{ESCAPE_MARKER}"
        ),
    )


def unescape_path(location: Column) -> Column:
    """Decode the original archived path from an unpacked file's ``location``."""
    return F.url_decode(
        F.regexp_replace(
            location, f"^[^{ESCAPE_MARKER}]*{ESCAPE_MARKER}|/{ESCAPE_MARKER}", ""
        )
    )


def unpack_archive(archive_df: DataFrame, folder: Folder) -> DataFrame:
    """Write the archived files to ``folder`` and read them back with their original paths."""
    write_files(archive_df.withColumn("file_path", escape_path("file_path")), folder)
    return scan_folder(folder).withColumn(
        "file_path", unescape_path(F.col("file_path"))
    )
