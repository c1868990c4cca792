"""Folder operations for any Hadoop-compatible file system."""

import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Holds uncommitted output. Spark's readers skip names that start with an underscore.
DRAFTS_DIR = "_drafts"

# Parquet options for rows that each hold a whole file. Spark reads thousands of rows per batch,
# and only row group boundaries keep such a batch from growing to gigabytes.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class Folder:
    """A path wrapper exposing the Hadoop FileSystem operations needed to publish output."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, as reported by Spark's file readers."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._location)
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        statuses = self._files.globStatus(self.matching(pattern)._location) or ()
        split_paths = (
            statuses[index].getPath().toString().split("/")
            for index in range(len(statuses))
        )
        return sorted(
            "/".join(parts[-len(pattern.split("/")) :]) for parts in split_paths
        )

    def matching(self, pattern: str) -> "Folder":
        """Append a glob pattern to this path, escaping glob characters in the path itself."""
        return (
            Folder(self.spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)) / pattern
        )

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this folder."""
        stream = self._files.create((self / name)._location)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of children named ``<prefix><number>``."""
        suffixes = (
            name[len(prefix) :] for name in self.names() if name.startswith(prefix)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def new_draft(self) -> "ScratchFolder":
        """Return a unique temporary subfolder that is hidden from readers of this folder."""
        return ScratchFolder.inside(self / DRAFTS_DIR)

    def publish_as(self, target: "Folder") -> None:
        """Move this folder to ``target`` with a single rename. Fails if the target exists."""
        self._files.mkdirs(target._location.getParent())
        if target.exists():
            raise FileExistsError(f"{target.path} exists; is another writer running?")
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchFolder(Folder):
    """A uniquely named temporary folder. The library never deletes any other kind of folder."""

    @classmethod
    def inside(cls, parent: Folder) -> "ScratchFolder":
        return cls(parent.spark, (parent / f"faunaflow_{uuid.uuid4().hex}").path)

    def write_parquet(
        self, rows: DataFrame, *partition_by: str, **options: int
    ) -> None:
        """Write Parquet with no _SUCCESS marker, as nothing reads the folder until this returns."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.options(**options).partitionBy(*partition_by).parquet(self.path)

    def has_rows(self) -> bool:
        """Check if ``write_parquet`` wrote any rows. Empty input produces one zero-row file."""
        names = self.names()
        if len(names) != 1:
            return bool(names)
        reader_cls = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        reader = reader_cls.open(
            self.spark._jsc.hadoopConfiguration(), (self / names[0])._location
        )
        try:
            return reader.getRecordCount() > 0
        finally:
            reader.close()

    def remove(self) -> None:
        self._files.delete(self._location, True)
