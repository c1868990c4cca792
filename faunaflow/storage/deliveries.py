"""Atomic multi-file deliveries on any storage backend.

Folders are never renamed, because object stores cannot do so atomically. Each attempt writes to a
new ``<delivery>.<attempt>/`` folder and adds a commit marker after its last file. Readers ignore
folders without a marker, so interrupted attempts are never visible. Assumes one writer at a time.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.storage.files import list_files, read_files, write_files
from faunaflow.storage.folder import Folder

MARKER = "delivery.complete"
NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_-]*\z"


@dataclass(frozen=True)
class Deliveries:
    """Manages deliveries in ``folder``. Names allow letters, digits, hyphens and underscores."""

    folder: Folder

    def complete(self) -> dict[str, str]:
        """Map each committed delivery to its subfolder, ordered by name."""
        subfolders = (
            marker.partition("/")[0] for marker in self.folder.glob(f"*/{MARKER}")
        )
        return {subfolder.partition(".")[0]: subfolder for subfolder in subfolders}

    def land(self, files: DataFrame) -> list[str]:
        """Write and commit (delivery, file_path, content) rows; return the new delivery names."""
        attempt_id, deliveries = self.write(files)
        self.mark(attempt_id, deliveries)
        return deliveries

    def write(self, files: DataFrame) -> tuple[str, list[str]]:
        """Write the files of uncommitted deliveries; return the attempt ID and delivery names."""
        attempt_id = uuid.uuid4().hex[:12]
        is_valid = F.col("delivery").rlike(NAME_PATTERN) & (
            F.col("file_path") != MARKER
        )
        error = F.raise_error(
            F.format_string("cannot land %s in %s", "file_path", "delivery")
        )
        path = F.format_string(f"%s.{attempt_id}/%s", "delivery", "file_path")
        pending = files.filter(~F.col("delivery").isin(list(self.complete())))
        output_files = pending.withColumn(
            "file_path", F.when(is_valid, path).otherwise(error)
        )
        return attempt_id, sorted(
            write_files(output_files, self.folder, counted_by="delivery")
        )

    def mark(self, attempt_id: str, deliveries: Iterable[str]) -> None:
        """Write commit markers for the deliveries that an attempt has fully written."""
        for delivery in deliveries:
            (self.folder / f"{delivery}.{attempt_id}").write_text(
                MARKER, f"{delivery}\n"
            )

    def read(self) -> DataFrame:
        """Read committed deliveries as (delivery, file_path, content), including empty files."""
        file_listing = list_files(self.folder, within=self.complete().values())
        return (
            read_files(file_listing, self.folder)
            .selectExpr(
                "substring_index(location, '.', 1) AS delivery",
                "substr(location, instr(location, '/') + 1) AS file_path",
                "content",
            )
            .filter(F.col("file_path") != MARKER)
        )
