"""Quarantine table for rejected listing entries."""

from pyspark.sql import DataFrame

from faunaflow.operators.joins import anti_join_existing
from faunaflow.schemas import LONG, STRING, struct_of
from faunaflow.storage.folder import Folder
from faunaflow.storage.table import Table

REJECTED_ENTRY_SCHEMA = struct_of(
    entry_no=LONG, resource=STRING, url=STRING, reason=STRING, field=STRING, body=STRING
)
DEDUP_KEYS = ("entry_no", "resource", "url", "reason", "field")


class RejectedEntriesError(RuntimeError):
    """Raised in strict mode, with the number of rejected entries per resource."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(f"entries were rejected, see the quarantine: {counts}")
        self.counts = counts


class EntryQuarantine(Table):
    """Stores rejected entries and their bodies, skipping rejections that are already recorded."""

    def __init__(self, folder: Folder):
        super().__init__(folder, REJECTED_ENTRY_SCHEMA)

    def admit(self, inspected_df: DataFrame) -> None:
        """Append new rows that have a rejection ``reason``. Missing columns are stored as null."""
        rejected_df = inspected_df.filter("reason IS NOT NULL").to(self.schema)
        self.append(
            anti_join_existing(
                rejected_df, self.read(), DEDUP_KEYS, nullable=DEDUP_KEYS
            )
        )
