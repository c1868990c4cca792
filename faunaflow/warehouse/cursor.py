"""Track a consumer's offsets in the change feed."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.storage.folder import Folder


@dataclass(frozen=True)
class Cursor:
    """The last consumed change per staging table, stored as ``<resource>/<change_id>`` markers."""

    folder: Folder

    def position(self) -> dict[str, int]:
        markers = {name: (self.folder / name).names() for name in self.folder.names()}
        return {
            resource: max(map(int, names))
            for resource, names in markers.items()
            if names
        }

    def pending(self, changes: DataFrame) -> DataFrame:
        """Return the changes after the cursor. Predicate pushdown skips consumed files."""
        for resource, last_id in self.position().items():
            is_consumed = (F.col("resource") == resource) & (
                F.col("change_id") <= last_id
            )
            changes = changes.filter(~is_consumed)
        return changes

    def advance(self, last_ids: Mapping[str, int]) -> None:
        for resource, change_id in last_ids.items():
            (self.folder / resource / str(change_id)).create()
