"""Staging layer: one table per resource, storing each file's raw content with audit columns."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.json import is_json
from faunaflow.operators.joins import key_range_filter, anti_join_table, union_all
from faunaflow.operators.keys import last_per_key
from faunaflow.schemas import CHANGE_SCHEMA, RESOURCES, STAGED_FILE_SCHEMA
from faunaflow.sources.landing import resource_from_path, route_files
from faunaflow.storage.files import list_files, read_files
from faunaflow.storage.folder import LARGE_ROW_OPTIONS, Folder
from faunaflow.storage.table import BATCH_COLUMN, Table

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"
RECORD_COUNT_SQL = "bigint(coalesce(json_array_length(json_data), 0))"


class StagingArea:
    """Three append-only staging tables and a quarantine table for files with invalid JSON.

    ``inherited`` holds changes previously staged in another store. They are read in place and
    precede all changes staged here.
    """

    def __init__(self, folder: Folder, inherited: DataFrame | None = None):
        self.folder = folder
        self.inherited = inherited
        self.tables = {
            name: Table(folder / name, STAGED_FILE_SCHEMA)
            for name in (*RESOURCES, QUARANTINE_TABLE)
        }

    def stage(self, files_df: DataFrame) -> None:
        """Stage new files (file_path, content) that belong to a known resource.

        Staging is idempotent by path, so reruns, replayed micro-batches and backfills that overlap
        the stream create no duplicates. For files that get rewritten, see ``stage_versions``.
        """
        self._append(self._with_new_paths(files_df))

    def stage_from(self, folder: Folder, listing_df: DataFrame) -> None:
        """Like ``stage``, for a folder listing of (file_path, location). Only new files are read."""
        self._append(read_files(self._with_new_paths(listing_df), folder))

    def stage_versions(self, folder: Folder) -> DataFrame:
        """Stage files in an external folder that are new or differ from their latest version.

        Changes are detected by content hash rather than timestamp or size, so every file is read
        but only changed files are processed. Previous hashes come from the staging tables, so an
        interrupted run is safe to retry. Returns the rows of ``versions`` added by this run.
        """
        listing_df = route_files(
            list_files(folder).withColumn("file_path", F.col("location"))
        )
        history_df = self._all_rows().selectExpr(
            "filename AS file_path", "version", "content_hash"
        )
        latest_df = last_per_key(history_df, ["file_path"], [F.col("version")])
        changed_df = read_files(
            listing_df.join(latest_df, "file_path", "left"), folder
        ).filter("NOT xxhash64(content) <=> content_hash")
        previous_batches = {
            name: table.last_batch() for name, table in self.tables.items()
        }
        self._append(
            changed_df.withColumn("version", F.expr("coalesce(version, 0) + 1"))
        )
        added_df = self.versions(after=previous_batches)
        if rewritten_count := added_df.filter("change_kind = 'rewritten'").count():
            log.warning("%d paths in %s were rewritten", rewritten_count, folder.path)
        return added_df

    def versions(self, after: dict[str, int] | None = None) -> DataFrame:
        """Return each file version's outcome, optionally only ``after`` a given batch per table."""
        versions_df = union_all(
            table.read_numbered()
            .filter(F.col(BATCH_COLUMN) > (after or {}).get(name, 0))
            .withColumn(
                "outcome", F.lit("rejected" if name == QUARANTINE_TABLE else "staged")
            )
            for name, table in self.tables.items()
        )
        return versions_df.select(
            "filename",
            "version",
            resource_from_path("filename").alias("resource"),
            F.expr("if(version = 1, 'new', 'rewritten') AS change_kind"),
            "outcome",
            F.expr(f"if(outcome = 'staged', {RECORD_COUNT_SQL}, NULL) AS record_count"),
        )

    def report(self, files_df: DataFrame) -> DataFrame:
        """Report each file as ``staged`` (with its record count), ``rejected`` or ``ignored``."""
        outcomes_df = self.versions().selectExpr(
            "filename AS file_path", "outcome", "record_count"
        )
        return (
            files_df.select(
                "file_path", resource_from_path("file_path").alias("resource")
            )
            .join(outcomes_df, "file_path", "left")
            .fillna({"outcome": "ignored"})
        )

    def inventory(self) -> DataFrame:
        """Return each staged file's resource, record count and audit columns."""
        return self._by_resource(Table.read).selectExpr(
            "filename",
            "resource",
            f"{RECORD_COUNT_SQL} AS record_count",
            "amnd_user",
            "amnd_date",
        )

    def changes(self) -> DataFrame:
        """Return the staged rows as a change feed, with ``change_id`` based on the staging batch."""
        changes_df = self._as_changes(Table.read_numbered)
        return (
            changes_df
            if self.inherited is None
            else self.inherited.unionByName(changes_df)
        )

    def change_stream(self) -> DataFrame:
        """Stream the staged changes in bounded micro-batches, excluding inherited changes."""
        return self._as_changes(Table.read_stream)

    def _with_new_paths(self, files_df: DataFrame) -> DataFrame:
        first_version_columns = {"filename": F.col("file_path"), "version": F.lit(1)}
        routed_df = route_files(files_df).withColumns(first_version_columns)
        if not any(table.batches() for table in self.tables.values()):
            return routed_df
        existing_in_range_df = self._all_rows().filter(
            key_range_filter(routed_df, "filename")
        )
        return anti_join_table(routed_df, existing_in_range_df, ["filename"])

    def _append(self, files_df: DataFrame) -> None:
        """Validate rows of (file_path, resource, version, content) and append each to its table."""
        staging_df = files_df.select(
            F.col("content").alias("json_data"),
            F.col("file_path").alias("filename"),
            F.current_user().alias("amnd_user"),
            F.current_timestamp().alias("amnd_date"),
            F.col("version").cast("long"),
            F.xxhash64(F.coalesce("content", F.lit(""))).alias("content_hash"),
            F.when(is_json("content"), F.col("resource"))
            .otherwise(QUARANTINE_TABLE)
            .alias("table"),
        )
        temp_folder = self.folder.new_draft()
        temp_folder.write_parquet(staging_df, "table", **LARGE_ROW_OPTIONS)
        for name, table in self.tables.items():
            if (partition_folder := temp_folder / f"table={name}").exists():
                table.commit_append(partition_folder)
        temp_folder.remove()

    def _all_rows(self) -> DataFrame:
        return union_all(table.read() for table in self.tables.values())

    def _by_resource(self, read_table: Callable[[Table], DataFrame]) -> DataFrame:
        return union_all(
            read_table(self.tables[name]).withColumn("resource", F.lit(name))
            for name in RESOURCES
        )

    def _as_changes(self, read_table: Callable[[Table], DataFrame]) -> DataFrame:
        max_inherited_id = 0
        if self.inherited is not None:
            max_inherited_id = self.inherited.agg(F.max("change_id")).first()[0] or 0
        feed_columns = {
            "change_id": (
                F.col(BATCH_COLUMN) + max_inherited_id
                if max_inherited_id
                else F.col(BATCH_COLUMN)
            ),
            "change_action": F.lit("INSERT"),
            "amnd_date": F.convert_timezone(None, F.lit("UTC"), "amnd_date"),
        }
        return (
            self._by_resource(read_table)
            .withColumns(feed_columns)
            .select(*CHANGE_SCHEMA.names)
        )
