"""Snapshot storage: each resource's records as JSON array files in a landing folder.

Files are immutable. Each run atomically commits one delivery:

    delivery-<number>.<attempt>/<resource>-<kind>/<chunk>-<records>/<resource>.json

A resource's snapshot is its latest ``full`` delivery plus any later incremental (``tail``) ones.
Each path includes the file's record count, so a snapshot can be counted without reading its files.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.json import (
    array_length,
    raw_array_elements,
    parse_array,
    cast_variant,
    check_record_size,
)
from faunaflow.operators.flatten import compute_once
from faunaflow.operators.positions import with_cumulative_offset
from faunaflow.schemas import LONG, RESOURCES, validate_resources
from faunaflow.sources.landing import route_files, scan_folder
from faunaflow.sources.records import explode_json_records
from faunaflow.storage.deliveries import Deliveries
from faunaflow.storage.folder import Folder
from faunaflow.storage.scratch import materialize, materialize_unscoped, scratch_scope

DELIVERY_PREFIX = "delivery-"
PATH_PATTERN = f"^{DELIVERY_PREFIX}([0-9]+)[^/]*/[^/]+/([0-9]+)-([0-9]+)/"
PATH_FIELDS = ("delivery", "chunk_no", "record_count")
FILE_KEYS = ["resource", "delivery", "file_path"]
INHERITED_DELIVERY = 0
RECORDS_PER_FILE = 2000


@dataclass
class Snapshots:
    """Reads and writes the snapshots in ``folder``.

    ``inherited`` holds files (file_path, content) previously landed in another store. They are
    read in place, as delivery 0, until a full delivery supersedes them.
    """

    folder: Folder
    inherited: DataFrame | None = None

    @property
    def deliveries(self) -> Deliveries:
        return Deliveries(self.folder)

    def files(self, resources: Iterable[str] = RESOURCES) -> DataFrame:
        """Return the current files as (resource, delivery, file_path, content)."""
        return self._current(resources, self.inherited, "content")

    def counts(self, resources: Iterable[str] = RESOURCES) -> dict[str, int]:
        """Return the record count per resource, omitting resources with no files."""
        return dict(
            self._sizes(resources).groupBy("resource").sum("record_count").collect()
        )

    def records(
        self, fields: Sequence[str], resources: Iterable[str] = RESOURCES
    ) -> DataFrame:
        """Return the current records with file metadata, ``pos`` within the file and ``fields``."""
        content = check_record_size("content", "file_path")
        files_df = self.files(resources).withColumn("content", content)
        return explode_json_records(files_df, "content", fields)

    def numbered(
        self, fields: Sequence[str], resources: Iterable[str] = RESOURCES
    ) -> DataFrame:
        """Return ``records`` with ``pos`` as the position within the resource's entire snapshot."""
        records_df = explode_json_records(
            self._with_starts(resources), "content", fields
        )
        return records_df.withColumn("pos", F.expr("start + pos")).drop(
            "start", "file_path"
        )

    def deliver(
        self,
        records_df: DataFrame,
        resources: Sequence[str],
        full: bool,
        chunk_size: int = RECORDS_PER_FILE,
    ) -> None:
        """Land rows of (resource, pos, json), replacing the snapshots if ``full``, else appending.

        Each file holds the records of one range of ``chunk_size`` positions, in order. An empty
        array is written for a resource with no records, so it is no longer reported as missing.
        """
        if chunk_size < 1:
            raise ValueError("a file must hold at least one record")
        placeholders_df = self.folder.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(resources))).alias("resource"), F.lit(0).alias("pos")
        )
        sorted_json = F.sort_array(F.collect_list(F.struct("pos", "json")))["json"]
        path_template = f"%1$s-{'full' if full else 'tail'}/%2$015d-%3$d/%1$s.json"
        files_df = (
            records_df.filter(F.col("resource").isin(*resources))
            .unionByName(placeholders_df, allowMissingColumns=True)
            .groupBy("resource", F.expr(f"pos DIV {chunk_size}").alias("chunk"))
            .agg(
                F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias(
                    "content"
                ),
                F.count("json").alias("records"),
            )
            .withColumn(
                "file_path",
                F.format_string(path_template, "resource", "chunk", "records"),
            )
        )
        delivery_numbers = [
            int(name.removeprefix(DELIVERY_PREFIX)) for name in self._complete()
        ]
        name = f"{DELIVERY_PREFIX}{max(delivery_numbers, default=INHERITED_DELIVERY) + 1:08d}"
        self.deliveries.land(files_df.withColumn("delivery", F.lit(name)))

    @scratch_scope()
    def compact(self, chunk_size: int, resources: Iterable[str] = RESOURCES) -> None:
        """Compact each snapshot into files of ``chunk_size`` records; the last may have fewer.

        Each record's JSON is copied verbatim, so numbers are never rounded or reformatted.
        """
        resources = validate_resources(resources)
        if existing_resources := list(self.counts(resources)):
            elements = F.posexplode(raw_array_elements("content")).alias("pos", "json")
            records_df = self._with_starts(resources).select(
                "resource", "start", elements
            )
            numbered_df = records_df.withColumn("pos", F.expr("start + pos"))
            self.deliver(
                numbered_df, existing_resources, full=True, chunk_size=chunk_size
            )

    def chunks(self) -> DataFrame:
        """Return the record count, first and last ID, and JSON of each non-empty delivered file."""
        delivered_df = self.files().filter(F.col("delivery") != INHERITED_DELIVERY)
        parsed_df = compute_once(delivered_df, records=parse_array("content"))
        return parsed_df.filter("array_size(records) > 0").select(
            "resource",
            _extract_path_field("chunk_no"),
            F.array_size("records").cast("long").alias("record_count"),
            cast_variant(F.element_at("records", 1), LONG, "$.id").alias("first_id"),
            cast_variant(F.element_at("records", -1), LONG, "$.id").alias("last_id"),
            F.col("content").alias("json_text"),
        )

    def _with_starts(self, resources: Iterable[str]) -> DataFrame:
        """Return the non-empty files, each with its record offset in the snapshot as ``start``."""
        non_empty_df = self._sizes(resources).filter("record_count > 0")
        offsets_df = with_cumulative_offset(
            non_empty_df, FILE_KEYS[1:], "record_count", by=["resource"]
        )
        return self.files(resources).join(
            materialize(offsets_df.drop("record_count")), FILE_KEYS
        )

    def _sizes(self, resources: Iterable[str]) -> DataFrame:
        return self._current(resources, self._inherited_sizes, "record_count")

    @cached_property
    def _inherited_sizes(self) -> DataFrame | None:
        """Record counts of inherited files, parsed once because their paths do not include them."""
        if self.inherited is None:
            return None
        count = F.coalesce(
            array_length(check_record_size("content", "file_path")), F.lit(0)
        )
        counts_df = route_files(self.inherited).select(
            "file_path", count.alias("record_count")
        )
        return materialize_unscoped(counts_df)

    def _current(
        self, resources: Iterable[str], inherited_df: DataFrame | None, column: str
    ) -> DataFrame:
        """Return the ``FILE_KEYS`` columns and ``column`` for the current files."""
        resources = validate_resources(resources)
        subfolders = self._current_parts(resources)
        delivered_df = scan_folder(self.folder, within=sum(subfolders.values(), []))
        path_columns = {
            name: _extract_path_field(name) for name in ("delivery", "record_count")
        }
        files_df = (
            route_files(delivered_df, resources)
            .withColumns(path_columns)
            .select(*FILE_KEYS, column)
        )
        incremental_only = [
            name for name in resources if not _starts_with_full_copy(subfolders[name])
        ]
        if inherited_df is None or not incremental_only:
            return files_df
        base_df = route_files(inherited_df, incremental_only).withColumn(
            "delivery", F.lit(INHERITED_DELIVERY)
        )
        return files_df.unionByName(base_df.select(*FILE_KEYS, column))

    def _complete(self) -> dict[str, str]:
        completed = self.deliveries.complete()
        return {
            name: attempt
            for name, attempt in completed.items()
            if name.startswith(DELIVERY_PREFIX)
        }

    def _current_parts(self, resources: Sequence[str]) -> dict[str, list[str]]:
        """Return the subfolders that make up each resource's snapshot, oldest first."""
        subfolders: dict[str, list[str]] = {resource: [] for resource in resources}
        for delivery in self._complete().values():
            for subfolder in (self.folder / delivery).names():
                resource, _, kind = subfolder.rpartition("-")
                if resource in subfolders:
                    retained_subfolders = [] if kind == "full" else subfolders[resource]
                    subfolders[resource] = [
                        *retained_subfolders,
                        f"{delivery}/{subfolder}",
                    ]
        return subfolders


def _extract_path_field(field: str) -> Column:
    group = PATH_FIELDS.index(field) + 1
    return (
        F.regexp_extract("file_path", PATH_PATTERN, group).try_cast("long").alias(field)
    )


def _starts_with_full_copy(subfolders: list[str]) -> bool:
    return bool(subfolders) and subfolders[0].endswith("-full")
