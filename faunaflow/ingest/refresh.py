"""Full and incremental refreshes of landed snapshots from the source."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.text import id_from_url
from faunaflow.ingest.drift import CURRENT, drift_status
from faunaflow.ingest.entries import inspect_entries
from faunaflow.ingest.quarantine import EntryQuarantine, RejectedEntriesError
from faunaflow.ingest.snapshots import Snapshots
from faunaflow.operators.joins import anti_join_existing
from faunaflow.operators.keys import first_per_key
from faunaflow.schemas import RESOURCES, validate_resources
from faunaflow.session import run_concurrently
from faunaflow.sources.catalogue import UNAVAILABLE, Source, SourceUnavailableError
from faunaflow.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def is_full_copy_requested(settings: Mapping[str, object] | None) -> bool:
    """Check whether ``copy`` is the string ``True``. Matching is exact as full loads are costly."""
    return (settings or {}).get("copy") == "True"


@dataclass(frozen=True)
class DailyCheckResult:
    """The generation snapshot's drift status and the number of records appended per resource."""

    status: str
    added: dict[str, int]


@dataclass(frozen=True)
class _FetchResult:
    """Accepted entries with their records as ``json``, plus counts and failures per resource."""

    records: DataFrame
    accepted: dict[str, int]
    unavailable: set[str]
    refused: dict[str, int]

    def raise_failures(self, unlisted: Iterable[str] = ()) -> None:
        rejection_error = RejectedEntriesError(self.refused) if self.refused else None
        if unavailable := self.unavailable.union(unlisted):
            raise SourceUnavailableError(unavailable) from rejection_error
        if rejection_error:
            raise rejection_error


@dataclass
class Refresher:
    """Lists, fetches, normalizes and lands the resources of one source.

    Each run lands all its resources in one atomic delivery, so an interrupted run leaves the
    snapshots unchanged and is safe to retry. Rejected entries are quarantined. A resource fails if
    its listing or any document is unavailable or, in ``strict`` mode, if an entry is rejected.
    Failed resources keep their snapshots, and the run raises after landing the other resources.
    """

    source: Source
    snapshots: Snapshots
    quarantine: EntryQuarantine
    strict: bool = False

    @scratch_scope()
    def refresh(
        self,
        settings: Mapping[str, object] | None = None,
        resources: Iterable[str] = RESOURCES,
    ) -> dict[str, int]:
        """Run a full load or, by default, an incremental load using stored counts as offsets.

        Resuming by count assumes the listing is append-only; ``refresh_by_key`` does not.
        Returns the number of records landed per resource.
        """
        resources = validate_resources(resources)
        is_full_load = is_full_copy_requested(settings)
        stored_counts = {} if is_full_load else self.snapshots.counts(resources)
        entries_df, listed_resources = self._list(
            {name: stored_counts.get(name, 0) for name in resources}
        )
        result = self._normalize(entries_df, listed_resources)
        if to_land := [
            name
            for name, count in result.accepted.items()
            if count or name not in stored_counts
        ]:
            self.snapshots.deliver(result.records, to_land, is_full_load)
        log.info(
            "%s refresh landed %s",
            "full" if is_full_load else "incremental",
            result.accepted,
        )
        result.raise_failures(unlisted=set(resources) - set(listed_resources))
        return result.accepted

    def refresh_by_key(self) -> DataFrame:
        """Append listed creatures whose IDs are not yet stored, and return their (id, entry_no).

        URLs containing a stored ID are not fetched. Entries are deduplicated by ID, keeping the first.
        """
        stored_df = self.snapshots.records(["id"], ["creature"]).select("id")
        stored_ids_df = materialize(stored_df.distinct())
        entries_df = self.source.entries({"creature": 0})
        listed_df = entries_df.withColumn("id", id_from_url("url", "creature"))
        candidates_df = anti_join_existing(listed_df, stored_ids_df, ["id"]).drop("id")
        result = self._normalize(candidates_df, ["creature"])
        result.raise_failures()
        record_id = F.get_json_object("json", "$.id").cast("long")
        unmatched_df = anti_join_existing(
            result.records.withColumn("id", record_id), stored_ids_df, ["id"]
        )
        new_df = materialize(first_per_key(unmatched_df, ["id"], [F.col("pos")]))
        if not new_df.isEmpty():
            self.snapshots.deliver(new_df, ["creature"], full=False)
        return new_df.select("id", "entry_no")

    def daily_check(self) -> DailyCheckResult:
        """Refresh all resources incrementally if the number of generations has drifted."""
        stored_count = self.snapshots.counts(["generation"]).get("generation")
        source_count = self.source.counts(["generation"])["generation"]
        status_expr = drift_status(F.lit(stored_count), F.lit(source_count))
        status = (
            self.source.spark.range(1, numPartitions=1).select(status_expr).first()[0]
        )
        log.info(
            "the generation snapshot is %s: %s saved, %s listed",
            status,
            stored_count,
            source_count,
        )
        added_counts = (
            dict.fromkeys(RESOURCES, 0) if status == CURRENT else self.refresh()
        )
        return DailyCheckResult(status, added_counts)

    def _list(self, offsets: Mapping[str, int]) -> tuple[DataFrame, list[str]]:
        """Return the entries and names of the resources whose listing is available."""
        available_offsets = dict(offsets)
        while available_offsets:
            try:
                return self.source.entries(available_offsets), list(available_offsets)
            except SourceUnavailableError as error:
                for resource in error.resources:
                    del available_offsets[resource]
        raise SourceUnavailableError(offsets)

    def _normalize(
        self, entries_df: DataFrame, resources: Sequence[str]
    ) -> _FetchResult:
        """Fetch and inspect entries once, and quarantine the rejected ones."""
        inspected_df = inspect_entries(entries_df, self.source)
        is_rejected = F.col("reason") != UNAVAILABLE
        counts_df = inspected_df.groupBy("resource").agg(
            F.count_if(F.isnull("reason")).alias("accepted"),
            F.count_if(is_rejected).alias("rejected"),
            F.count_if(~is_rejected).alias("unavailable"),
        )
        count_rows, _ = run_concurrently(
            self.source.spark,
            [
                counts_df.collect,
                lambda: self.quarantine.admit(inspected_df.filter(is_rejected)),
            ],
        )
        unavailable = {row.resource for row in count_rows if row.unavailable}
        strict_failures = {
            row.resource: row.rejected
            for row in count_rows
            if row.rejected and self.strict
        }
        accepted = {row.resource: row.accepted for row in count_rows}
        failed = {*unavailable, *strict_failures}
        return _FetchResult(
            inspected_df.filter("reason IS NULL").select(
                "resource", "pos", "entry_no", "json"
            ),
            {name: accepted.get(name, 0) for name in resources if name not in failed},
            unavailable,
            strict_failures,
        )
