"""A lakehouse deployment: all layers under one root folder, plus the jobs that orchestrate them."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.ingest.drift import CURRENT
from faunaflow.ingest.quarantine import EntryQuarantine
from faunaflow.ingest.refresh import Refresher
from faunaflow.ingest.snapshots import INHERITED_DELIVERY, Snapshots
from faunaflow.ingest.staging import StagingArea
from faunaflow.schemas import LONG, STRING, struct_of
from faunaflow.sources.catalogue import Source
from faunaflow.sources.landing import watch_deliveries, watch_folder
from faunaflow.storage.folder import Folder
from faunaflow.storage.table import Table
from faunaflow.streaming.loading import AutoIngest, DeliveryIngest
from faunaflow.warehouse.catalog import Catalog
from faunaflow.warehouse.loader import LOAD_SPECS, Loader
from faunaflow.warehouse.tables import Warehouse

ITEM_TOTALS_SCHEMA = struct_of(
    view_name=STRING, item_name=STRING, rows=LONG, measure=LONG
)


class Lake:
    """The landing folder, staging tables, warehouse and catalog entries under ``root``.

    ``landed``, ``staged`` and ``stored`` attach existing external files, change records and
    warehouse tables, respectively. They are read in place and never modified.
    """

    def __init__(
        self,
        root: Folder,
        namespace: str = "faunaflow",
        landed: DataFrame | None = None,
        stored: Mapping[str, str] | None = None,
        staged: DataFrame | None = None,
    ):
        self.root = root
        self.snapshots = Snapshots(root / "landing", landed)
        self.quarantine = EntryQuarantine(root / "rejected_entries")
        self.staging = StagingArea(root / "staging", staged)
        self.warehouse = Warehouse(root / "warehouse", stored)
        self.catalog = Catalog(root / "catalog", namespace)

    def refresher(self, source: Source, strict: bool = False) -> Refresher:
        return Refresher(source, self.snapshots, self.quarantine, strict)

    def ingest(
        self, trigger_interval: str | None = None, inbox: Folder | None = None
    ) -> None:
        """Stage new deliveries, or new files in ``inbox`` if given.

        Runs continuously if ``trigger_interval`` is set. Each inbox file is ingested only once, so
        use ``StagingArea.stage_versions`` for files that get overwritten.
        """
        if inbox is None:
            job = DeliveryIngest(
                self.root / "delivery_ingest", self.staging, self.snapshots.folder
            )
            stream_df = watch_deliveries(self.snapshots.folder)
        else:
            state_dir = (
                self.root
                / "inboxes"
                / uuid.uuid5(uuid.NAMESPACE_URL, inbox.qualified).hex
            )
            job = AutoIngest(state_dir, self.staging, inbox)
            stream_df = watch_folder(inbox)
        if trigger_interval:
            job.start(stream_df, trigger_interval).awaitTermination()
        else:
            job.catch_up(stream_df)

    def nightly_load(self, tables: Iterable[str] = tuple(LOAD_SPECS)) -> bool:
        """Apply the changes staged since the last load. Return False if there were none."""
        return Loader(self.warehouse, tables).run(self.staging.changes())

    def load_files(
        self, files_df: DataFrame, tables: Iterable[str] = tuple(LOAD_SPECS)
    ) -> None:
        """Stage landed files and load them. Under a new root this rebuilds the warehouse."""
        self.staging.stage(files_df)
        self.nightly_load(tables)

    def publish(self) -> None:
        """Set up the three catalog layers with all their tables and views."""
        self.catalog.publish(self.warehouse)
        self.catalog.register("staging", self.staging.tables)

    def run_all(
        self,
        source: Source,
        settings: Mapping[str, object] | None = None,
        strict: bool = False,
    ) -> None:
        """Run the pipeline from source to published marts. Safe to rerun if any layer fails."""
        self.refresher(source, strict).refresh(settings)
        self.ingest()
        self.nightly_load()
        self.publish()

    def daily_cycle(
        self, source: Source, run_date: date | None = None, strict: bool = False
    ) -> DataFrame:
        """Check the source, refresh, stage and load, then return the mart items that changed.

        A baseline of the mart totals is saved on the first run for ``run_date`` (default: today in
        UTC). If any layer fails, rerun with the same date to get the same report.
        """
        self.publish()
        baseline = Table(self.root / "marts_at_start_of_day", ITEM_TOTALS_SCHEMA)
        batch_id = (run_date or datetime.now(UTC).date()).toordinal()
        if batch_id > baseline.last_batch():
            baseline.replace(self.catalog.item_totals(), batch_id)

        check = self.refresher(source, strict).daily_check()
        # A delivery landed by an interrupted run makes the check pass but may not be staged yet.
        if check.status != CURRENT or self.snapshots.deliveries.complete():
            if self.snapshots.inherited is not None:
                self.staging.stage(
                    self.snapshots.files().filter(
                        F.col("delivery") == INHERITED_DELIVERY
                    )
                )
            self.ingest()
        self.nightly_load()
        return _diff_item_totals(baseline.read(), self.catalog.item_totals())


def _diff_item_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return items whose row count or measure changed, using 0 where an item is missing."""
    key_cols = ["view_name", "item_name"]
    metric_cols = ["rows_before", "rows_after", "measure_before", "measure_after"]
    return (
        before_df.selectExpr(*key_cols, "rows", "0", "measure", "0")
        .toDF(*key_cols, *metric_cols)
        .union(after_df.selectExpr(*key_cols, "0", "rows", "0", "measure"))
        .groupBy(key_cols)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .filter("rows_before <> rows_after OR measure_before <> measure_after")
    )
