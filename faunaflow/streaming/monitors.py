"""Streaming jobs that monitor the staging feed's volume and ingestion runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.functions.json import array_length
from faunaflow.operators.flatten import compute_once
from faunaflow.schemas import LONG, STRING, TIMESTAMP_NTZ, struct_of
from faunaflow.sources.records import filter_inserts
from faunaflow.storage.folder import Folder
from faunaflow.storage.table import KeyedTable
from faunaflow.streaming.job import AggregatingJob

# The hour, in UTC, at which the nightly load runs.
LOAD_HOUR = 3
RUN_GAP_MINUTES = 30

VOLUME_SCHEMA = struct_of(
    period_start=TIMESTAMP_NTZ,
    resource=STRING,
    insert_rows=LONG,
    delete_rows=LONG,
    unreadable_rows=LONG,
    record_count=LONG,
)
ACTIVITY_SCHEMA = struct_of(
    amnd_user=STRING,
    slot=TIMESTAMP_NTZ,
    resource=STRING,
    first_at=TIMESTAMP_NTZ,
    last_at=TIMESTAMP_NTZ,
    row_count=LONG,
)


class NightlyVolume(AggregatingJob):
    """Aggregates the input volume of each nightly load by resource."""

    def __init__(self, folder: Folder, load_hour: int = LOAD_HOUR):
        super().__init__(folder)
        self.load_hour = load_hour
        self.volumes = KeyedTable(
            folder / "volumes", VOLUME_SCHEMA, ["period_start", "resource"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_insert = F.expr("change_action = 'INSERT'")
        load_window = F.window(
            "amnd_date", "24 hours", startTime=f"{self.load_hour} hours"
        )
        return (
            compute_once(stream, records=F.when(is_insert, array_length("json_data")))
            .groupBy(load_window["start"].alias("period_start"), "resource")
            .agg(
                F.count_if(is_insert).alias("insert_rows"),
                F.expr("count_if(change_action = 'DELETE') AS delete_rows"),
                F.count_if(is_insert & F.isnull("records")).alias("unreadable_rows"),
                F.expr("coalesce(sum(records), 0) AS record_count"),
            )
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.volumes.upsert(df, batch_id)

    def result(self) -> DataFrame:
        return self.volumes.read()


class IngestRuns(AggregatingJob):
    """Sessionizes each account's staged files into ingestion runs.

    One account stages most files, so a session window by account would be skewed onto one task.
    The stream instead pre-aggregates into tumbling windows as long as the session gap. All rows
    in a window belong to one run, so runs can be built from a few dozen windows per account per day.
    """

    def __init__(self, folder: Folder, gap_minutes: int = RUN_GAP_MINUTES):
        super().__init__(folder)
        self.gap = f"{gap_minutes} minutes"
        self.activity = KeyedTable(
            folder / "activity", ACTIVITY_SCHEMA, ["amnd_user", "slot", "resource"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        window_start = F.window("amnd_date", self.gap)["start"].alias("slot")
        return (
            filter_inserts(stream)
            .groupBy("amnd_user", window_start, "resource")
            .agg(
                F.min("amnd_date").alias("first_at"),
                F.max("amnd_date").alias("last_at"),
                F.count("*").alias("row_count"),
            )
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.activity.upsert(df, batch_id)

    def result(self) -> DataFrame:
        user_window = Window.partitionBy("amnd_user").orderBy("first_at", "resource")
        previous_end = F.max("last_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = F.col("first_at") > previous_end + F.expr(f"INTERVAL {self.gap}")
        return (
            self.activity.read()
            .withColumn("after_pause", exceeds_gap)
            .withColumn("run", F.count_if("after_pause").over(user_window))
            .groupBy("amnd_user", "run")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("row_count").alias("row_count"),
                F.count_distinct("resource").alias("resource_count"),
            )
            .drop("run")
        )
