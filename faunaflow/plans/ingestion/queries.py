"""Jobs that read the source, land snapshots and stage files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.ingest import drift, normalize
from faunaflow.ingest.entries import validate_entries
from faunaflow.ingest.snapshots import INHERITED_DELIVERY
from faunaflow.plans.workspace import create_lake, build_run_report
from faunaflow.schemas import DOCUMENT_RESOURCES, RESOURCES
from faunaflow.sources import catalogue
from faunaflow.sources.archive import unpack_archive
from faunaflow.sources.dataset import Dataset
from faunaflow.sources.landing import describe_files, coalesce_small_files, route_files
from faunaflow.sources.mirror import middle_slice
from faunaflow.sources.records import (
    CREATURE_FIELDS,
    parse_saved_records,
    parse_staged_records,
)
from faunaflow.storage.scratch import new_workspace


def paged_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all entries of the three resources from the source's paginated listing."""
    return catalogue.paged_listing(Dataset(spark, data_dir).source())


def listing_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of entries from the middle of each resource's listing."""
    return middle_slice(Dataset(spark, data_dir).read("api_listing"))


def fetch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the document for each listed creature and generation, or report why the fetch failed."""
    source = Dataset(spark, data_dir).source()
    entries_df = source.entries(dict.fromkeys(DOCUMENT_RESOURCES, 0))
    fetched_df = catalogue.fetch_documents(entries_df, source)
    return fetched_df.select("resource", "pos", "url", "status", "body")


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed creature or generation that a refresh would reject, with the reason."""
    source = Dataset(spark, data_dir).source()
    return validate_entries(
        source.listed(DOCUMENT_RESOURCES), source, create_lake(spark).quarantine
    )


def normalize_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each complete creature document into a record with valid-from type versions."""
    documents_df = Dataset(spark, data_dir).read("api_documents")
    return normalize.normalize_documents(
        documents_df, "creature", create_lake(spark).quarantine
    )


def normalize_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id and introduced species from each complete generation document."""
    documents_df = Dataset(spark, data_dir).read("api_documents")
    return normalize.normalize_documents(
        documents_df, "generation", create_lake(spark).quarantine
    )


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build type records from the listing alone, parsing each id from its URL."""
    listing_df = Dataset(spark, data_dir).read("api_listing")
    return normalize.normalize_types(listing_df, create_lake(spark).quarantine)


def refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the dataset's source into new snapshots and return one row per landed record."""
    return copy_source(Dataset(spark, data_dir).source())


def copy_source(source: catalogue.Source) -> DataFrame:
    """Copy a source into new snapshots and return each landed record with its list item count."""
    lake = create_lake(source.spark)
    lake.refresher(source).refresh({"copy": "True"})
    records_df = lake.snapshots.numbered(["id", "name", "moves", "creature_species"])
    item_count = F.array_size(F.coalesce("moves", "creature_species")).cast("long")
    return records_df.select(
        "resource", "pos", "id", "name", item_count.alias("item_count")
    )


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source entries listed after the saved records and return the updated snapshots."""
    dataset = Dataset(spark, data_dir)
    lake = create_lake(spark, landed=dataset.read("landed_files"))
    lake.refresher(dataset.source()).refresh()
    return lake.snapshots.numbered(["id", "name"]).selectExpr(
        "resource",
        "pos",
        "id",
        "if(resource = 'generation', NULL, name) AS name",
        f"if(delivery = {INHERITED_DELIVERY}, 'saved', 'new') AS origin",
    )


def refresh_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append listed creatures whose ids are not in the snapshot and return the new records."""
    dataset = Dataset(spark, data_dir)
    lake = create_lake(spark, landed=dataset.read("landed_files"))
    appended_df = lake.refresher(dataset.source()).refresh_by_key()
    records_df = lake.snapshots.records(["id", "name", "species"], ["creature"])
    new_records_df = records_df.filter(F.col("delivery") != INHERITED_DELIVERY)
    return new_records_df.join(appended_df, "id").select(
        "id", "name", "species", "entry_no"
    )


def daily_generation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh if the generation count has drifted and report snapshot counts before and after."""
    dataset = Dataset(spark, data_dir)
    lake = create_lake(spark, landed=dataset.read("landed_files"))
    counts_before = lake.snapshots.counts()
    check_result = lake.refresher(dataset.source()).daily_check()
    counts_after = lake.snapshots.counts()
    report_rows = (
        {
            "resource": resource,
            "generation_status": check_result.status,
            "records_before": counts_before.get(resource, 0),
            "records_added": check_result.added[resource],
            "records_after": counts_after.get(resource, 0),
        }
        for resource in RESOURCES
    )
    return build_run_report(spark, report_rows)


def check_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each resource's snapshot is missing, out of sync with the source, or current."""
    dataset = Dataset(spark, data_dir)
    return drift.check_drift(dataset.read("landed_files"), dataset.read("api_listing"))


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed files with their resource and size, flagging the latest file per resource."""
    return describe_files(Dataset(spark, data_dir).read("landed_files"))


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the creature snapshot's JSON files into a directory and read them as typed records."""
    archived_df = route_files(
        Dataset(spark, data_dir).read("landed_files"), ["creature"]
    )
    files_df = unpack_archive(archived_df, new_workspace(spark))
    return parse_saved_records(
        coalesce_small_files(files_df), "creature", CREATURE_FIELDS
    )


def compact_snapshots(
    spark: SparkSession, data_dir: str, chunk_size: int = 500
) -> DataFrame:
    """Compact landed files into equally sized chunks and return one row per output file."""
    snapshots = create_lake(
        spark, landed=Dataset(spark, data_dir).read("landed_files")
    ).snapshots
    snapshots.compact(chunk_size)
    return snapshots.chunks()


def stage_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill staging from all landed files and report each file's status."""
    files_df = Dataset(spark, data_dir).read("landed_files")
    staging = create_lake(spark).staging
    staging.stage(files_df)
    return staging.report(files_df)


def flatten_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged record, with its file's audit columns."""
    fields = ["id", "name", "species"]
    records_df = parse_staged_records(
        Dataset(spark, data_dir).read("staged_changes"), None, fields
    )
    audit_cols = ["filename", "amnd_user", "amnd_date"]
    return records_df.select("change_id", "pos", "resource", *fields, *audit_cols)
