"""Per-layer data quality checks and cross-layer reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.audits import documents, integrity, layers
from faunaflow.sources.dataset import Dataset


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting natural keys in each warehouse table."""
    return _with_dataset_names(
        integrity.audit_primary_keys(Dataset(spark, data_dir).warehouse())
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values that have no match in the parent table."""
    return _with_dataset_names(
        integrity.audit_foreign_keys(Dataset(spark, data_dir).warehouse())
    )


def audit_count_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed creatures that a count-based incremental refresh would skip or duplicate."""
    dataset = Dataset(spark, data_dir)
    return layers.audit_count_resume(dataset.read("landed_files"), dataset.source())


def audit_stat_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stats that loading by array position would map to the wrong column."""
    return documents.audit_stat_positions(
        Dataset(spark, data_dir).read("api_documents")
    )


def audit_type_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find creatures whose past types would produce an incorrect type history."""
    return documents.audit_type_versions(Dataset(spark, data_dir).read("api_documents"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find creatures that differ between the landed snapshot and the source."""
    dataset = Dataset(spark, data_dir)
    source = dataset.source()
    return layers.snapshot_diff(
        dataset.read("landed_files"), source.listed(["creature"]), source
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creature ids present in each combination of layers."""
    table_names = ("api_listing", "landed_files", "staged_changes", "stored_creatures")
    return layers.reconcile_layers(*map(Dataset(spark, data_dir).read, table_names))


def staged_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of staged records, with their JSON types and when they were first seen."""
    return layers.staged_schema_profile(Dataset(spark, data_dir).read("staged_changes"))


def _with_dataset_names(findings_df: DataFrame) -> DataFrame:
    return findings_df.withColumn(
        "table_name", F.concat(F.lit("stored_"), "table_name")
    )
