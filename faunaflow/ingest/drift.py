"""Detect drift by comparing each landed snapshot's record count with its source listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.json import array_length, check_record_size
from faunaflow.functions.text import json_file_stem
from faunaflow.schemas import RESOURCES

CURRENT = "current"


def drift_status(stored_count: Column, source_count: Column) -> Column:
    """Return ``missing`` for a null stored count, ``changed`` for a mismatch, else ``current``."""
    return (
        F.when(F.isnull(stored_count), "missing")
        .when(stored_count != source_count, "changed")
        .otherwise(CURRENT)
    )


def check_drift(files_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return the drift status of the three landed resources and any others in the source listing.

    Only counts are compared, so updates are not detected; the snapshot comparison audit finds them.
    """
    defaults_df = listing_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(RESOURCES))).alias("resource"), F.lit(0).alias("entries")
    )
    source_counts_df = (
        listing_df.select("resource", F.lit(1).alias("entries"))
        .unionByName(defaults_df)
        .groupBy("resource")
        .agg(F.sum("entries").alias("source_count"))
    )
    record_count = array_length(check_record_size("content", "file_path"))
    stored_counts_df = files_df.groupBy(
        json_file_stem("file_path").alias("resource")
    ).agg(F.coalesce(F.sum(record_count), F.lit(0)).alias("stored_count"))
    status = drift_status(F.col("stored_count"), F.col("source_count"))
    return source_counts_df.join(stored_counts_df, "resource", "left").select(
        "resource",
        "stored_count",
        "source_count",
        status.alias("status"),
        (status != CURRENT).alias("needs_load"),
    )
