"""Resolve listing entries to normalized records or rejection reasons.

URLs are deduplicated, so each is fetched and parsed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.ingest.normalize import (
    NO_DOCUMENT,
    inspect_documents,
    inspect_type_entries,
    record_json,
    rejected_body,
)
from faunaflow.ingest.quarantine import EntryQuarantine, RejectedEntriesError
from faunaflow.operators.joins import join_summary
from faunaflow.schemas import DOCUMENT_RESOURCES
from faunaflow.sources.catalogue import Source, fetch_documents
from faunaflow.storage.scratch import materialize

REQUEST_COLUMNS = ["resource", "url"]


def inspect_entries(entries_df: DataFrame, source: Source) -> DataFrame:
    """Add each entry's record as ``json``, or ``reason``, ``field`` and ``body`` if rejected."""
    is_accepted = F.isnull("reason")
    record = F.coalesce(
        *(F.when(F.isnotnull(name), record_json(name)) for name in DOCUMENT_RESOURCES)
    )
    document_entries_df = entries_df.filter("resource <> 'type'")
    results_df = _inspect_urls(document_entries_df, source).select(
        *REQUEST_COLUMNS,
        "reason",
        "field",
        rejected_body(),
        F.when(is_accepted, record).alias("json"),
    )
    type_entries_df = inspect_type_entries(entries_df.filter("resource = 'type'"))
    type_records_df = type_entries_df.withColumn(
        "json", F.when(is_accepted, record_json("type"))
    )
    inspected_df = _join_inspection_results(document_entries_df, results_df)
    return materialize(
        inspected_df.unionByName(type_records_df, allowMissingColumns=True)
    )


def validate_entries(
    entries_df: DataFrame,
    source: Source,
    quarantine: EntryQuarantine,
    strict: bool = False,
) -> DataFrame:
    """Return the creature and generation entries a refresh would reject, without landing data.

    Rejected entries are quarantined first; ``strict`` mode then raises if there are any.
    """
    errors_df = _inspect_urls(entries_df, source).filter("reason IS NOT NULL")
    error_details_df = errors_df.select(*REQUEST_COLUMNS, "reason", "field", "body")
    rejected_df = materialize(_join_inspection_results(entries_df, error_details_df))
    quarantine.admit(rejected_df)
    if strict and (
        rejected_counts := dict(rejected_df.groupBy("resource").count().collect())
    ):
        raise RejectedEntriesError(rejected_counts)
    return rejected_df.select("entry_no", *REQUEST_COLUMNS, "reason", "field")


def _inspect_urls(entries_df: DataFrame, source: Source) -> DataFrame:
    requests_df = (
        entries_df.select(*REQUEST_COLUMNS).filter("url IS NOT NULL").distinct()
    )
    return inspect_documents(fetch_documents(requests_df, source))


def _join_inspection_results(entries_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return entries that match an inspection result, plus those rejected for a null URL."""
    missing_url_df = entries_df.filter("url IS NULL").withColumn(
        "reason", F.lit(NO_DOCUMENT)
    )
    matched_df = join_summary(entries_df, results_df, REQUEST_COLUMNS)
    return matched_df.unionByName(missing_url_df, allowMissingColumns=True)
