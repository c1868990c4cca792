"""Reconciliation across the source, landing, staging and warehouse layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.arrays import or_empty
from faunaflow.functions.json import json_kind
from faunaflow.functions.text import id_from_url
from faunaflow.ingest.normalize import inspect_documents, record_columns
from faunaflow.operators.flatten import flatten_members, flatten_root
from faunaflow.operators.joins import union_all
from faunaflow.operators.keys import first_per_key
from faunaflow.sources.catalogue import Source, fetch_documents
from faunaflow.sources.records import (
    FILE_ORDER,
    filter_inserts,
    parse_saved_records,
    parse_staged_records,
)
from faunaflow.storage.scratch import materialize

COMPARED_FIELDS = ("name", "species", "stats", "moves")


def audit_count_resume(files: DataFrame, source: Source) -> DataFrame:
    """Find listed creatures that a count-based resume would have ``missed`` or ``repeated``."""
    saved_counts = materialize(
        parse_saved_records(files, "creature", ["id"]).groupBy("id").count()
    )
    offset = saved_counts.selectExpr("coalesce(sum(count), 0)").scalar()
    entries = source.entries({"creature": 0}).withColumn(
        "id", id_from_url("url", "creature")
    )
    is_saved = F.isnotnull("count")
    return (
        entries.filter("id IS NOT NULL")
        .join(saved_counts, "id", "left")
        .filter(is_saved == (F.col("pos") >= offset))
        .select(
            "entry_no",
            "pos",
            "id",
            F.when(is_saved, "repeated").otherwise("missed").alias("problem"),
        )
    )


def snapshot_diff(files: DataFrame, entries: DataFrame, source: Source) -> DataFrame:
    """Find creatures ``added``, ``removed`` or ``edited`` at the source since they were landed.

    ``entries`` is the source's creature listing.
    """
    saved = parse_saved_records(files, "creature", ["id", *COMPARED_FIELDS]).filter(
        "id IS NOT NULL"
    )
    old = first_per_key(
        saved.withColumns({name: or_empty(name) for name in ("stats", "moves")}),
        ["id"],
        FILE_ORDER,
    )
    urls = entries.groupBy("resource", "url").agg(F.min("entry_no").alias("entry_no"))
    inspected = inspect_documents(fetch_documents(urls, source), ["creature"])
    fetched = inspected.filter("reason IS NULL").withColumns(record_columns("creature"))
    new = first_per_key(
        fetched.select("entry_no", "id", *COMPARED_FIELDS), ["id"], ["entry_no"]
    )

    snapshots = [
        df.select("id", F.struct(*COMPARED_FIELDS).alias(name))
        for name, df in (("old", old), ("new", new))
    ]
    changed_fields = (
        F.when(F.expr(f"NOT old.{name} <=> new.{name}"), name)
        for name in COMPARED_FIELDS
    )
    in_both = F.isnotnull("old") & F.isnotnull("new")
    change_kind = (
        F.when(in_both, "edited").when(F.isnull("old"), "added").otherwise("removed")
    )
    joined = snapshots[0].join(snapshots[1], "id", "full")
    return joined.filter("NOT old <=> new").select(
        "id",
        change_kind.alias("change_kind"),
        F.when(in_both, F.concat_ws(",", *changed_fields)).alias("changed_fields"),
    )


def reconcile_layers(
    listing: DataFrame, files: DataFrame, changes: DataFrame, creatures: DataFrame
) -> DataFrame:
    """Count the creature ids in each combination of layers, shuffling the ids only once."""
    listed = listing.filter("resource = 'creature'")
    layers = {
        "is_listed": listed.select(id_from_url("url", "creature").alias("id")),
        "is_landed": parse_saved_records(files, "creature", ["id"]),
        "is_staged": parse_staged_records(changes, "creature", ["id"]),
        "is_stored": creatures.selectExpr("creature_id AS id"),
    }
    tagged_ids = union_all(
        ids.select("id", F.lit(flag).alias("flag")) for flag, ids in layers.items()
    )
    return (
        tagged_ids.groupBy("id")
        .agg(*(F.expr(f"bool_or(flag = '{flag}') AS {flag}") for flag in layers))
        .groupBy(*layers)
        .agg(
            F.count("id").alias("id_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .filter("id_count > 0")
    )


def staged_schema_profile(changes: DataFrame) -> DataFrame:
    """Profile the fields of staged records: JSON type, record count, and first and last seen."""
    files = filter_inserts(changes).select("resource", "amnd_date", "json_data")
    members = flatten_members(
        flatten_root(files, "json_data"), ["resource", "amnd_date"], "record"
    )
    return members.groupBy(
        "resource", F.col("key").alias("member_name"), json_kind("value").alias("kind")
    ).agg(
        F.count("*").alias("record_count"),
        F.min("amnd_date").alias("first_seen"),
        F.max("amnd_date").alias("last_seen"),
    )
