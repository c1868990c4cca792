"""Operators over versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.operators.positions import (
    SERIAL_COLUMN,
    PARTITION_COLUMN,
    sort_into_partitions,
)


def latest_version(df: DataFrame, key_col: str, version_col: str) -> DataFrame:
    """Return all rows with the highest non-null version for their key, including duplicates.

    The maximum is aggregated map-side and matched by a join that adaptive execution can split,
    whereas a window would send all rows of a hot key to one task.
    """
    max_versions_df = df.groupBy(key_col).agg(F.max(version_col).alias(version_col))
    return df.join(max_versions_df, [key_col, version_col], "left_semi").select(
        *df.columns
    )


def collapse_runs(
    df: DataFrame,
    key_col: str,
    time_col: str,
    tiebreak_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's runs of consecutive rows with equal ``value_cols`` into SCD Type 2 rows.

    Returns the key, a 1-based ``version_no``, the values, ``valid_from``, ``valid_to`` (the start
    of the next run) and ``record_count``. A key may span many sorted partitions. Runs are detected
    within each partition, then merged across boundaries using one summary per key and partition.
    """
    observations_df = df.select(
        key_col, time_col, *tiebreak_cols, F.struct(*value_cols).alias("value")
    )
    local_runs_df = _runs_within_slices(
        sort_into_partitions(observations_df, [key_col, time_col, *tiebreak_cols]),
        key_col,
        time_col,
    )
    is_last = F.isnull("valid_to")
    return (
        local_runs_df.join(
            _slice_boundaries(local_runs_df, key_col), [key_col, PARTITION_COLUMN]
        )
        .filter("piece_no > continued")
        .select(
            key_col,
            F.expr("runs_before + piece_no - continued").alias("version_no"),
            "value.*",
            "valid_from",
            F.coalesce("valid_to", "next_start").alias("valid_to"),
            (F.col("records") + F.when(is_last, F.col("overhang")).otherwise(0)).alias(
                "record_count"
            ),
        )
    )


def _runs_within_slices(sorted_df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Detect each key's runs within each partition, ignoring rows in other partitions."""
    partition_window = Window.partitionBy(key_col, PARTITION_COLUMN)
    ordered_window = partition_window.orderBy(SERIAL_COLUMN)
    run_starts_df = sorted_df.select(
        "*",
        F.col("value").eqNullSafe(F.lag("value").over(ordered_window)).alias("repeats"),
        (F.max(SERIAL_COLUMN).over(partition_window) + 1).alias("slice_end"),
    ).filter("NOT repeats")
    return run_starts_df.select(
        key_col,
        PARTITION_COLUMN,
        "value",
        F.row_number().over(ordered_window).alias("piece_no"),
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(ordered_window).alias("valid_to"),
        (
            F.coalesce(F.lead(SERIAL_COLUMN).over(ordered_window), "slice_end")
            - F.col(SERIAL_COLUMN)
        ).alias("records"),
    )


def _slice_boundaries(local_runs_df: DataFrame, key_col: str) -> DataFrame:
    """Compute the metadata per key and partition needed to merge runs across partitions.

    ``continued`` is 1 if the first local run continues an earlier one. ``overhang`` counts the rows
    in later partitions that extend the last local run, up to the run beginning at ``next_start``.
    """
    ordered_window = Window.partitionBy(key_col).orderBy(PARTITION_COLUMN)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(F.desc(PARTITION_COLUMN))
    run_struct = F.struct("value", "valid_from", "valid_to", "records")
    partition_stats_df = local_runs_df.groupBy(key_col, PARTITION_COLUMN).agg(
        F.min_by(run_struct, "piece_no").alias("head"),
        F.max_by("value", "piece_no").alias("tail"),
        F.count("*").alias("pieces"),
        F.sum("records").alias("records"),
    )
    with_offsets_df = partition_stats_df.select(
        "*",
        F.col("head.value")
        .eqNullSafe(F.lag("tail").over(ordered_window))
        .cast("int")
        .alias("continued"),
        F.coalesce(F.sum("records").over(preceding_window), F.lit(0)).alias(
            "records_before"
        ),
        F.sum("records").over(Window.partitionBy(key_col)).alias("all_records"),
    )
    first_new_run = F.when(
        F.expr("pieces > continued"),
        F.struct(
            F.expr("records_before + continued * head.records").alias("place"),
            F.expr("if(continued = 1, head.valid_to, head.valid_from)").alias("start"),
        ),
    )
    runs_before = F.sum(F.expr("pieces - continued")).over(preceding_window)
    return with_offsets_df.withColumn(
        "next_run", F.min(first_new_run).over(following_window)
    ).select(
        key_col,
        PARTITION_COLUMN,
        "continued",
        F.coalesce(runs_before, F.lit(0)).alias("runs_before"),
        F.col("next_run.start").alias("next_start"),
        F.expr(
            "coalesce(next_run.place, all_records) - records_before - records AS overhang"
        ),
    )
