"""Migrate landed files to another store as one delivery per resource and arrival date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.json import array_length, check_record_size
from faunaflow.sources.archive import escape_path
from faunaflow.sources.landing import route_files
from faunaflow.storage.deliveries import Deliveries


def assign_daily_deliveries(files_df: DataFrame) -> DataFrame:
    """Assign resource files to deliveries such as ``type-2024-03-09``, for ``Deliveries.land``.

    Each file keeps its name and is placed in a subfolder that encodes its original path.
    """
    return route_files(files_df).withColumns(
        {
            "delivery": F.concat_ws("-", "resource", F.to_date("landed_at")),
            "file_path": F.format_string(
                "%s/%s.json", escape_path("file_path"), "resource"
            ),
        }
    )


def delivery_summary(deliveries: Deliveries) -> DataFrame:
    """Return file, byte and record counts for completed deliveries, by resource and date."""
    record_count = F.coalesce(
        array_length(check_record_size("content", "file_path")), F.lit(0)
    )
    return (
        deliveries.read()
        .groupBy(
            F.substring_index("delivery", "-", 1).alias("resource"),
            F.to_date(F.substring_index("delivery", "-", -3)).alias("delivery_day"),
        )
        .agg(
            F.count("*").alias("file_count"),
            F.sum(F.octet_length("content")).alias("size_bytes"),
            F.sum(record_count).alias("record_count"),
        )
    )
