"""A catalogue source backed by a bulk export of its listing and documents."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.positions import offset_limit, with_row_index
from faunaflow.schemas import validate_resources
from faunaflow.sources.catalogue import PAGE_SIZE, Source


class MirrorSource(Source):
    """Serves requests by joining with ``listing`` and ``bodies``, so no rate limit applies.

    ``listing`` has (entry_no, resource, name, url), and ``bodies`` has one (url, body) row per URL.
    """

    def __init__(self, listing: DataFrame, bodies: DataFrame):
        self.spark = listing.sparkSession
        self.listing = listing
        self.bodies = bodies

    def listed(self, resources: Iterable[str]) -> DataFrame:
        """Return the exported entries for ``resources`` without computing their positions."""
        return self.listing.filter(
            F.col("resource").isin(*validate_resources(resources))
        )

    def counts(self, resources: Sequence[str]) -> dict[str, int]:
        entry_counts = dict(
            self.listed(resources).groupBy("resource").count().collect()
        )
        return {resource: entry_counts.get(resource, 0) for resource in resources}

    def entries(self, offsets: Mapping[str, int]) -> DataFrame:
        offset_map = F.create_map(
            *(F.lit(item) for pair in offsets.items() for item in pair)
        )
        indexed = with_listing_positions(self.listed(offsets))
        return indexed.filter(F.col("pos") >= offset_map[F.col("resource")]).drop(
            "source_count"
        )

    def pages(self, requests: DataFrame) -> DataFrame:
        positions = requests.selectExpr(
            "*", "explode(sequence(start, start + size - 1)) AS pos"
        )
        entry = F.struct("name", "url").alias("entry")
        ordered = F.sort_array(F.collect_list(F.struct("pos", entry)))
        page = F.struct(
            F.max("source_count").alias("count"), ordered["entry"].alias("results")
        )
        return (
            # Each request explodes into up to a page of rows, which Spark's size estimate ignores.
            positions.join(
                with_listing_positions(self.listing).hint("shuffle_hash"),
                ["resource", "pos"],
            )
            .groupBy("resource", "start", "size")
            .agg(F.to_json(page, {"ignoreNullFields": "false"}).alias("body"))
        )

    def documents(self, requests: DataFrame, rate_limit: float | None) -> DataFrame:
        return self.bodies.withColumn("unavailable", F.lit(False))


def with_listing_positions(listing: DataFrame) -> DataFrame:
    """Add each entry's ``pos`` within its resource and the resource's ``source_count``."""
    return with_row_index(listing, ["entry_no"], by=["resource"], size="source_count")


def middle_slice(listing: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return up to ``limit`` entries per resource, starting at the midpoint of its listing."""
    midpoint = F.expr("source_count DIV 2")
    entries = offset_limit(with_listing_positions(listing), midpoint, limit)
    return entries.select("resource", "pos", "name", "url")
