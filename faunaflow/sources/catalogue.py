"""Read the catalogue's paginated listings and the document for each listed URL."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions.json import is_json
from faunaflow.operators.joins import union_all
from faunaflow.schemas import LISTING_PAGE_SCHEMA, RESOURCES, validate_resources
from faunaflow.storage.scratch import materialize

# Maximum number of entries the source returns per page.
PAGE_SIZE = 1000
UNAVAILABLE = "unavailable"


class SourceUnavailableError(OSError):
    """Raised when requests for ``resources`` fail, as opposed to returning no data."""

    def __init__(self, resources: Iterable[str]):
        self.resources = sorted(set(resources))
        super().__init__(f"the source is unavailable for: {', '.join(self.resources)}")


class Source(ABC):
    """Base class for listing and document sources. Requests and responses are DataFrames."""

    spark: SparkSession
    # Maximum document requests per second for each resource, or None for no limit.
    rate_limit: float | None = None

    @abstractmethod
    def counts(self, resources: Sequence[str]) -> dict[str, int]:
        """Return the entry count for each resource. May raise ``SourceUnavailableError``."""

    @abstractmethod
    def pages(self, requests: DataFrame) -> DataFrame:
        """Fetch the JSON page for each (resource, start, size) row and add it as ``body``."""

    @abstractmethod
    def documents(self, requests: DataFrame, rate_limit: float | None) -> DataFrame:
        """Return one (url, body, unavailable) row per requested URL, omitting missing documents."""

    def entries(self, offsets: Mapping[str, int]) -> DataFrame:
        """Return (resource, pos, entry_no, name, url) rows, starting at each resource's offset.

        ``entry_no`` is the source-assigned entry number, falling back to the entry's position.
        May raise ``SourceUnavailableError``.
        """
        listing = paged_listing(self, offsets, offsets)
        return listing.selectExpr("resource", "pos", "pos AS entry_no", "name", "url")


def paged_listing(
    source: Source,
    resources: Iterable[str] = RESOURCES,
    offsets: Mapping[str, int] | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Read paginated listings as (resource, pos, name, url, source_count).

    Total counts are fetched first, so all pages are known in advance and can be read in parallel.
    An unreadable page or one of the wrong length raises ``SourceUnavailableError`` to avoid gaps.
    """
    start_offsets = {
        resource: (offsets or {}).get(resource, 0)
        for resource in validate_resources(resources)
    }
    if not 0 < page_size <= PAGE_SIZE or min(start_offsets.values()) < 0:
        raise ValueError(
            f"need offsets of 0 or more and a page size from 1 to {PAGE_SIZE}"
        )
    requests = build_page_requests(
        source.spark, source.counts(list(start_offsets)), start_offsets, page_size
    )
    responses = source.pages(requests).withColumn(
        "page", F.from_json("body", LISTING_PAGE_SCHEMA)
    )
    is_complete_expr = "array_size(page.results) <=> size AS is_whole"
    pages = materialize(
        responses.selectExpr("resource", "start", "page", is_complete_expr)
    )
    if (
        failed_resources := pages.filter("NOT is_whole")
        .select("resource")
        .distinct()
        .collect()
    ):
        raise SourceUnavailableError(row.resource for row in failed_resources)
    return pages.selectExpr(
        "resource",
        "start",
        "page.count AS source_count",
        "posexplode(page.results) AS (index, entry)",
    ).selectExpr(
        "resource", "start + index AS pos", "entry.name", "entry.url", "source_count"
    )


def build_page_requests(
    spark: SparkSession,
    totals: Mapping[str, int],
    offsets: Mapping[str, int],
    page_size: int,
) -> DataFrame:
    """Build (resource, start, size) page requests covering each listing from its offset."""
    return union_all(
        spark.range(min(offsets[resource], total), total, page_size).select(
            F.lit(resource).alias("resource"),
            F.col("id").alias("start"),
            F.least(F.lit(page_size), total - F.col("id")).alias("size"),
        )
        for resource, total in totals.items()
    )


def fetch_documents(
    entries: DataFrame, source: Source, rate_limit: float | None = None
) -> DataFrame:
    """Fetch documents, adding ``found``, ``body`` and ``status``. Requests fail independently.

    The status is ``unavailable`` if the request failed, ``missing`` if the document does not
    exist, ``invalid`` if the response is not JSON, and ``ok`` otherwise.
    ``rate_limit`` defaults to the source's limit. Found and missing entries are joined separately
    because, unlike an outer join, an inner join can broadcast ``entries`` when it is small.
    """
    responses = source.documents(
        entries.select("resource", "url"), rate_limit or source.rate_limit
    )
    status = (
        F.when(F.col("unavailable"), UNAVAILABLE)
        .when(is_json("body"), "ok")
        .otherwise("invalid")
    )
    found = entries.join(
        responses.withColumns({"found": F.lit(True), "status": status}), "url"
    )
    missing = entries.join(responses, "url", "left_anti").withColumns(
        {"found": F.lit(False), "status": F.lit("missing")}
    )
    return found.unionByName(missing, allowMissingColumns=True)
