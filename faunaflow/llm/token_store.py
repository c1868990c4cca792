"""Store token ids in Parquet list columns, laid out for column pruning and predicate pushdown.

``shards/`` has one row per document in ascending ``doc_id`` order. Counts are stored in separate
columns, so they can be read without decoding ids. Row groups and pages are kept small and have
Parquet page indexes, so a filter on ``doc_id`` or on a token position skips nearly all of a file.
``manifest/`` has one row per shard with its global token offset. It is written last, and a store
without it cannot be read.
"""

from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.llm.batches import Batches, counts_to_offsets, select_texts
from faunaflow.llm.tokenizing import Vocabulary, encoding
from faunaflow.session import register_module_by_value
from faunaflow.storage.folder import Folder

register_module_by_value(__name__)

SHARD_SCHEMA = "doc_id long, shard int, shard_offset long, shard_end long, n_tokens long, ids array<int>"
MANIFEST_SCHEMA = "shard int, n_documents long, n_tokens long, shard_start long"


@dataclass(frozen=True)
class EncodingOptions:
    """Parquet settings. Use dictionary encoding for natural text and delta for increasing ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        """Return the writer options. Parquet v2 uses delta encoding when the dictionary is off."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Bound the size check interval; a short first row would raise it to 10,000 rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """The token ids of a corpus, stored as Parquet in ``folder``."""

    folder: Folder

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        encoding_options: EncodingOptions = EncodingOptions(),
    ) -> "TokenStore":
        """Tokenize each row's full ``text``, append ``end_id`` and write the ids.

        A null or empty text yields just ``end_id``. Duplicate rows are kept. Rows are sorted by
        ``doc_id`` (nulls first), then by text. Extra columns are ignored, and empty input produces
        an empty store. An existing store is never overwritten.
        """
        partitioned_df = select_texts(documents).repartitionByRange("doc_id")
        sharded_df = partitioned_df.sortWithinPartitions("doc_id", "text").withColumn(
            "shard", F.spark_partition_id()
        )
        tokenize = encoding(self.folder.spark, vocabulary, end_id)
        tokenized_df = sharded_df.mapInArrow(
            lambda batches: _with_offsets(tokenize(batches)), SHARD_SCHEMA
        )
        tokenized_df.write.options(**encoding_options.options()).parquet(
            (self.folder / "shards").path
        )

        shard_totals = self._shards.groupBy("shard").agg(
            F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
        )
        shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        shard_totals.withColumn("shard_start", shard_start).write.parquet(
            (self.folder / "manifest").path
        )
        return self

    def read(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids), where ``start`` is the global token offset."""
        return self._positioned(self._shards)

    def read_range(self, start: int, end: int) -> DataFrame:
        """Return (doc_id, start, ids) for each document's slice of token range ``[start, end)``."""
        overlapping_shards = self._manifest.filter(
            (F.col("shard_start") < end) & (F.expr("shard_start + n_tokens") > start)
        )
        shard_info = F.struct("shard", "shard_start")
        first, last = overlapping_shards.agg(
            F.min(shard_info), F.max(shard_info)
        ).first()
        df = self._shards.limit(0)
        if first and start < end:
            shard = F.col("shard")
            df = self._shards.filter(
                shard.between(first.shard, last.shard)
                & (
                    (shard > first.shard)
                    | (F.col("shard_end") > start - first.shard_start)
                )
                & (
                    (shard < last.shard)
                    | (F.col("shard_offset") < end - last.shard_start)
                )
            )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = F.least(F.expr("start + n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return self._positioned(df).select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    @property
    def _shards(self) -> DataFrame:
        return self.folder.spark.read.schema(SHARD_SCHEMA).parquet(
            (self.folder / "shards").path
        )

    @property
    def _manifest(self) -> DataFrame:
        reader = self.folder.spark.read.schema(MANIFEST_SCHEMA)
        return reader.parquet((self.folder / "manifest").path)

    def _positioned(self, df: DataFrame) -> DataFrame:
        joined_df = df.join(self._manifest.select("shard", "shard_start"), "shard")
        return joined_df.selectExpr(
            "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
        )


def _with_offsets(batches: Batches) -> Batches:
    base_offset = 0
    for batch in batches:
        counts = batch["ids"].value_lengths().cast(pa.int64())
        offsets = base_offset + counts_to_offsets(counts.to_numpy())
        base_offset = offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "shard_offset": offsets[:-1],
                "shard_end": offsets[1:],
                "n_tokens": counts,
                "ids": batch["ids"],
            }
        )
