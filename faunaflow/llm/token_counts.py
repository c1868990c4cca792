"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.tokenizing import Vocabulary, count_tokens
from faunaflow.operators.joins import key_range_filter
from faunaflow.schemas import LONG, STRING, struct_of
from faunaflow.storage.folder import Folder
from faunaflow.storage.scratch import materialize, scratch_scope
from faunaflow.storage.table import BATCH_COLUMN, Table, empty_dataframe

KEY_COLUMNS = ["doc_id", "tokenizer"]
GROUP_COLUMNS = ["source", "lang", "tokenizer"]
COUNTS_SCHEMA = struct_of(
    doc_id=LONG, source=STRING, lang=STRING, tokenizer=STRING, n_tokens=LONG
)
ENTRIES_SCHEMA = struct_of(COUNTS_SCHEMA, sign=LONG)
TOTALS_SCHEMA = struct_of(
    source=STRING, lang=STRING, tokenizer=STRING, n_documents=LONG, n_tokens=LONG
)


def count_document_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (doc_id, source, lang, tokenizer, n_tokens) per row. A null text has 0 tokens."""
    df = documents.select(
        "doc_id",
        "source",
        "lang",
        F.lit(vocabulary.version).alias("tokenizer"),
        F.make_valid_utf8("text").alias("text"),
    )
    return count_tokens(df, vocabulary)


class TokenLedger:
    """A journal of signed entries and their aggregated totals, stored in ``folder``.

    An insert adds an entry with sign +1, a delete retracts the current entry with sign -1, and an
    update does both. Totals are updated from each batch's entries and never fully recomputed.
    Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._journal = Table(folder / "journal", ENTRIES_SCHEMA, sorted_by=["doc_id"])
        self._totals = Table(folder / "totals", TOTALS_SCHEMA)

    def totals(self) -> DataFrame:
        """Return (source, lang, tokenizer, n_documents, n_tokens) for each non-empty group."""
        return self._totals.read()

    def entries(self) -> DataFrame:
        """Return the signed journal entries with their ``batch`` ids."""
        return self._journal.read_numbered()

    @scratch_scope()
    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch if its id is above the last committed one; return whether it was new.

        Batch ids increase from 1, and an interrupted batch can safely be retried. ``counts``, as
        returned by ``count_document_tokens``, upserts documents. ``deleted`` removes each of its
        ``doc_id`` values for all tokenizers and takes precedence over ``counts``.

        Deleting an unknown document is a no-op. Rows are deduplicated per document and tokenizer,
        keeping the greatest (count, source, language). A null source or language forms its own
        group and a null count is treated as 0. Rows with a null id or tokenizer are ignored, as are
        extra columns. An empty batch leaves the totals unchanged.
        """
        if batch_id < 1:
            raise ValueError("batches are numbered from 1")
        is_new = batch_id > self._journal.last_batch()
        if is_new:
            empty_df = empty_dataframe(self._spark, COUNTS_SCHEMA)
            changes = (empty_df if df is None else df for df in (counts, deleted))
            self._journal.append(self._signed_entries(*changes), batch_id)
        self._roll_up()
        return is_new

    def compact(self) -> None:
        """Compact the journal to its current entries, which are all that later batches need."""
        self._roll_up()
        if last_batch_id := self._journal.last_batch():
            self._journal.commit_replace(
                self._journal.draft(_net_entries(self._journal.read())), last_batch_id
            )

    def _signed_entries(self, counts: DataFrame, deleted: DataFrame) -> DataFrame:
        deleted_ids = materialize(deleted.select("doc_id").distinct())
        upserts = materialize(
            counts.select(*COUNTS_SCHEMA.names)
            .dropna(subset=KEY_COLUMNS)
            .fillna(0, "n_tokens")
            .groupBy(*KEY_COLUMNS)
            .agg(F.max(F.struct("n_tokens", "source", "lang")).alias("greatest"))
            .select(*KEY_COLUMNS, "greatest.*", F.lit(1).alias("sign"))
            .join(deleted_ids, "doc_id", "left_anti")
        )
        # Journal pages cover doc_id ranges, so the filter skips most pages when ids are new or few.
        changed_ids = deleted_ids.union(upserts.select("doc_id"))
        existing_entries = self._journal.read().filter(
            key_range_filter(changed_ids, "doc_id")
        )
        affected_entries = existing_entries.join(
            upserts, KEY_COLUMNS, "left_semi"
        ).unionByName(existing_entries.join(deleted_ids, "doc_id", "left_semi"))
        return _net_entries(
            upserts.unionByName(affected_entries.withColumn("sign", -F.col("sign")))
        )

    def _roll_up(self) -> None:
        """Apply any pending journal batches to the totals."""
        applied_batch_id = self._totals.last_batch()
        last_batch_id = self._journal.last_batch()
        if applied_batch_id < last_batch_id:
            pending_entries = self.entries().filter(
                F.col(BATCH_COLUMN) > applied_batch_id
            )
            deltas = pending_entries.selectExpr(
                *GROUP_COLUMNS, "sign", "sign * n_tokens"
            ).toDF(*TOTALS_SCHEMA.names)
            sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
            totals = (
                self.totals().unionByName(deltas).groupBy(*GROUP_COLUMNS).agg(*sums)
            )
            self._totals.replace(totals.filter("n_documents > 0"), last_batch_id)


def _net_entries(entries: DataFrame) -> DataFrame:
    """Cancel matching entries with opposite signs and range-partition the rest by ``doc_id``."""
    net_df = entries.groupBy(*COUNTS_SCHEMA.names).agg(F.sum("sign").alias("sign"))
    return net_df.filter("sign <> 0").repartitionByRange("doc_id")
