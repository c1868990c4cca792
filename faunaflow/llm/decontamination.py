"""Detect benchmark contamination in training documents, using one FM-index per document shard.

Text is tokenized on non-alphanumeric ASCII characters, with A-Z lowercased. Each benchmark item is
split into n-grams of ``window_words`` words; a shorter item with at least one word is one n-gram.
A document word is contaminated if it falls within any occurrence of a benchmark n-gram.

Documents are indexed within their input partitions, so their text is not shuffled. The benchmark
is broadcast in blocks of bounded size, and each block requires one pass over the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.batches import (
    Batches,
    replace_text_column,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    replace_text_field,
    split_batches_by_text_size,
    select_texts,
)
from faunaflow.llm.fm_index import SUFFIX_SAMPLE_INTERVAL, FMIndex
from faunaflow.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from faunaflow.operators.joins import union_all
from faunaflow.session import register_module_by_value
from faunaflow.storage.scratch import materialize, materialized

register_module_by_value(__name__)

SEPARATOR, FIRST_WORD = 1, 2
ITEM_SCHEMA = pa.schema({"item_id": pa.string(), "text": pa.string()})
POSITIONS_SCHEMA = "array<struct<word: long, character: long>>"
MATCH_SCHEMA = f"n_words long, item_ids array<string>, starts {POSITIONS_SCHEMA}, ends {POSITIONS_SCHEMA}"

# Starts and ends are sorted independently, so a merged span ends where the next start exceeds
# the current end.
MERGE_SPANS_SQL = """
    zip_with(
        filter(starts, (mark, i) -> i = 0 OR mark.word > get(ends, i - 1).word),
        filter(ends, (mark, i) -> i = size(ends) - 1 OR get(starts, i + 1).word > mark.word),
        (first, last) -> named_struct(
            'start_word', first.word, 'end_word', last.word,
            'start', first.character, 'end', last.character))
"""
REMOVE_SPANS_SQL = """
    array_join(
        zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(text))),
                 (first, last) -> substring(text, first + 1, last - first)),
        '')
"""


@dataclass(frozen=True)
class SearchConfig:
    """The n-gram length (``window_words``), plus tuning options that do not affect the result."""

    window_words: int = 10
    shard_bytes: int = 2 * 2**20
    block_bytes: int = 16 * 2**20
    sample_every: int = SUFFIX_SAMPLE_INTERVAL


@materialized
def find_contamination(
    documents: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return (doc_id, text_hash, n_words, n_hit, item_ids, spans) per distinct id and ``text``.

    ``item_ids`` holds the distinct ids, as sorted strings, of the benchmark items with an n-gram in
    the document. ``spans`` holds the merged runs of contaminated words as zero-based ranges:
    ``[start_word, end_word)`` in words and ``[start, end)`` in characters. Null text in either input
    is treated as empty. Items with a null id still match but are not listed. Duplicate rows count
    once, extra columns are ignored, and an empty benchmark produces no matches.
    """
    texts_df = select_texts(documents).withColumn("text_hash", F.xxhash64("text"))
    match_dfs = (
        materialize(_match_benchmark_block(texts_df, block, search))
        for block in _blocks(benchmark, search)
    )
    agg_exprs = (
        F.sort_array(F.flatten(F.collect_list(name))).alias(name)
        for name in ("item_ids", "starts", "ends")
    )
    return (
        union_all(match_dfs)
        .distinct()
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(*agg_exprs)
        .withColumn("spans", F.expr(MERGE_SPANS_SQL))
        .selectExpr(
            "doc_id",
            "text_hash",
            "n_words",
            "aggregate(spans, 0L, (hit, span) -> hit + span.end_word - span.start_word) AS n_hit",
            "array_distinct(array_compact(item_ids)) AS item_ids",
            "spans",
        )
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove the ``find_contamination`` spans from ``text``, preserving all rows and columns."""
    contaminated_df = find_contamination(documents, benchmark, search).filter(
        "n_hit > 0"
    )
    spans_df = contaminated_df.selectExpr(
        "struct(doc_id, text_hash) AS version", "spans"
    )
    join_key = F.expr("struct(doc_id, xxhash64(text) AS text_hash)")
    cleaned_text = F.expr(f"if(spans IS NULL, row.text, {REMOVE_SPANS_SQL})")
    return (
        select_texts(documents, with_row=True)
        .withColumn("version", join_key)
        .join(spans_df, "version", "left")
        .select(F.col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop contaminated rows without shuffling the documents. Keeps duplicates and all columns."""
    for block_index, block in enumerate(_blocks(benchmark, search)):
        texts_df = select_texts(
            materialize(documents) if block_index else documents, with_row=True
        )
        documents = (
            _match_benchmark_block(texts_df, block, search)
            .filter("size(starts) = 0")
            .select("row.*")
        )
    return documents


def _blocks(benchmark: DataFrame, search: SearchConfig) -> Iterator[pa.RecordBatch]:
    """Yield the distinct benchmark items in blocks of up to ``block_bytes``.

    An oversized item gets its own block. At least one block is always yielded.
    """
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    sized_df = items_df.distinct().withColumn(
        "size", F.expr("octet_length(concat_ws('', *)) + 8")
    )
    block, block_size = [], 0
    for item in sized_df.toLocalIterator():
        if block and block_size + item.size > search.block_bytes:
            yield pa.RecordBatch.from_pylist(block, ITEM_SCHEMA)
            block, block_size = [], 0
        block.append(item.asDict())
        block_size += item.size
    yield pa.RecordBatch.from_pylist(block, ITEM_SCHEMA)


def _match_benchmark_block(
    texts_df: DataFrame, block: pa.RecordBatch, search: SearchConfig
) -> DataFrame:
    """Replace the ``text`` column with its matches against one benchmark block."""
    broadcast_block = texts_df.sparkSession.sparkContext.broadcast(block)
    # Every shard is searched for the whole block, so shards should be at least as large as it.
    shard_bytes = max(search.shard_bytes, block.nbytes)

    def match_partition(batches: Batches) -> Batches:
        ngram_index = NgramIndex(broadcast_block.value, search)
        for shard in split_batches_by_text_size(batches, shard_bytes):
            yield replace_text_column(shard, **ngram_index.hits_in(shard["text"]))

    return texts_df.mapInArrow(
        match_partition, replace_text_field(texts_df, MATCH_SCHEMA)
    )


class NgramIndex:
    """The word n-grams of a block of benchmark items."""

    def __init__(self, items: pa.RecordBatch, search: SearchConfig):
        tokens = TokenizedTexts(items["text"], NOT_ALPHANUMERIC)
        self._numbers, self._vocabulary = tokens.encoded()
        ngram_counts, self._starts, self._widths = tokens.windows(search.window_words)
        self._items = parent_indices(ngram_counts)
        self._item_ids = items["item_id"]
        self._sample_every = search.sample_every

    def hits_in(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Index one shard, search it for the n-grams and return the ``MATCH_SCHEMA`` columns."""
        tokens = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        token_ids, vocabulary = tokens.encoded()
        shard = np.insert(token_ids + FIRST_WORD, tokens.bounds[1:], SEPARATOR)
        fm_index = FMIndex(shard, self._sample_every)
        vocabulary_map = (
            pc.index_in(self._vocabulary, vocabulary).fill_null(-FIRST_WORD).to_numpy()
        )
        symbols = vocabulary_map[self._numbers] + FIRST_WORD
        suffix_rows, match_counts = fm_index.search(symbols, self._starts, self._widths)

        # Deduplicate the matched n-grams so that each is located only once.
        matched = np.flatnonzero(match_counts)
        matched = matched[np.lexsort([self._widths[matched], suffix_rows[matched]])]
        group_offsets = run_offsets(suffix_rows[matched], self._widths[matched])
        unique_ngrams = matched[group_offsets[:-1]]
        positions = fm_index.locate(
            concat_ranges(suffix_rows[unique_ngrams], match_counts[unique_ngrams])
        )
        ngram_indices = parent_indices(match_counts[unique_ngrams])
        text_indices = np.searchsorted(np.flatnonzero(shard == SEPARATOR), positions)
        word_starts = positions - text_indices
        spans = _merge_spans(
            tokens,
            text_indices,
            word_starts,
            self._widths[unique_ngrams][ngram_indices],
        )

        text_indices, ngram_indices = _distinct_pairs(text_indices, ngram_indices)
        group_sizes = np.diff(group_offsets)[ngram_indices]
        item_indices = self._items[
            matched[concat_ranges(group_offsets[ngram_indices], group_sizes)]
        ]
        text_indices, item_indices = _distinct_pairs(
            np.repeat(text_indices, group_sizes), item_indices
        )
        item_ids = _group_by_text(
            tokens, text_indices, self._item_ids.take(item_indices)
        )
        return {"n_words": tokens.counts, "item_ids": item_ids, **spans}


def _merge_spans(
    tokens: TokenizedTexts,
    text_indices: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray,
) -> dict[str, pa.ListArray]:
    """Merge overlapping or adjacent matches and return their start and end positions per text."""
    order = np.argsort(starts)
    text_indices, starts, ends = (
        text_indices[order],
        starts[order],
        np.sort(starts + widths),
    )
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_indices, starts, ends = (
        text_indices[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )

    def build_positions(
        word_offsets: np.ndarray, char_offsets: np.ndarray
    ) -> pa.ListArray:
        fields = [word_offsets - tokens.bounds[text_indices], char_offsets]
        return _group_by_text(
            tokens,
            text_indices,
            pa.StructArray.from_arrays(fields, ["word", "character"]),
        )

    char_starts, char_ends = tokens.characters(starts, ends - 1)
    return {
        "starts": build_positions(starts, char_starts),
        "ends": build_positions(ends, char_ends),
    }


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first * 2**32 + second), 2**32)


def _group_by_text(
    tokens: TokenizedTexts, text_indices: np.ndarray, values: pa.Array
) -> pa.ListArray:
    return to_list_array(
        np.searchsorted(text_indices, np.arange(len(tokens.bounds))), values
    )
