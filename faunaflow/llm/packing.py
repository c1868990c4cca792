"""Pack documents into training sequences using best-fit decreasing (Ding et al. 2024).

Only documents longer than a sequence are split. Pieces are hash-partitioned into shards, so every
shard has the same length distribution as the corpus, and Spark sorts each shard by length. Each
task then packs its pieces in one streaming pass, keeping only the open sequences' ids in memory.

``ids`` is a binary column of little-endian uint32 values: ``np.frombuffer(ids, TOKEN_ID_DTYPE)``.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faunaflow.llm.batches import (
    Batches,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    buffers_to_strings,
    select_texts,
)
from faunaflow.llm.tokenizing import Vocabulary, encoding
from faunaflow.session import register_module_by_value

register_module_by_value(__name__)

SEQUENCE_TOKENS = 2048
DOCUMENTS_PER_SHARD = 25_000
TEXT_BYTES_PER_SHARD = 128 * 2**20
TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack documents, returning (doc_id, piece, start, length, ids, sequence_id, offset) rows."""
    pieces = split_documents(documents, vocabulary, end_id, capacity)
    return pack_pieces(pieces, compute_num_shards(documents), capacity)


def split_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids). Only a document's first piece can be shorter than
    ``capacity``. A null or empty text yields just ``end_id``. Duplicate rows are each processed,
    extra columns are ignored, and empty input produces empty output.
    """
    tokenize = encoding(documents.sparkSession, vocabulary, end_id)
    return select_texts(documents).mapInArrow(
        lambda batches: (_split_batch(batch, capacity) for batch in tokenize(batches)),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def compute_num_shards(
    documents: DataFrame,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> int:
    """Return the minimum number of shards that meets both the document and byte targets.

    Each shard adds about one sequence of overhead compared with packing in a single shard.
    """
    num_rows, total_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return math.ceil(
        max(
            1, num_rows / documents_per_shard, (total_bytes or 0) / text_bytes_per_shard
        )
    )


def pack_pieces(
    pieces: DataFrame, num_shards: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each (doc_id, piece, length) row a ``sequence_id`` and an ``offset`` in that sequence.

    Other columns pass through. Ties on length are broken by doc_id and piece, so the result depends
    only on the rows and the number of shards. A length that cannot fit raises an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Before packing, sequence_id holds the shard id, which is also the shard's first sequence id.
    sharded_df = pieces.withColumn(
        "sequence_id", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_shards))
    )

    def pack_partition(batches: Batches) -> Batches:
        current_shard, packer = None, None
        for batch in batches:
            shard_ids = batch["sequence_id"].to_numpy()
            placements = []
            for shard, length in zip(shard_ids.tolist(), batch["length"].to_pylist()):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity)
                placements.append(packer.place(length))
            bin_ids, offsets = np.array(placements, np.int64).T
            yield (
                batch.drop_columns(["sequence_id"])
                .append_column(
                    "sequence_id", pa.array(bin_ids * num_shards + shard_ids)
                )
                .append_column("offset", pa.array(offsets))
            )

    return (
        sharded_df.repartitionById(num_shards, F.col("sequence_id").cast("int"))
        .sortWithinPartitions("sequence_id", F.desc("length"), "doc_id", "piece")
        .mapInArrow(
            pack_partition,
            StructType([*sharded_df.schema, *StructType.fromDDL("offset long")]),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into (sequence_id, doc_ids, offsets, ids), with a start offset per piece."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
        )
    )


def _split_batch(batch: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    doc_lengths = batch["ids"].value_lengths().to_numpy()
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (piece_indices + 1) * capacity - (-doc_lengths % capacity)[doc_indices]
    starts = np.maximum(ends - capacity, 0)
    ids = batch["ids"].flatten().to_numpy().astype(TOKEN_ID_DTYPE)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": buffers_to_strings(
                ids, TOKEN_ID_DTYPE.itemsize * counts_to_offsets(ends - starts)
            ).cast(pa.binary()),
        }
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by free space in a segment tree.

    Leaf ``r`` holds ``r`` if some bin has exactly that much free space, otherwise 0. Each internal
    node holds the maximum of its children, so searches and updates take O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bins = 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin it fits in, or a new one; return (bin id, offset)."""
        if not length or not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into {self.capacity}"
            )
        if self._most_room[1] >= length:
            free_space = self._tightest(length)
            bin_id = self._with_room[free_space].pop()
            self._update(free_space)
        else:
            free_space, bin_id = self.capacity, self.bins
            self.bins += 1
        if free_space > length:
            self._with_room[free_space - length].append(bin_id)
            self._update(free_space - length)
        return bin_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )
