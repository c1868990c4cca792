"""Near-duplicate clustering with LSH banding, odd-sketch screening and exact verification.

LSH buckets with the same first member (smallest id) are merged into one candidate group, so
documents that share many bands are compared only a few times. Three steps then reduce the work:

1. Deduplicate documents with identical shingle sets.
2. Compare each member of a candidate group with the first member only. This connects most of a
   near-duplicate cluster in linear time.
3. Screen all remaining pairs within a group that step 2 left in different components. The pairs
   are processed in tiles of bounded size, so buckets never need to be capped.

Only pairs that pass screening are compared exactly. Each text is shuffled once per partner block.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.batches import (
    Batches,
    to_list_array,
    run_offsets,
    split_batches_by_text_size,
    select_texts,
    align_batches_to_groups,
)
from faunaflow.llm.minhash import HASH_BATCH_BYTES, MinHash, sketch_distance
from faunaflow.operators.graphs import connected_components
from faunaflow.operators.joins import join_summary
from faunaflow.session import register_module_by_value
from faunaflow.storage.scratch import materialize, materialized

register_module_by_value(__name__)

TILE_SIZE = 256
# A block has TILE_SIZE slots, which at this slot size hold 64 MB of shingle sets in total.
SHINGLES_PER_SLOT = 2**15
PARTNER_COUNT_THRESHOLD = 8


@materialized
def near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each ``doc_id`` in ``documents``.

    ``component_id`` is the smallest id in a connected component of the near-duplicate graph, and
    that document is marked ``kept``. A null or blank ``text`` has no shingles and forms a singleton
    component. Rows that share an id are deduplicated by deterministically choosing one text. Rows
    with a null id and extra columns are ignored, and empty input returns an empty result.
    """
    texts = (
        select_texts(documents)
        .filter("doc_id IS NOT NULL")
        .withColumn("hash", F.xxhash64("text"))
    )
    by_doc_id = minhash.sketch(texts).groupBy("doc_id")
    sketches = materialize(
        by_doc_id.agg(F.min_by(F.struct("*"), "hash").alias("chosen")).select(
            "chosen.*"
        )
    )
    exact_duplicates = materialize(_find_identical_shingle_sets(sketches))
    deduplicated = sketches.filter("n_shingles > 0").join(
        exact_duplicates, "doc_id", "left_anti"
    )
    members = materialize(_find_candidate_groups(deduplicated))
    candidates = materialize(
        assign_blocks(
            members,
            sketches.select("doc_id", "hash", "n_shingles", "sketch"),
            tile_size,
        )
        .join(texts, ["doc_id", "hash"])
        .dropDuplicates(["doc_id", "hash"])
    )

    singletons = candidates.withColumn("component", F.col("doc_id"))
    first_pairs = _screen_against_first(members, candidates, minhash)
    initial_components = connected_components(
        _verify_candidates(first_pairs, singletons, minhash, tile_size)
    )

    clustered = _with_components(candidates, initial_components)
    cross_pairs = _screen_across_components(members, clustered, minhash, tile_size)
    components = connected_components(
        initial_components.union(
            _verify_candidates(cross_pairs, clustered, minhash, tile_size)
        )
    )

    nodes = sketches.join(exact_duplicates, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(original, doc_id) AS node"
    )
    return (
        nodes.join(components, "node", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(component, node) AS component_id")
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one row per component, as chosen by ``near_duplicates``, with all input columns."""
    kept_ids = near_duplicates(documents, minhash).filter("kept").select("doc_id")
    rows = select_texts(documents, with_row=True).selectExpr(
        "doc_id", "xxhash64(text) AS hash", "row"
    )
    by_doc_id = rows.join(kept_ids, "doc_id", "left_semi").groupBy("doc_id")
    return by_doc_id.agg(F.min_by("row", "hash").alias("row")).select("row.*")


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return (doc_id, original) for documents with the same shingle set as one with a smaller id."""
    fingerprints = sketches.filter("n_shingles > 0").select("doc_id", "fingerprint")
    originals = _min_id_per_duplicate_group(fingerprints, "fingerprint", "original")
    return (
        join_summary(fingerprints, originals, "fingerprint")
        .filter("doc_id <> original")
        .drop("fingerprint")
    )


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return distinct (doc_id, first_id) pairs for LSH buckets with more than one document."""
    buckets = sketches.select(F.explode("buckets").alias("bucket"), "doc_id")
    members = join_summary(
        buckets, _min_id_per_duplicate_group(buckets, "bucket", "first_id"), "bucket"
    )
    return members.drop("bucket").distinct()


def _min_id_per_duplicate_group(df: DataFrame, key: str, output_col: str) -> DataFrame:
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias(output_col), F.count("*").alias("size")
    )
    return groups.filter("size > 1").drop("size")


def assign_blocks(members: DataFrame, sketches: DataFrame, tile_size: int) -> DataFrame:
    """Return each member's sketch with its ``hub`` (smallest group id) and ``block`` in that hub.

    Long texts occupy multiple slots, so that a block's full shingle sets fit in one task's memory.
    """
    hubs = (
        members.groupBy("doc_id")
        .agg(F.min("first_id").alias("hub"))
        .join(sketches, "doc_id")
    )
    slot_count = F.sum(F.ceil(F.col("n_shingles") / SHINGLES_PER_SLOT)).alias("places")
    with_counts = join_summary(hubs, hubs.groupBy("hub").agg(slot_count), "hub")
    return with_counts.withColumn(
        "block", F.xxhash64("hub", _hash_slot("places", tile_size))
    ).drop("places")


def _hash_slot(count_col: str, tile_size: int) -> Column:
    """Assign each document to one of ``ceil(count_col / tile_size)`` hash partitions.

    Partitions are ranges of a single hash, so co-located documents mostly stay together when the
    count changes.
    """
    hash32 = F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
    return F.shiftright(hash32 * F.ceil(F.col(count_col) / tile_size), 32)


def _with_components(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's ``component`` and ``weight`` (the size of that component)."""
    with_counts = join_summary(
        components, components.groupBy("component").count(), "component"
    )
    assignments = materialize(with_counts.withColumnRenamed("node", "doc_id"))
    return candidates.join(assignments, "doc_id", "left").withColumns(
        {
            "component": F.coalesce("component", "doc_id"),
            "weight": F.coalesce("count", F.lit(1)),
        }
    )


def _screen_against_first(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Screen each document against the first member of each of its groups by sketch distance.

    Returns the passing pairs as (doc_id, block, partners).
    """
    first_members = candidates.selectExpr(
        "doc_id AS first_id", "sketch AS first_sketch", "block"
    )
    return (
        members.filter("doc_id <> first_id")
        .join(candidates.select("doc_id", "sketch"), "doc_id")
        .join(first_members, "first_id")
        .filter(sketch_distance("sketch", "first_sketch") <= minhash.max_distance)
        .select("doc_id", "block", F.array("first_id").alias("partners"))
    )


def _screen_across_components(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    """Screen each document against group members in larger components by sketch distance.

    Returns the passing pairs as (doc_id, block, partners). Each group's comparison matrix is split
    into tiles. Its columns are all members and its rows are only those outside the largest
    component, so a group that is already a single component needs no comparisons.
    """
    assignments = members.join(
        candidates.select("doc_id", "weight", "component"), "doc_id"
    )
    group_stats = (
        assignments.groupBy("first_id", "weight", "component")
        .count()
        .groupBy("first_id")
        .agg(
            F.max(F.struct("weight", "component", "count")).alias("heaviest"),
            F.sum("count").alias("members"),
        )
        .withColumn("outsiders", F.expr("members - heaviest.count"))
        .filter("outsiders > 0")
    )
    unresolved = materialize(join_summary(assignments, group_stats, "first_id"))

    def assign_tiles(
        df: DataFrame, axis: str, other_axis: str, is_probe: bool
    ) -> DataFrame:
        index = _hash_slot(axis, tile_size).alias(axis)
        other_indices = F.sequence(F.lit(0), F.ceil(F.col(other_axis) / tile_size) - 1)
        tiled = df.select(
            "doc_id", "first_id", index, F.explode(other_indices).alias(other_axis)
        )
        tile = F.xxhash64("first_id", "outsiders", "members").alias("tile")
        return tiled.select("doc_id", "first_id", tile, F.lit(is_probe).alias("probes"))

    probe_side = unresolved.filter("component <> heaviest.component")
    return (
        assign_tiles(unresolved, "members", "outsiders", is_probe=False)
        .union(assign_tiles(probe_side, "outsiders", "members", is_probe=True))
        .join(candidates.drop("text", "hash"), "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "probes")
        .mapInArrow(
            lambda batches: (
                _screen(tiles, minhash)
                for tiles in align_batches_to_groups(batches, "tile")
            ),
            "doc_id long, block long, partners array<long>",
        )
    )


def _screen(tiles: pa.RecordBatch, minhash: MinHash) -> pa.RecordBatch:
    col_names = ("doc_id", "first_id", "hub", "block", "n_shingles", "probes")
    ids, group_ids, hubs, blocks, sizes, is_probe = (
        np.asarray(tiles[name]) for name in col_names
    )
    sketches = (
        tiles["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(tiles), -1)
    )
    components = np.stack([tiles["weight"], tiles["component"]], axis=1)
    ranks = np.unique(components, axis=0, return_inverse=True)[1]
    min_sizes = np.floor(sizes * minhash.threshold)
    max_distance = minhash.max_distance

    screened_pairs = []
    for start, end in pairwise(run_offsets(tiles["tile"].to_numpy())):
        probe_start = end - np.count_nonzero(is_probe[start:end])
        columns = np.s_[start:probe_start]
        rows = np.s_[probe_start:end, None]
        size_filter = (sizes[columns] >= min_sizes[rows]) & (
            sizes[rows] >= min_sizes[columns]
        )
        # Documents with the same hub are compared in that hub's group, so skip them in other groups.
        group_filter = (hubs[columns] != hubs[rows]) | (hubs[rows] == group_ids[rows])
        is_candidate = (ranks[columns] > ranks[rows]) & size_filter & group_filter
        pairs = np.argwhere(is_candidate) + (probe_start, start)
        distances = np.bitwise_count(sketches[pairs[:, 0]] ^ sketches[pairs[:, 1]]).sum(
            axis=1
        )
        screened_pairs.append(pairs[distances <= max_distance])

    probe_idx, partner_idx = np.concatenate(screened_pairs).T
    sort_order = np.lexsort([blocks[partner_idx], probe_idx])
    probe_idx = probe_idx[sort_order]
    partner_idx = partner_idx[sort_order]
    offsets = run_offsets(probe_idx, blocks[partner_idx])
    return pa.record_batch(
        {
            "doc_id": ids[probe_idx[offsets[:-1]]],
            "block": blocks[partner_idx[offsets[:-1]]],
            "partners": to_list_array(offsets, ids[partner_idx]),
        }
    )


def _verify_candidates(
    screened_pairs: DataFrame, candidates: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    """Return component edges connecting all screened pairs that pass the exact Jaccard check.

    Each task holds one block's shingle sets in memory (the build side) and streams a bounded
    subset of the probe side against them.
    """
    partners = F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners")
    merged = materialize(screened_pairs.groupBy("doc_id", "block").agg(partners))
    with_counts = join_summary(merged, merged.groupBy("block").count(), "block")
    tile = F.xxhash64("block", _hash_slot("count", tile_size)).alias("tile")
    probe_side = with_counts.select(tile, "doc_id", "partners")
    build_side = (
        probe_side.groupBy("tile")
        .agg(partners)
        .selectExpr("tile", "explode(partners) AS doc_id")
    )
    return (
        probe_side.unionByName(build_side, allowMissingColumns=True)
        .join(candidates.select("doc_id", "component", "text"), "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", F.col("partners").isNotNull(), "doc_id")
        .mapInArrow(
            lambda batches: _link_verified_pairs(batches, minhash), "a long, b long"
        )
    )


def _link_verified_pairs(batches: Batches, minhash: MinHash) -> Batches:
    current_tile, verifier = None, None
    for batch in split_batches_by_text_size(batches, HASH_BATCH_BYTES):
        edges = []
        shingle_sets = minhash.shingle_sets(batch["text"])
        columns = (
            batch[name].to_pylist()
            for name in ("tile", "doc_id", "component", "partners")
        )
        for tile, doc_id, src, partners, shingles in zip(*columns, shingle_sets):
            if tile != current_tile:
                current_tile, verifier = tile, BlockVerifier(minhash)
            if partners is None:
                verifier.hold(doc_id, src, shingles)
            else:
                edges += [
                    {"a": src, "b": dst}
                    for dst in verifier.link(src, shingles, partners)
                ]
        if edges:
            yield pa.RecordBatch.from_pylist(edges)


class BlockVerifier:
    """Verifies candidates against one block's shingle sets, merging components with union-find."""

    def __init__(self, minhash: MinHash):
        self._minhash = minhash
        self._components: dict[int, int] = {}
        self._sets: dict[int, np.ndarray] = {}
        self._parents: dict[int, int] = {}

    def hold(self, doc_id: int, component: int, shingles: np.ndarray) -> None:
        self._components[doc_id], self._sets[doc_id] = component, shingles

    def link(
        self, component: int, shingles: np.ndarray, partners: list[int]
    ) -> Iterator[int]:
        """Merge and yield the components of near-duplicate partners that are not yet connected.

        The overlap with the block's union is an upper bound on the overlap with any one partner.
        This prunes most comparisons for a text that narrowly misses a large duplicate cluster.
        """
        max_overlap = len(shingles)
        if len(partners) > PARTNER_COUNT_THRESHOLD:
            nearest = self._union.take(
                np.searchsorted(self._union, shingles), mode="clip"
            )
            max_overlap = int(np.count_nonzero(nearest == shingles))
        for doc_id in sorted(partners):
            partner_component = self._components[doc_id]
            partner_shingles = self._sets[doc_id]
            if (
                self._minhash.suffices(
                    max_overlap, len(shingles) + len(partner_shingles)
                )
                and self._root(component) != self._root(partner_component)
                and self._minhash.are_near(shingles, partner_shingles)
            ):
                self._parents[self._root(component)] = self._root(partner_component)
                yield partner_component

    @cached_property
    def _union(self) -> np.ndarray:
        return np.sort(np.concatenate(list(self._sets.values())))

    def _root(self, component: int) -> int:
        while (parent := self._parents.get(component, component)) != component:
            self._parents[component] = self._parents.get(parent, parent)
            component = parent
        return component
