"""Feature-voting classifier for creatures.

The move vocabulary grows with the catalogue, so the model is stored as a table in which each
feature votes for every label it co-occurs with. Fitting is a grouped count. For prediction,
creatures are hash-partitioned into blocks, and each block is cogrouped with one copy of the model
rows for its features. Votes are summed within the block, which avoids generating a row for each
(creature, label) pair.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.schemas import LONG, struct_of
from faunaflow.session import estimate_partitions, register_module_by_value

register_module_by_value(__name__)

# Pseudocount that shrinks a rare feature's label distribution toward the prior.
SMOOTHING = 10
# Votes are integer multiples of this unit, so their sums do not depend on row order.
VOTE_UNIT = 1e-9
FEATURES_PER_BLOCK = 1_000_000
VOTES_PER_STEP = 200_000


def collect_features_by_creature(features: DataFrame) -> DataFrame:
    """Aggregate (creature_id, feature) rows into an array of distinct ``features`` per creature."""
    grouped = features.repartition("creature_id").groupBy("creature_id")
    return grouped.agg(F.collect_set("feature").alias("features"))


def predict_labels(
    creatures: DataFrame, block_size: int = FEATURES_PER_BLOCK
) -> DataFrame:
    """Replace ``labels`` with the ``label`` that scores highest on each creature's features.

    ``creatures`` is read several times. It must have creature_id and two arrays of distinct
    integers: ``features`` and ``labels``, the latter null for rows excluded from training. A
    feature's vote is P(label | feature) - P(label). Using a difference rather than a ratio stops a
    single outlier from inflating a rare label's score. A creature's own labels are excluded from
    the votes it receives (leave-one-out). Creatures with no votes get a null label.
    """
    total_features, num_labelled = creatures.agg(
        F.sum(F.array_size("features")), F.count("labels")
    ).first()
    counts_df = (
        creatures.select(F.explode("labels").alias("label"))
        .dropna()
        .groupBy("label")
        .count()
    )
    labels, counts = np.array(sorted(counts_df.collect()), np.int64).reshape(-1, 2).T
    if not len(labels):
        return creatures.drop("labels").withColumn("label", F.lit(None).cast(LONG))
    num_blocks = estimate_partitions(
        creatures.sparkSession, total_features or 0, block_size
    )

    def partition_by_block(df: DataFrame) -> DataFrame:
        block_id = F.pmod(F.xxhash64("creature_id"), F.lit(num_blocks)).cast("int")
        return df.withColumn("block", block_id).repartitionById(num_blocks, "block")

    def predict_block(block: pa.Table, model: pa.Table) -> pa.Table:
        best_idx = _winners(block, model, labels, counts / num_labelled)
        predictions = pa.array(labels[best_idx], mask=best_idx < 0)
        return block.drop_columns(["labels", "block"]).append_column(
            "label", predictions
        )

    block_features = (
        partition_by_block(creatures)
        .select("block", F.explode("features").alias("feature"))
        .distinct()
    )
    block_models = block_features.join(
        _fit(creatures, labels), "feature"
    ).repartitionById(num_blocks, "block")
    cogrouped = (
        partition_by_block(creatures)
        .groupBy("block")
        .cogroup(block_models.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        predict_block, struct_of(creatures.drop("labels").schema, label=LONG)
    )


def _fit(creatures: DataFrame, labels: np.ndarray) -> DataFrame:
    """Count feature-label co-occurrences, returning (feature, holders, tallies).

    ``holders`` is the number of labelled creatures with the feature. Each element of ``tallies``
    packs a label's count and its index in ``labels`` into one integer.
    """
    label_lookup = pa.table({"label": labels, "place": np.arange(len(labels))})
    return (
        creatures.select("features", F.posexplode("labels").alias("nth", "label"))
        .join(
            F.broadcast(creatures.sparkSession.createDataFrame(label_lookup)), "label"
        )
        .select("nth", "place", F.explode("features").alias("feature"))
        .groupBy("feature", "place")
        .agg(F.count("*").alias("count"), F.expr("count_if(nth = 0) AS holders"))
        .groupBy("feature")
        .agg(
            F.sum("holders").alias("holders"),
            F.expr(f"collect_list(count * {len(labels)} + place) AS tallies"),
        )
    )


def _winners(
    block: pa.Table, model: pa.Table, labels: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Return the index of each creature's top-scoring label, or -1 if it has no votes.

    Ties are broken by the highest index.
    """
    tallies = model["tallies"].combine_chunks()
    support = model["holders"].to_numpy()
    weights = (1 / (support + SMOOTHING) / VOTE_UNIT).astype(np.int64)
    creature_idx, feature_idx = _lookup_indices(
        block["features"], model["feature"].combine_chunks()
    )
    own_votes = np.bincount(creature_idx, weights[feature_idx], len(block))
    total_votes = np.bincount(
        creature_idx, (weights * support)[feature_idx], len(block)
    )
    own_rows, own_label_idx = _lookup_indices(block["labels"], pa.array(labels))
    own_keys = own_rows * len(labels) + own_label_idx

    lengths = pc.list_value_length(tallies).to_numpy()[feature_idx]
    num_batches = math.ceil(lengths.sum() / VOTES_PER_STEP)
    bounds = np.unique(
        creature_idx.searchsorted(
            np.linspace(0, len(block), num_batches + 1, dtype=np.int64)
        )
    )
    best_idx = np.full(len(block), -1)
    best_scores = np.full(len(block), -np.inf)
    for batch in map(slice, bounds, bounds[1:]):
        counts, label_idx = np.divmod(
            tallies.take(feature_idx[batch]).flatten().to_numpy(), len(labels)
        )
        keys, votes = _sum_by_key(
            (creature_idx[batch] * len(labels)).repeat(lengths[batch]) + label_idx,
            weights[feature_idx[batch]].repeat(lengths[batch]) * counts,
        )
        rows, label_idx = np.divmod(keys, len(labels))
        is_own_label = np.isin(
            keys, own_keys[slice(*own_rows.searchsorted([rows[0], rows[-1] + 1]))]
        )
        scores = (
            votes
            - total_votes[rows] * priors[label_idx]
            - own_votes[rows] * is_own_label
        )
        np.maximum.at(best_scores, rows, scores)
        is_best = scores == best_scores[rows]
        np.maximum.at(best_idx, rows[is_best], label_idx[is_best])
    return best_idx


def _lookup_indices(
    lists: pa.ChunkedArray, values: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and ``values`` index of each list element found in ``values``."""
    lists = lists.combine_chunks()
    value_indices = pc.index_in(lists.flatten(), values)
    row_indices = pc.list_parent_indices(lists).filter(value_indices.is_valid())
    return row_indices.to_numpy(), value_indices.drop_null().to_numpy()


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct keys and their sums. Values must be positive. Dense keys skip the sort."""
    min_key = keys.min()
    if keys.max() - min_key > 8 * len(keys):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(inverse, values)
    sums = np.bincount(keys - min_key, values)
    nonzero_bins = np.flatnonzero(sums > 0)
    return nonzero_bins + min_key, sums[nonzero_bins]
