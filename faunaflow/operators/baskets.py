"""Co-occurrence counts and frequent itemsets. ``links`` must be distinct (basket, item) rows."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.joins import TILE_SIZE, tiled_join
from faunaflow.session import estimate_partitions
from faunaflow.storage.scratch import materialize

BASKETS_PER_PART = 100_000
PAIRS_PER_TASK = 1_500_000


def co_occurrences(
    links: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    tile_size: int = TILE_SIZE,
    part_size: int = BASKETS_PER_PART,
) -> DataFrame:
    """Return exact (item_a, item_b, support, support_a, support_b) for frequent item pairs.

    Items below ``min_support`` are pruned first. Among baskets larger than ``tile_size``, the
    ``min_support - 1`` largest are never expanded, since they cannot make a pair frequent on their
    own. Their counts are added afterwards to the pairs from the other baskets. Any remaining large
    baskets are split into tiles across tasks.

    Each pair is keyed by its less frequent item, which is shuffled with the list of more frequent
    items in each basket. Infrequent pairs, the vast majority, are therefore generated and filtered
    out within a single task. Items in more than ``part_size`` baskets are salted, and their partial
    counts are summed afterwards.
    """
    basket_sizes = materialize(links.groupBy(basket_col).count().dropna())
    is_large = F.col("count") > tile_size
    large_baskets = basket_sizes.filter(is_large)
    largest_ids = [
        row[0]
        for row in large_baskets.orderBy(F.desc("count"), basket_col).take(min_support)
    ]
    deferred_ids = largest_ids[: min_support - 1]
    is_deferred = F.col(basket_col).isin(deferred_ids)
    frequent_items = materialize(
        links.groupBy(item_col)
        .agg(
            F.count("*").alias("support"),
            F.collect_list(F.when(is_deferred, F.col(basket_col))).alias("aside"),
        )
        .filter(F.col("support") >= min_support)
    )
    entries = (
        links.filter(F.isnotnull(basket_col) & ~is_deferred)
        .join(frequent_items, item_col)
        .select(
            basket_col,
            F.struct("support", F.col(item_col).alias("item")).alias("entry"),
        )
    )
    if largest_ids == deferred_ids:
        paired = _with_paired_items(entries, basket_col)
    else:
        tiled = _with_paired_items_tiled(
            entries.join(large_baskets, basket_col, "left_semi"), basket_col, tile_size
        )
        paired = _with_paired_items(
            entries.join(large_baskets, basket_col, "left_anti"), basket_col
        ).unionByName(tiled)

    num_pairs = (
        basket_sizes.filter(~is_deferred)
        .selectExpr("sum(count * (count - 1) div 2)")
        .first()[0]
    )
    num_salts = F.ceil(F.col("entry.support") / part_size)
    salt = (
        F.when(num_salts > 1, F.pmod(F.xxhash64(basket_col), num_salts) + 1)
        .otherwise(0)
        .alias("part")
    )
    is_candidate = F.col("count") >= min_support - len(deferred_ids)
    pair_counts = (
        paired.select("entry.item", salt, "partners")
        .repartition(
            estimate_partitions(links.sparkSession, num_pairs or 0, PAIRS_PER_TASK),
            "item",
            "part",
        )
        .select("item", "part", F.explode("partners").alias("partner"))
        .groupBy("item", "part", "partner")
        .count()
        .filter(is_candidate | (F.col("part") > 0))
        .selectExpr(
            "least(item, partner) AS item_a",
            "greatest(item, partner) AS item_b",
            "count",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("count"))
        .filter(is_candidate)
    )
    return (
        pair_counts.join(
            frequent_items.toDF("item_a", "support_a", "aside_a"), "item_a"
        )
        .join(frequent_items.toDF("item_b", "support_b", "aside_b"), "item_b")
        .withColumn(
            "support", F.expr("count + array_size(array_intersect(aside_a, aside_b))")
        )
        .filter(F.col("support") >= min_support)
        .select("item_a", "item_b", "support", "support_a", "support_b")
    )


def frequent_itemsets(
    links: DataFrame,
    basket_col: str,
    item_col: str,
    min_count: int,
    min_fraction: Fraction,
) -> DataFrame:
    """Return (items, support) for all frequent itemsets, using parallel FP-growth.

    Infrequent items are pruned before baskets are aggregated. This bounds each basket at
    (mean basket size / ``min_fraction``) items, regardless of its original size.
    """
    num_baskets = links.select(basket_col).distinct().count()
    min_support = max(min_count, math.ceil(num_baskets * min_fraction))
    frequent_items = materialize(
        links.groupBy(item_col).count().filter(F.col("count") >= min_support)
    )
    pruned_baskets = materialize(
        links.join(frequent_items, item_col, "left_semi")
        .groupBy(basket_col)
        .agg(F.collect_list(item_col).alias("items"))
        .drop(basket_col)
    )
    # FPGrowth uses ceil(minSupport * row count); subtract 0.5 so it rounds to the exact threshold.
    support_fraction = (min_support - 0.5) / max(pruned_baskets.count(), min_support)
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    model = FPGrowth(minSupport=support_fraction, numPartitions=parallelism).fit(
        pruned_baskets
    )
    return model.freqItemsets.toDF("items", "support")


def _with_paired_items(entries: DataFrame, basket_col: str) -> DataFrame:
    """Add a ``partners`` array of the items that sort after each ``entry`` in its basket."""
    return (
        entries.repartition(basket_col)
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .withColumn("items", F.col("entries.item"))
        .select(basket_col, "items", F.posexplode("entries").alias("pos", "entry"))
        .filter("pos + 1 < array_size(items)")
        .select(
            basket_col,
            "entry",
            F.expr("slice(items, pos + 2, array_size(items)) AS partners"),
        )
    )


def _with_paired_items_tiled(
    entries: DataFrame, basket_col: str, tile_size: int
) -> DataFrame:
    """Like ``_with_paired_items``, for baskets too large for one task. Emits one pair per row."""
    entries = materialize(entries)
    pairs = tiled_join(
        entries, entries.toDF(basket_col, "other"), [basket_col], tile_size
    )
    return pairs.filter("entry < other").select(
        basket_col, "entry", F.expr("array(other.item) partners")
    )
