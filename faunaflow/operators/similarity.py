"""Exact Jaccard similarity join over sets represented as distinct (owner, item) rows.

Uses prefix filtering (Bayardo et al. 2007; Wang et al. 2012). When every set is sorted by ascending
item frequency, the first few items that two similar sets share must fall in both prefixes. Only
sets with overlapping prefixes are compared, so frequent items outside them generate no candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.joins import tiled_join, join_summary, union_all
from faunaflow.operators.positions import with_row_index
from faunaflow.session import run_concurrently
from faunaflow.storage.scratch import materialize

# Number of shared prefix items required for a candidate pair.
SIGNATURE_SIZE = 3
# Sets up to this size are handled as arrays, and larger ones as rows.
ARRAY_LIMIT = 64


def find_similar_sets(
    links_df: DataFrame,
    owner_col: str,
    item_col: str,
    threshold: Fraction,
    min_size: int,
    array_limit: int = ARRAY_LIMIT,
) -> DataFrame:
    """Return one (owner_a, owner_b, shared, jaccard) row per pair at or above ``threshold``."""
    if not 0 < threshold <= 1 or min_size * threshold <= SIGNATURE_SIZE - 1:
        raise ValueError(
            f"the threshold and minimum size must imply {SIGNATURE_SIZE} shared items"
        )
    links_df = links_df.select(owner_col, item_col).toDF("owner", "item")
    owners_df = materialize(_with_representatives(links_df, min_size))
    representatives_df = owners_df.filter("owner = original")
    item_counts_df = links_df.groupBy("item").agg(F.count("*").alias("holders"))
    members_df = materialize(
        join_summary(
            links_df.join(representatives_df.select("owner", "size"), "owner"),
            item_counts_df,
            "item",
        )
    )

    small_sets_df = members_df.filter(F.col("size") <= array_limit)
    large_sets_df = members_df.filter(F.col("size") > int(array_limit * threshold))
    overlap_dfs = run_concurrently(
        links_df.sparkSession,
        [
            lambda: _small_set_overlaps(small_sets_df, threshold),
            lambda: _large_set_overlaps(large_sets_df, threshold, array_limit),
        ],
    )
    similar_df = (
        union_all(overlap_dfs)
        .selectExpr(
            "owner_a", "owner_b", "shared", "size_a + size_b - shared AS either"
        )
        .filter(_meets_threshold(F.col("shared"), threshold, F.col("either")))
    )
    identical_df = representatives_df.filter("copies > 1").selectExpr(
        "owner AS owner_a", "owner AS owner_b", "size AS shared", "size AS either"
    )
    return _expand_duplicate_pairs(
        materialize(similar_df.unionByName(identical_df)), owners_df
    )


def _with_representatives(links_df: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set ``size``, representative (``original``) and number of ``copies``.

    Only one representative per distinct set is compared, so duplicates cost no more than the pairs
    they output. Identical sets are detected by their size and a 128-bit fingerprint.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2))
    sets_df = (
        links_df.groupBy("owner")
        .agg(F.count("*").alias("size"), F.array(*hashes).alias("fingerprint"))
        .filter(F.col("size") >= min_size)
    )
    representatives_df = sets_df.groupBy("size", "fingerprint").agg(
        F.min("owner").alias("original"), F.count("*").alias("copies")
    )
    return join_summary(sets_df, representatives_df, ["size", "fingerprint"]).drop(
        "fingerprint"
    )


def _expand_duplicate_pairs(pairs_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of all the owners they represent."""
    for side in "ab":
        duplicates_df = owners_df.selectExpr(
            f"original AS owner_{side}", f"owner AS copy_{side}"
        )
        pairs_df = tiled_join(pairs_df, duplicates_df, [f"owner_{side}"])
    return pairs_df.filter("owner_a <> owner_b OR copy_a < copy_b").selectExpr(
        "least(copy_a, copy_b) AS owner_a",
        "greatest(copy_a, copy_b) AS owner_b",
        "shared",
        "shared / either AS jaccard",
    )


def _small_set_overlaps(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute small-set overlaps, joining on combinations of ``SIGNATURE_SIZE`` prefix items."""
    items_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "item")))[
        "item"
    ]
    sets_df = materialize(
        members_df.groupBy("owner", "size").agg(items_by_frequency.alias("items"))
    )

    def build_signatures(side: str, max_unshared: Column) -> DataFrame:
        combinations_df = sets_df.withColumns(
            {"pick_0": F.lit(0), "spare": max_unshared.cast("int")}
        )
        for n in range(1, SIGNATURE_SIZE + 1):
            positions_expr = f"sequence(pick_{n - 1} + 1, spare + {n})"
            combinations_df = combinations_df.selectExpr(
                "*", f"explode({positions_expr}) AS pick_{n}"
            )
        signature_items = (
            F.element_at("items", F.col(f"pick_{n}"))
            for n in range(1, SIGNATURE_SIZE + 1)
        )
        signatures_df = combinations_df.select(
            F.xxhash64(*signature_items), "owner", "size"
        )
        return signatures_df.toDF("signature", f"owner_{side}", f"size_{side}")

    smaller_df, larger_df = (
        build_signatures(side, max_unshared)
        for side, max_unshared in _max_unshared_items(threshold).items()
    )
    candidates_df = tiled_join(smaller_df, larger_df, ["signature"]).filter(
        _is_candidate(threshold)
    )
    return (
        candidates_df.select("owner_a", "owner_b")
        .distinct()
        .join(sets_df.toDF("owner_a", "size_a", "items_a"), "owner_a")
        .join(sets_df.toDF("owner_b", "size_b", "items_b"), "owner_b")
        .withColumn(
            "shared", F.expr("bigint(array_size(array_intersect(items_a, items_b)))")
        )
        .drop("items_a", "items_b")
    )


def _large_set_overlaps(
    members_df: DataFrame, threshold: Fraction, array_limit: int
) -> DataFrame:
    """Compute overlaps involving a large set, using joins to avoid collecting sets into arrays."""
    ranked_df = with_row_index(members_df, ["holders", "item"], by=["owner"])
    smaller_df, larger_df = (
        ranked_df.filter(F.col("pos") < max_unshared + SIGNATURE_SIZE)
        .select("item", "owner", "size")
        .toDF("item", f"owner_{side}", f"size_{side}")
        for side, max_unshared in _max_unshared_items(threshold).items()
    )
    pair_cols = ["owner_a", "size_a", "owner_b", "size_b"]
    prefix_matches_df = tiled_join(
        smaller_df, larger_df.filter(F.col("size_b") > array_limit), ["item"]
    )
    match_counts_df = (
        prefix_matches_df.filter(_is_candidate(threshold)).groupBy(*pair_cols).count()
    )
    owner_items_df = members_df.select("owner", "item")
    return (
        match_counts_df.filter(F.col("count") >= SIGNATURE_SIZE)
        .join(owner_items_df.toDF("owner_a", "item"), "owner_a")
        .join(owner_items_df.toDF("owner_b", "item"), ["owner_b", "item"])
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
    )


def _max_unshared_items(threshold: Fraction) -> dict[str, Column]:
    """Return the maximum unshared item count for the smaller set ``a`` and the larger set ``b``."""
    unshared_ratios = {"a": (1 - threshold) / (1 + threshold), "b": 1 - threshold}
    return {
        side: F.expr(f"size * {ratio.numerator} DIV {ratio.denominator}")
        for side, ratio in unshared_ratios.items()
    }


def _is_candidate(threshold: Fraction) -> Column:
    is_ordered = F.expr("size_a < size_b OR size_a = size_b AND owner_a < owner_b")
    return is_ordered & _meets_threshold(F.col("size_a"), threshold, F.col("size_b"))


def _meets_threshold(
    numerator: Column, threshold: Fraction, denominator: Column
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator
