"""Compare generic operators with brute-force results on data with skewed keys, ties and nulls."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from faunaflow.operators.baskets import co_occurrences, frequent_itemsets
from faunaflow.operators.flatten import flatten_range
from faunaflow.operators.gaps import neighbour_gaps
from faunaflow.operators.graphs import bipartite_pagerank, connected_components
from faunaflow.operators.joins import tiled_join, lookup_key, anti_join_existing
from faunaflow.operators.keys import assign_surrogate_keys, first_per_key, last_per_key
from faunaflow.operators.positions import (
    PARTITION_COLUMN,
    sort_into_partitions,
    with_row_index,
)
from faunaflow.operators.similarity import find_similar_sets
from faunaflow.operators.skyline import skyline
from faunaflow.operators.versions import collapse_runs, latest_version
from tests.support import assert_rows_equal, configured, make_df, measured


@pytest.fixture
def rng() -> random.Random:
    return random.Random(3)


def make_links_df(spark, baskets: list[set[int]]):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_df(spark, rows, "basket long, item long")


def test_row_index_for_group_spanning_many_partitions(spark, many_slices, rng):
    rows = [(rng.choice("aaaaabc"), n) for n in rng.sample(range(10_000), 500)]
    df = make_df(spark, rows, "key string, n long")
    partitioned_df = sort_into_partitions(df, ["key", "n"])
    assert (
        partitioned_df.filter("key = 'a'").select(PARTITION_COLUMN).distinct().count()
        > 3
    )
    groups = {key: sorted(n for k, n in rows if k == key) for key in "abc"}
    assert_rows_equal(
        with_row_index(df, ["n"], by=["key"], size="size"),
        [(key, n, groups[key].index(n), len(groups[key])) for key, n in rows],
    )


def test_surrogate_keys_are_consecutive_after_existing_max(spark, many_slices):
    names = [f"name {n:03}" for n in range(200)]
    new_df = make_df(spark, [(name,) for name in reversed(names)], "name string")
    for existing_rows, first_key in (([], 1), ([(3,), (2**40,)], 2**40 + 1)):
        keyed_df = assign_surrogate_keys(
            new_df, make_df(spark, existing_rows, "id long"), "name", "id"
        )
        assert_rows_equal(
            keyed_df, [(name, first_key + n) for n, name in enumerate(names)]
        )


def test_first_and_last_per_key_keep_whole_rows(spark):
    df = make_df(
        spark,
        [(1, 2, "b", None), (1, 1, None, "x")],
        "id long, n long, a string, b string",
    )
    assert_rows_equal(first_per_key(df, ["id"], ["n"]), [(1, None, "x")])
    assert_rows_equal(last_per_key(df, ["id"], ["n"]), [(1, "b", None)])


def test_latest_version_keeps_ties_and_duplicates(spark):
    latest_rows = [(1, 2, "b"), (1, 2, "b"), (1, 2, "c")]
    df = make_df(
        spark,
        [*latest_rows, (1, 1, "a"), (1, None, "d"), (2, None, "e")],
        "id long, v long, x string",
    )
    assert_rows_equal(latest_version(df, "id", "v"), latest_rows)


def test_anti_join_is_null_safe_only_for_nullable_keys(spark):
    incoming_df, existing_df = (
        make_df(spark, [(None,), (n,)], "id long") for n in (1, 2)
    )
    assert_rows_equal(
        anti_join_existing(incoming_df, existing_df, ["id"]), [(None,), (1,)]
    )
    assert_rows_equal(
        anti_join_existing(incoming_df, existing_df, ["id"], nullable=["id"]), [(1,)]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_lookup_drops_unmatched_names_and_fans_out_on_duplicates(
    spark, broadcast_bytes
):
    names_df = make_df(spark, [("a",), ("A",), (None,)], "name string")
    dimension_df = make_df(
        spark, [("a", 1), ("a", 2), (None, 3)], "name string, id long"
    )
    assert_rows_equal(
        lookup_key(names_df, dimension_df, "name", broadcast_bytes),
        [("a", 1), ("a", 2)],
    )


def test_flatten_range_in_steps(spark):
    sizes_df = make_df(spark, [(0,), (1,), (4,), (9,)], "size long")
    expected = [(size, n) for size in (1, 4, 9) for n in range(size)]
    assert_rows_equal(flatten_range(sizes_df, F.col("size"), "n", step=4), expected)


def test_tiled_join_distributes_skewed_key_and_matches_inner_join(spark):
    left_df, right_df = (
        make_df(
            spark,
            [(0 if n < 60 else n // 2, n) for n in range(90)] + [(None, 1)],
            f"key long, {name} long",
        )
        for name in "ab"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_size=8)
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "a", "B", "é"]), st.none() | st.integers(0, 4)
        ),
        min_size=5,
    )
)
def test_neighbour_gaps_match_global_window(spark, rows):
    counts_df = make_df(spark, rows, "name string, n long")
    window = Window.orderBy(F.asc_nulls_last("n"), F.asc_nulls_last("name"))
    differences = [
        F.col("n") - offset_fn("n").over(window) for offset_fn in (F.lag, F.lead)
    ]
    assert_rows_equal(
        neighbour_gaps(counts_df, "n", ["name"]), counts_df.select("*", *differences)
    )


@pytest.mark.parametrize("change_rate", [0, 0.01, 0.6])
def test_runs_are_merged_across_partitions(spark, many_slices, rng, change_rate):
    rows, value = [], None
    for n in range(400):
        value = rng.choice([None, "a", "b"]) if rng.random() < change_rate else value
        rows.append((rng.choice([1, 2, 2, 2, 2, 2, 3]), n // 7, n, value))
    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[3])]
        starts = [run[0][1] for run in runs] + [None]
        for n, run in enumerate(runs):
            expected.append((key, n + 1, run[0][3], starts[n], starts[n + 1], len(run)))
    df = make_df(spark, rows, "id long, time long, n long, x string")
    assert_rows_equal(collapse_runs(df, "id", "time", ["n"], ["x"]), expected)


@pytest.mark.parametrize("wide_baskets", [0, 2, 6])
def test_co_occurrences_with_wide_baskets(spark, rng, wide_baskets):
    sizes = [rng.randint(0, 6) for _ in range(80)] + [35] * wide_baskets
    baskets = [
        set(rng.sample(range(size * 4 if size < 7 else 40), size)) for size in sizes
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_rows_equal(
        co_occurrences(make_links_df(spark, baskets), "basket", "item", 3, tile_size=8),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= 3
        ],
    )


@pytest.mark.parametrize("min_support", [1, 4])
def test_co_occurrences_sum_partial_counts_for_skewed_items(spark, rng, min_support):
    baskets = [{0, *rng.sample(range(30), size)} for size in [3] * 90 + [20] * 5]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_rows_equal(
        co_occurrences(
            make_links_df(spark, baskets),
            "basket",
            "item",
            min_support,
            8,
            part_size=10,
        ),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_support
        ],
    )


def test_infrequent_pairs_are_not_shuffled(spark, rng):
    baskets = [set(rng.sample(range(1500), 40)) for _ in range(300)]
    with measured(spark) as metrics:
        co_occurrences(make_links_df(spark, baskets), "basket", "item", 5).collect()
    assert metrics["shuffled"] < 6 * sum(map(len, baskets))


def test_support_threshold_counts_baskets_without_frequent_items(spark, rng):
    baskets = [set(rng.sample(range(8), 5)) for _ in range(50)] + [
        {n} for n in range(100, 151)
    ]
    itemset_counts = Counter(
        itemset
        for items in baskets
        for size in range(1, 6)
        for itemset in combinations(sorted(items), size)
    )
    itemsets_df = frequent_itemsets(
        make_links_df(spark, baskets), "basket", "item", 2, Fraction(1, 20)
    )
    assert_rows_equal(
        itemsets_df.select(F.sort_array("items"), "support"),
        [(itemset, n) for itemset, n in itemset_counts.items() if n >= 6],
    )


@pytest.mark.parametrize("array_limit", [64, 12, 0])
def test_similar_sets_match_brute_force_jaccard(spark, rng, array_limit):
    base_sets = [
        rng.sample(range(60), size) for size in (5, 6, 9, 10, 12, 13, 15, 20, 30)
    ]
    sets = [
        set(rng.sample(base_set, len(base_set) - rng.randint(0, 2)))
        | set(rng.sample(range(60), rng.randint(0, 2)))
        for base_set in base_sets * 14
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 5 and 5 * len(x & y) >= 4 * len(x | y)
    ]
    assert len(expected) > 100
    pairs_df = find_similar_sets(
        make_links_df(spark, sets), "basket", "item", Fraction(4, 5), 5, array_limit
    )
    assert_rows_equal(pairs_df, expected)


@pytest.mark.parametrize("batch_edges", [1, 20, 1000])
def test_connected_components_of_chain_and_star_graphs(spark, rng, batch_edges):
    chain = rng.sample(range(-40, 40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((129, n) for n in range(100, 129)),
        (2**62, 200),
        (300, 300),
    ]
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_edges)}
    ):
        labels_df = connected_components(make_df(spark, edges * 2, "x long, y long"))
    components = [chain, range(100, 130), [200, 2**62]]
    assert_rows_equal(
        labels_df, [(node, min(nodes)) for nodes in components for node in nodes]
    )


@pytest.mark.parametrize("iterations", [0, 3])
def test_bipartite_pagerank_matches_full_power_iteration(spark, rng, iterations):
    baskets = [{0, *rng.sample(range(12), rng.randint(0, 4))} for _ in range(20)]
    edges = [
        (("basket", n), ("item", item))
        for n, items in enumerate(baskets)
        for item in items
    ]
    directed_edges = edges + [edge[::-1] for edge in edges]
    degrees = Counter(node for node, _ in directed_edges)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(iterations):
        contributions = {
            node: sum(
                scores[src] / degrees[src] for src, dst in directed_edges if dst == node
            )
            for node in scores
        }
        scores = {
            node: 0.2 / len(degrees) + 0.8 * contributions[node] for node in scores
        }
    assert_rows_equal(
        bipartite_pagerank(
            make_links_df(spark, baskets), "item", "basket", iterations, 0.8
        ),
        [
            (node[1], degrees[node], scores[node])
            for node in scores
            if node[0] == "item"
        ],
    )


@pytest.mark.parametrize("block_points", [12, 1000])
def test_skyline_with_anticorrelated_dimensions(spark, rng, block_points):
    points = [
        (a := rng.randint(0, 20), 20 - a + rng.randint(0, 3), rng.randint(0, 2))
        for _ in range(150)
    ]
    points += [(2**62, -5, 0), (2**62 + 1, -5, 0)]
    rows = [(n % 140, *point) for n, point in enumerate(points)] * 2
    expected = {
        row
        for row in rows
        if not any(p != row[1:] and all(map(int.__ge__, p, row[1:])) for p in points)
    }
    df = make_df(spark, rows, "id long, a long, b long, c long").repartition(3)
    assert_rows_equal(skyline(df, ["a", "b", "c"], block_points), expected)
