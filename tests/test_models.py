"""Check that models return complete results on any dataset and beat baselines on held-out rows."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from faunaflow.models.moves import recommend_moves, suggest_moves
from faunaflow.models.stats import predict_missing_speed, stat_archetypes
from faunaflow.models.types import predict_type
from faunaflow.models.votes import SMOOTHING, VOTE_UNIT, predict_labels
from faunaflow.schemas import WAREHOUSE_SCHEMAS
from faunaflow.sources.dataset import Dataset
from tests.support import assert_rows_equal, make_df, measured, read_table_rows

TYPE_INPUTS = ("creatures", "type_history", "stats", "creature_moves")
parametrize_datasets = pytest.mark.parametrize("dataset", ["medium", "odd", "empty"])


def group_by_key(pairs) -> dict[int, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def unambiguous_rows_by_id(rows) -> dict[int, tuple]:
    values_by_id = group_by_key((row[0], row[1:]) for row in rows)
    return {id: min(values) for id, values in values_by_id.items() if len(values) == 1}


def role(id: int, has_label: bool, unlabelled_role: str) -> str:
    return ("train" if id % 5 else "test") if has_label else unlabelled_role


def popularity_baseline_hits(train_links: set[tuple], held_out: set[tuple]) -> int:
    """Count the held-out links among the ten most popular moves that each creature lacks."""
    ranked_moves = [
        move for move, _ in Counter(move for _, move in train_links).most_common()
    ]
    return sum(
        (id, move) in held_out
        for id, known_moves in group_by_key(train_links).items()
        for move in islice(
            (move for move in ranked_moves if move not in known_moves), 10
        )
    )


@parametrize_datasets
def test_type_prediction(spark, datasets, dataset):
    data_dir = datasets[dataset]
    history = read_table_rows(data_dir, "stored_type_history")
    history_by_id = group_by_key(
        (id, (start, type_id)) for type_id, id, start in history if start is not None
    )
    latest_types = {
        id: {t for start, t in versions if start == max(versions)[0]}
        for id, versions in history_by_id.items()
    }
    ids = {row[0] for row in read_table_rows(data_dir, "stored_creatures")}

    result = predict_type(*Dataset(spark, data_dir).stored(*TYPE_INPUTS))
    rows = result.predictions.collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(id, role(id, id in latest_types, "unlabelled")) for id in ids],
    )
    train_counts = Counter(
        type_id
        for id, split, _ in rows
        if split == "train"
        for type_id in latest_types[id]
    )
    assert {row.predicted_type_id for row in rows} <= set(train_counts)
    if dataset == "medium":
        test_pairs = [
            (latest_types[id], predicted)
            for id, split, predicted in rows
            if split == "test"
        ]
        assert result.measure == pytest.approx(
            np.mean([predicted in labels for labels, predicted in test_pairs])
        )
        majority_type = train_counts.most_common(1)[0][0]
        assert result.measure >= 2 * np.mean(
            [majority_type in labels for labels, _ in test_pairs]
        )


def test_type_prediction_does_not_leak_test_labels(spark, datasets):
    creatures_df, history_df, *feature_dfs = Dataset(spark, datasets["small"]).stored(
        *TYPE_INPUTS
    )
    relabelled_df = history_df.withColumn(
        "type_id", F.expr("if(creature_id % 5 = 0, 777, type_id)")
    )
    assert_rows_equal(
        *(
            predict_type(creatures_df, df, *feature_dfs).predictions
            for df in (history_df, relabelled_df)
        )
    )


@parametrize_datasets
def test_speed_prediction(spark, datasets, dataset):
    stats_by_id = unambiguous_rows_by_id(
        read_table_rows(datasets[dataset], "stored_stats")
    )
    speeds = {
        id: stats[5] for id, stats in stats_by_id.items() if None not in stats[:5]
    }
    result = predict_missing_speed(*Dataset(spark, datasets[dataset]).stored("stats"))
    rows = result.predictions.collect()
    expected = [
        (id, role(id, speed is not None, "missing"), speed)
        for id, speed in speeds.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(math.isfinite(row.predicted_speed) for row in rows)
    if dataset == "medium":
        train_mean = np.mean([row.speed for row in rows if row.role == "train"])
        actual, predicted = np.array([row[2:] for row in rows if row.role == "test"]).T
        assert result.measure == pytest.approx(np.abs(actual - predicted).mean())
        assert result.measure <= 0.9 * np.abs(actual - train_mean).mean()


@pytest.mark.parametrize("id, predicted", [(5, None), (6, 9.0)])
def test_speed_prediction_with_at_most_one_training_row(spark, id, predicted):
    stats_df = make_df(spark, [(id, 1, 2, 3, 4, 5, 9)], WAREHOUSE_SCHEMAS["stats"])
    assert (
        predict_missing_speed(stats_df).predictions.first().predicted_speed == predicted
    )


@parametrize_datasets
def test_archetype_clustering(spark, datasets, dataset):
    stats_by_id = unambiguous_rows_by_id(
        r for r in read_table_rows(datasets[dataset], "stored_stats") if None not in r
    )
    rows = stat_archetypes(*Dataset(spark, datasets[dataset]).stored("stats")).collect()
    assert sorted(row.creature_id for row in rows) == sorted(stats_by_id)
    if rows:
        points = np.array([stats_by_id[row.creature_id] for row in rows], float)
        clusters = np.array([row.archetype for row in rows])
        assert set(clusters) == set(range(6))
        centroids = np.array(
            [points[clusters == cluster].mean(axis=0) for cluster in range(6)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), clusters]
        assert [row.distance for row in rows] == pytest.approx(assigned_distances)
        assert (distances.argmin(axis=1) == clusters).mean() >= 0.9
        assert (assigned_distances**2).sum() <= (
            (points - points.mean(axis=0)) ** 2
        ).sum() / 2


@parametrize_datasets
def test_move_recommendations(spark, datasets, dataset):
    links = {
        (id, move)
        for move, id in read_table_rows(datasets[dataset], "stored_creature_moves")
    }
    held_out = {link for link in links if sum(link) % 10 == 0}
    known_moves = group_by_key(links - held_out)
    move_counts = Counter(move for _, move in links - held_out)

    result = recommend_moves(
        *Dataset(spark, datasets[dataset]).stored("creature_moves")
    )
    recs_by_id = group_by_key((row[0], row[1:]) for row in result.predictions.collect())
    assert set(recs_by_id) == {
        id for id in known_moves if len(known_moves[id]) < len(move_counts)
    }
    for id, recs in recs_by_id.items():
        ranks, moves, _ = zip(*sorted(recs, key=lambda rec: (-rec[2], rec[1])))
        assert ranks == tuple(
            range(1, 1 + min(10, len(move_counts) - len(known_moves[id])))
        )
        assert len(
            {move for move in moves if move in move_counts} - known_moves[id]
        ) == len(moves)
    if dataset == "medium":
        hit_count = sum(
            (id, move) in held_out
            for id, recs in recs_by_id.items()
            for _, move, _ in recs
        )
        assert result.measure == pytest.approx(hit_count / len(held_out))
        # With these IDs, all moves of a type are held out together, leaving no training signal.
        assert 2 * hit_count >= popularity_baseline_hits(links - held_out, held_out)


def test_recommendations_beat_popularity_baseline_on_random_holdout(spark, datasets):
    links = {
        (id, move)
        for move, id in read_table_rows(datasets["medium"], "stored_creature_moves")
    }
    held_out = set(random.Random(1).sample(sorted(links), len(links) // 10))
    recs_df = suggest_moves(
        make_df(spark, links - held_out, "creature_id long, move_id long")
    )
    hits = held_out & set(recs_df.select("creature_id", "move_id").collect())
    assert len(hits) > 1.25 * popularity_baseline_hits(links - held_out, held_out)


@pytest.mark.parametrize("kinds, vocabulary", [(4, 30), (500, 400)])
def test_predict_labels_matches_brute_force_voting(spark, kinds, vocabulary):
    rng = random.Random(2)
    features = {
        id: rng.sample(range(vocabulary), rng.randint(0, 5)) for id in range(300)
    }
    labels = {
        id: rng.sample(range(-2, kinds), rng.randint(1, 2)) for id in range(50, 310)
    }
    label_counts = Counter(
        label for creature_labels in labels.values() for label in creature_labels
    )

    def compute_expected_label(id: int) -> int | None:
        votes, total_weight, self_weight = Counter(), 0, 0
        for feature in features.get(id, ()):
            neighbours = [
                other_id for other_id in labels if feature in features.get(other_id, ())
            ]
            weight = int(1 / (len(neighbours) + SMOOTHING) / VOTE_UNIT)
            total_weight, self_weight = (
                total_weight + weight * len(neighbours),
                self_weight + weight,
            )
            for other_id in neighbours:
                votes.update(dict.fromkeys(labels[other_id], weight))
        self_votes = Counter(dict.fromkeys(labels.get(id, ()), self_weight))
        scores = [
            (
                votes[n]
                - total_weight * (label_counts[n] / len(labels))
                - self_votes[n],
                n,
            )
            for n in votes
        ]
        return max(scores)[1] if scores else None

    rows = [(id, features.get(id), labels.get(id)) for id in range(320)]
    creatures_df = make_df(
        spark, rows, "creature_id long, features array<long>, labels array<long>"
    )
    predictions_df = predict_labels(creatures_df, block_size=200).select(
        "creature_id", "label"
    )
    assert_rows_equal(
        predictions_df, [(id, compute_expected_label(id)) for id in range(320)]
    )


def test_recommends_remaining_moves_when_nearly_all_are_known(spark):
    links = [(id, move) for id in range(40) for move in (id, 0)] + [
        (99, n) for n in range(37)
    ]
    recs_df = suggest_moves(make_df(spark, links, "creature_id long, move_id long"))
    recs_by_id = group_by_key(recs_df.select("creature_id", "move_id").collect())
    assert recs_by_id.pop(99) == {37, 38, 39}
    assert [len(recs) for recs in recs_by_id.values()] == [10] * 40


def test_move_recommendation_shuffle_is_bounded_by_link_count(spark):
    rng = random.Random(4)
    links = [(id, move) for id in range(5000) for move in rng.sample(range(60), 4)]
    with measured(spark) as metrics:
        recs_df = suggest_moves(make_df(spark, links, "creature_id long, move_id long"))
    assert recs_df.count() == 50_000
    assert metrics["shuffled"] < 8 * len(links)


def test_type_prediction_does_not_shuffle_every_creature_type_pair(spark):
    rng, ids = random.Random(5), range(3000)
    tables = {
        "creatures": [(id, None, 1) for id in ids],
        "type_history": [(rng.randrange(60), id, 1) for id in ids],
        "stats": [(id, 1, 2, 3, 4, 5, 6) for id in ids],
        "creature_moves": [
            (move, id) for id in ids for move in rng.sample(range(20), 3)
        ],
    }
    with measured(spark) as metrics:
        result = predict_type(
            *(
                make_df(spark, tables[name], WAREHOUSE_SCHEMAS[name])
                for name in TYPE_INPUTS
            )
        )
    assert result.predictions.count() == len(ids)
    assert metrics["shuffled"] < 25 * len(ids)
