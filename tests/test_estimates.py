"""Check that approximate reports stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from faunaflow.plans.analytics import queries
from faunaflow.schemas import STATS
from faunaflow.sources.dataset import Dataset
from faunaflow.sources.records import parse_staged_creatures
from tests.support import read_table_rows


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request, datasets) -> str:
    return datasets[request.param]


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_approx_creatures_per_move(spark, data_dir):
    move_names = dict(read_table_rows(data_dir, "stored_moves"))
    creatures_by_move = defaultdict(set)
    for move_id, creature_id in read_table_rows(data_dir, "stored_creature_moves"):
        creatures_by_move[move_names.get(move_id)].add(creature_id)
    estimates = queries.approx_creatures_per_move(spark, data_dir).collect()
    assert sorted(name for name, _ in estimates) == sorted(
        set(move_names.values()) - {None}
    )
    assert all(
        is_within_tolerance(estimate, len(creatures_by_move[name]))
        for name, estimate in estimates
    )


def test_approx_popular_moves(spark, data_dir):
    move_counts = Counter(
        move_id for move_id, _ in read_table_rows(data_dir, "stored_creature_moves")
    )
    expected = {
        move_id: n
        for move_id, n in move_counts.items()
        if 100 * n >= move_counts.total()
    }
    assert dict(queries.approx_popular_moves(spark, data_dir).collect()) == expected


def test_approx_stat_quantiles(spark, data_dir):
    rows = [row[1:] for row in read_table_rows(data_dir, "stored_stats")]
    values = {
        stat: [row[i] for row in rows if row[i] is not None]
        for i, stat in enumerate(STATS)
    }
    values["total"] = [sum(row) for row in rows if None not in row]
    quantiles = queries.approx_stat_quantiles(spark, data_dir).collect()
    assert len(quantiles) == (42 if rows else 0)
    for stat, percent, quantile in quantiles:
        count = len(values[stat])
        assert quantile in values[stat]
        assert (
            sum(value < quantile for value in values[stat])
            <= (percent + 0.5) * count / 100 + 1
        )
        assert (
            sum(value <= quantile for value in values[stat])
            >= (percent - 0.5) * count / 100 - 1
        )


def test_approx_staged_creatures(spark, data_dir):
    records = parse_staged_creatures(
        Dataset(spark, data_dir).read("staged_changes"), []
    ).collect()
    staged = [(row.amnd_date.date(), row.creature_id) for row in records]
    daily_rows = queries.approx_staged_creatures(spark, data_dir).collect()
    assert {row[0]: row.record_count for row in daily_rows} == Counter(
        date for date, _ in staged
    )
    for day, _, *estimates in daily_rows:
        for estimate, window_days in zip(estimates, (1, 7, 10_000), strict=True):
            ids = {
                id for date, id in staged if day - timedelta(window_days) < date <= day
            }
            assert is_within_tolerance(estimate, len(ids))
