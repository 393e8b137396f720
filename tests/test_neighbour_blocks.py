"""Tests for nearest-neighbour search across many blocks and bounding boxes."""

import numpy as np
import pytest

from sparkspread.models.nearest import cross_validate_nearest
from sparkspread.operators import joins, neighbours
from sparkspread.runtime import create_small_dataframe
from tests.traffic import recording_stages


@pytest.fixture
def plants(spark):
    """Return rows with many ties, a heavily duplicated point and an extreme outlier, as an array and a DataFrame."""
    rows = np.column_stack(
        [
            np.arange(2_000),
            np.random.default_rng(3).integers(1, [12, 90, 10**6, 6], (2_000, 4)),
        ]
    )
    rows[:400, 1:3], rows[-1, 2] = 7, 10**6
    return rows, create_small_dataframe(
        spark, rows.tolist(), "row_id bigint, x int, y int, cost bigint, fold_no int"
    )


def test_cross_validation_avoids_shuffling_one_row_per_neighbour(
    spark, plants, configure
):
    configure(joins.BROADCAST_LIMIT_CONF_KEY, "0")
    with recording_stages(spark) as stages:
        cross_validate_nearest(plants[1], ["x", "y"], range(3, 50))
    assert sum(stage.rows_shuffled for stage in stages) < 15 * len(plants[0])


def test_cross_validation_with_small_blocks_matches_brute_force(plants, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(neighbours, "POINTS_PER_BOX", 21)
    (_, x, y, costs, folds), k_values = plants[0].T, (1, 7, 49)
    sq_distances = np.where(
        folds[:, None] == folds,
        np.inf,
        np.square(x[:, None] - x) + np.square(y[:, None] - y),
    )
    neighbour_costs = costs[sq_distances.argsort(axis=1, kind="stable")]
    errors = {k: np.abs(costs - neighbour_costs[:, :k].mean(axis=1)) for k in k_values}
    expected = {
        k: np.mean([errors[k][folds == fold].mean() for fold in range(1, 6)])
        for k in k_values
    }
    assert cross_validate_nearest(plants[1], ["x", "y"], k_values) == pytest.approx(
        expected, rel=1e-12
    )
