"""Tests for exact neighbour search against brute force, using tiny blocks to exercise every level of the index."""

from itertools import combinations

import numpy as np
import pytest

from tabstat.frames import create_local_dataframe
from tabstat.operators.neighbours import (
    find_pairs_within_radius,
    with_nearest_neighbours,
)
from tests import brute_force
from tests.support import collect_sorted_rows, to_pandas

COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def points():
    """Generate points: a third are identical, the rest form a lattice with many ties, a distant cluster and an outlier."""
    rng = np.random.default_rng(0)
    point_sets = [
        np.ones((150, 3)),
        rng.integers(-3, 3, (170, 3)),
        rng.normal(500, 1, (130, 3)),
        [[-9e4, 0, 0]],
    ]
    return rng.permutation(np.vstack(point_sets))


def make_points_df(spark, points):
    rows = [(i, i % 2, *point) for i, point in enumerate(points)] + [
        (-1, 0, None, 0, 0)
    ]
    return create_local_dataframe(
        spark, rows, "id bigint, side int, a double, b double, c double"
    )


def test_nearest_neighbours_break_ties_by_key(spark, points):
    actual = to_pandas(
        with_nearest_neighbours(
            make_points_df(spark, points), COLUMNS, ["id"], 3, block_rows=3
        ),
        "id",
    )
    assert actual.neighbours[0] is None
    assert [
        [neighbour["id"] for neighbour in row] for row in actual.neighbours[1:]
    ] == brute_force.nearest_neighbours(points, 3)


def test_nearest_neighbours_with_fewer_than_k_rows(spark):
    result_df = with_nearest_neighbours(
        make_points_df(spark, [(0, 0, 0), (5, 5, 5)]).dropna(), COLUMNS, ["id"], 3
    )
    assert collect_sorted_rows(result_df.selectExpr("id", "neighbours.id")) == [
        (0, [1]),
        (1, [0]),
    ]


@pytest.mark.parametrize("radius", [0, 1])
def test_radius_search_finds_all_pairs_including_boundary(spark, points, radius):
    pairs_df = find_pairs_within_radius(
        make_points_df(spark, points), COLUMNS, "id", radius, ["side"], slice_rows=10
    )
    expected = [
        (a, b, a % 2)
        for a, b in combinations(range(len(points)), 2)
        if a % 2 == b % 2 and np.linalg.norm(points[a] - points[b]) <= radius
    ]
    assert collect_sorted_rows(pairs_df.drop("distance")) == expected
