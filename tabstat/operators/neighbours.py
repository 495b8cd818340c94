"""Exact nearest-neighbour and radius searches by Euclidean distance.

Query points are deduplicated by coordinates, and only as many duplicates as can be returned as neighbours are
searched. A large group of duplicates therefore costs no more to search than a few rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabstat.frames import aggregate, derive, select_columns, get_shuffle_partitions
from tabstat.functions.expressions import (
    all_not_null,
    column_list,
    number,
    quote,
    sum_of_squares,
)
from tabstat.operators.joins import join_lookup, salt_large_groups
from tabstat.operators.ordering import top_n_per_group
from tabstat.operators.spatial_index import BLOCK_ROWS, SpatialIndex, coordinates
from tabstat.scratch import materialize

PARTNERS_PER_SLICE = 1000

# Grid cell width in radii. Narrower cells replicate more points; wider ones need more comparisons.
_CELL_RADII = 4


def with_nearest_neighbours(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``neighbours``: the ``keys`` of the ``k`` nearest other rows, nearest first.

    ``keys`` uniquely identify a row and break distance ties. Rows with a null coordinate are excluded from the search.
    """
    axes = list(coordinates(columns))
    points = derive(df, **coordinates(columns), _key=f"struct({column_list(keys)})")
    # Among rows with identical coordinates, only the first k + 1 can be returned as neighbours.
    candidates = top_n_per_group(
        select_columns(points.filter(all_not_null(axes)), axes, point="_key"),
        k + 1,
        ["point"],
        axes,
    )
    index = SpatialIndex.build(materialize(candidates), axes, block_rows)

    # Only indexed points carry keys. Query points are identified by their coordinates.
    queries = materialize(
        index.search_own_block(index.points.drop("point"), k + 1)
        .filter("rank = 1")
        .drop("rank")
    )
    matches = index.search(queries, index.points, k + 1, by=axes)
    ranking_expr = "sort_array(collect_list(struct(distance, neighbour)))"
    joined = join_lookup(
        points,
        aggregate(
            matches, axes, _closest=f"slice({ranking_expr}, 1, {k + 1}).neighbour"
        ),
        axes,
    )
    return select_columns(
        joined,
        df.columns,
        neighbours=f"slice(filter(_closest, other -> other != _key), 1, {k})",
    )


def find_pairs_within_radius(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    radius: float,
    by: Sequence[str] = (),
    slice_rows: int = PARTNERS_PER_SLICE,
) -> DataFrame:
    """Return all row pairs ``<key>_a`` < ``<key>_b`` with equal, non-null ``by`` and a ``distance`` within ``radius``.

    Each point probes the grid cells within its radius, so the cost scales with the input rows and output pairs.
    Dense cells and large groups of duplicates are salted across tasks. Intended for low-dimensional data.
    """
    axes = list(coordinates(columns))
    points = select_columns(
        df.filter(all_not_null([*by, *columns])),
        by,
        _key=quote(key),
        **coordinates(columns),
    )
    points = select_columns(
        points, [*by, "_key"], _point=f"struct({column_list(axes)})"
    )
    pairs = _find_point_pairs(
        materialize(points.drop("_key").distinct()), axes, radius, by, slice_rows
    )
    for side in ("_a", "_b"):
        point_keys = select_columns(
            points, by, **{side: "_point", f"_key{side}": "_key"}
        )
        pairs = _sliced_join(
            point_keys, materialize(pairs), [*by, side], f"_key{side}", slice_rows
        )
    key_exprs = {
        f"{key}_a": "least(_key_a, _key_b)",
        f"{key}_b": "greatest(_key_a, _key_b)",
    }
    return select_columns(
        derive(pairs.filter("_a != _b OR _key_a < _key_b"), **key_exprs),
        [*key_exprs, *by, "distance"],
    )


def _find_point_pairs(
    points: DataFrame,
    axes: Sequence[str],
    radius: float,
    by: Sequence[str],
    slice_rows: int,
) -> DataFrame:
    """Return the pairs ``_a`` <= ``_b`` of deduplicated points within the radius, including self-pairs."""
    cell_width = number(_CELL_RADII * radius or 1)
    padded_radius = number(radius * (1 + 1e-9))
    cell_exprs = {
        f"_cell_{axis}": f"floor(_point.{axis} / {cell_width})" for axis in axes
    }
    indexed_points = select_columns(points, by, _b="_point", **cell_exprs)
    queries = select_columns(points, by, _a="_point")
    for cell_column, axis in zip(cell_exprs, axes):
        cell_range = f"sequence(floor((_a.{axis} - {padded_radius}) / {cell_width}), floor((_a.{axis} + {padded_radius}) / {cell_width}))"
        queries = derive(queries, **{cell_column: f"explode({cell_range})"})
    distance = "sqrt" + sum_of_squares(f"_a.{axis} - _b.{axis}" for axis in axes)
    candidate_pairs = _sliced_join(
        indexed_points, queries, [*by, *cell_exprs], "_b", slice_rows
    )
    return select_columns(
        candidate_pairs.filter(f"_a <= _b AND {distance} <= {number(radius)}"),
        [*by, "_a", "_b"],
        distance=distance,
    )


def _sliced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_key: str,
    slice_rows: int,
) -> DataFrame:
    """Run a salted many-to-many join. Repartitioning stops Spark from coalescing small partitions with high fan-out."""
    on = [*keys, "_slice"]
    salted_sides = salt_large_groups(left, right, keys, row_key, slice_rows)
    left, right = (
        side.repartition(get_shuffle_partitions(left), *map(quote, on))
        for side in salted_sides
    )
    return right.join(left, on)
