"""Silhouette widths: how much closer a row is to its own cluster than to the nearest other cluster.

Mean distances are estimated per cell of a grid over each cluster. A row's mean distance to the rows of a cell is at
least its distance to their centroid, and at most its root mean squared distance to them. This bounds the error of
every width. Only rows whose error bound is too large are recomputed on a finer grid.

Each cluster starts as a single cell, and every row stores its bounds for each cluster. A row refines only its own
cluster and those that could still be the nearest other one, so its cost barely grows with the number of clusters.

The grids are DataFrames. Slices of the rows are cogrouped with chunks of the grid, so no grid is collected to the
driver however fine it gets. The resolution needed depends on the shape of the clusters, not on their row counts.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabstat.frames import (
    aggregate,
    collect_bounded,
    derive,
    select_columns,
    get_shuffle_partitions,
)
from tabstat.functions.expressions import (
    all_not_null,
    array,
    number,
    quote,
    sum_of_squares,
)
from tabstat.models.cells import MAX_GROUPS, build_grid_cells, summarize_groups
from tabstat.models.matrices import to_matrix
from tabstat.operators.joins import cogroup
from tabstat.operators.spatial_index import coordinates
from tabstat.scratch import materialize, release, replace_materialized

TILE_ROWS = 50_000
TILE_CELLS = 2**16

_REFINEMENT = 3
_SLICES_PER_TASK = 4

# Three arrays of this length fit in the CPU cache.
_DISTANCE_BATCH_SIZE = 2**14


def with_silhouette(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    cluster: str = "cluster",
    cells: int = 2048,
    tolerance: float = 0.05,
    mean_tolerance: float = 0.01,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Add each row's ``silhouette`` width using (non-squared) Euclidean distance; 0 for singleton clusters.

    The estimate is within ``error_bound`` of the true width. No bound exceeds ``tolerance``, and their mean doesn't
    exceed ``mean_tolerance``. ``cells`` sets only the initial grid size for each cluster. ``key`` must be unique.
    """
    if min(tolerance, mean_tolerance) <= 0:
        raise ValueError("Tolerances must be positive.")
    df = df.filter(all_not_null([*columns, cluster]))
    axes = coordinates(columns)
    points = materialize(
        select_columns(df, [], key=quote(key), group=f"int({quote(cluster)})", **axes)
    )
    root_cells = collect_bounded(
        summarize_groups(points, ["group"], list(axes)), MAX_GROUPS, "clusters"
    )
    cluster_sizes = {cell.group: cell.size for cell in root_cells}
    scored_df = derive(
        points,
        sums=_root_cell_distance_sums(root_cells, list(axes)),
        silhouette="0D",
        error_bound="2D",
    )
    result_columns = ["silhouette", "error_bound"]
    needs_refinement = "true"
    n_pending = sum(cluster_sizes.values())
    exceeds_tol, exceeds_mean_tol = (
        f"(error_bound > {number(limit)})"
        for limit in (tolerance, min(tolerance, mean_tolerance))
    )
    while n_pending:
        grid = materialize(build_grid_cells(points, list(axes), cells))
        refined_df = _estimate_silhouettes(
            scored_df.filter(needs_refinement).drop(*result_columns),
            n_pending,
            grid,
            cluster_sizes,
            tile_cells,
        )
        scored_df = replace_materialized(
            scored_df,
            scored_df.filter(f"NOT {needs_refinement}").unionByName(refined_df),
        )
        release(grid)
        error_exprs = {
            "mean": "avg(error_bound)",
            "beyond": f"count_if{exceeds_tol}",
            "above_mean": f"count_if{exceeds_mean_tol}",
        }
        (stats,) = aggregate(scored_df, [], **error_exprs).collect()
        needs_refinement, n_pending = (
            (exceeds_mean_tol, stats.above_mean)
            if stats.mean > mean_tolerance
            else (exceeds_tol, stats.beyond)
        )
        cells *= _REFINEMENT
    return select_columns(
        df.join(select_columns(scored_df, result_columns, **{key: "key"}), key),
        [*df.columns, *result_columns],
    )


def _root_cell_distance_sums(root_cells: Sequence[Row], axes: Sequence[str]) -> str:
    """Build a SQL expression for a row's total distance to each cluster, treating each cluster as a single cell.

    The resulting array holds all lower bounds, then all estimates, then all upper bounds.
    """
    cell_stats = f"cast({array(array(map(number, cell[1:])) for cell in root_cells)} AS array<array<double>>)"
    squared_distance = sum_of_squares(
        f"{axis} - shape[{i}]" for i, axis in enumerate(axes, 2)
    )
    cluster_sums = f"transform({cell_stats}, shape -> shape[0] * sqrt({squared_distance} + share * shape[1]))"
    return f"flatten(transform(array(0, 1, 1), share -> {cluster_sums}))"


def select_clusters_to_refine(
    lower: np.ndarray, upper: np.ndarray, is_member: np.ndarray
) -> np.ndarray:
    """Return a mask of the clusters that can affect each row's width, given bounds on its mean distance to each."""
    return is_member | (
        lower <= np.where(is_member, np.inf, upper).min(axis=1, keepdims=True)
    )


def _estimate_silhouettes(
    df: DataFrame,
    n_rows: int,
    grid: DataFrame,
    cluster_sizes: Mapping[int, int],
    tile_cells: int,
) -> DataFrame:
    """Estimate the widths of ``n_rows`` rows from one grid. Spark sums each row's distances over the grid's chunks."""
    point_columns = df.drop("sums").columns
    total_columns = [f"total{i}" for i in range(3 * len(cluster_sizes))]
    axes = point_columns[2:]
    counts = np.array(list(cluster_sizes.values()))

    def unpack_sums(groups: pa.Array, sums: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bounds = (
            pc.list_flatten(sums)
            .to_numpy()
            .reshape(len(groups), 3, len(cluster_sizes))
            .transpose(1, 0, 2)
        )
        return groups.to_numpy()[:, None] == list(cluster_sizes), bounds

    def compute_partial_sums(rows: pa.Table, cells: pa.Table) -> pa.Table:
        points = to_matrix(rows.select(axes))
        cell_stats = to_matrix(cells.select(["size", "spread", *axes]))
        is_member, sums = unpack_sums(rows["group"], rows["sums"])
        means = sums / counts
        totals = np.empty((3, len(cluster_sizes), len(rows)))
        for i, (group, refine_mask) in enumerate(
            zip(
                cluster_sizes,
                select_clusters_to_refine(means[0], means[2], is_member).T,
            )
        ):
            cluster_cells = cell_stats[cells["group"].to_numpy() == group]
            totals[:, i] = means[:, :, i] * cluster_cells[:, 0].sum()
            totals[:, i, refine_mask] = _total_distance_bounds(
                points[refine_mask], cluster_cells
            )
        return pa.table(
            [
                *rows.select(point_columns).columns,
                *totals.reshape(len(total_columns), len(rows)),
            ],
            [*point_columns, *total_columns],
        )

    @F.arrow_udf("struct<silhouette: double, error_bound: double>")
    def compute_silhouette(groups: pa.Array, sums: pa.Array) -> pa.Array:
        is_member, (lower, estimate, upper) = unpack_sums(groups, sums)
        widths = _compute_silhouette_widths(estimate, is_member, counts)
        min_widths = _compute_silhouette_widths(
            np.where(is_member, upper, lower), is_member, counts
        )
        max_widths = _compute_silhouette_widths(
            np.where(is_member, lower, upper), is_member, counts
        )
        error_bounds = np.maximum(widths - min_widths, max_widths - widths)
        return pa.record_batch(
            {"silhouette": widths, "error_bound": error_bounds}
        ).to_struct_array()

    n_slices = max(
        math.ceil(n_rows / TILE_ROWS),
        min(n_rows, _SLICES_PER_TASK * get_shuffle_partitions(df)),
    )
    n_chunks = math.ceil(grid.count() / tile_cells)
    tiled_rows = derive(
        df,
        slice=f"int(pmod(xxhash64(key), {n_slices}))",
        chunk=f"explode(sequence(0, {n_chunks - 1}))",
    )
    tiled_grid = derive(
        grid,
        slice=f"explode(sequence(0, {n_slices - 1}))",
        chunk=f"int(pmod(cell, {n_chunks}))",
    )
    schema = select_columns(
        df, point_columns, **dict.fromkeys(total_columns, "0D")
    ).schema
    partial_sums_df = cogroup(
        tiled_rows, tiled_grid, ["slice", "chunk"], min_tasks=n_slices
    ).applyInArrow(compute_partial_sums, schema)
    sums_df = aggregate(
        partial_sums_df,
        point_columns,
        sums=array(f"sum({name})" for name in total_columns),
    )
    return sums_df.select(
        *df.columns, compute_silhouette("group", "sums").alias("found")
    ).select(*df.columns, "found.*")


def _compute_silhouette_widths(
    totals: np.ndarray, is_member: np.ndarray, cluster_sizes: np.ndarray
) -> np.ndarray:
    """Compute widths from each row's total distance to every cluster. ``is_member`` marks the row's own cluster."""
    n_others = is_member @ cluster_sizes - 1
    intra_dist = totals[is_member] / np.maximum(n_others, 1)
    nearest_dist = np.where(is_member, np.inf, totals / cluster_sizes).min(axis=1)
    denominator = np.maximum(intra_dist, nearest_dist)
    is_defined = (n_others > 0) & (denominator > 0) & (denominator < np.inf)
    return np.divide(
        nearest_dist - intra_dist,
        denominator,
        out=np.zeros(len(totals)),
        where=is_defined,
    )


def _total_distance_bounds(points: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return a lower bound, an estimate and an upper bound for each point's total distance to all rows in the cells.

    The estimate is the square root of the exact mean squared distance, minus a second-order correction for the root.
    """
    origin = cells[:1, 2:].sum(axis=0)
    (sizes, spreads), centroids, points = (
        cells[:, :2].T.copy(),
        cells[:, 2:] - origin,
        points - origin,
    )
    left = np.column_stack(
        [-2 * points, np.square(points).sum(axis=1), np.ones(len(points))]
    )
    right = np.vstack(
        [centroids.T, np.ones(len(centroids)), np.square(centroids).sum(axis=1)]
    )
    batch_size = max(_DISTANCE_BATCH_SIZE // max(len(centroids), 1), 1)
    spreads = np.maximum(spreads, 1e-300)
    buffers, (lower, weighted_rms, upper) = np.empty(
        (3, batch_size, len(centroids))
    ), np.empty((3, len(points)))
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(points), batch_size)
    ):
        centroid_dist, rms_dist, ratio = buffers[:, : len(left[rows])]
        np.abs(np.matmul(left[rows], right, out=centroid_dist), out=centroid_dist)
        np.divide(
            centroid_dist, np.add(centroid_dist, spreads, out=rms_dist), out=ratio
        )
        lower[rows], upper[rows] = (
            np.sqrt(centroid_dist, out=centroid_dist) @ sizes,
            np.sqrt(rms_dist, out=rms_dist) @ sizes,
        )
        weighted_rms[rows] = (
            np.multiply(np.square(ratio, out=ratio), rms_dist, out=ratio) @ sizes
        )
    # Spreads are clamped only to avoid division by zero; where all rows coincide, the sum must be 0.
    upper[upper < 1e-130] = 0
    return np.array(
        [lower, upper - (upper - weighted_rms) / (4 * points.shape[1]), upper]
    )
