"""Summarize any number of points by the size, mean and spread of each occupied grid cell.

Every row belongs to exactly one cell. A grid separates distant points and bounds each point's distance from its
cell's mean, which is what clustering needs. If there are few distinct points, each gets its own cell and the
summary is exact.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tabstat.frames import aggregate, collect_bounded, derive
from tabstat.functions.expressions import array, number, quote

MAX_GROUPS = 100

# Initial candidates for the cell width search, densest around 1 to suit standardized data. 0 means no binning.
_INITIAL_WIDTHS = (
    0.0,
    *(2.0**power for power in (-24, -8, -3, -1.5, 0, 1.5, 3, 8, 48)),
)
_CONVERGENCE_RATIO = 1.25


def build_grid_cells(
    points: DataFrame, columns: Sequence[str], target_cells: int
) -> DataFrame:
    """Summarize each group on the finest grid with about ``target_cells`` occupied cells.

    ``group`` must be a low-cardinality int column. Each occupied ``cell`` gets a row with its ``size``, its mean in
    ``columns``, and its ``spread``, the mean squared distance from that mean.
    """
    points_with_width = _with_widths(
        points,
        {
            group: [width]
            for group, width in _find_finest_widths(
                points, columns, target_cells
            ).items()
        },
    )
    return summarize_groups(
        derive(points_with_width, cell=_cell_id(columns, "_width")),
        ["group", "cell"],
        columns,
    )


def summarize_groups(
    points: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the size, spread and mean of each group, treating it as a single cell."""
    return aggregate(
        points,
        by,
        size="count(*)",
        spread=" + ".join(f"var_pop({quote(name)})" for name in columns),
        **{name: f"avg({quote(name)})" for name in columns},
    )


def _cell_id(columns: Sequence[str], width: str) -> str:
    bin_exprs = (
        f"IF({width} = 0, double({quote(name)}), rint({quote(name)} / {width}))"
        for name in columns
    )
    return f"xxhash64({', '.join(bin_exprs)})"


def _with_widths(points: DataFrame, widths: Mapping[int, Sequence[float]]) -> DataFrame:
    width_arrays = array(
        array(map(number, group_widths)) for group_widths in widths.values()
    )
    widths_by_group = f"map_from_arrays({array(map(str, widths))}, {width_arrays})"
    return derive(points, _width=f"explode(try_element_at({widths_by_group}, `group`))")


def _find_finest_widths(
    points: DataFrame, columns: Sequence[str], target_cells: int
) -> dict[int, float]:
    """Find each group's cell width by bracketing it between one that gives too many cells and one that doesn't."""
    candidates_df = derive(
        points, _width=f"explode({array(map(number, _INITIAL_WIDTHS))})"
    )
    lower_bounds = {}
    upper_bounds = {}
    while True:
        # Sketch aggregates evaluate their argument in interpreted mode. Emit the cell id from a generator to use codegen.
        binned_df = derive(
            candidates_df, _cell=f"explode(array({_cell_id(columns, '_width')}))"
        )
        counts_df = aggregate(
            binned_df,
            ["group", "_width"],
            occupied="hll_sketch_estimate(hll_sketch_agg(_cell))",
        )
        for group, width, n_occupied in collect_bounded(
            counts_df, MAX_GROUPS * len(_INITIAL_WIDTHS), "grids"
        ):
            if n_occupied > target_cells and width < _INITIAL_WIDTHS[-1]:
                lower_bounds[group] = max(width, lower_bounds.get(group, width))
            else:
                upper_bounds[group] = min(width, upper_bounds.get(group, width))
        next_widths = {
            group: np.geomspace(width, upper_bounds[group], 6)[1:-1]
            for group, width in lower_bounds.items()
            if 0 < width * _CONVERGENCE_RATIO < upper_bounds[group]
        }
        if not next_widths:
            return upper_bounds
        candidates_df = _with_widths(points, next_widths)
