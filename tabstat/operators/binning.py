"""Bin numeric columns into right-closed intervals and compute histograms."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from tabstat.frames import aggregate, derive, create_local_dataframe, select_columns
from tabstat.functions.expressions import (
    all_not_null,
    bucket_index,
    number,
    quote,
    text,
)
from tabstat.operators.joins import join_lookup, with_group_aggregates
from tabstat.operators.quantiles import quantiles
from tabstat.operators.reshaping import pivot_long

# A value must exceed a computed edge by more than this, so that rounding can't push it into the next bin.
EDGE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` equal-width bins from ``low`` to ``high``, indexed from 0."""

    low: float
    high: float
    count: int

    def edge(self, index: int) -> float:
        """Return the lower edge of a bin, which is also the upper edge of the previous bin."""
        return (
            self.high
            if index == self.count
            else self.low + index * (self.high - self.low) / self.count
        )

    def bin_of(self, value: str) -> str:
        """Build a SQL expression for the bin index, the number of inner edges that the value exceeds.

        Only the nearest edge needs to be compared.
        """
        if self.count == 1 or self.low == self.high:
            return f"nvl2({value}, 0, NULL)"
        low = number(self.low)
        span = number(self.high - self.low)
        scaled = f"({value} - {low} - {EDGE_TOLERANCE}) * {self.count} / {span}"
        nearest = f"least(greatest(rint({scaled}), 1), {self.count - 1})"
        return f"(int({nearest}) - int({value} - ({low} + {nearest} * {span} / {self.count}) <= {EDGE_TOLERANCE}))"


def fit_equal_width_bins(
    df: DataFrame, columns: Sequence[str], num_bins: int | None = None
) -> dict[str, EqualWidthBins]:
    """Fit bins to the range of each column with non-null values. ``num_bins`` defaults to Sturges' rule."""
    range_exprs = {
        name: "struct(count({0}), double(min({0})), double(max({0})))".format(
            quote(name)
        )
        for name in columns
    }
    bins = {}
    for name, (n, low, high) in zip(
        columns, aggregate(df, [], **range_exprs).collect()[0]
    ):
        if n:
            bins[name] = EqualWidthBins(
                low, high, num_bins or (1 if low == high else (n - 1).bit_length() + 1)
            )
    return bins


def apply_bins(df: DataFrame, bins: Mapping[str, EqualWidthBins]) -> DataFrame:
    """Replace the values of each column in ``bins`` with their bin indices."""
    return derive(df, **{name: spec.bin_of(quote(name)) for name, spec in bins.items()})


def bin_equal_width_by(
    df: DataFrame, columns: Sequence[str], num_bins: int, by: Sequence[str]
) -> DataFrame:
    """Replace values with equal-width bin indices over each column's per-group range. Keep ``num_bins`` small."""
    range_exprs = {
        f"_range{i}": "struct(min({0}) AS low, max({0}) AS high)".format(quote(c))
        for i, c in enumerate(columns)
    }
    bin_exprs = {}
    for name, range_col in zip(columns, range_exprs):
        edges = (
            f"{range_col}.low + {i} * ({range_col}.high - {range_col}.low) / {num_bins}"
            for i in range(1, num_bins)
        )
        above_edge_flags = (
            f"int({quote(name)} - ({edge}) > {EDGE_TOLERANCE})" for edge in edges
        )
        bin_exprs[name] = " + ".join(
            [f"nvl2({quote(name)}, 0, NULL)", *above_edge_flags]
        )
    return select_columns(
        derive(with_group_aggregates(df, by, **range_exprs), **bin_exprs), df.columns
    )


def bin_equal_width(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Replace values with bin indices, using ``num_bins`` equal-width bins over each column's range."""
    bins = fit_equal_width_bins(df, columns, num_bins)
    return apply_bins(
        df, {name: bins.get(name, EqualWidthBins(0, 0, num_bins)) for name in columns}
    )


def with_quantile_bin(
    df: DataFrame, column: str, num_bins: int, output_col: str
) -> DataFrame:
    """Add a bin index column using exact quantiles as edges. Bins with duplicate edges are merged."""
    probabilities = {f"edge{i}": i / num_bins for i in range(num_bins)}
    _, min_edge, *inner_edges = quantiles(df, quote(column), probabilities).collect()[0]
    return derive(
        df,
        **{
            output_col: bucket_index(
                quote(column), ">", sorted(set(inner_edges) - {min_edge})
            )
        },
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute bin edges and frequencies for each column, including empty bins. All groups share the same bins."""
    bins = fit_equal_width_bins(df, columns, num_bins)
    edges_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, i, spec.edge(i), spec.edge(i + 1))
            for name, spec in bins.items()
            for i in range(spec.count)
        ],
        "variable string, bin int, lower_edge double, upper_edge double",
    )
    binned_df = pivot_long(apply_bins(df, bins), by, columns).filter(
        "value IS NOT NULL"
    )
    counts_df = aggregate(binned_df, [*by, "variable", "value"], n="count(*)")
    count_maps_df = aggregate(
        counts_df,
        [*by, "variable"],
        counts="map_from_entries(collect_list(struct(int(value), n)))",
    )
    frequency = "coalesce(try_element_at(counts, bin), 0)"
    return select_columns(
        join_lookup(count_maps_df, edges_df, ["variable"], "inner"),
        [*by, *edges_df.columns],
        frequency=frequency,
    )


def pair_densities(
    df: DataFrame, columns: Sequence[str], num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a 2D histogram for each column pair as a scalable scatter plot substitute. Empty cells are omitted."""
    binned_df = bin_equal_width(df.filter(all_not_null(columns)), columns, num_bins)
    pairs = [
        f"{text(x)}, {text(y)}, {quote(x)}, {quote(y)}"
        for x, y in combinations(columns, 2)
    ]
    cells_df = binned_df.selectExpr(
        *map(quote, by),
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (variable_x, variable_y, x_bin, y_bin)",
    )
    return aggregate(
        cells_df,
        ["variable_x", "variable_y", *by, "x_bin", "y_bin"],
        frequency="count(*)",
    )
