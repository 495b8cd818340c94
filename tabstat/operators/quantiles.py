"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in the memory of one task. These functions instead count
each distinct value, compute distributed cumulative counts and filter to the values at the target positions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabstat.frames import aggregate, derive, select_columns
from tabstat.functions.expressions import (
    all_not_null,
    array,
    number,
    quote,
    fraction_of_count,
    text,
)
from tabstat.operators.folds import count_out_of_fold
from tabstat.operators.ordering import with_running_counts
from tabstat.operators.reshaping import pivot_long

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``frequency`` of each distinct ``value`` per group, excluding null values and null group keys."""
    values = select_columns(df, by, value=f"double({value})").filter(
        all_not_null([*by, "value"])
    )
    return aggregate(values, [*by, "value"], frequency="count(*)")


def values_at_positions(
    counts: DataFrame, positions: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``value_counts`` rows at the given zero-based positions, or on both sides of fractional ones.

    Positions may reference the group's ``total_frequency``. Each value spans positions ``_first`` to ``_last``.
    """

    def contains_position(first: str, last: str) -> str:
        return " OR ".join(
            f"({first} <= ceil({position}) AND {last} >= floor({position}))"
            for position in positions
        )

    range_filter = contains_position(
        "before_frequency", "before_frequency + within_frequency - 1"
    )
    running_counts = with_running_counts(
        counts, ["frequency"], "value", by, range_filter
    )
    spans = derive(
        running_counts,
        _first="running_frequency - frequency",
        _last="running_frequency - 1",
    )
    return spans.filter(contains_position("_first", "_last"))


def quantiles_from_counts(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's size ``n`` and named quantiles from a table of ``value`` and ``frequency``."""
    return _interpolate(
        values_at_positions(
            counts, list(map(_quantile_position, probabilities.values())), by
        ),
        probabilities,
        by,
    )


def quantiles_from_positions(
    ranked_df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles from rows that ``with_positions`` has already ranked by ``value``."""
    span_exprs = {
        "_first": "position - 1",
        "_last": "position - 1",
        "total_frequency": "group_size",
    }
    return _interpolate(
        select_columns(ranked_df, by, value=f"double({value})", **span_exprs),
        probabilities,
        by,
    )


def _quantile_position(probability: float) -> str:
    return fraction_of_count("total_frequency - 1", probability)


def _interpolate(
    spans: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    quantile_exprs = {}
    for name, position in zip(
        probabilities, map(_quantile_position, probabilities.values())
    ):
        low, high = (
            f"max(IF({round_fn}({position}) BETWEEN _first AND _last, value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        quantile_exprs[name] = f"{low} + max({position} % 1) * ({high} - {low})"
    return aggregate(spans, by, n="coalesce(max(total_frequency), 0)", **quantile_exprs)


def quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with the non-null count ``n`` and the named quantiles."""
    return quantiles_from_counts(value_counts(df, value, by), probabilities, by)


def medians(
    df: DataFrame, values: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with the median of each named expression, all computed in the same pass."""
    long_df = pivot_long(select_columns(df, by, **values), by, list(values))
    return _pivot_medians(
        quantiles(long_df, "value", {"median": 0.5}, [*by, "variable"]),
        list(values),
        by,
    )


def medians_by_fit(
    df: DataFrame, values: Mapping[str, str], num_folds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``medians`` for each ``fit``, excluding its held-out fold. Groups with no remaining values are omitted.

    The values are sorted once, with a separate running count for each fit over that shared ordering.
    """
    keys = [*by, "variable"]
    count_exprs = {
        f"n{fit}": count_out_of_fold("true", fit) for fit in range(num_folds)
    }
    long_df = pivot_long(
        select_columns(df, [*by, "fold"], **values), [*by, "fold"], list(values)
    )
    counts = aggregate(
        long_df.filter(all_not_null([*by, "value"])), [*keys, "value"], **count_exprs
    )
    spans_expr = array(
        f"struct({fit} AS fit, running_{name} - {name} AS _first, running_{name} - 1 AS _last, total_{name} AS total_frequency)"
        for fit, name in enumerate(count_exprs)
    )
    running_counts = with_running_counts(counts, list(count_exprs), "value", keys)
    spans_by_fit = running_counts.selectExpr(
        *map(quote, keys), "value", f"inline({spans_expr})"
    )
    median_spans = spans_by_fit.filter(
        f"_first <= least(_last, ceil({_quantile_position(0.5)})) AND _last >= floor({_quantile_position(0.5)})"
    )
    return _pivot_medians(
        _interpolate(median_spans, {"median": 0.5}, ["fit", *keys]),
        list(values),
        ["fit", *by],
    )


def _pivot_medians(
    medians_df: DataFrame, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return aggregate(
        medians_df,
        by,
        **{name: f"max(IF(variable = {text(name)}, median, NULL))" for name in names},
    )


def approximate_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate ``quantiles`` using one small sketch per group, accurate to within ``rank_error * n`` ranks."""
    probabilities_expr = array(map(number, probabilities.values()))
    sketch = f"percentile_approx(double({value}), {probabilities_expr}, {round(1 / rank_error)})"
    estimates = {name: f"{sketch}[{i}]" for i, name in enumerate(probabilities)}
    return aggregate(df.filter(all_not_null(by)), by, n=f"count({value})", **estimates)
