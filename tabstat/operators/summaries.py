"""Descriptive statistics, frequency tables, and data for box plots and Q-Q plots."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.frames import aggregate, derive, select_columns
from tabstat.functions.distributions import with_normal_quantile
from tabstat.functions.expressions import all_not_null, array, number, quote, text
from tabstat.operators.joins import join_lookup, with_group_aggregates
from tabstat.operators.ordering import top_n_per_group, with_positions
from tabstat.operators.quantiles import (
    QUARTILES,
    quantiles_from_counts,
    quantiles_from_positions,
    value_counts,
)
from tabstat.operators.reshaping import pivot_long
from tabstat.scratch import materialize

# Scales the median absolute deviation to estimate the standard deviation of normally distributed data.
MAD_SCALE = 1.4826


def basic_statistics(value: str) -> dict[str, str]:
    """Return streaming-compatible SQL aggregates for count, min, max, mean, sample variance and standard deviation."""
    variance = (
        f"IF(count({value}) > 1 AND min({value}) = max({value}), 0D, var_samp({value}))"
    )
    return {
        "n": f"count({value})",
        "minimum": f"double(min({value}))",
        "maximum": f"double(max({value}))",
        "mean": f"IF(min({value}) = max({value}), double(min({value})), avg(double({value})))",
        "variance": variance,
        "sd": f"sqrt({variance})",
    }


def summarize(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``basic_statistics`` for each group and column in a single pass."""
    return aggregate(
        pivot_long(df, by, columns), [*by, "variable"], **basic_statistics("value")
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute fifteen statistics of location, dispersion and shape per group and column; null where undefined.

    The mode is the smallest of the most frequent values. Kurtosis uses Pearson's definition (3 for a normal
    distribution). The input is scanned once to count each distinct value; all statistics derive from those counts.
    """
    keys = [*by, "variable"]
    long_df = pivot_long(df.filter(all_not_null(by)), by, columns)
    if not by:
        # Add a row of nulls so every variable appears in the result even when the input is empty.
        null_row_df = select_columns(
            df.sparkSession.range(1), [], **dict.fromkeys(columns, "double(NULL)")
        )
        long_df = long_df.unionByName(pivot_long(null_row_df, [], columns))
    all_counts = materialize(
        aggregate(long_df, [*keys, "value"], frequency="count(value)")
    )
    counts = all_counts.filter("frequency > 0")
    location_stats = aggregate(
        all_counts,
        keys,
        n="sum(frequency)",
        minimum="min(value)",
        maximum="max(value)",
        mean="IF(min(value) = max(value), min(value), try_divide(sum(value * frequency), sum(frequency)))",
        mode="min_by(value, struct(-frequency, value))",
    )
    location_stats = materialize(
        location_stats.join(
            quantiles_from_counts(counts, QUARTILES, keys).drop("n"), keys, "left"
        )
    )
    counts_with_stats = join_lookup(counts, location_stats, keys, "inner")
    central_moments = {
        f"m{k}": f"sum(frequency * pow(value - mean, {k})) / sum(frequency)"
        for k in (2, 3, 4)
    }
    deviations = select_columns(
        counts_with_stats, [*keys, "frequency"], value="abs(value - median)"
    )
    mad_df = quantiles_from_counts(deviations, {"deviation": 0.5}, keys).drop("n")
    return select_columns(
        location_stats.join(
            aggregate(counts_with_stats, keys, **central_moments), keys, "left"
        ).join(mad_df, keys, "left"),
        [*keys, "n", "minimum", "maximum", "mean", "median", "mode"],
        variance="try_divide(m2 * n, n - 1)",
        sd="sqrt(variance)",
        cv="try_divide(sd, mean)",
        q1="q1",
        q3="q3",
        iqr="q3 - q1",
        mad=f"{number(MAD_SCALE)} * deviation",
        skewness="try_divide(m3, pow(m2, 1.5D))",
        kurtosis="try_divide(m4, m2 * m2)",
    )


def flag_frequencies(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return the non-null count ``n`` and the count and percentage of ones for each 0/1 column."""
    counts_expr = array(
        f"named_struct('flag', {text(name)}, 'n', count({quote(name)}), 'frequency', count_if({quote(name)} = 1))"
        for name in flags
    )
    counts = aggregate(df, [], tallies=counts_expr).selectExpr("inline(tallies)")
    return derive(counts, percent="try_divide(100 * frequency, n)")


def level_counts(
    df: DataFrame, column: str, weight: str = "1", by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``frequency`` of each non-null level of a column."""
    return aggregate(
        df.filter(all_not_null([column])), [*by, column], frequency=f"sum({weight})"
    )


def top_levels(
    df: DataFrame, column: str, n: int, weight: str = "1", by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` most frequent non-null levels with their ``rank``, breaking ties by ascending level."""
    return top_n_per_group(
        level_counts(df, column, weight, by),
        n,
        [F.desc("frequency"), quote(column)],
        by,
    )


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null level's ``frequency``, ``percent`` and ``rank``, breaking ties by ascending level."""
    ranked_df = with_positions(
        level_counts(df, column), [F.desc("frequency"), quote(column)]
    )
    counts_with_totals = with_group_aggregates(ranked_df, [], total="sum(frequency)")
    return select_columns(
        counts_with_totals,
        [column, "frequency"],
        percent="100 * frequency / total",
        rank="position",
    )


def with_pie_slices(
    frequencies: DataFrame, column: str, n: int, other_label: str
) -> DataFrame:
    """Add a pie chart ``slice`` to a ``frequency_table``: one for each of the top ``n`` levels and one for the rest.

    ``slice_percent`` is the exact quotient rounded to two decimal places using half-even rounding.
    """
    counts_with_totals = with_group_aggregates(
        frequencies,
        [],
        _total="sum(frequency)",
        _rest=f"sum(IF(rank > {n}, frequency, 0))",
    )
    return select_columns(
        derive(counts_with_totals, _size=f"IF(rank <= {n}, frequency, _rest)"),
        frequencies.columns,
        slice=f"IF(rank <= {n}, string({quote(column)}), {text(other_label)})",
        slice_percent="double(bround(cast(100 * _size AS decimal(18, 0)) / cast(_total AS decimal(18, 0)), 2))",
    )


def box_statistics(
    df: DataFrame, value: str, by: Sequence[str] = (), iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers (the furthest values within ``iqr_multiplier`` IQRs of the box) and outlier counts."""
    counts = materialize(value_counts(df, value, by))
    flagged_df = derive(
        join_lookup(counts, quantiles_from_counts(counts, QUARTILES, by), by),
        too_low=f"value < q1 - {number(iqr_multiplier)} * (q3 - q1)",
        too_high=f"value > q3 + {number(iqr_multiplier)} * (q3 - q1)",
    )
    return aggregate(
        flagged_df,
        [*by, "n", *QUARTILES],
        whisker_low="min(IF(too_low, NULL, value))",
        whisker_high="max(IF(too_high, NULL, value))",
        outliers_low="sum(IF(too_low, frequency, 0))",
        outliers_high="sum(IF(too_high, frequency, 0))",
    )


def qq_points(
    df: DataFrame, column: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``position``, ``theoretical`` normal quantile and reference ``line`` through the quartiles."""
    values = select_columns(df, [key, *by, column]).filter(all_not_null([*by, column]))
    ranked_df = with_positions(values, [quote(column), quote(key)], by)
    points = join_lookup(
        ranked_df, quantiles_from_positions(ranked_df, quote(column), QUARTILES, by), by
    )
    points = with_normal_quantile(
        points, "(position - 0.5D) / group_size", "theoretical"
    )
    slope = f"(q3 - q1) / {number(2 * NormalDist().inv_cdf(0.75))}"
    return select_columns(
        points,
        [key, *by, "position", column, "theoretical"],
        line=f"(q1 + q3) / 2 + theoretical * {slope}",
    )
