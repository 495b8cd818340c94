"""Shapiro-Wilk normality tests, computed on all rows of each group.

The statistic is defined for any sample size. Its p-value is only valid up to ``MAX_SIZE_FOR_P_VALUE`` observations
and is null for larger samples.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabstat.frames import aggregate, derive, select_columns
from tabstat.functions.distributions import (
    normal_upper_p,
    zero_small_p_value,
    with_normal_quantile,
)
from tabstat.functions.expressions import all_not_null, array, polynomial, quote
from tabstat.operators.joins import join_lookup
from tabstat.operators.moments import covariance_table
from tabstat.operators.ordering import with_positions
from tabstat.scratch import materialize

MAX_SIZE_FOR_P_VALUE = 5000

# Polynomial coefficients from Royston (1995), algorithm AS R94, constant term first.
_OUTERMOST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_SAMPLE_BOUND_COEFFS = (-2.273, 0.459)
_SMALL_SAMPLE_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_SAMPLE_LOG_SD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_SAMPLE_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_SD_COEFFS = (-0.4803, -0.082676, 0.0030302)
_LARGE_SAMPLE_MIN_SIZE = 12


def shapiro_wilk(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, ``w`` and ``p_value`` per group. ``w`` is null for a constant group or fewer than three values."""
    small_sample_z = (
        f"(-ln({polynomial(_SMALL_SAMPLE_BOUND_COEFFS, 'n')} - ln(1 - w)) - {polynomial(_SMALL_SAMPLE_MEAN_COEFFS, 'n')})"
        f" / exp({polynomial(_SMALL_SAMPLE_LOG_SD_COEFFS, 'n')})"
    )
    large_sample_z = f"(ln(1 - w) - {polynomial(_LARGE_SAMPLE_MEAN_COEFFS, 'ln(n)')}) / exp({polynomial(_LARGE_SAMPLE_LOG_SD_COEFFS, 'ln(n)')})"
    return select_columns(
        derive(
            _compute_w_statistic(df, value, by),
            z=f"IF(n < {_LARGE_SAMPLE_MIN_SIZE}, {small_sample_z}, {large_sample_z})",
        ),
        [*by, "n", "w"],
        p_value=f"""CASE WHEN w IS NULL OR n > {MAX_SIZE_FOR_P_VALUE} THEN NULL
                         WHEN w = 1 THEN 1
                         WHEN n = 3 THEN {zero_small_p_value("6 / pi() * asin(sqrt(w)) - 2")}
                         ELSE coalesce({normal_upper_p("z")}, 0) END""",
    )


def _compute_w_statistic(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute W in one aggregation, as all but one or two weights in each tail are proportional to normal scores."""
    values = select_columns(df, by, value=f"double({value})").filter(
        all_not_null([*by, "value"])
    )
    scored = with_normal_quantile(
        with_positions(values, ["value"], by),
        "(position - 0.375D) / (group_size + 0.25D)",
        "score",
    )
    sums = aggregate(
        derive(
            scored,
            depth="least(position, group_size + 1 - position)",
            plain="depth > IF(group_size > 5, 2, 1)",
        ),
        by,
        n="count(*)",
        squares="IF(count(*) >= 3 AND min(value) < max(value), var_pop(value) * count(*), NULL)",
        norm="nullif(sqrt(sum(score * score)), 0)",
        plain_norm="sqrt(sum(IF(plain, score * score, 0)))",
        plain_sum="sum(IF(plain, score * value, 0))",
        **{
            f"score{depth}": f"max(IF(depth = {depth}, score, NULL))"
            for depth in (1, 2)
        },
        **{
            f"range{depth}": f"sum(IF(depth = {depth}, signum(score) * value, 0))"
            for depth in (1, 2)
        },
    )
    weighted = derive(
        sums,
        weight1=f"IF(n = 3, sqrt(0.5D), score1 / norm + {polynomial(_OUTERMOST_WEIGHT_COEFFS, 'pow(n, -0.5D)')})",
        weight2=f"IF(n > 5, score2 / norm + {polynomial(_SECOND_WEIGHT_COEFFS, 'pow(n, -0.5D)')}, 0)",
        plain_weight="sqrt(1 - 2 * (weight1 * weight1 + weight2 * weight2))",
        middle="IF(n > 3, plain_weight * try_divide(plain_sum, plain_norm), 0)",
        ratio="try_divide(pow(weight1 * range1 + weight2 * range2 + middle, 2), squares)",
    )
    return select_columns(weighted, [*by, "n"], w="IF(ratio > 1, 1, ratio)")


def multivariate_shapiro_wilk(
    df: DataFrame, columns: Sequence[str], group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run the multivariate normality test of Villaseñor-Alva and González-Estrada (2009) per segment and group.

    ``w`` is the mean Shapiro-Wilk statistic of the symmetrically whitened columns. It is null for fewer than
    twelve rows or a singular covariance.
    """
    return multivariate_shapiro_wilk_from_covariances(
        df,
        materialize(covariance_table(df, columns, [*by, group])),
        columns,
        [*by, group],
    )


def multivariate_shapiro_wilk_from_covariances(
    df: DataFrame, covariances: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Run ``multivariate_shapiro_wilk`` from a materialized ``covariance_table`` with any number of groups."""
    num_columns = len(columns)
    testable_groups = covariances.filter(
        f"n >= {_LARGE_SAMPLE_MIN_SIZE} AND inverse_root IS NOT NULL"
    )
    complete_cases = select_columns(df.filter(all_not_null(columns)), [*by, *columns])
    joined = join_lookup(
        complete_cases,
        select_columns(testable_groups, by, _mean="mean", _root="inverse_root"),
        by,
        "inner",
    )
    whitened = array(
        " + ".join(
            f"({quote(name)} - _mean[{i}]) * _root[{axis * num_columns + i}]"
            for i, name in enumerate(columns)
        )
        for axis in range(num_columns)
    )
    values = joined.selectExpr(
        *map(quote, by), f"posexplode({whitened}) AS (_axis, _value)"
    )
    mean_w = aggregate(
        _compute_w_statistic(values, "_value", [*by, "_axis"]), by, w="avg(w)"
    )
    test_stats = derive(
        select_columns(covariances, [*by, "n"]).join(mean_w, list(by), "left"),
        single_variance=f"exp(2 * {polynomial(_LARGE_SAMPLE_LOG_SD_COEFFS, 'ln(n)')})",
        variance=f"ln(({len(columns) - 1} + exp(single_variance)) / {len(columns)})",
        z=f"(ln(1 - w) - {polynomial(_LARGE_SAMPLE_MEAN_COEFFS, 'ln(n)')} - (single_variance - variance) / 2) / sqrt(variance)",
    )
    return select_columns(
        test_stats,
        [*by, "n", "w"],
        p_value=f"IF(n > {MAX_SIZE_FOR_P_VALUE}, NULL, {normal_upper_p('z')})",
    )
