"""Hypothesis tests that compare group means and variances.

All tests are computed from per-group summary statistics. Columns in ``by`` split the input into segments that are
tested independently in the same job. Pairwise tests return one row per pair of groups, with
``<group>_a`` < ``<group>_b``; filter the input to two groups for a single test.
"""

from collections.abc import Sequence
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.frames import (
    aggregate,
    collect_bounded,
    derive,
    create_local_dataframe,
    select_columns,
    get_column_type,
)
from tabstat.functions.distributions import (
    chi_square_p,
    f_p,
    normal_two_sided_p,
    student_critical_value,
    student_two_sided_p,
)
from tabstat.functions.expressions import all_not_null, array, number, quote, text
from tabstat.operators.joins import join_lookup, with_group_aggregates
from tabstat.operators.moments import covariance_table, decompose_covariance
from tabstat.operators.ordering import top_n_per_group
from tabstat.operators.quantiles import quantiles
from tabstat.operators.summaries import basic_statistics
from tabstat.scratch import materialize

MAX_PAIRED_GROUPS = 200

_PAIR_WITHIN_SUM_OF_SQUARES = "((a.n - 1) * a.variance + (b.n - 1) * b.variance)"


def group_summaries(
    df: DataFrame, value: str, group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``basic_statistics`` per group, ignoring rows with a null value or grouping key."""
    non_null_df = df.filter(f"({value}) IS NOT NULL AND {all_not_null([*by, group])}")
    return aggregate(non_null_df, [*by, group], **basic_statistics(value))


def build_group_pairs(
    summaries_df: DataFrame, group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair of groups, with their summaries as structs ``a`` and ``b``.

    The input must have one row per group, including its size ``n``. The job fails if a segment has more than
    ``MAX_PAIRED_GROUPS`` groups.
    """
    ranked_df = top_n_per_group(
        summaries_df, MAX_PAIRED_GROUPS + 1, [quote(group)], by, rank="_place"
    )
    fields = ", ".join(["_place", *map(quote, summaries_df.columns)])
    error_expr = f"raise_error({text(f'Found more than {MAX_PAIRED_GROUPS} levels of {group} to compare pairwise.')})"
    group_lists_df = aggregate(
        ranked_df,
        by,
        _groups=f"IF(count(*) > {MAX_PAIRED_GROUPS}, {error_expr}, collect_list(struct({fields})))",
    )
    exploded_df = derive(group_lists_df, a="explode(_groups)")
    pairs_df = select_columns(
        exploded_df,
        [*by, "a"],
        b="explode(filter(_groups, other -> other._place > a._place))",
    )
    group_exprs = {f"{group}_{side}": f"{side}.{quote(group)}" for side in "ab"}
    return select_columns(
        pairs_df, by, **group_exprs, n_a="a.n", n_b="b.n", a="a", b="b"
    )


def mean_tests(
    df: DataFrame,
    value: str,
    group: str,
    by: Sequence[str] = (),
    confidence_level: float = 0.95,
    hypothesized_difference: float = 0.0,
    alternative: str = "two-sided",
) -> DataFrame:
    """Run pairwise pooled-variance t-tests and z-tests on mean(a) - mean(b), with two-sided confidence intervals.

    ``hypothesized_difference`` is the difference under the null hypothesis. ``alternative`` is 'two-sided', 'greater'
    or 'less' and only affects the p-values. Groups with fewer than two values are skipped, and a zero standard error
    yields nulls.
    """
    sign = {"two-sided": 0, "greater": 1, "less": -1}[alternative]

    def build_test_exprs(
        name: str, two_sided_p: str, critical_value: str
    ) -> dict[str, str]:
        one_sided_p = f"0.5D - signum({sign} * {name}) * (1 - {two_sided_p}) / 2"
        return {
            name: f"(difference - {number(hypothesized_difference)}) / {name}_error",
            f"{name}_p": one_sided_p if sign else two_sided_p,
            f"{name}_low": f"difference - {critical_value} * {name}_error",
            f"{name}_high": f"difference + {critical_value} * {name}_error",
        }

    pairs_df = derive(
        build_group_pairs(
            group_summaries(df, value, group, by).filter("n >= 2"), group, by
        ),
        df="n_a + n_b - 2",
        difference="a.mean - b.mean",
        t_error=f"nullif(sqrt({_PAIR_WITHIN_SUM_OF_SQUARES} / df * (1 / n_a + 1 / n_b)), 0)",
        z_error="nullif(sqrt(a.variance / n_a + b.variance / n_b), 0)",
        t_critical=student_critical_value(confidence_level, "df"),
    )
    return derive(
        pairs_df,
        **build_test_exprs("t", student_two_sided_p("t", "df"), "t_critical"),
        **build_test_exprs(
            "z",
            normal_two_sided_p("z"),
            number(NormalDist().inv_cdf((1 + confidence_level) / 2)),
        ),
    ).drop("a", "b", "t_error", "z_error", "t_critical")


def anova(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Run a one-way ANOVA across all groups in each segment."""
    summaries_df = materialize(group_summaries(df, value, group, by))
    sums_of_squares_df = aggregate(
        with_group_aggregates(summaries_df, by, grand_mean="sum(n * mean) / sum(n)"),
        by,
        n="coalesce(sum(n), 0)",
        groups="int(count(*))",
        ss_between="IF(count(*) > 1, sum(n * pow(mean - grand_mean, 2)), 0)",
        ss_within="coalesce(sum((n - 1) * variance), 0)",
    )
    return derive(
        sums_of_squares_df,
        statistic="try_divide(try_divide(ss_between, groups - 1), try_divide(ss_within, n - groups))",
        p_value=f_p("statistic", "groups - 1", "n - groups"),
    )


def _median_deviations(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    values_df = select_columns(df, keys, value=value)
    joined_df = join_lookup(
        values_df, quantiles(values_df, "value", {"median": 0.5}, keys), keys, "inner"
    )
    return select_columns(joined_df, keys, deviation="abs(value - median)")


def levene(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Run Levene's test for equal variances, an ``anova`` of absolute deviations from the group medians."""
    return anova(_median_deviations(df, value, [*by, group]), "deviation", group, by)


def pairwise_levene(
    df: DataFrame, value: str, group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Levene's test for each pair of groups with at least two values each.

    The result is null if the absolute deviations have zero variance in both groups.
    """
    summaries_df = group_summaries(
        _median_deviations(df, value, [*by, group]), "deviation", group, by
    ).filter("n >= 2")
    # Treat rounding error as zero variance, e.g. when a group's two values are equidistant from their median.
    summaries_df = derive(
        summaries_df, variance="IF(maximum - minimum <= 1e-11 * maximum, 0, variance)"
    )
    return derive(
        build_group_pairs(summaries_df, group, by),
        df="n_a + n_b - 2",
        statistic=f"try_divide(pow(a.mean - b.mean, 2) / (1 / n_a + 1 / n_b), {_PAIR_WITHIN_SUM_OF_SQUARES} / df)",
        p_value=f_p("statistic", "1", "df"),
    ).drop("a", "b")


def box_m(
    df: DataFrame, columns: Sequence[str], group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Box's M test for equal covariance matrices per segment. The result is null if any matrix is singular."""
    return box_m_from_covariances(
        covariance_table(df, columns, [*by, group]), len(columns), by
    ).drop("groups")


def box_m_from_covariances(
    covariances_df: DataFrame, num_columns: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute Box's M and its chi-square approximation (Box 1949) per segment from a ``covariance_table``."""
    num_entries = num_columns * (num_columns + 1) // 2
    sums_df = aggregate(
        covariances_df,
        by,
        groups="int(count(*))",
        own="IF(count(*) > 1 AND count(log_determinant) = count(*), sum((n - 1) * log_determinant), NULL)",
        freedom="sum(n - 1)",
        inverse_freedoms="sum(try_divide(1, n - 1))",
        upper=array(
            f"try_divide(sum((n - 1) * upper[{i}]), sum(n - 1))"
            for i in range(num_entries)
        ),
    )
    correction = number(
        (2 * num_columns**2 + 3 * num_columns - 1) / (6 * (num_columns + 1))
    )
    results_df = derive(
        sums_df.withColumn("pooled", decompose_covariance(F.col("upper"), num_columns)),
        excess="freedom * pooled.log_determinant - own",
        m="IF(excess < 0, 0, excess)",
        statistic=f"m * (1 - try_divide((inverse_freedoms - try_divide(1, freedom)) * {correction}, groups - 1))",
        df=f"nvl2(m, {num_entries} * (groups - 1), NULL)",
    )
    return select_columns(
        results_df,
        [*by, "groups", "m", "statistic", "df"],
        p_value=chi_square_p("statistic", "df"),
    )


def pairwise_box_m(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """Run Box's M test for each pair of groups with more than ``len(columns)`` rows each."""
    covariances_df = materialize(
        covariance_table(df, columns, [group]).filter(f"n > {len(columns)}")
    )
    group_sizes = sorted(
        collect_bounded(
            select_columns(covariances_df, [group, "n"]),
            MAX_PAIRED_GROUPS,
            f"levels of {group}",
        )
    )
    rows = [
        (a, b, level, n_a, n_b)
        for (a, n_a), (b, n_b) in combinations(group_sizes, 2)
        for level in (a, b)
    ]
    group_schema = ", ".join(
        f"{quote(name)} {get_column_type(df, group)}"
        for name in (f"{group}_a", f"{group}_b", group)
    )
    pairs_df = create_local_dataframe(
        df.sparkSession, rows, f"{group_schema}, n_a bigint, n_b bigint"
    )
    pair_covariances_df = join_lookup(pairs_df, covariances_df, [group], "inner")
    return box_m_from_covariances(
        pair_covariances_df, len(columns), pairs_df.drop(group).columns
    ).drop("groups")
