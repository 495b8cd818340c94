"""Nonparametric rank tests for comparing groups. Tied values are assigned their average rank."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.frames import aggregate, derive, select_columns
from tabstat.functions.distributions import (
    chi_square_p,
    normal_two_sided_p,
    zero_small_p_value,
    with_normal_quantile,
)
from tabstat.functions.expressions import array, number
from tabstat.operators.comparisons import MAX_PAIRED_GROUPS, build_group_pairs
from tabstat.operators.joins import with_group_aggregates
from tabstat.operators.ordering import mid_ranks, with_running_counts
from tabstat.operators.quantiles import value_counts
from tabstat.operators.reshaping import level_at, collect_levels, with_level_index
from tabstat.scratch import materialize

# Use the exact rank-sum distribution when both groups are below this size and there are no ties.
EXACT_TEST_SIZE_THRESHOLD = 50


def mann_whitney(
    df: DataFrame, value: str, group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test for each pair of groups, where ``w`` is the U statistic of group a.

    The distinct values are sorted once, and all pairs reuse the per-group running counts. Unless ``exact``, the
    p-value uses the normal approximation with tie and continuity corrections. It is null if all values are equal.
    """
    counts = materialize(value_counts(df, value, [*by, group]))
    levels = collect_levels(counts, group, MAX_PAIRED_GROUPS)
    count_cols = [f"slot{i}" for i in range(max(len(levels), 1))]
    wide_counts = aggregate(
        with_level_index(counts, group, levels),
        [*by, "value"],
        **{
            col: f"sum(IF(_slot = {i}, frequency, 0))"
            for i, col in enumerate(count_cols)
        },
    )
    running_counts = with_running_counts(wide_counts, count_cols, "value", by)
    long_counts = running_counts.selectExpr(
        "*",
        f"posexplode({array(f'double({col})' for col in count_cols)}) AS (_slot, own)",
    )
    group_stats = aggregate(
        long_counts.where("own > 0"),
        [*by, "_slot"],
        n="bigint(sum(own))",
        lowest="min(value)",
        highest="max(value)",
        own_ties="sum(own * (own * own - 1))",
        wins=array(f"sum(own * (running_{col} - {col} / 2))" for col in count_cols),
        shared_ties=array(
            f"sum(3 * own * {col} * (own + {col}))" for col in count_cols
        ),
    )
    pairs = derive(
        build_group_pairs(
            group_stats.withColumn(group, level_at(counts, group, levels)), group, by
        ),
        w="a.wins[b._slot]",
        ties="a.own_ties + b.own_ties + a.shared_ties[b._slot]",
        exact=f"greatest(n_a, n_b) < {EXACT_TEST_SIZE_THRESHOLD} AND ties = 0",
        variance="double(n_a) * n_b / 12 * (n_a + n_b + 1 - ties / (n_a + n_b) / (n_a + n_b - 1))",
        varies="least(a.lowest, b.lowest) < greatest(a.highest, b.highest)",
        z="IF(varies, try_divide(greatest(abs(w - double(n_a) * n_b / 2) - 0.5D, 0), sqrt(variance)), NULL)",
    )
    pairs = pairs.withColumn(
        "exact_p", F.pandas_udf(_exact_p_values, "double")("exact", "w", "n_a", "n_b")
    )
    p_value = f"IF(exact, {zero_small_p_value('exact_p')}, {normal_two_sided_p('z')})"
    return select_columns(
        pairs,
        [*by, f"{group}_a", f"{group}_b", "n_a", "n_b", "w"],
        p_value=p_value,
        exact="exact",
    )


def _exact_p_values(
    exact: pd.Series, w: pd.Series, n_a: pd.Series, n_b: pd.Series
) -> pd.Series:
    rows = zip(exact, w, n_a, n_b)
    return pd.Series(
        [_exact_p(*map(int, args)) if is_exact else None for is_exact, *args in rows],
        dtype=float,
    )


def _exact_p(w: int, n_a: int, n_b: int) -> float:
    """Compute the exact two-sided p-value, expanding a Gaussian binomial to count the permutations for each ``w``."""
    permutation_counts = np.zeros(min(w, n_a * n_b - w) + 1, dtype=object)
    permutation_counts[0] = 1
    for i in range(1, n_a + 1):
        permutation_counts[n_b + i :] -= permutation_counts[: -(n_b + i)].copy()
        for start in range(i):
            permutation_counts[start::i] = permutation_counts[start::i].cumsum()
    return min(1.0, 2 * permutation_counts.sum() / math.comb(n_a + n_b, n_a))


def _mean_ranks(df: DataFrame, value: str, group: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's size, mean rank within its segment and contribution to the segment's tie correction."""
    counts = materialize(value_counts(df, value, [*by, group]))
    return aggregate(
        counts.join(mid_ranks(counts, "value", by, weight="frequency"), [*by, "value"]),
        [*by, group],
        n="sum(frequency)",
        total="max(group_size)",
        mean_rank="sum(frequency * mid_rank) / sum(frequency)",
        ties="sum(frequency * (pow(tied, 2) - 1))",
        varies="bool_or(tied < group_size)",
    )


def kruskal_wallis(
    df: DataFrame, value: str, group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run the tie-corrected Kruskal-Wallis test per segment; null with fewer than two groups or distinct values."""
    segment_stats = aggregate(
        _mean_ranks(df, value, group, by),
        by,
        n="coalesce(sum(n), 0)",
        groups="int(count(*))",
        spread="sum(n * pow(mean_rank - (total + 1) / 2, 2))",
        ties="sum(ties)",
        varies="bool_or(varies)",
    )
    return select_columns(
        segment_stats,
        [*by, "n", "groups"],
        statistic="IF(groups > 1 AND varies, try_divide(12 * spread / n / (n + 1), 1 - ties / (pow(n, 3) - n)), NULL)",
        p_value=chi_square_p("statistic", "groups - 1"),
    )


def kruskal_posthoc(
    df: DataFrame, value: str, group: str, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Compare mean ranks pairwise at family-wise error rate ``alpha`` (Siegel and Castellan 1988)."""
    group_stats = with_group_aggregates(
        materialize(_mean_ranks(df, value, group, by)), by, groups="count(*)"
    )
    pairs = with_normal_quantile(
        build_group_pairs(group_stats, group, by),
        f"1 - {number(alpha)} / a.groups / (a.groups - 1)",
        "z",
    )
    return derive(
        pairs,
        rank_gap="abs(a.mean_rank - b.mean_rank)",
        critical_gap="z * sqrt(a.total / 12 * (a.total + 1) * (1 / n_a + 1 / n_b))",
        different="rank_gap > critical_gap",
    ).drop("a", "b", "z")
