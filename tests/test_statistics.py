"""Tests for summary statistics, hypothesis tests and evaluation metrics on hand-computed cases and degenerate groups."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tabstat.frames import create_local_dataframe
from tabstat.operators import binning, comparisons, evaluation, summaries
from tabstat.operators.moments import correlations
from tabstat.operators.normality import shapiro_wilk
from tabstat.operators.rank_comparisons import kruskal_wallis, mann_whitney
from tabstat.operators.reshaping import uncount
from tests import brute_force
from tests.support import collect_sorted_rows

# For the two_groups fixture, t is -sqrt(5.88). With six degrees of freedom, its p-value has a closed form.
P_VALUE = 1 - (5.88 / 11.88) ** 0.5 * (1 + 6 / 11.88 / 2 + 3 / 8 * (6 / 11.88) ** 2)


def make_grouped_df(spark, **groups):
    return create_local_dataframe(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "g string, x double",
    )


def assert_fields(row, **expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=1e-6)


@pytest.fixture
def two_groups(spark):
    return make_grouped_df(spark, a=[1, 2, 3, 4, None], b=[3, 5, 7, 9])


def test_describe(cluster):
    rows = [(x, 0.1, None, 4 if x == 1 else None) for x in (1, 2, 2, 3, 3, 10, None)]
    df = create_local_dataframe(
        cluster, rows, "x int, constant double, missing int, single int"
    )
    actual = {row.variable: row for row in summaries.describe(df, df.columns).collect()}
    assert_fields(
        actual["x"], n=6, q1=2, median=2.5, q3=3, mode=2, variance=10.7, mad=0.7413
    )
    assert_fields(actual["x"], skewness=1.577413, kurtosis=3.845314)
    assert_fields(actual["constant"], n=7, variance=0, cv=0, mad=0, skewness=None)
    assert_fields(
        actual["missing"], n=0, mean=None, mode=None, median=None, variance=None
    )
    assert_fields(actual["single"], n=1, mean=4, iqr=0, variance=None)


def test_correlation_is_null_for_constant_column(cluster):
    df = cluster.range(0, 999, 1, 7).selectExpr("id AS a", "0.1D AS b")
    assert [row.correlation for row in correlations(df, ["a", "b"]).collect()] == [
        1,
        None,
        None,
        None,
    ]


def test_bins_are_right_closed(spark):
    assert [
        row.x
        for row in binning.bin_equal_width(
            make_grouped_df(spark, a=[1, 4, 7, 10, None]), ["x"], 3
        ).collect()
    ] == [*(0, 0, 1, 2, None)]
    binned_df = binning.with_quantile_bin(
        make_grouped_df(spark, a=[1, 2, 3, 4, 5]), "x", 2, "bin"
    )
    assert [row.bin for row in binned_df.collect()] == [0, 0, 0, 1, 1]
    tied_df = binning.with_quantile_bin(
        make_grouped_df(spark, a=[1, 1, 1, 2, 2, 2, 2, 2, 3]), "x", 4, "bin"
    )
    assert [row.bin for row in tied_df.collect()] == [0] * 8 + [1]


def test_histograms_of_constant_and_all_null_columns(spark):
    df = create_local_dataframe(
        spark, [(0, 5, None), (0, 5, None), (9, 5, None)], "a int, b int, c int"
    )
    expected = [
        ("a", 0, 0, 3, 2),
        ("a", 1, 3, 6, 0),
        ("a", 2, 6, 9, 1),
        ("b", 0, 5, 5, 3),
    ]
    assert collect_sorted_rows(binning.histograms(df, df.columns)) == expected


def test_pie_slices_avoid_double_counting_and_round_half_to_even(spark):
    df = uncount(
        create_local_dataframe(
            spark, [("a", 789), ("b", 6), ("c", 5), (None, 50)], "g string, n int"
        ),
        "n",
    )
    slices_df = summaries.with_pie_slices(
        summaries.frequency_table(df, "g"), "g", 1, "rest"
    )
    expected = [(1, "a", 98.62), (2, "rest", 1.38), (3, "rest", 1.38)]
    assert (
        collect_sorted_rows(slices_df.select("rank", "slice", "slice_percent"))
        == expected
    )


def test_value_on_tukey_fence_is_not_an_outlier(spark):
    (box_stats,) = summaries.box_statistics(
        make_grouped_df(spark, a=[-1.5, 2, 3, 4, 7]), "x"
    ).collect()
    assert_fields(
        box_stats,
        q1=2,
        q3=4,
        whisker_low=2,
        whisker_high=7,
        outliers_low=1,
        outliers_high=0,
    )


def test_two_sample_statistics(two_groups):
    assert_fields(
        comparisons.pairwise_levene(two_groups, "x", "g").first(), statistic=2.4, df=6
    )
    assert_fields(
        comparisons.anova(two_groups, "x", "g").first(), statistic=5.88, p_value=P_VALUE
    )
    assert_fields(mann_whitney(two_groups, "x", "g").first(), w=1.5, exact=False)
    assert_fields(kruskal_wallis(two_groups, "x", "g").first(), statistic=3.563253)
    assert_fields(
        evaluation.area_under_roc(two_groups, "g = 'b'", "x").first(), auc=0.90625
    )


@pytest.mark.parametrize(
    ("alternative", "p"),
    [("two-sided", P_VALUE), ("less", P_VALUE / 2), ("greater", 1 - P_VALUE / 2)],
)
def test_t_test_alternative_hypotheses(two_groups, alternative, p):
    assert_fields(
        comparisons.mean_tests(two_groups, "x", "g", alternative=alternative).first(),
        t=-2.424871,
        t_p=p,
    )


def test_hypothesis_tests_return_null_for_degenerate_groups(spark):
    constant_df = make_grouped_df(spark, a=[0.1] * 3, b=[0.1] * 7)
    assert_fields(
        comparisons.mean_tests(constant_df, "x", "g").first(),
        difference=0,
        t=None,
        t_low=None,
        z_p=None,
    )
    assert_fields(
        comparisons.anova(constant_df, "x", "g").first(), statistic=None, p_value=None
    )
    assert_fields(mann_whitney(constant_df, "x", "g").first(), w=10.5, p_value=None)
    assert_fields(
        kruskal_wallis(constant_df, "x", "g").first(), statistic=None, p_value=None
    )
    two_row_groups_df = make_grouped_df(spark, a=[0.1, 0.7], b=[1000.1, 1000.4])
    assert_fields(
        comparisons.pairwise_levene(two_row_groups_df, "x", "g").first(), statistic=None
    )


def test_pairwise_tests_raise_on_too_many_groups(spark):
    df = spark.range(1000).selectExpr("id div 2 AS g", "id AS x")
    with pytest.raises(PySparkException, match="to compare pairwise"):
        comparisons.mean_tests(df, "x", "g").collect()


def test_shapiro_wilk_across_sample_sizes(cluster):
    samples = {
        f"n{n}": np.random.default_rng(n).gamma(5, size=n)
        for n in (4, 5, 6, 11, 12, 5001)
    }
    # The weights of eleven men, the example in Shapiro and Wilk (1965).
    published_sample = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    df = make_grouped_df(
        cluster,
        **samples,
        published=published_sample,
        three=[1, 2, 4],
        two=[1, 2],
        flat=[3] * 9,
    )
    actual = {row.g: row for row in shapiro_wilk(df, "x", ["g"]).collect()}
    for name, values in samples.items():
        assert (actual[name].w, actual[name].p_value) == pytest.approx(
            brute_force.shapiro_wilk(values)
        )
    assert (
        actual["published"].w == pytest.approx(0.79, abs=0.005)
        and actual["published"].p_value < 0.01
    )
    assert_fields(actual["three"], w=27 / 28, p_value=0.636887)
    assert actual["two"].w is actual["flat"].w is actual["flat"].p_value is None


def test_confusion_statistics_edge_cases(spark):
    matrices = [(0, 0, 0, 0), (5, 0, 0, 5), (0, 10, 0, 0)]
    counts_df = create_local_dataframe(
        spark, matrices, "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    empty, all_correct, all_wrong = evaluation.with_confusion_statistics(
        counts_df, *evaluation.CONFUSION_STATISTICS
    ).collect()
    assert set(empty[4:]) == {None}
    assert_fields(
        all_correct, kappa=1, accuracy_low=0.025**0.1, accuracy_high=1, mcnemar_p=None
    )
    assert_fields(
        all_wrong, accuracy_low=0, accuracy_high=1 - 0.025**0.1, sensitivity=None, f1=0
    )


def test_threshold_sweep_is_inclusive_and_finds_break_even_point(two_groups):
    sweep_df = evaluation.threshold_sweep(two_groups, "g = 'b'", "x", [3, 5, 10])
    assert collect_sorted_rows(sweep_df) == [
        (3, 4, 2, 0, 2),
        (5, 3, 0, 1, 4),
        (10, 0, 0, 4, 4),
    ]
    assert evaluation.break_even_threshold(sweep_df) == pytest.approx(
        3 + 2 * (1 / 3) / (1 / 3 + 1 / 4)
    )
    assert evaluation.break_even_threshold(sweep_df.filter("threshold > 3")) is None
