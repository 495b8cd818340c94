"""Hypothesis tests and assumption checks for differences in unit price between districts."""

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import (
    derive,
    run_in_parallel,
    create_local_dataframe,
    select_columns,
)
from tabstat.operators.comparisons import (
    anova,
    group_summaries,
    levene,
    mean_tests,
    build_group_pairs,
    pairwise_box_m,
    pairwise_levene,
)
from tabstat.operators.normality import multivariate_shapiro_wilk, shapiro_wilk
from tabstat.operators.rank_comparisons import (
    kruskal_posthoc,
    kruskal_wallis,
    mann_whitney,
)
from tabstat.plans.market.inputs import district_unit_prices, load_enriched_listings
from tabstat.scratch import materialize
from tabstat.sources.outputs import OutputStore

ALPHA = 0.05
PRICES = ("unit_price", "price")

# Districts compared in the 'selected' scope, in addition to the comparison across all districts.
SELECTED_DISTRICTS = (5, 10, 11, 14)

# At or above this sample size, a district's mean is treated as normally distributed (central limit theorem).
LARGE_SAMPLE = 30

_PAIR = ["comuna_a", "comuna_b"]


def _load_scoped_unit_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    scopes = (
        f"IF(comuna IN {SELECTED_DISTRICTS}, array('all', 'selected'), array('all'))"
    )
    return derive(district_unit_prices(spark, input_dir), scope=f"explode({scopes})")


def _fill_missing_scopes(results: DataFrame, zero_fill_cols: list[str]) -> DataFrame:
    scopes = create_local_dataframe(
        results.sparkSession, [("all",), ("selected",)], "scope string"
    )
    filled_df = scopes.join(results, "scope", "left").fillna(
        0, ["n", "groups", *zero_fill_cols]
    )
    return filled_df.withColumnRenamed("groups", "districts")


def district_shapiro_wilk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test the normality of unit price in each district, using all of its listings."""
    return shapiro_wilk(
        district_unit_prices(spark, input_dir), "unit_price", ["comuna"]
    )


def district_multivariate_normality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test per district whether unit price and price are jointly normal, as discriminant analysis assumes."""
    return multivariate_shapiro_wilk(
        district_unit_prices(spark, input_dir), PRICES, "comuna"
    )


def district_levene(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test each pair of districts for equal variance in unit price."""
    return pairwise_levene(
        district_unit_prices(spark, input_dir), "unit_price", "comuna"
    )


def district_box_m(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test each pair of districts for equal covariance matrices of unit price and price."""
    return pairwise_box_m(
        district_unit_prices(spark, input_dir), PRICES, "comuna"
    ).drop("df")


def district_mean_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the mean unit prices of each pair of districts using the t-test and z-test."""
    return mean_tests(district_unit_prices(spark, input_dir), "unit_price", "comuna")


def district_mann_whitney(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the unit prices of each pair of districts using the Mann-Whitney U test."""
    return mann_whitney(district_unit_prices(spark, input_dir), "unit_price", "comuna")


def district_anova(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a one-way ANOVA on unit price across the selected districts and across all districts."""
    results = anova(
        _load_scoped_unit_prices(spark, input_dir), "unit_price", "comuna", ["scope"]
    )
    return _fill_missing_scopes(results, ["ss_between", "ss_within"])


def district_spread_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test ANOVA's equal-variance assumption for unit price across the selected districts and across all districts."""
    results = levene(
        _load_scoped_unit_prices(spark, input_dir), "unit_price", "comuna", ["scope"]
    )
    return _fill_missing_scopes(results.drop("ss_between", "ss_within"), [])


def district_kruskal_wallis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the Kruskal-Wallis test on unit price across the selected districts and across all districts."""
    return _fill_missing_scopes(
        kruskal_wallis(
            _load_scoped_unit_prices(spark, input_dir),
            "unit_price",
            "comuna",
            ["scope"],
        ),
        [],
    )


def district_kruskal_posthoc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test which pairs of districts differ in mean rank of unit price, correcting for multiple comparisons."""
    return kruskal_posthoc(
        _load_scoped_unit_prices(spark, input_dir),
        "unit_price",
        "comuna",
        ["scope"],
        ALPHA,
    )


def district_comparison_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the cleaned unit prices of each pair of districts, selecting the test based on assumption checks.

    Uses the t-test if both districts meet the normality assumption and Levene's test does not reject equal variances,
    and the Mann-Whitney U test otherwise. Each district needs at least three values that are not all equal.
    """
    outputs = OutputStore(spark, output_dir)
    listings = load_enriched_listings(spark, input_dir)
    # Round unit prices because floating-point error from imputed areas would otherwise hide ties.
    unit_prices = materialize(
        select_columns(listings, ["comuna"], value="round(unit_price, 6)").dropna()
    )
    shapiro_results, levene_results, mean_test_results, rank_test_results = (
        run_in_parallel(
            spark,
            [
                lambda: outputs.table(
                    "normality", shapiro_wilk(unit_prices, "value", ["comuna"])
                ),
                lambda: outputs.table(
                    "equal_variances", pairwise_levene(unit_prices, "value", "comuna")
                ),
                lambda: outputs.table(
                    "mean_tests", mean_tests(unit_prices, "value", "comuna")
                ),
                lambda: outputs.table(
                    "rank_tests", mann_whitney(unit_prices, "value", "comuna")
                ),
            ],
        )
    )
    normality_flags = select_columns(
        shapiro_results.filter("w IS NOT NULL"),
        ["comuna"],
        normal=f"n >= {LARGE_SAMPLE} OR p_value >= {ALPHA}",
    )
    pairs = (
        build_group_pairs(
            group_summaries(unit_prices, "value", "comuna").join(
                normality_flags, "comuna"
            ),
            "comuna",
        )
        .join(select_columns(levene_results, _PAIR, levene_p="p_value"), _PAIR)
        .join(select_columns(mean_test_results, [*_PAIR, "t", "t_p"]), _PAIR)
        .join(select_columns(rank_test_results, [*_PAIR, "w"], w_p="p_value"), _PAIR)
    )
    comparison = select_columns(
        derive(pairs, mean_a="a.mean", mean_b="b.mean"),
        [*_PAIR, "n_a", "n_b", "mean_a", "mean_b", "levene_p"],
        test=f"IF(a.normal AND b.normal AND levene_p >= {ALPHA}, 't', 'mann_whitney')",
        statistic="IF(test = 't', t, w)",
        p_value="IF(test = 't', t_p, w_p)",
        significant=f"p_value < {ALPHA}",
    )
    return outputs.table("district_comparison", comparison)
