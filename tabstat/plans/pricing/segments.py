"""Check the linear discriminant analysis (LDA) assumptions for classifying property types in each market segment."""

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import select_columns
from tabstat.functions.expressions import all_not_null
from tabstat.functions.scalars import unit_price
from tabstat.operators.cleaning import deduplicate_by_content
from tabstat.operators.comparisons import box_m_from_covariances
from tabstat.operators.joins import join_lookup
from tabstat.operators.moments import covariance_table
from tabstat.operators.normality import multivariate_shapiro_wilk_from_covariances
from tabstat.plans.pricing.inputs import build_plausibility_filter
from tabstat.scratch import materialize, release
from tabstat.sources.outputs import OutputStore
from tabstat.sources.tables import read_table

MARKET_KEYS = ("l2", "l3", "operation_type", "currency")
SEGMENT_KEYS = (*MARKET_KEYS, "month")
PRICE_COLUMNS = ("unit_price", "price")

# A covariance matrix is treated as singular, and cannot be tested, if a price column's relative variation or the
# fraction of its variance not explained by the other column is below this tolerance.
SINGULARITY_TOLERANCE = 1e-6


def _deduplicate_offers(listings: DataFrame) -> DataFrame:
    keys = [*MARKET_KEYS, "created_on", "property_type"]
    valid_listings = listings.filter(
        f"{build_plausibility_filter('surface_total')} AND surface_covered > 0 AND {all_not_null(keys)}"
    )
    return select_columns(
        deduplicate_by_content(
            valid_listings, "id", [*keys, "surface_total", "surface_covered", "price"]
        ),
        [*MARKET_KEYS, "property_type", "price"],
        month="trunc(date(created_on), 'month')",
        unit_price=unit_price("2 * price", "surface_total + surface_covered"),
    )


def segment_assumption_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each segment's prices for multivariate normality within property types and equal covariance across them.

    A segment holds the valid, deduplicated listings for one neighbourhood, month, operation type and currency. The
    report has one row per segment and property type, with the joint normality test of unit price and price. Box's M
    test compares the property types with an invertible covariance matrix (counted in ``types``) and requires at least
    two. The number of segments is unbounded.
    """
    offers = materialize(_deduplicate_offers(read_table(spark, input_dir, "listings")))
    group_keys = [*SEGMENT_KEYS, "property_type"]
    covariances = materialize(
        covariance_table(offers, PRICE_COLUMNS, group_keys, SINGULARITY_TOLERANCE)
    )
    box_m = box_m_from_covariances(
        covariances.filter("log_determinant IS NOT NULL"),
        len(PRICE_COLUMNS),
        SEGMENT_KEYS,
    )
    normality = multivariate_shapiro_wilk_from_covariances(
        offers, covariances, PRICE_COLUMNS, group_keys
    ).withColumnRenamed("p_value", "normality_p")
    report = select_columns(
        join_lookup(normality, box_m, SEGMENT_KEYS, skewed_like=covariances),
        normality.columns,
        types="nvl(groups, 0)",
        box_statistic="statistic",
        box_p="p_value",
    )
    report = OutputStore(spark, output_dir).table("assumptions", report)
    release(offers, covariances)
    return report
