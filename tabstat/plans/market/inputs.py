"""Input views of the workbook listings for the market reports.

Rows with the same id are duplicates, so each view selects its columns first and then deduplicates. The latitude
and longitude columns are swapped in the source workbooks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import derive, select_columns
from tabstat.functions.expressions import all_not_null
from tabstat.functions.scalars import standard_area, unit_price
from tabstat.operators.cleaning import swap_columns, swap_if_out_of_order, apply_patches
from tabstat.operators.imputation import fill_by_ratio, fill_by_rules
from tabstat.operators.joins import join_lookups
from tabstat.operators.moments import moments
from tabstat.scratch import materialize
from tabstat.sources.tables import read_table

# Listings larger or further north than these limits are data entry errors, not homes in the city.
VALID_AREA_FILTER = "surface_total <= 5000"
VALID_LISTING_FILTER = f"lat <= -34 AND {VALID_AREA_FILTER}"

MEASURES = (
    "lat",
    "lon",
    "rooms",
    "bedrooms",
    "bathrooms",
    "surface_total",
    "surface_covered",
    "price",
)
CLUSTER_VARIABLES = ("lat", "lon", "rooms", "surface_total", "surface_covered", "price")
COMPONENT_VARIABLES = (
    "lat",
    "lon",
    "rooms",
    "bathrooms",
    "bedrooms",
    "surface_total",
    "surface_covered",
    "price",
)

SEED = 893

# Assume rooms = bedrooms + 1 (except for studios) and at least one bathroom.
ROOM_IMPUTATION_RULES = (
    ("bathrooms", "1"),
    ("bedrooms", "IF(rooms > 1, rooms - 1, NULL)"),
    ("rooms", "try_add(bedrooms, 1)"),
    (
        "rooms",
        "CASE WHEN bathrooms = 1 THEN 1 WHEN bathrooms > 1 THEN try_add(bathrooms, 1) END",
    ),
    (
        "bedrooms",
        "CASE WHEN rooms = 1 AND bathrooms = 1 THEN 1 WHEN rooms > 1 AND bathrooms > 1 THEN rooms - 1 END",
    ),
)


def clean_listings(raw_df: DataFrame) -> DataFrame:
    """Deduplicate listings, drop invalid rows, fix swapped coordinates and areas, and impute areas and room counts."""
    valid_df = swap_columns(raw_df.distinct(), "lat", "lon").filter(
        VALID_LISTING_FILTER
    )
    corrected_df = materialize(
        swap_if_out_of_order(valid_df, "surface_covered", "surface_total")
    )
    return fill_by_rules(
        fill_by_ratio(corrected_df, "surface_covered", "surface_total"),
        ROOM_IMPUTATION_RULES,
    )


def enrich_listings(
    cleaned_df: DataFrame,
    patches: DataFrame,
    neighbourhoods: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Apply manual neighbourhood patches, join the district and list price lookups, and derive the unit price."""
    districts = neighbourhoods.withColumnRenamed("barrio", "l3")
    list_prices = select_columns(
        prices, [], l3="barrio", list_price_m2="double(precio_m2)"
    )
    patched_df = apply_patches(cleaned_df, patches, "id", ["l3"], "patch_no")
    return select_columns(
        join_lookups(patched_df, [(districts, ["l3"]), (list_prices, ["l3"])]),
        ["id", "l3", *MEASURES, "barrio_corregido", "comuna", "zona", "list_price_m2"],
        standard_area=standard_area("surface_covered", "surface_total"),
        unit_price=unit_price("price", "standard_area"),
    )


def load_enriched_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load all cleaned listings, enriched with district, list price and unit price."""
    table_names = (
        "ph_listings",
        "listing_patches",
        "neighbourhoods",
        "neighbourhood_prices",
    )
    raw_df, *lookups = (read_table(spark, input_dir, name) for name in table_names)
    return enrich_listings(
        clean_listings(select_columns(raw_df, ["id", "l3", *MEASURES])), *lookups
    )


def load_distinct_listings(
    spark: SparkSession, input_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load the id and the given columns from the raw listings, dropping duplicates."""
    return select_columns(
        read_table(spark, input_dir, "ph_listings"), ["id", *columns]
    ).distinct()


def compute_unit_prices(raw_df: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Return district, price and unit price for rows with both areas present. ``raw_df`` may be a stream."""
    priced_df = derive(
        raw_df,
        barrio="l3",
        unit_price=unit_price("2 * price", "surface_total + surface_covered"),
    )
    joined_df = priced_df.filter("unit_price IS NOT NULL").join(
        neighbourhoods, "barrio"
    )
    return select_columns(joined_df, ["id", "comuna", "unit_price", "price"])


def district_unit_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply ``compute_unit_prices`` to the input tables and deduplicate the result."""
    tables = (
        read_table(spark, input_dir, name) for name in ("ph_listings", "neighbourhoods")
    )
    return compute_unit_prices(*tables).distinct()


def complete_listings(
    spark: SparkSession,
    input_dir: str,
    variables: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Load the valid listings with no nulls in ``variables``, without imputation."""
    listings = swap_columns(
        load_distinct_listings(spark, input_dir, [*extra_columns, *variables]),
        "lat",
        "lon",
    )
    return listings.filter(f"{VALID_LISTING_FILTER} AND {all_not_null(variables)}")


def standardized_listings(
    spark: SparkSession,
    input_dir: str,
    variables: Sequence[str] = CLUSTER_VARIABLES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Materialize ``complete_listings`` and standardize each variable to z-scores."""
    listings = materialize(
        complete_listings(spark, input_dir, variables, extra_columns)
    )
    return moments(listings, variables).standardize(listings)
