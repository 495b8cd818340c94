"""Clean the raw workbook listings and report the price per square metre by district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.frames import (
    aggregate,
    derive,
    run_in_parallel,
    create_local_dataframe,
    select_columns,
)
from tabstat.functions.expressions import all_not_null
from tabstat.operators.cleaning import swap_columns, exclude_values
from tabstat.operators.ordering import drop_rows_at, rows_at, with_positions
from tabstat.operators.sampling import sample_rows
from tabstat.operators.summaries import summarize
from tabstat.plans.market.inputs import (
    CLUSTER_VARIABLES,
    MEASURES,
    VALID_LISTING_FILTER,
    SEED,
    clean_listings,
    load_distinct_listings,
    load_enriched_listings,
)
from tabstat.sources.delimited import write_csv
from tabstat.sources.outputs import OutputStore
from tabstat.sources.tables import read_table

REPORTED_VARIABLES = (*MEASURES, "standard_area", "unit_price", "list_price_m2")
AUDITED_VARIABLES = ("surface_covered", "rooms", "bedrooms", "bathrooms", "price")
SAMPLE_SIZE = 500
EXPENSIVE_PRICE_THRESHOLD = 400_000

# Positions in id order of the listings rejected in manual review: the first row, then the 304th remaining row.
REJECTED_POSITIONS = (1, 305)

# Manual review steps, in order: (required non-null columns, reviewed positions, rejected positions).
REVIEWS = {
    "building": ((), (1,), (1,)),
    "duplicate": ((), (243, 304), (304,)),
    "isolated": ((), (393, 261, 364), ()),
    "isolated_complete": (CLUSTER_VARIABLES, (393, 261, 364), ()),
}


def ph_listings_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the listings, drop implausible rows, and fix swapped coordinates, areas and room counts."""
    return clean_listings(read_table(spark, input_dir, "ph_listings"))


def district_listings_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned listings as CSV, with their district, zone, list price and unit price."""
    listings = load_enriched_listings(spark, input_dir)
    write_csv(listings, OutputStore(spark, output_dir).path("district_listings"))
    return listings


def district_price_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize prices, sizes and unit prices per district, and export the underlying listings.

    Districts with no listings are included with n = 0.
    """
    outputs = OutputStore(spark, output_dir)
    listings = load_enriched_listings(spark, input_dir)
    districts = read_table(spark, input_dir, "neighbourhoods").select("comuna")
    district_rows = listings.filter("comuna IS NOT NULL").unionByName(
        districts, allowMissingColumns=True
    )
    report, _ = run_in_parallel(
        spark,
        [
            lambda: outputs.table(
                "district_prices",
                summarize(district_rows, REPORTED_VARIABLES, ["comuna"]),
            ),
            lambda: write_csv(listings, outputs.path("district_listings")),
        ],
    )
    return report


def listing_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Draw a seeded sample of 500 listings for inspection, reproducible on any cluster."""
    return sample_rows(
        load_distinct_listings(spark, input_dir, ["l3", *MEASURES]),
        SAMPLE_SIZE,
        ["id"],
        SEED,
    )


def listings_drop_by_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the rejected listings by their position in id order, and renumber the remaining rows."""
    remaining = drop_rows_at(
        load_distinct_listings(spark, input_dir, ["l3", "price"]),
        REJECTED_POSITIONS,
        ["id"],
    )
    return remaining.select("id", "old_position", "new_position", "l3", "price")


def listing_review_sheet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the cleaned listings for manual review, by their position in id order at each review step."""
    listings = clean_listings(
        select_columns(
            read_table(spark, input_dir, "ph_listings"), ["id", "l3", *MEASURES]
        )
    )
    review_rows, rejected_ids = [], []
    for review, (required_columns, positions, rejected_positions) in REVIEWS.items():
        remaining = exclude_values(listings, "id", rejected_ids).filter(
            all_not_null(required_columns)
        )
        for row in rows_at(remaining, positions, ["id"]).collect():
            review_rows.append(
                (review, positions.index(row.position) + 1, row.position, *row[:-1])
            )
            if row.position in rejected_positions:
                rejected_ids.append(row.id)
    return create_local_dataframe(
        spark,
        review_rows,
        f"review string, pick int, position bigint, {listings.schema.toDDL()}",
    )


def listing_cleaning_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the workbook rows that each cleaning step drops or repairs, to monitor source data quality."""
    workbook = swap_columns(read_table(spark, input_dir, "ph_listings"), "lat", "lon")
    listings = derive(
        aggregate(workbook, ["id", *MEASURES], copies="count(*)"),
        kept=f"({VALID_LISTING_FILTER}) IS TRUE",
    )
    metrics = {
        "delivered": "coalesce(sum(copies), 0)",
        "repeated": "coalesce(sum(copies - 1), 0)",
        "implausible": "count_if(NOT kept)",
        "kept": "count_if(kept)",
        "exchanged_areas": "count_if(kept AND surface_covered > surface_total)",
        **{
            f"missing_{name}": f"count_if(kept AND {name} IS NULL)"
            for name in AUDITED_VARIABLES
        },
    }
    return aggregate(listings, [], **metrics).unpivot(
        [], list(metrics), "finding", "listings"
    )


def expensive_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the cleaned listings priced at 400,000 dollars or more, ranked by descending price, for manual review."""
    expensive = load_enriched_listings(spark, input_dir).filter(
        f"price >= {EXPENSIVE_PRICE_THRESHOLD}"
    )
    selected = select_columns(
        expensive,
        ["id", "l3", "comuna", "rooms", "surface_total", "price", "unit_price"],
    )
    return with_positions(selected, [F.desc("price"), "id"]).drop("group_size")
