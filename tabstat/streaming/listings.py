"""Streaming aggregations over listings.

Duplicates and late rows can arrive at any time, so there is no watermark. The state store holds one small
entry per distinct listing, partitioned by key across the cluster.
"""

from pyspark.sql import DataFrame

from tabstat.frames import aggregate, select_columns
from tabstat.functions.hashing import fingerprint
from tabstat.operators.summaries import basic_statistics
from tabstat.plans.market.inputs import compute_unit_prices
from tabstat.streaming.runner import deduplicate_stream, write_stream_summary


def track_district_prices(
    workbook_listings: DataFrame, neighbourhoods: DataFrame, output_dir: str
) -> DataFrame:
    """Maintain the count, range, mean and dispersion of unit price per district, deduplicating listings by id."""
    deduplicated_df = deduplicate_stream(
        compute_unit_prices(workbook_listings, neighbourhoods), "id"
    )
    return write_stream_summary(
        aggregate(deduplicated_df, ["comuna"], **basic_statistics("unit_price")),
        output_dir,
    )


def track_monthly_counts(listings: DataFrame, output_dir: str) -> DataFrame:
    """Maintain listing counts by publication month and property type, deduplicating reposts that differ only by id."""
    fingerprinted_df = select_columns(
        listings.filter("created_on IS NOT NULL"),
        [],
        advert=fingerprint(field for field in listings.schema if field.name != "id"),
        month="trunc(date(created_on), 'month')",
        property_type="coalesce(property_type, 'unknown')",
        has_price="price IS NOT NULL",
    )
    count_exprs = {"adverts": "count(*)", "priced": "count_if(has_price)"}
    return write_stream_summary(
        aggregate(
            deduplicate_stream(fingerprinted_df, "advert"),
            ["month", "property_type"],
            **count_exprs
        ),
        output_dir,
    )
