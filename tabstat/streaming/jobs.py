"""Streaming job entry points that read static tables from ``input_dir`` and stream Parquet from ``arrivals_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tabstat.plans.preferences.inputs import load_book_attributes
from tabstat.plans.pricing.inputs import read_list_prices
from tabstat.sources.tables import FILES_PER_BATCH, read_table, stream_table
from tabstat.streaming.affinity import track_genre_affinity
from tabstat.streaming.listings import track_district_prices, track_monthly_counts
from tabstat.streaming.scoring import score_listing_stream


def stream_district_price_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    arrivals_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain unit price statistics per district from a stream of workbook listings."""
    workbook_listings = stream_table(
        spark, arrivals_dir, "ph_listings", files_per_batch
    )
    return track_district_prices(
        workbook_listings, read_table(spark, input_dir, "neighbourhoods"), output_dir
    )


def stream_monthly_listing_counts(
    spark: SparkSession,
    output_dir: str,
    arrivals_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count incoming listings by publication month and property type, including late-arriving data."""
    return track_monthly_counts(
        stream_table(spark, arrivals_dir, "listings", files_per_batch), output_dir
    )


def stream_reader_genre_affinity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    arrivals_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each reader's like counts and genre affinities from a stream of opinions."""
    opinions = stream_table(spark, arrivals_dir, "opinions", files_per_batch)
    return track_genre_affinity(
        opinions, load_book_attributes(spark, input_dir, ["genre"]), output_dir
    )


def stream_price_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    arrivals_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Predict prices for incoming listings using a saved regression on area and neighbourhood list price."""
    listing_stream = stream_table(
        spark, arrivals_dir, "listings_to_price", files_per_batch
    )
    return score_listing_stream(
        listing_stream,
        read_table(spark, input_dir, "listings"),
        read_list_prices(spark, input_dir),
        output_dir,
    )
