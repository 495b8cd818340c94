"""Ingest uploaded listing files and merge manual corrections."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import derive, select_columns
from tabstat.operators.cleaning import apply_patches
from tabstat.plans.pricing.inputs import PATCHED_COLUMNS
from tabstat.sources.keyed_table import KeyedTable
from tabstat.sources.outputs import OutputStore
from tabstat.sources.tables import SCHEMAS, read_table
from tabstat.sources.uploads import LoadResult, load_archives, load_workbooks

logger = logging.getLogger(__name__)


def _write_load_result(result: LoadResult, outputs: OutputStore) -> DataFrame:
    tables = outputs.tables(rows=result.rows, unreadable_files=result.unreadable)
    if skipped_count := tables["unreadable_files"].count():
        logger.warning(
            "Skipped %d unreadable files, listed in %s",
            skipped_count,
            outputs.path("unreadable_files"),
        )
    return tables["rows"]


def listing_archive_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load listings from uploaded zipped CSV files into one typed table, and record any unreadable files."""
    uploads = read_table(spark, input_dir, "listing_files")
    return _write_load_result(
        load_archives(uploads, SCHEMAS["listings"]), OutputStore(spark, output_dir)
    )


def listing_workbook_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the first sheet of each uploaded workbook into one typed table, and record any unreadable files."""
    uploads = read_table(spark, input_dir, "listing_files")
    return _write_load_result(
        load_workbooks(uploads, SCHEMAS["ph_listings"]), OutputStore(spark, output_dir)
    )


def open_listing_table(listings: DataFrame, path: str) -> KeyedTable:
    """Open the listing table at ``path``, creating it from ``listings`` if it does not exist."""
    table = KeyedTable(
        listings.sparkSession,
        path,
        f"{SCHEMAS['listings']}, last_patch_no bigint",
        "id",
    )
    if not table.exists():
        table.create(derive(listings, last_patch_no="bigint(NULL)"))
    return table


def merge_patches(table: KeyedTable, patches: DataFrame) -> None:
    """Merge field-level patches into the table, ignoring those already applied or with no matching listing."""
    table.merge(
        patches,
        lambda target, updates: apply_patches(
            target, updates, "id", PATCHED_COLUMNS, "patch_no", "last_patch_no"
        ),
    )


def listing_patches_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge manual corrections into the stored listings to price. Idempotent and safe to rerun if interrupted."""
    listings = read_table(spark, input_dir, "listings_to_price")
    table = open_listing_table(
        listings, OutputStore(spark, output_dir).path("listings")
    )
    merge_patches(table, read_table(spark, input_dir, "listing_patches"))
    return select_columns(table.read(), ["id", *PATCHED_COLUMNS, "last_patch_no"])
