"""Build the preference model's input table from the scraped catalogue and raw opinions."""

from pyspark.sql import DataFrame, SparkSession

from tabstat.plans.preferences.inputs import (
    load_all_opinions,
    clean_books,
    enrich_opinions,
)
from tabstat.sources.tables import read_table


def books_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the scraped catalogue into one typed, imputed and recoded row per book, with its edition-year decile."""
    return clean_books(
        read_table(spark, input_dir, "books"),
        read_table(spark, input_dir, "genre_recodes"),
    )


def opinions_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the test pairs and the test-set readers' labelled opinions to the cleaned readers and books."""
    return enrich_opinions(spark, input_dir, load_all_opinions(spark, input_dir))
