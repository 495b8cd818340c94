"""Corpus table schemas, and helpers for building row keys and passing input columns through operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.frames import get_column_type
from tabstat.functions.expressions import quote

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. It has the columns in ``SCHEMAS``, possibly with wider types or extra columns."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def document_key() -> Column:
    """Return a composite key that identifies a document despite duplicate or null ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def pack_row_struct(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns except ``exclude`` into the struct ``row`` to avoid name collisions with temporary columns."""
    return F.struct(*map(quote, df.drop(*exclude).columns)).alias("row")


def tie_breaker(df: DataFrame) -> Column:
    """Return a sort key for rows packed by ``pack_row_struct``, such that only identical rows tie.

    Spark can't sort maps, so rows that contain one are serialized to JSON.
    """
    return F.to_json("row") if "map<" in get_column_type(df, "row") else F.col("row")
