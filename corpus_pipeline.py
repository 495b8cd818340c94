"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py TABLES RESULTS``.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the last
preserve the input columns. Cheap filters run first so that the expensive stages process less text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.jobs import (
    LANGUAGE_TEST_FOLD,
    MIN_QUALITY,
    QUALITY_TEST_FOLD,
    SEQUENCE_TOKENS,
    in_fold,
    tokenize_and_chunk,
)
from tabstat.llm.language import fit_language_model
from tabstat.llm.near_duplicates import drop_near_duplicates
from tabstat.llm.packing import pack_pieces
from tabstat.llm.quality import fit_quality_model
from tabstat.llm.repeats import remove_repeats
from tabstat.llm.tables import pack_row_struct, read_corpus_table
from tabstat.scratch import eager_shuffle_cleanup, replace_materialized
from tabstat.session import build_session
from tabstat.sources.outputs import OutputStore


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below ``MIN_QUALITY`` with a classifier trained on the ``labels`` table.

    Null and empty texts are scored like any other. If there are no labels, all documents are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~in_fold(*QUALITY_TEST_FOLD)
    )
    scored = fit_quality_model(docs, labels, "quality").transform(
        docs.select(pack_row_struct(docs), "text")
    )
    return scored.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the ``lang`` column or contain no letters.

    Filtering uses the model's prediction, not the document's own ``lang`` value, which may be null.
    """
    model = fit_language_model(docs.filter(~in_fold(*LANGUAGE_TEST_FOLD)))
    return (
        model.transform(docs.select(pack_row_struct(docs), "text"))
        .filter("NOT rejected")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents linked by a SimHash Hamming distance of at most 3, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that repeat 100 or more earlier bytes, drop documents left empty and recompute ``n_chars``."""
    return remove_repeats(docs, min_length=100).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its sequence position and ``ids``. Empty text yields one end token."""
    packed = pack_pieces(tokenize_and_chunk(docs), SEQUENCE_TOKENS, docs.count())
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the packed pieces to the ``result`` table."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "input_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where the table 'result' goes")
    args = parser.parse_args()
    spark = build_session()
    OutputStore(spark, args.output_dir).table("result", run(spark, args.input_dir))


if __name__ == "__main__":
    main()
