"""Reader coverage and category cardinalities, used to choose feature encodings."""

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import aggregate, derive, select_columns
from tabstat.operators.encoding import category_codes
from tabstat.operators.joins import join_lookup, key_overlap
from tabstat.plans.preferences.inputs import (
    BOOK,
    READER,
    UNKNOWN_GENRE,
    load_book_attributes,
)
from tabstat.scratch import materialize
from tabstat.sources.tables import read_table

# HyperLogLog sketches with 2 ** 14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def reader_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which readers are in the training set, the test set or both, to show how much training data is usable."""
    train = read_table(spark, input_dir, "opinions")
    test = read_table(spark, input_dir, "opinions_to_predict")
    status = "CASE WHEN n_right = 0 THEN 'train_only' WHEN n_left = 0 THEN 'test_only' ELSE 'both' END"
    return select_columns(
        key_overlap(train, test, [READER]),
        [READER],
        status=status,
        n_train="n_left",
        n_test="n_right",
    )


def author_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the authors of rated books as consecutive integers in sorted order."""
    rated_book_ids = read_table(spark, input_dir, "opinions").select(BOOK).distinct()
    books = materialize(
        load_book_attributes(spark, input_dir, ["author"]).join(rated_book_ids, BOOK)
    )
    return select_columns(
        join_lookup(books, category_codes(books, "author"), ["author"]),
        [BOOK, "author", "code"],
    )


def approx_genre_cardinalities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct readers, titles, authors and publishers in each genre's opinions."""
    text_columns = ("title", "author", "publisher")
    # Hash the text columns so the join transfers integers instead of strings.
    hashes = {name: f"nvl2({name}, xxhash64({name}), NULL)" for name in text_columns}
    books = select_columns(
        load_book_attributes(spark, input_dir, [*text_columns, "genre_label"]),
        [BOOK],
        genre="genre_label",
        **hashes,
    )
    opinions = derive(
        join_lookup(read_table(spark, input_dir, "opinions"), books, [BOOK]),
        reader=READER,
    )
    estimates = {
        f"n_{name}s": f"hll_sketch_estimate(hll_sketch_agg({name}, {SKETCH_BITS}))"
        for name in ("reader", *text_columns)
    }
    return aggregate(
        opinions.fillna({"genre": UNKNOWN_GENRE}), ["genre"], n="count(*)", **estimates
    )
