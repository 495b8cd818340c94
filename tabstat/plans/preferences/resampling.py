"""Train/test splitting and class rebalancing for the labelled opinions."""

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import aggregate, select_columns
from tabstat.operators.encoding import label_counts
from tabstat.operators.joins import join_lookup, join_lookups
from tabstat.operators.ordering import with_positions
from tabstat.operators.rebalancing import (
    edit_by_neighbours,
    oversample,
    with_balanced_weights,
)
from tabstat.operators.reshaping import number_duplicates
from tabstat.operators.sampling import with_split
from tabstat.plans.preferences.inputs import BOOK, LABEL, READER, SEED
from tabstat.scratch import materialize
from tabstat.sources.tables import read_table

SHRINKAGE = 0.1
NEIGHBOURS = 3

_OPINION_COLUMNS = [READER, BOOK, LABEL]


def opinion_stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Randomly split the labelled opinions 50/50, stratified by label with exact sizes per stratum."""
    opinions = number_duplicates(read_table(spark, input_dir, "opinions"))
    return with_split(opinions, 0.5, opinions.columns, SEED, strata=[LABEL]).drop(
        "copy"
    )


def opinion_class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add balanced class weights to the labelled opinions so likes and dislikes contribute equally to training."""
    return with_balanced_weights(read_table(spark, input_dir, "opinions"), LABEL)


def opinion_oversampling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Balance likes and dislikes by oversampling the minority class, adding slight noise to the sampled features.

    The features are the opinion counts per reader and per book.
    """
    opinions = read_table(spark, input_dir, "opinions")
    feature_keys = {"reader_opinions": READER, "book_opinions": BOOK}
    count_lookups = [
        (aggregate(opinions, [key], **{name: "count(*)"}), [key])
        for name, key in feature_keys.items()
    ]
    enriched = materialize(
        select_columns(
            join_lookups(opinions, count_lookups), [*_OPINION_COLUMNS, *feature_keys]
        )
    )
    return select_columns(
        oversample(enriched, LABEL, list(feature_keys), SHRINKAGE, SEED),
        [*_OPINION_COLUMNS, "synthetic", *feature_keys],
    )


def opinion_edited_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag majority-class rows for undersampling using edited nearest neighbours (ENN).

    A majority-class row is marked ``kept`` only if its three nearest neighbours all share its label. Distance is
    computed from the like and dislike counts per reader and per book.
    """
    # Slugs dominate the row size. Sort them for better compression, then replace book slugs with integer indices.
    partitioned = read_table(spark, input_dir, "opinions").repartitionByRange(
        BOOK, READER, LABEL
    )
    opinions = materialize(partitioned.distinct().sortWithinPartitions(BOOK, READER))
    readers, books = (
        label_counts(opinions, [key], LABEL).toDF(
            key, f"{prefix}_likes", f"{prefix}_dislikes"
        )
        for prefix, key in (("reader", READER), ("book", BOOK))
    )
    features = [*readers.columns[1:], *books.columns[1:]]
    books = materialize(
        select_columns(with_positions(books, [BOOK]), books.columns, book="position")
    )
    indexed = join_lookup(opinions, books, [BOOK]).drop(BOOK)
    enriched = materialize(
        join_lookup(indexed, readers, [READER], skewed_like=opinions)
    )
    flagged = edit_by_neighbours(
        enriched, LABEL, features, [READER, "book", LABEL], NEIGHBOURS
    )
    return select_columns(
        join_lookup(flagged, books, ["book"], skewed_like=enriched),
        [*_OPINION_COLUMNS, "kept"],
    )
