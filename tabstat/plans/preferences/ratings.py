"""Evaluate the baseline model, which uses the catalogue rating divided by ten as the probability of a like."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import aggregate, derive, select_columns
from tabstat.functions.scalars import (
    UNSIGNED_DECIMAL_PATTERN,
    full_match_or_null,
    plain_number,
)
from tabstat.operators.evaluation import (
    CONFUSION_COUNTS,
    area_under_roc,
    roc_curve,
    threshold_sweep,
    with_confusion_statistics,
)
from tabstat.plans.preferences.inputs import BOOK, LABEL, load_book_attributes
from tabstat.sources.tables import read_table

REPORTED_PERCENTS = (40, 50)
SWEPT_PERCENTS = range(10, 96)

_IS_LIKE = f"{LABEL} = 1"


def _count_rated_opinions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count ``opinions`` per rated book and label, adding the book's ``rating`` and whole-number ``percent`` score.

    The percentage is truncated from the rating string to keep it exact. Aggregating before the join avoids skew
    from popular books.
    """
    truncated_rating = rf"regexp_extract({full_match_or_null('rating_value', UNSIGNED_DECIMAL_PATTERN)}, r'^[0-9]+(\.[0-9])?', 0)"
    books = select_columns(
        load_book_attributes(spark, input_dir, ["genre_label", "rating_value"]),
        [BOOK],
        genre="genre_label",
        rating=plain_number("rating_value"),
        percent=f"rint(10 * double({truncated_rating}))",
    )
    counts = aggregate(
        read_table(spark, input_dir, "opinions"), [BOOK, LABEL], opinions="count(*)"
    )
    return counts.join(books.filter("rating IS NOT NULL"), BOOK)


def _confusion_counts_at_thresholds(
    spark: SparkSession, input_dir: str, thresholds_pct: Sequence[int]
) -> DataFrame:
    counts = threshold_sweep(
        _count_rated_opinions(spark, input_dir),
        _IS_LIKE,
        "percent",
        thresholds_pct,
        weight="opinions",
    )
    return select_columns(
        derive(counts, threshold_pct="int(threshold)"),
        ["threshold_pct", *CONFUSION_COUNTS],
    )


def rating_confusion_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute all confusion matrix statistics for the catalogue rating as a classifier of likes."""
    return with_confusion_statistics(
        _confusion_counts_at_thresholds(spark, input_dir, REPORTED_PERCENTS),
        *("accuracy", "accuracy_low", "accuracy_high", "no_information_rate", "kappa"),
        *("sensitivity", "specificity", "ppv", "npv", "f1"),
        *(
            "prevalence",
            "detection_rate",
            "detection_prevalence",
            "balanced_accuracy",
            "mcnemar_p",
        ),
    )


def rating_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the accuracy, precision and recall of the catalogue rating at thresholds from 10% to 95%."""
    return with_confusion_statistics(
        _confusion_counts_at_thresholds(spark, input_dir, SWEPT_PERCENTS),
        "accuracy",
        "precision",
        "recall",
    )


def rating_roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the catalogue rating as a predictor of likes."""
    curve = roc_curve(
        _count_rated_opinions(spark, input_dir), _IS_LIKE, "rating", weight="opinions"
    )
    return select_columns(
        derive(curve, threshold="threshold / 10", rating="threshold"),
        ["rating", *curve.columns],
    )


def rating_auc_by_genre(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ROC AUC per genre of the catalogue rating as a predictor of likes."""
    auc_by_genre = area_under_roc(
        _count_rated_opinions(spark, input_dir),
        _IS_LIKE,
        "rating",
        ["genre"],
        weight="opinions",
    )
    return auc_by_genre.withColumnsRenamed(
        {"positives": "likes", "negatives": "dislikes"}
    )
