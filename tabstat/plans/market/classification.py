"""Classification of listings into a cheap or an expensive district by unit price and price."""

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import (
    derive,
    run_in_parallel,
    create_local_dataframe,
    select_columns,
)
from tabstat.functions.expressions import number
from tabstat.models.discriminant import Discriminant, fit_discriminant, parameter_table
from tabstat.models.logistic import (
    coefficient_table,
    cross_validate_logistic,
    fit_logistic,
)
from tabstat.operators.comparisons import box_m
from tabstat.operators.evaluation import (
    area_under_roc,
    break_even_threshold,
    confusion_counts,
    decision_grid,
    roc_curve,
    threshold_sweep,
    with_confusion_statistics,
)
from tabstat.operators.moments import moments, moments_by
from tabstat.operators.normality import multivariate_shapiro_wilk
from tabstat.operators.reshaping import pivot_long
from tabstat.operators.sampling import with_folds, with_split
from tabstat.operators.summaries import summarize
from tabstat.plans.market.inputs import (
    SEED,
    district_unit_prices,
    load_enriched_listings,
)
from tabstat.scratch import materialize
from tabstat.sources.outputs import OutputStore

CHEAP, DEAR = 10, 14
PREDICTORS = ("unit_price", "price")

REPORT_TRAIN_SHARE = 0.85
TUNING_TRAIN_SHARE = 0.75
LOGISTIC_THRESHOLD = 0.4
THRESHOLDS = tuple(percent / 100 for percent in range(10, 96))
FOLDS = 100
GRID_SIZE = 100

_IS_EXPENSIVE = f"comuna = {DEAR}"


def _filter_two_districts(listings: DataFrame) -> DataFrame:
    filtered_df = listings.filter(
        f"comuna IN ({CHEAP}, {DEAR}) AND unit_price IS NOT NULL"
    )
    return select_columns(filtered_df, ["id", "comuna", *PREDICTORS])


def _load_two_district_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    return _filter_two_districts(district_unit_prices(spark, input_dir))


def _fit_classifiers(train_df: DataFrame) -> dict[str, str]:
    """Fit each classifier and return its expensive-district probability as a SQL expression; null if the fit fails."""
    class_moments = moments_by(train_df, PREDICTORS, "comuna")
    lda, qda = (
        Discriminant.from_moments(class_moments, linear) for linear in (True, False)
    )
    logistic = fit_logistic(train_df, _IS_EXPENSIVE, PREDICTORS)
    return {
        "lda": lda.posterior(DEAR) if lda else "NULL",
        "qda": qda.posterior(DEAR) if qda else "NULL",
        "logistic": logistic.probability if logistic else "NULL",
    }


def _score_per_model(df: DataFrame, probability_exprs: dict[str, str]) -> DataFrame:
    scored_df = pivot_long(
        derive(df, **probability_exprs), df.columns, list(probability_exprs)
    )
    return select_columns(
        scored_df.filter("value IS NOT NULL"),
        df.columns,
        model="variable",
        probability="value",
    )


def _discriminant_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None, linear: bool
) -> DataFrame:
    listings = _load_two_district_listings(spark, input_dir)
    model = fit_discriminant(listings, "comuna", PREDICTORS, linear)
    OutputStore(spark, output_dir).table("parameters", parameter_table(spark, model))
    ld1_field = "ld1 double, " if linear else ""
    empty_df = create_local_dataframe(
        spark,
        [],
        f"id bigint, comuna int, {ld1_field}posterior_{DEAR} double, predicted int",
    )
    if model is None:
        return empty_df
    return select_columns(
        derive(
            model.transform(listings), **{f"posterior_{DEAR}": model.posterior(DEAR)}
        ),
        empty_df.columns,
    )


def district_linear_discriminant(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the listings of two districts with a linear discriminant, and write its parameters."""
    return _discriminant_scores(spark, input_dir, output_dir, linear=True)


def district_quadratic_discriminant(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the listings of two districts with a quadratic discriminant, and write its parameters."""
    return _discriminant_scores(spark, input_dir, output_dir, linear=False)


def district_logistic_coefficients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the two-district logistic model on standardized prices and return coefficients with inference statistics."""
    listings = materialize(_load_two_district_listings(spark, input_dir))
    standardized_df = moments(listings, PREDICTORS).standardize(listings)
    return coefficient_table(
        spark, fit_logistic(standardized_df, _IS_EXPENSIVE, PREDICTORS)
    )


def district_logistic_cross_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the error of the two-district logistic model by 100-fold cross-validation."""
    outputs = OutputStore(spark, output_dir)
    listings = materialize(
        with_folds(_load_two_district_listings(spark, input_dir), FOLDS, ["id"], SEED)
    )
    errors = outputs.table(
        "fold_errors", cross_validate_logistic(listings, _IS_EXPENSIVE, PREDICTORS)
    )
    outputs.table("error_summary", summarize(errors, ["train_error", "test_error"]))
    return errors


def district_decision_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the decision regions of the three district classifiers over a grid of unit price and price."""
    listings = materialize(_load_two_district_listings(spark, input_dir))
    grid = decision_grid(spark, moments(listings, PREDICTORS), GRID_SIZE)
    return select_columns(
        _score_per_model(grid, _fit_classifiers(listings)),
        ["model", *grid.columns],
        **{f"probability_{DEAR}": "probability"},
        predicted=f"IF(probability > 0.5D, {DEAR}, {CHEAP})",
    )


def _stratified_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    filtered_df = _filter_two_districts(load_enriched_listings(spark, input_dir))
    return materialize(
        with_split(filtered_df, REPORT_TRAIN_SHARE, ["id"], SEED, strata=["comuna"])
    )


def _confusion_counts_by_model(listings: DataFrame) -> DataFrame:
    predicts_expensive = f"IF(model = 'logistic', probability >= {number(LOGISTIC_THRESHOLD)}, probability > 0.5D)"
    scored_df = _score_per_model(
        listings, _fit_classifiers(listings.filter("subset = 'train'"))
    )
    return confusion_counts(
        scored_df, f"comuna = {CHEAP}", f"NOT {predicts_expensive}", ["model", "subset"]
    )


def district_confusion_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the full set of confusion matrix metrics for the three district classifiers.

    The cheap district is the positive class. ``accuracy_p`` tests whether a model beats the majority-class baseline.
    """
    return with_confusion_statistics(
        _confusion_counts_by_model(_stratified_listings(spark, input_dir)),
        *(
            "accuracy",
            "accuracy_low",
            "accuracy_high",
            "no_information_rate",
            "accuracy_p",
            "kappa",
            "mcnemar_p",
        ),
        *("sensitivity", "specificity", "ppv", "npv"),
        *("prevalence", "detection_rate", "detection_prevalence", "balanced_accuracy"),
    )


def district_classifier_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the confusion matrices of LDA, QDA and logistic regression on the same stratified split.

    The cheap district is the positive class. Also tests the discriminant analysis assumptions (multivariate
    normality and equal covariances) on the training set and writes the results.
    """
    outputs = OutputStore(spark, output_dir)
    listings = _stratified_listings(spark, input_dir)
    train_df = listings.filter("subset = 'train'")

    def compare_classifiers() -> DataFrame:
        counts = _confusion_counts_by_model(listings)
        return outputs.table(
            "confusion",
            with_confusion_statistics(
                counts, "accuracy", "sensitivity", "specificity", "kappa"
            ),
        )

    report, *_ = run_in_parallel(
        spark,
        [
            compare_classifiers,
            lambda: outputs.table(
                "joint_normality",
                multivariate_shapiro_wilk(train_df, PREDICTORS, "comuna"),
            ),
            lambda: outputs.table(
                "equal_covariances", box_m(train_df, PREDICTORS, "comuna")
            ),
        ],
    )
    return report


def district_threshold_tuning(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the logistic model at the precision-recall break-even threshold selected on the training set.

    The expensive district is the positive class. Also writes the threshold sweeps and ROC curves for both subsets.
    """
    outputs = OutputStore(spark, output_dir)
    filtered_df = _filter_two_districts(load_enriched_listings(spark, input_dir))
    listings = materialize(with_split(filtered_df, TUNING_TRAIN_SHARE, ["id"], SEED))
    model = fit_logistic(listings.filter("subset = 'train'"), _IS_EXPENSIVE, PREDICTORS)
    scored_df = derive(
        listings, probability=model.probability if model else "double(NULL)"
    )

    metrics = ("accuracy", "precision", "recall")
    counts = threshold_sweep(
        scored_df, _IS_EXPENSIVE, "probability", THRESHOLDS, ["subset"]
    )
    sweep_df, auc_df, _ = run_in_parallel(
        spark,
        [
            lambda: outputs.table(
                "threshold_sweep", with_confusion_statistics(counts, *metrics)
            ),
            lambda: area_under_roc(scored_df, _IS_EXPENSIVE, "probability", ["subset"]),
            lambda: outputs.table(
                "roc_curves",
                roc_curve(scored_df, _IS_EXPENSIVE, "probability", ["subset"]),
            ),
        ],
    )
    threshold = number(break_even_threshold(sweep_df.filter("subset = 'train'")))
    counts_at_threshold = confusion_counts(
        scored_df, _IS_EXPENSIVE, f"probability >= {threshold}", ["subset"]
    )
    joined_df = (
        derive(auc_df, n="positives + negatives", threshold=threshold)
        .join(
            select_columns(
                sweep_df.filter("threshold = 0.5D"),
                ["subset"],
                accuracy_at_half="accuracy",
            ),
            "subset",
        )
        .join(
            with_confusion_statistics(counts_at_threshold, *metrics), "subset", "left"
        )
    )
    return select_columns(
        joined_df, ["subset", "n", "threshold", *metrics, "accuracy_at_half", "auc"]
    )
