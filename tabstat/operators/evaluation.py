"""Evaluation metrics for regression and classification models.

For classifiers, ``actual`` and ``predicted`` are SQL conditions that are true for the positive class. Rows with a null
input are skipped, and division by zero yields null. ``weight`` is the number of observations that a row represents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import aggregate, collect_bounded, derive, select_columns
from tabstat.functions.distributions import (
    beta_quantile,
    binomial_upper_p,
    chi_square_p,
)
from tabstat.functions.expressions import all_not_null, array, bucket_index, number
from tabstat.operators.moments import Moments
from tabstat.operators.ordering import with_running_counts
from tabstat.operators.reshaping import pivot_long

MAX_THRESHOLDS = 10_000
CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")

_TOTAL_COUNT = "(tp + fp + fn + tn)"
_MAJORITY_CLASS_SHARE = f"try_divide(greatest(tp + fn, fp + tn), {_TOTAL_COUNT})"
_RECALL = "try_divide(tp, tp + fn)"
_SPECIFICITY = "try_divide(tn, tn + fp)"
_PRECISION = "try_divide(tp, tp + fp)"


def _clopper_pearson_lower_bound(successes: str, failures: str) -> str:
    """Build an expression for the lower bound of a proportion's exact (Clopper-Pearson) 95% confidence interval."""
    return f"IF({successes} > 0, {beta_quantile('0.025D', successes, f'{failures} + 1')}, try_divide(0, {failures}))"


CONFUSION_STATISTICS = {
    "accuracy": f"try_divide(tp + tn, {_TOTAL_COUNT})",
    "accuracy_low": _clopper_pearson_lower_bound("tp + tn", "fp + fn"),
    "accuracy_high": "1 - " + _clopper_pearson_lower_bound("fp + fn", "tp + tn"),
    "error_rate": f"try_divide(fp + fn, {_TOTAL_COUNT})",
    "no_information_rate": _MAJORITY_CLASS_SHARE,
    "accuracy_p": binomial_upper_p("tp + tn", _TOTAL_COUNT, _MAJORITY_CLASS_SHARE),
    "kappa": """try_divide(2 * (double(tp) * tn - double(fp) * fn),
                           double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))""",
    "sensitivity": _RECALL,
    "recall": _RECALL,
    "specificity": _SPECIFICITY,
    "precision": _PRECISION,
    "ppv": _PRECISION,
    "npv": "try_divide(tn, tn + fn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "prevalence": f"try_divide(tp + fn, {_TOTAL_COUNT})",
    "detection_rate": f"try_divide(tp, {_TOTAL_COUNT})",
    "detection_prevalence": f"try_divide(tp + fp, {_TOTAL_COUNT})",
    "balanced_accuracy": f"({_RECALL} + {_SPECIFICITY}) / 2",
    "mcnemar_p": chi_square_p(
        "try_divide(pow(greatest(abs(fp - fn) - 1, 0), 2), fp + fn)", "1"
    ),
}


def _select_non_null(df: DataFrame, by: Sequence[str], **exprs: str) -> DataFrame:
    return select_columns(df, by, **exprs).filter(all_not_null(exprs))


def root_mean_squared_error(actual: str, predicted: str) -> str:
    """Build an aggregate expression for the RMSE."""
    return f"sqrt(avg(pow(({actual}) - ({predicted}), 2)))"


def f1_score(label: str, probability: str) -> str:
    """Build an aggregate expression for the F1 score of label 1, predicted when its probability exceeds 0.5."""
    actual = f"({label}) = 1"
    predicted = f"({probability}) > 0.5D"
    return f"try_divide(2 * count_if({actual} AND {predicted}), count_if({actual}) + count_if({predicted}))"


def summarize_fold_scores(scores_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each score's non-null count (``folds``), ``mean`` and standard deviation (``sd``) from one row per fold."""
    long_df = pivot_long(scores_df, [], columns).withColumnRenamed("variable", "score")
    return aggregate(
        long_df, ["score"], folds="count(value)", mean="avg(value)", sd="stddev(value)"
    )


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae`` and ``r2`` (the squared correlation of predicted and actual values)."""
    return aggregate(
        _select_non_null(
            df, by, _truth=f"double({actual})", _guess=f"double({predicted})"
        ),
        by,
        n="count(*)",
        rmse=root_mean_squared_error("_truth", "_guess"),
        mae="avg(abs(_truth - _guess))",
        r2="""IF(min(_truth) < max(_truth) AND min(_guess) < max(_guess),
                 try_divide(pow(covar_pop(_truth, _guess), 2), var_pop(_truth) * var_pop(_guess)), NULL)""",
    )


def confusion_counts(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the binary confusion matrix per group. For more than two classes, use ``crosstab``."""
    return aggregate(
        _select_non_null(df, by, _truth=actual, _guess=predicted),
        by,
        tp="count_if(_truth AND _guess)",
        fp="count_if(NOT _truth AND _guess)",
        fn="count_if(_truth AND NOT _guess)",
        tn="count_if(NOT _truth AND NOT _guess)",
    )


def with_confusion_statistics(counts_df: DataFrame, *names: str) -> DataFrame:
    """Add the named ``CONFUSION_STATISTICS`` to a DataFrame of confusion counts."""
    return derive(counts_df, **{name: CONFUSION_STATISTICS[name] for name in names})


def _class_counts(
    df: DataFrame, actual: str, score: str, by: Sequence[str], weight: str
) -> DataFrame:
    scored_df = _select_non_null(df, by, _truth=actual, score=score, _rows=weight)
    count_exprs = {
        "positives": "sum(IF(_truth, _rows, 0))",
        "negatives": "sum(IF(_truth, 0, _rows))",
    }
    return aggregate(scored_df, [*by, "score"], **count_exprs)


def _running_class_counts(
    df: DataFrame, actual: str, score: str, by: Sequence[str], weight: str
) -> DataFrame:
    return with_running_counts(
        _class_counts(df, actual, score, by, weight),
        ["positives", "negatives"],
        "score",
        by,
    )


def roc_curve(
    df: DataFrame, actual: str, score: str, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute one ROC point per distinct score. Rows scoring at or above ``threshold`` are predicted positive."""
    return select_columns(
        _running_class_counts(df, actual, score, by, weight),
        by,
        threshold="score",
        tp="total_positives - running_positives + positives",
        fp="total_negatives - running_negatives + negatives",
        tpr="try_divide(tp, total_positives)",
        fpr="try_divide(fp, total_negatives)",
        error_rate="(fp + total_positives - tp) / (total_positives + total_negatives)",
    )


def area_under_roc(
    df: DataFrame, actual: str, score: str, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute class counts and the exact ``auc``.

    The AUC is the fraction of positive-negative pairs ranked correctly, with ties counted as 0.5.
    """
    return aggregate(
        _running_class_counts(df, actual, score, by, weight),
        by,
        positives="sum(positives)",
        negatives="sum(negatives)",
        auc="try_divide(sum(positives * (running_negatives - negatives / 2)), double(sum(positives)) * sum(negatives))",
    )


def threshold_sweep(
    df: DataFrame,
    actual: str,
    score: str,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Compute confusion counts at each ``threshold``, predicting positive for scores at or above it.

    Rows are bucketed by threshold and counted in a single pass, leaving only one row per bucket to sum.
    """
    thresholds = sorted(thresholds)
    scored_df = select_columns(df, by, _truth=actual, _score=score, _rows=weight)
    bucket_counts_df = _class_counts(
        scored_df, "_truth", bucket_index("_score", ">=", thresholds), by, "_rows"
    )
    bucket_lists_df = aggregate(
        bucket_counts_df,
        by,
        _steps="collect_list(struct(score AS reached, positives, negatives))",
    )
    grid_df = bucket_lists_df.selectExpr(
        "*", f"posexplode({array(map(number, thresholds))}) AS (_index, threshold)"
    )

    def build_sum_expr(operator: str, count_col: str) -> str:
        return f"aggregate(_steps, 0L, (so_far, step) -> so_far + IF(step.reached {operator} _index, step.{count_col}, 0))"

    return select_columns(
        grid_df,
        [*by, "threshold"],
        tp=build_sum_expr(">", "positives"),
        fp=build_sum_expr(">", "negatives"),
        fn=build_sum_expr("<=", "positives"),
        tn=build_sum_expr("<=", "negatives"),
    )


def break_even_threshold(sweep_df: DataFrame) -> float | None:
    """Find the lowest threshold in a single sweep where precision equals recall, using linear interpolation."""
    gaps_df = _select_non_null(
        sweep_df, [], threshold="threshold", gap=f"{_PRECISION} - {_RECALL}"
    )
    points = sorted(collect_bounded(gaps_df, MAX_THRESHOLDS, "thresholds"))
    for (threshold, gap), (next_threshold, next_gap) in zip(
        points, points[1:] + points[-1:]
    ):
        if gap == 0:
            return threshold
        if gap * next_gap < 0:
            return threshold + (next_threshold - threshold) * gap / (gap - next_gap)
    return None


def decision_grid(spark: SparkSession, bounds: Moments, size: int) -> DataFrame:
    """Build a ``size`` by ``size`` grid over the range of two columns for plotting a classifier's decision regions."""
    grid_df = spark.range(size * size).selectExpr(
        f"int(id div {size}) AS x_index", f"int(id % {size}) AS y_index"
    )
    coordinate_exprs = {
        name: f"{number(low)} + {index} / {size - 1} * {number(high - low)}"
        for name, index, low, high in zip(
            bounds.columns, grid_df.columns, bounds.minimum, bounds.maximum, strict=True
        )
    }
    return derive(grid_df, **coordinate_exprs)
