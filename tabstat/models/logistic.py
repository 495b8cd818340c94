"""Unpenalized logistic regression by Newton's method.

Each iteration computes the gradient and information matrix in one aggregation. All cross-validation models are
warm-started from the full-data model and share that aggregation, so even a hundred folds take only a few passes.
Unlike MLlib, this implementation detects when the classes are separable and no finite model exists.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabstat.frames import (
    aggregate,
    typed_literal,
    derive,
    create_local_dataframe,
    select_columns,
)
from tabstat.functions.distributions import normal_two_sided_p
from tabstat.functions.expressions import all_not_null, array, linear, number, quote
from tabstat.functions.scalars import logistic
from tabstat.operators.moments import inverse, is_singular, moments
from tabstat.operators.reshaping import collect_levels

MAX_ITERATIONS = 60
TOLERANCE = 1e-8

_NO_FOLD = -1


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model. The intercept comes first in ``coefficients`` and ``covariance``."""

    predictors: tuple[str, ...]
    coefficients: np.ndarray
    covariance: np.ndarray
    n: int
    positives: int
    deviance: float

    @property
    def probability(self) -> str:
        """The probability of the positive class as a SQL expression."""
        return logistic(
            f"{number(self.coefficients[0])} + {linear(self.predictors, self.coefficients[1:])}"
        )

    @property
    def null_deviance(self) -> float:
        """The deviance of the intercept-only model."""
        return -2 * sum(
            size * math.log(size / self.n)
            for size in (self.positives, self.n - self.positives)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` column."""
        return derive(df, probability=self.probability)


def fit_logistic(
    df: DataFrame, truth: str, predictors: Sequence[str]
) -> LogisticModel | None:
    """Fit a model of the condition ``truth``. Return None if the classes are separable or the predictors collinear."""
    return _fit_fold_models(
        _prepare_training_rows(df, truth, predictors, "0"), predictors, [_NO_FOLD]
    ).get(_NO_FOLD)


def coefficient_table(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return estimates and Wald tests, with the deviances and AIC repeated on each row. Empty if ``model`` is None."""
    rows = []
    if model:
        fit_stats = (
            model.n,
            model.deviance,
            model.null_deviance,
            model.deviance + 2 * len(model.coefficients),
        )
        terms = zip(
            ("intercept", *model.predictors),
            model.coefficients,
            np.sqrt(np.diag(model.covariance)),
        )
        rows = [
            (term, estimate, std_error, estimate / std_error, None, *fit_stats)
            for term, estimate, std_error in terms
        ]
    schema = """term string, estimate double, std_error double, z double, p_value double,
        n bigint, deviance double, null_deviance double, aic double"""
    return derive(
        create_local_dataframe(spark, rows, schema), p_value=normal_two_sided_p("z")
    )


def cross_validate_logistic(
    df: DataFrame, truth: str, predictors: Sequence[str], fold: str = "fold"
) -> DataFrame:
    """Return the training and test misclassification rates for each held-out fold.

    A row is predicted positive if its probability is at least 0.5. Both rates are null for folds with no fit.
    """
    training_df = _prepare_training_rows(df, truth, predictors, fold)
    folds = collect_levels(training_df, "_fold")
    full_model = _fit_fold_models(training_df, predictors, [_NO_FOLD]).get(_NO_FOLD)
    models = _fit_fold_models(training_df, predictors, folds, start=full_model)
    coefficients = {
        held_out: models[held_out].coefficients if held_out in models else None
        for held_out in folds
    }
    scored_df = derive(
        _with_log_odds(training_df, predictors, coefficients),
        _wrong="double((_log_odds >= 0) != _truth)",
    )
    return aggregate(
        derive(scored_df, fold="_left_out"),
        ["fold"],
        n_train="count_if(_fold != fold)",
        n_test="count_if(_fold = fold)",
        train_error="avg(IF(_fold != fold, _wrong, NULL))",
        test_error="avg(IF(_fold = fold, _wrong, NULL))",
    )


def _prepare_training_rows(
    df: DataFrame, truth: str, predictors: Sequence[str], fold: str
) -> DataFrame:
    return select_columns(df, predictors, _truth=truth, _fold=f"int({fold})").filter(
        all_not_null([*predictors, "_truth"])
    )


def _with_log_odds(
    df: DataFrame, predictors: Sequence[str], betas: Mapping[int, np.ndarray | None]
) -> DataFrame:
    """Replicate each row per model and add its log-odds. The copies feed an aggregation and are never shuffled or stored."""
    entries = [
        {"_left_out": fold, "_beta": None if beta is None else beta.tolist()}
        for fold, beta in betas.items()
    ]
    exploded_df = df.select(
        "*",
        F.inline(
            typed_literal(
                entries, "array<struct<_left_out: int, _beta: array<double>>>"
            )
        ),
    )
    terms = (f" + _beta[{i}] * {quote(name)}" for i, name in enumerate(predictors, 1))
    return derive(exploded_df, _log_odds="_beta[0]" + "".join(terms))


def _compute_derivatives(
    df: DataFrame, predictors: Sequence[str], betas: Mapping[int, np.ndarray]
) -> list[Row]:
    terms = ["1", *map(quote, predictors)]
    scored_df = derive(
        _with_log_odds(df, predictors, betas).filter("_fold != _left_out"),
        _margin="IF(_truth, _log_odds, -_log_odds)",
        _decay="exp(-abs(_margin))",
        _residual="IF(_truth, 1, -1) * IF(_margin > 0, _decay, 1) / (1 + _decay)",
        _weight="_decay / (1 + _decay) / (1 + _decay)",
    )
    return aggregate(
        scored_df,
        ["_left_out"],
        n="count(*)",
        positives="count_if(_truth)",
        separated="min(_margin) > 0",
        deviance="2 * sum(log1p(_decay) - least(_margin, 0))",
        gradient=array(f"sum(_residual * {term})" for term in terms),
        information=array(
            array(f"sum(_weight * {min(a, b)} * {max(a, b)})" for a in terms)
            for b in terms
        ),
    ).collect()


def _fit_fold_models(
    df: DataFrame,
    predictors: Sequence[str],
    folds: Sequence[int],
    start: LogisticModel | None = None,
) -> dict[int, LogisticModel]:
    """Fit one model per fold on the rows outside that fold. Folds without a finite, unique fit are omitted."""
    feature_stats = moments(df, predictors)
    if is_singular(feature_stats.covariance):
        return {}
    # Newton steps use standardized predictors; this matrix converts coefficients back to the original units.
    unscale = np.diag(np.append(1, 1 / feature_stats.sd))
    unscale[0, 1:] = -feature_stats.mean / feature_stats.sd
    standardized_df = feature_stats.standardize(df)

    pending_betas = dict.fromkeys(
        folds,
        (
            np.linalg.solve(unscale, start.coefficients)
            if start
            else np.zeros(len(unscale))
        ),
    )
    accepted = {fold: (beta, math.inf) for fold, beta in pending_betas.items()}
    models = {}
    for _ in range(MAX_ITERATIONS):
        if not pending_betas:
            break
        current_betas, pending_betas = pending_betas, {}
        for result in _compute_derivatives(standardized_df, predictors, current_betas):
            fold, information = result[0], np.array(result.information)
            beta, (previous_beta, previous_deviance) = (
                current_betas[fold],
                accepted[fold],
            )
            if result.deviance > previous_deviance * (1 + 1e-10):
                pending_betas[fold] = (beta + previous_beta) / 2
            elif not (result.separated or is_singular(information)):
                covariance = inverse(information)
                step = covariance @ result.gradient
                if np.abs(step).max() > TOLERANCE * (1 + np.abs(beta).max()):
                    pending_betas[fold], accepted[fold] = beta + step, (
                        beta,
                        result.deviance,
                    )
                else:
                    estimate = (
                        unscale @ (beta + step),
                        unscale @ covariance @ unscale.T,
                    )
                    models[fold] = LogisticModel(
                        tuple(predictors),
                        *estimate,
                        result.n,
                        result.positives,
                        result.deviance,
                    )
    return models
