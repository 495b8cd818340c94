"""Linear and quadratic discriminant analysis: one Gaussian per class, with class proportions as priors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.frames import derive, create_local_dataframe
from tabstat.functions.expressions import array, linear, number
from tabstat.models.matrices import principal_axes
from tabstat.operators.moments import (
    Moments,
    inverse,
    is_singular,
    moments_by,
    pooled_covariance,
    squared_mahalanobis,
    whitening_matrix,
)

MAX_CLASSES = 100


@dataclass(frozen=True)
class Discriminant:
    """A model defined by per-class moments. Covariances are pooled if ``linear`` (LDA), otherwise per class (QDA)."""

    classes: Mapping[object, Moments]
    linear: bool

    @classmethod
    def from_moments(
        cls, classes: Mapping[object, Moments], linear: bool
    ) -> "Discriminant | None":
        """Build a model, or return None if there are fewer than two classes or a covariance is singular."""
        if len(classes) < 2:
            return None
        covariances = (
            [pooled_covariance(classes.values())]
            if linear
            else [stats.covariance for stats in classes.values()]
        )
        return None if any(map(is_singular, covariances)) else cls(classes, linear)

    @property
    def predictors(self) -> tuple[str, ...]:
        """The names of the input columns."""
        return next(iter(self.classes.values())).columns

    @property
    def priors(self) -> np.ndarray:
        """The proportion of training rows in each class."""
        sizes = np.array([stats.n for stats in self.classes.values()])
        return sizes / sizes.sum()

    @property
    def centre(self) -> np.ndarray:
        """The mean of all training rows."""
        return self.priors @ np.array([stats.mean for stats in self.classes.values()])

    def axes(self) -> np.ndarray:
        """Return Fisher's discriminant axes as columns: unit within-class variance, last class on the positive side."""
        whitening = whitening_matrix(pooled_covariance(self.classes.values()))
        whitened_means = (
            np.array([stats.mean - self.centre for stats in self.classes.values()])
            @ whitening.T
        )
        _, directions = principal_axes(
            whitened_means.T * self.priors @ whitened_means, len(self.classes) - 1
        )
        return whitening.T @ (
            directions * np.where(whitened_means[-1] @ directions < 0, -1, 1)
        )

    def posterior(self, label: object) -> str:
        """Return a SQL expression for a class's posterior probability, which stays in [0, 1] for extreme inputs."""
        scores = self._log_scores()
        label_score = scores.pop(label)
        return (
            "(1 / (1"
            + "".join(
                f" + exp({other_score} - {label_score})"
                for other_score in scores.values()
            )
            + "))"
        )

    @property
    def predicted(self) -> Column:
        """The most probable label. Ties go to the lowest label."""
        candidates = (
            f"struct(-{score} AS loss, {i} AS index)"
            for i, score in enumerate(self._log_scores().values())
        )
        return F.get(
            F.lit(list(self.classes)), F.expr(f"array_min({array(candidates)}).index")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` column and, for a linear model, the discriminant scores ``ld1``, ``ld2``, ..."""
        if self.linear:
            axes = enumerate(self.axes().T, 1)
            df = derive(
                df,
                **{
                    f"ld{i}": linear(self.predictors, axis, self.centre)
                    for i, axis in axes
                },
            )
        return df.withColumn("predicted", self.predicted)

    def _log_scores(self) -> dict[object, str]:
        """Return a SQL expression per class for log(prior * density), up to a term common to all classes."""
        scores = {}
        precision = inverse(pooled_covariance(self.classes.values()))
        for (label, stats), prior in zip(self.classes.items(), self.priors):
            if self.linear:
                weights = precision @ (stats.mean - self.centre)
                intercept = np.log(prior) - weights @ (stats.mean - self.centre) / 2
                scores[label] = (
                    f"({number(intercept)} + {linear(self.predictors, weights, self.centre)})"
                )
            else:
                intercept = (
                    np.log(prior) - np.linalg.slogdet(stats.covariance).logabsdet / 2
                )
                squared_distance = squared_mahalanobis(
                    self.predictors, stats.mean, stats.covariance
                )
                scores[label] = f"({number(intercept)} - {squared_distance} / 2)"
        return scores


def fit_discriminant(
    df: DataFrame, label: str, predictors: Sequence[str], linear: bool
) -> Discriminant | None:
    """Fit the model in a single aggregation, ignoring rows with missing values."""
    return Discriminant.from_moments(
        moments_by(df, predictors, label, MAX_CLASSES), linear
    )


def parameter_table(spark: SparkSession, model: Discriminant | None) -> DataFrame:
    """Return one row per class and predictor: the prior, the class mean and, if linear, the first axis's coefficient."""
    rows = []
    if model:
        coefficients = (
            model.axes()[:, 0] if model.linear else [None] * len(model.predictors)
        )
        rows = [
            (str(label), prior, *entry)
            for (label, stats), prior in zip(model.classes.items(), model.priors)
            for entry in zip(model.predictors, stats.mean, coefficients)
        ]
    return create_local_dataframe(
        spark,
        rows,
        "label string, prior double, variable string, mean double, coefficient double",
    )
