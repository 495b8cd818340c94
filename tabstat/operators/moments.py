"""Single-pass means and covariances, the inputs to most classical multivariate methods."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabstat.frames import (
    aggregate,
    collect_bounded,
    derive,
    create_local_dataframe,
    select_columns,
)
from tabstat.functions.expressions import (
    all_not_null,
    array,
    linear,
    number,
    quote,
    sum_of_squares,
)
from tabstat.scratch import materialize_with_metrics

MAX_GROUPS = 10_000

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_MIN_EIGENVALUE = 1e-12

_DECOMPOSITION_FIELDS = {"log_determinant": "double", "inverse_root": "array<double>"}


@dataclass(frozen=True)
class Moments:
    """The count, range, mean and sample covariance of the rows with no nulls in ``columns``."""

    columns: tuple[str, ...]
    n: int
    minimum: np.ndarray
    maximum: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def sd(self) -> np.ndarray:
        """Sample standard deviations; exactly 0 for a constant column."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlations; NaN where either column is constant."""
        return to_correlation(self.covariance)

    def of(self, columns: Sequence[str]) -> "Moments":
        """Return the moments of a subset of the columns, over the same rows."""
        indices = [self.columns.index(name) for name in columns]
        covariance = self.covariance[np.ix_(indices, indices)]
        return Moments(
            tuple(columns),
            self.n,
            self.minimum[indices],
            self.maximum[indices],
            self.mean[indices],
            covariance,
        )

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their z-scores; 0 for a constant column."""
        z_scores = {
            name: (
                f"({quote(name)} - {number(mean)}) / {number(sd)}"
                if sd > 0
                else f"nvl2({quote(name)}, 0D, NULL)"
            )
            for name, mean, sd in zip(self.columns, self.mean, self.sd)
        }
        return derive(df, **z_scores)


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of the whole DataFrame."""
    return _moments_from_row(_moment_rows(df, columns, []).collect()[0], columns)


def materialize_with_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Moments]:
    """Materialize the rows with no nulls in ``columns`` and compute their moments in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        lambda: df.filter(all_not_null(columns)), **_moment_aggregates(columns)
    )
    return materialized_df, _moments_from_row(metrics, columns)


def moments_by(
    df: DataFrame, columns: Sequence[str], group: str, limit: int = MAX_GROUPS
) -> dict:
    """Compute the moments for each non-null level of ``group``, in sorted order."""
    return moments_by_segment(df, columns, group, [], limit).get((), {})


def moments_by_segment(
    df: DataFrame,
    columns: Sequence[str],
    group: str,
    by: Sequence[str],
    limit: int = MAX_GROUPS,
) -> dict[tuple, dict]:
    """Compute ``moments_by`` for each segment, keyed by a tuple of non-null values of the ``by`` columns."""
    rows = collect_bounded(
        _moment_rows(df, columns, [*by, group]), limit, f"levels of {group}"
    )
    segments = {}
    for row in sorted(rows, key=lambda row: row[: len(by) + 1]):
        segments.setdefault(row[: len(by)], {})[row[len(by)]] = _moments_from_row(
            row, columns
        )
    return segments


def covariance_table(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Compute the moments of any number of groups without collecting them to the driver.

    Returns ``n``, ``mean``, and the covariance's ``upper`` triangle, ``log_determinant`` and symmetric ``inverse_root``.
    The last two are null if the covariance is singular. It is also treated as singular if any standard deviation is
    below ``tolerance`` times the absolute mean, or the determinant of the correlation matrix is below ``tolerance``.
    """
    num_columns = len(columns)
    diagonal_indices = np.flatnonzero(np.equal(*np.triu_indices(num_columns)))
    variance_checks = (
        f"minimum[{i}] < maximum[{i}] AND sqrt(upper[{diagonal_idx}]) >= {number(tolerance)} * abs(mean[{i}])"
        for i, diagonal_idx in enumerate(diagonal_indices)
    )
    valid_upper = F.expr(
        f"IF(n > {num_columns} AND {' AND '.join(variance_checks)}, upper, NULL)"
    )
    groups = _moment_rows(df, columns, by).withColumn(
        "found", decompose_covariance(valid_upper, num_columns, tolerance)
    )
    return select_columns(
        groups,
        [*by, "n", "mean", "upper"],
        **{name: f"found.{name}" for name in _DECOMPOSITION_FIELDS},
    )


def decompose_covariance(
    upper: Column, num_columns: int, tolerance: float = 0.0
) -> Column:
    """Compute ``log_determinant`` and ``inverse_root`` from covariance upper triangles, one Arrow batch at a time."""

    @F.arrow_udf(f"struct<{', '.join(map(': '.join, _DECOMPOSITION_FIELDS.items()))}>")
    def decompose(triangles: pa.Array) -> pa.Array:
        row_idx, col_idx = np.triu_indices(num_columns)
        entries = (
            triangles.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(row_idx))
        )
        matrices = np.zeros((len(triangles), num_columns, num_columns))
        is_valid = triangles.is_valid().to_numpy(zero_copy_only=False)
        non_null_idx = np.flatnonzero(is_valid)[:, None]
        matrices[non_null_idx, row_idx, col_idx] = matrices[
            non_null_idx, col_idx, row_idx
        ] = entries
        variances = matrices.diagonal(axis1=1, axis2=2)
        is_valid &= np.isfinite(matrices).all(axis=(1, 2)) & (variances > 0).all(axis=1)
        matrices[~is_valid] = np.eye(num_columns)
        # Correlations are scale-invariant, so their eigenvalues distinguish a singular matrix from a badly scaled one.
        eigenvalues = np.linalg.eigvalsh(
            matrices / np.sqrt(variances[:, :, None] * variances[:, None, :])
        )
        is_valid &= (eigenvalues[:, 0] >= _MIN_EIGENVALUE) & (
            eigenvalues.prod(axis=1) >= tolerance
        )
        matrices[~is_valid], eigenvalues[~is_valid] = np.eye(num_columns), 1
        singular_vectors, singular_values, _ = np.linalg.svd(
            np.linalg.cholesky(matrices)
        )
        inverse_roots = (
            singular_vectors / singular_values[:, None, :] @ singular_vectors.mT
        ).ravel()
        inverse_roots = pa.ListArray.from_arrays(
            np.arange(len(matrices) + 1) * num_columns**2, inverse_roots
        )
        field_arrays = [np.log(eigenvalues * variances).sum(axis=1), inverse_roots]
        return pa.StructArray.from_arrays(
            field_arrays, list(_DECOMPOSITION_FIELDS), mask=pa.array(~is_valid)
        )

    return decompose(upper)


def _moment_rows(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    return aggregate(
        df.filter(all_not_null([*by, *columns])), by, **_moment_aggregates(columns)
    )


def _moment_aggregates(columns: Sequence[str]) -> dict[str, str]:
    values = [f"double({quote(name)})" for name in columns]
    return {
        "n": "count(*)",
        "minimum": array(f"min({value})" for value in values),
        "maximum": array(f"max({value})" for value in values),
        "mean": array(f"avg({value})" for value in values),
        "upper": array(
            f"covar_samp({a}, {b})" for i, a in enumerate(values) for b in values[i:]
        ),
    }


def _moments_from_row(row: Row, columns: Sequence[str]) -> Moments:
    minimum, maximum, mean, upper = (
        np.array(values, dtype=float) for values in row[-4:]
    )
    covariance = np.zeros((len(columns), len(columns)))
    row_idx, col_idx = np.triu_indices(len(columns))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = np.nan_to_num(upper)
    # Merging partial aggregates introduces rounding error, which would give a constant column nonzero variance.
    has_variance = minimum < maximum
    covariance *= np.outer(has_variance, has_variance)
    return Moments(
        tuple(columns),
        row[-5],
        minimum,
        maximum,
        np.where(has_variance, mean, minimum),
        covariance,
    )


def to_correlation(covariance: np.ndarray) -> np.ndarray:
    """Convert a covariance matrix to a correlation matrix; NaN for zero-variance variables."""
    variance = np.where(np.diag(covariance) > 0, np.diag(covariance), np.nan)
    return np.clip(covariance / np.sqrt(np.outer(variance, variance)), -1, 1)


def is_singular(covariance: np.ndarray) -> bool:
    """Return whether any variable is constant or a linear combination of the others, regardless of scale."""
    correlation = to_correlation(covariance)
    return bool(
        np.isnan(correlation).any()
        or np.linalg.eigvalsh(correlation)[0] < _MIN_EIGENVALUE
    )


def pooled_covariance(groups: Iterable[Moments]) -> np.ndarray:
    """Return the pooled within-group covariance, weighting each group by its degrees of freedom."""
    groups = list(groups)
    return sum((group.n - 1) * group.covariance for group in groups) / max(
        sum(group.n - 1 for group in groups), 1
    )


def whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return a matrix whose rows transform centred variables into uncorrelated ones with unit variance."""
    return np.linalg.inv(np.linalg.cholesky(to_correlation(covariance))) / np.sqrt(
        np.diag(covariance)
    )


def inverse(covariance: np.ndarray) -> np.ndarray:
    """Invert a positive-definite matrix accurately, even if the variables have very different scales."""
    factor = whitening_matrix(covariance)
    return factor.T @ factor


def squared_mahalanobis(
    columns: Sequence[str], centre: np.ndarray, covariance: np.ndarray
) -> str:
    """Build a SQL expression for a row's squared Mahalanobis distance from ``centre``."""
    return sum_of_squares(
        linear(columns, weights, centre) for weights in whitening_matrix(covariance)
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of each ordered pair of columns over the ``n`` rows with no nulls in ``columns``."""
    stats = moments(df, columns)
    rows = [
        (columns[a], columns[b], stats.n, value)
        for (a, b), value in np.ndenumerate(stats.correlation)
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "variable_a string, variable_b string, n bigint, correlation double",
    )
