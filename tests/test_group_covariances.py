"""Tests for multivariate statistics with more segments than can be collected to the driver."""

import numpy as np
import pandas as pd
import pytest

from tabstat.frames import create_local_dataframe
from tabstat.operators.comparisons import box_m
from tabstat.operators.moments import MAX_GROUPS, covariance_table
from tabstat.operators.normality import multivariate_shapiro_wilk
from tests import brute_force
from tests.support import to_pandas

COLUMNS = ["x", "y", "z"]


def test_multivariate_tests_scale_beyond_max_groups(cluster):
    """Each segment has a group of twelve rows and one of five. An extra skewed segment holds a third of all rows."""
    num_segments = MAX_GROUPS + 50
    rng = np.random.default_rng(0)
    row_indices = np.arange(17 * num_segments * 3 // 2)
    values = rng.lognormal(0, 0.3, (len(row_indices), 3)) @ [
        [1, 300, 0],
        [0, 1000, 2e5],
        [0, 0, 1e6],
    ]
    pdf = pd.DataFrame(values, columns=COLUMNS)
    pdf = pdf.assign(
        segment=np.minimum(row_indices // 17, num_segments), kind=row_indices % 17 // 12
    )
    df = cluster.createDataFrame(pdf)
    normality_pdf = to_pandas(
        multivariate_shapiro_wilk(df, COLUMNS, "kind", ["segment"])
    ).set_index(["segment", "kind"])
    box_m_pdf = to_pandas(box_m(df, COLUMNS, "kind", ["segment"])).set_index("segment")
    assert (
        normality_pdf.w.count() == num_segments + 2
        and box_m_pdf.m.count() == num_segments + 1
        and set(box_m_pdf.df) == {6}
    )

    for segment in range(0, num_segments + 1, 50):
        groups = [
            group_pdf[COLUMNS].to_numpy()
            for _, group_pdf in pdf[pdf.segment == segment].groupby("kind")
        ]
        expected = np.array(
            [(len(x), *brute_force.joint_normality(x)) for x in groups], dtype=float
        )
        np.testing.assert_allclose(
            normality_pdf.loc[segment].sort_index(), expected, atol=1e-7
        )
        dofs = np.array([len(x) - 1 for x in groups])
        covariances = np.array([np.cov(x.T) for x in groups])
        pooled_cov = np.average(covariances, axis=0, weights=dofs)
        assert box_m_pdf.m[segment] == pytest.approx(
            dofs @ np.log(np.linalg.det(pooled_cov) / np.linalg.det(covariances))
        )


@pytest.mark.parametrize(
    ("tolerance", "expected"),
    [(0, {"plain", "nearly a line", "nearly flat"}), (1e-6, {"plain"})],
)
def test_singular_covariances_have_no_inverse(spark, tolerance, expected):
    groups = {
        "plain": [(1, 2), (2, 1), (4, 5)],
        "one row": [(1, 2), (None, 3)],
        "two rows": [(1, 2), (2, 1)],
        "a line": [(1, 2), (2, 4), (3, 6)],
        "nearly a line": [(1, 2), (2, 4), (3, 6.001)],
        "flat": [(1, 0.1), (2, 0.1), (3, 0.1)],
        "nearly flat": [(1, 1e8), (2, 1e8 + 3), (3, 1e8)],
        "not finite": [(1, 2), (2, 1), (np.inf, 5)],
    }
    rows = [(name, *row) for name in groups for row in groups[name]]
    df = create_local_dataframe(spark, rows, "name string, x double, y double")
    actual = to_pandas(covariance_table(df, ["x", "y"], ["name"], tolerance)).set_index(
        "name"
    )
    assert len(actual) == len(groups) and set(actual.dropna().index) == expected
    inverse_sqrt = actual.inverse_root["plain"].reshape(2, 2)
    np.testing.assert_allclose(
        inverse_sqrt @ np.cov(np.transpose(groups["plain"])) @ inverse_sqrt,
        np.eye(2),
        atol=1e-12,
    )
