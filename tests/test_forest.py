"""Tests for random forest splits against brute force, and for the held-out accuracy of each partitioning strategy."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tabstat.models.draws import draw_bootstrap_counts
from tests.support import to_pandas

FEATURES = ["a", "b", "noise", "constant"]


def sample(n, seed):
    """Generate data whose target depends on a, b and whether b is missing. A third of the rows have identical features."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.uniform(-1, 1, (n, 3)), columns=FEATURES[:3]).assign(
        constant=1.0, id=np.arange(n)
    )
    pdf.loc[pdf.id % 3 == 0, FEATURES[:3]] = 0.25
    pdf.loc[pdf.id % 30 == 1, "b"] = np.nan
    return pdf.assign(
        y=10 * (pdf.a > 0) + pdf.b.fillna(3) * 2 + rng.normal(0, 0.1, n),
        fold=pdf.id % 2,
    )


def test_bootstrap_counts_are_poisson_and_independent_between_trees():
    counts = draw_bootstrap_counts(
        np.random.default_rng(0).integers(-(2**63), 2**63, 100_000),
        np.arange(3)[:, None],
    )
    np.testing.assert_allclose(
        np.bincount(counts[0])[:4] / 100_000,
        np.exp(-1) / np.array([1, 1, 2, 6]),
        atol=0.005,
    )
    np.testing.assert_allclose(np.cov(counts), np.eye(3), atol=0.02)
