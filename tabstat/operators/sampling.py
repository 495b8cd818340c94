"""Seeded samples, train/test splits and folds of exact size.

``keys`` must uniquely identify a row; use ``number_duplicates`` to create such a key for a table with duplicates.
The same keys and seed give the same result regardless of input order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabstat.frames import derive, select_columns
from tabstat.functions.expressions import quote, fraction_of_count
from tabstat.functions.hashing import random_sort_key
from tabstat.operators.ordering import top_n_per_group, with_positions


def _with_random_positions(
    df: DataFrame, keys: Sequence[str], seed: int, strata: Sequence[str]
) -> DataFrame:
    return with_positions(
        derive(df, _lot=random_sort_key(seed, keys)),
        ["_lot", *map(quote, keys)],
        strata,
        drop=["_lot"],
    )


def sample_rows(df: DataFrame, n: int, keys: Sequence[str], seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement (all rows if there are fewer), numbered from 1 as ``draw``."""
    keyed_df = derive(df, _lot=random_sort_key(seed, keys))
    return top_n_per_group(keyed_df, n, ["_lot", *map(quote, keys)], rank="draw").drop(
        "_lot"
    )


def with_split(
    df: DataFrame,
    train_fraction: float,
    keys: Sequence[str],
    seed: int,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add ``subset``: 'train' for ``train_fraction`` of each stratum's rows, rounded down, and 'test' for the rest."""
    subset_expr = f"IF(position <= {fraction_of_count('group_size', train_fraction)}, 'train', 'test')"
    return select_columns(
        _with_random_positions(df, keys, seed, strata), df.columns, subset=subset_expr
    )


def with_folds(
    df: DataFrame, num_folds: int, keys: Sequence[str], seed: int
) -> DataFrame:
    """Add ``fold``, from 0 to ``num_folds - 1``, such that fold sizes differ by at most one."""
    return select_columns(
        _with_random_positions(df, keys, seed, []),
        df.columns,
        fold=f"int((position - 1) % {num_folds:d})",
    )
