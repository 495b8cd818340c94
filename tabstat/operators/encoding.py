"""Categorical feature encoders.

Every encoder is fitted on training data and applied with ``transform``, so training and scoring data get the same
columns. Labels must be 0 or 1. Fitted per-key statistics remain distributed and are not collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabstat.frames import aggregate, derive, select_columns
from tabstat.functions.expressions import all_not_null, array, quote
from tabstat.functions.scalars import indicator
from tabstat.operators.folds import count_by_fit, fit_key_columns
from tabstat.operators.joins import join_lookup, join_lookups_by_entity
from tabstat.operators.ordering import with_positions
from tabstat.operators.reshaping import (
    level_column_names,
    collect_levels,
    with_level_index,
)
from tabstat.scratch import materialize


def category_codes(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null levels, each with a zero-based ``code`` assigned in sorted order."""
    levels_df = select_columns(df, [column]).filter(all_not_null([column])).distinct()
    return select_columns(
        with_positions(levels_df, [quote(column)]), [column], code="position - 1"
    )


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder for a fixed set of levels. Null and unseen values are encoded as all zeros."""

    column: str
    levels: Sequence

    @classmethod
    def fit(cls, train: DataFrame, column: str, drop_first: bool = False) -> "OneHot":
        """Collect the sorted levels from the training data, optionally dropping the first."""
        return cls(column, collect_levels(train, column)[int(drop_first) :])

    @property
    def names(self) -> list[str]:
        """The names of the indicator columns."""
        return level_column_names(f"is_{self.column}", self.levels)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one indicator column per level."""
        return select_columns(
            with_level_index(df, self.column, self.levels),
            df.columns,
            **dict(zip(self.names, self._flags())),
        )

    def transform_to_array(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add all indicators as a single array column."""
        array_expr = f"cast({array(self._flags())} AS array<int>)"
        return select_columns(
            with_level_index(df, self.column, self.levels),
            df.columns,
            **{output_col: array_expr},
        )

    def _flags(self) -> list[str]:
        return [indicator(f"_slot = {index}") for index in range(len(self.levels))]


def _label_conditions(label: str) -> dict[str, str]:
    return {"positives": f"{quote(label)} = 1", "negatives": f"{quote(label)} = 0"}


def label_counts(
    train: DataFrame, keys: Sequence[str], label: str, folds: int = 0
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per key. With ``folds``, return out-of-fold counts for each ``fit``."""
    return count_by_fit(
        train.groupBy(*map(quote, keys)), _label_conditions(label), folds
    )


class CountKey(NamedTuple):
    """A grouping key for count encoding.

    With ``zero_as_mean``, a zero count is treated as missing and imputed with the mean count over the training rows.
    """

    columns: Sequence[str]
    zero_as_mean: bool = False


@dataclass(frozen=True)
class LabelCounts:
    """Count encoder that adds each named key's per-label training counts as ``<name>_1`` and ``<name>_0``.

    ``fills`` holds the replacement values for zero counts, by column and fit.
    """

    lookups: Sequence[tuple[DataFrame, Sequence[str]]]
    fills: Mapping[str, Sequence[int]]
    folds: int

    @classmethod
    def fit(
        cls, train: DataFrame, keys: Mapping[str, CountKey], label: str, folds: int = 0
    ) -> "LabelCounts":
        """Compute label counts for all keys and ``folds`` in a single aggregation using grouping sets."""
        columns = sorted({name for key in keys.values() for name in key.columns})
        fit_cols = fit_key_columns(folds)
        # The grouping ID sets one bit per excluded column; the last column is the least significant bit.
        grouping_ids = {
            name: sum(
                2**bit
                for bit, column in enumerate(reversed(columns))
                if column not in key.columns
            )
            for name, key in keys.items()
        }
        grouping_sets = {
            grouping_ids[name]: list(map(quote, key.columns))
            for name, key in keys.items()
        }
        grouped = train.groupingSets(list(grouping_sets.values()), *map(quote, columns))
        raw_counts_df = count_by_fit(
            grouped, _label_conditions(label), folds, _set="grouping_id()"
        )
        keys_not_null = " OR ".join(
            f"(_set = {grouping_ids[name]} AND {all_not_null(key.columns)})"
            for name, key in keys.items()
        )
        counts_df = materialize(
            raw_counts_df.filter(keys_not_null).sortWithinPartitions("_set")
        )

        row_count = "cast(positives + negatives AS decimal(18, 0))"
        mean_exprs = {
            col: f"nvl(sum({row_count} * {col}) div sum(IF({col} > 0, {row_count}, NULL)), 0)"
            for col in _label_conditions(label)
        }
        means_df = aggregate(
            counts_df if folds else derive(counts_df, fit="0"),
            ["_set", "fit"],
            **mean_exprs,
        )
        mean_counts = {row[:2]: row[2:] for row in means_df.collect()}
        lookups, fill_values = [], {}
        for name, key in keys.items():
            join_keys = [*fit_cols, *key.columns]
            count_aliases = {f"{name}_1": "positives", f"{name}_0": "negatives"}
            lookups.append(
                (
                    select_columns(
                        counts_df.filter(f"_set = {grouping_ids[name]}"),
                        join_keys,
                        **count_aliases,
                    ),
                    join_keys,
                )
            )
            fills_by_fit = [
                (
                    mean_counts.get((grouping_ids[name], fit), (0, 0))
                    if key.zero_as_mean
                    else (0, 0)
                )
                for fit in range(folds or 1)
            ]
            fill_values |= dict(zip(count_aliases, zip(*fills_by_fit)))
        return cls(lookups, fill_values, folds)

    @property
    def names(self) -> list[str]:
        """The names of the count columns."""
        return list(self.fills)

    def transform(
        self,
        df: DataFrame,
        entity_col: str,
        extra_lookups: Sequence[tuple[DataFrame, Sequence[str]]] = (),
    ) -> DataFrame:
        """Add the count columns to a materialized DataFrame, which needs a ``fit`` column when folds are used.

        Null join keys never match. ``entity_col`` is the column shared by many of the keys. The tables in
        ``extra_lookups`` are joined within the same shuffles.
        """
        joined_df = join_lookups_by_entity(
            df, entity_col, [*self.lookups, *extra_lookups]
        )
        fit_expr = "fit" if self.folds else "0"
        count_exprs = {
            name: f"IF({quote(name)} > 0, {quote(name)}, {array(f'{value}L' for value in fill_values)}[{fit_expr}])"
            for name, fill_values in self.fills.items()
        }
        extra_exprs = {
            name: quote(name)
            for lookup_df, join_keys in extra_lookups
            for name in lookup_df.columns
            if name not in join_keys
        }
        return select_columns(joined_df, df.columns, **count_exprs, **extra_exprs)


def with_label_rate(
    df: DataFrame, train: DataFrame, keys: Sequence[str], label: str, output_col: str
) -> DataFrame:
    """Add each key's positive label rate in the training data (target encoding). Unseen keys get null."""
    counts_df = label_counts(train.filter(all_not_null(keys)), keys, label)
    rates_df = select_columns(
        counts_df, keys, **{output_col: "try_divide(positives, positives + negatives)"}
    )
    return select_columns(join_lookup(df, rates_df, keys), [*df.columns, output_col])
