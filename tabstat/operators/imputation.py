"""Impute missing values from training statistics or from other columns in the same row."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tabstat.frames import aggregate, derive, select_columns
from tabstat.functions.expressions import number, quote
from tabstat.operators.joins import join_lookup
from tabstat.operators.quantiles import medians
from tabstat.scratch import materialize


@dataclass(frozen=True)
class Imputer:
    """Fitted imputer that fills nulls from ``per_group`` values, if provided, and falls back to ``overall`` values."""

    overall: Mapping[str, float | None]
    per_group: DataFrame | None = None
    by: Sequence[str] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill nulls in the fitted columns, converting those columns to double."""
        is_grouped = self.per_group is not None
        fill_exprs = {
            name: f"coalesce({quote(name)}, {f'_fill{i}' if is_grouped else 'NULL'}, {number(value)})"
            for i, (name, value) in enumerate(self.overall.items())
        }
        return select_columns(
            derive(
                join_lookup(df, self.per_group, self.by) if is_grouped else df,
                **fill_exprs,
            ),
            df.columns,
        )


def fit_means(train: DataFrame, columns: Sequence[str]) -> Imputer:
    """Fit an imputer that uses each column's mean."""
    return Imputer(
        aggregate(train, [], **{name: f"avg({quote(name)})" for name in columns})
        .collect()[0]
        .asDict()
    )


def fit_medians(train: DataFrame, columns: Sequence[str]) -> Imputer:
    """Fit an imputer that uses each column's exact median."""
    return Imputer(
        medians(train, {name: quote(name) for name in columns}).collect()[0].asDict()
    )


def fit_group_medians(
    train: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> Imputer:
    """Fit an imputer that uses exact group medians, falling back to the column's median after group imputation."""
    group_medians_df = materialize(
        medians(train, {f"_fill{i}": quote(name) for i, name in enumerate(columns)}, by)
    )
    group_imputer = Imputer(dict.fromkeys(columns), group_medians_df, by)
    return replace(
        group_imputer,
        overall=fit_medians(group_imputer.transform(train), columns).overall,
    )


def coalesce_pair(df: DataFrame, a: str, b: str) -> DataFrame:
    """Fill nulls in either column with the other column's value."""
    return derive(
        df,
        **{
            a: f"coalesce({quote(a)}, {quote(b)})",
            b: f"coalesce({quote(b)}, {quote(a)})",
        },
    )


def fill_by_ratio(df: DataFrame, column: str, base_col: str) -> DataFrame:
    """Fill nulls in ``column`` with ``base_col`` times their median ratio over rows where neither is null or zero."""
    valid_df = df.filter(f"{quote(column)} != 0 AND {quote(base_col)} != 0")
    ((ratio,),) = medians(
        valid_df, {"ratio": f"{quote(column)} / {quote(base_col)}"}
    ).collect()
    return derive(
        df,
        **{column: f"coalesce({quote(column)}, {quote(base_col)} * {number(ratio)})"},
    )


def fill_by_rules(df: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Fill nulls by applying (column, expression) rules in order. Later rules can use values filled by earlier ones."""
    for column, expression in rules:
        df = derive(df, **{column: f"coalesce({quote(column)}, {expression})"})
    return df
