"""Reshaping operators: long and wide pivots, unions, and expanding counts into rows."""

import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tabstat.frames import (
    aggregate,
    collect_bounded,
    typed_literal,
    derive,
    select_columns,
    get_shuffle_partitions,
    get_column_type,
)
from tabstat.functions.expressions import all_not_null, quote, text

MAX_LEVELS = 10_000
COPIES_PER_CHUNK = 100_000


def collect_levels(df: DataFrame, column: str, limit: int = MAX_LEVELS) -> list:
    """Collect a column's sorted, distinct non-null values for use as pivot columns or array entries."""
    values = select_columns(df, [column]).filter(all_not_null([column])).distinct()
    return sorted(
        row[0] for row in collect_bounded(values, limit, f"levels of {column}")
    )


def with_level_index(df: DataFrame, column: str, levels: Sequence) -> DataFrame:
    """Add ``_slot``, the zero-based index of the column's value in ``levels``, or -1 if null or not found."""
    indexed_df = df.withColumn(
        "_slot",
        F.array_position(level_array(df, column, levels), F.expr(quote(column))),
    )
    return derive(indexed_df, _slot="int(coalesce(_slot, 0)) - 1")


def level_at(df: DataFrame, column: str, levels: Sequence) -> Column:
    """Return the level at index ``_slot``."""
    return F.get(level_array(df, column, levels), "_slot")


def level_array(df: DataFrame, column: str, levels: Sequence) -> Column:
    """Return the levels as an array literal of the column's type."""
    return typed_literal(list(levels), f"array<{get_column_type(df, column)}>")


def level_column_names(prefix: str, levels: Iterable) -> list[str]:
    """Return a sanitized column name per level, unique even if levels differ only in case, accents or punctuation."""
    names: dict[str, None] = {}
    for level in levels:
        normalized = (
            unicodedata.normalize("NFKD", str(level))
            .encode("ascii", "ignore")
            .decode()
            .lower()
        )
        name = base_name = "_".join(
            [prefix, *(re.findall(r"[a-z0-9]+", normalized) or ["level"])]
        )
        suffix = 1
        while name in names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names[name] = None
    return list(names)


def pivot_long(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into rows of ``variable`` (the column name) and ``value`` (cast to double)."""
    stack_args = ", ".join(
        f"{text(name)}, double({quote(name)})" for name in value_columns
    )
    return df.selectExpr(
        *map(quote, id_columns),
        f"stack({len(value_columns)}, {stack_args}) AS (variable, value)",
    )


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    value: str,
    levels: Sequence,
    fill: str = "0",
) -> DataFrame:
    """Pivot levels into columns named by ``level_column_names``. Expects one input row per key and level."""
    pivot_exprs = {
        name: f"coalesce(max(IF(_slot = {index}, {value}, NULL)), {fill})"
        for index, name in enumerate(level_column_names(column, levels))
    }
    return (
        aggregate(with_level_index(df, column, levels), keys, **pivot_exprs)
        if pivot_exprs
        else select_columns(df, keys).distinct()
    )


def union_tagged(frames: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union DataFrames by name, recording each row's source in a leading column ``tag``. Missing columns are null."""
    tagged_dfs = [
        df.selectExpr(f"{text(name)} AS {quote(tag)}", "*")
        for name, df in frames.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def uncount(df: DataFrame, count_col: str, piece: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 1 as ``copy``.

    Counts above ``piece`` are split into chunks that are exploded in parallel; the other rows aren't shuffled.
    """
    other_cols = [name for name in df.columns if name != count_col]
    count_expr = f"bigint({quote(count_col)})"
    single_chunk_df = derive(
        df.filter(f"{count_expr} BETWEEN 1 AND {piece}"), _start="1L"
    )
    multi_chunk_df = derive(
        df.filter(f"{count_expr} > {piece}"),
        _start=f"explode(sequence(1L, {count_expr}, {piece}L))",
    )
    chunks = single_chunk_df.unionByName(
        multi_chunk_df.repartition(
            get_shuffle_partitions(df), *map(quote, other_cols), "_start"
        )
    )
    return select_columns(
        chunks,
        other_cols,
        copy=f"explode(sequence(_start, least(_start + {piece - 1}, {count_expr})))",
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Number duplicate rows in a ``copy`` column so that all columns together form a unique key."""
    return uncount(aggregate(df, df.columns, _copies="count(*)"), "_copies")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric and boolean columns, which can be used as model features."""
    feature_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    return [name for name in feature_cols if name not in exclude]
