"""Helpers for building DataFrames from SQL expressions and moving small results to and from the driver."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabstat.functions.expressions import quote

_NUMPY_TYPES = {
    "boolean": bool,
    "int": np.int32,
    "bigint": np.int64,
    "float": np.float32,
    "double": np.float64,
}


class TooManyValuesError(ValueError):
    """Raised when a result that must be small, such as the levels of a category, exceeds its limit."""


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions.

    Existing column names always resolve to the input columns, so two columns can be swapped in one call. New
    columns can be referenced by later expressions.
    """
    aliased_exprs = {
        name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()
    }
    if aliased_exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased_exprs.values())
    existing_exprs = [aliased_exprs.pop(name, quote(name)) for name in df.columns]
    return df.selectExpr(*existing_exprs, *aliased_exprs.values())


def select_columns(
    df: DataFrame, columns: Sequence[str], /, **expressions: str
) -> DataFrame:
    """Select ``columns``, followed by the named expressions."""
    return df.selectExpr(
        *map(quote, columns),
        *(f"{sql} AS {quote(name)}" for name, sql in expressions.items()),
    )


def aggregate(df: DataFrame, by: Sequence[str], /, **expressions: str) -> DataFrame:
    """Compute the named aggregates for each group. Return a single row if ``by`` is empty."""
    agg_exprs = [F.expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]
    return df.groupBy(*map(quote, by)).agg(*agg_exprs)


def get_column_type(df: DataFrame, column: str) -> str:
    """Return the SQL type name of a column."""
    return df.schema[column].dataType.simpleString()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def typed_literal(value: Any, sql_type: str) -> Column:
    """Encode a nested Python value as a single literal, keeping query plans small and data out of SQL text."""
    return F.from_json(F.lit(json.dumps(value, default=str)), sql_type)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model coefficients. NaN is converted to null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )


def concat_to_arrow_table(
    batches: Iterable[Mapping[str, Any]], schema: str
) -> pa.Table:
    """Concatenate zero or more numeric batches into an Arrow table within a task. Scalars become constant columns."""
    dtypes = {
        name: _NUMPY_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    batch_arrays = [[np.empty(0, dtype) for dtype in dtypes.values()]]
    batch_arrays += [
        np.broadcast_arrays(*(batch[name] for name in dtypes)) for batch in batches
    ]
    return pa.table(
        {
            name: np.concatenate(chunks).astype(dtypes[name])
            for name, chunks in zip(dtypes, zip(*batch_arrays))
        }
    )


def evaluate_expression(spark: SparkSession, expression: str) -> Any:
    """Evaluate a SQL expression that has no column references."""
    return spark.sql(f"SELECT {expression} FROM VALUES (0)").collect()[0][0]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising ``TooManyValuesError`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyValuesError(f"Found more than {limit} {description}.")
    return rows


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
