"""Fit an encoder for all cross-validation folds in a single pass.

Each row has a zero-based ``fold``, and ``fit`` m is trained on every fold except m. A single aggregation covers all
fits, because each out-of-fold count is the total minus the held-out fold's count. With 0 folds, there is one fit on
all rows and no ``fit`` column.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tabstat.frames import derive
from tabstat.functions.expressions import array, quote


def fit_key_columns(folds: int) -> list[str]:
    """Return the additional key columns needed to identify a fit."""
    return ["fit"] if folds else []


def replicate_per_fit(df: DataFrame, folds: int) -> DataFrame:
    """Replicate each row once per ``fit``."""
    return derive(df, fit=f"explode(sequence(0, {folds - 1:d}))") if folds else df


def count_out_of_fold(condition: str, held_out_fold: int) -> str:
    """Build an aggregate expression that counts matching rows outside the held-out fold."""
    return (
        f"count_if({condition}) - count_if(({condition}) AND fold = {held_out_fold:d})"
    )


def count_by_fit(
    grouped: GroupedData, conditions: Mapping[str, str], folds: int, **extra_exprs: str
) -> DataFrame:
    """Count the rows matching each named condition per group and fit. With folds, all-zero results are dropped."""
    if folds:
        fields_by_fit = (
            ", ".join(
                f"{count_out_of_fold(c, fit)} AS {name}"
                for name, c in conditions.items()
            )
            for fit in range(folds)
        )
        count_exprs = {
            "_fits": array(
                f"struct({fit} AS fit, {fields})"
                for fit, fields in enumerate(fields_by_fit)
            )
        }
    else:
        count_exprs = {
            name: f"count_if({condition})" for name, condition in conditions.items()
        }
    counts_df = grouped.agg(
        *(
            F.expr(f"{sql} AS {quote(name)}")
            for name, sql in (extra_exprs | count_exprs).items()
        )
    )
    if not folds:
        return counts_df
    return counts_df.selectExpr("* EXCEPT (_fits)", "inline(_fits)").filter(
        f"{' + '.join(conditions)} > 0"
    )
