"""Distributed row numbers, running totals and ranks.

A window function processes each group in a single task. These operators range-partition rows by sort key instead,
regardless of group skew. Each range is processed independently, then offset by the totals of the preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.frames import aggregate, derive, select_columns
from tabstat.functions.expressions import all_not_null, column_list, quote
from tabstat.operators.joins import join_lookup
from tabstat.scratch import check_broadcastable, materialize

Order = Sequence[str | Column]

# Below this size, Spark would coalesce all ranges into one partition anyway.
SMALL_COUNTS_BYTES = 2**20

_RANGE_RUNNING_WINDOW = (
    "(PARTITION BY _range ORDER BY _serial ROWS UNBOUNDED PRECEDING)"
)

# These windows process one row per range, so their size is bounded by the number of shuffle partitions.
_PRECEDING_RANGES_WINDOW = "(PARTITION BY _range.owner ORDER BY _range.part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_ALL_RANGES_WINDOW = "(PARTITION BY _range.owner)"


def _partition_by_range(
    df: DataFrame, order_by: Order, by: Sequence[str], drop: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort rows, adding a ``_range`` key and a consecutive ``_serial`` within each range.

    The result is materialized because range boundaries are sampled and could change on recomputation.
    """
    # Using the source partition ID as the last sort key lets rows with equal keys be split across ranges.
    sort_keys = [*map(quote, by), *order_by, "_source"]
    partitioned_df = (
        derive(df, _source="spark_partition_id()")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    group_key = f"struct({column_list(by)})" if by else "0"
    numbered_df = derive(
        partitioned_df,
        _range=f"named_struct('owner', {group_key}, 'part', spark_partition_id())",
        _serial="monotonically_increasing_id()",
    )
    return materialize(numbered_df.drop("_source", *drop))


def _aggregate_per_range(
    partitioned_df: DataFrame, by: Sequence[str], /, **expressions: str
) -> DataFrame:
    """Aggregate to one row per range.

    Ungrouped results are coalesced to one partition to avoid another shuffle for the downstream window.
    """
    range_stats_df = aggregate(partitioned_df, ["_range"], **expressions)
    return range_stats_df if by else range_stats_df.coalesce(1)


def with_positions(
    df: DataFrame, order_by: Order, by: Sequence[str] = (), drop: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    Columns in ``drop`` are used only for sorting and are dropped before the sorted rows are materialized.
    """
    partitioned_df = _partition_by_range(df, order_by, by, drop)
    offsets_df = select_columns(
        _aggregate_per_range(partitioned_df, by, size="count(*)", start="min(_serial)"),
        ["_range"],
        _shift=f"coalesce(sum(size) OVER {_PRECEDING_RANGES_WINDOW}, 0) - start + 1",
        group_size=f"sum(size) OVER {_ALL_RANGES_WINDOW}",
    )
    joined_df = join_lookup(partitioned_df, offsets_df, ["_range"], "inner")
    return select_columns(
        joined_df,
        df.drop(*drop).columns,
        position="_serial + _shift",
        group_size="group_size",
    )


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Order,
    by: Sequence[str] = (),
    range_filter: str = "true",
) -> DataFrame:
    """Add ``running_<column>``, the sum up to and including each row, and the group's ``total_<column>``.

    Callers that need only some rows can prune entire ranges with ``range_filter``, a SQL predicate that can
    reference each range's ``before_<column>``, ``within_<column>`` and ``total_<column>``.
    """
    partitioned_df = _partition_by_range(df, order_by, by)
    sum_exprs, offset_exprs, output_exprs = {}, {}, {}
    for name in columns:
        within_col, before_col, total_col = (
            f"{prefix}_{name}" for prefix in ("within", "before", "total")
        )
        sum_exprs[within_col] = f"sum(coalesce({quote(name)}, 0))"
        offset_exprs[before_col] = (
            f"coalesce(sum({quote(within_col)}) OVER {_PRECEDING_RANGES_WINDOW}, 0)"
        )
        offset_exprs[total_col] = f"sum({quote(within_col)}) OVER {_ALL_RANGES_WINDOW}"
        output_exprs[f"running_{name}"] = (
            f"{quote(before_col)} + {sum_exprs[within_col]} OVER {_RANGE_RUNNING_WINDOW}"
        )
        output_exprs[total_col] = quote(total_col)
    offsets_df = derive(
        _aggregate_per_range(partitioned_df, by, **sum_exprs), **offset_exprs
    ).filter(range_filter)
    return select_columns(
        join_lookup(partitioned_df, offsets_df, ["_range"], "inner"),
        df.columns,
        **output_exprs,
    )


def with_running_counts(
    counts_df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    by: Sequence[str] = (),
    range_filter: str = "true",
) -> DataFrame:
    """Add the ``with_running_totals`` columns to an aggregate with one row per group and distinct ``value_col``.

    Low-cardinality columns such as years, ratings and room counts produce small aggregates regardless of input size.
    Small aggregates use a plain window and skip range partitioning.
    """
    counts_df, is_small = check_broadcastable(counts_df, SMALL_COUNTS_BYTES)
    if not is_small:
        return with_running_totals(
            counts_df, columns, [quote(value_col)], by, range_filter
        )
    window_prefix = f"PARTITION BY {column_list(by) or 'true'} ORDER BY {quote(value_col)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    frame_ends = {"running": "CURRENT ROW", "total": "UNBOUNDED FOLLOWING"}
    sum_exprs = {
        f"{prefix}_{name}": f"sum({quote(name)}) OVER ({window_prefix} {frame_ends[prefix]})"
        for name in columns
        for prefix in frame_ends
    }
    return derive(counts_df, **sum_exprs)


def mid_ranks(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return each distinct non-null value with its count (``tied``), average rank (``mid_rank``) and ``group_size``."""
    counts_df = aggregate(
        df.filter(all_not_null([column])), [*by, column], tied=f"sum({weight})"
    )
    running_df = with_running_counts(counts_df, ["tied"], column, by)
    return select_columns(
        running_df,
        [*by, column, "tied"],
        mid_rank="running_tied - (tied - 1) / 2",
        group_size="total_tied",
    )


def with_cumulative_share(
    df: DataFrame, value_expr: str, order_by: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` and the ``cumulative_share`` of a non-negative value. The final share is exactly 1."""
    running_df = with_running_totals(
        derive(df, _row="1", _value=value_expr), ["_row", "_value"], order_by, by
    )
    cumulative_expr = "IF(running__row = total__row, total__value, least(running__value, total__value))"
    share_expr = f"try_divide({cumulative_expr}, total__value)"
    return select_columns(
        running_df, df.columns, position="running__row", cumulative_share=share_expr
    )


def top_n_per_group(
    df: DataFrame, n: int, order_by: Order, by: Sequence[str] = (), rank: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1. Each task applies a local limit before the shuffle."""
    if not by:
        # The limit produces a single sorted partition, so row IDs are consecutive from 0.
        return derive(
            df.orderBy(*order_by).limit(n).coalesce(1),
            **{rank: "int(monotonically_increasing_id() + 1)"},
        )
    row_number = F.row_number().over(
        Window.partitionBy(*map(quote, by)).orderBy(*order_by)
    )
    return df.withColumn(rank, row_number).filter(f"{quote(rank)} <= {n:d}")


def rows_at(df: DataFrame, positions: Sequence[int], order_by: Order) -> DataFrame:
    """Return the rows at the given 1-based positions. Only rows up to the highest position are sorted."""
    top_df = top_n_per_group(df, max(positions, default=0), order_by, rank="position")
    return derive(top_df, position="bigint(position)").filter(
        F.col("position").isin(*positions)
    )


def drop_rows_at(df: DataFrame, positions: Sequence[int], order_by: Order) -> DataFrame:
    """Drop the rows at the given positions and add ``old_position`` and ``new_position`` to the remaining rows."""
    remaining_df = with_positions(df, order_by).filter(
        ~F.col("position").isin(*positions)
    )
    new_position_expr = " - ".join(
        ["position", *(f"int(position > {dropped:d})" for dropped in set(positions))]
    )
    return select_columns(
        remaining_df,
        df.columns,
        old_position="position",
        new_position=new_position_expr,
    )
