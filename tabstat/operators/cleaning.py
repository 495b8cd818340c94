"""Filter, deduplicate and correct rows."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.frames import aggregate, derive, select_columns
from tabstat.functions.expressions import column_list, quote, text
from tabstat.functions.hashing import fingerprint
from tabstat.functions.scalars import parse
from tabstat.operators.joins import join_lookup


def filter_allowed_values(
    df: DataFrame, allowed_values: Mapping[str, Collection]
) -> DataFrame:
    """Keep rows where every specified column has an allowed value. Nulls never match."""
    for column, values in allowed_values.items():
        df = df.filter(F.expr(quote(column)).isin(*values))
    return df


def drop_where(df: DataFrame, condition: str) -> DataFrame:
    """Drop rows where the condition is true. Unlike ``NOT``, this keeps rows where it is null."""
    return df.filter(f"({condition}) IS NOT TRUE")


def exclude_values(df: DataFrame, column: str, values: Collection) -> DataFrame:
    """Drop rows where ``column`` is in ``values``, keeping rows where it is null."""
    return df.filter(df[quote(column)].isNull() | ~df[quote(column)].isin(*values))


def deduplicate_by_content(
    df: DataFrame, key: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on all columns except ``key``, returning the lowest key and ``keep_cols`` for each distinct row.

    The remaining columns are compared by hash to avoid shuffling long strings.
    """
    content_hash = fingerprint(
        field
        for field in df.schema
        if field.name != key and field.name not in keep_cols
    )
    deduped_df = aggregate(
        select_columns(df, [key, *keep_cols], _rest=content_hash),
        [*keep_cols, "_rest"],
        **{key: f"min({quote(key)})"},
    )
    return select_columns(deduped_df, [key, *keep_cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    first_rows_df = aggregate(
        df, keys, _first=f"min_by(struct({column_list(value_cols)}), {order_by})"
    )
    return first_rows_df.selectExpr(*map(quote, keys), "_first.*")


def swap_columns(df: DataFrame, a: str, b: str, condition: str = "true") -> DataFrame:
    """Swap the values of two columns in rows that match the condition."""
    return derive(
        df,
        **{
            a: f"IF({condition}, {quote(b)}, {quote(a)})",
            b: f"IF({condition}, {quote(a)}, {quote(b)})",
        },
    )


def swap_if_out_of_order(df: DataFrame, lower_col: str, upper_col: str) -> DataFrame:
    """Swap the two values where both are non-null and ``lower_col`` exceeds ``upper_col``."""
    return swap_columns(
        df, lower_col, upper_col, f"{quote(lower_col)} > {quote(upper_col)}"
    )


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Cast string columns to double. Non-numeric strings become null, or fail the job if ``strict``."""
    cast_exprs = {}
    for name in columns:
        cast_exprs[name] = parse(quote(name), "double")
        if strict:
            error_expr = f"raise_error(concat({text(f'{name} holds text that is no number: ')}, {quote(name)}))"
            cast_exprs[name] = (
                f"coalesce({cast_exprs[name]}, IF(trim({quote(name)}) != '', {error_expr}, NULL))"
            )
    return derive(df, **cast_exprs)


def recode(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace values in a single pass using ``mapping_df``, whose two columns are a unique old value and its new value."""
    joined_df = join_lookup(df, mapping_df.toDF(column, "_replacement"), [column])
    return select_columns(
        derive(joined_df, **{column: f"coalesce(_replacement, {quote(column)})"}),
        df.columns,
    )


def apply_patches(
    df: DataFrame,
    patches_df: DataFrame,
    key: str,
    columns: Sequence[str],
    order_by: str,
    watermark_col: str | None = None,
) -> DataFrame:
    """Update each column with the latest non-null patch value per key, as ordered by ``order_by``.

    ``watermark_col`` is a column of ``df`` that tracks the highest ``order_by`` value applied to each row. Patches at
    or below this watermark are skipped and the watermark is then advanced, so replaying patches is idempotent.
    """
    latest_patch_exprs = {
        f"_patch{i}": f"max(IF({quote(name)} IS NULL, NULL, named_struct('no', {order_by}, 'value', {quote(name)})))"
        for i, name in enumerate(columns)
    }
    joined_df = join_lookup(
        df,
        aggregate(
            patches_df, [key], _last_patch=f"max({order_by})", **latest_patch_exprs
        ),
        [key],
    )
    update_exprs = {}
    for name, patch_col in zip(columns, latest_patch_exprs):
        already_applied = (
            f"{patch_col}.no <= {quote(watermark_col)}" if watermark_col else "false"
        )
        update_exprs[name] = (
            f"IF({patch_col} IS NULL OR {already_applied}, {quote(name)}, {patch_col}.value)"
        )
    if watermark_col:
        update_exprs[watermark_col] = f"greatest({quote(watermark_col)}, _last_patch)"
    return select_columns(derive(joined_df, **update_exprs), df.columns)


def copy_from_donor(
    df: DataFrame, key: str, donor_key: str, condition: str, columns: Sequence[str]
) -> DataFrame:
    """For rows matching the condition, copy ``columns`` from the row whose unique ``key`` equals ``donor_key``."""
    recipients_df = select_columns(df.filter(condition), [key], _donor_key=donor_key)
    donors_df = select_columns(
        df, [], _donor_key=quote(key), _donor=f"struct({column_list(columns)})"
    )
    updates_df = recipients_df.join(donors_df, "_donor_key").drop("_donor_key")
    update_exprs = {
        name: f"IF(_donor IS NULL, {quote(name)}, _donor.{quote(name)})"
        for name in columns
    }
    return select_columns(
        derive(df.join(updates_df, key, "left"), **update_exprs), df.columns
    )
