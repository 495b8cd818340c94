"""Row-level expressions for parsing, keys, flags and unit prices."""

from collections.abc import Sequence

from tabstat.functions.expressions import column_list, number, quote, text

# Accepted string formats for each type. Spark's built-in casts also accept '1f', 'NaN' or a bare year.
UNSIGNED_DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"
UNSIGNED_INTEGER_PATTERN = r"[0-9]{1,18}"
REAL_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)


def full_match_or_null(value: str, pattern: str) -> str:
    """Return the trimmed string if it fully matches ``pattern``, otherwise null."""
    return rf"IF(trim({value}) RLIKE r'\A(?:{pattern})\z', trim({value}), NULL)"


def plain_number(value: str) -> str:
    """Parse an unsigned decimal as a double. Anything else, such as '19??' or '7,5', becomes null."""
    return f"double({full_match_or_null(value, UNSIGNED_DECIMAL_PATTERN)})"


def parse_count(value: str) -> str:
    """Parse an unsigned integer of up to 18 digits as a bigint. Anything else becomes null."""
    return f"bigint({full_match_or_null(value, UNSIGNED_INTEGER_PATTERN)})"


def parse(value: str, sql_type: str) -> str:
    """Parse a string as ``sql_type``. Empty, invalid and non-finite values become null."""
    if sql_type == "string":
        return f"nullif({value}, '')"
    if sql_type in ("tinyint", "smallint", "int", "bigint"):
        as_decimal = f"try_cast({full_match_or_null(value, REAL_NUMBER_PATTERN)} AS decimal(38, 18))"
        return f"coalesce(try_cast({value} AS {sql_type}), try_cast(IF({as_decimal} % 1 = 0, {as_decimal}, NULL) AS {sql_type}))"
    if sql_type in ("float", "double"):
        parsed = f"{sql_type}({full_match_or_null(value, REAL_NUMBER_PATTERN)})"
        return (
            f"IF(abs(try_cast({value} AS {sql_type})) < double('inf'), {parsed}, NULL)"
        )
    if sql_type.startswith("timestamp"):
        return f"try_cast({full_match_or_null(value, TIMESTAMP_PATTERN)} AS {sql_type})"
    return f"try_cast({value} AS {sql_type})"


def composite_key(columns: Sequence[str], separator: str) -> str:
    """Concatenate columns into a string key. Any null makes the key null instead of silently shortening it."""
    return (
        "concat("
        + f", {text(separator)}, ".join(f"string({quote(name)})" for name in columns)
        + ")"
    )


def indicator(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def keyword_flag(lowercase_text: str, keyword: str) -> str:
    """Return 1 if the lowercase text contains the keyword as a substring, otherwise 0. Nulls propagate."""
    return f"int(contains({lowercase_text}, {text(keyword.lower())}))"


def row_sum(columns: Sequence[str]) -> str:
    """Return the sum across columns, ignoring nulls."""
    return "(" + " + ".join(f"coalesce({quote(name)}, 0)" for name in columns) + ")"


def row_product(columns: Sequence[str]) -> str:
    """Return the product across columns, ignoring nulls."""
    return f"aggregate(array({column_list(columns)}), 1D, (product, factor) -> product * coalesce(factor, 1))"


def standard_area(covered_area: str, total_area: str, open_weight: float = 0.5) -> str:
    """Return covered area plus weighted open area, the usual basis for price per square metre."""
    return f"({covered_area} + {number(open_weight)} * ({total_area} - {covered_area}))"


def unit_price(price: str, area: str) -> str:
    """Return the price per unit area, or null if the area is zero."""
    return f"try_divide({price}, {area})"


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"
