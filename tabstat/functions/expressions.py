"""Helpers for building SQL expressions."""

import math
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated list."""
    return ", ".join(map(quote, names))


def number(value: float | None) -> str:
    """Format a full-precision double literal. Spark would parse a bare ``0.5`` as a decimal."""
    if value is None:
        return "double(NULL)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def fraction_of_count(count: str, proportion: float) -> str:
    """Scale a count by an integer ratio, so that 70% of 90 is 63, whereas ``90 * 0.7`` is 62.99999999999999."""
    fraction = Fraction(proportion).limit_denominator()
    return f"(double({count}) * {fraction.numerator} / {fraction.denominator})"


def text(value: str) -> str:
    """Format a string literal. Braces are also escaped to prevent Spark's ``${...}`` variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"


def array(items: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(items)})"


def all_not_null(names: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{quote(name)} IS NOT NULL" for name in names) or "true"


def linear(
    columns: Sequence[str],
    weights: Iterable[float],
    centre: Iterable[float] | None = None,
) -> str:
    """Build a weighted sum of the columns, first subtracting ``centre`` if given."""
    terms = map(quote, columns)
    if centre is not None:
        terms = (
            f"({term} - {number(offset)})"
            for term, offset in zip(terms, centre, strict=True)
        )
    return (
        "("
        + " + ".join(
            f"{term} * {number(weight)}"
            for term, weight in zip(terms, weights, strict=True)
        )
        + ")"
    )


def sum_of_squares(terms: Iterable[str]) -> str:
    """Build the sum of squares of the expressions."""
    return "(" + " + ".join(f"pow({term}, 2)" for term in terms) + ")"


def polynomial(coefficients: Sequence[float], x: str) -> str:
    """Build a polynomial in ``x`` using Horner's rule. Coefficients start with the constant term."""
    head, *rest = coefficients
    return f"({number(head)} + ({x}) * {polynomial(rest, x)})" if rest else number(head)


def bucket_index(value: str, comparison: str, edges: Sequence[float]) -> str:
    """Count the ascending ``edges`` that satisfy ``value > edge`` (or ``>=``) by binary search. Nulls propagate."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF(({value}) {comparison} {number(edges[mid])}, {build_search_expr(mid + 1, high)}, {build_search_expr(low, mid)})"

    return f"IF(({value}) IS NULL, NULL, {build_search_expr(0, len(edges))})"
