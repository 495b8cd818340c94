"""Binary search in a sorted list of fixed size, as a column expression."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabstat.frames import typed_literal


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` less than ``value``. The query plan stays small for any number of bounds."""
    bounds_array = typed_literal(list(bounds), "array<bigint>")
    strides = typed_literal(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: acc
        + F.when(F.get(bounds_array, acc + stride - 1) < value, stride).otherwise(0),
    )
