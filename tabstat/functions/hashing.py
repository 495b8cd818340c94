"""Deterministic pseudo-random values derived by hashing a seed and a row's key.

Unlike ``rand()``, these don't depend on row order or partitioning, so results are reproducible across
clusters and task retries.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql.types import FractionalType, StructField

from tabstat.functions.expressions import array, column_list, quote


def random_sort_key(seed: int, keys: Sequence[str]) -> str:
    """Build a random sort key that other tools can reproduce: the MD5 hex digest of 'seed:key:key...'."""
    key_exprs = ", ".join(f"coalesce(string({quote(key)}), '')" for key in keys)
    return f"md5(concat_ws(':', '{seed:d}', {key_exprs}))"


def uniform(seed: int, keys: Sequence[str], stream: int = 0) -> str:
    """Sample uniformly from the open interval (0, 1). Different ``stream`` values give independent samples."""
    return f"((shiftrightunsigned(xxhash64({seed:d}, {column_list(keys)}, {stream:d}), 12) + 0.5D) / {2**52}D)"


def standard_normal(seed: int, keys: Sequence[str], stream: int = 0) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = uniform(seed, keys, 2 * stream)
    angle = uniform(seed, keys, 2 * stream + 1)
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"


def fingerprint(fields: Iterable[StructField]) -> str:
    """Hash the full field values with SHA-256, so that rows can be compared without shuffling long strings."""
    # Adding zero normalizes -0.0 to 0.0 before the string cast.
    values = (
        quote(field.name)
        + (" + 0" if isinstance(field.dataType, FractionalType) else "")
        for field in fields
    )
    return f"unhex(sha2(to_json({array(f'string({value})' for value in values)}), 256))"
