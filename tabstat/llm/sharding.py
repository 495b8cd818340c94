"""Shard rows by consistent hashing with virtual nodes and bounded loads (Mirrokni et al. 2018).

Each row goes to the first shard clockwise from its key's position on the ring. A shard accepts rows up to its capacity,
and the rest overflow clockwise to the next shard with spare capacity. All shards fill in parallel, so only the overflow
(a few percent of the rows) is reprocessed. Each iteration fills at least one shard and usually half of them.
"""

import hashlib
import math
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.frames import typed_literal
from tabstat.llm.lookup import count_below
from tabstat.llm.tables import pack_row_struct, tie_breaker
from tabstat.operators.joins import join_lookup
from tabstat.operators.ordering import with_positions
from tabstat.scratch import materialize

VIRTUAL_NODES = 256


def build_hash_ring(shards: Iterable[int], virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the sorted ``(position, shard)`` of each virtual node. A shard's positions don't depend on the others."""

    def hash_node(name: str) -> int:
        return int.from_bytes(
            hashlib.blake2b(name.encode(), digest_size=8).digest(), signed=True
        )

    return sorted(
        (hash_node(f"{shard}/{node}"), shard)
        for shard in shards
        for node in range(virtual_nodes)
    )


def _lookup_ring_shard(ring: list[tuple[int, int]], key_hash: Column) -> Column:
    positions, shard_ids = zip(*ring)
    return F.get(
        typed_literal([*shard_ids, shard_ids[0]], "array<int>"),
        count_below(positions, key_hash),
    )


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return shard capacities that differ by at most one and sum to ``ceil(num_rows * (1 + slack))``."""
    base_capacity, remainder = divmod(
        math.ceil(num_rows * (1 + Fraction(slack).limit_denominator())), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def assign_shards(
    df: DataFrame,
    key: str | Column,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a consecutive zero-based index within the shard.

    Without ``slack``, the row counts of any two shards differ by at most one. With it, a shard may exceed the mean
    by that fraction, and fewer rows move when shards or rows are added.

    Rows with equal keys, including null, are co-located as a group. Larger groups are assigned first, so a group is
    split only when groups alone exceed a shard's capacity. Duplicate rows each get their own slot.
    """
    if num_shards < 1 or slack < 0:
        raise ValueError(
            "There must be at least one shard, and slack can't be negative."
        )
    rows = materialize(
        df.select(pack_row_struct(df, "shard", "slot"), F.xxhash64(key).alias("place"))
    )
    num_pending = rows.count()
    limits = compute_shard_capacities(num_pending, num_shards, slack)
    loads = [0] * num_shards
    pending = join_lookup(
        rows, rows.groupBy("place").count().filter("count > 1"), ["place"]
    )
    order = [F.desc_nulls_last("count"), F.xxhash64("place"), tie_breaker(rows)]

    assigned_dfs = []
    while num_pending or not assigned_dfs:
        ring = build_hash_ring(
            [shard for shard in range(num_shards) if loads[shard] < limits[shard]]
            or [0],
            virtual_nodes,
        )
        ranked = with_positions(
            pending.withColumn("shard", _lookup_ring_shard(ring, F.col("place"))),
            order,
            ["shard"],
        )
        ranked = ranked.withColumn(
            "slot",
            F.get(typed_literal(loads, "array<bigint>"), "shard")
            + F.col("position")
            - 1,
        )
        within_capacity = F.col("slot") < F.get(
            typed_literal(limits, "array<bigint>"), "shard"
        )
        assigned_dfs.append(
            ranked.filter(within_capacity).select("row.*", "shard", "slot")
        )
        pending = ranked.filter(~within_capacity).select("row", "place", "count")
        for shard, num_candidates in ranked.groupBy("shard").count().collect():
            num_assigned = min(num_candidates, limits[shard] - loads[shard])
            loads[shard] += num_assigned
            num_pending -= num_assigned
    return reduce(DataFrame.union, assigned_dfs)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet partition ``shard=<n>`` per shard under ``path``, which must not already exist.

    A large shard is written by multiple tasks. Reading its files in name order yields its rows in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
