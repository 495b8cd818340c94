"""Hamming radius search over fingerprints using permuted block tables (Manku et al. 2007) and the DataFrame API.

Bits are assigned to blocks round-robin. Two fingerprints that differ in ``r`` bits differ in at most ``r`` blocks, so
one table is built per combination of blocks that could match, and only fingerprints in the same bucket are compared.
Grouping by the masked fingerprint replaces permuting those blocks to the front and sorting.

Near-duplicates cause bucket skew. Oversized buckets are split recursively with child tables over the bits not yet in
their key, until every bucket is within the size limit. No matches are lost.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.frames import aggregate, typed_literal
from tabstat.llm.simhash import BITS
from tabstat.llm.tables import pack_row_struct
from tabstat.operators.joins import join_lookup
from tabstat.scratch import materialize

# With a radius of 3, three blocks per key give 20 tables with keys of about 32 bits, enough for billions of documents.
KEY_BLOCKS = 3
BUCKET_ROWS = 256

_BUCKET_COLUMNS = ["table", "key"]


@dataclass(frozen=True)
class _Table:
    """A table's key mask and the masks of earlier tables. Each pair is emitted only by its first matching table."""

    mask: int = 0
    earlier: tuple[int, ...] = ()

    def refine(self, radius: int, key_blocks: int) -> list["_Table"]:
        unused_bits = [1 << bit for bit in range(BITS) if not self.mask >> bit & 1]
        blocks = [
            sum(unused_bits[block :: radius + key_blocks])
            for block in range(radius + key_blocks)
        ]
        masks = [
            _to_signed_int64(self.mask | sum(selected_blocks))
            for selected_blocks in combinations(blocks, key_blocks)
        ]
        return [
            _Table(mask, (*self.earlier, *masks[:i])) for i, mask in enumerate(masks)
        ]


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def with_near_fingerprints(
    df: DataFrame,
    radius: int = 3,
    key_blocks: int = KEY_BLOCKS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``near``, an ascending array of all other ``fingerprint`` values within Hamming distance ``radius``.

    Identical fingerprints are deduplicated before the search and don't list each other. Nulls have no matches.
    ``df`` is scanned several times, so it should be materialized first.
    """
    if not 0 <= radius < bucket_rows.bit_length():
        raise ValueError(
            "Refining can make buckets small enough only if bucket_rows is at least 2 ** radius."
        )
    fingerprints = materialize(df.select("fingerprint").dropna().distinct())
    pending_df = fingerprints.withColumn("table", F.lit(0))
    parents = {0: _Table()}
    match_dfs = []
    while parents:
        entries, tables = _expand_to_tables(
            pending_df, parents, radius, 1 if match_dfs else key_blocks
        )
        oversized_buckets = materialize(
            entries.groupBy(*_BUCKET_COLUMNS)
            .count()
            .filter(f"count > {bucket_rows}")
            .select(*_BUCKET_COLUMNS)
        )
        parents = {
            table_id: tables[table_id]
            for (table_id,) in sorted(
                oversized_buckets.select("table").distinct().collect()
            )
        }
        if parents:
            pending_df = materialize(
                join_lookup(entries, oversized_buckets, _BUCKET_COLUMNS, "left_semi")
            )
            entries = join_lookup(
                entries, oversized_buckets, _BUCKET_COLUMNS, "left_anti"
            )
        match_dfs.append(_search_buckets(entries, tables, radius))

    neighbours = aggregate(
        reduce(DataFrame.union, match_dfs),
        ["fingerprint"],
        near="sort_array(flatten(collect_list(near)))",
    )
    joined_df = join_lookup(
        df.select(pack_row_struct(df, "near"), "fingerprint"),
        materialize(neighbours),
        ["fingerprint"],
    )
    return joined_df.selectExpr("row.*", "coalesce(near, array()) AS near")


def _expand_to_tables(
    pending_df: DataFrame, parents: dict[int, _Table], radius: int, key_blocks: int
) -> tuple[DataFrame, list[_Table]]:
    """Explode each fingerprint into one entry per child of its current table."""
    tables, children = [], [None] * (max(parents) + 1)
    for parent_id, parent in parents.items():
        child_tables = parent.refine(radius, key_blocks)
        children[parent_id] = [
            {"table": i, "mask": table.mask}
            for i, table in enumerate(child_tables, len(tables))
        ]
        tables += child_tables
    children_literal = typed_literal(
        children, "array<array<struct<table: int, mask: bigint>>>"
    )
    entries = pending_df.select(
        "fingerprint", F.inline(F.get(children_literal, "table"))
    )
    return (
        entries.selectExpr("table", "fingerprint & mask AS key", "fingerprint"),
        tables,
    )


def _search_buckets(entries: DataFrame, tables: list[_Table], radius: int) -> DataFrame:
    earlier_masks = typed_literal(
        [table.earlier for table in tables], "array<array<bigint>>"
    )
    buckets = aggregate(
        entries, _BUCKET_COLUMNS, members="collect_list(fingerprint)"
    ).filter("size(members) > 1")
    is_near = f"bit_count(one ^ other) BETWEEN 1 AND {radius} AND forall(earlier, mask -> ((one ^ other) & mask) != 0)"
    matches = f"transform(members, one -> struct(one AS fingerprint, filter(members, other -> {is_near}) AS near))"
    buckets_with_masks = buckets.withColumn("earlier", F.get(earlier_masks, "table"))
    return buckets_with_masks.selectExpr(
        f"inline(filter({matches}, found -> size(found.near) > 0))"
    )
