"""Exact search for fingerprint pairs within a Hamming radius, using sharded vantage-point trees.

Shards are the leaves of a small tree built from a sample. Each fingerprint is indexed in one shard and also queries
later shards that its radius overlaps. Within each shard, a local tree prunes the search. The sample only affects how
the work is partitioned; every pair is found regardless of its contents.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.frames import get_shuffle_partitions
from tabstat.llm.arrays import HASH_MULTIPLIER
from tabstat.llm.components import union_sets
from tabstat.llm.tasks import to_numpy_columns
from tabstat.llm.vantage_tree import VantageTree

SHARD_ROWS = 2**16
LEAF_ROWS = 64
SAMPLE_PER_SHARD = 32

# Caps the sample size, and therefore the tree sent to every task. Beyond this limit, shards get larger instead.
MAX_SHARDS = 2**16

_QUERY_BATCH_SIZE = 1024
_BLOCK_BATCH_SIZE = 32
_ROUTED_SCHEMA = (
    "shard bigint, slice bigint, fingerprint bigint, resides boolean, asks boolean"
)

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each pair (``one``, ``other``) within Hamming distance ``radius`` exactly once.

    The input must be a materialized table of distinct ``fingerprint`` values.
    """
    return _search(fingerprints, radius, shard_rows, lambda pairs, _: pairs)


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges that form the same connected components as ``find_hamming_pairs``.

    The edge count grows only linearly with the size of a dense group.
    """
    return _search(fingerprints, radius, shard_rows, _to_star_edges)


def _to_star_edges(pairs: Pairs, size: int) -> Pairs:
    roots = np.arange(size)
    for blocks in batched(pairs, _BLOCK_BATCH_SIZE):
        roots = union_sets(roots, *map(np.concatenate, zip(*blocks)))
    non_roots = np.flatnonzero(roots != np.arange(size))
    yield non_roots, roots[non_roots]


def _search(
    fingerprints: DataFrame,
    radius: int,
    shard_rows: int,
    reduce_pairs: Callable[[Pairs, int], Pairs],
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        points, is_indexed, is_query = to_numpy_columns(
            shard.sort_by("fingerprint"), "fingerprint", "resides", "asks"
        )
        pairs = reduce_pairs(
            _find_pairs_within_radius(
                points.view(np.uint64), is_indexed, is_query, radius
            ),
            len(points),
        )
        left, right = points[
            np.concatenate([np.empty((2, 0), np.intp), *pairs], axis=1)
        ]
        return pa.table({"one": left, "other": right})

    routed = _route_to_shards(fingerprints, radius, shard_rows).repartition(
        get_shuffle_partitions(fingerprints), "shard", "slice"
    )
    return routed.groupBy("shard", "slice").applyInArrow(
        search_shard, "one bigint, other bigint"
    )


def _find_pairs_within_radius(
    points: np.ndarray, is_indexed: np.ndarray, is_query: np.ndarray, radius: int
) -> Pairs:
    indexed_rows = np.flatnonzero(is_indexed)
    query_rows = np.flatnonzero(is_query)
    tree = VantageTree.grow(points[indexed_rows], LEAF_ROWS, radius)
    rows_by_leaf = {
        leaf: indexed_rows[members]
        for leaf, members in tree.descend(points[indexed_rows], 0)
    }
    for leaf, leaf_queries in (
        tree.descend(points[query_rows], radius) if rows_by_leaf else ()
    ):
        for start in range(0, len(leaf_queries), _QUERY_BATCH_SIZE):
            query_batch = query_rows[leaf_queries[start : start + _QUERY_BATCH_SIZE]]
            matches = np.flatnonzero(
                np.bitwise_count(points[rows_by_leaf[leaf], None] ^ points[query_batch])
                <= radius
            )
            left = rows_by_leaf[leaf][matches // len(query_batch)]
            right = query_batch[matches % len(query_batch)]
            dedup_mask = (left < right) | ~is_indexed[right]
            if dedup_mask.any():
                yield left[dedup_mask], right[dedup_mask]


def _route_to_shards(
    fingerprints: DataFrame, radius: int, shard_rows: int
) -> DataFrame:
    """Route each fingerprint to the shard that indexes it and the shards it queries.

    To limit skew, a shard with many queries is split into slices, each with all indexed points and a subset of queries.
    """
    num_shards = min(math.ceil(fingerprints.count() / shard_rows), MAX_SHARDS)
    sample_df = (
        fingerprints.select("fingerprint")
        .orderBy(F.xxhash64("fingerprint"))
        .limit(num_shards * SAMPLE_PER_SHARD)
    )
    sample = sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    tree = VantageTree.grow(sample, SAMPLE_PER_SHARD, radius)
    slice_counts = {
        shard: math.ceil(len(queries) / SAMPLE_PER_SHARD / 4)
        for shard, queries, _ in _iter_shard_queries(tree, sample, radius)
    }

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, points, is_indexed in _iter_shard_queries(
                tree, batch["fingerprint"].to_numpy().view(np.uint64), radius
            ):
                query_slices = (points * HASH_MULTIPLIER >> 32) % slice_counts[shard]
                for slice_id in range(slice_counts[shard]):
                    in_slice = is_indexed | (query_slices == slice_id)
                    keys = {
                        "shard": np.full(in_slice.sum(), shard),
                        "slice": np.full(in_slice.sum(), slice_id),
                    }
                    flags = {
                        "resides": is_indexed[in_slice],
                        "asks": query_slices[in_slice] == slice_id,
                    }
                    yield pa.record_batch(
                        {
                            **keys,
                            "fingerprint": points[in_slice].view(np.int64),
                            **flags,
                        }
                    )

    return fingerprints.select("fingerprint").mapInArrow(route, _ROUTED_SCHEMA)


def _iter_shard_queries(
    tree: VantageTree, points: np.ndarray, radius: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard, the points that query it, and a mask of those indexed in it.

    A pair that spans two shards is compared only in the higher-numbered one.
    """
    shard_ids = np.zeros(len(points), np.int64)
    for shard, indexed_rows in tree.descend(points, 0):
        shard_ids[indexed_rows] = shard
    for shard, query_rows in tree.descend(points, radius):
        query_rows = query_rows[shard_ids[query_rows] <= shard]
        if len(query_rows):
            yield shard, points[query_rows], shard_ids[query_rows] == shard
