"""Rank the suffixes of a corpus by their leading bytes using distributed prefix doubling (Manber and Myers 1993).

An initial sort ranks every position by a short prefix, the seed. Each round then pairs the rank at a position with the
rank at a fixed offset after it and reranks the pairs, doubling the ranked prefix length. Iteration stops when all ranks
are unique or the target length is reached. Bytes and ranks are compared in full, so the result is exact.

A position's rank is the first position with the same prefix, which identifies its suffix array interval. It is stored
as the distance back to that position, the *shift*. The shift is constant across a repeated passage, so ranks are
run-length encoded as ``start``, ``end``, ``shift`` rows, and positions with a zero shift are omitted. Each round
therefore sorts a few rows per repeat instead of one per byte.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabstat.frames import aggregate, derive, select_columns, get_shuffle_partitions
from tabstat.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from tabstat.llm.minimizers import find_anchored_runs
from tabstat.llm.runs import (
    PACKED_RUNS_SCHEMA,
    Addressing,
    map_document_runs,
    merge_runs,
)
from tabstat.llm.tasks import map_sorted_groups, to_numpy_columns, slice_text_batch
from tabstat.operators.joins import join_lookup, with_group_aggregates
from tabstat.scratch import materialize, replace_materialized

SEED_BYTES = 32

# A key is hot, and is spread across tasks, if it exceeds this row count or this fraction of an average task's rows.
HOT_KEY_ROWS = 2**16
_HOT_KEY_FRACTION = 0.25

# Hot keys are detected from a sample sized to contain about this many rows of the smallest hot key.
_SAMPLED_ROWS = 64

# Approximate number of consecutive seeds that share an anchor.
_SEEDS_PER_SEGMENT = 12


def find_repeated_prefixes(
    passages_df: DataFrame, length: int, addressing: Addressing, hot_key_rows: int
) -> DataFrame:
    """Return packed runs of the positions whose next ``length`` bytes first occur ``shift`` positions earlier.

    ``passages_df`` is a materialized DataFrame with each passage's ``bytes`` and ``start`` position.
    """
    ranked_length = min(SEED_BYTES, (length + 1) // 2)
    runs_df = _rank_seeds(passages_df, ranked_length, addressing, hot_key_rows)
    pairs_df = None
    while ranked_length < length:
        offset = min(ranked_length, length - ranked_length)
        pairs_df = replace_materialized(pairs_df, _pair_ranks(runs_df, offset))
        runs_df = _rerank(pairs_df, addressing, hot_key_rows)
        ranked_length = ranked_length + offset
        if pairs_df.isEmpty():
            break
    return runs_df


def _extract_segments(
    passages_df: DataFrame, seed_length: int, sample_every: int = 1
) -> DataFrame:
    """Extract the ``bytes`` of each run of seeds that share an anchor, hash-sampling one in ``sample_every`` runs."""

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_text_batch(batch["bytes"])
        ):
            runs = find_anchored_runs(sub_batch["bytes"], seed_length)
            positions = sub_batch["start"].to_numpy()[runs.rows] + runs.starts
            is_sampled = (
                positions.view(np.uint64) * HASH_MULTIPLIER
                <= (2**64 - 1) // sample_every
            )
            data, offsets = to_bytes_and_offsets(sub_batch["bytes"])
            lengths = runs.windows[is_sampled] + seed_length - 1
            content = to_binary_array(
                data[
                    concat_ranges(
                        (offsets[runs.rows] + runs.starts)[is_sampled], lengths
                    )
                ],
                lengths_to_offsets(lengths),
            )
            keys = (runs.keys[is_sampled] >> 32).astype(np.int32)
            yield pa.record_batch(
                {"key": keys, "start": positions[is_sampled], "bytes": content}
            )

    return passages_df.mapInArrow(
        extract_partition, "key int, start bigint, bytes binary"
    )


def _first_positions(positions: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    min_positions = np.full(group_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_positions, group_ids, positions)
    return min_positions[group_ids]


def _pack_rank_runs(
    positions: np.ndarray, ranks: np.ndarray, addressing: Addressing
) -> dict:
    is_repeat = ranks < positions
    positions, shifts = positions[is_repeat], (positions - ranks)[is_repeat]
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) != 1) | (np.diff(shifts) != 0)
    return addressing.pack(
        positions[is_boundary[:-1]],
        positions[is_boundary[1:]] + 1,
        shifts[is_boundary[:-1]],
    )


def _rank_seeds(
    passages_df: DataFrame, seed_length: int, addressing: Addressing, hot_key_rows: int
) -> DataFrame:
    def rank_batch(segments: pa.RecordBatch) -> dict:
        data, offsets = to_bytes_and_offsets(segments["bytes"])
        counts = np.diff(offsets) - seed_length + 1
        positions = concat_ranges(segments["start"].to_numpy(), counts)
        seeds = np.ndarray(
            len(data) - seed_length + 1, f"V{seed_length}", data, strides=1
        )[concat_ranges(offsets[:-1], counts)]
        encoded = pa.Array.from_buffers(
            pa.binary(seed_length), len(seeds), [None, pa.py_buffer(seeds)]
        ).dictionary_encode()
        return _pack_rank_runs(
            positions,
            _first_positions(positions, encoded.indices.to_numpy()),
            addressing,
        )

    ((total_bytes,),) = aggregate(
        passages_df, [], size="nvl(sum(length(bytes)), 0)"
    ).collect()
    hot_key_rows, sample_every = _compute_hot_key_threshold(
        passages_df, total_bytes // _SEEDS_PER_SEGMENT, hot_key_rows
    )
    hot_keys_df = _find_hot_keys(
        _extract_segments(passages_df, seed_length, sample_every),
        hot_key_rows / sample_every,
    )
    segments_df = _extract_segments(passages_df, seed_length)
    if hot_keys_df.isEmpty():
        return map_sorted_groups(segments_df, "key", [], rank_batch, PACKED_RUNS_SCHEMA)
    non_hot_runs_df = map_sorted_groups(
        join_lookup(segments_df, hot_keys_df, ["key"], "left_anti"),
        "key",
        [],
        rank_batch,
        PACKED_RUNS_SCHEMA,
    )
    salted_df = select_columns(
        join_lookup(segments_df, hot_keys_df, ["key"], "inner"),
        ["start", "bytes"],
        slice="pmod(xxhash64(start), slices)",
    )
    return non_hot_runs_df.union(
        _rank_hot_seeds(materialize(salted_df), seed_length, addressing)
    )


def _compute_hot_key_threshold(
    df: DataFrame, num_rows: int, hot_key_rows: int
) -> tuple[int, int]:
    """Return the hot-key row threshold for a sort of ``num_rows`` rows, and the N for 1-in-N hot-key sampling."""
    threshold = min(
        max(
            int(_HOT_KEY_FRACTION * num_rows / get_shuffle_partitions(df)),
            4 * _SAMPLED_ROWS,
        ),
        hot_key_rows,
    )
    return threshold, max(threshold // _SAMPLED_ROWS, 1)


def _find_hot_keys(sample_df: DataFrame, threshold: float) -> DataFrame:
    """Return each ``key`` with over ``threshold`` sampled rows, and how many salt buckets (``slices``) it needs."""
    return materialize(
        aggregate(sample_df, ["key"], slices=f"ceil(count(*) / {threshold}D)").filter(
            "slices > 1"
        )
    )


def _rank_hot_seeds(
    segments_df: DataFrame, seed_length: int, addressing: Addressing
) -> DataFrame:
    """Rank the seeds of hot keys by deduplicating segments before any shuffle, then distributing individual seeds.

    Each segment's ranks are then replicated to every salt bucket (``slice``) that contains the segment.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = concat_ranges(
                batch["start"].to_numpy(), batch["ranks"].value_lengths().to_numpy()
            )
            yield pa.record_batch(
                _pack_rank_runs(
                    positions, batch["ranks"].flatten().to_numpy(), addressing
                )
            )

    distinct_df = aggregate(segments_df, ["bytes"], start="min(start)")
    exploded_df = derive(
        distinct_df, place=f"explode(sequence(0, length(bytes) - {seed_length}))"
    )
    seeds_df = derive(exploded_df, seed=f"substring(bytes, place + 1, {seed_length})")
    ranked_seeds_df = with_group_aggregates(
        seeds_df, ["seed"], rank="min(start + place)"
    )
    segment_ranks_df = aggregate(
        ranked_seeds_df,
        ["bytes"],
        ranks="sort_array(collect_list(struct(place, rank))).rank",
    )
    salted_ranks_df = (
        segments_df.select("bytes", "slice").distinct().join(segment_ranks_df, "bytes")
    )
    return (
        segments_df.join(salted_ranks_df, ["bytes", "slice"])
        .select("start", "ranks")
        .mapInArrow(pack_partition, PACKED_RUNS_SCHEMA)
    )


def _pair_ranks(runs_df: DataFrame, offset: int) -> DataFrame:
    """Return runs with constant shifts both at each position (``head``) and ``offset`` positions later (``tail``)."""

    def pair_shifts(starts: np.ndarray, ends: np.ndarray, shifts: np.ndarray) -> dict:
        first_indices, ends = merge_runs(starts, ends, shifts[1:] != shifts[:-1])
        starts, shifts = starts[first_indices], shifts[first_indices]

        def lookup_shifts(positions: np.ndarray) -> np.ndarray:
            run_indices = np.searchsorted(starts, positions, "right") - 1
            return np.where(
                (run_indices >= 0) & (positions < ends[run_indices]),
                shifts[run_indices],
                0,
            )

        boundaries = np.sort(
            np.concatenate([starts, ends, starts - offset, ends - offset])
        )
        head = lookup_shifts(boundaries[:-1])
        tail = lookup_shifts(boundaries[:-1] + offset)
        mask = (boundaries[:-1] < boundaries[1:]) & ((head > 0) | (tail > 0))
        return {
            "start": boundaries[:-1][mask],
            "end": boundaries[1:][mask],
            "head": head[mask],
            "tail": tail[mask],
        }

    return map_document_runs(
        runs_df, pair_shifts, "start bigint, end bigint, head bigint, tail bigint"
    )


def _rerank(
    pairs_df: DataFrame, addressing: Addressing, hot_key_rows: int
) -> DataFrame:
    """Sort the rank pairs and assign each pair the position of its first occurrence as its new rank.

    Two pairs are equal if they have the same head ``rank`` and the same ``gap`` between their shifts, so sorting by
    these makes runs of equal pairs adjacent. Pairs with a zero gap skip the sort, because the first occurrences of
    their two halves already line up.
    """

    def rerank_batch(batch: pa.RecordBatch) -> dict:
        keys, gaps, ranks, starts, lengths = to_numpy_columns(
            batch, "key", "gap", "rank", "start", "length"
        )
        # Map runs to ranges of group IDs that overlap exactly where their rank pairs are equal.
        is_boundary = (np.diff(keys) != 0) | (np.diff(gaps) != 0)
        id_offsets = lengths_to_offsets(
            np.where(
                is_boundary, lengths.max(), np.minimum(np.diff(ranks), lengths.max())
            )
        )
        positions = concat_ranges(starts, lengths)
        return _pack_rank_runs(
            positions,
            _first_positions(positions, concat_ranges(id_offsets, lengths)),
            addressing,
        )

    unresolved_df = select_columns(
        pairs_df.filter("head != tail"),
        ["start"],
        length="end - start",
        gap="head - tail",
        rank="start - head",
        # A run may start before the first byte of its document, so use its last rank to identify the document.
        key=f"xxhash64(gap, shiftright(rank + length - 1, {addressing.offset_bits}))",
    )
    reranked_df = map_sorted_groups(
        _salt_hot_pairs(unresolved_df, hot_key_rows),
        "key",
        ["gap", "rank"],
        rerank_batch,
        PACKED_RUNS_SCHEMA,
    )
    return reranked_df.union(
        addressing.pack_rows(
            pairs_df.filter("head = tail").withColumnRenamed("head", "shift")
        )
    )


def _salt_hot_pairs(pairs_df: DataFrame, hot_key_rows: int) -> DataFrame:
    """Salt hot keys, replicating the earliest run of each (gap, rank, length) to all of the key's salt buckets.

    Every bucket needs these runs because they determine the ranks. Buckets are sized to hold at least as many rows as
    are replicated to them, so replication at most doubles a key's row count.
    """
    hot_key_rows, sample_every = _compute_hot_key_threshold(
        pairs_df, pairs_df.count(), hot_key_rows
    )
    hot_keys_df = _find_hot_keys(
        pairs_df.filter(f"xxhash64(start) % {sample_every} = 0"),
        hot_key_rows / sample_every,
    )
    if hot_keys_df.isEmpty():
        return pairs_df
    group_cols = ["key", "slices", "gap", "rank", "length"]
    distinct_runs_df = replace_materialized(
        hot_keys_df,
        aggregate(
            join_lookup(pairs_df, hot_keys_df, ["key"], "inner"),
            group_cols,
            start="min(start)",
            n="count(*)",
        ),
    )
    bucket_counts_df = aggregate(
        distinct_runs_df, ["key"], slices="least(min(slices), sum(n) div count(*))"
    )
    earliest_runs_df = join_lookup(
        distinct_runs_df.drop("slices", "n"), bucket_counts_df, ["key"], "inner"
    )
    salted_df = derive(
        join_lookup(pairs_df, bucket_counts_df, ["key"]),
        slice="pmod(xxhash64(start), slices)",
    )
    combined_df = salted_df.unionByName(
        derive(earliest_runs_df, slice="explode(sequence(0L, slices - 1))")
    )
    return derive(combined_df, key="xxhash64(key, slice)").select(*pairs_df.columns)
