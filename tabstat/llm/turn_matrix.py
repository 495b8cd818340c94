"""Compute the trie nodes of one shard of conversations from a padded matrix of turn ids, one row per conversation.

After sorting, the rows of a node are contiguous, and a new node starts wherever a row differs from the previous row
in that column or an earlier one. The matrix is processed in column bands of doubling width, each holding only the rows
that reach it, so one long conversation doesn't force padding on all the others.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabstat.llm.arrays import to_bytes_and_offsets, lengths_to_offsets, concat_ranges

DIGEST_BYTES = 16

# ``forks`` is the subtree's leaf count minus one, and ``ends`` lists the conversations that end at the node.
NODE_PARTS_SCHEMA = """shard int, depth bigint, seam binary, parent_seam binary, conv_id bigint, parent_conv_id bigint,
    n_convs bigint, n_children bigint, forks bigint, saved_tokens bigint, ends array<bigint>"""

_MIN_BAND_WIDTH = 8
_MAX_BAND_WIDTH = 4096


def node_parts(shard: pa.Table) -> pa.Table:
    """Compute partial node aggregates for a range of paths. The first path may be a ``guest``, which is not counted."""
    data, offsets = to_bytes_and_offsets(shard["path"].combine_chunks())
    # Assign ids in digest order to match the range partitioning. 0 is reserved for padding.
    turn_ids = (
        np.unique(data.view(f"S{DIGEST_BYTES}"), return_inverse=True)[1].astype(
            np.int32
        )
        + 1
    )
    starts = offsets[:-1] // DIGEST_BYTES
    lengths = np.diff(offsets) // DIGEST_BYTES
    order = _argsort_rows(turn_ids, starts, lengths, shard["conv_id"].to_numpy())
    return _aggregate_nodes(
        shard.take(order),
        lengths[order],
        _compute_common_prefix_lengths(turn_ids, starts[order], lengths[order]),
    )


def _iter_bands(
    turn_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each band's first column, the rows that fill all earlier columns, and their padded turn ids."""
    band_start, rows = 0, np.arange(len(lengths))
    while len(rows):
        columns = band_start + np.arange(
            np.clip(band_start, _MIN_BAND_WIDTH, _MAX_BAND_WIDTH)
        )
        has_turn = columns < lengths[rows, None]
        matrix = np.zeros(has_turn.shape, turn_ids.dtype)
        matrix[has_turn] = turn_ids[
            concat_ranges(starts[rows] + band_start, has_turn.sum(axis=1))
        ]
        yield band_start, rows, matrix
        band_start = band_start + len(columns)
        rows = rows[has_turn[:, -1]]


def _argsort_rows(
    turn_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, conv_ids: np.ndarray
) -> np.ndarray:
    """Return the indices that sort rows by turns, then conversation id. Later bands break ties in earlier ones."""
    ranks = conv_ids.copy()
    for _, rows, matrix in reversed(list(_iter_bands(turn_ids, starts, lengths))):
        ranks[rows[np.lexsort([ranks[rows], *matrix.T[::-1]])]] = np.arange(len(rows))
    return ranks.argsort()


def _compute_common_prefix_lengths(
    turn_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count the leading turns each sorted row shares with the previous row. Every later turn starts a new node."""
    prefix_lengths = np.zeros(len(lengths), np.int64)
    prefix_lengths[0] = -1
    for band_start, rows, matrix in _iter_bands(turn_ids, starts, lengths):
        diverged = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        diverged |= (prefix_lengths[rows[1:]] < band_start)[:, None]
        prefix_lengths[rows[1:]] += np.count_nonzero(
            ~diverged & (matrix[1:] > 0), axis=1
        )
    return prefix_lengths


def _aggregate_nodes(
    shard: pa.Table, lengths: np.ndarray, prefix_lengths: np.ndarray
) -> pa.Table:
    """Aggregate sorted rows into one record per trie node.

    Each row has one cell for the root and one per turn. Sorting by depth makes the cells of a node contiguous.
    """
    root_offsets = lengths_to_offsets(lengths + 1)[:-1]
    rows = np.repeat(np.arange(len(shard)), lengths + 1)
    cells = np.argsort(np.arange(len(rows)) - root_offsets[rows], kind="stable")
    rows = rows[cells]
    depths = cells - root_offsets[rows]
    is_node_start = depths > prefix_lengths[rows]
    node_starts = np.flatnonzero(is_node_start)

    char_offsets = lengths_to_offsets(
        np.insert(
            pc.list_flatten(shard["chars"]).to_numpy(),
            lengths_to_offsets(lengths)[:-1],
            0,
        )
    )
    conv_ids = shard["conv_id"].to_numpy()[rows]
    is_counted = ~shard["guest"].to_numpy()[rows]
    is_terminal = is_counted & (depths == lengths[rows])
    cell_metrics = {
        "n_convs": is_counted,
        "n_children": is_counted & ~is_terminal & (depths >= prefix_lengths[rows]),
        "forks": ~is_node_start & (prefix_lengths < np.roll(lengths, 1))[rows],
        "saved_tokens": np.where(
            is_node_start,
            0,
            char_offsets[root_offsets + prefix_lengths + 1][rows] - char_offsets[cells],
        ),
        "ends": is_terminal,
    }
    node_metrics = {
        name: np.add.reduceat(metric, node_starts, dtype=np.int64)
        for name, metric in cell_metrics.items()
    }
    node_metrics["ends"] = pa.ListArray.from_arrays(
        lengths_to_offsets(node_metrics["ends"]), conv_ids[is_terminal]
    )

    node_ids = np.empty(len(cells), np.int64)
    node_ids[cells] = is_node_start.cumsum() - 1
    parent_ids = pa.array(
        node_ids[cells[node_starts] - 1], mask=depths[node_starts] == 0
    )
    min_conv_ids = pa.array(np.minimum.reduceat(conv_ids, node_starts))
    boundary_digests = np.full(len(node_starts), None)
    for row in (0, len(shard) - 1):
        for depth, digest in enumerate(
            _iter_prefix_digests(shard["path"][row].as_py())
        ):
            boundary_digests[node_ids[root_offsets[row] + depth]] = digest
    node_keys = {
        "seam": pa.array(boundary_digests, pa.binary()),
        "conv_id": min_conv_ids,
    }
    columns = {
        "shard": pa.repeat(shard["shard"][0], len(node_starts)),
        "depth": depths[node_starts],
    }
    for name, values in node_keys.items():
        columns |= {name: values, f"parent_{name}": values.take(parent_ids)}
    return pa.table(columns | node_metrics)


def _iter_prefix_digests(path: bytes) -> Iterator[bytes]:
    hasher = hashlib.sha256()
    for end in range(0, len(path) + 1, DIGEST_BYTES):
        yield hasher.digest()[:DIGEST_BYTES]
        hasher.update(path[end : end + DIGEST_BYTES])
