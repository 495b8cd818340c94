"""Build a prefix trie over conversations to find shared prefixes and measure the text saved by deduplicating them.

Each conversation is encoded as a path of turn digests to avoid shuffling text. The sorted paths are range-partitioned
into shards with equal turn counts, regardless of skew from shared prefixes or duplicates. One task builds the nodes of
each shard (``turn_matrix``). Only nodes on a shard's first or last path can span multiple shards. Their partial results
carry a digest of their prefix, ``seam``, which Spark uses as the grouping key to merge them.

Each shard also receives the last path of the previous shard. This overlap identifies the nodes that started earlier,
so every node statistic is a simple sum or minimum over its partial results.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tabstat.frames import aggregate, derive, select_columns, get_shuffle_partitions
from tabstat.llm.turn_matrix import DIGEST_BYTES, NODE_PARTS_SCHEMA, node_parts
from tabstat.operators.joins import join_lookup
from tabstat.operators.ordering import with_running_totals
from tabstat.scratch import materialize, replace_materialized

SHARD_TURNS = 500_000

_DIGEST_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie materialized as ``parts``, with one row per node for each shard that the node spans.

    A node is a distinct prefix of turns, and its members are the conversations with that prefix. It is identified by
    its ``depth`` and its minimum member id, ``conv_id``. The root has depth 0 and no text.
    """

    parts: DataFrame

    def nodes(self) -> DataFrame:
        """Return one row per node with its ``parent_conv_id`` (null for the root) and member, child and leaf counts.

        ``n_leaves`` counts the leaves in its subtree. ``saved_tokens`` counts the code points in its subtree that are
        duplicated by all but one member of each node. Both include the node itself. ``ends_sha256`` is the digest of
        the ids of the conversations that end at the node, sorted ascending and joined by commas.
        """
        sum_exprs = {
            name: f"sum({name})"
            for name in ("n_convs", "n_children", "forks", "saved_tokens")
        }
        parts = derive(self.parts, ends="array_join(cast(ends AS array<string>), ',')")
        local_nodes = derive(
            parts.filter("seam IS NULL"), ends_sha256="sha2(ends, 256)"
        )
        boundary_parts = parts.filter("seam IS NOT NULL")
        merged = aggregate(
            boundary_parts,
            ["seam", "parent_seam", "depth"],
            conv_id="min(conv_id)",
            **sum_exprs,
        )
        merged = merged.join(
            _compute_running_digests(boundary_parts.filter("ends != ''")),
            "seam",
            "left",
        )
        all_nodes = local_nodes.unionByName(merged, allowMissingColumns=True)
        return select_columns(
            self._named(all_nodes, "parent_seam", "parent_conv_id"),
            ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children"],
            n_leaves="forks + 1",
            saved_tokens="saved_tokens",
            ends_sha256="nvl(ends_sha256, sha2('', 256))",
        )

    def endings(self) -> DataFrame:
        """Return each conversation id, as ``member``, with its terminal node. Duplicates share a terminal node."""
        terminal_parts = self._named(
            self.parts.filter("size(ends) > 0"), "seam", "conv_id"
        )
        return terminal_parts.selectExpr("explode(ends) AS member", "conv_id", "depth")

    def _named(self, df: DataFrame, seam_col: str, id_col: str) -> DataFrame:
        """Replace each node's shard-local minimum member id in ``id_col`` with the minimum across all shards."""
        min_ids = aggregate(
            self.parts.filter("seam IS NOT NULL"), ["seam"], smallest="min(conv_id)"
        )
        joined = join_lookup(
            df, min_ids.toDF(seam_col, "smallest"), [seam_col], skewed_like=self.parts
        )
        return derive(joined, **{id_col: f"nvl(smallest, {id_col})"})


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build a trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Turns are compared by role and text, with nulls treated as empty strings. They are ordered by ``turn`` (nulls
    first), then by role and text. Duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped.
    Ids in ``conversations`` that have no turns end at the root. With no conversations at all, the trie has no root.

    Each task holds about ``shard_turns`` turns, or one conversation if that is longer. Text length is not limited.
    """
    paths = materialize(_build_conversation_paths(turns, conversations))
    num_partitions = get_shuffle_partitions(turns)
    assigned = derive(
        with_running_totals(
            derive(paths, cells="size(chars) + 1"), ["cells"], ["path", "conv_id"]
        ),
        width=f"least({shard_turns:d}, ceil(total_cells / {num_partitions}))",
        own="(running_cells - cells) div width",
    )
    exploded = derive(
        assigned,
        shard="explode(array_distinct(array(int(own), int(running_cells div width))))",
    )
    shards = select_columns(
        exploded, ["shard", *paths.columns], guest="shard != own"
    ).repartitionById(num_partitions, "shard")
    return PrefixTrie(
        replace_materialized(
            paths, shards.groupBy("shard").applyInArrow(node_parts, NODE_PARTS_SCHEMA)
        )
    )


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return each conversation's concatenated turn digests (``path``) and per-turn code point counts (``chars``).

    Text is shuffled only when it is needed to break a tie between turns with the same number.
    """
    fill_exprs = {"role": "nvl(role, '')", "text": "nvl(text, '')"}
    rows = select_columns(
        turns,
        ["turn"],
        conv_id="bigint(conv_id)",
        slot="xxhash64(conv_id, turn)",
        **fill_exprs,
    )
    tied = aggregate(rows, ["slot"], tied="count(*) > 1").filter("tied")
    digest = f"substring(unhex(sha2(concat(length(role), ':', role, text), 256)), 1, {DIGEST_BYTES})"
    entry = f"struct(turn, IF(tied, struct(role, text), NULL) AS tie, {digest} AS digest, length(text) AS chars)"
    entries = select_columns(
        join_lookup(rows, tied, ["slot"]), ["conv_id"], entry=entry
    )
    if conversations is not None:
        entries = entries.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    ordered = aggregate(
        entries.filter("conv_id IS NOT NULL"),
        ["conv_id"],
        turns="sort_array(collect_list(entry))",
    )
    path = "unhex(array_join(transform(turns.digest, digest -> hex(digest)), ''))"
    return select_columns(ordered, ["conv_id"], path=path, chars="turns.chars")


def _compute_running_digests(parts: DataFrame) -> DataFrame:
    """Hash the ``ends`` of each ``seam``. SHA-256 is sequential, so the lists are streamed in shard order."""

    def iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["seam"].to_pylist(), batch["ends"])
        )
        for seam, group in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for i, (_, ends) in enumerate(group):
                digest.update(b"," * (i > 0) + ends.as_py().encode())
            yield seam, digest.hexdigest()

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_digests(batches), _DIGEST_BATCH_SIZE):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["seam", "ends_sha256"]
            )

    sorted_parts = (
        parts.select("seam", "shard", "ends")
        .repartition("seam")
        .sortWithinPartitions("seam", "shard")
    )
    return sorted_parts.mapInArrow(hash_partition, "seam binary, ends_sha256 string")
