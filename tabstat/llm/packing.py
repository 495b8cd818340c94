"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Chunks are hash-partitioned into streams, and each stream is packed in a single pass with a bounded number of open
sequences. A stream is processed in batches ("waves") of about that many chunks, sorted by descending length, so the
short chunks of a wave fill the gaps left by its long chunks before those sequences are closed.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.frames import aggregate, select_columns
from tabstat.llm.tables import pack_row_struct, tie_breaker
from tabstat.llm.tasks import release_unused_memory
from tabstat.llm.tokens import ID_TYPE

MAX_OPEN_BINS = 2048
WAVES_PER_STREAM = 4


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins. Bit ``n`` of the bitset marks a bin with ``n`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self._open = self._created = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the fullest bin it fits in, and return the bin ID and the item's offset in that bin."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens doesn't fit a sequence of {self._capacity}."
            )
        if self._bitset >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            bin_id, free_space = self._created, self._capacity
            self._created += 1
        if free_space > length:
            self._by_free_space[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._open += 1
        if self._open > self._limit:
            self._take_fullest(0)
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        candidate_bits = self._bitset >> min_space
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


def split_into_chunks(tokenized_df: DataFrame, capacity: int) -> DataFrame:
    """Split the binary ``ids`` column into chunks of ``capacity`` tokens; only a document's last chunk may be shorter.

    Adds ``piece`` (the 0-based chunk index), ``start`` and ``length``. Rows with null or empty ``ids`` are dropped.
    """
    token_bytes = ID_TYPE.itemsize
    chunk_bytes = ID_TYPE.itemsize * capacity
    chunks_expr = f"transform(sequence(1, length(ids), {chunk_bytes}), at -> substring(ids, at, {chunk_bytes}))"
    exploded_df = tokenized_df.select(
        pack_row_struct(tokenized_df, "piece", "start", "length", "ids"),
        F.posexplode(F.expr(f"IF(length(ids) > 0, {chunks_expr}, NULL)")),
    )
    return exploded_df.selectExpr(
        "row.*",
        "pos AS piece",
        f"pos * {capacity}L AS start",
        f"length(col) div {token_bytes} AS length",
        "col AS ids",
    )


def pack_pieces(
    chunks_df: DataFrame,
    capacity: int,
    num_docs: int,
    max_open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``. Chunks in a sequence are contiguous from offset 0.

    Input rows need a ``doc_id``, a ``piece`` index and a ``length`` of at most ``capacity``; a null length counts as
    0. Rows are not deduplicated, so a duplicate row is packed twice. ``num_docs`` may be an estimate, as it only
    determines the number of waves and streams.
    """
    num_waves = max(math.ceil(num_docs / max_open_bins), 1)
    num_streams = math.ceil(num_waves / WAVES_PER_STREAM)
    chunk_hash = F.xxhash64("doc_id", "piece", "length")
    bucketed_df = chunks_df.select(
        pack_row_struct(chunks_df, "sequence_id", "offset"),
        F.coalesce("length", F.lit(0)).alias("length"),
        F.pmod(chunk_hash, F.lit(num_waves)).alias("wave"),
    ).withColumn("stream", F.col("wave") % num_streams)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream, length in zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist()
            ):
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(capacity, max_open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append(bin_id * num_streams + stream)
                offsets.append(offset)
            assignments = {
                "sequence_id": pa.array(sequence_ids, pa.int64()),
                "offset": pa.array(offsets, pa.int64()),
            }
            yield pa.record_batch({"row": batch["row"], **assignments})
        release_unused_memory()

    schema = bucketed_df.selectExpr("row", "0L AS sequence_id", "0L AS offset").schema
    sort_keys = ["stream", "wave", F.desc("length"), tie_breaker(bucketed_df)]
    packed_df = (
        bucketed_df.repartition("stream")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_partition, schema)
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus chunk ``doc_ids`` and ``offsets`` for attention masks."""
    grouped_df = aggregate(
        packed_df,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return select_columns(
        grouped_df,
        ["sequence_id"],
        ids="aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))",
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
    )
