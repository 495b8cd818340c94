"""Exact substring deduplication: remove passages that occur earlier in the corpus (Lee et al. 2022).

Prefix doubling finds the positions that start a repeat. Two lossless prefilters reduce its input: identical documents
are deduplicated to their first occurrence, and only the passages around an anchor that occurs more than once are
ranked. Hash collisions between anchors only add candidates and don't affect the result.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.frames import aggregate
from tabstat.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    to_bytes_and_offsets,
    find_run_offsets,
)
from tabstat.llm.minimizers import MAX_WINDOW, find_anchored_runs
from tabstat.llm.prefix_doubling import HOT_KEY_ROWS, find_repeated_prefixes
from tabstat.llm.runs import (
    PACKED_RUNS_SCHEMA,
    Addressing,
    map_document_runs,
    merge_runs,
)
from tabstat.llm.tables import pack_row_struct, document_key, text_or_empty
from tabstat.llm.tasks import slice_text_batch
from tabstat.operators.ordering import with_positions
from tabstat.scratch import (
    materialize,
    release,
    eager_shuffle_cleanup,
    replace_materialized,
)

MIN_LENGTH = 100

# Bytes of text per shuffle bucket of anchors and runs.
BUCKET_BYTES = 4 * 2**20

_ANCHOR_DTYPE = np.dtype(
    [("key", "<u8"), ("start", "<i8"), ("windows", "<u2"), ("repeated", "?")]
)


def with_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges ``[start, end)`` that duplicate earlier text.

    A byte is in a span if it is covered by a substring of ``min_length`` bytes that also starts in a document with a
    smaller id, or earlier in the same document. Matches may overlap but never cross documents. Shorter or null texts
    have no spans. Rows with the same id and text count as one document and get the same spans. Different texts with
    the same id are ordered by their hash, and null ids sort last.
    """
    if not 0 < min_length <= MAX_WINDOW:
        raise ValueError(f"min_length must lie between 1 and {MAX_WINDOW}.")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        spans = _find_first_occurrence_spans(
            texts.filter(F.length("bytes") >= min_length), min_length, hot_key_rows
        )
    size = F.octet_length(text_or_empty()).alias("size")
    joined = docs.select(
        pack_row_struct(docs, "spans"), document_key().alias("key"), size
    ).join(spans, "key", "left")
    duplicate_doc_spans = f"filter(array(named_struct('start', 0, 'end', size)), span -> span.end >= {min_length})"
    return joined.selectExpr(
        "row.*", f"coalesce(spans, {duplicate_doc_spans}) AS spans"
    )


def bytes_outside_spans(whole_characters: bool = False) -> str:
    """Return a SQL expression for the bytes of ``text`` outside its ``spans``.

    A span may start or end inside a multi-byte character. With ``whole_characters``, the entire character is removed.
    """
    data = "cast(coalesce(text, '') AS binary)"
    starts = "array_prepend(spans.end, 0)"
    ends = f"array_append(spans.start, length({data}))"
    if whole_characters:
        is_boundary = "substring(data, place + 1, 1) NOT BETWEEN X'80' AND X'BF'"
        starts = f"transform({starts}, cut -> get(filter(sequence(cut, cut + 3), place -> {is_boundary}), 0))"
        ends = f"transform({ends}, cut -> get(filter(sequence(cut, greatest(cut - 3, 0)), place -> {is_boundary}), 0))"
    parts = f"zip_with({starts}, {ends}, (low, high) -> cast(substring(data, low + 1, high - low) AS string))"
    # Binding the bytes to a lambda variable converts the text once, not once per span.
    return (
        f"transform(array({data}), data -> cast(array_join({parts}, '') AS binary))[0]"
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the repeated spans from each ``text`` and drop the documents that become empty.

    Texts without spans, including null and empty ones, are left unchanged.
    """
    with_spans = with_repeated_spans(
        docs.select(pack_row_struct(docs), "doc_id", "text"), min_length
    )
    deduped_text = F.expr(
        f"IF(size(spans) = 0, text, cast({bytes_outside_spans(whole_characters=True)} AS string))"
    )
    deduped = with_spans.select(
        "row", "spans", F.col("row.text").alias("text")
    ).withColumn("kept", deduped_text)
    remaining = deduped.filter("size(spans) = 0 OR kept != ''")
    return remaining.select(
        F.col("row").withField("text", F.col("kept")).alias("row")
    ).select("row.*")


def _find_first_occurrence_spans(
    texts: DataFrame, min_length: int, hot_key_rows: int
) -> DataFrame:
    """Return the ``key`` and ``spans`` of the first document with each distinct text."""
    digests = texts.selectExpr(
        "key", "unhex(sha2(bytes, 256)) AS digest", "length(bytes) AS size"
    )
    unique_docs = materialize(
        aggregate(digests, ["digest"], key="min(key)", size="max(size)").drop("digest")
    )
    count, total_size, max_size = unique_docs.selectExpr(
        "count(*)", "nvl(sum(size), 0)", "nvl(max(size), 0)"
    ).first()
    offset_bits = (max_size + min_length).bit_length()
    if (count + 1) << offset_bits >= 2**63:
        raise OverflowError(
            f"The positions of {count} documents of up to {max_size} bytes don't fit into 63 bits."
        )
    addressing = Addressing(offset_bits, max(math.ceil(total_size / BUCKET_BYTES), 1))
    doc_index = with_positions(unique_docs.select("key"), ["key"]).selectExpr(
        "key", "position AS document"
    )
    doc_index = replace_materialized(unique_docs, doc_index)

    # Both joins shuffle the same texts by the same join key, so Spark reuses the exchange.
    base = f"shiftleft(document, {offset_bits})"
    positioned = texts.join(doc_index, "key").selectExpr(f"{base} AS start", "bytes")
    candidates = _merge_windows_into_spans(
        _windows_with_repeated_anchors(positioned, min_length, addressing),
        min_length,
        offset_bits,
    )
    candidate_docs = texts.join(doc_index.join(candidates, "document"), "key")
    passage = f"struct({base} + span.start, substring(bytes, span.start + 1, span.end - span.start))"
    passages = materialize(
        candidate_docs.selectExpr(
            f"inline(transform(spans, span -> {passage})) AS (start, bytes)"
        )
    )

    spans = _merge_windows_into_spans(
        find_repeated_prefixes(passages, min_length, addressing, hot_key_rows),
        min_length,
        offset_bits,
    )
    result = materialize(
        doc_index.join(spans, "document", "left").selectExpr(
            "key", "nvl(spans, array()) AS spans"
        )
    )
    release(doc_index, passages)
    return result


def _windows_with_repeated_anchors(
    texts: DataFrame, window: int, addressing: Addressing
) -> DataFrame:
    """Return runs of start positions of the windows whose anchor occurs more than once.

    Anchors are packed by bucket for the shuffle, which is much cheaper than one row per anchor.
    """

    def partition_anchors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            anchors = np.concatenate(
                [
                    _extract_anchors(batch[rows], window)
                    for rows in slice_text_batch(batch["bytes"])
                ]
            )
            anchors, is_duplicate = _mark_duplicate_anchors(anchors)
            # Only the first occurrence per batch must be partitioned by key. Spreading the rest avoids hot-key skew.
            bucket_ids = np.where(
                is_duplicate,
                anchors["start"].astype(np.uint64) * HASH_MULTIPLIER,
                anchors["key"],
            )
            bucket_ids = ((bucket_ids >> 32) % addressing.buckets).astype(np.int64)
            order = np.argsort(bucket_ids)
            bounds = find_run_offsets(bucket_ids[order])
            packed = to_binary_array(anchors.take(order), bounds)
            yield pa.record_batch(
                {"bucket": bucket_ids[order[bounds[:-1]]], "anchors": packed}
            )

    def find_repeated_runs(bucket: pa.Table) -> pa.Table:
        anchors, _ = _mark_duplicate_anchors(
            to_bytes_and_offsets(bucket["anchors"].combine_chunks())[0].view(
                _ANCHOR_DTYPE
            )
        )
        starts, windows = (
            anchors[name][anchors["repeated"]] for name in ("start", "windows")
        )
        return pa.table(
            addressing.pack(starts, starts + windows, np.zeros_like(starts))
        )

    bucketed = texts.mapInArrow(partition_anchors, "bucket bigint, anchors binary")
    return bucketed.groupBy("bucket").applyInArrow(
        find_repeated_runs, PACKED_RUNS_SCHEMA
    )


def _extract_anchors(texts: pa.RecordBatch, window: int) -> np.ndarray:
    runs = find_anchored_runs(texts["bytes"], window)
    anchors = np.zeros(len(runs.keys), _ANCHOR_DTYPE)
    anchors["key"], anchors["windows"] = runs.keys, runs.windows
    anchors["start"] = texts["start"].to_numpy()[runs.rows] + runs.starts
    return anchors


def _mark_duplicate_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort anchors by key and flag all that share a key. Also return a mask of the occurrences after the first."""
    anchors = anchors.take(np.argsort(anchors["key"]))
    is_duplicate = np.zeros(len(anchors), bool)
    is_duplicate[1:] = anchors["key"][1:] == anchors["key"][:-1]
    anchors["repeated"] |= is_duplicate | np.roll(is_duplicate, -1)
    return anchors, is_duplicate


def _merge_windows_into_spans(
    window_starts: DataFrame, window: int, offset_bits: int
) -> DataFrame:
    """Return, per ``document``, the byte ``spans`` covered by the windows that start in the given runs."""

    def build_spans(starts: np.ndarray, ends: np.ndarray, _shifts: np.ndarray) -> dict:
        first_indices, ends = merge_runs(starts, ends + window - 1)
        doc_nums = starts[first_indices] >> offset_bits
        offsets = {
            "start": starts[first_indices] - (doc_nums << offset_bits),
            "end": ends - (doc_nums << offset_bits),
        }
        spans = pa.record_batch(
            {name: offset.astype(np.int32) for name, offset in offsets.items()}
        ).to_struct_array()
        bounds = find_run_offsets(doc_nums)
        return {
            "document": doc_nums[bounds[:-1]],
            "spans": pa.ListArray.from_arrays(bounds, spans),
        }

    return map_document_runs(
        window_starts,
        build_spans,
        "document bigint, spans array<struct<start: int, end: int>>",
    )
