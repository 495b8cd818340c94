"""Pack and merge runs of consecutive byte positions in a corpus, and partition them by document."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabstat.llm.arrays import find_run_offsets

_FIELDS = ("start", "end", "shift")
PACKED_RUNS_SCHEMA = (
    "bucket bigint, start array<bigint>, end array<bigint>, shift array<bigint>"
)


@dataclass(frozen=True)
class Addressing:
    """Position encoding: the document number in the high bits and the byte offset in the low ``offset_bits`` bits.

    A run covers ``[start, end)`` and has one ``shift``. Documents are partitioned into ``buckets`` of a few megabytes.
    Each task packs its runs for a bucket into one row, which greatly reduces the shuffle cost.
    """

    offset_bits: int
    buckets: int

    def pack(self, starts: np.ndarray, ends: np.ndarray, shifts: np.ndarray) -> dict:
        """Pack a task's runs by bucket into the columns of ``PACKED_RUNS_SCHEMA``."""
        bucket_ids = (starts >> self.offset_bits) % self.buckets
        order = np.argsort(bucket_ids)
        bounds = find_run_offsets(bucket_ids[order])
        list_arrays = (
            pa.ListArray.from_arrays(bounds, values[order])
            for values in (starts, ends, shifts)
        )
        return {
            "bucket": bucket_ids[order[bounds[:-1]]],
            **dict(zip(_FIELDS, list_arrays)),
        }

    def pack_rows(self, runs: DataFrame) -> DataFrame:
        """Convert a DataFrame with one run per row to ``PACKED_RUNS_SCHEMA``."""
        bucket = f"shiftright(start, {self.offset_bits}) % {self.buckets} AS bucket"
        return runs.selectExpr(
            bucket, *(f"array({name}) AS {name}" for name in _FIELDS)
        )


def map_document_runs(
    packed: DataFrame, func: Callable[..., dict], schema: str
) -> DataFrame:
    """Map the run starts, ends and shifts of each document bucket, sorted by start, to the columns of ``schema``."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        starts, ends, shifts = (
            pc.list_flatten(bucket[name]).to_numpy() for name in _FIELDS
        )
        order = np.argsort(starts)
        return pa.table(func(starts[order], ends[order], shifts[order]))

    return packed.groupBy("bucket").applyInArrow(process_bucket, schema)


def merge_runs(
    starts: np.ndarray, ends: np.ndarray, force_split: np.ndarray | bool = False
) -> tuple[np.ndarray, ...]:
    """Merge sorted runs that overlap or are adjacent, and return the first index and the end of each merged run.

    A run flagged in ``force_split`` is not merged with the previous run.
    """
    running_max_end = np.maximum.accumulate(ends)
    first_indices = np.flatnonzero(
        np.concatenate([[True], (starts[1:] > running_max_end[:-1]) | force_split])
    )
    return first_indices, np.maximum.reduceat(ends, first_indices)
