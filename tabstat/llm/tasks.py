"""Helpers for running vectorized code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Sequence
from typing import Any, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.arrays import find_run_offsets, slice_by_size

# Slices of this size keep a task's working arrays in the CPU cache.
SLICE_BYTES = 2**18

# Per-row overhead added to each text's size, so that a slice also has a bounded number of rows.
ROW_BYTES = 64


def slice_text_batch(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch at row boundaries into slices of about ``slice_bytes`` each."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, slice_bytes)


def release_unused_memory() -> None:
    """Release unused Arrow pool memory to the OS. Python workers outlive their tasks, and the JVM needs the memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[str | Column], Column]:
    """Wrap ``func``, which returns one result per text in a slice, as an Arrow UDF. Nulls become empty strings."""

    @F.arrow_udf(result_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slice_text_batch(texts, slice_bytes):
                yield func(texts[part])
            release_unused_memory()

    return lambda text: process_slices(F.coalesce(text, F.lit("")))


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[[Any], Any], model: Any
) -> Callable[[], Any]:
    """Broadcast a fixed-size model and return a getter for ``factory(model)``, which is built once per worker."""
    broadcast = spark.sparkContext.broadcast({"model": model})

    def get_or_build() -> Any:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(state["model"])
        return state["built"]

    return get_or_build


def map_sorted_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Sort by ``key`` and ``order_by``, and map batches of complete groups to the columns of ``schema``.

    For millions of small groups this is far cheaper than one call per group. The caller must bound the group size.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield pa.record_batch(func(batch))
        release_unused_memory()

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def to_numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
