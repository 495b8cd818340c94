"""Materialization of intermediate tables in a scratch directory shared by all executors.

Results that are read more than once are written there as Parquet. This truncates lineage, tolerates executor
loss, and gives the optimizer accurate size statistics for deciding whether to broadcast.
"""

import math
import tempfile
import threading
import uuid
import weakref
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tabstat.sources.files import TemporaryFolder

_lock = threading.RLock()
_scratch_folders: dict[tuple[str, str], TemporaryFolder] = {}
_materialized_tables: weakref.WeakKeyDictionary[
    DataFrame, tuple[TemporaryFolder, uuid.UUID]
] = weakref.WeakKeyDictionary()
_intermediate_tables: ContextVar[list[DataFrame]] = ContextVar("on_the_way")

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str] = {}

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_JIT_MAX_METHOD_BYTES = 8000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be unset only in local mode."""
    context = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can read and write."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tabstat-"))
        return context.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = TemporaryFolder(spark, parent)
        return _scratch_folders[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    return _get_scratch_folder(spark).path_of(uuid.uuid4())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the scratch directory once and return a DataFrame that reads it back."""
    if df in _materialized_tables:
        return df
    spark = df.sparkSession
    folder = _get_scratch_folder(spark)
    entry_id = uuid.uuid4()
    with _limit_codegen_method_size(spark):
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(folder.path_of(entry_id))
    materialized_df = spark.read.schema(df.schema).parquet(folder.path_of(entry_id))
    _materialized_tables[materialized_df] = (folder, entry_id)
    _intermediate_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and release the intermediate tables it created, e.g. for sorting."""
    intermediates: list[DataFrame] = []
    token = _intermediate_tables.set(intermediates)
    try:
        result = materialize(build())
    finally:
        _intermediate_tables.reset(token)
    release(*(table for table in intermediates if table is not result))
    _intermediate_tables.get([]).extend(
        table for table in intermediates if table is result
    )
    return result


def materialize_with_metrics(
    build: Callable[[], DataFrame], /, **aggregates: str
) -> tuple[DataFrame, Row]:
    """Run ``materialize_with_cleanup`` and also return aggregate metrics observed during the write.

    Metrics are collected in the final stage, where Spark counts each task exactly once even if it is retried.
    """
    observation = Observation()
    metric_columns = [F.expr(sql).alias(name) for name, sql in aggregates.items()]
    materialized_df = materialize_with_cleanup(
        lambda: build().observe(observation, *metric_columns)
    )
    return materialized_df, Row(**observation.get)


def release(*tables: DataFrame) -> None:
    """Delete tables written by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _materialized_tables:
            folder, entry_id = _materialized_tables.pop(table)
            folder.remove(entry_id)


def replace_materialized(old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then release the previous state it was computed from."""
    materialized_df = materialize(new_df)
    if old_df is not None and old_df is not materialized_df:
        release(old_df)
    return materialized_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete each query's shuffle files on completion instead of waiting for garbage collection.

    A chain of materialized steps then only needs disk space for its largest step. Safe for concurrent threads.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


def _limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Avoid whole-stage codegen methods too large to JIT-compile, as caused by wide rows or long predicates."""
    return _override_conf(
        spark,
        _HUGE_METHOD_LIMIT_KEY,
        str(min(int(spark.conf.get(_HUGE_METHOD_LIMIT_KEY)), _JIT_MAX_METHOD_BYTES)),
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value, restoring the original when the last thread using the override exits."""
    key = spark, name
    with _lock:
        _original_conf_values.setdefault(key, spark.conf.get(name))
        _conf_ref_counts[key] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            _conf_ref_counts[key] -= 1
            if not _conf_ref_counts[key]:
                del _conf_ref_counts[key]
                spark.conf.set(name, _original_conf_values.pop(key))


@contextmanager
def pinned(
    stored: DataFrame, key: str, tasks: int, order: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Cache a materialized table, partitioned and sorted by ``key``, for a loop that groups by that key.

    This avoids a shuffle in each iteration. Partitions lost with an executor are recomputed from ``stored``.
    """
    cached_df = (
        stored.repartition(tasks, key).sortWithinPartitions(key, *order).persist()
    )
    try:
        # The planner only uses a cache's partitioning and ordering once the cache is populated.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def check_broadcastable(
    df: DataFrame, max_bytes: float = math.inf
) -> tuple[DataFrame, bool]:
    """Return the rows of ``df`` and whether they fit both ``spark.sql.autoBroadcastJoinThreshold`` and ``max_bytes``.

    Spark overestimates joins and aggregates, so a table estimated to be too large is materialized and rechecked.
    """
    if is_broadcastable_by_estimate(df, max_bytes):
        return df, True
    materialized_df = materialize(df)
    return materialized_df, is_broadcastable_by_estimate(materialized_df, max_bytes)


def is_broadcastable_by_estimate(df: DataFrame, max_bytes: float = math.inf) -> bool:
    """Return whether Spark's size estimate for ``df`` is within both the broadcast threshold and ``max_bytes``."""
    limit = min(
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold(),
        max_bytes,
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit
