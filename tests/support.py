"""Test helpers for creating input tables, inspecting query plans and comparing results."""

import inspect
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tabstat.session import build_session
from tabstat.sources.tables import SCHEMAS
from tests.brute_force import mst_edge_lengths


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if Path(f"{input_dir}/{name}.parquet").exists():
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
                )
        return conn.sql(query).to_arrow_table()


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write a Parquet file with an input table's schema. Columns missing from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(directory: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``directory`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_rows(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert ``df`` to pandas, optionally sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_nodes(df: DataFrame) -> Iterator:
    """Yield the plan nodes executed when ``df`` was collected, excluding those that populated a cache."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle when ``df`` was collected."""
    exchanges = (node for node in executed_nodes(df) if node.nodeName() == "Exchange")
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges]


def record_results(
    monkeypatch,
    module: ModuleType,
    name: str,
    transform: Callable = lambda result: result,
) -> list:
    """Spy on a function without changing its behaviour. Return a list that collects ``transform(result)`` per call."""
    original, results = getattr(module, name), []

    def spy(*args, **kwargs):
        result = original(*args, **kwargs)
        results.append(transform(result))
        return result

    monkeypatch.setattr(module, name, spy)
    return results


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats are compared with a relative and absolute tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in exact_cols + float_cols
        if not pa.types.is_null(expected[name].type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values, expected_values = (
            actual[name].to_pylist(),
            expected[name].to_pylist(),
        )
        if name in float_cols:
            assert [value is None for value in actual_values] == [
                value is None for value in expected_values
            ], name
            actual_values, expected_values = np.array(
                actual_values, dtype=float
            ), np.array(expected_values, dtype=float)
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_values == expected_values, name


def assert_spanning_tree(
    merges: pd.DataFrame, ids: Iterable[int], points: np.ndarray
) -> None:
    """Assert that the merges, in step order, are the edges of a minimum spanning tree of the points."""
    index_by_id = {point_id: index for index, point_id in enumerate(ids)}
    a = merges.id_a.map(index_by_id).to_numpy()
    b = merges.id_b.map(index_by_id).to_numpy()
    assert (
        merges.step.tolist() == list(range(1, len(points)))
        and (merges.id_a < merges.id_b).all()
    )
    np.testing.assert_allclose(merges.height, mst_edge_lengths(points), atol=1e-9)
    np.testing.assert_allclose(
        merges.height, np.linalg.norm(points[a] - points[b], axis=1), atol=1e-9
    )
    component = np.arange(len(points))
    for u, v in zip(a, b):
        assert component[u] != component[v]
        component[component == component[v]] = component[u]


class CachedJobRunner:
    """Run jobs concurrently, once each, and provide access to their cached results and output tables."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_root: Path,
        pool: ThreadPoolExecutor,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_root = output_root
        self.pool = pool
        self.started: dict[Callable, Future] = {}

    def start(self, job: Callable) -> Future:
        if job not in self.started:
            writes_output = "output_dir" in inspect.signature(job).parameters
            job_kwargs = {"output_dir": str(self.folder(job))} if writes_output else {}
            self.started[job] = self.pool.submit(self._run, job, job_kwargs)
        return self.started[job]

    def _run(self, job: Callable, job_kwargs: dict) -> pa.Table:
        result_df = job(self.spark, self.input_dir, **job_kwargs)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(result_df)
        )
        return result_df.toArrow()

    def table(self, job: Callable) -> pa.Table:
        return self.start(job).result()

    def result(self, job: Callable, *sort_cols: str) -> pd.DataFrame:
        return (
            self.table(job).to_pandas().sort_values(list(sort_cols), ignore_index=True)
        )

    def assert_rows(
        self, job: Callable, expected_rows: Iterable[Sequence], tolerance: float = 1e-7
    ) -> None:
        actual = self.table(job)
        assert_same_rows(
            actual,
            pd.DataFrame(map(tuple, expected_rows), columns=actual.column_names),
            tolerance,
        )

    def folder(self, job: Callable) -> Path:
        return self.output_root / job.__name__

    def written(self, job: Callable, name: str) -> pd.DataFrame:
        self.table(job)
        return pd.read_parquet(self.folder(job) / name)

    def written_csv(self, job: Callable, name: str) -> pd.DataFrame:
        self.table(job)
        return pd.concat(
            map(pd.read_csv, (self.folder(job) / name).glob("*.csv")), ignore_index=True
        )

    def sql(self, query: str) -> pd.DataFrame:
        return run_sql(self.input_dir, query).to_pandas()


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local Spark session that stores intermediate tables in ``checkpoint_dir``."""
    conf = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark
