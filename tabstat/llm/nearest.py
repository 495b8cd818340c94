"""Approximate nearest neighbour search by Euclidean distance, using multiprobe cross-polytope LSH.

Every row is indexed in each hash table. A query probes its most likely buckets, and all candidates found there are
reranked by exact distance. The probe count is tuned automatically: the index measures recall against brute force on a
sample of rows and uses as many probes as the target recall requires.

Tables are searched sequentially, so only one shuffled copy of the vectors is on disk at a time. A query and a row are
compared only in the first table where they collide. Vectors are shuffled at their input precision.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tabstat.frames import (
    aggregate,
    derive,
    select_columns,
    concat_to_arrow_table,
    get_column_type,
)
from tabstat.functions.expressions import quote
from tabstat.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from tabstat.llm.cross_polytope import CrossPolytopeHash
from tabstat.operators.joins import join_lookup, cogroup, key_overlap
from tabstat.operators.ordering import top_n_per_group
from tabstat.scratch import (
    materialize,
    materialize_with_cleanup,
    eager_shuffle_cleanup,
    replace_materialized,
)

log = logging.getLogger(__name__)

# Buckets of a table that differ only in this many low bits form a cell, the grouping key for the search.
CELL_BITS = 10

# Conservative error bound for a squared distance computed by dot product, relative to the sum of the squared norms.
_ROUNDING_TOLERANCE = 1e-9

_VECTOR_BATCH_SIZE = 256
_PROBE_BATCH_SIZE = 2**16
_CANDIDATE_SCHEMA = "query_id bigint, id bigint, score double"
_PROBE_SCHEMA = (
    "floors array<float>, at_floor array<bigint>, cell bigint, buckets array<bigint>"
)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching a vector index.

    Up to ``sample_rows`` rows, those with the lowest id hashes, are used to centre the hash and measure recall.
    Cells with more than ``tile_rows`` rows or queries are split into tiles, so a hot bucket is spread across tasks
    but still searched in full.
    """

    neighbours: int = 10
    recall: float = 0.98
    tables: int = 8
    bucket_rows: int = 16
    sample_rows: int = 256
    tile_rows: int = 2**15
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``entries`` with their buckets, and the ``recall`` measured with ``probes`` probes per table."""

    entries: DataFrame
    hashing: CrossPolytopeHash
    probes: int
    recall: float
    settings: SearchSettings

    def search(self, queries: DataFrame, id_col: str, vector_col: str) -> DataFrame:
        """Return approximate neighbours as ``query_id``, 1-based ``rank``, ``id`` and the exact distance ``score``.

        Rows with the query's own id are excluded, and ties go to the smaller id. Queries with an invalid id or vector
        return no rows. Duplicate ids on either side are merged, keeping the minimum distance.
        """
        with eager_shuffle_cleanup(self.entries.sparkSession):
            return materialize_with_cleanup(
                partial(
                    self._search,
                    _filter_valid_vectors(queries, id_col, vector_col).distinct(),
                )
            )

    def _search(self, queries: DataFrame) -> DataFrame:
        hashing = self.hashing
        settings = self.settings
        cell_bits = min(CELL_BITS, self.hashing.bits)
        plan_probes = partial(plan_visits, hashing, self.probes, cell_bits)
        probe_rows = materialize(
            queries.mapInArrow(
                plan_probes, f"{queries.schema.toDDL()}, {_PROBE_SCHEMA}"
            )
        )
        cells = select_columns(
            self.entries,
            [],
            cell=f"explode(transform(buckets, bucket -> bucket >> {cell_bits}))",
        )
        grid = _compute_tile_grid(cells, probe_rows, settings.tile_rows)
        candidate_dfs = []

        def rerank_tile(rows: pa.Table, tile_probes: pa.Table) -> pa.Table:
            return concat_to_arrow_table(
                _rerank(hashing, rows, tile_probes, settings.neighbours),
                _CANDIDATE_SCHEMA,
            )

        for table in range(settings.tables):
            bucket_exprs = {
                "bucket": f"buckets[{table}]",
                "earlier": f"slice(buckets, 1, {table})",
            }
            entries = select_columns(
                self.entries,
                ["id", "vector"],
                **bucket_exprs,
                cell=f"buckets[{table}] >> {cell_bits}",
            )
            tiles = _cogroup_tiles(
                entries,
                probe_rows.where(f"cell >> {hashing.bits - cell_bits} = {table}"),
                grid,
            )
            candidate_dfs.append(
                materialize(tiles.applyInArrow(rerank_tile, _CANDIDATE_SCHEMA))
            )
        distinct = aggregate(
            reduce(DataFrame.union, candidate_dfs),
            ["query_id", "id"],
            score="min(score)",
        )
        nearest = top_n_per_group(
            distinct, settings.neighbours, ["score", "id"], ["query_id"]
        )
        return nearest.select("query_id", "rank", "id", "score")


def build_index(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    settings: SearchSettings = SearchSettings(),
) -> VectorIndex:
    """Build an index from the integer column ``id_col`` and the array column ``vector_col``.

    Rows are skipped if their id or vector is null, or the vector is zero or has a null or non-finite component.
    Shorter vectors are treated as zero-padded.
    """
    # Ties go to the smaller id, so only the first few rows with the same vector can appear in a query's results.
    # Sorting by a hash first avoids comparing whole vectors unless they are equal.
    valid_rows = derive(
        _filter_valid_vectors(df, id_col, vector_col).distinct(),
        digest="xxhash64(vector)",
    )
    capped_rows = top_n_per_group(
        valid_rows, settings.neighbours + 1, ["id"], ["digest", "vector"]
    )
    with eager_shuffle_cleanup(df.sparkSession):
        rows = materialize(capped_rows.select("id", "vector"))
    num_rows, dimensions = rows.selectExpr(
        "count(*)", "nvl(max(size(vector)), 1)"
    ).first()
    sample = (
        rows.orderBy(F.xxhash64("id"), "vector").limit(settings.sample_rows).toArrow()
    )
    points = (
        _to_padded_matrix(sample["vector"], dimensions)
        if num_rows
        else np.zeros((1, dimensions))
    )
    bits = round(math.log2(max(num_rows / settings.bucket_rows, 2)))
    hashing = CrossPolytopeHash.fit(points, settings.tables, bits, settings.seed)
    probes, recall = _tune_probe_count(
        hashing,
        points,
        _find_exact_neighbours(rows, sample, settings.neighbours),
        settings.recall,
    )
    log.info(
        "%d probes in each of %d tables of %d bits reach a recall of %.3f.",
        probes,
        settings.tables,
        bits,
        recall,
    )

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, _VECTOR_BATCH_SIZE):
            buckets = hashing.buckets(_to_padded_matrix(batch["vector"], dimensions))
            yield batch.append_column(
                "buckets",
                _to_list_array(buckets.ravel(), np.full(len(batch), settings.tables)),
            )

    entries = replace_materialized(
        rows,
        rows.mapInArrow(
            assign_buckets, f"{rows.schema.toDDL()}, buckets array<bigint>"
        ),
    )
    return VectorIndex(entries, hashing, probes, recall, settings)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    element_type = (
        "float" if get_column_type(df, vector_col) == "array<float>" else "double"
    )
    rows = select_columns(
        df,
        [],
        id=f"bigint({quote(id_col)})",
        vector=f"cast({quote(vector_col)} AS array<{element_type}>)",
    )
    return rows.where(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_dimensions: int = 0
) -> np.ndarray:
    """Stack vectors as float64 rows, zero-padded to the longest vector and to at least ``min_dimensions``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class Ranker:
    """Ranks candidates from ``ids`` and ``vectors`` by exact distance to a query, within a single task."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.squares = np.einsum("ij,ij->i", vectors, vectors)

    def nearest(
        self,
        point: np.ndarray,
        query_id: int,
        k: int,
        candidates: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the ``k`` nearest rows, excluding those with the query's id.

        Dot products prune rows that can't be in the top k, allowing for rounding error. Exact distances for the
        remaining rows are computed from vector differences.
        """
        indices = np.arange(len(self.ids)) if candidates is None else candidates
        is_eligible = self.ids[indices] != query_id
        if is_eligible.sum() > k:
            with np.errstate(over="ignore", invalid="ignore"):
                sq_norm_sums = self.squares[indices] + point @ point
                estimates = sq_norm_sums - 2 * (
                    (
                        self.vectors
                        if candidates is None
                        else self.vectors.take(candidates, axis=0)
                    )
                    @ point
                )
                tolerance = sq_norm_sums * _ROUNDING_TOLERANCE + np.finfo(float).tiny
                is_eligible &= ~(
                    estimates - tolerance
                    > np.partition((estimates + tolerance)[is_eligible], k - 1)[k - 1]
                )
        shortlist = indices[is_eligible]
        distances = np.sqrt(np.square(self.vectors[shortlist] - point).sum(axis=1))
        top_k = np.lexsort((self.ids[shortlist], distances))[:k]
        return shortlist[top_k], distances[top_k]


def _find_exact_neighbours(rows: DataFrame, sample: pa.Table, k: int) -> pa.Table:
    """Find each sample row's exact ``k`` nearest neighbours by brute force. ``query`` is its index in the sample."""

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = _to_padded_matrix(
                batch["vector"], _to_padded_matrix(sample["vector"]).shape[1]
            )
            points = zip(
                sample["id"].to_pylist(),
                _to_padded_matrix(sample["vector"], vectors.shape[1]),
            )
            ranker = Ranker(batch["id"].to_numpy(), vectors)
            indices, scores = zip(
                *(ranker.nearest(point, query_id, k) for query_id, point in points)
            )
            queries = np.repeat(np.arange(len(sample)), list(map(len, indices)))
            nearest = batch.take(np.concatenate(indices)).append_column(
                "query", pa.array(queries)
            )
            yield nearest.append_column("score", pa.array(np.concatenate(scores)))

    candidates = rows.mapInArrow(
        scan_batches, f"{rows.schema.toDDL()}, query bigint, score double"
    )
    return top_n_per_group(candidates, k, ["score", "id"], ["query"]).toArrow()


def _tune_probe_count(
    hashing: CrossPolytopeHash,
    points: np.ndarray,
    ground_truth: pa.Table,
    target_recall: float,
) -> tuple[int, float]:
    """Return the minimum number of probes per table that reaches ``target_recall``, and the recall achieved."""
    if not len(ground_truth):
        return 1, 1.0
    query_indices = ground_truth["query"].to_numpy()
    target_buckets = hashing.buckets(
        _to_padded_matrix(ground_truth["vector"], points.shape[1])
    )
    min_probes = np.full(len(ground_truth), np.inf)
    limit = 4
    while np.isfinite(min_probes).mean() < target_recall:
        limit *= 4
        pending = np.unique(query_indices[np.isinf(min_probes)])
        for batch in np.array_split(
            pending, min(len(pending), len(pending) * limit // _PROBE_BATCH_SIZE + 1)
        ):
            for query, probed_buckets in zip(
                batch, hashing.probes(points[batch], limit)
            ):
                hits = (
                    probed_buckets == target_buckets[query_indices == query, :, None]
                ).any(axis=1)
                min_probes[query_indices == query] = np.where(
                    hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
                )
    probes = int(
        np.sort(min_probes)[
            np.argmax(
                np.arange(1, len(min_probes) + 1) / len(min_probes) >= target_recall
            )
        ]
    )
    return probes, float((min_probes <= probes).mean())


def plan_visits(
    hashing: CrossPolytopeHash,
    probes: int,
    cell_bits: int,
    queries: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed ``cell``, listing the ``buckets`` to probe in that cell.

    Each row also compactly encodes the query's full probe set: the buckets that score above their table's threshold
    in ``floors``, plus those listed in ``at_floor``.
    """
    dimensions = len(hashing.centre)
    for batch in _split_batches(
        queries, min(_PROBE_BATCH_SIZE // probes + 1, _VECTOR_BATCH_SIZE)
    ):
        points = _to_padded_matrix(batch["vector"], dimensions)[:, :dimensions]
        probed_buckets = hashing.probes(points, probes)
        cosines, query_indices = hashing.cosines(
            points, probed_buckets.shape[1]
        ), np.arange(len(batch))
        scores = sum(
            cosines[query_indices[:, None, None], indices]
            for indices in hashing.axes_of(probed_buckets)
        )
        thresholds = scores.min(axis=2)
        at_threshold = scores == thresholds[:, :, None]
        batch = batch.append_column(
            "floors",
            _to_list_array(
                thresholds.ravel(), np.full(len(batch), thresholds.shape[1])
            ),
        )
        batch = batch.append_column(
            "at_floor",
            _to_list_array(probed_buckets[at_threshold], at_threshold.sum(axis=(1, 2))),
        )

        buckets = np.sort(probed_buckets.reshape(len(batch), -1), axis=1)
        probes_per_query = buckets.shape[1]
        cells = buckets.ravel() >> cell_bits
        bounds = np.union1d(find_run_offsets(cells), query_indices * probes_per_query)
        probe_rows = batch.take(bounds[:-1] // probes_per_query).append_column(
            "cell", pa.array(cells[bounds[:-1]])
        )
        yield probe_rows.append_column(
            "buckets", _to_list_array(buckets.ravel(), np.diff(bounds))
        )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def _compute_tile_grid(
    rows: DataFrame, probe_rows: DataFrame, tile_rows: int
) -> DataFrame:
    """Compute each probed cell's ``height`` and ``width`` in tiles of up to roughly ``tile_rows`` rows per side."""
    cell_counts = key_overlap(rows, probe_rows, ["cell"]).where(
        "n_left > 0 AND n_right > 0"
    )
    grid_exprs = {
        "height": f"ceil(n_left / {tile_rows})",
        "width": f"ceil(n_right / {tile_rows})",
    }
    return materialize(select_columns(cell_counts, ["cell"], **grid_exprs))


def _cogroup_tiles(
    rows: DataFrame, probe_rows: DataFrame, grid: DataFrame
) -> PandasCogroupedOps:
    rows, probe_rows = (
        join_lookup(df, grid, ["cell"], "inner") for df in (rows, probe_rows)
    )
    rows = derive(
        rows,
        line="pmod(xxhash64(id), height)",
        stripe="explode(sequence(0L, width - 1))",
    )
    probe_rows = derive(
        probe_rows,
        line="explode(sequence(0L, height - 1))",
        stripe="pmod(xxhash64(id), width)",
    )
    return cogroup(
        rows.drop("height", "width"),
        probe_rows.drop("height", "width"),
        ["cell", "line", "stripe"],
    )


def iter_unseen_candidates(
    hashing: CrossPolytopeHash, rows: pa.Table, probe_rows: pa.Table
) -> Iterator[np.ndarray]:
    """Yield candidate row indices for each probe row, skipping rows its query already matched in an earlier table.

    ``rows`` must be sorted by ``bucket`` and list their buckets from previous tables in ``earlier``.
    """
    buckets = rows["bucket"].to_numpy()
    dimensions = len(hashing.centre)
    table = int(buckets[0] >> hashing.bits)
    earlier_buckets = (
        rows["earlier"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), table)
        .T
    )
    axes = [
        np.ascontiguousarray(indices) for indices in hashing.axes_of(earlier_buckets)
    ]
    for batch in _split_batches(probe_rows.to_batches(), _VECTOR_BATCH_SIZE):
        cosines = hashing.cosines(
            _to_padded_matrix(batch["vector"], dimensions)[:, :dimensions],
            max(table, 1),
        )
        probe_columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("buckets", "floors", "at_floor")
        )
        for query_cosines, probed_buckets, thresholds, threshold_buckets in zip(
            cosines, *probe_columns
        ):
            starts = np.searchsorted(buckets, probed_buckets)
            candidates = concat_ranges(
                starts, np.searchsorted(buckets, probed_buckets, "right") - starts
            )
            scores = sum(
                query_cosines[indices.take(candidates, axis=1)] for indices in axes
            )
            was_probed = scores > thresholds[:table, None]
            tie_tables, tie_indices = np.nonzero(scores == thresholds[:table, None])
            was_probed[tie_tables, tie_indices] = np.isin(
                earlier_buckets[tie_tables, candidates[tie_indices]], threshold_buckets
            )
            yield candidates[~was_probed.any(axis=0)]


def _rerank(
    hashing: CrossPolytopeHash, rows: pa.Table, probe_rows: pa.Table, k: int
) -> Iterator[dict]:
    if not len(rows) or not len(probe_rows):
        return
    rows = rows.sort_by("bucket")
    ids = rows["id"].to_numpy()
    vectors = _to_padded_matrix(
        rows["vector"], _to_padded_matrix(probe_rows["vector"]).shape[1]
    )
    points = _to_padded_matrix(probe_rows["vector"], vectors.shape[1])
    ranker = Ranker(ids, vectors)
    for query_id, point, candidates in zip(
        probe_rows["id"].to_pylist(),
        points,
        iter_unseen_candidates(hashing, rows, probe_rows),
    ):
        nearest, distances = ranker.nearest(point, query_id, k, candidates)
        yield {"query_id": query_id, "id": ids[nearest], "score": distances}
