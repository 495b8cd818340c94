"""Tests for cross-polytope hashing, and for nearest-neighbour recall and distances against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tabstat.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tabstat.llm.jobs import embedding_neighbours
from tabstat.llm.nearest import (
    Ranker,
    SearchSettings,
    build_index,
    iter_unseen_candidates,
    plan_visits,
)
from tabstat.llm.tables import read_corpus_table
from tests.llm.brute_force import nearest
from tests.llm.made_up import make_documents_df
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, vectors, query_ids):
    """Validate the order and scores of (query, rank, id, score) rows and return recall@10."""
    assert {query_id for query_id, *_ in results} == set(query_ids)
    hits = 0
    for query_id in query_ids:
        ranks, neighbour_ids, scores = zip(
            *(row[1:] for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(
            zip(scores, neighbour_ids)
        ) == sorted(set(zip(scores, neighbour_ids)))
        assert scores == pytest.approx(
            [
                np.linalg.norm(vectors[vec_id] - vectors[query_id])
                for vec_id in neighbour_ids
            ],
            rel=1e-12,
        )
        hits += len(
            set(neighbour_ids)
            & {vec_id for _, vec_id in nearest(vectors, query_id, 10)}
        )
    return hits / (10 * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), signs / 4)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    points = np.random.default_rng(0).normal(size=(50, 5))
    hasher = CrossPolytopeHash.fit(points, tables=2, bits=10, seed=0)
    all_probes = hasher.probes(points, 1024)
    assert np.array_equal(all_probes[:, :, 0], hasher.buckets(points))
    assert np.array_equal(all_probes[:, :, :20], hasher.probes(points, 20))
    assert sorted(all_probes[0].ravel()) == list(range(2048))


@pytest.mark.parametrize(
    "dimensions, bits, probes",
    [(12, 9, 40), (3, 11, 300), (1, 5, 7), (2, 3, 8), (40, 4, 1)],
)
def test_candidates_include_each_row_in_probed_buckets_exactly_once(
    dimensions, bits, probes
):
    # Low-dimensional integer coordinates produce many tied bucket scores.
    points = np.random.default_rng(2).integers(-2, 3, (600, dimensions)).astype(float)
    hasher = CrossPolytopeHash.fit(points, tables=5, bits=bits, seed=0)
    buckets = hasher.buckets(points)
    queries = pa.record_batch({"id": range(300), "vector": points[:300].tolist()})
    visits = pa.Table.from_batches(plan_visits(hasher, probes, bits - 1, [queries]))

    candidates_by_query = [[] for _ in range(300)]
    for table in range(5):
        earlier_buckets = pa.array(buckets[:, :table].tolist(), pa.list_(pa.int64()))
        rows = pa.table(
            {"id": range(600), "bucket": buckets[:, table], "earlier": earlier_buckets}
        ).sort_by("bucket")
        table_visits = visits.filter(visits["cell"].to_numpy() >> 1 == table)
        for query_id, row_indices in zip(
            table_visits["id"].to_pylist(),
            iter_unseen_candidates(hasher, rows, table_visits),
            strict=True,
        ):
            candidates_by_query[query_id] += rows["id"].take(row_indices).to_pylist()
    for candidates, probed_buckets in zip(
        candidates_by_query, hasher.probes(points[:300], probes)
    ):
        assert (
            sorted(candidates)
            == np.flatnonzero(np.isin(buckets, probed_buckets).any(axis=1)).tolist()
        )


@pytest.mark.parametrize(
    "offset, scale", [(0, 1), (1e9, 1), (0, 1e-162), (1e160, 1e150)]
)
def test_ranking_is_exact_when_dot_products_cancel_underflow_or_overflow(offset, scale):
    rng = np.random.default_rng(4)
    ids = rng.permutation(500)
    points = offset + scale * rng.integers(-3, 4, (500, 5)).astype(float)
    for candidates in (None, np.arange(0, 500, 3), np.arange(4)):
        distances = np.sqrt(np.square(points - points[0]).sum(axis=1))
        expected = sorted(
            (distances[row], ids[row])
            for row in (range(500) if candidates is None else candidates)
            if row
        )
        rows, scores = Ranker(ids, points).nearest(points[0], ids[0], 10, candidates)
        assert list(zip(scores, ids[rows])) == expected[:10]


def test_float_vectors_are_stored_as_floats_with_double_precision_distances(spark):
    points = (
        np.random.default_rng(3).normal(size=(200, 6)).astype(np.float32).astype(float)
    )
    vectors_df = make_documents_df(
        spark, list(enumerate(points.tolist())), VECTOR_SCHEMA
    )
    float_df = vectors_df.selectExpr(
        "vec_id", "cast(embedding AS array<float>) AS embedding"
    )
    index = build_index(float_df, "vec_id", "embedding", SearchSettings(tables=2))
    assert dict(index.entries.dtypes)["vector"] == "array<float>"
    results = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id < 20"), "vec_id", "embedding")
    )
    assert compute_recall(results, dict(enumerate(points)), range(20)) >= 0.9


def test_recall_with_varying_norms_duplicate_vectors_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    points = 5 + rng.normal(size=(6000, 12)) * rng.lognormal(0, 0.7, (6000, 1))
    points[3000:5000] = points[3000]
    invalid_vectors = [None, [], [0.0] * 12, [1.0, None], [1.0, math.nan], [math.inf]]
    rows = [
        *enumerate(points.tolist()),
        *zip(range(6000, 6600, 100), invalid_vectors),
        (None, points[0].tolist()),
    ]
    vectors_df = make_documents_df(spark, [*rows, rows[100]], VECTOR_SCHEMA)

    index = build_index(
        vectors_df, "vec_id", "embedding", SearchSettings(tile_rows=1500)
    )
    results = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 100 = 0"), "vec_id", "embedding")
    )
    assert compute_recall(results, dict(enumerate(points)), range(0, 6000, 100)) >= 0.95
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 3000] == list(
        range(3001, 3011)
    )
    assert index.recall >= 0.98 and index.probes < 2**index.hashing.bits / 8


def test_tiny_and_empty_tables(spark):
    vectors_df = make_documents_df(
        spark, [(0, [1.0]), (1, [1.0, 2.0]), (2, [1.0, -2.0])], VECTOR_SCHEMA
    )
    results_df = build_index(
        vectors_df, "vec_id", "embedding", SearchSettings(tile_rows=1)
    ).search(vectors_df, "vec_id", "embedding")
    assert [row[2:] for row in collect_sorted_rows(results_df)] == [
        (1, 2),
        (2, 2),
        (0, 2),
        (2, 4),
        (0, 2),
        (1, 4),
    ]
    assert (
        build_index(vectors_df.limit(0), "vec_id", "embedding")
        .search(vectors_df, "vec_id", "embedding")
        .collect()
        == []
    )


def test_embedding_neighbours_recall_on_corpus(spark, corpus_dir):
    rows = read_corpus_table(spark, corpus_dir, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        compute_recall(
            collect_sorted_rows(embedding_neighbours(spark, corpus_dir)),
            vectors,
            query_ids,
        )
        >= 0.9
    )
