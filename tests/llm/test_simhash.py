"""Tests for SimHash fingerprints, both Hamming search methods and near-duplicate grouping against brute force."""

from random import Random

import pytest

from tabstat.frames import create_local_dataframe
from tabstat.llm.block_tables import with_near_fingerprints
from tabstat.llm.components import connected_components
from tabstat.llm.hamming_search import find_hamming_pairs, find_spanning_edges
from tabstat.llm.jobs import near_duplicate_groups
from tabstat.llm.near_duplicates import with_near_duplicate_groups
from tabstat.llm.simhash import fingerprint_texts
from tabstat.llm.tables import read_corpus_table
from tests.llm.brute_force import (
    find_pairs_within_radius,
    find_connected_components,
    shingle_simhash,
    word_simhash,
)
from tests.llm.made_up import make_documents_df, preserves_extra_columns, prose
from tests.support import plan_of, collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "One\vTWO",
    "É a b c\x1cd e",
    "a a a a a b",
    prose(0, 70_000),
]


@pytest.fixture(scope="module")
def fingerprints():
    """Generate random fingerprints, plus a dense cluster and a long chain of near neighbours."""
    rng = Random(0)
    points = {0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1500))}
    centre = chain_point = rng.getrandbits(64)
    for _ in range(400):
        chain_point ^= sum(1 << bit for bit in rng.sample(range(64), 3))
        points |= {
            chain_point,
            centre
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 4), rng.randint(0, 5))),
        }
    return [point - 2**63 for point in points]


def expected_groups(rows):
    simhashes = [shingle_simhash(text) for _, text in rows]
    roots = find_connected_components(simhashes, find_pairs_within_radius(simhashes, 3))
    doc_roots = sorted(
        (
            (doc_id, roots[simhash])
            for (doc_id, _), simhash in zip(rows, simhashes)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_id_by_root = {root: doc_id for doc_id, root in doc_roots}
    return [
        (doc_id, simhash, min_id_by_root.get(roots[simhash]))
        for (doc_id, _), simhash in zip(rows, simhashes)
    ]


def test_weighted_fingerprints_match_brute_force_without_python_udfs(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    actual_df = fingerprint_texts(make_documents_df(spark, rows))
    assert {doc_id: simhash % 2**64 for doc_id, simhash in actual_df.collect()} == {
        doc_id: word_simhash(text) for doc_id, text in rows
    }
    assert "Python" not in plan_of(actual_df) and "InArrow" not in plan_of(actual_df)


def test_block_tables_find_all_neighbours_with_skewed_buckets(spark, fingerprints):
    rows = [(simhash,) for simhash in [*fingerprints, fingerprints[0], None]]
    actual = with_near_fingerprints(
        make_documents_df(spark, rows, "fingerprint bigint"), bucket_rows=32
    ).collect()
    expected = {simhash: [] for (simhash,) in rows}
    for simhash, neighbour in find_pairs_within_radius(fingerprints, 3):
        expected[simhash].append(neighbour)
        expected[neighbour].append(simhash)
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    assert all(row.near == sorted(expected[row.fingerprint]) for row in actual)


@pytest.mark.parametrize(("radius", "shard_rows"), [(3, 100), (6, 10_000)])
def test_sharded_trees_find_each_pair_once(spark, fingerprints, radius, shard_rows):
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    expected = find_pairs_within_radius(fingerprints, radius)
    pairs = find_hamming_pairs(fingerprints_df, radius, shard_rows).collect()
    assert sorted(tuple(sorted(pair)) for pair in pairs) == sorted(expected)
    edges = find_spanning_edges(fingerprints_df, radius, shard_rows).collect()
    assert (
        find_connected_components(fingerprints, edges)
        == find_connected_components(fingerprints, expected)
        and len(edges) < len(expected) / 2
    )


def test_connected_components_on_path_and_high_degree_star_graphs(spark):
    path = Random(1).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (999, 100),
        (500, 501),
    ]
    actual_df = connected_components(
        create_local_dataframe(spark, edges, "one bigint, other bigint")
    )
    assert dict(actual_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_edge_case_rows_and_near_duplicates(cluster):
    original = prose(1, 600)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(f"{original} {prose(seed, seed % 9)}" for seed in range(40)),
                *[original] * 30,
            ]
        )
    ]
    rows += [rows[4], (4, "another text"), (None, original), (None, "all on its own")]
    grouped_rows = with_near_duplicate_groups(
        make_documents_df(cluster, rows), shard_rows=8
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in grouped_rows
    ]
    assert sorted(actual, key=str) == sorted(
        expected_groups(rows), key=str
    ) and preserves_extra_columns(grouped_rows)
    assert (
        len(
            {
                simhash
                for _, simhash, component_id in actual
                if component_id == len(EDGE_CASE_TEXTS)
            }
        )
        > 3
    )


def test_empty_table(spark):
    assert (
        with_near_fingerprints(
            fingerprint_texts(make_documents_df(spark, []))
        ).collect()
        == []
    )
    assert with_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_near_duplicate_groups_match_brute_force_on_corpus(spark, corpus_dir):
    expected = expected_groups(
        collect_sorted_rows(
            read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
        )
    )
    actual = collect_sorted_rows(near_duplicate_groups(spark, corpus_dir))
    assert actual == [
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id in expected
    ]
