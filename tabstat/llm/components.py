"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

import numpy as np
from pyspark.sql import DataFrame

from tabstat.frames import aggregate
from tabstat.operators.joins import join_lookup
from tabstat.scratch import materialize, release, replace_materialized


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``one``, ``other``) edge list with ``root``, the smallest node in its component.

    The iteration count is logarithmic in the longest path length. No step collects a node's full adjacency list.
    """
    canonical_edges = input_edges.filter("one != other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges = materialize(canonical_edges.distinct())
    while True:
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes = materialize(
            aggregate(endpoints, ["node"], root="min(low)", degree="count(*)")
        )
        if nodes.filter("root < node AND degree > 1").isEmpty():
            release(edges)
            return nodes.select("node", "root")
        large_star_edges = join_lookup(
            edges.withColumnRenamed("low", "node"), nodes, ["node"], "inner"
        ).select("high", "root")
        min_neighbours = materialize(
            aggregate(large_star_edges, ["high"], low="min(root)")
        )
        small_star_edges = join_lookup(
            large_star_edges, min_neighbours, ["high"], "inner", skewed_like=edges
        ).filter("root != low")
        edges = replace_materialized(
            edges,
            min_neighbours.union(small_star_edges.select("root", "low")).distinct(),
        )
        release(nodes, min_neighbours)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the given pairs within a task and return new ``roots``, each item's smallest set member."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
