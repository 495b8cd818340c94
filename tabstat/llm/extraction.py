"""The main text of web pages, without menus, adverts, comments and the like.

Gradient-boosted trees give every node the log-odds that it holds main text. Decoding then picks the likeliest set of
nodes that is consistent: nothing is kept under a dropped ancestor, and no element is kept without any of its content.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.llm.arrays import HASH_MULTIPLIER, to_binary_array, to_bytes_and_offsets
from tabstat.llm.boosting import (
    BoostingSettings,
    ObliviousTree,
    fit_trees,
    predict_log_odds,
)
from tabstat.llm.dom import KINDS, Forest
from tabstat.llm.layouts import MAIN_CONTENT_ATTRIBUTE
from tabstat.llm.node_features import compute_node_features
from tabstat.llm.tasks import make_text_udf, slice_text_batch

TRAINING_PAGES = 2000
NODES_PER_PAGE = 64

_SLICE_BYTES = 2**20


def decode(parents: np.ndarray, is_run: np.ndarray, odds: np.ndarray) -> list[bool]:
    """Which nodes to keep so that their log-odds add up to the most. Parents come before their children."""
    parents, worth = parents.tolist(), odds.tolist()
    # What a node's children add at best, given that at least one is kept.
    content = np.where(is_run, 0, -np.inf).tolist()
    for node in reversed(range(len(parents))):
        worth[node] += content[node]
        if (parent := parents[node]) != node:
            content[parent] = max(
                content[parent], worth[node], content[parent] + worth[node]
            )
    kept = [False] * len(parents)
    for node, parent in enumerate(parents):
        if parent == node:
            kept[node] = worth[node] > 0
        elif kept[parent] and (worth[node] > 0 or worth[node] == content[parent]):
            kept[node], content[parent] = True, None
    return kept


@dataclass(frozen=True)
class Extractor:
    """A trained extractor."""

    trees: list[ObliviousTree]

    def transform(self, pages: DataFrame) -> DataFrame:
        """Add ``text``, the main text of the whole ``html``; empty if that is null or has none.

        Character references are decoded, white space becomes single spaces, and blocks are joined by one in page order.
        Unclosed and stray tags are tolerated, and nesting may be of any depth.
        """
        return pages.withColumn(
            "text", make_text_udf(self.extract, "string", _SLICE_BYTES)("html")
        )

    def extract(self, pages: pa.Array) -> pa.Array:
        """The main texts of a batch of pages, within a task."""
        forest = Forest(pages.to_pylist())
        kept = decode(
            forest.parent,
            forest.kind == KINDS["text"],
            predict_log_odds(self.trees, compute_node_features(forest)),
        )
        bounds = pairwise([*forest.roots.tolist(), len(kept)])
        texts = (
            "".join(compress(forest.texts[start:end], kept[start:end]))
            for start, end in bounds
        )
        return pa.array([" ".join(text.split()) for text in texts], pa.string())


def sample_labelled_nodes(pages: list[str], nodes_per_page: int) -> np.ndarray:
    """Up to ``nodes_per_page`` rows for each annotated page: whether a node holds main text, then its features."""
    forest = Forest(pages, MAIN_CONTENT_ATTRIBUTE)
    main_before = np.concatenate([[0], np.cumsum(forest.marked * forest.chars)])
    labels = main_before[forest.end] > main_before[:-1]
    drawn = [
        root
        + np.argsort(np.arange(size, 2 * size, dtype=np.uint64) * HASH_MULTIPLIER)[
            :nodes_per_page
        ]
        for root, size in zip(forest.roots, forest.end[forest.roots] - forest.roots)
    ]
    return np.vstack([labels, compute_node_features(forest)]).T[np.concatenate(drawn)]


def fit_extractor(
    annotated: DataFrame,
    max_pages: int = TRAINING_PAGES,
    nodes_per_page: int = NODES_PER_PAGE,
    settings: BoostingSettings = BoostingSettings(),
) -> Extractor:
    """Learn from pages whose ``html`` has ``data-main=1`` on main text, and ``data-main=0`` on insets within it.

    The trees are fitted on a bounded sample: ``nodes_per_page`` nodes each of the ``max_pages`` pages with the lowest
    hashes. ``layouts.composed_pages`` supplies such pages; add annotated pages of your own to adapt to a site.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            batch["html"][rows]
            for batch in batches
            for rows in slice_text_batch(batch["html"])
        ):
            nodes = sample_labelled_nodes(part.to_pylist(), nodes_per_page)
            yield pa.record_batch(
                {
                    "node": to_binary_array(
                        nodes.ravel(), np.arange(len(nodes) + 1) * nodes.shape[1]
                    )
                }
            )

    sample = (
        annotated.select("html").dropna().orderBy(F.xxhash64("html")).limit(max_pages)
    )
    spread = sample.repartition(annotated.sparkSession.sparkContext.defaultParallelism)
    nodes = (
        spread.mapInArrow(describe, "node binary")
        .toArrow()["node"]
        .sort()
        .combine_chunks()
    )
    table = (
        to_bytes_and_offsets(nodes)[0]
        .view(np.float32)
        .reshape(-1, sample_labelled_nodes([""], 1).shape[1])
    )
    return Extractor(
        fit_trees(np.ascontiguousarray(table[:, 1:].T), table[:, 0].copy(), settings)
    )
