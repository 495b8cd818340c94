"""Near-duplicate detection using SimHash over word shingles, linking documents within a small Hamming distance.

Only fingerprints are shuffled to find the groups. Exact duplicates share a fingerprint, so any number of them counts
as a single point in the search.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstat.frames import aggregate
from tabstat.llm.components import connected_components
from tabstat.llm.hamming_search import SHARD_ROWS, find_spanning_edges
from tabstat.llm.simhash import simhash
from tabstat.llm.tables import pack_row_struct, document_key, text_or_empty, tie_breaker
from tabstat.operators.joins import join_lookup, with_group_aggregates
from tabstat.scratch import materialize, release

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def compute_shingle_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the SimHash ``fingerprint`` for each document ``key``, weighting shingles by frequency.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Fewer than ``shingle_words`` words form one shingle.
    """
    text = text_or_empty()
    # For ASCII text, lower gives the same result as translate and is many times faster.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    words = F.regexp_extract_all(lowercased, F.lit(r"\S+"), 0)
    tokenized = docs.select(document_key().alias("key"), words.alias("words")).select(
        "key.*", "words"
    )
    shingle_args = ", ".join(
        f"get(words, i + {offset})" for offset in range(shingle_words)
    )
    starts = f"sequence(0, greatest(size(words) - {shingle_words}, 0))"
    shingles = F.expr(
        f"IF(size(words) > 0, transform({starts}, i -> concat_ws(' ', {shingle_args})), NULL)"
    )
    key_cols = tokenized.columns[:-1]
    return simhash(tokenized, key_cols, shingles).select(
        F.struct(*key_cols).alias("key"), "fingerprint"
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return each document ``key`` with its ``fingerprint`` and its group's smallest key as ``first``."""
    fingerprints = materialize(compute_shingle_fingerprints(docs, shingle_words))
    distinct = materialize(aggregate(fingerprints, ["fingerprint"], key="min(key)"))
    components = connected_components(
        find_spanning_edges(distinct, max_distance, shard_rows)
    )
    members = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    min_keys = with_group_aggregates(members, ["root"], first="min(key)").select(
        "fingerprint", "first"
    )
    canonical_keys = distinct.join(min_keys, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(first, key) AS first"
    )
    groups = materialize(
        join_lookup(fingerprints, canonical_keys, ["fingerprint"], "inner")
    )
    release(fingerprints, distinct, members)
    return groups


def with_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Text with no words has fingerprint 0 and is matched like any other. All rows are returned, including duplicates.
    Rows that share an id are grouped independently by their text. ``component_id`` is null if all ids in a group are.
    """
    rows = docs.select(
        pack_row_struct(docs, "fingerprint", "component_id"),
        document_key().alias("key"),
    )
    joined = rows.join(
        _find_duplicate_groups(docs, shingle_words, max_distance, shard_rows), "key"
    )
    return joined.selectExpr("row.*", "fingerprint", "first.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Deduplicate each group to exactly one row with its smallest id, even if that row has exact duplicates."""
    canonical_keys = (
        _find_duplicate_groups(docs, shingle_words, max_distance, shard_rows)
        .filter("key = first")
        .select("key")
    )
    # Every canonical key has a matching row. Taking the key from the right side lets the window reuse the join's shuffle.
    rows = docs.select(pack_row_struct(docs), document_key().alias("key")).join(
        canonical_keys, "key", "right"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(tie_breaker(rows))
    )
    return rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")
