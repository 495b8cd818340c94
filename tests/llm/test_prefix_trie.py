"""Tests for the sharded prefix trie against a reference trie built by insertion. All chat turns are synthetic."""

from random import Random

import pandas as pd
import pytest

from tabstat.frames import create_local_dataframe
from tabstat.llm.jobs import conversation_prefixes
from tabstat.llm.prefix_trie import build_prefix_trie
from tabstat.llm.tables import SCHEMAS
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.made_up import make_documents_df
from tests.support import collect_sorted_rows


def make_turns_df(spark, rows):
    return make_documents_df(spark, rows, SCHEMAS["conversations"]).selectExpr(
        "*", "1 AS path", "2 AS slot", "3 AS tied"
    )


def make_conversations(count, seed):
    """Generate conversations from few distinct turns, so many share a prefix or are a prefix of another. A third are identical."""
    rng, rows = Random(seed), []
    for i, conv_id in enumerate(rng.sample(range(-50, 10 * count), count)):
        length = rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 40])
        texts = (
            [rng.choices(["hi", "🦊 héron", ""], [12, 1, 1])[0] for _ in range(length)]
            if i % 3
            else ["hi"] * 8
        )
        rows += [
            (conv_id, 2 * turn, ("user", "assistant")[turn % 2], text)
            for turn, text in enumerate(texts)
        ]
    return rng.sample(rows, len(rows))


def test_small_trie_has_expected_nodes_and_endings(spark):
    conversations = {
        10: ["hello", "yes"],
        9: ["hello", "yes"],
        7: ["hello", "no"],
        8: ["hello"],
        11: ["bye"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_prefix_trie(
        make_turns_df(spark, rows),
        create_local_dataframe(spark, [(3,), (9,), (3,), (None,)], "conv_id bigint"),
    )
    assert collect_sorted_rows(trie.nodes()) == [
        (3, 0, None, 6, 2, 3, 18, sha256("3")),
        (7, 1, 3, 4, 2, 2, 18, sha256("8")),
        (7, 2, 7, 1, 0, 1, 0, sha256("7")),
        (9, 2, 7, 2, 0, 1, 3, sha256("9,10")),
        (11, 1, 3, 1, 0, 1, 0, sha256("11")),
    ]
    assert collect_sorted_rows(trie.endings()) == [
        (3, 3, 0),
        (7, 7, 2),
        (8, 7, 1),
        (9, 9, 2),
        (10, 9, 2),
        (11, 11, 1),
    ]


@pytest.mark.parametrize("shard_turns", [1, 60, 10_000])
def test_trie_is_independent_of_shard_boundaries(cluster, shard_turns):
    rows = make_conversations(300, shard_turns)
    trie = build_prefix_trie(make_turns_df(cluster, rows), shard_turns=shard_turns)
    assert collect_sorted_rows(trie.nodes()) == brute_force.build_trie_nodes(
        brute_force.group_conversations(rows)
    )
    turns_per_shard = [
        turns for _, turns in trie.parts.groupBy("shard").sum("n_convs").collect()
    ]
    assert len(turns_per_shard) >= 8 and max(turns_per_shard) <= shard_turns + 40


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        *[
            (1, 0, "user", "b"),
            (1, None, None, None),
            (1, 0, "user", "a"),
            (1, 0, "tool", "z"),
            (1, 0, "user", "b"),
        ],
        *[
            (2, -4, "", ""),
            (2, 1, "tool", "z"),
            (2, 2, "user", "a"),
            (2, 3, "user", "b"),
        ],
        *[
            (3, 0, "ab", "c"),
            (4, 0, "a", "bc"),
            (None, 0, "user", "a"),
            (2**63 - 1, None, "a", "bc"),
        ],
    ]
    actual = collect_sorted_rows(build_prefix_trie(make_turns_df(spark, rows)).nodes())
    assert actual == brute_force.build_trie_nodes(brute_force.group_conversations(rows))
    assert (1, 4, 1, 2, 1, 1, 1, sha256("2")) in actual


def test_very_long_texts_and_conversations(spark):
    rows = [
        (conv_id, turn, "user", f"{turn % 7}")
        for conv_id in (1, 2, 3)
        for turn in range(9000 + conv_id % 3)
    ]
    rows += [
        (2, 8500, "tool", "fork"),
        *(
            (conv_id, 0, "user", "é" * 2_000_000 + "ab"[conv_id % 2])
            for conv_id in (4, 5, 6)
        ),
    ]
    rows += [(conv_id, 0, "user", f"{conv_id % 7}") for conv_id in range(10, 60_000)]
    actual = collect_sorted_rows(build_prefix_trie(make_turns_df(spark, rows)).nodes())
    assert actual == brute_force.build_trie_nodes(brute_force.group_conversations(rows))


def test_empty_turns_table(spark):
    assert build_prefix_trie(make_turns_df(spark, [])).nodes().collect() == []
    root_only_trie = build_prefix_trie(
        make_turns_df(spark, []), spark.range(20).toDF("conv_id")
    )
    assert collect_sorted_rows(root_only_trie.nodes()) == [
        (0, 0, None, 20, 0, 1, 0, sha256(",".join(map(str, range(20)))))
    ]


def test_conversation_prefixes_match_brute_force(spark, corpus_dir):
    rows = pd.read_parquet(f"{corpus_dir}/conversations.parquet").itertuples(
        index=False
    )
    expected = brute_force.build_trie_nodes(brute_force.group_conversations(rows))
    assert collect_sorted_rows(conversation_prefixes(spark, corpus_dir)) == expected
