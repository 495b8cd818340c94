"""Tests for encoders, profiles and their components, including readers and levels unseen in training."""

import numpy as np
import pandas as pd
import pytest

from tabstat.frames import create_local_dataframe
from tabstat.operators import encoding
from tabstat.operators.encoding import (
    CountKey,
    LabelCounts,
    OneHot,
    category_codes,
    with_label_rate,
)
from tabstat.operators.profiles import Measure, Profile
from tabstat.plans.preferences.features import COUNT_KEYS
from tabstat.scratch import materialize
from tests import brute_force
from tests.support import (
    executed_nodes,
    plan_of,
    record_results,
    collect_sorted_rows,
    to_pandas,
)

SCHEMA = "reader int, genre string, label int"
TRAIN = [
    (1, "a", 1),
    (1, "a", 1),
    (1, "a", 0),
    (1, "b", 0),
    (2, "b", 1),
    (2, "b", 1),
    (3, "a", 0),
]


@pytest.fixture
def train(spark):
    return create_local_dataframe(spark, TRAIN, SCHEMA)


@pytest.fixture
def asked(spark):
    return create_local_dataframe(
        spark,
        [(1, "a"), (1, "b"), (2, "b"), (3, "a"), (4, None)],
        "reader int, genre string",
    )


def test_category_codes_follow_code_point_order(spark):
    df = create_local_dataframe(
        spark,
        [(name,) for name in ("🏠", "～", "é", "z", "Z", "z", None)],
        "name string",
    )
    assert collect_sorted_rows(category_codes(df, "name")) == [
        ("Z", 0),
        ("z", 1),
        ("é", 2),
        ("～", 3),
        ("🏠", 4),
    ]


def test_one_hot_uses_levels_from_training_data(train, asked):
    assert [
        row[2:]
        for row in collect_sorted_rows(OneHot.fit(train, "genre").transform(asked))
    ][-2:] == [(1, 0), (0, 0)]
    single_level_encoder = OneHot.fit(
        train.where("genre = 'a'"), "genre", drop_first=True
    )
    assert single_level_encoder.transform_to_array(asked, "flags").first().flags == []


@pytest.mark.parametrize(
    ("zero_as_mean", "expected"), [(True, [2, 2, 2, 2, 2]), (False, [2, 0, 2, 0, 0])]
)
def test_label_counts(train, asked, zero_as_mean, expected):
    encoder = LabelCounts.fit(
        train, {"own": CountKey(["reader", "genre"], zero_as_mean)}, "label"
    )
    assert (
        to_pandas(encoder.transform(asked, "reader"), "reader", "genre").own_1.tolist()
        == expected
    )


def test_label_counts_for_seven_keys_use_one_scan_and_two_fact_table_shuffles(
    cluster, monkeypatch
):
    """The data is skewed: one reader and one book each account for a third of the opinions. Any attribute may be null."""
    rng, n = np.random.default_rng(0), 6000
    reader_ids, book_ids = (
        rng.integers(1, count, n) * (rng.random(n) > 1 / 3) for count in (2000, 400)
    )
    cardinalities = {
        "genre": 5,
        "title": 300,
        "author": 70,
        "publisher": 23,
        "year_bin": 9,
    }
    attributes = {
        name: pd.Series(book_ids % size, dtype="Int64").mask(book_ids % size == 2)
        for name, size in cardinalities.items()
    }
    opinions_pdf = pd.DataFrame(
        {
            "id": range(n),
            "id_lector": reader_ids,
            "label": rng.choice(2, n),
            **attributes,
        }
    )
    facts_df = materialize(cluster.createDataFrame(opinions_pdf))
    ages_df = materialize(
        cluster.range(1500).selectExpr("id AS id_lector", "id % 90 AS age")
    )

    plans = record_results(monkeypatch, encoding, "count_by_fit", plan_of)
    encoder = LabelCounts.fit(facts_df.where("id < 5000"), COUNT_KEYS, "label")
    assert [(plan.count("FileScan"), plan.count("Exchange")) for plan in plans] == [
        (1, 1)
    ]
    encoded_df = encoder.transform(
        facts_df, "id_lector", [(ages_df, ["id_lector"])]
    ).selectExpr("*", "spark_partition_id() task")
    actual = to_pandas(encoded_df, "id")
    exchanges = [
        node for node in executed_nodes(encoded_df) if node.nodeName() == "Exchange"
    ]
    assert sum("id" in node.schema().fieldNames() for node in exchanges) == 2
    assert actual.task.value_counts().max() < 1.25 * n / 8

    expected = brute_force.label_counts(opinions_pdf[:5000], opinions_pdf, COUNT_KEYS)
    assert actual[encoder.names].to_numpy().tolist() == expected.tolist()
    assert (
        actual.age.fillna(-1).tolist()
        == np.where(reader_ids < 1500, reader_ids % 90, -1).tolist()
    )


def test_label_rates_and_affinities(train, asked):
    rates_df = with_label_rate(asked, train, ["reader", "genre"], "label", "rate")
    assert [row[-1] for row in collect_sorted_rows(rates_df)] == [2 / 3, 0, 1, 0, None]
    affinities_df = Profile.fit(
        train, "reader", "genre", "label", Measure.AFFINITY
    ).with_own_value(asked, "affinity")
    assert [row[-1] for row in collect_sorted_rows(affinities_df)] == [
        0.75,
        -0.25,
        2,
        -1,
        None,
    ]


def test_reader_with_only_null_or_dropped_levels_is_not_treated_as_unseen(spark):
    train_df = create_local_dataframe(
        spark, [*TRAIN, (1, None, 1), (1, None, 1), (5, None, 1)], SCHEMA
    )
    profile = Profile.fit(train_df, "reader", "genre", "label", Measure.AFFINITY, top=1)
    readers_df = create_local_dataframe(spark, [(1,), (2,), (4,), (5,)], "reader int")
    assert collect_sorted_rows(profile.with_columns(readers_df, profile.levels())) == [
        (1, 0.5),
        (2, 0),
        (4, None),
        (5, 0),
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            profile.with_rows(readers_df, profile.levels(), "value")
        )
    ] == [0.5, 0, None, 0]


def test_with_own_value_uses_single_shuffle_for_rows_and_counts(cluster):
    df = materialize(
        create_local_dataframe(cluster, TRAIN, SCHEMA).selectExpr("*", "7 AS activity")
    )
    encoded_df = Profile.fit(
        df, "reader", "genre", "label", Measure.AFFINITY
    ).with_own_value(df, "own")
    actual = to_pandas(encoded_df, "reader", "genre")
    assert actual.own.tolist() == [0.75, 0.75, 0.75, -0.25, 2, 2, -1] and set(
        actual.activity
    ) == {7}
    node_names = [node.nodeName() for node in executed_nodes(encoded_df)]
    assert node_names.count("Window") == 1
