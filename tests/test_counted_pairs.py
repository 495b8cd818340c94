"""Tests for aggregating opinions by reader-book pair and expanding the counts back into rows."""

from tabstat.frames import create_local_dataframe
from tabstat.plans.preferences.inputs import (
    count_opinions_per_pair,
    expand_training_rows,
)
from tests.support import collect_sorted_rows


def test_training_rows_round_trip_through_pair_counts(spark):
    rows = [("train", 1, "a", label) for label in (1, 1, 0, None)] + [
        ("train", 2, None, 0),
        ("test", 1, "a", None),
    ]
    opinions_df = create_local_dataframe(
        spark, rows, "subset string, id_lector bigint, id_libro string, label int"
    )
    pair_counts_df = count_opinions_per_pair(opinions_df)
    assert collect_sorted_rows(pair_counts_df) == [
        ("test", 1, "a", 1, 0, 0),
        ("train", 1, "a", 4, 2, 1),
        ("train", 2, None, 1, 0, 1),
    ]
    assert collect_sorted_rows(
        expand_training_rows(pair_counts_df)
    ) == collect_sorted_rows(opinions_df.filter("subset = 'train'"))
