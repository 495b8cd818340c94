"""Tests for filtering, correction, imputation and reshaping of data with nulls and duplicates."""

import pytest
from pyspark.errors import PySparkException

from tabstat.frames import TooManyValuesError, create_local_dataframe
from tabstat.operators import cleaning, imputation, reshaping
from tabstat.plans.market.inputs import ROOM_IMPUTATION_RULES
from tests.support import collect_sorted_rows


def test_filters_differ_in_null_handling(spark):
    df = create_local_dataframe(spark, [("a",), ("b",), (None,)], "kind string")
    assert collect_sorted_rows(cleaning.filter_allowed_values(df, {"kind": ["a"]})) == [
        ("a",)
    ]
    assert collect_sorted_rows(cleaning.exclude_values(df, "kind", ["a"])) == [
        (None,),
        ("b",),
    ]
    assert collect_sorted_rows(cleaning.drop_where(df, "kind = 'a'")) == [
        (None,),
        ("b",),
    ]


def test_deduplicate_by_content_compares_full_text(spark):
    long_prefix = "x" * 30_000
    rows = [
        (3, None, long_prefix + "a"),
        (1, None, long_prefix + "a"),
        (2, None, long_prefix + "b"),
        (4, 5, long_prefix + "a"),
        (5, None, None),
    ]
    deduped_df = cleaning.deduplicate_by_content(
        create_local_dataframe(spark, rows, "id int, rooms int, words string"),
        "id",
        ["rooms"],
    )
    assert collect_sorted_rows(deduped_df) == [(1, None), (2, None), (4, 5), (5, None)]


def test_first_per_key_keeps_first_row_even_with_nulls(spark):
    df = create_local_dataframe(
        spark,
        [("a", 2, "late"), ("a", 1, None), ("b", 3, "only")],
        "key string, line int, name string",
    )
    assert collect_sorted_rows(cleaning.first_per_key(df, ["key"], "line")) == [
        ("a", 1, None),
        ("b", 3, "only"),
    ]


def test_swaps_and_coalesces_column_pairs(spark):
    df = create_local_dataframe(
        spark, [(9, 2), (1, 2), (5, None), (None, None)], "low int, high int"
    )
    assert collect_sorted_rows(cleaning.swap_if_out_of_order(df, "low", "high")) == [
        (None, None),
        (1, 2),
        (2, 9),
        (5, None),
    ]
    assert collect_sorted_rows(imputation.coalesce_pair(df, "low", "high")) == [
        (None, None),
        (1, 2),
        (5, 5),
        (9, 2),
    ]


def test_coerce_numeric_nulls_invalid_values_or_raises_if_strict(spark):
    df = create_local_dataframe(
        spark, [("1.5",), ("",), (None,), ("s/f",)], "year string"
    )
    assert collect_sorted_rows(cleaning.coerce_numeric(df, ["year"])) == [
        (None,),
        (None,),
        (None,),
        (1.5,),
    ]
    with pytest.raises(PySparkException, match="no number: s/f"):
        cleaning.coerce_numeric(df, ["year"], strict=True).collect()


def test_recode_does_not_chain_rules(spark):
    df = create_local_dataframe(
        spark, [("a",), ("b",), ("A",), (None,)], "genre string"
    )
    rules_df = create_local_dataframe(
        spark, [("a", "b"), ("b", "c")], "old string, genre string"
    )
    assert collect_sorted_rows(cleaning.recode(df, "genre", rules_df)) == [
        (None,),
        ("A",),
        ("b",),
        ("c",),
    ]


def test_apply_patches_uses_latest_non_null_value_per_column(spark):
    df = create_local_dataframe(
        spark, [(1, "old", "old"), (2, "old", None)], "id int, a string, b string"
    )
    patch_rows = [
        (1, 1, "first", "first"),
        (2, 1, "second", None),
        (3, 9, "unknown", None),
    ]
    patches_df = create_local_dataframe(
        spark, patch_rows, "n int, id int, a string, b string"
    )
    patched_df = cleaning.apply_patches(df, patches_df, "id", ["a", "b"], "n")
    assert collect_sorted_rows(patched_df) == [(1, "second", "first"), (2, "old", None)]


def test_copy_from_donor_uses_original_values_including_nulls(spark):
    rows = [
        ("x", None, "own"),
        ("x-2", None, None),
        ("x-2-2", "title", "far"),
        ("y", None, "own"),
    ]
    books_df = create_local_dataframe(
        spark, rows, "slug string, title string, author string"
    )
    result_df = cleaning.copy_from_donor(
        books_df, "slug", "concat(slug, '-2')", "title IS NULL", ["title", "author"]
    )
    assert collect_sorted_rows(result_df) == [
        ("x", None, None),
        ("x-2", "title", "far"),
        *rows[2:],
    ]


def test_room_imputation_rules(spark):
    cases = {
        (3, None, None): (3, 2, 1),
        (None, 2, 1): (3, 2, 1),
        (None, None, None): (1, 1, 1),
        (None, None, 2): (3, 2, 2),
        (1, None, 1): (1, 1, 1),
        (1, None, 2): (1, None, 2),
        (None, None, 0): (None, None, 0),
    }
    imputed_df = imputation.fill_by_rules(
        create_local_dataframe(spark, cases, "rooms int, bedrooms int, bathrooms int"),
        ROOM_IMPUTATION_RULES,
    )
    assert list(map(tuple, imputed_df.collect())) == list(cases.values())


def test_imputers_are_fitted_on_training_data(spark):
    train_df = create_local_dataframe(
        spark,
        [("a", 1), ("a", None), ("a", None), ("b", 7), ("b", 10), (None, 2)],
        "g string, x int",
    )
    test_df = create_local_dataframe(
        spark, [("b", None), ("new", None), (None, None), ("a", 4)], "g string, x int"
    )
    imputed_df = imputation.fit_group_medians(train_df, ["x"], ["g"]).transform(test_df)
    assert collect_sorted_rows(imputed_df) == [
        (None, 1.5),
        ("a", 4),
        ("b", 8.5),
        ("new", 1.5),
    ]
    assert imputation.fit_means(train_df, ["x"]).overall == {"x": 5}
    assert imputation.fit_medians(train_df, ["x"]).overall == {"x": 4.5}


def test_fill_by_ratio_ignores_zeros(spark):
    df = create_local_dataframe(
        spark,
        [(5.0, 10.0), (0.0, 10.0), (3.0, 0.0), (None, 40.0)],
        "covered double, total double",
    )
    assert (20.0, 40.0) in collect_sorted_rows(
        imputation.fill_by_ratio(df, "covered", "total")
    )


def test_uncount_expands_large_counts_in_chunks(spark):
    counts_df = create_local_dataframe(
        spark,
        [("none", 0), ("few", 2), ("many", 25), ("unknown", None)],
        "name string, n int",
    )
    expected = [("few", 1), ("few", 2), *(("many", i) for i in range(1, 26))]
    assert collect_sorted_rows(reshaping.uncount(counts_df, "n", piece=10)) == expected


def test_pivot_wide_resolves_column_name_collisions(spark):
    levels = ["Poesía", "poesia", "poesia 2", "a.b, c", "🏠"]
    df = create_local_dataframe(
        spark,
        [(1, level, i + 1) for i, level in enumerate(levels[:-1])],
        "id int, genre string, n int",
    )
    wide_df = reshaping.pivot_wide(df, ["id"], "genre", "n", levels)
    assert wide_df.columns == [
        "id",
        "genre_poesia",
        "genre_poesia_2",
        "genre_poesia_2_2",
        "genre_a_b_c",
        "genre_level",
    ]
    assert collect_sorted_rows(wide_df) == [(1, 1, 2, 3, 4, 0)]


def test_collect_levels_raises_instead_of_truncating(spark):
    with pytest.raises(TooManyValuesError):
        reshaping.collect_levels(spark.range(11), "id", limit=10)
