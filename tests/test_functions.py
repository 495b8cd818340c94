"""Tests for scalar SQL expressions."""

import numpy as np
import pytest

from tabstat.frames import (
    derive,
    evaluate_expression,
    create_local_dataframe,
    select_columns,
)
from tabstat.functions import distributions, expressions, hashing, scalars
from tests import brute_force
from tests.support import collect_sorted_rows, to_pandas


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (distributions.student_two_sided_p("1.55", "121"), 0.123753),
        (distributions.student_two_sided_p("1.959964", "1e12"), 0.05),
        (distributions.normal_two_sided_p("-1.959964"), 0.05),
        (distributions.normal_upper_p("-1.644854"), 0.95),
        (distributions.chi_square_p("7.814728", "3"), 0.05),
        (distributions.f_p("4.102821", "2", "10"), 0.05),
        (distributions.f_p("0", "2", "10"), 1),
        (distributions.student_critical_value(0.95, "1"), 12.706205),
        (distributions.student_critical_value(0.95, "10"), 2.228139),
        (distributions.student_critical_value(0.95, "1000000000000"), 1.959964),
        (distributions.chi_square_quantile("0.975D", "8"), 17.534546),
        (distributions.beta_quantile("0.025D", "5", "6"), 0.187086),
        (
            distributions.beta_quantile("0.025D", "5e11", "5e11"),
            0.5 - 1.959964 * 0.5e-6,
        ),
    ],
    ids=lambda value: f"{value:.4}" if isinstance(value, float) else "",
)
def test_distributions_match_published_tables(spark, expression, expected):
    assert evaluate_expression(spark, expression) == pytest.approx(expected, abs=6e-7)


def test_p_values_are_zero_when_negligible_and_null_when_undefined(spark):
    assert evaluate_expression(spark, distributions.chi_square_p("1e9", "3")) == 0
    assert evaluate_expression(
        spark, distributions.normal_two_sided_p("7")
    ) == pytest.approx(2.56e-12, rel=1e-3)
    assert evaluate_expression(spark, distributions.normal_two_sided_p("8")) == 0
    assert evaluate_expression(spark, distributions.chi_square_p("1", "0")) is None
    assert (
        evaluate_expression(
            spark, distributions.student_two_sided_p("double(NULL)", "5")
        )
        is None
    )


def test_normal_quantile_in_all_three_approximation_ranges(spark):
    probabilities = [1e-30, 1e-11, 0.01, 0.075, 0.3, 0.5, 0.925, 0.999999]
    df = create_local_dataframe(
        spark, [(p,) for p in [*probabilities, None]], "p double"
    )
    actual = to_pandas(distributions.with_normal_quantile(df, "p", "z"), "p").z
    np.testing.assert_allclose(
        actual, [*map(brute_force.NORMAL.inv_cdf, probabilities), np.nan], rtol=1e-14
    )


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${env:HOME}", "two\nlines", "50%_ñ"]
)
def test_string_literals_preserve_special_characters(spark, value):
    assert evaluate_expression(spark, expressions.text(value)) == value


@pytest.mark.parametrize(
    ("parser", "cases"),
    [
        (
            scalars.plain_number("v"),
            {
                " 7.5 ": 7.5,
                "2004": 2004,
                "7,5": None,
                "-1": None,
                "7\n": None,
                "7.": None,
            },
        ),
        (scalars.parse_count("v"), {"9" * 18: 10**18 - 1, "9" * 19: None, "3.0": None}),
        (
            scalars.parse("v", "int"),
            {"-3": -3, "2.0": 2, "2.5": None, "4+": None, "3000000000": None, "": None},
        ),
        (
            scalars.parse("v", "double"),
            {
                "1e3": 1000,
                ".5": 0.5,
                "NaN": None,
                "1e999": None,
                "1f": None,
                "8,5": None,
            },
        ),
        (
            f"year({scalars.parse('v', 'timestamp_ntz')})",
            {"2022-03-09 14:05:00": 2022, "2022-02-30 00:00:00": None},
        ),
    ],
    ids=["plain number", "plain count", "int", "double", "timestamp"],
)
def test_parsing(spark, parser, cases):
    parsed_df = derive(
        create_local_dataframe(spark, [(value,) for value in cases], "v string"),
        parsed=parser,
    )
    assert dict(parsed_df.collect()) == cases


def test_row_wise_expressions_handle_nulls(spark):
    df = create_local_dataframe(
        spark,
        [(2, 3, "Galería y TERRAZAS"), (None, 4, None)],
        "a int, b int, words string",
    )
    result_df = select_columns(
        df,
        [],
        total=scalars.row_sum(["a", "b"]),
        product=scalars.row_product(["a", "b"]),
        key=scalars.composite_key(["a", "b"], "--"),
        flag=scalars.indicator("a > 1"),
        terrace=scalars.keyword_flag("lower(words)", "Terraza"),
        gallery=scalars.keyword_flag("lower(words)", "galeria"),
        price=scalars.unit_price("10", scalars.standard_area("a", "b")),
    )
    assert collect_sorted_rows(result_df) == [
        (4, 4.0, None, 0, None, None, None),
        (5, 6.0, "2--3", 1, 1, 0, 4.0),
    ]


def test_hash_based_samples_are_standard_normal_and_independent(spark):
    samples_df = select_columns(
        spark.range(20_000),
        [],
        **{f"z{i}": hashing.standard_normal(1, ["id"], i) for i in range(3)},
    )
    samples_pdf = to_pandas(samples_df)
    np.testing.assert_allclose(samples_pdf.mean(), 0, atol=0.03)
    np.testing.assert_allclose(samples_pdf.cov(), np.eye(3), atol=0.03)


def test_fingerprints_are_consistent_with_row_equality(spark):
    rows = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("a", "null", 0.0),
        ("", "a", 0.0),
    ]
    df = create_local_dataframe(spark, rows, "a string, b string, c double")
    digests = [
        bytes(row[0]) for row in df.selectExpr(hashing.fingerprint(df.schema)).collect()
    ]
    assert digests[0] == digests[1] and len(set(digests)) == 5
