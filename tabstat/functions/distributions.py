"""Tail probabilities and quantiles of the normal, Student's t, chi-square, F and beta distributions.

Special functions come from Apache Commons Math, which ships with Spark. They are called via reflection and
are intended for aggregated rows. The normal quantile is evaluated per row, so it uses plain polynomials.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabstat.functions.expressions import polynomial, quote

MIN_P_VALUE = 1e-12

# Above this many denominator degrees of freedom, the limiting distributions of t and F are more accurate than
# direct evaluation in double precision.
_LARGE_DF = 1e9

# Numerators and denominators of the normal quantile, constant term first (Wichura 1988, algorithm AS 241).
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        0.022723844989269185,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.6897673349851,
        0.14810397642748007,
        0.015198666563616457,
        5.4759380849953449e-4,
        1.0507500716444168e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011038,
        5.4637849111641144,
        1.7848265399172913,
        0.29656057182850489,
        0.026532189526576123,
        1.2426609473880784e-3,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588794,
        0.13692988092273581,
        0.014875361290850615,
        7.8686913114561326e-4,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)


def _call_special_function(class_name: str, method: str, *args: str) -> str:
    not_null_condition = " AND ".join(f"({arg}) IS NOT NULL" for arg in args)
    double_args = ", ".join(f"double({arg})" for arg in args)
    return f"IF({not_null_condition}, double(reflect('org.apache.commons.math3.special.{class_name}', '{method}', {double_args})), NULL)"


def _invert_cdf(cdf_at_guess: str, probability: str) -> str:
    """Bisect the unit interval to find the ``guess`` at which an increasing function equals ``probability``."""
    step = f"guess + signum(({probability}) - {cdf_at_guess}) * pow(0.5D, halving)"
    return f"aggregate(sequence(2, 64), 0.5D, (guess, halving) -> {step})"


def zero_small_p_value(p_value: str) -> str:
    """Replace p-values below ``MIN_P_VALUE`` with 0, as they are too small to be meaningful."""
    return f"transform(array({p_value}), tail -> IF(tail < {MIN_P_VALUE}, 0D, tail))[0]"


def normal_upper_p(z: str) -> str:
    """Return the upper-tail probability of the standard normal distribution at ``z``."""
    return zero_small_p_value(
        f"{_call_special_function('Erf', 'erfc', f'({z}) / sqrt(2)')} / 2"
    )


def normal_two_sided_p(z: str) -> str:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return zero_small_p_value(
        _call_special_function("Erf", "erfc", f"abs({z}) / sqrt(2)")
    )


def chi_square_p(statistic: str, dof: str) -> str:
    """Return the upper-tail probability of the chi-square distribution, or null for zero degrees of freedom."""
    return zero_small_p_value(
        _call_special_function(
            "Gamma", "regularizedGammaQ", f"nullif({dof}, 0) / 2", f"({statistic}) / 2"
        )
    )


def f_p(statistic: str, dof1: str, dof2: str) -> str:
    """Return the upper-tail probability of the F distribution."""
    beta_x = f"try_divide({dof2}, ({dof2}) + ({dof1}) * ({statistic}))"
    tail = zero_small_p_value(
        _call_special_function(
            "Beta", "regularizedBeta", beta_x, f"({dof2}) / 2", f"({dof1}) / 2"
        )
    )
    return f"IF(({dof2}) > {_LARGE_DF}D, {chi_square_p(f'({dof1}) * ({statistic})', dof1)}, {tail})"


def student_two_sided_p(t: str, dof: str) -> str:
    """Return the two-sided p-value of ``t`` under Student's t-distribution."""
    return f_p(f"pow({t}, 2)", "1", dof)


def binomial_upper_p(successes: str, trials: str, success_prob: str) -> str:
    """Return the binomial upper-tail probability ``P(X >= successes)``."""
    tail = _call_special_function(
        "Beta",
        "regularizedBeta",
        success_prob,
        successes,
        f"({trials}) - ({successes}) + 1",
    )
    return f"IF(({successes}) = 0, nvl2({success_prob}, 1D, NULL), {zero_small_p_value(tail)})"


def beta_quantile(probability: str, a: str, b: str) -> str:
    """Return the quantile of the beta distribution with shape parameters ``a`` and ``b``."""
    return _invert_cdf(
        _call_special_function("Beta", "regularizedBeta", "guess", a, b), probability
    )


def student_critical_value(confidence_level: float, dof: str) -> str:
    """Return the two-sided critical value of Student's t-distribution at ``confidence_level``."""
    dof = f"IF(({dof}) > {_LARGE_DF}D, {_LARGE_DF}D, nullif({dof}, 0))"
    return f"sqrt({dof} / (1 / {beta_quantile(f'{confidence_level}D', '0.5D', f'{dof} / 2')} - 1))"


def chi_square_quantile(probability: str, dof: str) -> str:
    """Return the quantile of the chi-square distribution."""
    cdf = _call_special_function(
        "Gamma", "regularizedGammaP", f"({dof}) / 2", "guess / (1 - guess) / 2"
    )
    return f"(1 / (1 / {_invert_cdf(cdf, probability)} - 1))"


def with_normal_quantile(df: DataFrame, probability: str, output_col: str) -> DataFrame:
    """Add a column with the standard normal quantile at ``probability``, accurate to double precision."""

    def build_rational_expr(coefficients: Sequence[Sequence[float]], x: str) -> str:
        return " / ".join(
            polynomial(poly_coefficients, x) for poly_coefficients in coefficients
        )

    return df.selectExpr(
        "*",
        f"double({probability}) AS _p",
        "0.180625D - pow(_p - 0.5D, 2) AS _centre",
        "sqrt(-ln(least(_p, 1 - _p))) AS _tail",
        f"""CASE WHEN _centre >= 0 THEN (_p - 0.5D) * {build_rational_expr(_CENTRAL_COEFFICIENTS, "_centre")}
                 WHEN _tail <= 5 THEN signum(_p - 0.5D) * {build_rational_expr(_NEAR_TAIL_COEFFICIENTS, "_tail - 1.6D")}
                 ELSE signum(_p - 0.5D) * {build_rational_expr(_FAR_TAIL_COEFFICIENTS, "_tail - 5")} END AS {quote(output_col)}""",
    ).drop("_p", "_centre", "_tail")
