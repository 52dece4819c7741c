"""Tail probabilities and quantiles, evaluated in the executor JVM.

Spark SQL has no built-in special functions, but it bundles Apache Commons Math, whose static
methods can be called with ``reflect``. Reflection is fast enough for tail probabilities, which are
computed once per test. The normal quantile is computed once per user, so it uses plain arithmetic
that supports codegen. Arguments are SQL expressions; a null argument returns null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numerator and denominator coefficients, lowest degree first, for the central, tail and far-tail
# regions of the normal quantile (Wichura, 1988: algorithm AS 241). Accurate to about 16 digits.
_CENTRAL_COEFFS = (
    (
        3.3871328727963665,
        133.14166789178438,
        1971.5909503065513,
        13731.69376550946,
        45921.95393154987,
        67265.7709270087,
        33430.57558358813,
        2509.0809287301227,
    ),
    (
        1.0,
        42.31333070160091,
        687.1870074920579,
        5394.196021424751,
        21213.794301586597,
        39307.89580009271,
        28729.085735721943,
        5226.495278852854,
    ),
)
_TAIL_COEFFS = (
    (
        1.4234371107496835,
        4.630337846156546,
        5.769497221460691,
        3.6478483247632045,
        1.2704582524523684,
        0.2417807251774506,
        0.022723844989269184,
        7.745450142783414e-4,
    ),
    (
        1.0,
        2.053191626637759,
        1.6763848301838038,
        0.6897673349851,
        0.14810397642748008,
        0.015198666563616457,
        5.475938084995345e-4,
        1.0507500716444169e-9,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        6.657904643501103,
        5.463784911164114,
        1.7848265399172913,
        0.29656057182850487,
        0.026532189526576124,
        0.0012426609473880784,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.599832206555888,
        0.1369298809227358,
        0.014875361290850615,
        7.868691311456133e-4,
        1.8463183175100548e-5,
        1.421511758316446e-7,
        2.0442631033899397e-15,
    ),
)


def student_two_sided(t: str, dof: str) -> Column:
    """Return P(|T| >= |t|) for Student's t-distribution with ``dof`` degrees of freedom."""
    t_squared = f"pow({t}, 2)"
    denominator = f"(({dof}) + {t_squared})"
    central_prob = _special_function_sql(
        "Beta.regularizedBeta", f"{t_squared} / {denominator}", "0.5", f"({dof}) / 2"
    )
    tail_prob = _special_function_sql(
        "Beta.regularizedBeta", f"({dof}) / {denominator}", f"({dof}) / 2", "0.5"
    )
    # Use the numerically stable form for each range: dof / (dof + t^2) is near 1 in large samples.
    return F.expr(
        f"CASE WHEN {t_squared} < 4 THEN 1 - {central_prob} ELSE {tail_prob} END"
    )


def normal_upper_tail(z: str) -> Column:
    """Return P(Z >= z) for the standard normal distribution."""
    return F.expr(_special_function_sql("Erf.erfc", f"({z}) / sqrt(2)") + " / 2")


def with_normal_quantile(df: DataFrame, output_col: str, probability: str) -> DataFrame:
    """Add the standard normal quantile (inverse CDF) of ``probability``, or null at 0 and 1.

    The polynomial argument is computed as a separate column. Inlining it in every term would
    bloat the generated code and make it many times slower.
    """
    is_central = "abs(_offset) <= 0.425D"
    is_far_tail = "_depth > 5D"
    prepared_df = df.selectExpr(
        "*",
        f"({probability}) - 0.5D AS _offset",
        f"sqrt(-ln(least({probability}, 1D - ({probability})))) AS _depth",
    )
    x_sql = f"if({is_central}, 0.180625D - _offset * _offset, _depth - if({is_far_tail}, 5D, 1.6D))"
    central_sql, tail_sql, far_tail_sql = (
        _rational_function_sql(coeffs, "_x")
        for coeffs in (_CENTRAL_COEFFS, _TAIL_COEFFS, _FAR_TAIL_COEFFS)
    )
    z_sql = f"if({is_central}, _offset * {central_sql}, sign(_offset) * if({is_far_tail}, {far_tail_sql}, {tail_sql}))"
    result_df = prepared_df.withColumn("_x", F.expr(x_sql)).withColumn(
        output_col, F.expr(z_sql)
    )
    return result_df.drop("_offset", "_depth", "_x")


def chi_square_upper_tail(statistic: str, dof: str) -> Column:
    """Return P(X >= statistic) for the chi-square distribution with ``dof`` degrees of freedom."""
    return F.expr(
        _special_function_sql(
            "Gamma.regularizedGammaQ", f"({dof}) / 2", f"({statistic}) / 2"
        )
    )


def polynomial_sql(coeffs: Sequence[float], x: str) -> str:
    """Build SQL for a polynomial in ``x`` by Horner's rule, with ``coeffs`` lowest degree first."""
    constant, *higher_coeffs = coeffs
    return (
        f"({constant}D + ({x}) * {polynomial_sql(higher_coeffs, x)})"
        if higher_coeffs
        else f"({constant}D)"
    )


def _rational_function_sql(polynomials: Sequence[Sequence[float]], x: str) -> str:
    return " / ".join(polynomial_sql(coeffs, x) for coeffs in polynomials)


def _special_function_sql(qualified_name: str, *args: str) -> str:
    class_name, method_name = qualified_name.split(".")
    all_non_null = " AND ".join(f"({arg}) IS NOT NULL" for arg in args)
    args_sql = ", ".join(f"double({arg})" for arg in args)
    call_sql = f"reflect('org.apache.commons.math3.special.{class_name}', '{method_name}', {args_sql})"
    return f"(CASE WHEN {all_non_null} THEN double({call_sql}) END)"
