"""Arithmetic and predicates on numbers and vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, sqrt, when

from polycaption.functions.columns import column, quote_identifier


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division; ``/`` casts to double and loses precision on large counts."""
    return call_function("div", dividend, lit(divisor))


def in_range(value: Column, lo: float, hi: float | None = None) -> Column:
    """Test ``lo <= value <= hi``, with no upper bound if ``hi`` is None. Nulls propagate."""
    return value >= lo if hi is None else value.between(lo, hi)


def is_finite(name: str) -> Column:
    """Test that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return expr(f"coalesce(abs({quote_identifier(name)}) < double('Infinity'), false)")


def finite_or_null(name: str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(name), column(name))


def dot_product(left: str, right: str) -> Column:
    """Compute the dot product of two array columns in double precision, summed in element order.

    Returns null if the lengths differ or any element is null, and 0 for two empty vectors.
    """
    left_sql = quote_identifier(left)
    right_sql = quote_identifier(right)
    return expr(
        f"aggregate(zip_with({left_sql}, {right_sql}, (x, y) -> double(x) * double(y)), 0D, (s, p) -> s + p)"
    )


def l2_norm(vector: str) -> Column:
    """Compute the Euclidean norm of an array column, or null if any element is null."""
    return sqrt(dot_product(vector, vector))
