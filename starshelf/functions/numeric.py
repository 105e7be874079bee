"""Numeric expressions for scores and for factor vectors stored in array columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores equal to this many decimal places count as ties, so summation order cannot affect ranking.
TIE_DECIMALS = 9


def dot_product(left: str, right: str, size: int) -> Column:
    """Return the double-precision dot product of two array columns, unrolled to stay in whole-stage codegen."""
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(size))
    )


def squared_distance(left: str, right: str, size: int) -> Column:
    return F.expr(
        " + ".join(f"pow(double({left}[{i}]) - {right}[{i}], 2)" for i in range(size))
    )


def rounded_sort_key(score: Column, decimals: int = TIE_DECIMALS) -> Column:
    """Return a sort key equivalent to rounding the score to ``decimals``, avoiding slow decimal arithmetic."""
    return F.rint(score * 10.0**decimals)


def power_of_ten_floor(count: Column) -> Column:
    """Round a positive integer down to a power of ten. Counts digits to avoid floating-point error."""
    return F.rpad(F.lit("1"), F.length(count.cast("string")), "0").cast("bigint")


def array_literal(values: Iterable[float], sql_type: str) -> Column:
    """Build an array literal in a single JVM call, regardless of its length."""
    return F.expr(f"array({', '.join(map(repr, values))})").cast(f"array<{sql_type}>")


def sum_counts(counts: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(counts), F.lit(0))
