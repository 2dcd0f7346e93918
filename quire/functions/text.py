"""Column expressions shared by the jobs: tokens, trimming, numbers, rounding.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a plain ``str.split()`` sees it for the ASCII range.
WS = r"[ \t\n\x0B\f\r]"
DECIMAL = r"^[ \t\n\x0B\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c) -> Column:
    """White-space separated tokens of a text column; null and blank give []."""
    return F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(r"[^ \t\n\x0B\f\r]+"), 0)


def strip(c) -> Column:
    """Remove white space (spaces, tabs, newlines) at both ends."""
    return F.regexp_replace(col_of(c), rf"^{WS}+|{WS}+$", "")


def fold_ascii(c) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col_of(c), _ASCII_UPPER, _ASCII_LOWER)


def is_blank_or_null(c) -> Column:
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def is_decimal(c) -> Column:
    return col_of(c).rlike(DECIMAL)


def parse_int(c) -> Column:
    """Decimal text truncated toward zero; blank, null or junk give null."""
    c = col_of(c)
    as_double = strip(c).try_cast("double")
    return F.when(is_decimal(c), as_double.try_cast("bigint"))


def is_bad_number(c) -> Column:
    """Non-empty text that is not a decimal number."""
    c = col_of(c)
    return F.coalesce(~is_blank_or_null(c) & ~is_decimal(c), F.lit(False))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of integers (b > 0), free of double rounding."""
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("bigint")


def round_mean(total: Column, n: Column, digits: int) -> Column:
    """Mean ``total / n`` rounded half away from zero, computed exactly on integers."""
    scale = 10 ** digits
    q = floor_div(F.abs(total) * (2 * scale) + n, n * 2)
    return F.when(n > 0, F.signum(total) * q / F.lit(float(scale)))


def mean_floor(total: Column, n: Column) -> Column:
    """floor(total / n) on integers, null when n is 0."""
    return F.when(n > 0, floor_div(total, n))
