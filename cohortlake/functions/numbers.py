"""Guarded number parsing: junk gives NULL instead of failing the job.

Spark's casts accept forms such as ``1d`` or ``0x1p3`` that a plain decimal
reader refuses, so each cast sits behind a regular expression that admits only
an optional sign, ASCII digits, an optional fraction and exponent, and
surrounding white space.

Most cells are plain ASCII numbers. A cell made only of digits, '.', signs and
'e'/'E' (integers: digits and signs) skips the expression: over that alphabet
the cast accepts exactly the forms the expression admits, and refuses the
rest ('1.2.3', '+-1', 'e5'), so both ways give the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_RE = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
_INTEGER_RE = r"(?U)^\s*([+-]?[0-9]+)\s*\z"


def _plain_decimal(c: Column) -> Column:
    return c.rlike(r"\A[0-9.+eE-]*\z")


def _plain_integer(c: Column) -> Column:
    return c.rlike(r"\A[0-9+-]*\z")


def to_double(c: Column) -> Column:
    """A decimal number as double; NULL for blank, '.', or any other text."""
    return F.when(_plain_decimal(c), c.try_cast("double")).otherwise(
        F.regexp_extract(c, _DECIMAL_RE, 1).try_cast("double"))


def is_integer(c: Column) -> Column:
    """True when the text is a whole number of any size."""
    digits = F.when(c.startswith("+") | c.startswith("-"), c.substr(F.lit(2), F.length(c)))
    digits = F.coalesce(digits, c)
    plain = (F.length(digits) > 0) & (F.translate(digits, "0123456789", "") == "")
    return F.coalesce(F.when(_plain_integer(c), plain).otherwise(c.rlike(_INTEGER_RE)),
                      F.lit(False))


def to_long(c: Column) -> Column:
    """A whole number as bigint; NULL when not an integer or beyond 64 bits."""
    return F.when(_plain_integer(c), c.try_cast("bigint")).otherwise(
        F.regexp_extract(c, _INTEGER_RE, 1).try_cast("bigint"))


def to_int(c: Column) -> Column:
    """A whole number as int; NULL when not an integer or beyond 32 bits."""
    return F.when(_plain_integer(c), c.try_cast("int")).otherwise(
        F.regexp_extract(c, _INTEGER_RE, 1).try_cast("int"))


def fraction(x: Column) -> Column:
    """Read a value above 1 as a percent; values up to 1 are kept."""
    return F.when(x > 1.0, x / 100.0).otherwise(x)
