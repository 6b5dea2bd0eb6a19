"""Parsing of user-entered numeric settings, and overflow-safe arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.text import extract_full_match

MAX_BIGINT = 2**63 - 1
FIRST_INEXACT_DOUBLE = 2**53

# Spark's cast accepts '1d' and '0x1p3' but rejects '1_000', so validate the format first.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_NUMBER = (
    rf"\s*[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\s*"
)


def to_double(text: Column) -> Column:
    """Parse a string such as ' 7 ', '20_000' or '2.5e4' to the nearest double, or null if it is invalid."""
    return F.replace(extract_full_match(text, _NUMBER), F.lit("_")).try_cast("double")


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a double toward zero to a bigint. Magnitudes of 2^63 or more, where casts clamp, become null."""
    return F.when(F.abs(value) < float(MAX_BIGINT + 1), value.try_cast("bigint"))


def to_exact_decimal(value: Column) -> Column:
    """Widen a bigint to a decimal so that sums, and the product of any two values, stay exact."""
    return value.cast("decimal(38, 0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers and discard the remainder, without an intermediate cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < math.inf, value)


def clamp_non_negative(value: Column | str) -> Column:
    """Return the value, or 0 if it is negative or null."""
    return F.greatest(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
