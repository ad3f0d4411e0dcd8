"""Reading numbers written as text, strictly enough to reject junk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Special floating-point words that a number field may hold.
SPECIAL_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"
WHITE_SPACE = " \t\n\r\v\f"


def trimmed(text: Column) -> Column:
    """Text without white space of any kind around it."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_decimal(text: Column, allow_special: bool = True) -> Column:
    """Text to double; NULL unless it is a decimal number.

    Surrounding white space is ignored.  With ``allow_special`` the words
    NaN and Infinity give those values, as a lenient double parser would;
    without it they give NULL.  Text such as ``-``, ``12,5`` or ``n/a`` is
    NULL.
    """
    t = trimmed(text)
    ok = t.rlike(DECIMAL_PATTERN)
    if allow_special:
        ok = ok | t.rlike(SPECIAL_PATTERN)
    return F.when(ok, t.try_cast("double"))


def truncate_to_int(value: Column) -> Column:
    """Double to int, truncated toward zero; NULL for NaN, infinities and overflow."""
    return value.try_cast("int")


def finite(value: Column) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
