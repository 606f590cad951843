"""Pieces of tax voucher codes: type codes and zero-padded integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.numbers import NUMBER_PATTERN
from tallyspark.functions.text import is_digits, strip_ws

# Leading digits of a voucher type text, followed by optional spaces and then '-'
# or the end of the text ('81 - invoice', '081', '1-invoice').
TYPE_PREFIX = r"^([0-9]+)\s*(-|$)"


def type_code_text(voucher_type: Column) -> Column:
    """Three-digit type code from a voucher type text, or null when none is found."""
    digits = F.regexp_extract(voucher_type.cast("string"), TYPE_PREFIX, 1)
    code = F.when(digits != "", digits).try_cast("bigint")
    plain = code.cast("string")
    return F.when(F.length(plain) < 3, F.lpad(plain, 3, "0")).otherwise(plain)


def short_digits(s: Column) -> Column:
    """True for a stripped text of up to 15 digits, which needs no reading as a number."""
    return is_digits(s) & (F.length(s) <= 15)


def decimal_text(s: Column) -> Column:
    """A stripped text with '.' as the mark, or null when it is not a number."""
    t = F.translate(s, ",", ".")
    return F.when(t.rlike(NUMBER_PATTERN), t)


def integer_text_of_parts(s: Column, t: Column, d: Column) -> Column:
    """The whole part of a number as text, from its stripped text, ``decimal_text`` and double.

    Null when it is not a finite number.  ``t`` and ``d`` are not read for ``short_digits``.
    """
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    small = d.try_cast("bigint")
    # Doubles hold whole numbers exactly up to 2**53; longer ones are read as decimals.
    exact = F.regexp_replace(t, r"\.[0-9]*$", "").try_cast("decimal(38,0)")
    big = F.coalesce(exact, d.try_cast("decimal(38,0)"))
    return (
        F.when(short_digits(s), F.coalesce(F.nullif(F.ltrim(s, F.lit("0")), F.lit("")), F.lit("0")))
        .when(finite, F.when(F.abs(d) < 2.0 ** 53, small.cast("string")).otherwise(big.cast("string")))
    )


def _integer_text(c: Column) -> Column:
    s = strip_ws(c.cast("string"))
    t = decimal_text(s)
    return integer_text_of_parts(s, t, t.cast("double"))


def readable_integer(c: Column) -> Column:
    """True when the value reads as a number after ',' becomes '.'."""
    return _integer_text(c).isNotNull()


def padded_integer(c: Column, width: int) -> Column:
    """The value truncated toward zero and zero-padded to ``width``; zeros if unreadable.

    A longer integer is never cut, and a negative one keeps '-' first ('-005').
    """
    return padded_text(_integer_text(c), width)


def padded_text(text: Column, width: int) -> Column:
    """``padded_integer`` for the text of an integer, or null."""
    negative = text.startswith("-")
    digits = F.when(negative, F.substring(text, 2, 1 << 30)).otherwise(text)
    signed = (
        F.when(negative & (F.length(digits) >= width - 1), text)
        .when(negative, F.concat(F.lit("-"), F.lpad(digits, width - 1, "0")))
        .when(F.length(digits) >= width, digits)
        .otherwise(F.lpad(digits, width, "0"))
    )
    return F.coalesce(signed, F.lit("0" * width))
