"""Canonical key text, so one value written in several formats compares equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import is_digits


def canonical_number(num_text: Column, trimmed: Column, digits: int = 15) -> Column:
    """Plain text of a number given its decimal text (see ``number_text``).

    A whole value prints as an integer without leading zeros (sign only when
    negative); a whole value outside the 64-bit range keeps ``trimmed``; a
    fraction is rounded to ``digits`` significant digits and printed in plain
    decimal notation without trailing zeros.  Null when ``num_text`` is null.
    """
    d = num_text.cast("double")
    whole = F.rint(d) == d
    # Doubles hold whole numbers exactly up to 2**53; longer ones are read as decimals.
    as_long = F.when(F.abs(d) < 2.0 ** 53, d.try_cast("bigint")).otherwise(
        num_text.try_cast("decimal(38,0)").try_cast("bigint"))
    rounded = F.format_string(f"%.{digits}g", d)
    plain = F.when(F.abs(d) >= 1, rounded.try_cast("decimal(38,18)")).otherwise(
        rounded.try_cast("decimal(38,37)")
    )
    fraction = F.regexp_replace(plain.cast("string"), r"\.?0+$", "")
    return (
        F.when(num_text.isNull(), F.lit(None).cast("string"))
        .when(whole & as_long.isNotNull(), as_long.cast("string"))
        .when(whole, trimmed)
        .otherwise(fraction)
    )


def key_text_of_parts(s: Column, num_text: Column, day: Column, digits: int = 15) -> Column:
    """Canonical key from the stripped text, its number text and its day.

    Null is ''; a digit-only text loses only its leading zeros and is never
    rounded; a number prints canonically; a day prints as yyyy-MM-dd; anything
    else is the stripped text, case kept.
    """
    return (
        F.when(s.isNull(), F.lit(""))
        .when(is_digits(s), F.coalesce(F.nullif(F.ltrim(s, F.lit("0")), F.lit("")), F.lit("0")))
        .when(num_text.isNotNull(), canonical_number(num_text, s, digits))
        .when(day.isNotNull(), F.date_format(day, "yyyy-MM-dd"))
        .otherwise(s)
    )


def id_text_of_parts(s: Column, num_text: Column, day: Column, digits: int = 15) -> Column:
    """ID form from the stripped text, its number text and its day.

    Hyphens and spaces are removed when only ASCII digits remain, keeping leading
    zeros; otherwise a day prints as yyyy-MM-dd, a number canonically and anything
    else as the stripped text (dots kept).  Null is ''.
    """
    packed = F.translate(s, "- ", "")
    return (
        F.when(s.isNull(), F.lit(""))
        .when(is_digits(packed), packed)
        .when(day.isNotNull(), F.date_format(day, "yyyy-MM-dd"))
        .when(num_text.isNotNull(), key_text_of_parts(s, num_text, day, digits))
        .otherwise(s)
    )
