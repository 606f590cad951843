"""Mixed-locale number text to doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import strip_ws

# A plain decimal number: optional sign, digits with at most one '.', at least one
# digit, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_text_of_stripped(s: Column) -> Column:
    """``number_text`` for a column already stripped of edge white space."""
    has_comma = F.instr(s, ",") > 0
    has_dot = F.instr(s, ".") > 0
    comma_last = s.rlike(",[^.]*$")
    unified = (
        F.when(has_comma & has_dot & comma_last, F.translate(F.translate(s, ".", ""), ",", "."))
        .when(has_comma & has_dot, F.translate(s, ",", ""))
        .when(has_comma, F.translate(s, ",", "."))
        .otherwise(s)
    )
    return F.when(unified.rlike(NUMBER_PATTERN), unified)


def number_text(c: Column) -> Column:
    """Decimal text with '.' as the mark, or null when the value is not a number.

    With both ',' and '.', whichever comes last is the decimal mark and the other
    is removed everywhere; a lone ',' is a decimal mark.  Blank, 'nan' and 'none'
    (any case) are not numbers, and neither is anything outside ``NUMBER_PATTERN``.
    """
    return number_text_of_stripped(strip_ws(c.cast("string")))


def to_number(c: Column) -> Column:
    """The double a mixed-locale text stands for, or null."""
    return number_text(c).cast("double")
