"""Containment test between two texts, used by approximate keys and comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import strip_ws


def blank_text(c: Column) -> Column:
    """Stripped text with null read as ''."""
    return F.coalesce(strip_ws(c.cast("string")), F.lit(""))


def contains_match(a: Column, b: Column, min_length: int = 3) -> Column:
    """True when one trimmed text contains the other, case counting.

    When either text is shorter than ``min_length`` characters the two must be
    equal instead.  Null counts as ''.
    """
    sa, sb = blank_text(a), blank_text(b)
    short = (F.length(sa) < min_length) | (F.length(sb) < min_length)
    return F.when(short, sa == sb).otherwise((F.instr(sa, sb) > 0) | (F.instr(sb, sa) > 0))
