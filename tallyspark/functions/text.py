"""Text helpers shared by the standardisation functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# White space as Python's str.strip() sees it: ASCII blanks, the information
# separators 0x1C-0x1F, NEL, no-break space and the Unicode space characters.
WS_CLASS = (
    r"[\t\n\x0B\f\r \x1C-\x1F\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)
# The same characters as a plain set, for trimming without a regular expression.
WS_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove white space (tabs and no-break spaces included) at both ends."""
    return F.btrim(c, F.lit(WS_CHARS))


def is_digits(s: Column) -> Column:
    """True for a non-empty text of ASCII digits only (no regular expression)."""
    return (F.length(s) > 0) & (F.translate(s, "0123456789", "") == "")


def as_text(c: Column, data_type=None) -> Column:
    """Render a column as text.

    Whole doubles print without a fraction (``81.0`` → ``81``) so codes read from
    numeric spreadsheet cells keep their spelling; other types use Spark's cast.
    """
    if data_type is None or isinstance(data_type, StringType):
        return c.cast("string")
    if isinstance(data_type, (DoubleType, FloatType)):
        whole = c.try_cast("bigint")
        return F.when(
            ~F.isnan(c) & (c == F.floor(c)) & whole.isNotNull(), whole.cast("string")
        ).otherwise(c.cast("string"))
    return c.cast("string")
