"""Mixed-format date text to days and moments, reading the day first unless told otherwise.

A text has a date shape when it matches one of the layouts below; its digit
groups are then extracted once, and the day is built from them, null when it
does not exist.  Callers that use the result more than once should stage the
shape as its own column (see ``staged``), since the day reads it several times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import strip_ws

# Optional time after the date: ' ' or 'T', H:mm, optional :ss and fraction.
_TIME = r"(?:[ T]([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]+))?)?)?$"
# Year first: yyyy-M-d or yyyy/M/d, the two separators alike.
YEAR_FIRST = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})" + _TIME
# Year last: d/M/yyyy or d-M-yyyy; the order of day and month is the reader's choice.
YEAR_LAST = r"^([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})" + _TIME


def date_shape_of_stripped(s: Column) -> Column:
    """Digit groups of a stripped date text, or null when it has no date shape.

    The array starts with '1' for year first or '0' for year last, followed by
    the three date fields and any hour, minute, second and fraction.
    """
    first = F.substring(s, 1, 1)
    maybe = (first >= "0") & (first <= "9") & ((F.instr(s, "/") > 0) | (F.instr(s, "-") > 0))
    year_first = s.rlike(r"^[0-9]{4}[-/]")
    matched = F.when(year_first, s.rlike(YEAR_FIRST)).otherwise(s.rlike(YEAR_LAST))
    marker = F.when(year_first, F.lit("1")).otherwise(F.lit("0"))
    parts = F.regexp_extract_all(s, F.lit("[0-9]+"), F.lit(0))
    return F.when(maybe & matched, F.concat(F.array(marker), parts))


def moment_of_shape(shape: Column, day_first: bool = True) -> Column:
    """Timestamp (no time zone) from ``date_shape_of_stripped``; null if impossible.

    ``day_first`` orders the first two fields of a date with the year last.  A field above
    12 can only be the day, whatever the order.
    """

    def part(i: int) -> Column:
        return F.try_element_at(shape, F.lit(i + 1)).try_cast("int")

    year_first = F.try_element_at(shape, F.lit(1)) == "1"
    first, second, third = part(1), part(2), part(3)
    year = F.when(year_first, first).otherwise(third)
    month_leads = second > 12 if day_first else first <= 12
    month = F.when(year_first, second).when(month_leads, first).otherwise(second)
    day = F.when(year_first, third).when(month_leads, second).otherwise(first)
    hour = F.coalesce(part(4), F.lit(0))
    minute = F.coalesce(part(5), F.lit(0))
    sec = F.coalesce(part(6), F.lit(0))
    frac = F.substring(F.concat(F.try_element_at(shape, F.lit(8)), F.lit("000000")), 1, 6)
    secs = (sec + F.coalesce(frac.try_cast("int"), F.lit(0)) / F.lit(1000000)).cast("decimal(16,6)")
    return F.when(shape.isNotNull(),
                  F.try_make_timestamp_ntz(year, month, day, hour, minute, secs))


def to_moment(c: Column) -> Column:
    """Timestamp (without time zone) of a date text, keeping its time of day.

    Midnight when no time is written; null when the text does not read as a date.
    """
    return moment_of_shape(date_shape_of_stripped(strip_ws(c.cast("string"))))


def to_day(c: Column) -> Column:
    """Calendar day of a date text, ignoring any time; null when not a date."""
    return to_moment(c).cast("date")
