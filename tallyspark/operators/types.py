"""Logical column types (int, float, date, str) and typed views of columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

LOGICAL_TYPES = ("int", "float", "date", "str")

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)
_TEMPORAL = (DateType, TimestampType, TimestampNTZType)


def native_type(data_type: DataType) -> str | None:
    """Logical type fixed by a native Spark type, or None for text and others."""
    if isinstance(data_type, _INTEGRAL):
        return "int"
    if isinstance(data_type, _FRACTIONAL):
        return "float"
    if isinstance(data_type, _TEMPORAL):
        return "date"
    return None


def schema_types(df: DataFrame) -> dict[str, str]:
    """Logical types from the schema alone: native types, everything else 'str'."""
    return {f.name: native_type(f.dataType) or "str" for f in df.schema.fields}


def is_numeric_type(data_type: DataType) -> bool:
    return isinstance(data_type, _INTEGRAL + _FRACTIONAL)


def is_text_type(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def cast_literal(value, logical_type: str, strict: bool = True):
    """The rule literal converted to the column's logical type.

    'int' truncates toward zero ('10.9' → 10), 'float' parses a plain number and
    'date' a date or moment.  A literal that does not convert raises ``ValueError``
    when ``strict``; otherwise it is returned unchanged.
    """
    try:
        if logical_type == "int":
            if isinstance(value, str):
                value = value.strip().replace(",", ".")
            return int(float(value))
        if logical_type == "float":
            if isinstance(value, str):
                value = value.strip().replace(",", ".")
            return float(value)
        if logical_type == "date":
            return to_datetime(value)
    except (TypeError, ValueError) as err:
        if strict:
            raise ValueError(f"cannot read {value!r} as {logical_type}") from err
        return value
    return value


def to_datetime(value) -> _dt.datetime:
    """A datetime from a datetime, date or ISO / day-first text."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M",
                "%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y %H:%M:%S", "%d/%m/%Y", "%d-%m-%Y"):
        try:
            return _dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date: {value!r}")


def timestamp_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal."""
    moment = to_datetime(value)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
