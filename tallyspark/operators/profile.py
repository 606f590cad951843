"""Column profiles: logical types of every column, conversions and numeric columns.

A profile is one aggregation over the whole table (every value, not a sample), so
it costs a single scan whatever the number of columns.  Native types decide
directly; text columns are tested with the number and date standardisation.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType

from tallyspark.functions.dates import date_shape_of_stripped, moment_of_shape
from tallyspark.functions.staged import _tmp, add_day, add_number
from tallyspark.functions.text import strip_ws
from tallyspark.operators.align import quoted
from tallyspark.operators.types import LOGICAL_TYPES, is_numeric_type, native_type

# Date shape: 1-4 digits, a separator, 1-2 digits, a separator, 1-4 digits; or
# 1-2 digits, a word and a four-digit year.
DATE_SHAPE = r"[0-9]{1,4}[-/.][0-9]{1,2}[-/.][0-9]{1,4}|[0-9]{1,2}\s+[\p{L}\p{N}_]+\s+[0-9]{4}"


def _text_flags(df: DataFrame, column: str):
    """(df with helpers, [all numbers, all whole, all dates, any value]) for a text column."""
    num, day = _tmp("pnum"), _tmp("pday")
    df = add_number(df, num, F.col(quoted(column)))
    df = add_day(df, day, F.col(quoted(column)))
    present = F.col(quoted(column)).isNotNull()
    n = F.col(num)
    is_date = F.col(quoted(column)).rlike(DATE_SHAPE) & F.col(day).isNotNull()
    aggs = [
        F.bool_and(F.when(present, n.isNotNull())),
        F.bool_and(F.when(present, F.rint(n) == n)),
        F.bool_and(F.when(present, is_date)),
        F.count(F.col(quoted(column))),
    ]
    return df, aggs, [num, day]


def type_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` and ``logical_type`` (int, float, date, str).

    A native integer column is 'int', floating or decimal 'float', date or
    timestamp 'date'.  A text column whose every non-null value is a number is
    'int' when all are whole, else 'float'; else 'date' when every value has a
    date shape and reads as a day; else 'str' (also when it has no values).
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    fixed = {f.name: native_type(f.dataType) or "str" for f in df.schema.fields}
    work, aggs, names = df, [], []
    for c in text_cols:
        work, col_aggs, _ = _text_flags(work, c)
        base_index = len(aggs)
        aggs.extend([a.alias(f"__p{base_index + i}") for i, a in enumerate(col_aggs)])
        names.append(c)
    entries = []
    for f in df.schema.fields:
        if f.name in names:
            i = names.index(f.name) * 4
            all_num, all_whole, all_date, filled = (F.col(f"__p{i + j}") for j in range(4))
            logical = (
                F.when(filled == 0, F.lit("str"))
                .when(F.coalesce(all_num, F.lit(False)) & F.coalesce(all_whole, F.lit(False)), F.lit("int"))
                .when(F.coalesce(all_num, F.lit(False)), F.lit("float"))
                .when(F.coalesce(all_date, F.lit(False)), F.lit("date"))
                .otherwise(F.lit("str"))
            )
        else:
            logical = F.lit(fixed[f.name])
        entries.append(F.struct(F.lit(f.name).alias("column_name"), logical.alias("logical_type")))
    if aggs:
        summary = work.agg(*aggs)
    else:
        summary = df.sparkSession.range(1)
    return summary.select(F.inline(F.array(*entries)))


def detect_types(df: DataFrame) -> dict[str, str]:
    """``type_profile`` as a {column: type} dictionary (one small row per column)."""
    return {r["column_name"]: r["logical_type"] for r in type_profile(df).collect()}


def convert_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert each column to its logical type; values that do not convert become null.

    'int' becomes long through the number standardisation (whole values only),
    'float' double, 'date' a date through the date standardisation, 'str' stays as
    stored (native values are cast to text).  No row is dropped.
    """
    for name, logical in types.items():
        if logical not in LOGICAL_TYPES:
            raise ValueError(f"unknown logical type {logical!r} for {name!r}")
        if name not in df.columns:
            raise ValueError(f"unknown column {name!r}")
    out = df
    for f in df.schema.fields:
        logical = types.get(f.name)
        c = F.col(quoted(f.name))
        if logical is None:
            continue
        if logical == "str":
            if not isinstance(f.dataType, StringType):
                out = out.withColumn(f.name, c.cast("string"))
        elif logical == "int" and isinstance(f.dataType, IntegralType):
            out = out.withColumn(f.name, c.cast("bigint"))
        elif logical in ("int", "float"):
            if is_numeric_type(f.dataType):
                value = c.cast("double")
            else:
                tmp = _tmp("conv")
                out = add_number(out, tmp, c)
                value = F.col(tmp)
            if logical == "int":
                value = F.when(F.rint(value) == value, value.try_cast("bigint"))
            out = out.withColumn(f.name, value)
            if not is_numeric_type(f.dataType):
                out = out.drop(tmp)
        else:
            if native_type(f.dataType) == "date":
                out = out.withColumn(f.name, c.cast("date"))
            else:
                tmp = _tmp("conv")
                out = add_day(out, tmp, c).withColumn(f.name, F.col(tmp)).drop(tmp)
    return out


def numeric_columns(df: DataFrame, skip: Iterable[str] = ("match_status",)) -> DataFrame:
    """One row per column usable in arithmetic (``column_name``), in schema order.

    Native integer, floating and decimal columns qualify; a text column qualifies
    when at least one value reads as a number.  Other types never qualify.
    """
    skip = set(skip)
    work, checks = df, []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if is_numeric_type(f.dataType):
            checks.append((f.name, None))
        elif isinstance(f.dataType, StringType):
            tmp = _tmp("isnum")
            work = add_number(work, tmp, F.col(quoted(f.name)))
            checks.append((f.name, tmp))
        elif isinstance(f.dataType, BinaryType):
            continue
    aggs = [F.bool_or(F.col(t).isNotNull()).alias(f"__q{i}") for i, (_, t) in enumerate(checks) if t]
    summary = work.agg(*aggs) if aggs else df.sparkSession.range(1)
    entries = []
    for i, (name, t) in enumerate(checks):
        ok = F.lit(True) if t is None else F.coalesce(F.col(f"__q{i}"), F.lit(False))
        entries.append(F.struct(F.lit(name).alias("column_name"), ok.alias("ok")))
    if not entries:
        return df.sparkSession.createDataFrame([], "column_name string")
    return summary.select(F.inline(F.array(*entries))).filter("ok").select("column_name")


def date_order_profile(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """How much the order of day and month matters in each of the date text ``columns``.

    One row per column, in one pass: column_name; readable, the values that read as a
    day; day_evident and month_evident, those with the year last whose first or second
    field exceeds 12 and so must be the day; changed, those that are another day when
    read month first.  An empty table gives zeros.
    """
    columns = list(columns)
    df = df.select(*[date_shape_of_stripped(strip_ws(F.col(quoted(c)).cast("string"))).alias(f"s{i}")
                     for i, c in enumerate(columns)])
    entries = []
    for i, name in enumerate(columns):
        shape = F.col(f"s{i}")
        day, other = (moment_of_shape(shape, day_first).cast("date") for day_first in (True, False))
        year_last = day.isNotNull() & (shape[0] == "0")
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            F.count(day).alias("readable"),
            F.count_if(year_last & (shape[1].cast("int") > 12)).alias("day_evident"),
            F.count_if(year_last & (shape[2].cast("int") > 12)).alias("month_evident"),
            F.count_if(day != other).alias("changed")))
    return df.agg(F.array(*entries).alias("profile")).select(F.inline("profile"))
