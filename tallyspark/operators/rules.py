"""Row rules: predicates, filters joined by AND or OR, and per-rule transforms.

A rule names a column, a condition and up to two literals.  The literal is read as
the column's logical type, and a text column of a numeric or date type is read
through the standardisation functions before comparing, so '1.234,56' compares as
the number 1234.56.  A rule that cannot be evaluated for a row (null or unreadable
value) is false there, except ``not_equals`` and ``is_null``, which null passes.
Predicates on native columns compare the column as stored with a literal of its
own type, so Spark pushes them into the parquet scan.
Unknown conditions, missing bounds and missing columns raise ``ValueError`` before
any Spark job starts, unless ``strict=False``, which skips such rules.
"""

from __future__ import annotations

import datetime as _dt
import decimal as _decimal
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

from tallyspark.functions.staged import _tmp, add_moment, add_number
from tallyspark.operators.types import (
    cast_literal,
    is_numeric_type,
    schema_types,
    timestamp_literal,
)

CONDITIONS = (
    "equals",
    "not_equals",
    "greater",
    "less",
    "between",
    "contains",
    "starts_with",
    "ends_with",
    "is_null",
    "not_null",
    "before",
    "after",
)
_NEEDS_VALUE = {"equals", "not_equals", "greater", "less", "contains", "starts_with",
                "ends_with", "before", "after", "between"}
OPERATIONS = ("negate", "multiply", "add", "subtract", "divide")


@dataclass(frozen=True)
class Transform:
    """Arithmetic applied to ``column`` where a rule holds: negate or × + − ÷ a constant."""

    column: str
    op: str = "negate"
    operand: float | None = None


@dataclass(frozen=True)
class Rule:
    """One predicate on one column, with optional transforms for rows that meet it."""

    column: str
    condition: str
    value: Any = None
    value2: Any = None
    transforms: tuple[Transform, ...] = field(default_factory=tuple)
    regex: bool = True


def relative_day(preset: str, as_of: _dt.date | None = None) -> _dt.date:
    """The single day a relative preset stands for, relative to ``as_of`` (default today).

    'today' is as_of, 'yesterday' the day before, 'this_month' the first day of
    as_of's month and 'last_month' the first day of the month before.
    """
    day = as_of or _dt.date.today()
    if preset == "today":
        return day
    if preset == "yesterday":
        return day - _dt.timedelta(days=1)
    if preset == "this_month":
        return day.replace(day=1)
    if preset == "last_month":
        first = day.replace(day=1)
        return (first - _dt.timedelta(days=1)).replace(day=1)
    raise ValueError(f"unknown relative date {preset!r}")


def check_rule(rule: Rule, columns: Iterable[str]) -> str | None:
    """Reason why a rule cannot run, or None when it can."""
    if rule.column not in columns:
        return f"rule on unknown column {rule.column!r}"
    if rule.condition not in CONDITIONS:
        return f"unknown condition {rule.condition!r}"
    if rule.condition in _NEEDS_VALUE and rule.value is None:
        return f"condition {rule.condition!r} needs a value"
    if rule.condition == "between" and rule.value2 is None:
        return "condition 'between' needs both bounds"
    for t in rule.transforms:
        reason = check_operation(t.column, t.op, t.operand, columns)
        if reason:
            return reason
    return None


def check_operation(column: str, op: str, operand, columns: Iterable[str]) -> str | None:
    if column not in columns:
        return f"operation on unknown column {column!r}"
    if op not in OPERATIONS:
        return f"unknown operation {op!r}"
    return None


def usable_rules(rules: Iterable[Rule], columns: Iterable[str], strict: bool) -> list[Rule]:
    """Rules that can run; raise on the first unusable one when ``strict``."""
    columns = list(columns)
    kept = []
    for rule in rules:
        reason = check_rule(rule, columns)
        if reason is None:
            kept.append(rule)
        elif strict:
            raise ValueError(reason)
    return kept


def _typed_operand(df: DataFrame, column: str, logical_type: str, day_first: bool = True):
    """(df, column expression) reading ``column`` as its logical type."""
    data_type = df.schema[column].dataType
    if logical_type in ("int", "float"):
        if is_numeric_type(data_type):
            return df, F.col(column)
        name = _tmp("num")
        return add_number(df, name, column), F.col(name)
    if logical_type == "date":
        if isinstance(data_type, (TimestampNTZType,)):
            return df, F.col(column)
        if isinstance(data_type, (TimestampType, DateType)):
            return df, F.col(column).cast("timestamp_ntz")
        name = _tmp("moment")
        return add_moment(df, name, column, day_first), F.col(name)
    return df, F.col(column)


def rule_mask(df: DataFrame, rule: Rule, types: dict[str, str], strict: bool = True,
              day_first: bool = True):
    """(df with helper columns, boolean mask) for one rule; null means the rule fails."""
    logical = types.get(rule.column, "str")
    cond = rule.condition
    c_raw = F.col(rule.column)
    if cond in ("contains", "starts_with", "ends_with"):
        text = c_raw.cast("string")
        v = str(rule.value)
        if cond == "contains":
            pred = text.rlike("(?iu)" + v) if rule.regex else F.lower(text).contains(v.lower())
        elif cond == "starts_with":
            pred = text.startswith(v)
        else:
            pred = text.endswith(v)
        return df, pred
    if cond in ("is_null", "not_null"):
        missing = c_raw.isNull()
        if is_numeric_type(df.schema[rule.column].dataType):
            missing = missing | F.isnan(c_raw.cast("double"))
        return df, (missing if cond == "is_null" else ~missing)
    if cond in ("before", "after"):
        df, c = _typed_operand(df, rule.column, "date", day_first)
        lit = timestamp_literal(cast_literal(rule.value, "date", strict=True))
        pred = c < lit if cond == "before" else c > lit
        return df, pred
    df, c = _typed_operand(df, rule.column, logical, day_first)
    data_type = df.schema[rule.column].dataType
    native = logical in ("int", "float") and is_numeric_type(data_type)

    def literal(value):
        v = cast_literal(value, logical, strict)
        if logical == "date":
            return timestamp_literal(v)
        if native and isinstance(data_type, DecimalType):
            return F.lit(_decimal.Decimal(str(v)))
        return F.lit(v)

    v1 = literal(rule.value)
    if cond == "equals":
        pred = c == v1
    elif cond == "not_equals":
        return df, ~c.eqNullSafe(v1)
    elif cond == "greater":
        pred = c > v1
    elif cond == "less":
        pred = c < v1
    else:  # between
        pred = c.between(v1, literal(rule.value2))
    if native and isinstance(data_type, (DoubleType, FloatType)):
        pred = pred & ~F.isnan(c)  # NaN compares above every number in Spark
    return df, pred


def _combine(masks: list[Column], logic: str) -> Column:
    if logic.upper() == "AND":
        return reduce(lambda x, y: x & y, masks)
    if logic.upper() == "OR":
        return reduce(lambda x, y: x | y, masks)
    raise ValueError(f"logic must be AND or OR, not {logic!r}")


def apply_operation(df: DataFrame, mask: Column, column: str, op: str, operand) -> DataFrame:
    """Apply one arithmetic operation to ``column`` where ``mask`` holds.

    Text targets are read as numbers first and stay text, so unselected rows keep
    their spelling; numeric targets become doubles.  Division by zero or a missing
    operand leaves the value unchanged.  Negative zero is written as 0.
    """
    if op != "negate" and operand is None:
        return df
    if op == "divide" and float(operand) == 0.0:
        return df
    data_type = df.schema[column].dataType
    if is_numeric_type(data_type):
        x = F.col(column).cast("double")
        helper = None
    else:
        helper = _tmp("target")
        df = add_number(df, helper, column)
        x = F.col(helper)
    if op == "negate":
        y = x * F.lit(-1.0)
    elif op == "multiply":
        y = x * F.lit(float(operand))
    elif op == "add":
        y = x + F.lit(float(operand))
    elif op == "subtract":
        y = x - F.lit(float(operand))
    else:
        y = x / F.lit(float(operand))
    y = y + F.lit(0.0)
    if is_numeric_type(data_type):
        out = F.when(mask, y).otherwise(x)
    else:
        out = F.when(mask, y.cast("string")).otherwise(F.col(column))
    df = df.withColumn(column, out)
    return df.drop(helper) if helper else df


def filter_rows(
    df: DataFrame,
    rules: Iterable[Rule],
    logic: str = "AND",
    types: dict[str, str] | None = None,
    strict: bool = True,
    day_first: bool = True,
) -> DataFrame:
    """Keep rows passing every rule (AND) or any rule (OR), then run rule transforms.

    The filter sees the values as given.  Afterwards each rule, in order, is
    evaluated once on the values left by earlier rules' transforms, and its
    transforms are applied to the kept rows that meet it.  No rules keeps all rows.
    ``day_first`` is how date texts such as '03/04/2026' read.
    """
    rules = usable_rules(rules, df.columns, strict)
    if not rules:
        return df
    types = {**schema_types(df), **(types or {})}
    original = df.columns
    masks = []
    for rule in rules:
        df, m = rule_mask(df, rule, types, strict, day_first)
        masks.append(m)
    df = df.filter(_combine(masks, logic)).select(*original)
    for rule in rules:
        if not rule.transforms:
            continue
        flag = _tmp("rule")
        df2, m = rule_mask(df, rule, types, strict, day_first)
        df = df2.withColumn(flag, m).select(*original, flag)
        for t in rule.transforms:
            df = apply_operation(df, F.col(flag), t.column, t.op, t.operand)
        df = df.drop(flag)
    return df.select(*original)


def rule_flags(df: DataFrame, rules: Iterable[Rule], types: dict[str, str] | None = None,
               strict: bool = True) -> tuple[DataFrame, list[str]]:
    """Add one boolean column per rule (null where it fails); returns the frame and names."""
    rules = usable_rules(rules, df.columns, strict)
    types = {**schema_types(df), **(types or {})}
    original = df.columns
    names = []
    for rule in rules:
        name = _tmp("flag")
        df, m = rule_mask(df, rule, types, strict)
        df = df.withColumn(name, m)
        names.append(name)
    return df.select(*original, *names), names
