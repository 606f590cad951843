"""Conditional value updates that keep every row."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.staged import _tmp
from tallyspark.operators.rules import Rule, apply_operation, check_operation, check_rule, rule_mask
from tallyspark.operators.types import schema_types


@dataclass(frozen=True)
class Update:
    """Where ``when`` holds, apply ``op`` (negate, multiply, add, subtract, divide) to ``target``."""

    when: Rule
    target: str
    op: str = "negate"
    operand: float | None = None


def apply_updates(
    df: DataFrame,
    updates: Iterable[Update],
    types: dict[str, str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Apply updates in order; each sees the values left by the earlier ones.

    Rows an update does not select keep their value; no row is removed.  Division
    by zero or a missing operand leaves values unchanged.
    """
    updates = list(updates)
    usable = []
    for u in updates:
        reason = check_rule(u.when, df.columns) or check_operation(
            u.target, u.op, u.operand, df.columns
        )
        if reason is None:
            usable.append(u)
        elif strict:
            raise ValueError(reason)
    types = {**schema_types(df), **(types or {})}
    original = df.columns
    for u in usable:
        flag = _tmp("update")
        df2, m = rule_mask(df, u.when, types, strict)
        df = df2.withColumn(flag, m).select(*original, flag)
        df = apply_operation(df, F.col(flag), u.target, u.op, u.operand).drop(flag)
    return df.select(*original)
