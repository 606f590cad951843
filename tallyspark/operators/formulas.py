"""Calculated columns evaluated strictly left to right."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Iterable, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.staged import _tmp, add_number
from tallyspark.operators.types import is_numeric_type

_OPS = ("*", "+", "-", "/")


@dataclass(frozen=True)
class Step:
    """One step: ``op`` ('*', '+', '-', '/') with a column name or a constant."""

    op: str
    operand: Union[str, float, int]


@dataclass(frozen=True)
class Formula:
    """``name = first op operand op operand ...`` with no operator precedence."""

    name: str
    first: str
    steps: tuple[Step, ...] = field(default_factory=tuple)


def _numeric(df: DataFrame, column: str) -> tuple[DataFrame, Column, str | None]:
    if is_numeric_type(df.schema[column].dataType):
        c = F.col(column).cast("double")
        return df, F.when(~F.isnan(c), c), None
    helper = _tmp("operand")
    return add_number(df, helper, column), F.col(helper), helper


def add_formulas(df: DataFrame, formulas: Iterable[Formula], strict: bool = True) -> DataFrame:
    """Add or overwrite formula columns in order; later formulas may read earlier ones.

    Operands are read as numbers (text through the number standardisation); a null
    or non-numeric operand gives null, and so does division by zero.
    """
    for f in formulas:
        problems = [c for c in [f.first] + [s.operand for s in f.steps if isinstance(s.operand, str)]
                    if c not in df.columns]
        problems += [s.op for s in f.steps if s.op not in _OPS]
        if problems:
            if strict:
                raise ValueError(f"formula {f.name!r} cannot use {problems}")
            continue
        helpers = []
        df, value, h = _numeric(df, f.first)
        helpers.append(h)
        for s in f.steps:
            if isinstance(s.operand, str):
                df, operand, h = _numeric(df, s.operand)
                helpers.append(h)
            else:
                operand = F.lit(float(s.operand))
            if s.op == "*":
                value = value * operand
            elif s.op == "+":
                value = value + operand
            elif s.op == "-":
                value = value - operand
            else:
                value = F.when(operand != 0, F.try_divide(value, operand))
            # Stage each step so long chains stay small in generated code.
            stage = _tmp("step")
            df = df.withColumn(stage, value)
            helpers.append(stage)
            value = F.col(stage)
        df = df.withColumn(f.name, value + F.lit(0.0))
        df = df.drop(*[h for h in helpers if h])
    return df
