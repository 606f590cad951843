"""Rename table B's mapped columns to table A's names before reconciling."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quoted column name, so dotted names such as 'Pepito.1' resolve."""
    return "`" + name.replace("`", "``") + "`"


def check_mappings(a_columns: Iterable[str], b_columns: Iterable[str],
                   mappings: Iterable[tuple[str, str]]) -> None:
    """Raise ``ValueError`` when a mapping names an absent column or repeats an A column."""
    a_columns, b_columns = list(a_columns), list(b_columns)
    seen = set()
    for a_name, b_name in mappings:
        if a_name not in a_columns:
            raise ValueError(f"column {a_name!r} is not in table A")
        if b_name not in b_columns:
            raise ValueError(f"column {b_name!r} is not in table B")
        if a_name in seen:
            raise ValueError(f"column {a_name!r} of table A is mapped twice")
        seen.add(a_name)


def align_columns(b: DataFrame, mappings: Iterable[tuple[str, str]],
                  a_columns: Iterable[str] | None = None) -> DataFrame:
    """B with each mapped column renamed to its A name; other columns unchanged.

    ``mappings`` holds (A name, B name) pairs.  An unmapped B column whose name
    equals a mapped A name is dropped first, as it would clash.  A B column mapped
    twice yields one column per mapping.  Column order follows B.
    """
    mappings = list(mappings)
    if a_columns is not None:
        check_mappings(a_columns, b.columns, mappings)
    else:
        for _, b_name in mappings:
            if b_name not in b.columns:
                raise ValueError(f"column {b_name!r} is not in table B")
    targets = {a_name for a_name, _ in mappings}
    by_b: dict[str, list[str]] = {}
    for a_name, b_name in mappings:
        by_b.setdefault(b_name, []).append(a_name)
    out = []
    for name in b.columns:
        if name in by_b:
            out.extend(F.col(quoted(name)).alias(a_name) for a_name in by_b[name])
        elif name in targets:
            continue
        else:
            out.append(F.col(quoted(name)))
    return b.select(*out)
