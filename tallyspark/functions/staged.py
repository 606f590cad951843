"""DataFrame helpers that add standardised columns in small projections.

Standardising a value takes several regular expressions, and a key needs the
number, the day and the stripped text of the same input.  Written as one nested
expression the generated code outgrows the JVM's method limit and Spark falls
back to slow interpretation.  These helpers add each intermediate result as its
own column; Spark keeps those projections apart because the costly expressions
are read more than once, so each stays inside whole-stage code generation.  The
helper columns are dropped again before returning.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import date_shape_of_stripped, moment_of_shape
from tallyspark.functions.keys import id_text_of_parts, key_text_of_parts
from tallyspark.functions.numbers import number_text_of_stripped
from tallyspark.functions.text import is_digits, strip_ws
from tallyspark.functions.vouchers import decimal_text, integer_text_of_parts, short_digits

_counter = itertools.count()


def _tmp(tag: str) -> str:
    return f"__tally_{tag}_{next(_counter)}"


def _src(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fenced(df: DataFrame, out: str, value: Column, drop=()) -> DataFrame:
    """Add ``out`` = ``value`` behind a generator, so the optimizer treats it as data.

    Spark substitutes a projected expression wherever a later filter or join
    condition reads the column, copying the whole standardisation into the
    condition and evaluating it twice.  A column produced by ``explode`` of a
    one-element array is generated output: conditions on it stay above the
    generator and read the computed value.  The value itself is computed in a
    projection below the generator: projections are always compiled, generators only
    inside whole-stage code generation.  One row comes out per input row.
    """
    computed = _tmp("value")
    keep = [F.col(f"`{c}`") for c in df.columns if c != out and c not in set(drop)]
    df = df.select(*keep, value.alias(computed))
    return df.select(*keep, F.explode(F.array(F.col(computed))).alias(out))


class _Parts:
    """Stripped text, number text and date shape of one input, as helper columns."""

    def __init__(self, df: DataFrame, src: str | Column, need_number=True, need_day=True,
                 day_first=True):
        self.day_first = day_first
        self.s, self.n, self.t = _tmp("s"), _tmp("n"), _tmp("t")
        df = df.withColumn(self.s, strip_ws(_src(src).cast("string")))
        s = F.col(self.s)
        cols = {}
        if need_number:
            cols[self.n] = number_text_of_stripped(s)
        if need_day:
            cols[self.t] = date_shape_of_stripped(s)
        self.df = df.withColumns(cols) if cols else df
        self.helpers = [self.s] + ([self.n] if need_number else []) + (
            [self.t] if need_day else []
        )

    @property
    def text(self) -> Column:
        return F.col(self.s)

    @property
    def number(self) -> Column:
        return F.col(self.n)

    @property
    def moment(self) -> Column:
        return moment_of_shape(F.col(self.t), self.day_first)

    @property
    def day(self) -> Column:
        return self.moment.cast("date")


def add_number(df: DataFrame, out: str, src: str | Column) -> DataFrame:
    """Add ``out``: the double a mixed-locale number text stands for, or null."""
    p = _Parts(df, src, need_day=False)
    return fenced(p.df, out, p.number.cast("double"), p.helpers)


def add_day(df: DataFrame, out: str, src: str | Column, day_first: bool = True) -> DataFrame:
    """Add ``out``: the calendar day of a date text, or null."""
    p = _Parts(df, src, need_number=False, day_first=day_first)
    return fenced(p.df, out, p.day, p.helpers)


def add_moment(df: DataFrame, out: str, src: str | Column, day_first: bool = True) -> DataFrame:
    """Add ``out``: the moment of a date text with its time of day, or null."""
    p = _Parts(df, src, need_number=False, day_first=day_first)
    return fenced(p.df, out, p.moment, p.helpers)


def add_key_text(df: DataFrame, out: str, src: str | Column, digits: int = 15,
                 day_first: bool = True) -> DataFrame:
    """Add ``out``: the canonical key text of ``src`` (number, else day, else text)."""
    p = _Parts(df, src, day_first=day_first)
    day = _tmp("day")
    df = p.df.withColumn(day, p.day)
    return fenced(df, out, key_text_of_parts(p.text, p.number, F.col(day), digits),
                  [*p.helpers, day])


def add_id_text(df: DataFrame, out: str, src: str | Column, digits: int = 15,
                day_first: bool = True) -> DataFrame:
    """Add ``out``: the ID form of ``src`` (digits without '-' and ' ', else day, ...)."""
    p = _Parts(df, src, day_first=day_first)
    day = _tmp("day")
    df = p.df.withColumn(day, p.day)
    return fenced(df, out, id_text_of_parts(p.text, p.number, F.col(day), digits),
                  [*p.helpers, day])


def add_canonical(df: DataFrame, out: str, src: str | Column, id_mode: bool, digits: int = 15,
                  day_first: bool = True) -> DataFrame:
    """Add the ID form when ``id_mode`` is set, else the canonical key text."""
    return (add_id_text if id_mode else add_key_text)(df, out, src, digits, day_first)


def add_values_differ(df: DataFrame, out: str, a: str | Column, b: str | Column,
                      day_first: bool = True) -> DataFrame:
    """Add ``out``: True when ``a`` and ``b`` differ beyond formatting; never null.

    Null counts as ''.  Equal trimmed texts are equal; otherwise two numbers are
    compared as doubles with no tolerance, two days as days, and anything else
    differs.  The test is symmetric.
    """
    pa = _Parts(df, F.coalesce(_src(a).cast("string"), F.lit("")), day_first=day_first)
    pb = _Parts(pa.df, F.coalesce(_src(b).cast("string"), F.lit("")), day_first=day_first)
    days = {_tmp("da"): pa.day, _tmp("db"): pb.day}
    df2 = pb.df.withColumns(days)
    (dan, dbn) = list(days)
    na, nb = pa.number.cast("double"), pb.number.cast("double")
    da, db = F.col(dan), F.col(dbn)
    flag = (
        F.when(pa.text == pb.text, F.lit(False))
        .when(na.isNotNull() & nb.isNotNull(), na != nb)
        .when(da.isNotNull() & db.isNotNull(), da != db)
        .otherwise(F.lit(True))
    )
    return fenced(df2, out, flag, [*pa.helpers, *pb.helpers, dan, dbn])


def add_id_differ(df: DataFrame, out: str, a: str | Column, b: str | Column,
                  day_first: bool = True) -> DataFrame:
    """Add ``out``: True when the ID forms of ``a`` and ``b`` differ (null is '')."""
    ta, tb = _tmp("ida"), _tmp("idb")
    df = add_id_text(df, ta, a, day_first=day_first)
    df = add_id_text(df, tb, b, day_first=day_first)
    return fenced(df, out, F.col(ta) != F.col(tb), [ta, tb])


def add_canonicals(df: DataFrame, specs: list[tuple[str, str | Column, bool]],
                   digits: int = 15, day_first: bool = True) -> DataFrame:
    """Add several canonical key columns at once: ``specs`` holds (out, src, id_mode).

    The same stages as ``add_canonical`` run for all columns together, so a table
    with several keys needs four projections and one generator in total.
    """
    if not specs:
        return df
    names = [(out, _tmp("s"), _tmp("n"), _tmp("t"), _tmp("day")) for out, _, _ in specs]
    df = df.withColumns({s: strip_ws(_src(src).cast("string"))
                         for (out, src, _), (_, s, _n, _t, _d) in zip(specs, names)})
    parts = {}
    for (_, _, id_mode), (_, s, n, t, _) in zip(specs, names):
        # Digits are their own key, so they need not be read as a number or a day.
        other = ~is_digits(F.translate(F.col(s), "- ", "") if id_mode else F.col(s))
        parts[n] = F.when(other, number_text_of_stripped(F.col(s)))
        parts[t] = F.when(other, date_shape_of_stripped(F.col(s)))
    df = df.withColumns(parts)
    df = df.withColumns({d: moment_of_shape(F.col(t), day_first).cast("date") for _, _, _, t, d in names})
    values = []
    for (out, _, id_mode), (_, s, n, _, d) in zip(specs, names):
        build = id_text_of_parts if id_mode else key_text_of_parts
        values.append(build(F.col(s), F.col(n), F.col(d), digits))
    helpers = {h for entry in names for h in entry[1:]}
    outs = {out for out, _, _ in specs}
    keep = [F.col(f"`{c}`") for c in df.columns if c not in helpers and c not in outs]
    fence, computed = _tmp("fence"), [_tmp("value") for _ in specs]
    df = df.select(*keep, *[value.alias(c) for value, c in zip(values, computed)])
    struct = F.struct(*[F.col(c).alias(out) for c, (out, _, _) in zip(computed, specs)])
    fenced_df = df.select(*keep, F.explode(F.array(struct)).alias(fence))
    return fenced_df.select(*keep_names(fenced_df, fence), *[F.col(f"{fence}.`{o}`").alias(o)
                                                             for o, _, _ in specs])


def add_integer_texts(df: DataFrame, specs: list[tuple[str, str | Column]]) -> DataFrame:
    """Add, for each (out, src), the whole part of a number as text; null if unreadable."""
    names = [(out, _tmp("s"), _tmp("t"), _tmp("d")) for out, _ in specs]
    df = df.withColumns({s: strip_ws(_src(src).cast("string")) for (_, src), (_, s, _t, _d) in zip(specs, names)})
    df = df.withColumns({t: F.when(~short_digits(F.col(s)), decimal_text(F.col(s))) for _, s, t, _ in names})
    df = df.withColumns({d: F.col(t).cast("double") for _, _, t, d in names})
    df = df.withColumns({out: integer_text_of_parts(F.col(s), F.col(t), F.col(d)) for out, s, t, d in names})
    return df.drop(*[helper for entry in names for helper in entry[1:]])


def keep_names(df: DataFrame, drop: str) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns if c != drop]
