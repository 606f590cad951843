"""Reconcile two tables: matched pairs, rows on one side only and differing values.

Keys pair a column of A with a column of B.  A plain key compares canonical key
text (numbers, days and text written in different formats compare equal), an ID
key compares the ID form of tax and identity numbers, and an approximate key
accepts texts where one contains the other.

Exact keys give a many-to-many match: each A row pairs with every B row of equal
key.  It is planned as a left outer join on the canonical keys and an anti join for
B's rows without partner; adaptive execution can split a key with many rows in both.
Both joins read the standardised sides, which are written to the shared folder once.
Each side carries a presence flag, and the views filter on those flags, which lets
Catalyst drop the half that a caller does not ask for.  Rows that must not match
(blank keys with ``match_blank_keys=False``) carry a further key of their own, so they
spread over all tasks.

One approximate key switches the whole match to one-to-one: walking A in order,
each row takes the first free B row, in B order, among its candidates (see
``assignment``).  Candidate keys come from the containment join, with the exact
key parts as extra equality keys.

Comparisons flag, for each matched pair, the compared columns whose values differ
beyond formatting; ``diff_columns`` names them in mapping order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.compare import blank_text, contains_match
from tallyspark.functions.staged import add_canonical, add_canonicals, add_id_differ, add_values_differ
from tallyspark.operators.align import align_columns, check_mappings, quoted
from tallyspark.operators.assignment import first_free_assignment
from tallyspark.operators.containment import containment_pairs
from tallyspark.session import written


STATUS = "match_status"
BOTH, LEFT, RIGHT = "both", "left_only", "right_only"
_FLAG = "__differs__"
IN_A, IN_B = "__in_a", "__in_b"


def _both_present() -> Column:
    return F.col(IN_A).isNotNull() & F.col(IN_B).isNotNull()


def _only_a() -> Column:
    return F.col(IN_A).isNotNull() & F.col(IN_B).isNull()


def _only_b() -> Column:
    return F.col(IN_A).isNull() & F.col(IN_B).isNotNull()


@dataclass(frozen=True)
class KeyPair:
    """A key column of A and its counterpart in B.

    ``approximate``: texts match when one contains the other (after trimming).
    ``id_mode``: compare ID forms (hyphens and spaces removed from digit IDs).
    """

    a: str
    b: str
    approximate: bool = False
    id_mode: bool = False


@dataclass(frozen=True)
class ComparePair:
    """A compared column of A and its counterpart in B.

    By default values differ beyond formatting (numbers and days written in
    different ways are equal).  ``approximate``: equal when one contains the other.
    ``id_mode``: equal when the ID forms are equal.  With both, containment decides.
    """

    a: str
    b: str
    approximate: bool = False
    id_mode: bool = False


def default_key(a_columns: Sequence[str], b_columns: Sequence[str]) -> KeyPair:
    """The first column of A whose name B has too; without one, each side's first column."""
    shared = [c for c in a_columns if c in set(b_columns)]
    return KeyPair(shared[0], shared[0]) if shared else KeyPair(a_columns[0], b_columns[0])


class Reconciliation:
    """The outcome of reconciling A with B, as lazy DataFrames.

    ``rows`` holds every output row with ``match_status`` ('both', 'left_only',
    'right_only') and ``diff_columns`` (names of differing compared columns, ''
    when none, null for one-sided rows).  Its schema depends only on the inputs'
    schemas and the settings.
    """

    def __init__(self, rows: DataFrame, keys: list[str], compares: list[str],
                 value_columns: dict[str, tuple[str, str]],
                 match_again: Callable[[Column], Reconciliation] | None = None):
        self._rows = rows
        self._match_again = match_again
        self.keys = keys
        self.compares = compares
        self.value_columns = value_columns

    def with_a_rows(self, condition: Column) -> Reconciliation:
        """The reconciliation of only those A rows that meet ``condition`` with all of B.

        It matches and compares anew, but reads the keys standardised before.  ``condition``
        sees A's columns under their output names.  For exact keys only.
        """
        if self._match_again is None:
            raise ValueError("a one-to-one match depends on all rows; reconcile the filtered rows instead")
        return self._match_again(condition)

    @property
    def rows_with_flags(self) -> DataFrame:
        """All rows with the per-column difference flags (``__differs__<column>``)."""
        return self._rows

    def pairs_with_flags(self) -> DataFrame:
        """Matched pairs with their difference flags."""
        return self._rows.filter(_both_present())

    @property
    def rows(self) -> DataFrame:
        internal = [c for c in self._rows.columns if c.startswith(_FLAG) or c in (IN_A, IN_B)]
        return self._rows.drop(*internal)

    def _public(self, df: DataFrame) -> DataFrame:
        internal = [c for c in df.columns if c.startswith(_FLAG) or c in (IN_A, IN_B)]
        return df.drop(*internal)

    def matches(self) -> DataFrame:
        """Pairs present on both sides, whether or not their values differ."""
        return self._public(self._rows.filter(_both_present()))

    def only_a(self) -> DataFrame:
        return self._public(self._rows.filter(_only_a()))

    def only_b(self) -> DataFrame:
        return self._public(self._rows.filter(_only_b()))

    def differences(self, extra: Sequence[str] = ()) -> DataFrame:
        """One row per pair with any difference.

        Columns: the keys, ``extra`` columns, ``diff_columns`` and, for each
        compared column, ``<name>_A`` and ``<name>_B`` as stored, filled only
        where that column differs in the row.
        """
        pairs = self._rows.filter(_both_present() & (F.col("diff_columns") != ""))
        cols = [F.col(quoted(k)) for k in self.keys] + [F.col(quoted(c)) for c in extra]
        cols.append(F.col("diff_columns"))
        for name in self.compares:
            a_col, b_col = self.value_columns[name]
            flag = F.col(quoted(_FLAG + name))
            cols.append(F.when(flag, F.col(quoted(a_col))).alias(f"{name}_A"))
            cols.append(F.when(flag, F.col(quoted(b_col))).alias(f"{name}_B"))
        return pairs.select(*cols)

    def difference_counts(self) -> DataFrame:
        """One row per compared column: how many pairs differ in it."""
        pairs = self._rows.filter(_both_present())
        if not self.compares:
            return pairs.sparkSession.createDataFrame([], "column_name string, pairs long")
        aggs = [F.count_if(F.col(quoted(_FLAG + n))).alias(f"c{i}") for i, n in enumerate(self.compares)]
        counted = pairs.agg(*aggs)
        entries = ", ".join(
            f"struct('{n.replace(chr(39), chr(39) * 2)}' AS column_name, c{i} AS pairs)"
            for i, n in enumerate(self.compares)
        )
        return counted.selectExpr(f"inline(array({entries}))")

    def summary(self) -> DataFrame:
        """One row: matches, only_a, only_b and differences (pairs with any difference)."""
        r = self._rows
        return r.agg(
            F.count_if(F.col(STATUS) == BOTH).alias("matches"),
            F.count_if(F.col(STATUS) == LEFT).alias("only_a"),
            F.count_if(F.col(STATUS) == RIGHT).alias("only_b"),
            F.count_if((F.col(STATUS) == BOTH) & (F.col("diff_columns") != "")).alias("differences"),
        )


def _suffixes(a_cols: list[str], b_cols: list[str], keys: list[str]):
    shared = (set(a_cols) & set(b_cols)) - set(keys)
    a_names = {c: (f"{c}_A" if c in shared else c) for c in a_cols if c not in keys}
    b_names = {c: (f"{c}_B" if c in shared else c) for c in b_cols if c not in keys}
    return a_names, b_names


def _validate(a: DataFrame, b: DataFrame, keys: Sequence[KeyPair],
              compares: Sequence[ComparePair]) -> None:
    if not keys:
        raise ValueError("at least one key mapping is needed")
    check_mappings(a.columns, b.columns, [(k.a, k.b) for k in keys])
    check_mappings(a.columns, b.columns, [(c.a, c.b) for c in compares])


def _narrowed(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(quoted(c)) for c in df.columns if c in set(names)])


def _diff_flag(df: DataFrame, out: str, a_col: str, b_col: str, cmp: ComparePair,
               day_first: bool) -> DataFrame:
    if cmp.approximate:
        return df.withColumn(out, ~contains_match(F.col(quoted(a_col)), F.col(quoted(b_col))))
    if cmp.id_mode:
        return add_id_differ(df, out, F.col(quoted(a_col)), F.col(quoted(b_col)), day_first)
    return add_values_differ(df, out, F.col(quoted(a_col)), F.col(quoted(b_col)), day_first)


def _add_differences(rows: DataFrame, compares: Sequence[ComparePair],
                     value_columns: dict[str, tuple[str, str]], day_first: bool) -> DataFrame:
    """Difference flags and ``diff_columns`` for pairs; null for one-sided rows."""
    names = []
    for cmp in compares:
        a_col, b_col = value_columns[cmp.a]
        rows = _diff_flag(rows, _FLAG + cmp.a, a_col, b_col, cmp, day_first)
        rows = rows.withColumn(_FLAG + cmp.a, F.when(_both_present(), F.col(quoted(_FLAG + cmp.a))))
        names.append(cmp.a)
    listed = [F.when(F.col(quoted(_FLAG + n)), F.lit(n)) for n in names]
    diff = F.concat_ws(", ", *listed) if listed else F.lit("")
    return rows.withColumn("diff_columns", F.when(_both_present(), diff))


def reconcile(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[KeyPair] | None = None,
    compares: Sequence[ComparePair] = (),
    *,
    key_digits: int = 15,
    day_first: bool = True,
    keep_b_keys: bool = False,
    match_blank_keys: bool = True,
    carry: Sequence[str] | None = None,
    a_order: Sequence[str] = (),
    b_order: Sequence[str] = (),
    a_id: str | None = None,
    b_id: str | None = None,
    min_length: int = 3,
) -> Reconciliation:
    """Reconcile A with B on ``keys`` and compare ``compares`` on matched pairs.

    Without ``keys``, ``default_key`` names one.  Fractions in keys keep ``key_digits``
    significant digits.  ``day_first`` is how '03/04/2026' reads, in keys and comparisons.

    Mapped B columns take their A names; B's unmapped columns that would clash
    are dropped, and shared non-key names get ``_A`` and ``_B``.  Output key
    columns hold the canonical key text (trimmed text for approximate keys) of the
    side present.  A compared key column compares the raw key values, kept as
    ``<key>_A`` and ``<key>_B``.  ``keep_b_keys`` puts B's raw key after each key
    column, under B's name or ``<key>_B``, unless that name is taken.

    ``match_blank_keys=False`` sends rows with a blank key part ('' after
    standardisation) straight to the one-sided results instead of letting blanks
    match each other.

    ``carry`` names the columns that the result needs beside keys and compared ones (all
    by default).  No others are read or written, which matters for wide tables.

    Approximate matching needs the order of each side: ``a_order`` and
    ``b_order`` columns (ascending), with ``a_id``/``b_id`` unique row ids.  When
    no id is given one is generated and the side is checkpointed so the id stays
    fixed.
    """
    keys = [default_key(a.columns, b.columns)] if keys is None else list(keys)
    compares = list(compares)
    _validate(a, b, keys, compares)
    if carry is not None:
        mapped = [*keys, *compares]
        a = _narrowed(a, [*(m.a for m in mapped), *carry, *a_order, *([a_id] if a_id else [])])
        b = _narrowed(b, [*(m.b for m in mapped), *carry, *b_order, *([b_id] if b_id else [])])
    key_names = [k.a for k in keys]
    compare_names = [c.a for c in compares]
    raw_needed = set(compare_names) & set(key_names)
    b_al = align_columns(b, [(k.a, k.b) for k in keys] + [(c.a, c.b) for c in compares
                                                         if c.a not in key_names])
    a_cols = [c for c in a.columns]
    b_cols = [c for c in b_al.columns]
    a_names, b_names = _suffixes(a_cols, b_cols, key_names)

    # Raw keys kept for key comparisons and for keep_b_keys.
    a_raw = {k: f"{k}_A" for k in raw_needed}
    b_raw = {k: f"{k}_B" for k in raw_needed}
    b_keep = {}
    if keep_b_keys:
        taken = set(a_names.values()) | set(b_names.values()) | set(key_names)
        for k in keys:
            shown = k.b if k.b != k.a else f"{k.a}_B"
            if shown not in taken:
                b_keep[k.a] = shown
                taken.add(shown)

    value_columns = {}
    for cmp in compares:
        if cmp.a in key_names:
            value_columns[cmp.a] = (a_raw[cmp.a], b_raw[cmp.a])
        else:
            value_columns[cmp.a] = (a_names[cmp.a], b_names[cmp.a])

    approximate = any(k.approximate for k in keys)
    if approximate:
        return _reconcile_approximate(
            a, b_al, keys, compares, a_names, b_names, a_raw, b_raw, b_keep, value_columns,
            a_order, b_order, a_id, b_id, min_length, match_blank_keys, key_digits, day_first,
        )

    def keyed_a(df: DataFrame) -> DataFrame:
        side = df.select(*[F.col(quoted(c)).alias(a_names.get(c, c)) for c in a_cols])
        for k in key_names:
            if k in a_raw:
                side = side.withColumn(a_raw[k], F.col(quoted(k)))
        side = add_canonicals(side, [(kp.a, F.col(quoted(kp.a)), kp.id_mode) for kp in keys],
                              key_digits, day_first)
        side = side.withColumn(IN_A, F.lit(True))
        return side if match_blank_keys else _unmatchable_blanks(side, key_names, "a")

    def keyed_b(df: DataFrame) -> DataFrame:
        side = df.select(*[F.col(quoted(c)).alias(b_names.get(c, c)) for c in b_cols])
        for k in key_names:
            if k in b_raw:
                side = side.withColumn(b_raw[k], F.col(quoted(k)))
            if k in b_keep:
                side = side.withColumn(b_keep[k], F.col(quoted(k)))
        side = add_canonicals(side, [(kp.a, F.col(quoted(kp.a)), kp.id_mode) for kp in keys],
                              key_digits, day_first)
        side = side.withColumn(IN_B, F.lit(True))
        return side if match_blank_keys else _unmatchable_blanks(side, key_names, "b")

    a_side, b_side = written(keyed_a(a), "keyed"), written(keyed_b(b_al), "keyed")

    def match(condition: Column | None = None) -> Reconciliation:
        rows = _outer_join(a_side if condition is None else a_side.filter(condition), b_side,
                           key_names if match_blank_keys else [*key_names, _ALONE])
        if not match_blank_keys:
            rows = rows.drop(_ALONE)
        rows = _add_differences(rows, compares, value_columns, day_first)
        return _finish(rows, keys, a_names, b_names, a_raw, b_raw, b_keep, compare_names,
                       value_columns, match)

    return match()


def _outer_join(a_side: DataFrame, b_side: DataFrame, names: list[str]) -> DataFrame:
    """All pairs of equal keys, then A's and B's rows without partner.

    A left outer join and an anti join for what B has left: unlike one full outer join,
    adaptive execution can split a key that holds many rows in both of them.
    """
    pairs = a_side.join(b_side, names, "left_outer")
    alone = b_side.join(a_side.select(*[F.col(quoted(n)) for n in names]), names, "left_anti")
    own = set(b_side.columns)
    return pairs.union(alone.select(*[
        F.col(quoted(f.name)) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name)
        for f in pairs.schema.fields]))


# Key column that only rows with a blank key part fill, each with a value of its own.
_ALONE = "__alone"


def _unmatchable_blanks(side: DataFrame, key_names: list[str], tag: str) -> DataFrame:
    """Keep rows with a blank key part from finding a partner; their keys stay as they are."""
    blank = reduce(lambda x, y: x | y, [F.col(quoted(k)) == "" for k in key_names])
    unique = F.concat(F.lit(tag), F.monotonically_increasing_id().cast("string"))
    return side.withColumn(_ALONE, F.when(blank, unique).otherwise(F.lit("")))


def _finish(rows, keys, a_names, b_names, a_raw, b_raw, b_keep, compare_names,
            value_columns, match_again=None) -> Reconciliation:
    key_names = [k.a for k in keys]
    status = (F.when(_both_present(), F.lit(BOTH)).when(F.col(IN_A).isNotNull(), F.lit(LEFT))
              .otherwise(F.lit(RIGHT)))
    rows = rows.withColumn(STATUS, status)
    order = [STATUS]
    for k in key_names:
        order.append(k)
        if k in b_keep:
            order.append(b_keep[k])
    order += list(a_names.values())
    order += [a_raw[k] for k in key_names if k in a_raw]
    order += list(b_names.values())
    order += [b_raw[k] for k in key_names if k in b_raw]
    flags = [_FLAG + n for n in compare_names]
    rows = rows.select(*[F.col(quoted(c)) for c in order + ["diff_columns"] + flags + [IN_A, IN_B]])
    return Reconciliation(rows, key_names, compare_names, value_columns, match_again)


def _reconcile_approximate(a, b_al, keys, compares, a_names, b_names, a_raw, b_raw, b_keep,
                           value_columns, a_order, b_order, a_id, b_id, min_length,
                           match_blank_keys, key_digits, day_first) -> Reconciliation:
    if not a_order or not b_order:
        raise ValueError("approximate keys need a_order and b_order")
    key_names = [k.a for k in keys]
    a_cols, b_cols = list(a.columns), list(b_al.columns)

    def with_id(df: DataFrame, given: str | None) -> DataFrame:
        rid = F.col(quoted(given)) if given else F.monotonically_increasing_id()
        return df.withColumn("__rid", rid)

    a_in = with_id(a, a_id)
    b_in = with_id(b_al, b_id)
    a_side = a_in.select(
        *[F.col(quoted(c)).alias(a_names.get(c, c)) for c in a_cols], "__rid",
        F.struct(*[F.col(quoted(c)) for c in a_order], F.col("__rid")).alias("__ord"),
    )
    b_side = b_in.select(
        *[F.col(quoted(c)).alias(b_names.get(c, c)) for c in b_cols], "__rid",
        F.struct(*[F.col(quoted(c)) for c in b_order], F.col("__rid")).alias("__ord"),
    )
    for k in key_names:
        if k in a_raw:
            a_side = a_side.withColumn(a_raw[k], F.col(quoted(k)))
        if k in b_raw:
            b_side = b_side.withColumn(b_raw[k], F.col(quoted(k)))
        if k in b_keep:
            b_side = b_side.withColumn(b_keep[k], F.col(quoted(k)))
    for kp in keys:
        if kp.approximate and kp.id_mode:
            a_side = add_canonical(a_side, kp.a, F.col(quoted(kp.a)), True, key_digits, day_first)
            b_side = add_canonical(b_side, kp.a, F.col(quoted(kp.a)), True, key_digits, day_first)
        elif kp.approximate:
            a_side = a_side.withColumn(kp.a, blank_text(F.col(quoted(kp.a))))
            b_side = b_side.withColumn(kp.a, blank_text(F.col(quoted(kp.a))))
        else:
            a_side = add_canonical(a_side, kp.a, F.col(quoted(kp.a)), kp.id_mode, key_digits, day_first)
            b_side = add_canonical(b_side, kp.a, F.col(quoted(kp.a)), kp.id_mode, key_digits, day_first)
    # The sides feed the candidate search, the assignment and the final rows; a
    # reliable checkpoint computes their keys once and fixes generated row ids.
    a_side = a_side.checkpoint(eager=True)
    b_side = b_side.checkpoint(eager=True)

    exact = [k.a for k in keys if not k.approximate]
    fuzzy = [k.a for k in keys if k.approximate]
    if not match_blank_keys:
        filled = reduce(lambda x, y: x & y, [F.col(quoted(k)) != "" for k in key_names])
        a_keys_src, b_keys_src = a_side.filter(filled), b_side.filter(filled)
    else:
        a_keys_src, b_keys_src = a_side, b_side
    ren_a = {k: f"__ka{i}" for i, k in enumerate(key_names)}
    ren_b = {k: f"__kb{i}" for i, k in enumerate(key_names)}
    a_k = a_keys_src.select(*[F.col(quoted(k)).alias(ren_a[k]) for k in key_names])
    b_k = b_keys_src.select(*[F.col(quoted(k)).alias(ren_b[k]) for k in key_names])
    # Exact parts join as equality keys; the first approximate part drives the
    # containment join and further approximate parts are checked on its pairs.
    first = fuzzy[0]
    a_e = a_k.select(*[F.col(ren_a[k]).alias(f"__x{i}") for i, k in enumerate(exact)],
                     F.col(ren_a[first]).alias("__ta"), *[F.col(ren_a[k]) for k in key_names]).distinct()
    b_e = b_k.select(*[F.col(ren_b[k]).alias(f"__x{i}") for i, k in enumerate(exact)],
                     F.col(ren_b[first]).alias("__tb"), *[F.col(ren_b[k]) for k in key_names]).distinct()
    xs = [f"__x{i}" for i in range(len(exact))]
    texts = containment_pairs(a_e, b_e, "__ta", "__tb", xs, min_length)
    edges = (
        texts.join(a_e, [*xs, "__ta"]).join(b_e, [*xs, "__tb"])
    )
    for k in fuzzy[1:]:
        edges = edges.filter(contains_match(F.col(ren_a[k]), F.col(ren_b[k]), min_length))
    edges = edges.select(
        F.struct(*[F.col(ren_a[k]) for k in key_names]).alias("ka"),
        F.struct(*[F.col(ren_b[k]) for k in key_names]).alias("kb"),
    ).distinct()

    a_rows = a_keys_src.select(
        F.struct(*[F.col(quoted(k)).alias(ren_a[k]) for k in key_names]).alias("ka"),
        F.col("__ord").alias("oa"), F.col("__rid").alias("a_id"))
    b_rows = b_keys_src.select(
        F.struct(*[F.col(quoted(k)).alias(ren_b[k]) for k in key_names]).alias("kb"),
        F.col("__ord").alias("ob"), F.col("__rid").alias("b_id"))
    pairs = first_free_assignment(a_rows, b_rows, edges)

    b_keys_tmp = {k: f"__bkey{i}" for i, k in enumerate(key_names)}
    a_rows = (
        a_side.drop("__ord").withColumn(IN_A, F.lit(True))
        .join(pairs.withColumnRenamed("a_id", "__rid"), "__rid", "left")
        # A second join key spreads rows without partner over the tasks.
        .withColumn("__spread", F.when(F.col("b_id").isNull(), F.xxhash64("__rid")).otherwise(F.lit(0)))
        .drop("__rid")
    )
    b_rows = b_side.drop("__ord").withColumns({IN_B: F.lit(True), "__b": F.lit(0).cast("long")})
    for k, tmp in b_keys_tmp.items():
        b_rows = b_rows.withColumnRenamed(k, tmp)
    rows = a_rows.join(b_rows, (F.col("b_id") == F.col("__rid")) & (F.col("__spread") == F.col("__b")),
                       "full_outer").drop("b_id", "__spread", "__rid", "__b")
    for k, tmp in b_keys_tmp.items():
        rows = rows.withColumn(k, F.when(F.col(IN_A).isNotNull(), F.col(quoted(k))).otherwise(
            F.col(tmp))).drop(tmp)
    rows = _add_differences(rows, compares, value_columns, day_first)
    compare_names = [c.a for c in compares]
    return _finish(rows, keys, a_names, b_names, a_raw, b_raw, b_keep, compare_names,
                   value_columns)
