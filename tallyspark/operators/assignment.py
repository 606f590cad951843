"""First-free one-to-one assignment over a candidate graph.

Semantics: walk the A rows in order; each takes the first candidate B row, in B
order, that no earlier A row took.  An A row whose candidates are all taken stays
unmatched.  This equals processing candidate edges in (A order, B order) and
accepting an edge when both ends are free: the lexicographically first maximal
matching.

Rows with the same key have the same candidates, so candidates are pairs of keys.  Rows
whose keys no chain of candidates connects never compete.  So the connected components
of keys are dealt over the tasks, and each is walked there in order.  That takes its rows
in memory and is done for components of up to ``WALKED_ROWS`` rows.

What is larger first settles its long runs, in parallel (Blelloch, Fineman and Shun,
"Greedy sequential maximal independent set and matching are parallel on average", SPAA
2012).  Keys with the same candidates are merged.  Where two keys have each the other's
earliest free row, the i-th free A row pairs with the i-th free B row, for as long as
both stay ahead of their rivals' earliest rows.  So a key with many copies (blank
references, a generic tax ID) is settled at once, without gathering it in a task: runs
are paired by an equi-join on (key, i).  Used-up keys leave the graph, it falls apart,
and both steps repeat until no candidate is left.

Each step writes its state to the session's shared folder, which cuts the lineage and
survives the loss of executors.
"""

from __future__ import annotations

import heapq
import logging
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.components import connected_components
from tallyspark.operators.ordering import ordinal_within_group
from tallyspark.session import written

log = logging.getLogger(__name__)

# Rows and candidate pairs of the largest component that one task walks (some hundred MB),
# and how many a task gets on average.
WALKED_ROWS = 1_000_000
_ROWS_A_TASK = 50_000


def _written(df: DataFrame) -> DataFrame:
    return written(df, "assignment")


def _node(key: str, side: int) -> Column:
    """A node of the candidate graph: even for A's keys, odd for B's.

    Should two keys share a node, their components are only walked together.
    """
    return F.xxhash64(key).bitwiseAND(F.lit(-2)) + F.lit(side)


def _walked(rows: pa.Table) -> pa.Table:
    """Each A row takes its first free B row.

    A's rows have ``ka`` and ``ra``, B's have ``kb`` and ``rb``, both with their ``rank``;
    candidate pairs have both keys and no rank.
    """
    key_a, key_b, rank = (rows[c].to_pylist() for c in ("ka", "kb", "rank"))
    order = np.argsort(rows["rank"].fill_null(0).to_numpy(), kind="stable").tolist()
    free, wanted = defaultdict(list), defaultdict(list)
    for i in reversed(order):
        if key_a[i] is None:
            free[key_b[i]].append(i)  # the next free row is the last
    for i in order:
        if rank[i] is None and free[key_b[i]]:
            wanted[key_a[i]].append((rank[free[key_b[i]][-1]], key_b[i]))
    for candidates in wanted.values():
        heapq.heapify(candidates)
    pairs = []
    for i in order:
        candidates = wanted[key_a[i]] if key_b[i] is None else ()
        while candidates:
            seen, partner = candidates[0]
            waiting = free[partner]
            if not waiting:
                heapq.heappop(candidates)
            elif rank[waiting[-1]] != seen:  # another key took that row
                heapq.heapreplace(candidates, (rank[waiting[-1]], partner))
            else:
                pairs.append((i, waiting.pop()))
                break
    taken = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.table({"ra": rows["ra"].take(taken[:, 0]), "rb": rows["rb"].take(taken[:, 1])})


def _walk_components(a: DataFrame, b: DataFrame, edges: DataFrame):
    """The pairs of all components that fit a task, and the rows and candidates of the others."""
    component = connected_components(edges.select(_node("ka", 0).alias("a"), _node("kb", 1).alias("b")), "a", "b")
    sides = [df.withColumn("node", _node(key, side)).join(component, "node").drop("node")
             for df, key, side in ((a, "ka", 0), (b, "kb", 1), (edges, "ka", 0))]
    size = reduce(DataFrame.union, [df.groupBy("component").count() for df in sides])
    size = _written(size.groupBy("component").agg(F.sum("count").alias("rows")))
    total = size.agg(F.sum("rows").alias("rows"), F.max("rows").alias("most")).first()
    rest = None
    if (total["most"] or 0) > WALKED_ROWS:
        large = size.where(F.col("rows") > WALKED_ROWS).select("component")
        rest = [_written(df.join(large, "component", "left_semi").drop("component")) for df in sides]
        sides = [df.join(large, "component", "left_anti") for df in sides]

    task = F.pmod(F.xxhash64("component"), F.lit((total["rows"] or 0) // _ROWS_A_TASK + 1))
    in_order = Window.partitionBy("task").orderBy("order")
    a, b, edges = (df.withColumn("task", task) for df in sides)
    none = F.lit(None)
    rows = a.select("task", F.xxhash64("ka").alias("ka"), none.cast("long").alias("kb"), F.row_number().over(in_order).alias("rank"),
                    "ra", none.cast(b.schema["rb"].dataType).alias("rb"))
    rows = rows.union(b.select("task", none, F.xxhash64("kb"), F.row_number().over(in_order), none, "rb"))
    rows = rows.union(edges.select("task", F.xxhash64("ka"), F.xxhash64("kb"), none, none, none))
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("ra", "rb"))
    return _written(rows.groupBy("task").applyInArrow(_walked, kinds)), rest


def _merged_keys(edges: DataFrame, key: str, partner: str, out: str) -> DataFrame:
    """(key, out): ``out`` is equal for keys with the same partners.

    It holds their number and two independent 64-bit hashes of their set, so no set of
    partners is gathered.
    """
    return edges.groupBy(key).agg(F.struct(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64(partner)).alias("h"),
        F.bit_xor(F.xxhash64(F.lit(1), partner)).alias("g"),
    ).alias(out))


def _settle_runs(a: DataFrame, b: DataFrame, edges: DataFrame):
    """Pairs of keys that are each other's earliest, and the rows and candidates left."""
    merged_a, merged_b = _written(_merged_keys(edges, "ka", "kb", "ga")), _written(_merged_keys(edges, "kb", "ka", "gb"))
    a = _written(ordinal_within_group(a.join(merged_a, "ka"), "ga", "order", out="pa"))
    b = _written(ordinal_within_group(b.join(merged_b, "kb"), "gb", "order", out="pb"))
    first_a = a.groupBy("ga").agg(F.min("order").alias("top_a"), F.count("*").alias("free_a"))
    first_b = b.groupBy("gb").agg(F.min("order").alias("top_b"), F.count("*").alias("free_b"))
    live = edges.join(merged_a, "ka").join(merged_b, "kb").select("ga", "gb").distinct()
    live = _written(live.join(first_a, "ga").join(first_b, "gb"))

    best_b = live.groupBy("ga").agg(F.min_by("gb", F.struct("top_b", "gb")).alias("best_b"))
    best_a = live.groupBy("gb").agg(F.min_by("ga", F.struct("top_a", "ga")).alias("best_a"))
    ranked = _written(live.join(best_b, "ga").join(best_a, "gb"))
    rival_b = ranked.where("gb <> best_b").groupBy("ga").agg(F.min("top_b").alias("rival_b"))
    rival_a = ranked.where("ga <> best_a").groupBy("gb").agg(F.min("top_a").alias("rival_a"))
    mutual = ranked.where("gb = best_b AND ga = best_a").join(rival_b, "ga", "left").join(rival_a, "gb", "left")
    mutual = _written(mutual.select("ga", "gb", "free_a", "free_b", "rival_a", "rival_b"))

    # A run ends with either key's rows or where a rival's earliest row comes first.
    ahead_a = a.join(mutual.select("ga", "rival_a"), "ga").where("order < rival_a").groupBy("ga").agg(F.count("*").alias("ahead_a"))
    ahead_b = b.join(mutual.select("gb", "rival_b"), "gb").where("order < rival_b").groupBy("gb").agg(F.count("*").alias("ahead_b"))
    runs = mutual.join(ahead_a, "ga", "left").join(ahead_b, "gb", "left")
    runs = _written(runs.select("ga", "gb", F.least(
        "free_a", "free_b", F.when(F.col("rival_a").isNotNull(), F.coalesce("ahead_a", F.lit(0))),
        F.when(F.col("rival_b").isNotNull(), F.coalesce("ahead_b", F.lit(0)))).alias("run")))

    a, b = a.join(runs, "ga", "left"), b.join(runs.withColumnRenamed("ga", "a_of_run"), "gb", "left")
    pairs = a.where("pa <= run").select("ga", F.col("pa").alias("i"), "ra").join(
        b.where("pb <= run").select(F.col("a_of_run").alias("ga"), F.col("pb").alias("i"), "rb"), ["ga", "i"])
    left_a = _written(a.where("run IS NULL OR pa > run").select("ka", "order", "ra"))
    left_b = _written(b.where("run IS NULL OR pb > run").select("kb", "order", "rb"))
    edges = edges.join(left_a.select("ka"), "ka", "left_semi").join(left_b.select("kb"), "kb", "left_semi")
    return _written(pairs.select("ra", "rb")), (left_a, left_b, _written(edges))


def first_free_assignment(
    a_rows: DataFrame,
    b_rows: DataFrame,
    edges: DataFrame,
    *,
    a_key: str = "ka",
    b_key: str = "kb",
    a_order: str = "oa",
    b_order: str = "ob",
    a_id: str = "a_id",
    b_id: str = "b_id",
) -> DataFrame:
    """Pairs (a_id, b_id) of the first-free assignment.

    ``a_rows`` holds one row per A row with its key, a sortable order value unique
    within the side, and an id; ``b_rows`` likewise.  ``edges`` holds the distinct
    candidate key pairs (a_key, b_key).
    """
    a = a_rows.select(F.col(a_key).alias("ka"), F.col(a_order).alias("order"), F.col(a_id).alias("ra"))
    b = b_rows.select(F.col(b_key).alias("kb"), F.col(b_order).alias("order"), F.col(b_id).alias("rb"))
    rest = [a, b, _written(edges.select(F.col(a_key).alias("ka"), F.col(b_key).alias("kb")).distinct())]
    found: list[DataFrame] = []
    while True:
        pairs, rest = _walk_components(*rest)
        found.append(pairs)
        if rest is None:
            break
        pairs, rest = _settle_runs(*rest)
        found.append(pairs)
    log.info("first-free assignment finished after %d steps", len(found))
    return reduce(DataFrame.union, found).select(F.col("ra").alias(a_id), F.col("rb").alias(b_id))
