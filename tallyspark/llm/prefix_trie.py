"""The prefix trie of conversations: which ones begin with the same turns."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspark.operators.joins import broadcast_if_small
from tallyspark.session import output_dir

_TURNS_A_TASK = 200_000
_MERGED_AT_ONCE = 64  # partition forests that one task merges
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_HUNG = ("depth", "convs", "least", "children", "leaves", "saved", "end")


class _Member:
    """What hangs below a node: conversations, and nodes that are complete."""

    __slots__ = ("convs", "least", "children", "leaves", "saved", "end", "open")

    def __init__(self, convs=0, least=None, children=0, leaves=0, saved=0, end=None):
        self.convs, self.least, self.children, self.leaves, self.saved, self.end = convs, least, children, leaves, saved, end
        self.open = []  # children that wait for their parent's conversation

    def add(self, other: _Member) -> None:
        self.convs += other.convs
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.least = min((x for x in (self.least, other.least) if x is not None), default=None)
        self.end = min((x for x in (self.end, other.end) if x is not None), default=None)
        few, many = sorted((self.open, other.open), key=len)
        many += few
        self.open = many


def _prefix_keys(turns: np.ndarray) -> list[str]:
    """A key for every beginning of a path, the empty one first."""
    total, keys = hashlib.blake2b(digest_size=16), []
    for turn in [b"", *(t.tobytes() for t in turns)]:
        total.update(turn)
        keys.append(total.hexdigest())
    return keys


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """With how many equal turns two paths begin."""
    size = min(len(a), len(b))
    apart = np.flatnonzero(a[:size] != b[:size])
    return int(apart[0]) if len(apart) else size


def _grow(paths: list[np.ndarray], sizes: list[np.ndarray], hung: list[list[dict]], complete: bool, keyed: bool):
    """The trie nodes of sorted paths, and what is left to merge with the paths before and after.

    Neighbours are joined by union-find, those that share most turns first, so the sets at
    a depth are its nodes.  Nodes on the first or last path may go on in another forest
    unless the trie is ``complete``: they are not returned, but what hangs below them is,
    by depth, for either path.  ``keyed`` nodes say which beginning they stand for.
    """
    last = len(paths) - 1
    ending, joined, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for i, path in enumerate(paths):
        ending[len(path)].append(i)
        if i < last:
            joined[_shared(path, paths[i + 1])].append(i)
        for member in hung[i]:
            below[member["depth"]].append((i, _Member(*(member[c] for c in _HUNG[1:]))))
    keys = [_prefix_keys(p) if keyed or not complete and i in (0, last) else None for i, p in enumerate(paths)]
    root_of = list(range(len(paths)))

    def root(i):
        while root_of[i] != i:
            root_of[i] = root_of[root_of[i]]
            i = root_of[i]
        return i

    sets, nodes, left = {}, [], ([], [])
    for depth in range(max(map(len, paths)), -1, -1):
        for i in ending[depth]:
            sets[i] = _Member()
        for i in joined[depth]:
            first, second = root(i), root(i + 1)
            root_of[second] = first
            sets[first].add(sets.pop(second))
        for i, member in below[depth]:
            sets[root(i)].add(member)
        for i, node in sets.items():
            if not complete and (i == 0 or i == root(last)):
                for child in node.open:
                    child["parent_key"] = keys[0 if i == 0 else last][depth]
                nodes += node.open
                if node.convs:
                    member = (depth, node.convs, node.least, node.children, node.leaves, node.saved, node.end)
                    left[i > 0].append(dict(zip(_HUNG, member)))
                sets[i] = _Member()
                continue
            for child in node.open:
                child["parent_conv_id"] = node.least
            nodes += node.open
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * int(sizes[i][depth - 1]) if depth else 0
            row = {"conv_id": node.least, "depth": depth, "n_convs": node.convs, "n_children": node.children,
                   "n_leaves": node.leaves, "saved_tokens": node.saved, "end": node.end, "key": keys[i][depth] if keyed else None}
            sets[i] = _Member(node.convs, node.least, 1, node.leaves, node.saved)
            sets[i].open = [row]
    for node in sets.values():
        nodes += node.open
    return nodes, left


def _forest(rows: pa.Table, segment: int, schema: pa.Schema, complete: bool = False, keyed: bool = True) -> pa.Table:
    """Nodes of the sorted paths in ``rows``, and their first and last path if others may share nodes."""
    paths = [x.values.to_numpy() for x in rows["turns"]]
    sizes = [x.values.to_numpy() for x in rows["sizes"]]
    nodes, left = _grow(paths, sizes, rows["hung"].to_pylist(), complete, keyed)
    if not complete:
        for place, i in enumerate(sorted({0, len(paths) - 1})):
            nodes.append({"left": {"segment": segment, "place": place, "turns": paths[i], "sizes": sizes[i], "hung": left[place]}})
    return pa.Table.from_pylist(nodes, schema)


def _partition_forest(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        rows = pa.Table.from_batches(batches)
        yield from _forest(rows, rows["segment"][0].as_py(), schema, keyed=False).to_batches()


def _merging(schema: pa.Schema, complete: bool):
    """A function that merges what neighbouring forests left over."""

    def merged(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("segment", "ascending"), ("place", "ascending")])
        return _forest(rows, rows["group"][0].as_py(), schema, complete)

    return merged


def _checksums(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
    """One row for each run of equal paths: its first conversation and the checksum of all."""
    path, first, total = None, None, None
    for batch in batches:
        found = []
        for key, conv in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist()):
            if key == path:
                total.update(f",{conv}".encode())
                continue
            if path is not None:
                found.append({"end": first, "ends_sha256": total.hexdigest()})
            path, first, total = key, conv, hashlib.sha256(str(conv).encode())
        yield pa.RecordBatch.from_pylist(found, schema)
    if path is not None:
        yield pa.RecordBatch.from_pylist([{"end": first, "ends_sha256": total.hexdigest()}], schema)


def _looked_up(nodes: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """``nodes`` with the columns of ``found`` where they have a key; the others stay out of the join."""
    joined = nodes.where(F.col(key).isNotNull()).join(found, key, "left")
    return nodes.where(F.col(key).isNull()).unionByName(joined, allowMissingColumns=True)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """Every beginning that conversations have, as nodes of a trie.

    A node of depth d stands for one sequence of d turns (role and text); its members are
    the conversations that begin with it, and the root has them all.  The result says what
    a model saves that keeps the state of shared beginnings.

    Conversations are sorted by their turns, as 64-bit hashes, over many tasks.  Each task
    joins neighbours that begin alike, the longest shared beginnings first, which gives
    its part of the trie.  Only nodes on its first and last conversation can go on in
    another task: those paths, with sums of what hangs below them, are merged in further
    rounds.  A task holds the turn hashes of its conversations, never their texts.

    Returns, per node: conv_id (the smallest member), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves, saved_tokens (characters that members other than
    the first need not process again, in the node and below) and ends_sha256 (of the
    members that end there).

    Turns are ordered by ``turn``, null first; equal ones by their hash.  A null role or
    text counts as empty.  Rows without ``conv_id`` belong to no conversation.
    ``conversations`` may name some that have no turns.  Without conversations there is no
    node.
    """
    spark, kind = turns.sparkSession, turns.schema[conv_id].dataType.simpleString()
    folder = output_dir(spark, "prefix-trie")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    said = F.coalesce(F.col(text).cast("string"), F.lit(""))
    step = F.struct(F.col(turn).alias("turn"), F.xxhash64(F.coalesce(F.col(role).cast("string"), F.lit("")), said).alias("hash"),
                    F.length(said).alias("size"))
    steps = turns.select(F.col(conv_id).alias("conv_id"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col(conv_id).alias("conv_id")), allowMissingColumns=True)
    steps = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    paths = stored(steps.select("conv_id", F.col("steps.hash").alias("turns"), F.col("steps.size").alias("sizes")), "paths")

    member = f"struct<depth:int,convs:bigint,least:{kind},children:bigint,leaves:bigint,saved:bigint,end:{kind}>"
    columns = (f"conv_id {kind}, depth int, parent_conv_id {kind}, parent_key string, n_convs bigint, n_children bigint, "
               f"n_leaves bigint, saved_tokens bigint, end {kind}, key string, "
               f"left struct<segment:bigint,place:int,turns:array<bigint>,sizes:array<int>,hung:array<{member}>>")
    schema = to_arrow_schema(StructType.fromDDL(columns))
    own = F.struct(F.size("turns").alias("depth"), F.lit(1).alias("convs"), F.col("conv_id").alias("least"), F.lit(0).alias("children"),
                   F.lit(0).alias("leaves"), F.lit(0).alias("saved"), F.col("conv_id").alias("end"))
    total = paths.agg(F.sum(F.size("turns"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _TURNS_A_TASK + 1)
    ordered = paths.repartitionByRange(parts, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    ordered = ordered.select(F.spark_partition_id().cast("long").alias("segment"), "turns", "sizes", F.array(own).alias("hung"))
    level = stored(ordered.mapInArrow(lambda batches: _partition_forest(batches, schema), columns), "nodes-0")
    nodes = [level]
    while parts > 1 or len(nodes) == 1:
        parts = (parts - 1) // _MERGED_AT_ONCE + 1
        waiting = level.where("left is not null").select("left.*").withColumn("group", F.floor(F.col("segment") / _MERGED_AT_ONCE))
        level = stored(waiting.groupBy("group").applyInArrow(_merging(schema, parts == 1), columns), f"nodes-{len(nodes)}")
        nodes.append(level)

    every = reduce(DataFrame.union, nodes).where("left is null").drop("left")
    parents = reduce(DataFrame.union, nodes[1:]).where("key is not null").select(
        F.col("key").alias("parent_key"), F.col("conv_id").alias("found_parent"))
    same_path = paths.select(F.xxhash64("turns", F.size("turns")).alias("path"), "conv_id").repartition("path")
    ends = same_path.sortWithinPartitions("path", "conv_id").mapInArrow(
        lambda batches: _checksums(batches, pa.schema([schema.field("end"), ("ends_sha256", pa.string())])), f"end {kind}, ends_sha256 string")
    found = _looked_up(_looked_up(every, "parent_key", broadcast_if_small(parents)), "end", ends)
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("parent_conv_id", "found_parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))
