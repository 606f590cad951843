"""Sharding documents into byte-balanced, contiguous key ranges with sampled splitters."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.rows import attach, row_key
from tallyspark.session import ensure_checkpoint_dir

_COARSE = 32  # ranges before they are subdivided
_SAMPLES = 64  # sampled keys for each piece


def _place(cuts: Column) -> Column:
    """How many of the ascending ``cuts`` the row's key has reached."""
    return F.size(F.filter(cuts, lambda cut: cut <= F.struct("group", "key")))


def _literal(cuts: list[tuple[int, int]]) -> Column:
    if not cuts:
        return F.expr("array_remove(array(named_struct('group', 0L, 'key', 0L)), named_struct('group', 0L, 'key', 0L))")
    return F.array(*[F.struct(F.lit(g).cast("long").alias("group"), F.lit(k).cast("long").alias("key"))
                     for g, k in cuts])


def _quantiles(keys: list[tuple[int, int]], parts: int) -> list[tuple[int, int]]:
    return sorted({keys[len(keys) * i // parts] for i in range(1, parts)}) if keys else []


def assign_shards(docs: DataFrame, shards: int = 8, pieces: int = 256, whole_group: float = 0.04,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes.

    Documents are ordered by a hash of their text, so equal texts are neighbours.  A
    sample of keys, drawn in proportion to size (about 64 for each of ``pieces``), gives
    splitters for coarse ranges; each range is measured and subdivided by its own
    splitters into pieces of similar size.  Prefix sums over pieces and inside each give
    every row its exact byte offset, and that its shard.  Equal texts that a splitter parts
    are measured over all their pieces.  Equal texts stay together
    unless they fill more than ``whole_group`` of a shard, so shards differ by no more
    than that share or one document.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; null counts as empty),
    text_crc32, shard, slot (0, 1, ... in each shard) and the row's key.  Repeated rows
    and rows without id are placed one by one; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("group"),
        row_key(doc_id, text).alias("key"),
    ).checkpoint()
    total = sized.agg(F.sum("size")).first()[0] or 1

    rate = pieces * _SAMPLES / total
    chance = F.pmod(F.xxhash64("key", "group"), F.lit(1 << 30)) / float(1 << 30)
    drawn = sized.select("group", "key", F.floor(F.col("size") * rate + chance).cast("int").alias("times"))
    sample = sorted((r["group"], r["key"]) for r in drawn.where("times > 0").collect() for _ in range(r["times"]))
    coarse = _quantiles(sample, _COARSE)
    ranged = sized.withColumn("range", _place(_literal(coarse)))
    filled = {r["range"]: r["bytes"] for r in ranged.groupBy("range").agg(F.sum("size").alias("bytes")).collect()}
    edges = [0, *[bisect_left(sample, cut) for cut in coarse], len(sample)]
    fine = [_quantiles(sample[edges[i]:edges[i + 1]], -(-filled.get(i, 0) * pieces // total))
            for i in range(len(coarse) + 1)]
    pieced = ranged.withColumn("piece", _place(F.array(*[_literal(cuts) for cuts in fine])[F.col("range")]))

    piece = Window.partitionBy("range", "piece")
    order = piece.orderBy("group", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieced.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = starts.select("range", "piece", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    # Only groups that hold a splitter can lie in several pieces; all but the last are filled to the end.
    parted = sorted({g for cuts in (coarse, *fine) for g, _ in cuts})
    parts = pieced.where(F.col("group").isin(parted)).groupBy("group", "range", "piece").agg(F.sum("size").alias("part"))
    ends = starts.withColumn("end", F.lead("bytes_before").over(Window.orderBy("range", "piece"))).drop("bytes_before", "rows_before")
    whole = parts.join(F.broadcast(ends), ["range", "piece"]).groupBy("group").agg(
        F.min(F.struct("range", "piece", (F.col("end") - F.col("part")).alias("start")))["start"].alias("whole_start"),
        F.sum("part").alias("whole_size"), F.count("*").alias("pieces")).where("pieces > 1").drop("pieces")
    group = Window.partitionBy("range", "piece", "group")
    share = total / shards
    placed = (
        pieced.withColumn("start", F.sum("size").over(order) - F.col("size"))
        .withColumn("row", F.row_number().over(piece.orderBy("group", "key")) - 1)
        .withColumn("group_start", F.min("start").over(group)).withColumn("group_size", F.sum("size").over(group))
        .join(F.broadcast(starts), ["range", "piece"])  # a row for each piece
        .join(F.broadcast(whole), "group", "left")  # at most a row for each splitter
    )
    group_size = F.coalesce("whole_size", "group_size")
    group_start = F.coalesce("whole_start", F.col("bytes_before") + F.col("group_start"))
    middle = F.when(group_size <= whole_group * share, group_start + group_size / 2)
    middle = middle.otherwise(F.col("bytes_before") + F.col("start") + F.col("size") / 2)
    placed = placed.select(
        "doc_id", "size", "text_crc32", "key", (F.col("row") + F.col("rows_before")).alias("row"),
        F.least(F.lit(shards - 1), F.floor(middle / share)).cast("int").alias("shard"),
    ).checkpoint()
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"), "key")


def shard_documents(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with their ``shard`` and ``slot``, which replace columns of those names."""
    found = assign_shards(docs, shards, doc_id=doc_id, text=text).select("key", "shard", "slot")
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return attach(docs, row_key(doc_id, text), found).select(*kept, "shard", "slot")
