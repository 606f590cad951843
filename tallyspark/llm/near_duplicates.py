"""Near-duplicate classes of documents by BagMinHash signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tallyspark.llm.rows import attach, row_key
from tallyspark.llm.words import Texts, find_words, mix, powers, text_slices, word_grams
from tallyspark.session import ensure_checkpoint_dir

_STEP = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)
_SLICE = 4 << 20


def _bags(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle hash, multiplicity) of a slice, sorted by text.

    A text without words has one shingle, the hash of its bytes, so that it equals only
    the same text.
    """
    text, grams = word_grams(find_words(texts), width)
    wordless = np.setdiff1d(np.arange(len(texts.offsets) - 1), text)
    if len(wordless):
        whole = [int.from_bytes(hashlib.blake2b(texts.data[a:b].tobytes(), digest_size=8).digest(), "big")
                 for a, b in zip(texts.offsets[wordless], texts.offsets[wordless + 1])]
        text, grams = np.r_[text, wordless], np.r_[grams, np.array(whole, np.uint64)]
    order = np.argsort(grams ^ mix(text.astype(np.uint64) * _STEP))
    text, grams = text[order], grams[order]
    first = np.flatnonzero(np.r_[True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(np.r_[first, len(text)])
    by_text = np.argsort(text[first], kind="stable")
    return text[first][by_text], grams[first][by_text], count[by_text]


def bag_signatures(text: np.ndarray, gram: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash: ``size`` registers for each text; two agree as often as the bags overlap.

    Weights are cut into the levels [0,1), [1,2), [2,4), [4,8), ...  Every shingle has a
    Poisson process on each level it reaches, as dense as the level is wide.  A point
    falls into one half of the level, then of that half, and so on: the low bits of one
    hash.  It counts if it lies below the shingle's weight, and then bids its time for a
    random register; the earliest bid wins.  A process ends once it is later than all
    registers of its text, which is soon for long texts.
    """
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(weight)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    wide = np.maximum(low, 1)
    doc, weight = text[owner], weight[owner]
    seed = mix(gram[owner] + level.astype(np.uint64) * _OTHER)
    registers = np.full(texts * size, np.inf)
    latest = np.full(texts, np.inf)
    time, step = np.zeros(len(owner)), 1
    while len(doc):
        ahead = int(np.clip(100_000 // len(doc), 1, 64))
        steps = np.arange(step, step + ahead).astype(np.uint64) * _STEP
        bits = mix(seed[:, None] + steps)
        gaps = -np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / wide[:, None]
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        bits = mix(bits ^ _OTHER)
        place = low[:, None] + (bits & (wide[:, None] - 1).astype(np.uint64)).astype(np.int64)
        slot = doc[:, None] * size + ((bits >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        counts = (place < weight[:, None]) & (times < latest[doc][:, None])
        np.minimum.at(registers, slot[counts], times[counts])
        latest = registers.reshape(texts, size).max(axis=1)
        time, step = times[:, -1], step + ahead
        alive = time < latest[doc]
        doc, weight, seed, low, wide, time = (x[alive] for x in (doc, weight, seed, low, wide, time))
    return registers.reshape(texts, size)


def _digests(text: np.ndarray, gram: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One hash for the bag of each text."""
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    return mix(np.add.reduceat(mix(gram + weight.astype(np.uint64) * _OTHER), first)).view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int, schema: pa.Schema):
    for batch in batches:
        for texts in text_slices(batch["text"], _SLICE):
            count = len(texts.offsets) - 1
            text, gram, weight = _bags(texts, width)
            marks = bag_signatures(text, gram, weight, count, bands * rows).view(np.uint64)
            keys = (marks.reshape(count, bands, rows) * powers(int(_OTHER), rows)).sum(axis=2, dtype=np.uint64)
            keys = mix(keys + np.arange(bands, dtype=np.uint64) * _STEP).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(texts.first, count), batch["key"].slice(texts.first, count),
                pa.array(_digests(text, gram, weight)),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel()),
            ], schema=schema)


def _bagged(batches: Iterator[pa.RecordBatch], width: int, size: int):
    """(bag, shingles, marks) of each text.

    ``shingles``: a sorted 32-bit hash for every occurrence, repeats told apart;
    ``marks``: 16 bits of each register of the signature.
    """
    for batch in batches:
        for texts in text_slices(batch["text"], _SLICE):
            text, gram, weight = _bags(texts, width)
            again = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            hashes = (mix(np.repeat(gram, weight) + again.astype(np.uint64) * _OTHER) >> np.uint64(32)).astype(np.uint32)
            ends = np.cumsum(np.bincount(np.repeat(text, weight)))
            bags = [np.sort(part).tobytes() for part in np.split(hashes, ends[:-1])]
            marks = bag_signatures(text, gram, weight, len(ends), size).view(np.uint64)
            marks = [row.tobytes() for row in (mix(marks) >> np.uint64(48)).astype(np.uint16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_digests(text, gram, weight)), pa.array(bags, pa.binary()), pa.array(marks, pa.binary())],
                ["bag", "shingles", "marks"])


def _overlap(left: np.ndarray, right: np.ndarray) -> float:
    """Common occurrences of two bags by all occurrences."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    both = np.count_nonzero(merged[1:] == merged[:-1])
    return both / (len(merged) - both)


def _overlaps(batches: Iterator[pa.RecordBatch], similarity: float):
    for batch in batches:
        kept = [_overlap(*(np.frombuffer(x.as_buffer(), np.uint32) for x in pair)) >= similarity
                for pair in zip(batch["left"], batch["right"])]
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _linked_in_blocks(batches: Iterator[pa.RecordBatch], similarity: float, least: float):
    """Links between nodes of different classes within each run of rows of one block."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        bag, root, chunk = (rows[c].to_numpy() for c in ("bag", "root", "chunk"))
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint16).reshape(len(bag), -1)
        shingles = [np.frombuffer(x, np.uint32) for x in rows["shingles"].to_pylist()]
        apart = rows["x"][0].as_py() != rows["y"][0].as_py()
        found = []
        for i in range(len(bag) - 1):
            others = np.flatnonzero(root[i + 1:] != root[i]) + i + 1
            others = others[chunk[others] != chunk[i]] if apart else others
            near = others[(marks[others] == marks[i]).mean(axis=1) >= least]
            found += [(bag[i], bag[j]) for j in near if _overlap(shingles[i], shingles[j]) >= similarity]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], ["a", "b"])

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
        keys = np.column_stack([rows[c].to_numpy() for c in ("bucket", "x", "y")])
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield links(rows.slice(start, end - start))
        waiting = rows.slice(starts[-1]).combine_chunks().to_batches()[0] if rows.num_rows else None
    if waiting is not None:
        yield links(pa.Table.from_batches([waiting]))


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is its component's least node.

    Alternates large-star and small-star steps: each node hands its neighbours the least
    node it knows, until every component is a star.  Takes a logarithmic number of steps.
    """
    edges, known = edges.select("a", "b").where("a != b").checkpoint(), None
    while True:
        sides = edges.union(edges.select("b", "a"))
        least = sides.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = small.where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == known:
            return edges.union(edges.select("b", "b").distinct()).toDF("node", "root")
        known = now


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, width: int = 5, bands: int = 30, rows: int = 8,
                           block: int = 1000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near copies that each document belongs to.

    Two texts are linked if their bags of ``width``-word shingles overlap by at least
    ``similarity`` (common occurrences by all occurrences); a class is what links join.
    Texts of one bag are one node from the start.  BagMinHash signatures, in ``bands`` of
    ``rows`` registers, put similar nodes into common buckets: at 0.8 a pair is missed
    four times in 1,000, at 0.85 once in 10,000.  Every node is first compared with the
    node of its bucket that meets most others, which joins most of a large group of near
    copies at one comparison for each member.  Nodes of a bucket that are then still in
    different classes are compared by signature, in blocks of about ``block`` nodes, and
    only pairs within four standard errors of the threshold by their texts.

    Returns doc_id, class_id (the least doc_id of the class), class_key (the class itself,
    also where ids are missing) and the row's key.  Texts without words match only equal
    texts, and null counts as empty.  Repeated rows are all returned; an empty table gives
    an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    source = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"), row_key(doc_id, text).alias("key"))
    schema = StructType([source.schema["doc_id"], StructField("key", LongType()), StructField("bag", LongType()),
                         StructField("buckets", ArrayType(LongType()))])
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)
    signed = source.mapInArrow(lambda b: _signed(b, width, bands, rows, arrow), schema).checkpoint()

    nodes = signed.groupBy("bag").agg(F.first("buckets").alias("buckets"), F.min("key").alias("key"))
    entries = nodes.select("bag", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = entries.join(shared, "bucket").checkpoint()
    met = members.groupBy("bag").agg(F.sum("size").alias("met"))
    pivots = members.join(met, "bag").groupBy("bucket").agg(F.max(F.struct("met", "bag"))["bag"].alias("pivot"))
    star = members.join(pivots, "bucket").where("bag != pivot").select(
        F.least("pivot", "bag").alias("a"), F.greatest("pivot", "bag").alias("b"))
    wanted = nodes.join(members.select("bag").distinct(), "bag", "left_semi").select("key")
    bags = source.select("key", "text").join(wanted, "key", "left_semi").select("text").mapInArrow(
        lambda b: _bagged(b, width, bands * rows), "bag long, shingles binary, marks binary").dropDuplicates(["bag"]).checkpoint()

    left = bags.select(F.col("bag").alias("a"), F.col("shingles").alias("left"))
    right = bags.select(F.col("bag").alias("b"), F.col("shingles").alias("right"))
    links = star.distinct().join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        lambda b: _overlaps(b, similarity), "a long, b long").checkpoint()
    found = connected(links)
    rooted = members.join(found, members["bag"] == found["node"], "left").select(
        "bucket", "size", "bag", F.coalesce("root", "bag").alias("root"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    chunks = F.ceil(F.col("size") / block)
    apart = rooted.where("size > 2").join(mixed.select("bucket"), "bucket", "left_semi").join(
        bags, "bag").withColumn("chunk", F.pmod(F.xxhash64("bag"), chunks))
    apart = apart.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))).select(
        "bucket", F.least("chunk", "other").alias("x"), F.greatest("chunk", "other").alias("y"), "chunk", "bag", "root", "marks", "shingles")
    least = similarity - 4 * (similarity * (1 - similarity) / (bands * rows)) ** 0.5
    across = apart.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y").mapInArrow(
        lambda b: _linked_in_blocks(b, similarity, least), "a long, b long")
    found = connected(links.union(across.distinct()))

    classed = signed.join(found, signed["bag"] == found["node"], "left").select(
        "doc_id", "key", F.coalesce("root", "bag").alias("class_key"))
    least = classed.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return classed.join(least, "class_key").select("doc_id", "class_id", "class_key", "key")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One document of every near-duplicate class, that of the least id; all columns stay."""
    classes = near_duplicate_classes(docs, doc_id=doc_id, text=text, **settings)
    kept = classes.groupBy("class_key").agg(F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("key"))
    return attach(docs, row_key(doc_id, text), kept.select("key")).select(
        *[F.col(f"doc.`{c}`") for c in docs.columns])
