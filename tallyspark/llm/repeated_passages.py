"""Removing passages that an earlier document already has."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import row_key
from tallyspark.llm.words import PRINTED_BYTES, Words, find_words, mix, powers, text_slices
from tallyspark.session import output_dir

_BASE = 0xC2B2AE3D27D4EB4F
_NO_WORDS = hashlib.sha256(b"").hexdigest()


def _runs(words: Words, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on, across texts too."""
    count, runs = len(words.hash), max(0, len(words.hash) - width + 1)
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(words.hash * powers(_BASE, count), out=sums[1:])
    inverse = powers(pow(_BASE, -1, 1 << 64), count + 1)
    return mix((sums[width:width + runs] - sums[:runs]) * inverse[:runs])


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``width`` words start, and the least hash of a half-width run in each.

    Equal windows have equal least runs, so a window can only repeat where its least run does.
    """
    if len(words.text) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    half = (width + 1) // 2
    least, span, runs = _runs(words, half), 1, width - half + 1
    while 2 * span <= runs:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < runs:
        least = np.minimum(least[:span - runs], least[runs - span:])
    starts = np.flatnonzero(words.text[:len(least)] == words.text[width - 1:])
    return starts, least[starts]


def _lists(owner: np.ndarray, count: int, values: np.ndarray) -> pa.ListArray:
    """``values`` of ascending ``owner`` as one list for each of ``count`` texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32()), pa.array(values))


def _scanned(batches: Iterator[pa.RecordBatch], width: int):
    """Number and checksum of each text's words, and the least runs of its windows."""
    for batch in batches:
        for part in text_slices(batch["text"]):
            words, texts = find_words(part, PRINTED_BYTES), len(part.offsets) - 1
            starts, least = _windows(words, width)
            owner = words.text[starts]
            new = np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])][:len(least)]
            data, ends = part.data.tobytes(), part.offsets.tolist()
            sums = [hashlib.sha256(b" ".join(data[a:b].split())).hexdigest() for a, b in zip(ends, ends[1:])]
            own = batch.slice(part.first, texts)
            yield pa.RecordBatch.from_arrays([
                own["key"], own["doc_id"], pa.array(np.bincount(words.text, minlength=texts)), pa.array(sums),
                _lists(owner[new], texts, least[new].view(np.int64))], ["key", "doc_id", "n_words", "words_sha256", "runs"])


def _extended_to_width(batches: Iterator[pa.RecordBatch], width: int):
    """The windows of each text whose least run repeats, as start and hash."""
    for batch in batches:
        for part in text_slices(batch["text"]):
            words, texts = find_words(part, PRINTED_BYTES), len(part.offsets) - 1
            starts, least = _windows(words, width)
            repeated = batch["runs"].slice(part.first, texts).flatten().to_numpy().view(np.uint64)
            starts = starts[np.isin(least, repeated)]
            owner, first = words.text[starts], np.searchsorted(words.text, np.arange(texts))
            own = batch.slice(part.first, texts)
            yield pa.RecordBatch.from_arrays([
                own["key"], own["words_sha256"], own["doc_id"], own["text"],
                _lists(owner, texts, (starts - first[owner]).astype(np.int32)),
                _lists(owner, texts, _runs(words, width)[starts].view(np.int64))],
                ["key", "words_sha256", "doc_id", "text", "starts", "windows"])


def _doubled(batches: Iterator[pa.RecordBatch], width: int):
    """Windows of twice the ``width``, where both halves repeat."""
    for batch in batches:
        count = np.diff(batch["starts"].offsets.to_numpy())
        place = np.repeat(np.arange(batch.num_rows), count) << 32 | batch["starts"].flatten().to_numpy()
        window = batch["windows"].flatten().to_numpy().view(np.uint64)
        order = np.argsort(place)
        place, window = place[order], window[order]
        after = np.minimum(np.searchsorted(place, place + width), max(len(place) - 1, 0))
        both = np.flatnonzero(place[after] == place + width)
        joined = mix(window[both] * np.uint64(_BASE) + window[after[both]])
        owner = place[both] >> 32
        yield pa.RecordBatch.from_arrays([
            batch["key"], batch["doc_id"], _lists(owner, batch.num_rows, (place[both] & 0xFFFFFFFF).astype(np.int32)),
            _lists(owner, batch.num_rows, joined.view(np.int64))], ["key", "doc_id", "starts", "windows"])


def _without(batches: Iterator[pa.RecordBatch], width: int):
    """Number and checksum of the words that no repeated window covers."""
    for batch in batches:
        removed, sums = [], []
        for text, starts in zip(batch["text"], batch["late"]):
            words = text.as_py().encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            starts = starts.values.to_numpy()
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + width, -1)
            kept = np.cumsum(edges[:-1]) == 0
            removed.append(len(words) - int(kept.sum()))
            sums.append(hashlib.sha256(b" ".join(compress(words, kept))).hexdigest())
        yield pa.RecordBatch.from_arrays([batch["words_sha256"], pa.array(removed, pa.int64()), pa.array(sums, pa.string()),
                                          batch["longest"]], ["words_sha256", "removed", "kept", "longest"])


def _repeated(texts: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The windows that several texts have, by text, and the starts of those that an earlier document has.

    They are ``stored`` before the join, so that a very common window can be split over tasks.
    """
    rows = texts.select("key", "doc_id", F.explode(F.arrays_zip("starts", "windows")).alias("x"))
    rows = rows.select("key", "doc_id", F.col("x.starts").alias("start"), F.col("x.windows").alias("window"))
    spread = rows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                        F.count_if(F.col("doc_id").isNull()).alias("unnamed"))
    spread = spread.where((F.col("first") < F.col("last")) | (F.col("first").isNotNull() & (F.col("unnamed") > 0)))
    late = F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first"))
    return rows.join(stored(spread.select("window", "first")), "window").groupBy("key").agg(
        F.first("doc_id").alias("doc_id"), F.collect_list("start").alias("starts"), F.collect_list("window").alias("windows"),
        F.collect_list(F.when(late, F.col("start"))).alias("late"))


def remove_repeated_passages(docs: DataFrame, width: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word in a window of ``width`` words that also starts in an earlier document.

    Words are separated by white space and compared as written; documents are ordered by
    ``doc_id``, and all windows are judged on the input.

    Texts of equal words are compared once: all but the earliest lose everything.  The
    others are compared in levels.  Of every window, the run of half its width with the
    least hash is looked up first, so a few per cent of the runs stand for all windows.
    Only where that run repeats is the full window compared, and then windows of twice the
    width wherever both halves repeat, and so on until nothing repeats.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the words left, joined by one space)
    and longest: the widest window found in an earlier document (``width`` times a power
    of two, 0 for none).  Null and empty texts have no words.  Documents without id come
    last; rows of one id do not remove each other's words, and each gets a result.
    """
    spark, kind = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
    folder = output_dir(spark, "repeated-passages")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(row_key(doc_id, text).alias("key"), F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    scanned = stored(rows.mapInArrow(lambda batches: _scanned(batches, width),
                                     f"key long, doc_id {kind}, n_words long, words_sha256 string, runs array<long>"), "words")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = F.min_by(F.struct("doc_id", "key", "runs"), order)
    texts = scanned.where(F.col("n_words") >= width).groupBy("words_sha256").agg(first.alias("x")).select("words_sha256", "x.*")
    texts = stored(texts, "texts")

    runs = texts.select("key", F.explode("runs").alias("run"))
    repeated = runs.groupBy("run").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b").select("run")
    runs = runs.join(repeated, "run").groupBy("key").agg(F.collect_list("run").alias("runs"))
    chosen = texts.select("key", "words_sha256", F.col("doc_id").alias("first")).join(runs, "key")
    chosen = rows.join(chosen, "key").where(F.col("doc_id").eqNullSafe(F.col("first"))).drop("first")
    chosen = stored(chosen.mapInArrow(
        lambda batches: _extended_to_width(batches, width),
        f"key long, words_sha256 string, doc_id {kind}, text string, starts array<int>, windows array<long>"), "windows")

    def repeated_of(texts: DataFrame, reached: int) -> DataFrame:
        return stored(_repeated(texts, lambda windows: stored(windows, f"spread-{reached}")), f"repeated-{reached}")

    level, reached = repeated_of(chosen, width), width
    late, longest = level.where(F.size("late") > 0).select("key", "late"), []
    while not level.isEmpty():
        longest.append(level.where(F.size("late") > 0).select("key", F.lit(reached).cast("long").alias("longest")))
        wider = level.select("key", "doc_id", "starts", "windows").mapInArrow(
            lambda batches, reached=reached: _doubled(batches, reached),
            f"key long, doc_id {kind}, starts array<int>, windows array<long>")
        reached *= 2
        level = repeated_of(wider, reached)

    result = scanned.select("doc_id", "n_words", "words_sha256").join(
        texts.select("words_sha256", F.col("doc_id").alias("first")), "words_sha256", "left")
    copied = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    doublings = F.length(F.bin(F.floor(F.col("n_words") / width))) - 1
    if longest:
        longest = reduce(DataFrame.union, longest).groupBy("key").agg(F.max("longest").alias("longest"))
        partly = chosen.select("key", "words_sha256", "text").join(late, "key").join(longest, "key").mapInArrow(
            lambda batches: _without(batches, width), "words_sha256 string, removed long, kept string, longest long")
        result = result.join(partly.dropDuplicates(["words_sha256"]), "words_sha256", "left")
    else:
        result = result.select("*", F.lit(0).alias("removed"), F.col("words_sha256").alias("kept"), F.lit(0).alias("longest"))
    return result.select(
        "doc_id", "n_words", F.when(copied, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copied, F.lit(_NO_WORDS)).otherwise(F.coalesce("kept", "words_sha256")).alias("kept_sha256"),
        F.when(copied, width * F.pow(F.lit(2), doublings)).otherwise(F.coalesce("longest", F.lit(0))).cast("long").alias("longest"))
