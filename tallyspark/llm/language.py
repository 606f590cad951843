"""Language identification with n-gram filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyspark.llm.words import Texts, mix, text_slices

UNDETERMINED = "und"
_SPACE = 0x20
_HASHES = 3
_BUFFER = 1 << 22

# Byte -> lower-case letter byte; all that stands between words -> space.
_LETTERS = np.full(256, _SPACE, np.uint8)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


class Filter(NamedTuple):
    """A Bloom filter for each language, sliced by bit: a slot holds one bit per language."""

    languages: list[str]
    slots: np.ndarray  # (words of 64 languages, slots)
    false: np.ndarray  # false-positive rate of each language


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text index, gram) of all runs of four bytes with at most one space, lower-cased."""
    data = _LETTERS[texts.data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1  # capitals U+00C0 to U+00DE
    data[accented] += np.where((data[accented] < 0x9F) & (data[accented] != 0x97), 0x20, 0).astype(np.uint8)
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    wide = data.astype(np.uint32)
    grams = wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]
    blank = (data == _SPACE).view(np.uint8)
    good = blank[:-3] + blank[1:-2] + blank[2:-1] + blank[3:] <= 1
    for edge in (1, 2, 3):
        at = texts.offsets[1:-1] - edge
        good[at[(at >= 0) & (at < len(good))]] = False
    place = np.flatnonzero(good)
    lengths = np.diff(np.searchsorted(place, texts.offsets))
    return np.repeat(np.arange(len(lengths)), lengths), grams[place]


def _slots(grams: np.ndarray, count: int) -> Iterator[np.ndarray]:
    bits = mix(grams.astype(np.uint64))
    for _ in range(_HASHES):
        yield (bits & np.uint64(count - 1)).astype(np.int64)
        bits = bits >> np.uint64(21)


def _counted(batches: Iterator[pa.RecordBatch]):
    """(lang, gram, n, low, high), summed over some millions of grams at a time.

    ``low`` and ``high`` are the least and greatest hash of the texts that have the gram.
    """
    names: dict[str, int] = {}
    waiting: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def flushed() -> pa.RecordBatch:
        every, owner = np.concatenate(waiting), np.concatenate(owners)
        waiting.clear()
        owners.clear()
        order = np.argsort(every)
        every, owner = every[order], owner[order]
        first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]][:len(every)])
        key, n = every[first], np.diff(np.r_[first, len(every)])
        low, high = (f.reduceat(owner, first) if len(first) else owner for f in (np.minimum, np.maximum))
        lang = pa.DictionaryArray.from_arrays(pa.array(key >> np.uint64(32), pa.int32()), pa.array(list(names)))
        return pa.RecordBatch.from_arrays(
            [lang.cast(pa.string()), pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n),
             pa.array(low), pa.array(high)], ["lang", "gram", "n", "low", "high"])

    for batch in batches:
        codes = np.array([names.setdefault(x, len(names)) for x in batch["lang"].to_pylist()], np.uint64)
        hashes = batch["hash"].to_numpy()
        for texts in text_slices(batch["text"]):
            text, grams = _grams(texts)
            owners.append(hashes[texts.first + text])
            waiting.append(codes[texts.first + text] << np.uint64(32) | grams)
            if sum(map(len, waiting)) > _BUFFER:
                yield flushed()
    if waiting:
        yield flushed()


def learn_languages(labelled: DataFrame, slots: int = 1 << 21, near: float = 0.1, few: int = 10, text: str = "text",
                    lang: str = "lang") -> Filter:
    """Learn a filter from all rows of ``labelled`` that have a text and a language.

    Four-byte grams are counted for each language.  A gram belongs to every language in
    which it is at least ``near`` times as frequent as in the one that uses it most, so
    words quoted from other languages and a few wrong labels do no harm.  Grams that only
    one text of a language has, or copies of it, are left out, so a text with a wrong label
    does not vouch for itself; languages of fewer than ``few`` different texts keep them,
    as their texts may have little in common.  The driver
    receives the filled slots, at most ``slots`` (a power of two) for 64 languages.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = rows.where("text is not null and lang is not null").withColumn("hash", F.xxhash64("text"))
    counts = rows.mapInArrow(_counted, "lang string, gram long, n long, low long, high long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = [r["lang"] for r in totals.orderBy(F.desc("total"), "lang").collect()]
    if not languages:
        return Filter([], np.zeros((1, slots), np.uint64), np.zeros(0))
    texts = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()
    rare = [r["lang"] for r in texts if r["texts"] < few]
    counts = counts.where((F.col("low") != F.col("high")) | F.col("lang").isin(rare))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))  # a row a language
    most = F.max("rate").over(Window.partitionBy("gram"))
    owned = rates.withColumn("most", most).where(F.col("rate") >= near * F.col("most")).select("lang", "gram")

    def filled(batches):
        number = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            index = np.array([number[x] for x in batch["lang"].to_pylist()], np.int64)
            mask = (np.uint64(1) << (index % 64).astype(np.uint64)).view(np.int64)
            for slot in _slots(batch["gram"].to_numpy(zero_copy_only=False), slots):
                yield pa.RecordBatch.from_arrays([pa.array(index // 64), pa.array(slot), pa.array(mask)],
                                                 ["word", "slot", "mask"])

    bits = owned.mapInArrow(filled, "word long, slot long, mask long").groupBy("word", "slot").agg(
        F.bit_or("mask").alias("mask")).toArrow()
    table = np.zeros((-(-len(languages) // 64), slots), np.uint64)
    table[bits["word"].to_numpy(), bits["slot"].to_numpy()] = bits["mask"].to_numpy().view(np.uint64)
    full = [np.count_nonzero(table[i // 64] >> np.uint64(i % 64) & np.uint64(1)) / slots for i in range(len(languages))]
    return Filter(languages, table, np.array(full) ** _HASHES)


def _without_letters(texts: Texts) -> list[int]:
    """The texts of a slice that have no letter of any script."""
    ascii_letters = np.r_[0, np.cumsum((_LETTERS[texts.data] != _SPACE) & (texts.data < 0x80))]
    others = np.flatnonzero(np.diff(ascii_letters[texts.offsets]) == 0)
    bodies = (texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode("utf-8", "replace") for i in others)
    return [i for i, body in zip(others, bodies) if not any(map(str.isalpha, body))]


def _identified(texts: Texts, model: Filter) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and number of grams of each text of a slice."""
    count = len(texts.offsets) - 1
    text, grams = _grams(texts)
    total = np.bincount(text, minlength=count)
    shares = np.zeros((max(1, len(model.languages)), count))
    for word, table in enumerate(model.slots):
        found = np.full(len(grams), np.iinfo(np.uint64).max, np.uint64)
        for slot in _slots(grams, len(table)):
            found &= table[slot]
        for i in range(64 * word, min(64 * word + 64, len(model.languages))):
            hits = np.bincount(text, found >> np.uint64(i % 64) & np.uint64(1), minlength=count)
            shares[i] = (hits - total * model.false[i]) / (np.maximum(total, 1) * (1 - model.false[i]))
    best = shares.argmax(axis=0)
    score = np.clip(shares[best, np.arange(count)], 0.0, 1.0)
    names = [model.languages[i] if model.languages else UNDETERMINED for i in best]
    for i in _without_letters(texts):
        names[i], score[i] = UNDETERMINED, 0.0
    return names, score, total


def identify_languages(docs: DataFrame, model: Filter, text: str = "text") -> DataFrame:
    """Every document as struct ``doc``, with ``lang_pred``, ``score`` and ``n_grams``.

    Each gram of the whole text is looked up once and answers for all languages.  The
    hits of a language, less those its filter gives by chance, over all grams are its
    share; the largest share decides and is the score.  A text without any letter, or
    null, is ``und`` with score 0.  Equal shares go to the language with more text; so does
    a text of a few letters that has no gram, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of slots
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col(text).cast("string").alias("text"))
    schema = StructType([rows.schema["doc"], StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("n_grams", LongType())])

    def predicted(batches):
        for batch in batches:
            for texts in text_slices(batch["text"]):
                names, score, total = _identified(texts, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(texts.first, len(names)), pa.array(names, pa.string()), pa.array(score),
                     pa.array(total, pa.int64())], ["doc", "lang_pred", "score", "n_grams"])

    return rows.mapInArrow(predicted, schema)
