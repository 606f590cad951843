"""Finding benchmark passages in documents with FM-indexes over their words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tallyspark.llm.words import find_words, text_slices

_SAMPLED = 16  # every 16th suffix keeps its position
_SHARD = 1 << 21  # words of an index
_PHRASES = 1 << 20
_HELD_BYTES = 128 << 20  # of documents that wait for their index


class Phrases(NamedTuple):
    """Windows of benchmark items, as numbers of words in ``vocabulary``."""

    vocabulary: np.ndarray  # sorted word hashes
    words: np.ndarray  # (phrases, width), right-aligned, -1 before a shorter one
    length: np.ndarray
    item: np.ndarray  # items of the phrases, one after the other
    first: np.ndarray  # where each phrase's items begin, and the end
    names: list[str]


def read_phrases(names: list[str], texts: pa.Array, width: int) -> Phrases:
    """All runs of ``width`` words of the items; an item with fewer is one phrase."""
    owner, hashes = [], []
    for part in text_slices(texts):
        words = find_words(part)
        owner.append(words.text + part.first)
        hashes.append(words.hash)
    owner, hashes = np.concatenate(owner), np.concatenate(hashes)
    vocabulary, number = np.unique(hashes, return_inverse=True)
    first = np.searchsorted(owner, np.arange(len(names)))
    count = np.bincount(owner, minlength=len(names))
    windows = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    item = np.repeat(np.arange(len(names)), windows)
    start = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows) + first[item]
    length = np.minimum(count[item], width)
    place = start[:, None] + np.arange(width) - (width - length)[:, None]
    phrases = np.where(place >= start[:, None], number[np.clip(place, 0, max(len(number) - 1, 0))], -1)
    phrases, same = np.unique(phrases, axis=0, return_inverse=True)
    order = np.argsort(same.ravel(), kind="stable")
    return Phrases(vocabulary, phrases, (phrases >= 0).sum(axis=1), item[order],
                   np.searchsorted(same.ravel()[order], np.arange(len(phrases) + 1)), names)


class WaveletTree:
    """Symbols by bits, highest first: at each level zeros go left and ones right."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before ``end``, for many pairs at once."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class FMIndex:
    """Searches a text of numbered words backwards; 0 ends a passage and matches nothing."""

    def __init__(self, symbols: np.ndarray, highest: int):
        size = len(symbols)
        self.symbols = symbols
        # Each 0 is unlike every other, so comparisons end with the passage.
        ends = np.cumsum(symbols == 0)
        rank = np.where(symbols == 0, ends - 1, symbols.astype(np.int64) + ends[-1])
        step = 1
        while True:
            after = np.zeros(size, np.int64)
            after[:size - step] = rank[step:] + 1
            key = rank * (max(size, int(rank.max())) + 2) + after
            suffixes = np.argsort(key, kind="stable")
            new = np.r_[True, key[suffixes][1:] != key[suffixes][:-1]]
            rank = np.empty(size, np.int64)
            rank[suffixes] = np.cumsum(new) - 1
            if new.all():
                break
            step *= 2
        self.last = symbols[suffixes - 1]
        self.tree = WaveletTree(self.last, max(1, int(highest).bit_length()))
        self.below = np.searchsorted(np.sort(symbols), np.arange(highest + 2))
        first = np.r_[True, symbols[:-1] == 0]
        kept = first[suffixes] | (suffixes % _SAMPLED == 0)
        self.position = np.where(kept, suffixes, -1)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges [low, high) of the suffixes that begin with each right-aligned phrase."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.symbols))
        for symbol in phrases.T[::-1]:
            active = np.flatnonzero((symbol > 0) & (low < high))
            word = symbol[active]
            low[active] = self.below[word] + self.tree.rank(word, low[active])
            high[active] = self.below[word] + self.tree.rank(word, high[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps back to the next one whose position was kept."""
        found, steps, open_ = np.empty(len(rows), np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            position = self.position[rows[open_]]
            known = position >= 0
            found[open_[known]] = position[known] + steps[open_[known]]
            open_ = open_[~known]
            word = self.last[rows[open_]]
            rows[open_] = self.below[word] + self.tree.rank(word, rows[open_])
            steps[open_] += 1
        return found


def _passages(number: np.ndarray, text: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of words in runs, within a text, of at least ``shortest`` known words."""
    known = np.r_[False, number > 0, False]
    split = np.r_[True, text[1:] != text[:-1], True]
    starts = np.flatnonzero(known[1:-1] & (~known[:-2] | split[:-1]))
    ends = np.flatnonzero(known[1:-1] & (~known[2:] | split[1:])) + 1
    long = ends - starts >= shortest
    starts, sizes = starts[long], (ends - starts)[long]
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


class _Shard:
    """Documents waiting for a common index."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.shortest = phrases, int(phrases.length.min(initial=1 << 30))
        self.numbers, self.docs, self.places, self.count = [], [], [], 0

    def add(self, texts, first: int) -> np.ndarray:
        """Take the passages of a slice whose texts are ``first``, ...; returns the words of each."""
        words = find_words(texts)
        vocabulary = self.phrases.vocabulary
        at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
        number = np.where(vocabulary[at] == words.hash, at + 1, 0)
        begin = np.searchsorted(words.text, np.arange(len(texts.offsets)))
        chosen = _passages(number, words.text, self.shortest) if len(number) else np.zeros(0, np.int64)
        gap = np.flatnonzero(np.diff(chosen) != 1) + 1
        apart = np.flatnonzero(np.diff(words.text[chosen])) + 1
        gap = np.union1d(gap, apart)
        if len(chosen):
            gap = np.r_[gap, len(chosen)]
            self.numbers.append(np.insert(number[chosen], gap, 0))
            self.docs.append(np.insert(words.text[chosen] + first, gap, -1))
            self.places.append(np.insert(chosen - begin[words.text[chosen]], gap, -1))
            self.count += len(self.numbers[-1])
        return np.diff(begin)

    def search(self) -> dict[int, tuple[list, set]]:
        """Spans and items found in each document."""
        found: dict[int, tuple[list, set]] = {}
        if not self.count:
            return found
        numbers, docs, places = map(np.concatenate, (self.numbers, self.docs, self.places))
        index = FMIndex(numbers, len(self.phrases.vocabulary))
        low, high = index.find(self.phrases.words + 1)
        hits = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(hits)), hits)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(hits) - hits, hits) + low[phrase]
        position = index.locate(rows)
        for doc, place, number in zip(docs[position].tolist(), places[position].tolist(), phrase.tolist()):
            spans, items = found.setdefault(doc, ([], set()))
            spans.append((place, place + int(self.phrases.length[number])))
            items.update(self.phrases.item[self.phrases.first[number]:self.phrases.first[number + 1]].tolist())
        return found


def _searched(batches: Iterator[pa.RecordBatch], phrases: Phrases, schema: pa.Schema):
    shard, waiting = _Shard(phrases), []

    def flushed():
        found, first = shard.search(), 0
        for batch, words in waiting:
            spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
            for i in range(batch.num_rows):
                if first + i in found:
                    more, numbers = found[first + i]
                    old = [(x["start"], x["end"]) for x in spans[i]]
                    spans[i] = [{"start": a, "end": b} for a, b in _merged(old + more)]
                    items[i] = sorted({*items[i], *(phrases.names[x] for x in numbers)})
            ready = {"n_words": pa.array(words, pa.int64()), "spans": pa.array(spans, schema.field("spans").type),
                     "items": pa.array(items, schema.field("items").type)}
            yield pa.RecordBatch.from_arrays([ready[f.name] if f.name in ready else batch[f.name] for f in schema], schema=schema)
            first += batch.num_rows

    total = held = 0
    for batch in batches:
        held += batch.nbytes
        words = [shard.add(texts, total + texts.first) for texts in text_slices(batch["text"])]
        waiting.append((batch if "text" in schema.names else batch.drop_columns(["text"]), np.concatenate([*words, []])))
        total += batch.num_rows
        if shard.count > _SHARD or held > _HELD_BYTES:
            yield from flushed()
            shard, waiting, total, held = _Shard(phrases), [], 0, 0
    yield from flushed()


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, keep: bool = False, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where documents repeat ``width`` consecutive words of benchmark items.

    Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters.  An item
    of fewer words counts as a whole.  Each task indexes its share of the documents, some
    millions of words at a time: only runs of benchmark words that are long enough enter
    the index, as nothing else can match.  All phrases are searched backwards at once
    through the wavelet tree, located from sampled suffix positions, and their spans
    merged.  The benchmark is the query set: a long one is searched in blocks of about a
    million words, one pass each, so no task holds more.

    Returns the document's id (or, with ``keep``, the whole document as struct ``doc``),
    n_words, spans (start and end word, merged) and items (sorted).  Null texts and items
    have no words; items without id are skipped; repeated rows are all returned.
    """
    spark = docs.sparkSession
    query = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    query = query.where("item is not null and text is not null")
    size = query.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (6 * _PHRASES) + 1
    query = query.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))

    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc") if keep else F.col(doc_id).alias("doc_id")
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    rows = docs.select(kept, F.col(text).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast(ArrayType(span)).alias("spans"), F.array().cast(ArrayType(StringType())).alias("items"))
    from pyspark.sql.pandas.types import to_arrow_schema
    for block in range(blocks):
        part = query.where(F.col("block") == block).select("item", "text").toArrow()
        texts = part["text"].combine_chunks() if part.num_rows else pa.array([""], pa.string())
        phrases = read_phrases(part["item"].to_pylist() or [""], texts, width)
        if not len(phrases.vocabulary):
            phrases = phrases._replace(vocabulary=np.zeros(1, np.uint64))
        shared = spark.sparkContext.broadcast(phrases)
        schema = StructType([f for f in rows.schema if f.name != "text" or block < blocks - 1])
        arrow = to_arrow_schema(schema)
        rows = rows.mapInArrow(lambda b, shared=shared, arrow=arrow: _searched(b, shared.value, arrow), schema)
    return rows


def contamination_report(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Per document: n_words, n_hit (words in a passage), n_items, items_sha256, contaminated, spans."""
    found = find_passages(docs, benchmark, **settings)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents in which no benchmark passage was found, with all their columns."""
    clean = find_passages(docs, benchmark, keep=True, **settings).where(F.size("spans") == 0)
    return clean.select(*[F.col(f"doc.`{c}`") for c in docs.columns])
