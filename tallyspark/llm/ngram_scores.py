"""Stupid-backoff language-model scores of documents against all other documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import row_key
from tallyspark.llm.words import find_words, mix, text_slices
from tallyspark.session import written

_ORDER_SEEDS = mix(np.arange(1, 65, dtype=np.uint64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


class _Grams:
    """The distinct n-grams of a block of texts, of orders 0 (the empty one) to ``order``.

    ``places[k]`` has, for every word, the index of the k-gram that ends with it, or -1
    where the text has fewer words before; ``own`` says how often the word's text has it.
    """

    def __init__(self, column: pa.ChunkedArray, order: int):
        texts, words = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        column = pa.concat_arrays(column.cast(pa.large_string()).chunks)
        for part in text_slices(column):
            found = find_words(part)
            texts.append(found.text + part.first)
            words.append(found.hash)
        self.text, words = np.concatenate(texts), np.concatenate(words)
        count, hashes, where, grams = len(words), words, [], []
        for k in range(1, order + 1):
            if k > 1:
                hashes = mix(hashes[:-1] * _STEP + words[k - 1:])
            inside = np.flatnonzero(self.text[k - 1:] == self.text[:count - k + 1])
            where.append(inside + k - 1)
            grams.append(np.maximum(hashes[inside] ^ _ORDER_SEEDS[k], np.uint64(1)))
        every = np.concatenate(grams)
        owner = np.concatenate([self.text[w] for w in where]).astype(np.int32)
        # The sort is stable and texts ascend, so a text's occurrences of a gram adjoin.
        by_gram = np.argsort(every, kind="stable")
        every, owner = every[by_gram], owner[by_gram]
        new = np.r_[True, every[1:] != every[:-1]][:len(every)]
        runs = np.flatnonzero(new | np.r_[True, owner[1:] != owner[:-1]][:len(every)])
        times = np.diff(np.r_[runs, len(every)])
        index, own = np.empty(len(every), np.int32), np.empty(len(every), np.int32)
        index[by_gram], own[by_gram] = np.cumsum(new), np.repeat(times, times)
        # The empty gram comes first, under key 0, and occurs with every word.
        first = np.flatnonzero(new)
        self.keys = np.r_[np.uint64(0), every[first]]
        self.counts = np.r_[count, np.diff(np.r_[first, len(every)])]
        self.places, self.own, at = [np.zeros(count, np.int64)], [np.bincount(self.text)[self.text] if count else self.text], 0
        for w in where:
            place, times = np.full(count, -1, np.int32), np.zeros(count, np.int32)
            place[w], times[w] = index[at:at + len(w)], own[at:at + len(w)]
            self.places.append(place)
            self.own.append(times)
            at += len(w)


def _packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compresses well for sorted or small values."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes, kind=np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _by_part(grams: _Grams, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts of the hash range that a block has grams in, and where each one's begin."""
    part = ((grams.keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    return part[first], first


def _fingerprinted(block: pa.Table, order: int, parts: int, bits: int) -> pa.Table:
    """The first ``bits`` of all the block's grams, a row for each part."""
    grams = _Grams(block["text"], order)
    part, first = _by_part(grams, parts)
    short = [_packed(np.diff(x >> np.uint64(64 - bits), prepend=np.uint64(0))) for x in np.split(grams.keys, first[1:])]
    return pa.table({"block": pa.array([block["block"][0].as_py()] * len(first), pa.int64()), "part": pa.array(part),
                     "grams": pa.array(short, pa.binary())})


def _met(part: pa.Table) -> pa.Table:
    """For each block, which of its grams another block may have too, as a bit for each."""
    keys = [np.cumsum(_unpacked(x.as_py())) for x in part["grams"]]
    every, owner = np.concatenate(keys), np.repeat(np.arange(len(keys), dtype=np.int32), [len(k) for k in keys])
    order = np.argsort(every, kind="stable")  # so a gram's blocks ascend
    every, owner = every[order], owner[order]
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
    end = np.r_[first[1:], len(every)]
    met = np.empty(len(every), bool)
    met[order] = np.repeat(owner[first] != owner[end - 1], end - first)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table({"block": part["block"], "part": part["part"],
                     "met": pa.array([np.packbits(x).tobytes() for x in np.split(met, ends)], pa.binary())})


def _flags(met: pa.Table, first: np.ndarray, count: int) -> np.ndarray:
    """The bits of ``_met`` for all grams of a block."""
    rows = met.sort_by("part")["met"].to_pylist()
    sizes = np.diff(np.r_[first, count])
    return np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(rows, sizes)]).astype(bool)


def _counted(block: pa.Table, met: pa.Table, order: int, parts: int) -> pa.Table:
    """The full hashes and the counts of the grams that other blocks may have, a row for each part."""
    if not block.num_rows:
        return _NO_COUNTS
    grams = _Grams(block["text"], order)
    part, first = _by_part(grams, parts)
    flags = _flags(met, first, len(grams.keys))
    keys = [_packed(np.diff(x[f], prepend=np.uint64(0))) for x, f in zip(np.split(grams.keys, first[1:]), np.split(flags, first[1:]))]
    counts = [_packed(x[f]) for x, f in zip(np.split(grams.counts, first[1:]), np.split(flags, first[1:]))]
    return pa.table({"block": pa.array([block["block"][0].as_py()] * len(first), pa.int64()), "part": pa.array(part),
                     "grams": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})


_NO_COUNTS = pa.table({"block": pa.array([], pa.int64()), "part": pa.array([], pa.int64()),
                       "grams": pa.array([], pa.binary()), "counts": pa.array([], pa.binary())})


def _summed(part: pa.Table) -> pa.Table:
    """The blocks' grams of one part, with the counts of all blocks in place of their own."""
    keys = [np.cumsum(_unpacked(x.as_py())) for x in part["grams"]]
    counts = np.concatenate([_unpacked(x.as_py(), np.int64) for x in part["counts"]])
    every = np.concatenate(keys)
    order = np.argsort(every)
    first = np.flatnonzero(np.r_[True, every[order][1:] != every[order][:-1]][:len(every)])
    sizes = np.diff(np.r_[first, len(every)])
    total = np.empty(len(every), np.int64)
    if len(every):
        total[order] = np.repeat(np.add.reduceat(counts[order], first), sizes)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table({"block": part["block"], "part": part["part"],
                     "totals": pa.array([_packed(x) for x in np.split(total, ends)], pa.binary())})


def _scored(block: pa.Table, found: pa.Table, order: int, backoff: float, parts: int) -> pa.Table:
    """Scores of a block's documents from the counts of all their n-grams."""
    grams = _Grams(block["text"], order)
    texts = block.num_rows
    words = np.bincount(grams.text, minlength=texts)
    log_score = np.zeros(texts)
    if len(grams.text):
        totals = found.filter(pc.is_valid(found["totals"])).sort_by("part")["totals"].to_pylist()
        flags = _flags(found.filter(pc.is_valid(found["met"])), _by_part(grams, parts)[1], len(grams.keys))
        total = grams.counts.copy()
        total[flags] = np.concatenate([_unpacked(x, np.int64) for x in totals])
        others = [np.where(place >= 0, total[place] - own, 0) for place, own in zip(grams.places, grams.own)]
        context = [others[0], *[np.r_[0, x[:-1]] for x in others[1:]]]
        unseen = math.log(backoff) * order - np.log(np.maximum(others[0], 1))
        score, open_ = unseen, np.ones(len(unseen), bool)
        for k in range(order, 0, -1):
            hit = open_ & (others[k] > 0) & (context[k - 1] > 0)  # a gram without its context is a chance match
            score[hit] = np.log(others[k][hit] / context[k - 1][hit]) + (order - k) * math.log(backoff)
            open_ &= ~hit
        log_score = np.bincount(grams.text, score, minlength=texts)
    mean = pa.array(log_score / np.maximum(words, 1), mask=words == 0)
    return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(words), "log_score": pa.array(log_score),
                     "mean_log_score": mean})


def backoff_scores(docs: DataFrame, order: int = 3, backoff: float = 0.4, block_bytes: int = 4 << 20,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by the n-grams of all the others.

    A word's score is count(n-gram) / count(its first n-1 words) for the longest n-gram
    ending there, up to ``order`` words, that another document has; each shortening costs
    the factor ``backoff``.  A document's own occurrences are left out.  A word that no
    other document has scores as one occurrence in the corpus, after every shortening.

    Documents are dealt by hash into blocks of about ``block_bytes`` of text.  Most n-grams
    occur in one block only.  So a block first sends short fingerprints of its n-grams, to
    learn which of them other blocks may have.  Those it sends once, with their counts, to
    the part of the count table that holds the gram's hash; the parts add up the counts and
    join them back to the blocks, where every document sums its words' logarithms.  So a frequent n-gram costs one row a
    block, and no part is larger than others.  N-grams are told apart by
    64-bit hashes, and one counts as found only where its first n-1 words are found too.

    Returns doc_id, n_words, log_score (their sum) and mean_log_score (null without
    words).  Null texts have no words; repeated rows count as documents of their own; an
    empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"),
                       row_key(doc_id, text).alias("key"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, parts = size // block_bytes + 1, size // (2 * block_bytes) + 1
    dealt = rows.select("doc_id", "text", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)).alias("block"))
    bits = min(64, size.bit_length() + 4)  # as few chance matches at every size
    met = dealt.groupBy("block").applyInArrow(
        lambda block: _fingerprinted(block, order, parts, bits), "block long, part long, grams binary")
    met = written(met.groupBy("part").applyInArrow(_met, "block long, part long, met binary"), "ngram-scores")
    counts = dealt.groupBy("block").cogroup(met.groupBy("block")).applyInArrow(
        lambda block, found: _counted(block, found, order, parts), "block long, part long, grams binary, counts binary")
    totals = counts.groupBy("part").applyInArrow(_summed, "block long, part long, totals binary")
    totals = totals.unionByName(met, allowMissingColumns=True)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        lambda block, found: _scored(block, found, order, backoff, parts),
        f"doc_id {kind}, n_words long, log_score double, mean_log_score double")
