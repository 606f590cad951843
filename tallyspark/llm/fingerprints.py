"""Document fingerprints from prefix hashes, and how alike two of them are."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import row_key

_PRIMES = (2147483647, 2147483629)  # the two largest below 2**31
_BASES = (1103515245, 1664525)
_BACK = pow(_BASES[0], -1, _PRIMES[0])  # moves a span's hash one place towards the start
_MARKS = 32
_CUTS = 64
_WINDOW = 8  # code points before a cut that choose it

_powers: dict[int, np.ndarray] = {}


def _power(base: int, prime: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo the prime, by doubling."""
    known = _powers.get(base, np.ones(1, np.int64))
    while len(known) < count:
        known = np.concatenate([known, known * pow(base, len(known), prime) % prime])
    _powers[base] = known
    return known[:count]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


class PrefixHashes:
    """Hashes of all prefixes of a text, which answer for any span of it."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.sums = []
        for base, prime in zip(_BASES, _PRIMES):
            sums = np.zeros(self.size + 1, np.int64)
            np.cumsum((codes + 1) * _power(base, prime, self.size) % prime, out=sums[1:])
            self.sums.append(sums % prime)

    def span(self, start: int, end: int, at: int) -> tuple[int, ...]:
        """Hash of [start, end), raised as if it stood at ``at`` >= start."""
        return tuple(int(s[end] - s[start]) * pow(b, at - start, p) % p
                     for s, b, p in zip(self.sums, _BASES, _PRIMES))


def spans_equal(a: PrefixHashes, i: int, b: PrefixHashes, j: int, length: int) -> bool:
    """Whether a[i:i+length] equals b[j:j+length]."""
    at = max(i, j)
    return a.span(i, i + length, at) == b.span(j, j + length, at)


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """The longest length for which a[i:] and b[j:] agree, by binary search."""
    low, high = 0, min(a.size - i, b.size - j)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if spans_equal(a, i, b, j, middle) else (low, middle - 1)
    return low


def _stride(size: int) -> int:
    return 1 << max(0, (max(size, 1) - 1).bit_length() - _MARKS.bit_length() + 1)


def _cuts(hashes: PrefixHashes) -> tuple[np.ndarray, np.ndarray]:
    """Up to 64 places chosen by the window of text before them, and the rank of each.

    The rank is the number of zero bits that end the window's hash.  All places from some
    rank on are taken, so texts that share a passage have the same cuts inside it.
    """
    sums = hashes.sums[0]
    windows = (sums[_WINDOW:] - sums[:-_WINDOW]) * _power(_BACK, _PRIMES[0], max(0, hashes.size + 1 - _WINDOW)) % _PRIMES[0]
    rank = max(0, hashes.size.bit_length() - _CUTS.bit_length() + 1)
    at = np.flatnonzero((windows & ((1 << rank) - 1) == 0) & (windows > 0))
    while len(at) > _CUTS:
        rank += 1
        at = at[windows[at] & ((1 << rank) - 1) == 0]
    ranks = np.log2(windows[at] & -windows[at]).astype(np.uint8)
    return at + _WINDOW, np.r_[np.uint8(rank), ranks]


def fingerprint(codes: np.ndarray) -> str:
    """The text's length, whole hash, and hashes of prefixes and suffixes.

    Up to 32 prefixes and suffixes end at the multiples of a power of two, so texts of
    other lengths have ends in common.  Up to 64 more prefixes end at places chosen by the
    text around them; two of them give the hash of the span between, wherever it stands.
    Equal texts have equal fingerprints; others differ but for one in 2**62.
    """
    size = len(codes)
    hashes = PrefixHashes(codes)
    back = PrefixHashes(codes[::-1])
    stride = _stride(size)
    marks = np.arange(stride, size + 1, stride)
    cuts, ranks = _cuts(hashes)
    whole = b"".join(int(s[-1]).to_bytes(4, "big") for s in hashes.sums)
    body = size.to_bytes(8, "big") + whole + np.concatenate(
        [hashes.sums[0][marks], back.sums[0][marks], cuts, hashes.sums[0][cuts]]).astype(">u4").tobytes() + ranks.tobytes()
    return base64.b64encode(body).decode("ascii")


class _Marks(NamedTuple):
    """What a fingerprint holds."""

    size: int
    stride: int
    front: np.ndarray
    back: np.ndarray
    cuts: np.ndarray
    sums: np.ndarray  # prefix hashes at the cuts
    ranks: np.ndarray
    rank: int  # from which all cuts are there


def _read(text: str) -> _Marks:
    body = base64.b64decode(text)
    size = int.from_bytes(body[:8], "big")
    stride = _stride(size)
    ends = size // stride
    cuts = (len(body) - 17 - 8 * ends) // 9
    values = np.frombuffer(body, ">u4", 2 * (ends + cuts), 16).astype(np.int64)
    ranks = np.frombuffer(body, np.uint8, offset=16 + 8 * (ends + cuts))
    return _Marks(size, stride, *np.split(values, [ends, 2 * ends, 2 * ends + cuts]), ranks[1:], int(ranks[0]))


def _shared(a: np.ndarray, b: np.ndarray, stride_a: int, stride_b: int) -> int:
    """Length of the common beginning, to the larger stride, by binary search."""
    stride = max(stride_a, stride_b)
    a, b = a[stride // stride_a - 1::stride // stride_a], b[stride // stride_b - 1::stride // stride_b]
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[middle - 1] == b[middle - 1] else (low, middle - 1)
    return low * stride


def _spans(text: _Marks, rank: int, start: int, end: int) -> list[tuple[int, tuple[int, int]]]:
    """(place, (length, hash)) of the spans between cuts of a rank that reach into [start, end)."""
    kept = text.ranks >= rank
    cuts, sums = text.cuts[kept], text.sums[kept]
    first, last = cuts[:-1], cuts[1:]
    inside = (last > start) & (first < end)
    hashes = (sums[1:] - sums[:-1]) * _power(_BACK, _PRIMES[0], text.size + 1)[first] % _PRIMES[0]
    return list(zip(first[inside].tolist(), zip((last - first)[inside].tolist(), hashes[inside].tolist())))


def _between(a: _Marks, b: _Marks, start: int, tail: int) -> int:
    """Code points in spans that both texts have, in the same order, between ``start`` and their last ``tail``."""
    rank = max(a.rank, b.rank)
    end_a, end_b = a.size - tail, b.size - tail
    spans_a, spans_b = _spans(a, rank, start, end_a), _spans(b, rank, start, end_b)
    both = {span for _, span in spans_a} & {span for _, span in spans_b}
    spans_b = [x for x in spans_b if x[1] in both]
    best = [0] * (len(spans_b) + 1)
    for i, span in spans_a:
        if span not in both:
            continue
        corner = 0
        for at, (j, other) in enumerate(spans_b, 1):
            above = best[at]
            gain = min(span[0], end_a - i, end_b - j) - max(0, start - i, start - j) if span == other else 0
            best[at] = max(above, best[at - 1], corner + gain)
            corner = above
    return best[-1]


def likeness(one: str, other: str) -> float:
    """Share of the longer text that both have in common, in the same order; 1 if equal.

    Counted are the common beginning and end, and between them the spans from cut to cut
    that both texts have.  A change costs the span around it, some hundredths of the text.
    A text that repeats one short phrase throughout has no cuts, so there only the
    beginning and the end count.
    """
    if one == other:
        return 1.0
    a, b = _read(one), _read(other)
    start = _shared(a.front, b.front, a.stride, b.stride)
    tail = _shared(a.back, b.back, a.stride, b.stride)
    common = min(start + tail, a.size, b.size)
    if start + tail < min(a.size, b.size):
        common += _between(a, b, start, tail)
    return common / max(a.size, b.size, 1)


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_chars (code points) and fingerprint of every whole text; null counts as empty."""
    def printed(batches):
        for batch in batches:
            codes = [code_points(x or "") for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) for x in codes], pa.int64()), pa.array(map(fingerprint, codes), pa.string())],
                ["doc_id", "n_chars", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(printed, f"doc_id {kind}, n_chars long, fingerprint string")


def _compared(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
    """Results for sorted rows: each document with the row behind it in its range."""
    waiting = None
    for batch in batches:
        ready = []
        for doc, part, guard, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "part", "guard", "text"))):
            codes = code_points(text or "")
            current = (doc, part, guard, text or "", len(codes), fingerprint(codes))
            if waiting is not None and waiting[1] == part and not waiting[2]:
                own, size, mark = waiting[3], waiting[4], waiting[5]
                edited = own[:size - size // 2] + current[3][:size // 2]
                edited_mark = fingerprint(code_points(edited))
                ready.append((waiting[0], size, hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), mark,
                              edited_mark, likeness(mark, edited_mark), likeness(mark, current[5])))
            waiting = current
        columns = zip(*ready) if ready else [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def compare_with_next(docs: DataFrame, parts: int = 256, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare every text with an edited one and with the next document's.

    The edited text has the last half of its code points replaced by the first as many
    (or all) of the document with the next id; the last document is followed by the
    first.  Documents are dealt into ``parts`` ranges of ids; the first document of a
    range is also put, as a guard, behind the range before it, so texts move once and no
    range waits for another.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next.  Null texts count as empty; rows without id come first; rows that
    share an id follow each other by a hash of their text.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"),
                       row_key(doc_id, text).alias("key"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    cuts = sorted(set(cuts))
    reached = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("doc_id"))) if cuts else F.lit(0)
    dealt = rows.withColumn("part", F.when(F.col("doc_id").isNull(), 0).otherwise(reached))
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "key")
    firsts = sorted((r["part"], r["first"]["key"]) for r in dealt.groupBy("part").agg(F.min(order).alias("first")).collect())
    before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}  # one for each range
    if not before:
        before = {0: 0}
    guard = F.create_map(*[F.lit(x).cast(t) for pair in before.items() for x, t in zip(pair, ("long", "int"))])[F.col("key")]
    places = F.array(F.struct(F.col("part"), F.lit(False).alias("guard")),
                     F.struct(guard.alias("part"), F.lit(True).alias("guard")))
    placed = dealt.withColumn("at", F.explode(F.filter(places, lambda x: x["part"].isNotNull()))).select(
        "doc_id", "text", "key", "at.part", "at.guard")
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    return placed.repartition("part").sortWithinPartitions("part", "guard", "doc_id", "key").select(
        "doc_id", "part", "guard", "text").mapInArrow(lambda b: _compared(b, arrow), schema)
