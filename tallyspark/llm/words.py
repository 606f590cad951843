"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of digits, ASCII letters (lower-cased) and non-ASCII characters.  The
functions work on the buffers of an Arrow string column, a slice of about
``SLICE_BYTES`` at a time, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0xD6E8FEB86659FD93

# Byte -> lower-case word byte, or 0 for a byte between words.
WORD_BYTES = np.zeros(256, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    WORD_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)
WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)

# The same for words as they are written: all but white space.  No text holds the byte 0xFF.
PRINTED_BYTES = np.arange(256).astype(np.uint8)
PRINTED_BYTES[[0x20, *range(0x09, 0x0E)]] = 0
PRINTED_BYTES[0] = 0xFF


class Texts(NamedTuple):
    """Consecutive texts of a column: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray  # UTF-8 bytes
    offsets: np.ndarray  # of each text in ``data``, and the end


class Words(NamedTuple):
    text: np.ndarray  # index of the word's text in the slice, ascending
    hash: np.ndarray
    start: np.ndarray  # byte offsets in the slice
    end: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts (null as empty) in slices of at most ``limit`` bytes or one text."""
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, body = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first:last + 1]
        yield Texts(first, data[own[0]:own[-1]], own - own[0])
        first = last


_powers = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, kept for later calls."""
    if len(_powers.get(base, ())) < count:
        steps = np.full(max(count, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(texts: Texts, alphabet: np.ndarray = WORD_BYTES) -> Words:
    """All words of a slice, hashed by a polynomial over their bytes as ``alphabet`` reads them."""
    low = alphabet[texts.data]
    inside = low != 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(low))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(low) + 1, np.uint64)
    np.cumsum(low * powers(_BASE, len(low)), out=sums[1:])
    inverse = powers(pow(_BASE, -1, 1 << 64), len(low) + 1)
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    counts = np.diff(np.searchsorted(start, texts.offsets))
    return Words(np.repeat(np.arange(len(counts)), counts), hashes, start, end)


def word_grams(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``width`` words; a shorter text is one gram."""
    text, value = words.text, words.hash
    if not len(text):
        return text, value
    factor = powers(_GRAM_BASE, width)
    whole = max(0, len(text) - width + 1)
    same = text[:whole] == text[len(text) - whole:]
    grams = np.zeros(whole, np.uint64)
    for i in range(width):
        grams += value[i:i + whole] * factor[i]
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    size = np.diff(np.r_[first, len(text)])
    place = np.arange(len(text)) - np.repeat(first, size)
    short = np.repeat(size < width, size)
    if short.any():
        kept = first[size < width]
        at = np.flatnonzero(short)
        sums = np.add.reduceat(value[at] * factor[place[at]], np.searchsorted(at, kept))
        owner = np.r_[text[:whole][same], text[kept]]
        return owner, mix(np.r_[grams[same], sums])
    return text[:whole][same], mix(grams[same])
