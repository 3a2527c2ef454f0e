"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes between separators.  Hashing works on the bytes of a
whole Arrow column, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: All ASCII characters but letters and digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of a batch of texts, text after text."""

    hashes: np.ndarray  # uint64, one for each word
    first: np.ndarray  # number of words before each text, then their total
    starts: np.ndarray  # span of each word in ``data``
    ends: np.ndarray
    data: np.ndarray  # UTF-8 bytes of all texts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(MULTIPLIER)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """1, m, m^2, ... of the hash multiplier, modulo 2^64."""
    p = np.full(max(n, 1), MULTIPLIER, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins (and the last ends); nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words before each text, and where each word starts and ends in ``data``."""
    inner = np.ones(256, bool)
    inner[list(separators)] = False
    inside = inner[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    finish = inside.copy()
    finish[:-1] &= ~inside[1:]
    edges = bounds[1:][bounds[1:] > 0] - 1
    finish[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finish) + 1
    return np.searchsorted(starts, bounds), starts, ends


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans; these must not overlap."""
    steps = np.zeros(size + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8).view(bool)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at_once: int = 4 << 20) -> np.ndarray:
    """Hash of the bytes of each span, from ``at_once`` bytes at a time; no span is empty or overlaps another."""
    lengths = ends - starts
    packed, at = data[span_mask(len(data), starts, ends)], np.cumsum(lengths) - lengths
    low, high = powers(min(int(lengths.max(initial=1)), 1 << 16)), None
    if lengths.max(initial=1) > 1 << 16:
        high = np.repeat(low[-1:] * np.uint64(MULTIPLIER), (int(lengths.max()) >> 16) + 1)
        high[0] = 1
        high = np.multiply.accumulate(high)
    sums = np.zeros(len(starts), np.uint64)
    for begin in range(0, len(packed), at_once):
        part = packed[begin : begin + at_once]
        a, b = np.searchsorted(at, begin, "right") - 1, np.searchsorted(at, begin + len(part))
        edges = np.maximum(at[a:b] - begin, 0)
        place = np.arange(begin, begin + len(part)) - np.repeat(at[a:b], np.diff(edges, append=len(part)))
        weights = low[place] if high is None else low[place & 0xFFFF] * high[place >> 16]
        sums[a:b] += np.add.reduceat((part.astype(np.uint64) + np.uint64(1)) * weights, edges)
    return mix(sums)


def hashed_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True) -> Words:
    """Split texts at separators and hash each word, with A-Z in lower case if ``lower``."""
    data, bounds = text_bytes(texts)
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    first, starts, ends = word_spans(data, bounds, separators)
    return Words(span_hashes(data, starts, ends), first, starts, ends, data)


def joined_words(words: Words, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words with one space after each, and where each word begins (then their total); ``kept`` selects words."""
    starts, ends = (words.starts, words.ends) if kept is None else (words.starts[kept], words.ends[kept])
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    out = np.full(at[-1], 32, np.uint8)
    filled = np.ones(at[-1], bool)
    filled[at[1:] - 1] = False
    out[filled] = words.data[span_mask(len(words.data), starts, ends)]
    return out, at


def word_strings(words: Words, which: np.ndarray) -> pa.Array:
    """The words at the given places, as an Arrow column."""
    lengths = (words.ends - words.starts)[which]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[which] - (ends - lengths), lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(words.data[at])])


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the place where each first occurs, and for every hash its place among the distinct ones."""
    codes, found = pd.factorize(hashes)
    first = np.empty(len(found), np.int64)
    first[codes[::-1]] = np.arange(len(hashes) - 1, -1, -1)
    return found, first, codes


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = 512 << 10) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def word_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words, and the number before each text.

    A text with fewer than n words, but at least one, has one run: all of it.
    """
    counts = np.diff(words.first)
    each = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(each)])
    at = np.arange(first[-1]) - np.repeat(first[:-1], each) + np.repeat(words.first[:-1], each)
    last = np.repeat(words.first[1:], each)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        there = at + k < last
        word = words.hashes[np.minimum(at + k, max(len(words.hashes) - 1, 0))]
        out = out * np.uint64(MULTIPLIER) + np.where(there, word, np.uint64(0))
    return mix(out), first
