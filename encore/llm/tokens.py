"""Cutting Arrow columns of text into words, on bytes and in chunks of bounded size.

Words come out as Arrow strings, so counting and looking them up needs no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Hashing the words of a chunk takes about forty times its size.
CHUNK_BYTES = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_RANDOM = np.random.default_rng(29)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def byte_set(chars: str) -> np.ndarray:
    """For each byte, whether it is one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(chars.encode("ascii"))] = True
    return table


BLANKS = byte_set(" \t\n\x0b\x0c\r")


@dataclass
class Words:
    """Some consecutive words: the words, the row of each, and which of them start anew.

    A word starts anew if it is the first of its row or if a breaking character stands before it.
    """

    words: pa.StringArray
    rows: np.ndarray
    fresh: np.ndarray


def _raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each row starts, and the last one ends, in them."""
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _word_end(data: np.ndarray, at: int, stop: int, blank: np.ndarray) -> int:
    """The first place from ``at`` on, up to ``stop``, that is not inside a word."""
    while at < stop:
        hits = np.flatnonzero(blank[data[at:min(at + 4096, stop)]])
        if len(hits):
            return at + int(hits[0])
        at += 4096
    return stop


def word_chunks(texts: pa.Array, blank: np.ndarray = BLANKS, breaks: np.ndarray | None = None,
                size: int = CHUNK_BYTES, lower: bool = True) -> Iterator[Words]:
    """The words of a string column in order, in chunks cut from about ``size`` bytes.

    ``blank`` marks the bytes that stand between words, ``breaks`` those of them that end a run of
    words.  A long row may be spread over several chunks; a word never is.  Null rows have no words.
    ``lower`` turns A-Z into lower case.
    """
    data, ends = _raw(texts)
    at, last, broken = 0, -1, False
    while at < len(data):
        stop = min(at + size, len(data))
        stop = _word_end(data, stop, int(ends[np.searchsorted(ends, stop)]), blank) if stop < len(data) else stop
        part = data[at:stop]
        inside = ~blank[part]
        first, final = np.searchsorted(ends, [at, stop])
        edge = np.zeros(len(part) + 1, bool)
        edge[ends[first:final + 1][ends[first:final + 1] <= stop] - at] = True
        edge[-1] = True
        starts = np.flatnonzero(inside & (np.r_[True, ~inside[:-1]] | edge[:-1]))
        stops = np.flatnonzero(inside & (np.r_[~inside[1:], True] | edge[1:])) + 1
        rows = np.searchsorted(ends, starts + at, "right") - 1
        fresh = np.zeros(len(starts), bool)
        if len(starts):
            fresh = np.diff(rows, prepend=last) != 0
            last = rows[-1]
        if breaks is not None:
            marks = np.flatnonzero(breaks[part])
            before = np.searchsorted(marks, starts)
            fresh |= np.diff(before, prepend=0) > 0
            if len(starts):
                fresh[0] |= broken
                broken = False
            broken |= len(marks) > (before[-1] if len(starts) else 0)
        offsets = np.r_[0, np.cumsum(stops - starts)].astype(np.int32)
        letters = _LOWER[part[inside]] if lower else part[inside]
        yield Words(pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)), rows, fresh)
        at = stop


def string_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string; equal strings have equal hashes on every machine."""
    data, ends = _raw(words)
    lengths = np.diff(ends)
    filled = np.flatnonzero(lengths)
    sums = np.zeros(len(lengths), np.uint64)
    if len(filled):
        place = np.arange(len(data)) - np.repeat(ends[:-1], lengths)
        sums[filled] = np.add.reduceat(_BYTE[data] * _PLACE[place & (len(_PLACE) - 1)], ends[:-1][filled])
    return mix(sums, lengths.astype(np.uint64))


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash from two, in this order."""
    out = ((left ^ (left >> np.uint64(32))) + right) * _STEP
    return out ^ (out >> np.uint64(29))
