"""Words of a text as bytes, for tasks that hash or compare them."""

from __future__ import annotations

import numpy as np

UPPER = bytes(range(ord("A"), ord("Z") + 1))
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())

#: A-Z to a-z.
LOWER = bytes.maketrans(UPPER, UPPER.lower())
#: The same, with ASCII punctuation turned into spaces.
PLAIN = bytes.maketrans(UPPER + PUNCTUATION, UPPER.lower() + b" " * len(PUNCTUATION))


def split_words(text: str | None, table: bytes | None = LOWER) -> list[bytes]:
    """UTF-8 words between ASCII white space, after mapping single bytes through ``table``."""
    data = (text or "").encode("utf-8", "replace")
    return (data.translate(table) if table else data).split()


def shingles(words: list[bytes], n: int) -> list[bytes]:
    """Every run of ``n`` words joined by a space; a shorter text is one shingle, an empty one none."""
    if len(words) <= n:
        return [b" ".join(words)] if words else []
    return [b" ".join(run) for run in zip(*(words[i:] for i in range(n)))]


_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD = np.array([c not in b" \t\n\x0b\x0c\r" for c in range(256)])


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word in an array of bytes."""
    inside = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    kept = np.flatnonzero(inside)
    heads = np.cumsum(lengths) - lengths
    place = np.arange(len(kept)) - np.repeat(heads, lengths)
    sums = np.add.reduceat(_BYTE[data[kept]] * _PLACE[place & (len(_PLACE) - 1)], heads)
    sums = (sums ^ (sums >> np.uint64(32)) ^ lengths.astype(np.uint64)) * _STEP
    return sums ^ (sums >> np.uint64(29)), starts


def word_hashes(texts: list, table: bytes | None = LOWER) -> list[np.ndarray]:
    """For each text, a 64-bit hash of each of its words (as ``split_words`` cuts them).

    Works on all bytes at once.  Equal words have equal hashes everywhere; different ones may
    share a hash, so callers compare the words where it matters.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = b" ".join(parts)
    hashes, starts = _hash_words(np.frombuffer(joined.translate(table) if table else joined, np.uint8))
    return np.split(hashes, np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))[:-1])


def byte_lines(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as bytes, each line ending in a newline; where lines start, and the number of lines up to each text's end."""
    data = np.frombuffer(b"".join((t or "").encode("utf-8", "replace") + b"\n" for t in texts), np.uint8)
    breaks = np.flatnonzero(data == 10)
    ends = np.searchsorted(breaks, np.cumsum([len((t or "").encode("utf-8", "replace")) + 1 for t in texts]))
    return data, np.r_[0, breaks[:-1] + 1], ends


def line_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line, its number of words and how many of them repeat the word before."""
    hashes, at = _hash_words(data)
    line = np.searchsorted(starts, at, "right") - 1
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])) + 1
    return np.bincount(line, minlength=len(starts)), np.bincount(line[same], minlength=len(starts))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive word hashes; a shorter sequence is one run."""
    n = min(n, len(words))
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = (out ^ words[i:len(out) + i]) * _STEP
        out ^= out >> np.uint64(31)
    return out if len(words) else words


def text_blocks(texts: list, chars: int):
    """Consecutive texts in lists of about ``chars`` characters, so that work on a list stays small."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text or "")
        if held >= chars:
            yield block
            block, held = [], 0
    if block:
        yield block
