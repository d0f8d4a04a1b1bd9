"""Packing tokenised documents into sequences by hierarchical best fit.

Pieces are packed best-fit in many small groups at once.  Sequences that are full or nearly full are
finished; the underfull ones become items of the next round, in which the sequences of several groups
meet, and so on until one group is left or nothing is gained any more.  No group outgrows
``group_items`` items, and a round reads only what the one before left open.
"""

from __future__ import annotations

import math
import os
import zlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tokens import byte_set, word_chunks
from encore.llm.words import text_blocks
from encore.sources.workspace import stored

END_ID = 1
#: What chunks are cut at; the tokenizer drops it.
BETWEEN = byte_set(" \n")
#: 0: bytes of letters up to U+024F, 1: other ASCII characters, 2: all other bytes.
_KINDS = np.array([0 if chr(b).isascii() and chr(b).isalpha() or 0x80 <= b < 0xC0 or 0xC3 <= b < 0xCA else 1 if b < 128 else 2
                   for b in range(256)], np.uint8)
#: Characters among them that are no letters, or whose lower case is more than a letter.
_NOT_LETTERS = [int.from_bytes(c.encode(), "big") for c in "\u00d7\u00f7\u0130"]
_CACHED_WORDS = 500_000
_BLOCK_CHARS = 1 << 21
_TOKENIZERS: dict[str, "WordTokenizer"] = {}


class _Kept:
    """Ids by text.  Once too many are kept, those not asked for since the last time are forgotten."""

    def __init__(self, encode):
        self.encode, self.new, self.old = encode, {}, {}

    def get(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all distinct texts in a row, and where those of each text start and how many they are."""
        texts = texts.dictionary_encode()
        names = texts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.new) > _CACHED_WORDS:
            self.old, self.new = self.new, {}
        found = list(map(self.new.get, names))
        absent = [i for i, ids in enumerate(found) if ids is None]
        known = {names[i]: self.old[names[i]] for i in absent if names[i] in self.old}
        fresh = [names[i] for i in absent if names[i] not in known]
        self.new.update(known)
        self.new.update(zip(fresh, self.encode(fresh)))
        for i in absent:
            found[i] = self.new[names[i]]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = texts.indices.to_numpy()
        return np.frombuffer(b"".join(found), "<u4"), (np.cumsum(sizes) - sizes)[which], sizes[which]


class WordTokenizer:
    """Token ids of whole texts, with the ids of words kept from text to text.

    The tokenizer drops white space and never joins characters across it, nor letters with
    punctuation.  So a text's ids are those of its space-separated chunks in order, and a chunk of
    Latin letters and closing marks is cut once more.  New words are encoded many at a time; each ends
    with a token marked as a word's end.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words, self.others = _Kept(self._encode_words), _Kept(self._encode)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words of Latin letters, found by encoding them side by side."""
        out = []
        for data in self._encode([" ".join(words[at:at + 500]) for at in range(0, len(words), 500)]):
            ends = (4 * (np.flatnonzero(self.closes[np.frombuffer(data, "<u4")]) + 1)).tolist()
            out += [data[i:j] for i, j in zip([0, *ends], ends, strict=False)]
        if len(out) != len(words):
            raise RuntimeError("the tokenizer's word ends do not match its words")
        return out

    def ids(self, texts: list) -> list[bytes]:
        """Each text's ids and the closing id, as little-endian 32-bit integers."""
        parts, sizes = [np.empty(0, "<u4")], np.zeros(len(texts), np.int64)
        for some in word_chunks(pa.array(texts, pa.string()), BETWEEN, lower=False):
            stems, tails, whole, plain = _cut(some.words)
            starts, n = np.zeros((len(plain), 2), np.int64), np.zeros((len(plain), 2), np.int64)
            held, data = 0, []
            for kept, strings, rows, column in ((self.words, stems, plain, 0), (self.others, tails, plain, 1), (self.others, whole, ~plain, 0)):
                ids, at, size = kept.get(strings)
                starts[rows, column], n[rows, column] = at + held, size
                data.append(ids)
                held += len(ids)
            sizes += np.bincount(some.rows, n.sum(axis=1), len(texts)).astype(np.int64)
            starts, n = starts.ravel(), n.ravel()
            places = np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)
            parts.append(np.concatenate(data)[places])
        data, ends = np.concatenate(parts).tobytes(), np.cumsum(sizes) * 4
        return [data[end - 4 * size:end] + END_ID.to_bytes(4, "little") for size, end in zip(sizes.tolist(), ends.tolist())]


def _cut(chunks: pa.StringArray) -> tuple[pa.Array, pa.Array, pa.Array, np.ndarray]:
    """Chunks of Latin letters with up to three closing marks as (letters, marks), the others whole, and which are which."""
    _, offsets, data = chunks.buffers()
    ends = np.frombuffer(offsets, np.int32)[:len(chunks) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[:ends[-1]]
    if not len(chunks):
        return chunks, chunks, chunks, np.empty(0, bool)
    kinds = _KINDS[data]
    pairs = data[:-1].astype(np.int32) << 8 | data[1:]
    kinds[1:][np.isin(pairs, _NOT_LETTERS)] = 2
    closing, open_ = np.zeros(len(chunks), np.int64), np.ones(len(chunks), bool)
    for back in (1, 2, 3):
        at = ends[1:] - back
        open_ &= (at >= ends[:-1]) & (kinds[np.maximum(at, 0)] == 1)
        closing += open_
    plain = (np.add.reduceat(kinds == 1, ends[:-1], dtype=np.int64) == closing) & ~np.logical_or.reduceat(kinds == 2, ends[:-1])
    plain &= closing < np.diff(ends)
    inside = np.repeat(plain, np.diff(ends))

    def strings(lengths: np.ndarray, letters: np.ndarray) -> pa.Array:
        return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.py_buffer(letters))

    marks = closing[plain]
    stems = strings(np.diff(ends)[plain] - marks, data[inside & (kinds == 0)])
    return pc.ascii_lower(stems), strings(marks, data[inside & (kinds == 1)]), chunks.filter(pa.array(~plain)), plain


def token_ids(texts: list, path: str):
    """``WordTokenizer.ids`` of all texts, a bounded number of characters at a time."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    for block in text_blocks(texts, _BLOCK_CHARS):
        yield from _TOKENIZERS[path].ids(block)


def token_pieces(text: Column, tokenizer: str, capacity: int) -> Column:
    """Array of (start, length, ids_crc32): the document's ids cut every ``capacity`` ids."""

    @F.pandas_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint>>")
    def of(texts: pd.Series) -> pd.Series:
        out = []
        for ids in token_ids(list(texts), tokenizer):
            parts = [(at, ids[at:at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity)]
            out.append([{"start": at // 4, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for at, p in parts])
        return pd.Series(out, dtype=object)

    return of(text)


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Place items, longest first, where the least room is left: (first item of the bin, offset) for each item."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has exactly r ids of room
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            first = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
        else:
            left, first = capacity, item
        placed[item] = (first, capacity - left)
        left -= length
        if left:
            room.setdefault(left, []).append(first)
            rooms |= 1 << left
    return placed


def _pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack the open sequences of one group into each other; a merged one takes its first member's id."""
    rows = rows.sort_values(["sequence_id", "offset"], kind="stable").reset_index(drop=True)
    bins = rows.groupby("sequence_id", sort=True)["length"].sum()
    placed = best_fit(bins.tolist(), capacity)
    where = bins.index.get_indexer(rows["sequence_id"])
    first = pd.Series([f for f, _ in placed])
    moved = pd.Series([o for _, o in placed])
    filled = bins.reset_index(drop=True).groupby(first).sum()
    rows["offset"] += moved.to_numpy()[where]
    rows["sequence_id"] = bins.index.to_numpy()[first.to_numpy()[where]]
    rows["filled"] = filled.loc[first.to_numpy()[where]].to_numpy()
    return rows


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_items: int = 10_000, nearly: int = 8,
                fan_in: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is between 1 and ``capacity``.

    Sequences with at most ``nearly`` ids of room are finished at once.  Of the others, each round
    merges those of about ``fan_in`` groups; it ends with one group, or when the number of open
    sequences no longer falls by a hundredth.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    schema += ", sequence_id bigint, offset bigint, filled bigint"
    state = stored(pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint"),
                                       "filled": F.col("length").cast("bigint")}), "packing")
    room = F.col("filled") < capacity - nearly
    finished, count = [state.where(~room)], state.where(room).count()
    groups = math.ceil(count / group_items)
    while count:
        group = F.pmod(F.xxhash64("sequence_id", F.lit(len(finished))), F.lit(groups)).alias("group")
        packed = stored(state.where(room).groupBy(group).applyInPandas(lambda rows: _pack_group(rows, capacity), schema), "packing")
        still = packed.where(room).select("sequence_id").distinct().count()
        if groups == 1 or not still or still > 0.99 * count:
            finished.append(packed)
            break
        finished.append(packed.where(~room))
        state, count = packed, still
        groups = max(math.ceil(groups / fan_in), math.ceil(still / group_items))
    return reduce(DataFrame.unionByName, finished).drop("filled")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = 4096) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and a closing id; null and empty texts are the closing id alone.  Only
    documents longer than ``capacity`` are cut.  Every row is a document of its own, repeated ones
    too.  ``tokenizer`` is a tokenizer file whose words end at white space; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = documents.select("doc_id", F.posexplode(token_pieces(F.col("text"), tokenizer, capacity)).alias("piece", "p"))
    return pack_pieces(cut.select("doc_id", "piece", "p.start", "p.length", "p.ids_crc32"), capacity)
