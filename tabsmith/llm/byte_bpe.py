"""Byte-level BPE encoding and decoding with numpy.

A text is cut by a split pattern into parts, and each part is merged on its
own: the adjacent pair whose joined bytes have the lowest rank becomes one
token, the leftmost first, until no pair is in the vocabulary. Text that occurs
again is looked up instead. New parts are laid out by
length as rows of padded matrices; every round merges one pair in each row,
finds the ranks of the two new pairs in a hash table and drops finished rows.

Very long parts would take a round for each merge over their whole length;
those go through a heap of pairs instead, with the same result.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabsmith.llm.ragged import PieceTable, pieces, take
from tabsmith.llm.words import blocks

#: The split pattern that the 50k byte-level vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
_LONG = 256
_BITS = 21


class Vocabulary:
    """Token bytes by rank, and a hash table from a pair of tokens to the rank of their joined bytes."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        size = max(self.ranks.values()) + 1
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        pairs = {
            (self.ranks[token[:i]] << 32) | self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        self._keys = np.full(1 << _BITS, -1, np.int64)
        self._values = np.full(1 << _BITS, NONE, np.int32)
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slots = self._slots(keys)
        while len(keys):  # linear probing: the last of those that want a free slot gets it
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & ((1 << _BITS) - 1)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's joined bytes, ``NONE`` where they are no token."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        found, out = self._keys[slots], self._values[slots]
        out[found == -1] = NONE
        todo = np.flatnonzero((found != keys) & (found != -1))
        while len(todo):
            slots[todo] = (slots[todo] + 1) & ((1 << _BITS) - 1)
            found = self._keys[slots[todo]]
            out[todo] = np.where(found == keys[todo], self._values[slots[todo]], NONE)
            todo = todo[(found != keys[todo]) & (found != -1)]
        return out

    def merge(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all parts in order, and n + 1 offsets."""
        lengths = np.array([len(p) for p in parts], np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        tokens = self.of_byte[np.frombuffer(b"".join(parts), np.uint8)]
        whole = np.array([self.ranks.get(p, -1) for p in parts], np.int64)
        counts = np.where(whole >= 0, 1, 0)
        results: list[tuple[np.ndarray, np.ndarray]] = []
        low = 1
        while low <= _LONG:  # a bucket holds lengths from low to 2 * low - 1
            rows = np.flatnonzero((lengths >= low) & (lengths < 2 * low) & (whole < 0))
            for some in np.array_split(rows, max(1, len(rows) * low >> 19)):
                if len(some):
                    results.append(self._merge_rows(tokens, starts[some], lengths[some], some, counts))
            low *= 2
        for i in np.flatnonzero((lengths >= low) & (whole < 0)):
            ids = self._merge_long(tokens[starts[i] : starts[i + 1]].tolist())
            counts[i] = len(ids)
            results.append((np.array([i]), np.array(ids, np.int32)))
        offsets = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(offsets[-1], np.int32)
        out[offsets[:-1][whole >= 0]] = whole[whole >= 0]
        for rows, ids in results:
            sizes = counts[rows]
            at = np.cumsum(sizes) - sizes
            out[np.arange(len(ids)) + np.repeat(offsets[rows] - at, sizes)] = ids
        return out, offsets

    def _merge_rows(self, tokens, starts, lengths, rows, counts):
        width = int(lengths.max())
        place = np.arange(width)
        ids = np.where(place < lengths[:, None], tokens[np.minimum(starts[:, None] + place, len(tokens) - 1)], -1)
        ranks = np.full((len(rows), width), NONE, np.int32)
        real = ids[:, 1:] >= 0
        ranks[:, :-1][real] = self.pair_ranks(ids[:, :-1][real], ids[:, 1:][real])
        done_rows, done_ids = [], []
        while len(rows):
            at = ranks.argmin(axis=1)
            line = np.arange(len(rows))
            best = ranks[line, at]
            over = best == NONE
            if over.any():
                left = ids[over]
                counts[rows[over]] = (left >= 0).sum(axis=1)
                done_rows.append(rows[over])
                done_ids.append(left[left >= 0])
                ids, ranks, rows, at, best = ids[~over], ranks[~over], rows[~over], at[~over], best[~over]
                line = line[: len(rows)]
                if not len(rows):
                    break
            # The pair at ``at`` becomes one token; what follows moves one place to the left.
            moved = place[: ids.shape[1] - 1] > at[:, None]
            ids[line, at] = best
            ids = np.where(moved, ids[:, 1:], ids[:, :-1])
            ranks = np.where(moved, ranks[:, 1:], ranks[:, :-1])
            for first in (at - 1, at):
                ok = (first >= 0) & (first + 1 < ids.shape[1])
                ok[ok] = ids[line[ok], first[ok] + 1] >= 0
                own = (first >= 0) & (first < ids.shape[1])
                ranks[line[own], first[own]] = NONE
                ranks[line[ok], first[ok]] = self.pair_ranks(ids[line[ok], first[ok]], ids[line[ok], first[ok] + 1])
        return np.concatenate(done_rows), np.concatenate(done_ids).astype(np.int32)

    def _merge_long(self, ids: list[int]) -> list[int]:
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first = self.pair_ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank != NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has merged with another neighbour
            ids[i], ids[j] = rank, -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids):
                    one, two = ids[k], ids[after[k]]
                    new = int(self.pair_ranks(np.array([one]), np.array([two]))[0])
                    if new != NONE:
                        heapq.heappush(heap, (new, k, one, two))
        return [x for x in ids if x >= 0]


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


@lru_cache(maxsize=2)
def _table(ranks: bytes, pattern: str) -> PieceTable:
    """What a worker process has merged so far."""
    vocabulary, split = _vocabulary(ranks), regex.compile(pattern).findall

    def merged(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts: list[str] = []
        cuts = [0]
        for text in texts:
            parts += split(text)
            cuts.append(len(parts))
        ids, at = vocabulary.merge([p.encode() for p in parts])
        return ids, at[np.array(cuts)]

    return PieceTable(merged)


def encode_block(column: pa.Array, ranks: bytes, pattern: str = SPLIT_PATTERN) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block in order, and n + 1 offsets."""
    distinct, order, rows = pieces(column)
    ids, at = _table(ranks, pattern).encode(distinct, order)
    return ids, at[rows]


def read_ranks(path: str | None = None) -> bytes:
    """A rank file: a base64 token and its rank a line. By default the 50k file in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids``, the token ids of ``text``, for every row of ``docs``.

    A null or empty text has no ids. Repeated rows stay, other columns go. The
    pattern must cut wherever :func:`tabsmith.llm.ragged.pieces` does.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids, at = encode_block(batch.column("text"), ranks, pattern)
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(key), lists], names=[key, "ids"])

    schema = T.StructType([docs.schema[key], T.StructField("ids", T.ArrayType(T.IntegerType(), False))])
    return docs.select(key, docs["text"].cast("string").alias("text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """All rows and columns of ``encoded`` with ``decoded``, the bytes that ``ids`` stand for (null: none).

    A column ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            lists = batch.column("ids")
            step = max(1, (batch.num_rows << 20) // (len(lists.values) + 1))
            for start in range(0, batch.num_rows, step):
                some = batch.slice(start, step)
                sizes = np.array(some.column("ids").value_lengths().fill_null(0), np.int64)
                data, at = take(vocabulary.bytes, vocabulary.offsets, some.column("ids").flatten().to_numpy())
                rows = at[np.concatenate([[0], np.cumsum(sizes)])]
                texts = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(rows), pa.py_buffer(np.ascontiguousarray(data))])
                yield pa.RecordBatch.from_arrays([*some.columns, texts.cast(pa.binary())], names=[*names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
