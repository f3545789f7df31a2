"""Whole columns of text as numpy arrays: words, word hashes and word shingles.

Functions work on the UTF-8 bytes of an Arrow string column, so a block of
documents costs a few vector operations instead of a Python loop over words.
Blocks are cut at about ``BLOCK_BYTES`` of text (one longer document is a block
of its own), which bounds the memory of a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_HASH_CHUNK = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: A byte table that turns A-Z into a-z and leaves everything else as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(WHITE_SPACE)] = False

_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] | None = None


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of at most ``size`` bytes of text, or of one row."""
    for batch in batches:
        ends = np.cumsum(_offsets(batch.column(text))[1] - _offsets(batch.column(text))[0])
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(column.buffers()[1] or bytes(8), dtype=width)[column.offset : column.offset + len(column) + 1]
    return at[:-1].astype(np.int64), at[1:].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and, for n rows, n + 1 offsets into them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts, ends = _offsets(column)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[starts[0] : ends[-1]]
    return data, np.append(starts, ends[-1]) - starts[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE):
    """Start and end byte of every word, and for each row the number of words before it.

    A word is a longest run of bytes that ``word_bytes`` marks; no word crosses rows.
    """
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; equal spans have equal hashes. Spans rise and may overlap."""
    global _powers
    if _powers is None:
        steps = np.full(_HASH_CHUNK, _BASE, np.uint64), np.full(_HASH_CHUNK, pow(_BASE, -1, 1 << 64), np.uint64)
        for x in steps:
            x[0] = 1
        _powers = tuple(np.cumprod(x, dtype=np.uint64) for x in steps)
    powers, inverse = _powers
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + _HASH_CHUNK, side="right")))
        if ends[at] - base > _HASH_CHUNK:  # one span longer than a chunk: hash its pieces in order
            total = np.uint64(0)
            for i in range(int(base), int(ends[at]), _HASH_CHUNK):
                piece = data[i : min(i + _HASH_CHUNK, int(ends[at]))].astype(np.uint64) + np.uint64(1)
                total = mix(np.array([total ^ np.sum(piece * powers[: len(piece)], dtype=np.uint64)]))[0]
            out[at] = total
            at += 1
            continue
        piece = data[base : ends[stop - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * powers[: len(piece)], out=sums[1:])
        s, e = starts[at:stop] - base, ends[at:stop] - base
        out[at:stop] = (sums[e] - sums[s]) * inverse[s]
        at = stop
    return mix(out)


def shingles(hashes: np.ndarray, rows: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of a row, in order, and n + 1 offsets.

    A row with fewer words, but not none, has one shingle: its whole sequence.
    """
    counts = np.diff(rows)
    weights = [np.uint64(pow(_BASE, 2 * j + 3, 1 << 64)) for j in range(width)]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    n = len(hashes)
    full = np.zeros(n, np.uint64)
    partial = []
    for j, weight in enumerate(weights):
        full += padded[j : j + n] * weight
        partial.append(full[rows[:-1][counts == j + 1]] + np.uint64(j + 1) if j + 1 < width else None)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(offsets[-1], np.uint64)
    row = np.repeat(np.arange(len(counts)), sizes)
    out[:] = full[np.arange(offsets[-1]) - offsets[row] + rows[row]]
    for j, values in enumerate(partial[:-1]):
        out[offsets[:-1][counts == j + 1]] = values
    return mix(out), offsets


def shingle_sets(column: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each row's distinct word shingles as sorted 64-bit hashes: A-Z lower-cased, words split at white space."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    values, at = shingles(span_hashes(data, starts, ends), rows, width)
    return [np.unique(values[a:b]) for a, b in zip(at[:-1], at[1:])]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of a partition that is sorted by ``keys``, in tables that never split the rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        new[0] = not held or any(held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in keys)
        cut = np.flatnonzero(new)
        if not len(cut):
            held.append(batch)
            continue
        if held:
            yield pa.Table.from_batches([*held, batch.slice(0, cut[0])])
        if cut[-1] > cut[0]:
            yield pa.Table.from_batches([batch.slice(cut[0], cut[-1] - cut[0])])
        held = [batch.slice(cut[-1])]
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each run of equal keys begins, with the row count at the end."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for k in keys:
        c = table.column(k).to_numpy()
        new[1:] |= c[1:] != c[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)
