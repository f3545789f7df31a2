"""Columns of text cut into pieces that repeat, so that each distinct piece is worked on once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tabsmith.llm.words import text_bytes

_OTHER, _BLANK, _LETTER, _MARK, _APOSTROPHE, _DIGIT = range(6)
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t\n\r")] = _BLANK
_KINDS[65:91] = _KINDS[97:123] = _LETTER
_KINDS[33:48] = _KINDS[58:65] = _KINDS[91:97] = _KINDS[123:127] = _MARK
_KINDS[39], _KINDS[48:58] = _APOSTROPHE, _DIGIT


def _cuts(blanks_apart: bool) -> np.ndarray:
    """Whether to cut between two bytes, by eight times the kind of the first plus that of the second."""
    cut = np.zeros((8, 8), bool)
    cut[[_LETTER, _MARK, _APOSTROPHE, _DIGIT], _BLANK] = True
    cut[_LETTER, [_MARK, _APOSTROPHE]] = cut[_MARK, _LETTER] = True
    if blanks_apart:
        cut[_BLANK, :] = True
        cut[_BLANK, _BLANK] = False
    return cut.ravel()


def pieces(column: pa.Array, bytes_as: np.ndarray | None = None, blanks_apart: bool = False) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces of a block of texts, the piece numbers of all texts in order, and n + 1 offsets.

    Joined, the pieces of a text are the text. They are cut where no token of
    common word tokenizers crosses: before white space that follows a word,
    after a letter that ASCII punctuation follows, and between ASCII punctuation
    other than an apostrophe and a letter. ``blanks_apart`` also cuts between
    white space and the word after it, and ``bytes_as`` replaces single bytes first.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return [], np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    if bytes_as is not None:
        data = bytes_as[data]
    kinds = _KINDS[data]
    # Letters of Latin-1 begin with C3; other characters outside ASCII may be white space or marks, so no cut follows them.
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    kinds[accented[(data[accented] != 0x97) & (data[accented] != 0xB7)]] = _LETTER
    cut = np.zeros(len(data), bool)
    cut[1:] = _cuts(blanks_apart)[(kinds[:-1] << 3) | kinds[1:]]
    cut[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts, len(data)).astype(np.int64)
    spans = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    coded = spans.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), np.searchsorted(starts, offsets)


def take(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``index`` of a ragged array (``values`` cut at ``offsets``), as values and offsets."""
    sizes = np.diff(offsets)[index]
    at = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(at[-1]) + np.repeat(offsets[index] - at[:-1], sizes)], at


class PieceTable:
    """Token ids of the first ``most`` distinct pieces met, which are the frequent ones; others are encoded each time."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 400_000):
        self._encode, self._most = encode, most
        self._rows: dict[str, int] = {}
        self._ids, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, distinct: list[str], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces ``order`` of ``distinct``, and their offsets."""
        ids, offsets, rows = self._ids, self._offsets, self._rows
        new = [p for p in distinct if p not in rows]
        added = dict(zip(new, range(len(rows), len(rows) + len(new))))
        if new:
            more, at = self._encode(new)
            offsets = np.concatenate([offsets, at[1:] + len(ids)])
            ids = np.concatenate([ids, more.astype(np.int32)])
        index = np.array([added[p] if p in added else rows[p] for p in distinct], np.int64)
        if new and len(rows) + len(new) <= self._most:
            rows.update(added)
            self._ids, self._offsets = ids, offsets
        return take(ids, offsets, index[order])
