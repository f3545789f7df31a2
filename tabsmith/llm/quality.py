"""Text quality: an additive model over shape features of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.llm.additive_model import AdditiveModel
from tabsmith.llm.words import blocks, span_hashes, text_bytes, word_spans

FEATURES = [
    "words", "word_bytes", "line_words", "capitals", "digits", "stops", "symbols", "symbol_ends", "lone_symbols",
    "beyond_ascii", "repeats_before", "distinct_words", "distinct_lines",
]
#: Labelled rows that a model learns from at most; which ones depends on their ids alone.
MOST_ROWS = 20_000

_IN_LINE = np.ones(256, bool)
_IN_LINE[10] = False


def _marked(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


_CAPITALS, _DIGITS = _marked((65, 90)), _marked((48, 57))
_LETTERS = _marked((65, 90), (97, 122), (0xC3, 0xF4))
_STOPS = _marked(*((ord(c), ord(c)) for c in ".,;:?'\"()-"))
_SYMBOLS = _marked((33, 47), (58, 64), (91, 96), (123, 126)) & ~_STOPS


def totals(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``marks`` over each row."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def capitals(data: np.ndarray) -> np.ndarray:
    """Marks A-Z and the capitals of Latin-1."""
    found = _CAPITALS[data]
    found[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    return found


def _distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(values[a:b])) for a, b in zip(offsets[:-1], offsets[1:])], np.int64)


def shape_features(column: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` for each text; all but the first three are shares. Empty texts have zeros."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    line_starts, line_ends, lines = word_spans(data, offsets, _IN_LINE)
    words = np.diff(rows)
    each_word, each_line = np.maximum(words, 1), np.maximum(np.diff(lines), 1)
    letters = np.maximum(totals(_LETTERS[data], offsets), 1)
    size = np.maximum(np.diff(offsets), 1)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[rows[:-1][rows[:-1] < len(same)]] = False
    last = _SYMBOLS[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    return np.column_stack([
        np.log1p(words),
        totals(ends - starts, rows) / each_word,
        np.log1p(words / each_line),
        totals(capitals(data), offsets) / letters,
        totals(_DIGITS[data], offsets) / size,
        totals(_STOPS[data], offsets) / size,
        totals(_SYMBOLS[data], offsets) / size,
        totals(last, rows) / each_word,
        totals(last & (ends - starts == 1), rows) / each_word,
        totals(data >= 0xC0, offsets) / size,
        totals(same, rows) / each_word,
        _distinct(hashes, rows) / each_word,
        _distinct(span_hashes(data, line_starts, line_ends), lines) / each_line,
    ])


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> AdditiveModel:
    """Learn to tell texts with ``label`` 1 from those with 0.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either, and
    labels without a document, don't count. Of more than ``most_rows`` labelled
    documents those with the lowest hash of their id are taken.
    """
    chosen = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            values = shape_features(batch.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), lists], names=["doc_id", "label", "x"])

    joined = docs.select("doc_id", docs["text"].cast("string").alias("text")).join(chosen, "doc_id").select("doc_id", "text", "label")
    schema = T.StructType([joined.schema["doc_id"], joined.schema["label"], T.StructField("x", T.ArrayType(T.DoubleType()))])
    rows = joined.mapInArrow(measured, schema).orderBy("doc_id").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel().fit(x, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``score``, the probability that ``text`` is good.

    Null and empty texts are scored like any other. A column ``score`` is replaced.
    """
    docs = docs.drop("score").withColumn("text", F.col("text").cast("string"))
    names = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            score = pa.array(model.score(shape_features(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*names, "score"])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
