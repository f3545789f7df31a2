"""Token ids of a corpus in files: fixed-width bit packing with random access.

``write_tokens`` encodes documents in ascending order of their id and stores
the ids of all documents as one sequence. A file is Parquet; each of its rows
is a block of whole documents, with

=============  ==================================================================
part, block    place of the block in the sequence
first          ids of the same part before the block
doc_ids, ends  its documents, and where in the block each one's ids end
bits           bits of an id: as few as the vocabulary needs
packed         the ids, each in ``bits`` bits, highest bit first
=============  ==================================================================

Id i of a block lies at bit ``i * bits``, so any span can be unpacked without
what comes before it. Spark writes and reads the files, so they may be in any
store that it reaches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.llm.joins import broadcast_if_small
from tabsmith.llm.ragged import PieceTable, pieces
from tabsmith.llm.words import LOWER, blocks

_BLOCKS = "part int, block int, first long, n_ids long, doc_ids array<long>, ends array<long>, bits int, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, highest bit first; the last byte is filled up with zeros."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    spread = (ids.astype(np.uint32)[:, None] >> np.arange(bits - 1, -1, -1, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8)).tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f">u{bits // 8}")[start:stop].astype(np.uint32)
    first = start * bits // 8
    spread = np.unpackbits(np.frombuffer(packed, np.uint8)[first : -(-stop * bits // 8)])
    spread = spread[start * bits - first * 8 :][: (stop - start) * bits].reshape(-1, bits)
    out = np.zeros(len(spread), np.uint32)
    for column in range(bits):
        out = (out << np.uint32(1)) | spread[:, column]
    return out


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


@lru_cache(maxsize=2)
def _table(definition: str) -> PieceTable:
    """What a worker process has encoded so far.

    New pieces are encoded together, set apart by a special token, and the
    result is cut at that token.
    """
    tokenizer = _tokenizer(definition)
    mark = next(iter(tokenizer.get_added_tokens_decoder().items()), None)

    def encoded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if mark is None:
            lists = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for x in lists for i in x], np.int64), np.concatenate([[0], np.cumsum([len(x) for x in lists])])
        groups = [mark[1].content.join([*texts[i : i + 256], ""]) for i in range(0, len(texts), 256)]
        ids = np.concatenate([np.array(x.ids, np.int64) for x in tokenizer.encode_batch_fast(groups, add_special_tokens=False)])
        ends = np.flatnonzero(ids == mark[0])
        return ids[ids != mark[0]], np.concatenate([[0], ends - np.arange(len(ends))])

    return PieceTable(encoded)


def encode_block(column: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a block in order, and n + 1 offsets.

    For tokenizers that drop white space and never join letters with ASCII
    punctuation. A text that holds a special token's own text is encoded whole.
    """
    tokenizer = _tokenizer(definition)
    lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
    distinct, order, rows = pieces(column, LOWER if lower else None, blanks_apart=True)
    ids, at = _table(definition).encode(distinct, order)
    at = at[rows]
    special = np.zeros(len(column), bool)
    for token in tokenizer.get_added_tokens_decoder().values():
        special |= pc.match_substring(column, token.content).fill_null(False).to_numpy(zero_copy_only=False)
    if special.any():
        lists = [tokenizer.encode(column[i].as_py(), add_special_tokens=False).ids if special[i] else ids[at[i] : at[i + 1]] for i in range(len(column))]
        ids, at = np.concatenate([np.asarray(x, np.int64) for x in lists]), np.concatenate([[0], np.cumsum([len(x) for x in lists])])
    return ids, at


def read_definition(path: str | None = None) -> str:
    """A tokenizer's JSON file, by default the 49k word vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every ``text`` of ``docs``, append ``end_id`` to each, and write all to the new folder ``path``.

    A null or empty text is ``end_id`` alone. Rows that share a ``doc_id`` all
    stay, ordered by their text; those without one come first. Special tokens
    are not added.
    """
    bits = max(int(_tokenizer(definition).get_vocab_size()) - 1, end_id, 1).bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for number, batch in enumerate(blocks(batches)):
            ids, at = encode_block(batch.column("text"), definition)
            ends = at[1:] + np.arange(1, len(at))
            whole = np.empty(len(ids) + batch.num_rows, np.int64)
            last = np.zeros(len(whole), bool)
            last[ends - 1] = True
            whole[last], whole[~last] = end_id, ids
            row = {
                "part": part, "block": number, "first": first, "n_ids": len(whole), "doc_ids": batch.column("doc_id").to_pylist(),
                "ends": ends, "bits": bits, "packed": pack(whole, bits),
            }
            first += len(whole)
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, _BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(_BLOCKS).parquet(path)
    # One row for each part that was written, whatever the size of the corpus.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = stored.join(broadcast_if_small(before), "part").select((F.col("before") + F.col("first")).alias("first"), "doc_ids", "ends", "bits", "packed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(row["packed"], row["bits"], 0, int(ends[-1])).astype("<u4")
                texts = pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]), texts], names=["doc_id", "start", "ids"])

    return placed.mapInArrow(run, "doc_id long, start long, ids binary")
