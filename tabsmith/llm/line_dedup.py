"""Removal of lines that many documents share.

Lines are compared by a 128-bit hash of their normalised text, so shuffles
carry hashes and document ids, never lines. A text is put together again from
the lines that stay, in their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.llm.joins import broadcast_if_small
from tabsmith.llm.words import WHITE_SPACE, blocks
from tabsmith.workspace import ensure_checkpoint_dir


def line_key(line: str, min_chars: int) -> bytes | None:
    """The hash of a line without outer white space and with A-Z in lower case; None if that is too short to count."""
    key = line.strip(WHITE_SPACE.decode())
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """All rows and columns of ``docs``, shared lines removed from ``text``, with ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters that ``min_docs`` documents or
    more hold stays only in the one with the largest ``doc_id``, there with all
    its repeats. ``n_lines`` counts the lines before. A null or empty text is one
    empty line and comes back empty. Rows that share a ``doc_id`` count as one
    document; a row without one keeps all its lines. Columns named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.col("text").cast("string"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = {line_key(line, min_chars) for line in text.split("\n")} - {None}
                ids += [doc_id] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column("doc_id").type), pa.array(keys, pa.binary())], names=["doc_id", "line"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("line", T.BinaryType())])
    held = docs.select("doc_id", "text").where("doc_id is not null and text is not null").mapInArrow(hashed, schema).checkpoint()
    shared = held.groupBy("line").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
    shared = shared.where(F.col("n") >= min_docs).select("line", "keeper").checkpoint()
    lost = held.join(broadcast_if_small(shared), "line").where("doc_id < keeper").distinct()
    gone_lines = "lost" + "_" * max(map(len, docs.columns))  # a name that no other column has
    lost = lost.groupBy("doc_id").agg(F.collect_list("line").alias(gone_lines))

    joined = docs.join(lost, "doc_id", "left").select(*docs.columns, gone_lines)
    out = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, lost in zip(batch.column("text").to_pylist(), batch.column(gone_lines).to_pylist()):
                lines = (text or "").split("\n")
                gone = set(lost or ())
                kept = [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines
                texts.append("\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in out.names], names=out.names)

    return joined.mapInArrow(rebuilt, out)
