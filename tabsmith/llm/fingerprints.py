"""Document fingerprints that compare documents of very unequal length.

A fingerprint keeps every word-shingle hash below a fixed fraction of the hash
range. Its size follows the document's, the fingerprint of joined documents is
the union of theirs, and the share of one fingerprint that another holds
estimates how much of the one document the other contains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.words import blocks, shingle_sets

#: One shingle in so many is kept.
SCALE = 4


def sketch(shingles: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The hashes below a ``scale``-th of the 64-bit range, as sorted 32-bit values."""
    low = shingles[shingles < np.uint64((1 << 64) // scale)]
    return np.unique((low * np.uint64(scale)) >> np.uint64(32)).astype(np.uint32)


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of both documents together."""
    return np.union1d(one, other)


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """About how much of the first document's shingles the second has; 0 if nothing of the first was kept."""
    return len(np.intersect1d(one, other, assume_unique=True)) / len(one) if len(one) else 0.0


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """About the share of both documents' shingles that they have in common; 0 if nothing of either was kept."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    total = len(one) + len(other) - shared
    return shared / total if total else 0.0


def as_text(shingles: np.ndarray, scale: int = SCALE) -> str:
    """A fingerprint as text: a digest of the whole shingle set, then the sketch in base64.

    The digest tells equal sets from different ones that are too small for
    their sketches to hold anything.
    """
    return f"{int(shingles.sum(dtype=np.uint64)):016x}.{base64.b64encode(sketch(shingles, scale).astype('<u4')).decode()}"


def from_text(fingerprint: str) -> np.ndarray:
    """The sketch in a fingerprint."""
    return np.frombuffer(base64.b64decode(fingerprint.partition(".")[2]), "<u4")


def likeness(one: str, other: str) -> float:
    """Similarity of two fingerprints: 1 for equal sets, else estimated."""
    return 1.0 if one[:16] == other[:16] else similarity(from_text(one), from_text(other))


def with_next(docs: DataFrame, pieces: int | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) dealt out so that each document's successor follows it.

    The successor is the next document in descending order of ``doc_id``; the
    last one's is the first. Every partition is a range of ids in that order
    (``borrowed`` false), followed by a copy of the first document of the range
    after it (``borrowed`` true), so texts are shuffled once and no task sees more
    than its range. Rows of equal ``doc_id`` are ordered by text; rows without one
    come last.
    """
    spark = docs.sparkSession
    pieces = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / pieces for i in range(1, pieces)] or [0.5]
    ids = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"))
    cuts = np.unique(np.array(ids.agg(F.percentile_approx("id", F.array(*map(F.lit, shares)), 100 * pieces)).first()[0] or [], np.int64))

    def piece_of(values: np.ndarray) -> np.ndarray:
        return len(cuts) - np.searchsorted(cuts, values, side="left")

    @F.pandas_udf("int")
    def piece(values: pd.Series) -> pd.Series:
        return pd.Series(piece_of(values.to_numpy()))

    # One row for each range.
    first = {r["piece"]: r["top"] for r in ids.groupBy(piece("id").alias("piece")).agg(F.max("id").alias("top")).collect()}
    order = sorted(first)
    lender = {first[p]: order[i - 1] for i, p in enumerate(order)}

    @F.pandas_udf("array<int>")
    def places(values: pd.Series) -> pd.Series:
        own = piece_of(values.to_numpy())
        return pd.Series([[p, -1 - lender[v]] if v in lender else [p] for p, v in zip(own.tolist(), values.tolist())])

    placed = docs.withColumn("_id", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("_place", F.explode(places("_id")))
    placed = placed.withColumn("borrowed", F.col("_place") < 0).withColumn("_place", F.when(F.col("borrowed"), -1 - F.col("_place")).otherwise(F.col("_place")))
    dealt = placed.repartitionById(len(cuts) + 1, F.col("_place"))
    return dealt.sortWithinPartitions("_place", "borrowed", F.desc("_id"), "text").select("doc_id", "text", "borrowed")


def compare_with_edits(docs: DataFrame, scale: int = SCALE) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy has the last half of its characters replaced by as many from
    the beginning of the next document, see :func:`with_next`. Returns ``doc_id``,
    ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited copy and to the next
    document). A null text counts as empty; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        for batch in blocks(batches):
            texts = batch.column("text").to_pylist()
            prints = [as_text(s, scale) for s in shingle_sets(batch.column("text"))]
            rows = list(zip(batch.column("doc_id").to_pylist(), texts, prints, batch.column("borrowed").to_pylist()))
            rows = [last, *rows] if last else rows
            last = rows[-1]
            pairs = [(one, two) for one, two in zip(rows, rows[1:]) if not one[3]]
            edited = [one[1][: len(one[1]) - len(one[1]) // 2] + two[1][: len(one[1]) // 2] for one, two in pairs]
            column = pa.array(edited, pa.string())
            edited_prints = [as_text(s, scale) for s in shingle_sets(column)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([one[0] for one, _ in pairs], pa.int64()),
                    pa.array([len(one[1]) for one, _ in pairs], pa.int64()),
                    column,
                    pa.array([one[2] for one, _ in pairs], pa.string()),
                    pa.array(edited_prints, pa.string()),
                    pa.array([likeness(one[2], e) for (one, _), e in zip(pairs, edited_prints)], pa.float64()),
                    pa.array([likeness(one[2], two[2]) for one, two in pairs], pa.float64()),
                ],
                names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs).mapInArrow(run, schema)
