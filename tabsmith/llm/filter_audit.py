"""How text filters interact: what each removes alone, after others, and in every order.

Each filter has a sorted list of the ids that fail it, one for each part of the
corpus and range of ids. Within a range, unions and differences of those lists
give what a filter still removes once others have run. Their sizes are summed
over the ranges, so no list ever covers more than one range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import permutations
from math import factorial
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.words import blocks
from tabsmith.workspace import ensure_checkpoint_dir

#: Tells from a text's UTF-8 bytes and its words whether it fails.
TextFilter = Callable[[bytes, list[bytes]], bool]


def few_words(text: bytes, words: list[bytes]) -> bool:
    return len(words) < 50


def repeated_words(text: bytes, words: list[bytes]) -> bool:
    return 100 * len(set(words)) < 65 * len(words)


def many_capitals(text: bytes, words: list[bytes]) -> bool:
    capitals = len(text) - len(text.translate(None, ascii_uppercase.encode()))
    return 100 * capitals > 5 * len(text.decode())


def odd_symbols(text: bytes, words: list[bytes]) -> bool:
    return len(text.translate(None, b"#$%&*|")) < len(text)


#: A to D; the last filter, here E, always removes copies of texts with a smaller id.
TEXT_FILTERS = (few_words, repeated_words, many_capitals, odd_symbols)
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
#: What else is known of an id, in the column that holds a document's failures.
_FIRST, _GOOD, _TOXIC = 1, 2, 4
_RANGE_ROWS = 1 << 18


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted ``ids`` that are not among the sorted ``others``, each looked up by bisection."""
    if not len(others):
        return ids
    at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
    return ids[others[at] != ids]


def union(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Both sorted lists as one; the shorter is looked up in the longer."""
    few, many = sorted((ids, others), key=len)
    new = without(few, many)
    return np.insert(many, np.searchsorted(many, new), new)


def interactions(n_docs: int, failing: list[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """``COUNTS`` for every set of filters that ran before (as bits) and every filter, from sorted lists of ids."""
    n, everyone = len(failing), (1 << len(failing)) - 1
    gone = [np.zeros(0, np.int64)]
    for ran in range(1, everyone + 1):
        gone.append(union(gone[ran & (ran - 1)], failing[(ran & -ran).bit_length() - 1]))
    out = np.zeros((everyone + 1, n, len(COUNTS)), np.int64)
    for i, own in enumerate(failing):
        unique, shapley = len(without(own, gone[everyone ^ 1 << i])), 0
        for ran in range(everyone + 1):
            if ran >> i & 1:
                continue
            removed = without(own, gone[ran])
            shapley += len(removed) * factorial(ran.bit_count()) * factorial(n - 1 - ran.bit_count())
            lost = [len(removed) - len(without(removed, marked)) for marked in (good, toxic)]
            out[ran, i] = [n_docs - len(gone[ran | 1 << i]), len(removed), len(own) - len(removed), unique, *lost, 0]
        out[:, i, -1] = shapley
    return out


def _id_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by id in pieces of about ``_RANGE_ROWS``; an id is never in two pieces."""
    held = None
    for batch in batches:
        held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
        if len(held) >= _RANGE_ROWS:
            ids = held.column("doc_id").to_numpy()
            cut = int(np.searchsorted(ids, ids[-1]))
            if cut:
                yield held.slice(0, cut)
                held = held.slice(cut)
    if held:
        yield held


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Sequence[TextFilter] = TEXT_FILTERS, part: str = "source") -> DataFrame:
    """What every filter removes at every step of every order, for each value of ``part``.

    The text ``filters`` are called A, B and so on; one more follows them, which
    removes each text that a smaller ``doc_id`` has too, whether or not that
    document was removed. ``filter_order`` names the filters from left to right
    and ``step`` one of them, from 1. The counts are of documents in the part:

    * ``kept`` after the step and ``removed`` by it, the latter also among the
      documents whose ``labels`` say ``quality`` = 1 (``good_lost``) or
      ``toxic`` = 1 (``toxic_lost``);
    * ``redundant``: failing this filter, but removed earlier;
    * ``unique_fails``: failing this filter only;
    * ``shapley``: removed by this filter, summed over all orders.

    A null text counts as empty, a null part as an empty string. A document is
    its ``doc_id``: a row without one takes no part, and rows that share one
    count once for each part, failing what any of them fails, but not as copies
    if one of their texts is new.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    n = len(filters) + 1

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            fails, digests = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = text.split()
                fails.append(sum(bool(fail(text, words)) << i for i, fail in enumerate(filters)))
                digests.append(xxhash.xxh3_128_digest(text))
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "facts", "digest"])

    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    known = texts.mapInArrow(judged, "doc_id long, part string, facts long, digest binary").checkpoint()
    firsts = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = F.when(F.col("quality") == 1, _GOOD).otherwise(0) + F.when(F.col("toxic") == 1, _TOXIC).otherwise(0)
    no_part = F.lit(None).cast("string").alias("part")
    rows = (
        known.select("doc_id", "part", "facts")
        .unionByName(firsts.select("doc_id", no_part, F.lit(_FIRST).cast("long").alias("facts")))
        .unionByName(labels.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), no_part, marks.cast("long").alias("facts")))
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _id_ranges(batches):
            ids, facts = piece.column("doc_id").to_numpy(), piece.column("facts").to_numpy()
            parts = piece.column("part").combine_chunks().dictionary_encode()
            codes = parts.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            first, good, toxic = (np.unique(ids[(codes < 0) & (facts & mark > 0)]) for mark in (_FIRST, _GOOD, _TOXIC))
            by_part = np.argsort(codes, kind="stable")
            for code, rows in enumerate(np.split(by_part, np.searchsorted(codes[by_part], np.arange(len(parts.dictionary) + 1)))[1:-1]):
                own = np.unique(ids[rows])
                failing = [np.unique(ids[rows][facts[rows] >> i & 1 > 0]) for i in range(n - 1)]
                counts = interactions(len(own), [*failing, without(own, first)], good, toxic)
                ran, which = np.divmod(np.arange(n << n), n)
                columns = [pa.array([parts.dictionary[code].as_py()] * (n << n)), pa.array(ran), pa.array(which)]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, counts.reshape(-1, len(COUNTS)).T)], names=["part", "ran", "filter", *COUNTS])

    sizes = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        counted, "part string, ran long, filter long, " + ", ".join(f"{c} long" for c in COUNTS)
    )
    sizes = sizes.groupBy("part", "ran", "filter").agg(*[F.sum(c).alias(c) for c in COUNTS])
    steps = [
        ("".join(ascii_uppercase[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
        for order in permutations(range(n))
        for step in range(n)
    ]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, ran long, filter long")
    return sizes.join(F.broadcast(steps), ["ran", "filter"]).select("part", "filter_order", "step", *COUNTS)
