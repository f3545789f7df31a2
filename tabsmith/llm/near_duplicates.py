"""Groups of near-duplicate documents by b-bit MinHash.

Every document becomes its set of distinct word shingles. Of each of
``bands * rows`` hash functions only the set's minimum counts: groups of minima
make the band keys under which similar documents meet, and the lowest two bits
of the minima are packed into a signature. Where documents meet, the share of
equal bits, corrected for chance collisions, estimates their similarity; pairs
well below the threshold go no further. What remains is grouped, and the exact
similarity of whole sets decides every link.

Size and skew:

* equal sets are one class from the start, found by a hash aggregate;
* a task never returns pairs, only one edge from each document to the smallest
  member of the group that it found, so output stays linear in the input;
* a band key or group with very many members is dealt out as tiles: its members
  fall into blocks, and each pair of blocks is a unit of work of bounded size.
  All pairs of members still meet, in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.graph import connected_components
from tabsmith.llm.joins import broadcast_if_small
from tabsmith.llm.words import blocks, run_bounds, shingle_sets, whole_groups
from tabsmith.workspace import ensure_checkpoint_dir


@dataclass(frozen=True)
class MinHashParams:
    """Two sets of similarity 0.85 miss each other in all bands with a chance of about 1 in 80,000."""

    percent: int = 85
    shingle_words: int = 5
    bands: int = 24
    rows: int = 6
    #: How far an estimate may lie below the threshold: four standard errors of 128 two-bit values.
    slack: float = 0.15
    #: Documents of a band key, and shingles of a group, that one block holds.
    block_rows: int = 4096
    block_shingles: int = 1 << 20


SIGNED = 128  # minima whose low bits a signature keeps
_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(20240607).integers(1, 1 << 32, n, dtype=np.uint32) | np.uint32(1)


def minima(values: list[np.ndarray], n: int) -> np.ndarray:
    """For each set (none of them empty) its minimum under ``n`` hash functions."""
    flat = np.concatenate(values)
    flat = (flat ^ (flat >> np.uint64(32))).astype(np.uint32)
    at = np.concatenate([[0], np.cumsum([len(v) for v in values])])
    out = np.full((len(values), n), 0xFFFFFFFF, np.uint32)
    multipliers = _multipliers(n)
    first = 0
    while first < len(values):  # pieces that stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(at, at[first] + 65536, side="right")) - 1)
        piece, cuts = flat[at[first] : at[last]], at[first:last] - at[first]
        for k in range(n):
            hashed = piece * multipliers[k]
            hashed ^= hashed >> np.uint32(15)
            out[first:last, k] = np.minimum.reduceat(hashed * np.uint32(0x2C1B3C6D), cuts)
        first = last
    return out


def pack_low_bits(lows: np.ndarray) -> np.ndarray:
    """Two low bits of each minimum: one plane of first bits, one of second bits, as 64-bit words."""
    planes = [np.packbits((lows[:, :SIGNED] >> np.uint32(b)) & np.uint32(1), axis=1) for b in (0, 1)]
    return np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.uint64)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal two-bit values, less the quarter that is equal by chance."""
    half = others.shape[-1] // 2
    differ = one ^ others
    unequal = np.bitwise_count(differ[..., :half] | differ[..., half:]).sum(axis=-1, dtype=np.int64)
    return 1 - unequal / SIGNED / 0.75


def _sign(params: MinHashParams):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = shingle_sets(batch.column("text"), params.shingle_words)
            n = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(n)
            bands: list = [None] * len(sets)
            signatures: list = [None] * len(sets)
            digests = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                lows = minima([sets[i] for i in full], params.bands * params.rows)
                packed = pack_low_bits(lows)
                weights = np.random.default_rng(7).integers(1, 1 << 63, params.rows, dtype=np.uint64) | np.uint64(1)
                keys = (lows.reshape(len(full), params.bands, params.rows).astype(np.uint64) * weights).sum(axis=2, dtype=np.uint64)
                keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(params.bands, dtype=np.uint64)
                for i, key, signature in zip(full, keys.view(np.int64), packed):
                    bands[i], signatures[i] = key, signature.tobytes()
                    digests[i] = sets[i].sum(dtype=np.uint64), (sets[i] * (sets[i] >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(n), pa.array(digests[:, 0].view(np.int64)), pa.array(digests[:, 1].view(np.int64)),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
            )

    return sign


def _similar(threshold: float):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "tile"]):
            at = run_bounds(table, ["key", "tile"])
            ids = table.column("doc_id").to_numpy()
            packed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(ids), -1)
            sizes = np.diff(at)
            twos = at[:-1][sizes == 2]
            twos = twos[estimated_similarity(packed[twos], packed[twos + 1]) >= threshold]
            a, b = [ids[twos + 1]], [ids[twos]]
            for start, size in zip(at[:-1][sizes > 2], sizes[sizes > 2]):
                rows = packed[start : start + size]
                roots = _reached(len(rows), lambda i, rest: estimated_similarity(rows[i], rows[rest]) >= threshold)
                a.append(ids[start : start + size][roots != np.arange(size)])
                b.append(ids[start + roots[roots != np.arange(size)]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return similar


def _reached(n: int, linked) -> np.ndarray:
    """For each of n members the first member of its component.

    ``linked(i, rest)`` says which of ``rest`` are linked with i. Members leave
    ``rest`` once reached, so a group of close copies takes few comparisons.
    """
    roots = np.arange(n)
    rest = np.arange(n)
    while len(rest):
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and len(rest):
            found = linked(queue.pop(), rest)
            queue.extend(rest[found])
            roots[rest[found]] = root
            rest = rest[~found]
    return roots


def _confirm(params: MinHashParams):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["grouped", "tile"]):
            at = run_bounds(table, ["grouped", "tile"])
            ids = table.column("doc_id").to_numpy()
            for start, stop in zip(at[:-1], at[1:]):
                if stop - start < 2:
                    continue
                text = pa.concat_arrays(table.column("text").slice(start, stop - start).chunks)
                sets = shingle_sets(text, params.shingle_words)
                roots = _exact_groups(sets, params.percent)
                moved = np.flatnonzero(roots != np.arange(len(roots)))
                own = ids[start:stop]
                yield pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[roots[moved]])], names=["a", "b"])

    return confirm


def _exact_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    sizes = np.array([len(s) for s in sets], np.int64)
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(sizes)])
    marks = np.zeros(len(names), np.int32)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        own = flat[at[i] : at[i + 1]]
        fits = (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])) & (sizes[rest] > 0)
        near = rest[fits]
        if not len(near):
            return fits
        marks[own] = 1
        lengths = sizes[near]
        cuts = np.concatenate([[0], np.cumsum(lengths)])
        index = np.arange(cuts[-1]) + np.repeat(at[near] - cuts[:-1], lengths)
        shared = np.add.reduceat(marks[flat[index]], cuts[:-1])
        marks[own] = 0
        fits[fits] = 100 * shared >= percent * (lengths + sizes[i] - shared)
        return fits

    return _reached(len(sets), linked)


def _in_tiles(rows: DataFrame, key: str, weight: Column, most: int) -> DataFrame:
    """``rows`` with a column ``tile``, so that all rows of one key and tile are a bounded unit of work.

    Keys of a weight up to ``most`` have one tile. Rows of a heavier key fall
    into blocks and go to the tile of every pair of blocks that holds theirs.
    """
    heavy = rows.groupBy(key).agg(F.sum(weight).alias("_weight")).where(F.col("_weight") > most)
    heavy = heavy.select(key, F.ceil(F.col("_weight") / most).cast("long").alias("_blocks")).checkpoint()
    if heavy.isEmpty():
        return rows.withColumn("tile", F.lit(0).cast("long"))
    joined = rows.join(broadcast_if_small(heavy), key, "left")
    own = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.col("_blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda j: F.least(own, j) * F.col("_blocks") + F.greatest(own, j))
    return joined.withColumn("tile", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long"))))).drop("_blocks")


def near_duplicate_groups(docs: DataFrame, params: MinHashParams = MinHashParams()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if ``100 * |A and B| >= percent * |A or B|`` for
    their shingle sets; ``component_id`` is the smallest id that links lead to.
    A text that is null, empty or all white space has no shingles and is linked
    with nothing. Rows that share a ``doc_id`` are one group; a row without one
    joins the group of an equal text, if any. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = docs.mapInArrow(_sign(params), _SIGNATURE).checkpoint()
    same = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    classes = classes.checkpoint()
    firsts = classes.select(F.col("first_id").alias("doc_id"))

    banded = signed.join(firsts, "doc_id", "left_semi").select("doc_id", "signature", F.explode("bands").alias("key"))
    met = _in_tiles(banded, "key", F.lit(1), params.block_rows).repartition("key", "tile").sortWithinPartitions("key", "tile", "doc_id")
    likely = connected_components(met.mapInArrow(_similar(params.percent / 100 - params.slack), "a long, b long"))

    sized = likely.select(F.col("node").alias("doc_id"), F.col("component").alias("grouped")).join(signed.select("doc_id", "n_shingles"), "doc_id")
    tiled = _in_tiles(sized, "grouped", F.col("n_shingles"), params.block_shingles).drop("n_shingles")
    whole = tiled.join(docs, "doc_id").repartition("grouped", "tile").sortWithinPartitions("grouped", "tile", "doc_id")
    linked = connected_components(whole.mapInArrow(_confirm(params), "a long, b long"))

    named = classes.join(linked, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return signed.select("doc_id", *same).join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
