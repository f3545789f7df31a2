"""Hard negatives: for a row and each of its closest rows of the same label, the next best rows of other labels.

Vectors are packed into R-trees: sorted and tiled by one coordinate after the
other, so that a run of rows fills a small box. A box bounds the inner product
of every row in it coordinate by coordinate, and the search takes boxes in order
of their upper bounds, leaving out those that can't hold an answer.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.workspace import ensure_checkpoint_dir

LEAF_ROWS, FANOUT = 256, 8
#: Rows of a tree, rows and queries that one task compares, and queries compared at once.
TREE_ROWS, CELL_ROWS, CELL_QUERIES, BATCH = 8_192, 262_144, 65_536, 2_048
_ANY = np.iinfo(np.int64)


def packed_order(points: np.ndarray, labels: np.ndarray, leaf: int = LEAF_ROWS) -> np.ndarray:
    """An order of the rows in which every run of ``leaf`` lies close together: by label, then tiled by the three widest coordinates."""

    def tiled(rows: np.ndarray, axes: list[np.ndarray]) -> list[np.ndarray]:
        axes = [axis for axis in axes if np.ptp(axis[rows])] if len(rows) > leaf else []
        if not axes:
            return [rows]
        rows = rows[np.argsort(axes[0][rows], kind="stable")]
        pages = ceil(len(rows) / leaf)
        slab = leaf * ceil(pages / ceil(pages ** (1 / len(axes))))
        return [piece for at in range(0, len(rows), slab) for piece in tiled(rows[at : at + slab], axes[1:])]

    widest = np.argsort(-np.ptp(points, axis=0), kind="stable")[:3]
    return np.concatenate(tiled(np.arange(len(points)), [labels, *(points[:, i] for i in widest)]))


class Tree:
    """Rows in packed order and, level by level, the boxes around them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.labels, self.points = ids, labels, points
        starts = np.arange(0, len(ids), LEAF_ROWS)
        level = [points, points, labels, labels, ids]
        self.levels = []
        while True:
            folds = (np.minimum, np.maximum, np.minimum, np.maximum, np.minimum)
            level = [fold.reduceat(x, starts, axis=0) for fold, x in zip(folds, level)]
            self.levels.append(level)
            if len(starts) == 1:
                return
            starts = np.arange(0, len(starts), FANOUT)


class Search:
    """The best ``k`` rows found so far for each of a batch of queries.

    A query asks for rows of its own label or of all others, scoring from ``low``
    to ``high``. Higher scores come first, ties by smaller id.
    """

    def __init__(self, points, labels, own, low, high, k: int, same_label: bool):
        self.points, self.labels, self.own, self.low, self.high, self.same = points, labels, own, low, high, same_label
        self.up, self.down = np.maximum(points, 0), np.minimum(points, 0)
        self.ids = np.full((len(points), k), _ANY.max)
        self.scores = np.full((len(points), k), -np.inf)

    def _ahead(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Whether a score and id would be among the best of the queries ``rows``."""
        kth, kth_id = self.scores[rows, -1], self.ids[rows, -1]
        return (scores > kth) | ((scores == kth) & (ids < kth_id))

    def hopeful(self, level: list[np.ndarray], node: int) -> tuple[np.ndarray, float]:
        """The queries that a box may hold an answer for, and the highest score it may hold."""
        least, most, first_label, last_label, least_id = (x[node] for x in level)
        upper = self.up @ most + self.down @ least
        lower = self.up @ least + self.down @ most
        fits = (first_label <= self.labels) & (self.labels <= last_label) if self.same else (first_label != self.labels) | (last_label != self.labels)
        live = np.flatnonzero(fits & (upper >= self.low) & (lower <= self.high) & self._ahead(upper, least_id))
        return live, float(upper[live].max(initial=-np.inf))

    def compare(self, live: np.ndarray, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        """Take over the rows of a leaf that are among the best of the queries ``live``."""
        scores = self.points[live] @ points.T
        fits = ((self.labels[live, None] == labels) == self.same) & (self.own[live, None] != ids)
        fits &= (scores >= self.low[live, None]) & (scores <= self.high[live, None]) & (scores >= self.scores[live, -1:])
        query, row = np.nonzero(fits)
        if not len(query):
            return
        touched = np.unique(query)
        k = self.ids.shape[1]
        all_queries = np.concatenate([np.repeat(touched, k), query])
        all_scores = np.concatenate([self.scores[live[touched]].ravel(), scores[query, row]])
        all_ids = np.concatenate([self.ids[live[touched]].ravel(), ids[row]])
        order = np.lexsort((all_ids, -all_scores, all_queries))
        starts = np.searchsorted(all_queries[order], touched)
        best = order[starts[:, None] + np.arange(k)]
        self.scores[live[touched]], self.ids[live[touched]] = all_scores[best], all_ids[best]

    def run(self, trees: list[Tree]) -> None:
        queue = [(-np.inf, number, len(tree.levels) - 1, 0) for number, tree in enumerate(trees)]
        while queue:
            _, number, depth, node = heapq.heappop(queue)
            tree = trees[number]
            live, _ = self.hopeful(tree.levels[depth], node)
            if not len(live):
                continue
            if not depth:
                rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
                self.compare(live, tree.ids[rows], tree.labels[rows], tree.points[rows])
                continue
            for child in range(node * FANOUT, min((node + 1) * FANOUT, len(tree.levels[depth - 1][4]))):
                live, upper = self.hopeful(tree.levels[depth - 1], child)
                if len(live):
                    heapq.heappush(queue, (-upper, number, depth - 1, child))


def _points(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, the floor of each component times ``scale``; short ones end in zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def _numbers(n: int) -> Column:
    """The whole numbers from 0 up to ``n``, exclusive."""
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _loaded(row: dict, width: int) -> Tree:
    ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
    kind = np.int16 if len(row["points"]) == 2 * len(ids) * width else np.float64
    return Tree(ids, labels, np.frombuffer(row["points"], kind).reshape(len(ids), width))


class Index:
    """All rows of a table of vectors, as R-trees of bounded size that are stored in the checkpoint folder."""

    def __init__(self, rows: DataFrame, n_rows: int, width: int, scale: int):
        self.width, self.scale, self.n_rows = width, scale, n_rows

        def packed(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, TREE_ROWS):
                    part = pa.Table.from_batches([batch.slice(at, TREE_ROWS)])
                    ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
                    points = _points(part.column("vector"), width, scale)
                    order = packed_order(points, labels)
                    small = np.abs(points).max(initial=0) < 1 << 15
                    arrays = ids[order], labels[order], points[order].astype(np.int16 if small else np.float64)
                    yield pa.RecordBatch.from_arrays([pa.array([ids.min()]), *(pa.array([x.tobytes()]) for x in arrays)], names=["tree", "ids", "labels", "points"])

        # The id is part of the key, so that equal vectors spread over several ranges.
        ranges = rows.repartitionByRange(ceil(n_rows / TREE_ROWS) or 1, "label", F.get("vector", F.lit(0)), "vec_id")
        self.trees = ranges.mapInArrow(packed, "tree long, ids binary, labels binary, points binary").checkpoint()

    def search(self, queries: DataFrame, n_queries: int, k: int, same_label: bool) -> DataFrame:
        """For each query (``vec_id``, ``label``, ``vector``, ``asked``, ``low``, ``high``) the best ``k`` rows, as ``id`` and ``score``.

        Queries and trees are dealt over a grid of tasks: every part of the index
        meets every block of queries once.
        """
        width, scale = self.width, self.scale
        spread = self.trees.sparkSession.sparkContext.defaultParallelism
        parts = max(ceil(self.n_rows / CELL_ROWS), min(ceil(self.n_rows / TREE_ROWS), spread), 1)
        query_blocks = ceil(n_queries / CELL_QUERIES) or 1
        trees = self.trees.withColumn("part", F.pmod(F.xxhash64("tree"), F.lit(parts)))
        trees = trees.withColumn("block", F.explode(_numbers(query_blocks)))
        queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", "asked"), F.lit(query_blocks)))
        queries = queries.withColumn("part", F.explode(_numbers(parts)))

        def compared(some_trees: pa.Table, some_queries: pa.Table) -> pa.Table:
            found, loaded = [], [_loaded(row, width) for row in some_trees.to_pylist()] if len(some_queries) else []
            for at in range(0, len(some_queries) if loaded else 0, BATCH):
                batch = some_queries.slice(at, BATCH)
                own, labels, asked, low, high = (batch.column(c).to_numpy() for c in ("vec_id", "label", "asked", "low", "high"))
                search = Search(_points(batch.column("vector"), width, scale), labels, own, low, high, k, same_label)
                search.run(loaded)
                query, place = np.nonzero(search.scores > -np.inf)
                scores = search.scores[query, place].clip(_ANY.min, _ANY.max - 1023).astype(np.int64)
                found.append(pa.table({"vec_id": own[query], "asked": asked[query], "id": search.ids[query, place], "score": scores}))
            return pa.concat_tables(found) if found else schema.empty_table()

        schema = pa.schema([(c, pa.int64()) for c in ("vec_id", "asked", "id", "score")])
        grid = trees.groupBy("part", "block").cogroup(queries.groupBy("part", "block"))
        return _best(grid.applyInArrow(compared, "vec_id long, asked long, id long, score long"), ["vec_id", "asked"], k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """The hardest negatives of every anchor, given each of its nearest rows of the same label.

    ``vectors`` has an integer ``vec_id`` and ``label`` and a ``vector`` of
    numbers; ``anchors`` is a condition on them that picks the queries. Scores are
    inner products of the components times ``scale``, rounded down; higher ones
    come first, ties by smaller id. An anchor's positives are its first
    ``n_positives`` other rows of the same label. For each the first
    ``n_negatives`` rows of other labels are returned that score within
    ``window``, in percent of the positive's score: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Where fewer rows qualify there are fewer.

    Rows with a null or a component that is null or not finite take no part. Of
    rows that share a ``vec_id`` the first by label and vector counts. A vector
    shorter than others continues with zeros. Scores are exact up to 2**46.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    sizes = F.count("*"), F.count_distinct("vec_id"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if("anchor")
    n_rows, n_ids, width, n_anchors = rows.agg(*sizes).first()
    if n_ids < n_rows:
        first = F.min(F.struct("label", "vector", "anchor")).alias("first")
        rows = rows.groupBy("vec_id").agg(first).select("vec_id", "first.*")
    index = Index(rows, n_rows, width, scale)

    anchor_rows = rows.where("anchor").select("vec_id", "label", "vector")
    unasked = anchor_rows.select("*", F.lit(0).cast("long").alias("asked"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    positives = index.search(unasked, n_anchors, n_positives, same_label=True).select("vec_id", F.col("id").alias("asked"), "score").checkpoint()
    low, high = (F.col("score") * F.lit(percent) / F.lit(100) for percent in window)
    asked = anchor_rows.join(positives, "vec_id").select("vec_id", "label", "vector", "asked", low.alias("low"), high.alias("high"))
    negatives = index.search(asked, n_anchors * n_positives, n_negatives, same_label=False)
    return negatives.withColumnRenamed("score", "negative_score").join(positives, ["vec_id", "asked"]).select(
        F.col("vec_id").alias("anchor_id"), F.col("asked").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("positive_score"), "negative_score"
    )
