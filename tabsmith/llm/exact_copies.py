"""Exact duplicates: texts that are the same but for white space.

Copies are combined in three stages, each of which compares whole texts: every
map task first folds the copies it reads into one row, those rows are merged by
digest, and for texts with very many copies that merge is split by a salt whose
winners are combined at the end. So no task receives more rows of one text than
there are salts or, for ordinary texts, copies below ``hot_copies``.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.joins import broadcast_if_small
from tabsmith.llm.words import WHITE_SPACE
from tabsmith.workspace import ensure_checkpoint_dir

#: A length and an id in one decimal: ids count from 0 up, and a missing one comes after all others.
_LOWEST_ID, _NO_ID, _STEP = Decimal(-(1 << 63)), Decimal(1 << 64), Decimal(1 << 65)


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _rank() -> Column:
    """A number that is greater for longer texts and, among equally long ones, for smaller ids.

    Unlike a struct it can be updated in place, so Spark aggregates it by hashing and never sorts texts.
    """
    place = F.coalesce(F.col("doc_id").cast("decimal(20,0)") - _LOWEST_ID, F.lit(_NO_ID))
    return (F.col("n_chars").cast("decimal(11,0)") * _STEP - place).cast("decimal(38,0)")


def _id_of(rank: Column) -> Column:
    place = F.pmod(-rank, F.lit(_STEP))
    return F.when(place < _NO_ID, place + _LOWEST_ID).cast("long")


def _content() -> Column:
    return F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), WHITE_SPACE.decode(), "")


def _folded(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.max("rank").alias("rank"))


def exact_copies(docs: DataFrame, hot_copies: int = 10_000, salts: int = 64, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row of ``docs`` which of its equal texts stays.

    Texts are equal if they are identical without white space; null counts as
    empty. The longest original stays, of equally long ones that with the
    smallest ``doc_id``, an integer; one without an id comes last. Returns
    ``doc_id``, ``keep_id`` (the id of the row that stays), ``group_size`` (rows
    with an equal text), ``kept`` and ``digest``, of the text without white
    space. Rows that repeat an id and a text are all marked alike.

    Texts with more than ``hot_copies`` copies are merged in ``salts`` parts.
    Equal digests of different texts are told apart by the texts themselves.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    contents = docs.select("doc_id", F.coalesce(F.char_length(F.col("text").cast("string")), F.lit(0)).alias("n_chars"), _content().alias("content"))
    contents = contents.withColumn("digest", digest(F.col("content")))
    rows = contents.select("doc_id", "digest").checkpoint()
    # At most one text in hot_copies rows is hot.
    hot = broadcast_if_small(rows.groupBy("digest").count().where(F.col("count") > hot_copies).select("digest", F.lit(True).alias("hot")).checkpoint())

    salt = F.when(F.col("hot"), F.spark_partition_id() % salts)
    salted = contents.join(hot, "digest", "left").select("digest", "content", salt.alias("salt"), F.lit(1).cast("long").alias("n"), _rank().alias("rank"))
    merged = _folded(salted, "digest", "salt", "content")
    merged = merged.withColumn("content", F.when(F.col("salt").isNotNull(), F.col("content"))).checkpoint()
    combined = _folded(merged.where("salt is not null"), "digest", "content")
    groups = merged.where("salt is null").select("digest", "n", "rank").unionByName(combined.select("digest", "n", "rank")).checkpoint()

    clashing = groups.groupBy("digest").count().where("count > 1").select("digest").checkpoint()
    found = rows.join(hot, "digest").join(broadcast_if_small(groups.join(hot, "digest", "left_semi")), "digest").select("doc_id", "digest", "n", "rank")
    others = groups.join(hot, "digest", "left_anti").where("n > 1")
    found = found.unionByName(rows.join(hot, "digest", "left_anti").join(others, "digest", "left").select("doc_id", "digest", "n", "rank"))
    if not clashing.isEmpty():
        again = contents.join(clashing, "digest", "left_semi").select("doc_id", "digest", "content", F.lit(1).cast("long").alias("n"), _rank().alias("rank"))
        exact = again.drop("n", "rank").join(_folded(again, "digest", "content"), ["digest", "content"])
        found = found.join(clashing, "digest", "left_anti").unionByName(exact.select("doc_id", "digest", "n", "rank"))
    # A text without copies has no row in the join.
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(_id_of(F.col("rank")))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"), F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each text; see :func:`exact_copies` for the choice."""
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", sha256(_content()).alias("digest"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*")
