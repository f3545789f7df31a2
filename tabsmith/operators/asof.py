"""As-of joins: for each request the record of its key that was, or became, known nearest in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.workspace import ensure_checkpoint_dir


def as_of(requests: DataFrame, records: DataFrame, key: str, asked_at: str, known_at: str, tie: str, later: bool = False) -> DataFrame:
    """All rows of ``requests`` with ``record``, a struct of all columns of the record that belongs to the moment.

    That is the key's latest record known at ``asked_at`` or, with ``later``, its
    first one known after that; of records known at one time that with the
    greatest ``tie``. ``record`` is NULL where there is none. Copies of a record
    make no difference.

    Requests and records are sorted together by key and time, and each request
    takes over the last record before it, so none is compared with all records of
    its key. The order is cut into ranges; a busy key spans several, and what a
    range inherits from those before it is one record at most.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    direction = -1 if later else 1
    rows = requests.select(key, (F.unix_micros(asked_at) * direction).alias("at"), F.lit(not later).alias("last"), F.struct("*").alias("request"))
    known = records.select(key, (F.unix_micros(known_at) * direction).alias("at"), F.lit(later).alias("last"), F.col(tie).alias("tie"), F.struct("*").alias("record"))
    events = rows.unionByName(known, allowMissingColumns=True)
    order = ["at", "last", "tie"]
    # Requests made at one moment may be many; a hash spreads them over ranges.
    dealt = events.repartitionByRange(key, *order, F.xxhash64("request")).withColumn("range", F.spark_partition_id()).checkpoint()

    before = Window.partitionBy("range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.max(F.when(F.col("record").isNotNull(), F.struct(*order, "record"))).alias("newest")
    earlier = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # Only keys that a range begins in the middle of inherit, so there is a row for each range at most.
    inherited = dealt.groupBy(key, "range").agg(newest).withColumn("inherited", F.last("newest.record", ignorenulls=True).over(earlier))
    inherited = inherited.where("inherited is not null").select(F.col(key).alias("of"), F.col("range").alias("in"), "inherited")
    carried = dealt.withColumn("record", F.last("record", ignorenulls=True).over(before)).where("request is not null")
    found = carried.join(F.broadcast(inherited), F.col(key).eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")), "left")
    return found.select("request.*", F.coalesce("record", "inherited").alias("record"))
