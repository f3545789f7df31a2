"""Limit requests as a stream: exactly-once scoring and daily volumes.

Requests arrive in received_at order, up to ten days after submission, and
about 1% are delivered twice.  Repeats are dropped with
``dropDuplicatesWithinWatermark`` keyed by request_id on a received_at
watermark, so a late request is never
discarded and state for a request is kept until no copy can still arrive.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabsmith.operators.models import ModelCard
from tabsmith.plans.credit_model import score_requests
from tabsmith.streaming.sinks import BATCH, append_batch, create_appended
from tabsmith.workspace import Workspace

# A repeated delivery is recognised for this long after the first one was received. The watermark
# follows the time of receipt, so neither a late request nor a submission dated in the future loses rows.
WATERMARK_DELAY = "11 days"
SCORED_TABLE = "credit_limit_predictions_live"
HOLDER_DAYS_TABLE, DAILY_TABLE = "limit_request_holder_days", "limit_requests_daily"
COUNTS = ["requests", "holders", "late_requests"]


def unique_request_stream(requests: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Drop repeated deliveries of a request_id across batches and restarts."""
    return requests.withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["request_id"])


def _writer(df: DataFrame, process, checkpoint: str, available_now: bool):
    w = df.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


def start_scoring(
    requests: DataFrame, model: PipelineModel, card: ModelCard, ws: Workspace, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score each new request once with the stored model; append to ``credit_limit_predictions_live``."""
    create_appended(ws, SCORED_TABLE, score_requests(model, card, requests).schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        append_batch(ws, score_requests(model, card, batch), SCORED_TABLE, batch_id)

    return _writer(unique_request_stream(requests), process, checkpoint, available_now).start()


def utc_day(ts: str, spark: SparkSession) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.to_date(F.to_utc_timestamp(F.col(ts), tz))


def start_daily_volume(
    requests: DataFrame, ws: Workspace, checkpoint: str, late_after: str = "1 hour", available_now: bool = True
) -> StreamingQuery:
    """Maintain per-day counts of unique requests, distinct holders and late requests in ``limit_requests_daily``.

    Requests are unique after the watermark de-duplication, so their counts
    add up.  Holders are counted when a batch sees them for the first time on
    a day.  Both tables are partitioned by day, and a batch reads and replaces
    only the days it touches.  A day's row keeps its counts before and after
    the last batch that changed it, so that batch, when replayed, starts from
    the same counts and nothing is counted twice.
    """
    spark = requests.sparkSession
    counts = ", ".join(f"{c}: bigint" for c in COUNTS)
    pairs_schema, daily_schema = f"holder_id bigint, day date, {BATCH} bigint", f"before struct<{counts}>, after struct<{counts}>, {BATCH} bigint, day date"
    ws.create_parted_table(HOLDER_DAYS_TABLE, StructType.fromDDL(pairs_schema), ["day", BATCH])
    ws.create_parted_table(DAILY_TABLE, StructType.fromDDL(daily_schema), ["day"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            utc_day("submitted_at", spark).alias("day"),
            "holder_id",
            (F.col("received_at") > F.col("submitted_at") + F.expr(f"INTERVAL {late_after}")).alias("late"),
        ).persist()
        touched = F.col("day").isin([r["day"] for r in rows.select("day").distinct().collect()])
        seen = ws.parted_table(HOLDER_DAYS_TABLE, batch.sparkSession).filter(touched & (F.col(BATCH) < batch_id))
        new_pairs = rows.select("day", "holder_id").distinct().join(seen, ["day", "holder_id"], "left_anti").persist()
        ws.replace_parts(new_pairs.withColumn(BATCH, F.lit(batch_id).cast("bigint")), HOLDER_DAYS_TABLE)

        added = rows.groupBy("day").agg(F.count(F.lit(1)).alias("requests"), F.count_if("late").alias("late_requests"))
        added = added.join(new_pairs.groupBy("day").agg(F.count(F.lit(1)).alias("holders")), "day", "left")
        stored = ws.parted_table(DAILY_TABLE, batch.sparkSession).filter(touched)
        start = F.when(F.col(BATCH) == batch_id, F.col("before")).otherwise(F.col("after"))
        both = added.join(stored.select("day", start.alias("start")), "day", "left")
        before = [F.coalesce(F.col(f"start.{c}"), F.lit(0)) for c in COUNTS]
        updated = both.select(
            F.struct(*[b.alias(c) for b, c in zip(before, COUNTS)]).alias("before"),
            F.struct(*[(b + F.coalesce(F.col(c), F.lit(0))).alias(c) for b, c in zip(before, COUNTS)]).alias("after"),
            F.lit(batch_id).cast("bigint").alias(BATCH),
            "day",
        )
        ws.replace_parts(updated, DAILY_TABLE)
        new_pairs.unpersist()
        rows.unpersist()

    return _writer(unique_request_stream(requests), process, checkpoint, available_now).start()


# Per UTC submission day over all deliveries: distinct requests, holders, and requests over an hour late.
DAILY_VOLUME_SQL = """
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(DISTINCT request_id)::BIGINT AS requests,
       count(DISTINCT holder_id)::BIGINT AS holders,
       count(DISTINCT CASE WHEN received_at > submitted_at + INTERVAL 1 HOUR THEN request_id END)::BIGINT AS late_requests
FROM limit_requests GROUP BY 1 ORDER BY 1"""


def daily_volume(ws: Workspace) -> DataFrame:
    """The published counts per day."""
    return ws.parted_table(DAILY_TABLE).select("day", "after.*").orderBy("day")
