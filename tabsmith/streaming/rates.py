"""Churn rate by contract, maintained while subscriber rows stream in.

Running counts per contract live in the streaming state store (checkpointed,
so a restart neither loses nor double-counts rows).  After each micro-batch
the full, small table of rates (one row per contract value) is published,
replacing the previous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabsmith.functions.numeric import round_half_away, safe_ratio
from tabsmith.operators.prepare import binary_label


def running_counts(rows: DataFrame, by: str, outcome: str, positive: str) -> DataFrame:
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("total"), F.sum(binary_label(outcome, positive)).cast("bigint").alias("churned")
    )


def with_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "churn_rate_pct", round_half_away(safe_ratio(F.lit(100.0) * F.col("churned"), F.col("total")), 2)
    )


def start_rate_stream(
    rows: DataFrame,
    output_path: str,
    checkpoint: str,
    by: str = "Contract",
    outcome: str = "Churn",
    positive: str = "Yes",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; each batch replaces the published rates at ``output_path``."""

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        with_rate(snapshot).coalesce(1).write.mode("overwrite").parquet(output_path)

    writer = (
        running_counts(rows, by, outcome, positive)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_rates(spark: SparkSession, output_path: str, by: str = "Contract") -> DataFrame:
    return spark.read.parquet(output_path).orderBy(F.col("churn_rate_pct").desc(), F.col(by).asc_nulls_first())
