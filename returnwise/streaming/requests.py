"""Continuous per-route, per-hour traffic windows of the scoring service.

Rows arrive up to two hours out of time order and may be redelivered.
Redeliveries are dropped within the watermark; hourly windows aggregate in
update mode, and each micro-batch's updated windows are appended keyed by
batch id and attempt, so the latest batch's version of every window is the
final count and a replayed batch (a second attempt) is never counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnwise.operators.requests import route_template

#: A row is late when its time is at or before the watermark, so the bound lies just beyond two hours.
LATENESS = "2 hours 1 second"


def hourly_windows(log: DataFrame) -> DataFrame:
    timed = log.withColumn("_event", F.col("ts").cast("timestamp"))
    unique = timed.withWatermark("_event", LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    grouped = unique.groupBy(F.window("_event", "1 hour").alias("w"),
                             route_template(F.col("route")).alias("route_template"))
    return grouped.agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("ok")).alias("errors"),
                       F.avg("latency_ms").alias("latency_mean"), F.max("latency_ms").alias("latency_max"))


def start_windows(log: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each attempt appends its own folder; readers keep one attempt per batch.
        (batch.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "route_template", "requests",
                      "errors", "latency_mean", "latency_max", F.lit(batch_id).cast("long").alias("batch_id"),
                      F.lit(uuid.uuid4().hex[:12]).alias("attempt"))
         .write.mode("append").partitionBy("batch_id", "attempt").parquet(output))

    writer = hourly_windows(log).writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_windows(spark: SparkSession, output: str) -> DataFrame:
    """The latest version of every (window_start, route_template) written so far."""
    written = spark.read.parquet(output)
    chosen = written.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    rows = written.join(chosen, ["batch_id", "attempt"])
    latest = Window.partitionBy("window_start", "route_template").orderBy(F.desc("batch_id"))
    return (rows.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1)
            .select("window_start", "route_template", "requests", "errors", "latency_mean", "latency_max"))
