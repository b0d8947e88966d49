"""Streaming and incremental jobs end with the batch result, also across a restart."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from returnwise.operators.requests import route_template
from returnwise.plans import stages, streams, visits
from returnwise.sources.tables import  stream_table
from returnwise.streaming import requests as request_streams
from returnwise.streaming.upsert import VisitsState, batch_bounds


def _rows(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def _same(a, b, key):
    left, right = _rows(a, key), _rows(b, key)[list(_rows(a, key).columns)]
    pd.testing.assert_frame_equal(left, right, check_dtype=False)


def test_request_windows_match_batch(spark, odd_dir):
    got = streams.request_log_stream_windows(spark, odd_dir)
    log = stages.requests(spark, odd_dir).dropDuplicates(["request_id"])
    expected = (log.groupBy(F.date_trunc("hour", "ts").alias("window_start"),
                            route_template(F.col("route")).alias("route_template"))
                .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("ok")).alias("errors"),
                     F.avg("latency_ms").alias("latency_mean"), F.max("latency_ms").alias("latency_max")))
    _same(got, expected, ["window_start", "route_template"])


def test_incremental_visits_match_batch_across_restart(spark, odd_dir, scratch):
    lines = stages.raw_lines(spark, odd_dir)
    bounds = batch_bounds(lines, 3)
    root = os.path.join(scratch, "state")
    VisitsState(spark, root).apply(lines, bounds[0])
    resumed = VisitsState(spark, root)
    for bound in bounds[1:]:
        resumed.apply(lines, bound)
    _same(resumed.visits(), visits.consolidated_visits(spark, odd_dir), ["subject_id", "visit_id"])


def test_tables_may_be_folders_and_rows_two_hours_late_count(spark, scratch):
    # Made-up requests; the second batch brings one that is exactly two hours late, and the first one again.
    columns = "request_id BIGINT, ts TIMESTAMP_NTZ, route STRING, method STRING, status INT, latency_ms DOUBLE, ok BOOLEAN"
    for batch in ([(1, 12), (2, 12)], [(3, 10), (1, 12)], [(4, 13)]):
        rows = [(i, dt.datetime(2026, 1, 1, hour), "/health", "GET", 200, 5.0, True) for i, hour in batch]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{scratch}/request_log.parquet")
        log = stream_table(spark, scratch, "request_log")
        request_streams.start_windows(log, f"{scratch}/out", f"{scratch}/state").awaitTermination()
    got = {r.window_start.hour: r.requests for r in request_streams.current_windows(spark, f"{scratch}/out").collect()}
    assert got == {10: 1, 12: 2, 13: 1}
