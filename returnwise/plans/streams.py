"""Streaming and incremental jobs: each takes (spark, data_dir), runs the stream
over what has arrived in the folder, and returns the sink's current content.

Sinks and checkpoints live under the session's checkpoint folder, in one place for
each data folder: a rerun goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnwise.config import DEFAULT, Settings
from returnwise.operators import scoring
from returnwise.plans import stages
from returnwise.plans.serving import serving_models
from returnwise.session import cut_lineage, scratch_path, state_path
from returnwise.sources.tables import REQUEST_LOG, VISIT_INTAKES, stream_table
from returnwise.streaming import intakes as intake_streams
from returnwise.streaming import requests as request_streams
from returnwise.streaming.upsert import incremental_visits


def intake_stream_validation(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Validate intakes as a stream against the serving history; same result as batch validation."""
    root = state_path(spark, "intake-validation", data_dir, cfg)
    query = intake_streams.start_validation(stream_table(spark, data_dir, VISIT_INTAKES),
                                            cut_lineage(stages.history(spark, data_dir, cfg)), f"{root}/out",
                                            f"{root}/checkpoint", cfg)
    query.awaitTermination()
    return intake_streams.read_output(spark, f"{root}/out")


def intake_stream_scoring(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Score intakes as a stream, each micro-batch with the batch scorer."""
    root = state_path(spark, "intake-scoring", data_dir, cfg)
    fitted = serving_models(spark, data_dir, cfg)
    history = cut_lineage(stages.history(spark, data_dir, cfg))  # one history for the whole run
    plans = stages.plans_table(spark, data_dir)

    def score_batch(batch: DataFrame) -> DataFrame:
        validated = cut_lineage(scoring.validate_intakes(batch, history, cfg))
        return scoring.score_intakes(validated, history, plans, fitted.cfg, fitted.predict)

    query = intake_streams.start_scoring(stream_table(spark, data_dir, VISIT_INTAKES), score_batch,
                                         f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return intake_streams.read_output(spark, f"{root}/out")


def request_log_stream_windows(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Requests, errors and latency per route and hour from the request log stream."""
    root = state_path(spark, "request-windows", data_dir, cfg)
    query = request_streams.start_windows(stream_table(spark, data_dir, REQUEST_LOG), f"{root}/out",
                                          f"{root}/checkpoint")
    query.awaitTermination()
    return request_streams.current_windows(spark, f"{root}/out")


def visits_incremental_upsert(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Visits table kept current batch by batch in extracted_at order."""
    return incremental_visits(spark, stages.raw_lines(spark, data_dir), scratch_path(spark, "visits-state"),
                              cfg=cfg)
