"""Readers of the Parquet tables the jobs receive.

Each table lives at ``{data_dir}/{name}.parquet``.  Readers only describe the
scan; Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WORK_LINES = "work_lines"
ERP_EXPORTS = "erp_exports"
VISIT_INTAKES = "visit_intakes"
REQUEST_LOG = "request_log"
OOF_SCORES = "oof_scores"
SERVICE_PLANS = "service_plans"

# Schemas as DDL, used by the streaming readers (a stream needs its schema
# up front) and to check batch inputs.
SCHEMAS = {
    WORK_LINES: ("visit_id STRING, line_no STRING, description STRING, subject_id STRING, "
                 "brand STRING, model_line STRING, model_year STRING, payer_type STRING, "
                 "work_type STRING, payer_code STRING, meter STRING, opened_on STRING, "
                 "closed_on STRING, status STRING, extracted_at TIMESTAMP_NTZ"),
    ERP_EXPORTS: "export_id BIGINT, file_name STRING, exported_at TIMESTAMP_NTZ, content BINARY",
    VISIT_INTAKES: ("intake_id BIGINT, subject_id STRING, meter DOUBLE, payer_type STRING, "
                    "work_type STRING, opened_on DATE, closed_on DATE, received_at TIMESTAMP_NTZ"),
    REQUEST_LOG: ("request_id BIGINT, ts TIMESTAMP_NTZ, route STRING, method STRING, status INT, "
                  "latency_ms DOUBLE, ok BOOLEAN"),
    OOF_SCORES: ("score_id BIGINT, case_id BIGINT, model STRING, variant STRING, fold INT, "
                 "subject_id STRING, is_own_sale INT, label INT, prob DOUBLE"),
    SERVICE_PLANS: ("plan_id BIGINT, year_from INT, year_to INT, plan_days INT, plan_units INT, "
                    "plan_name STRING"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream, whether it is one file or a folder of part files.

    New files dropped into the folder, or next to the file under a name that begins alike, are picked up
    as they arrive; ``max_files_per_trigger`` bounds the micro-batch size.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
