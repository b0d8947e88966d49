"""Taking in delivered ERP exports: good files reach the raw line table exactly once, bad ones a quarantine.

Every attempt writes its lines, quarantined files and report to folders of its own.  One appended record then makes
them count, so an attempt that stops half-way leaves nothing behind that readers see, and files that a recorded
attempt has handled are not looked at again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, Settings
from returnwise.operators.contracts import file_violations, raise_for_files
from returnwise.plans.registry import existing
from returnwise.session import cut_lineage, state_path
from returnwise.sources.exports import LINE_COLUMNS, parse_files, parse_records, payer_header, with_payer
from returnwise.sources.tables import ERP_EXPORTS, SCHEMAS, read_table

VIOLATION = "struct<rule: string, column: string, n_bad: bigint, example: string>"
TABLES = {
    "lines": "export_id BIGINT, row_no INT, " + ", ".join(f"{c} STRING" for c in LINE_COLUMNS),
    "quarantine": f"{SCHEMAS[ERP_EXPORTS]}, error STRING",
    "report": f"export_id BIGINT, status STRING, violations ARRAY<{VIOLATION}>, n_records BIGINT, n_appended BIGINT, payer_column STRING",
}


def delivered(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All rows of a delivery table (one of ``TABLES``) that finished attempts have written."""
    done = existing(spark, f"{path}/attempts", "attempt STRING")
    if done is None:
        return spark.createDataFrame([], TABLES[table])
    rows = spark.read.schema(f"{TABLES[table]}, attempt STRING").parquet(f"{path}/{table}")
    return rows.join(F.broadcast(done.distinct()), "attempt", "left_semi").drop("attempt")


def deliver_exports(spark: SparkSession, exports: DataFrame, path: str, cfg: Settings = DEFAULT, strict: bool = False) -> DataFrame:
    """Take in the files of ``exports`` that the tables under ``path`` don't have yet; returns the report on all files.

    A file without violations is appended to ``lines`` as a whole; any other goes to ``quarantine`` as it came, with
    one error text that lists all its violations.  ``strict`` also raises these errors once everything is written.
    """
    new = exports.join(delivered(spark, path, "report").select("export_id"), "export_id", "left_anti")
    files = cut_lineage(parse_files(new))
    if files.isEmpty():
        return delivered(spark, path, "report")
    violation = F.struct("rule", "column", "n_bad", "example")
    violations = cut_lineage(file_violations(files, cfg))
    found = violations.groupBy("export_id").agg(F.sort_array(F.collect_list(violation)).alias("violations"))
    n = F.size("records").cast("long")
    report = cut_lineage(files.join(found, "export_id", "left").select(
        "export_id", F.when(F.col("violations").isNull(), "accepted").otherwise("quarantined").alias("status"),
        F.coalesce("violations", F.array().cast(f"array<{VIOLATION}>")).alias("violations"), n.alias("n_records"),
        F.when(F.col("violations").isNull(), n).otherwise(0).alias("n_appended"), payer_header(F.col("header")).alias("payer_column")))

    attempt = uuid.uuid4().hex
    good = files.join(report.filter("status = 'accepted'").select("export_id"), "export_id", "left_semi")
    with_payer(parse_records(good)).write.parquet(f"{path}/lines/attempt={attempt}")
    said = F.array_join(F.transform("violations", lambda v: F.format_string("%s %s: %d bad, such as %s", v["rule"], F.coalesce(v["column"], F.lit("")), v["n_bad"], v["example"])), "; ")
    errors = report.filter("status = 'quarantined'").select("export_id", said.alias("error"))
    new.join(errors, "export_id").select("export_id", "file_name", "exported_at", "content", "error").write.parquet(f"{path}/quarantine/attempt={attempt}")
    report.write.parquet(f"{path}/report/attempt={attempt}")
    spark.createDataFrame([(attempt,)], "attempt STRING").coalesce(1).write.mode("append").parquet(f"{path}/attempts")
    if strict:
        raise_for_files(violations)
    return delivered(spark, path, "report")


def gated_export_delivery(spark: SparkSession, data_dir: str, cfg: Settings = DEFAULT) -> DataFrame:
    """What became of each delivered file; the folder's delivery tables are brought up to date first."""
    report = deliver_exports(spark, read_table(spark, data_dir, ERP_EXPORTS), state_path(spark, "delivery", data_dir, cfg), cfg)
    rules = F.array_sort(F.transform("violations", lambda v: F.concat_ws(":", v["rule"], v["column"])))
    return report.withColumn("violations", rules)
