"""The fitted models of a data folder: training jobs publish them, scoring jobs load the newest.

Each model is written to a folder of its own; a record appended to a small table makes it the newest of its purpose.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnwise.config import Settings
from returnwise.operators.models import Prepared, load_model, save_model
from returnwise.session import scratch_path, state_path

RETURN_DAYS, CHURN = "return-days", "churn"
RECORDS = "purpose STRING, name STRING, path STRING, mae DOUBLE, saved_at TIMESTAMP"


def existing(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
