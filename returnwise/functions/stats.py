"""Aggregate-expression builders for summaries and rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
SUMMARY_NAMES = ("n", "p10", "p25", "median", "mean", "p75", "p90")


def summary_aggs(value: Column, prefix: str = "") -> list[Column]:
    """n, p10, p25, median, mean, p75, p90 of the non-null values of ``value``.

    Percentiles interpolate linearly at position q*(n-1) of the sorted values
    (Spark's exact ``percentile``); with no values, every statistic but n is NULL.
    """
    qs = F.percentile(value, F.array(*[F.lit(q) for q in SUMMARY_QUANTILES]))
    return [
        F.count(value).alias(f"{prefix}n"),
        F.element_at(qs, 1).alias(f"{prefix}p10"),
        F.element_at(qs, 2).alias(f"{prefix}p25"),
        F.element_at(qs, 3).alias(f"{prefix}median"),
        F.avg(value).alias(f"{prefix}mean"),
        F.element_at(qs, 4).alias(f"{prefix}p75"),
        F.element_at(qs, 5).alias(f"{prefix}p90"),
    ]


def summary_names(prefix: str = "") -> list[str]:
    return [f"{prefix}{name}" for name in SUMMARY_NAMES]


def pct(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """100 * numerator / denominator rounded half up; NULL when the denominator is 0."""
    return F.round(F.lit(100.0) * numerator / F.nullif(denominator, F.lit(0)), digits)


def to_long(wide: DataFrame, names: list[str], keys: tuple[str, ...] = (),
            metric: str = "metric", value: str = "value") -> DataFrame:
    """Unpivot the named columns of ``wide`` into (keys..., metric, value DOUBLE) rows."""
    entries = F.array(*[F.struct(F.lit(name).alias(metric), F.col(name).cast("double").alias(value))
                        for name in names])
    return wide.select(*keys, F.inline(entries))
