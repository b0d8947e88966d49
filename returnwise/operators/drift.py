"""How far new scoring rows differ from the rows a model learnt from, input by input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnwise.config import CATEGORICAL_FEATURES, MODEL_FEATURES
from returnwise.functions.ranking import prefix_sums_within
from returnwise.session import cut_lineage

SIDES = ("train", "intake")


def feature_drift(train: DataFrame, intake: DataFrame) -> DataFrame:
    """Non-null values, null shares and distance of every model input between two tables.

    The distance is half the summed difference of shares for texts, and the largest difference of cumulated shares
    for numbers; it is null where a side has no value.  Equal values are counted before they are sorted, and the
    sort spreads each input over many tasks.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("feature"), (F.col(c) if c in CATEGORICAL_FEATURES else F.lit(None)).cast("string").alias("text"),
                          (F.lit(None) if c in CATEGORICAL_FEATURES else F.col(c)).cast("double").alias("number")) for c in MODEL_FEATURES]
        return rows.select(F.inline(F.array(*cells))).select("*", F.lit(side).alias("side"))

    every = values(train, "train").unionByName(values(intake, "intake"))
    counts = cut_lineage(every.groupBy("feature", "text", "number").agg(*[F.count_if(F.col("side") == s).cast("double").alias(s) for s in SIDES]))
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("feature").agg(*[F.coalesce(F.sum(F.when(known, F.col(s))), F.lit(0.0)).alias(f"n_{s}") for s in SIDES],
                                           *[F.sum(s).alias(f"rows_{s}") for s in SIDES])
    shares = F.broadcast(totals)  # one row per input
    texts = counts.where(known & F.col("number").isNull()).join(shares, "feature").groupBy("feature").agg(
        (F.sum(F.abs(F.try_divide("train", "n_train") - F.try_divide("intake", "n_intake"))) / 2).alias("distance"))
    summed = prefix_sums_within(counts.where("number is not null").select("feature", "number", *SIDES), ["feature"], ["number"], list(SIDES))
    until = [F.try_divide(F.col(f"before_{s}") + F.col(s), F.col(f"n_{s}")) for s in SIDES]
    numbers = summed.join(shares, "feature").groupBy("feature").agg(F.max(F.abs(until[0] - until[1])).alias("distance"))
    inputs = train.sparkSession.createDataFrame([(c,) for c in MODEL_FEATURES], "feature STRING")
    return inputs.join(totals, "feature", "left").join(texts.unionByName(numbers), "feature", "left").select(
        "feature", *[F.coalesce(F.col(f"n_{s}"), F.lit(0)).cast("long").alias(f"n_{s}") for s in SIDES],
        *[F.try_divide(F.col(f"rows_{s}") - F.col(f"n_{s}"), F.col(f"rows_{s}")).alias(f"null_share_{s}") for s in SIDES], "distance")
